"""Data quality checks and approximate statistics over the full feeds, including unlisted sites."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from footfall.functions.aggregates import sum_if
from footfall.functions.dates import parse_filename_date
from footfall.functions.geocodes import is_domestic
from footfall.functions.literals import array_of, is_in
from footfall.functions.numeric import or_zero, row_sum
from footfall.operators.relational import with_column_drop_nulls, aggregate_by
from footfall.operators.summaries import approx_quantiles
from footfall.runtime import create_local_dataframe, materialize, limit_task_size
from footfall.sources.feeds import WeeklyFeed
from footfall.sources.schemas import DAY_COLUMNS, DWELL_COLUMNS, SOURCE_FILE

QUANTILE_MEASURES = (
    "raw_visit_counts",
    "raw_visitor_counts",
    "distance_from_home",
    "median_dwell",
)
PERCENTILES = (10, 25, 50, 75, 90, 99)
RANK_ERROR = 0.001

# 2^13 HyperLogLog registers give distinct counts a standard error of about 1.1 percent.
SKETCH_BITS = 13


def audit_feeds(monthly: DataFrame, weekly: DataFrame) -> DataFrame:
    """Count duplicate keys, late-arriving rows and totals that differ from their component sum, per source file.

    The grouping keys are nearly unique, so each task's aggregation state is about as large as its input. The
    report is therefore materialized eagerly with a limited task size.
    """
    audit_df = _select_audit_columns(monthly, "monthly", DAY_COLUMNS).unionByName(
        _select_audit_columns(weekly, "weekly", DWELL_COLUMNS)
    )
    key_stats = aggregate_by(
        audit_df,
        ["feed", SOURCE_FILE, "placekey", "start_date"],
        copies="count(*)",
        mismatched="count_if(is_mismatched)",
        no_total="count_if(is_mismatched is null)",
    )
    file_stats = aggregate_by(
        key_stats,
        ["feed", SOURCE_FILE],
        row_count="sum(copies)",
        places="count(distinct placekey)",
        repeated_rows="sum(copies - 1)",
        late_rows=sum_if(f"start_date < {parse_filename_date(SOURCE_FILE)}", "copies"),
        mismatched_rows="sum(mismatched)",
        no_total_rows="sum(no_total)",
    )
    with limit_task_size(monthly, weekly):
        return materialize(file_stats)


def build_day_column_report(monthly: DataFrame) -> DataFrame:
    """Report the row count, non-null count and total visits for each monthly file and day column."""
    day_stats_expr = array_of(
        f"struct(count({name}) as filled_cells, sum({name}) as visits)"
        for name in DAY_COLUMNS
    )
    file_stats = aggregate_by(
        monthly, [SOURCE_FILE], row_count="count(*)", day_columns=day_stats_expr
    )
    day_stats = file_stats.selectExpr(
        "*", "posexplode(day_columns) as (day_offset, totals)"
    )
    return day_stats.select(SOURCE_FILE, "day_offset", "row_count", "totals.*")


def build_weekly_file_report(
    feed: WeeklyFeed, df: DataFrame, missing_files: Collection[str] | None = None
) -> DataFrame:
    """Report the presence, row count and device count of each expected file in an auxiliary feed.

    ``missing_files`` lists the files absent from the delivery folder. If it is None (e.g. for a feed
    stored as a table), a file is considered missing when no row references it.
    """
    expected_rows = [
        (name, feed.name, week) for name, week in feed.expected_files().items()
    ]
    expected_df = create_local_dataframe(
        df.sparkSession,
        expected_rows,
        f"{SOURCE_FILE} string, feed string, file_date date",
    )
    file_stats = aggregate_by(
        df, [SOURCE_FILE], found="count(*)", devices=f"sum({feed.device_column})"
    )
    is_present = (
        "found is not null"
        if missing_files is None
        else f"not {is_in(SOURCE_FILE, missing_files)}"
    )
    return expected_df.join(file_stats, SOURCE_FILE, "left").selectExpr(
        "feed",
        "file_date",
        f"{is_present} as present",
        "coalesce(found, 0) as row_count",
        "devices",
    )


def compute_listed_site_totals(
    facilities: DataFrame, site_flows: DataFrame
) -> DataFrame:
    """Count listings, note characters and line breaks, and flow feed rows and visitors for each listed site."""
    listing_stats = aggregate_by(
        facilities.where("placekey is not null"),
        ["placekey"],
        listings="count(*)",
        note_chars=or_zero("sum(length(notes))"),
        note_breaks=or_zero(r"sum(regexp_count(notes, '\n'))"),
    )
    count_exprs = {"flow_rows": "count(*)", "coded_rows": "count(origin_code)"}
    flow_stats = aggregate_by(
        site_flows, ["placekey"], **count_exprs, visitors="sum(visitor_count)"
    )
    return listing_stats.join(flow_stats, "placekey", "left").fillna(
        0, list(count_exprs)
    )


def estimate_catchment_sizes(origin_flows: DataFrame) -> DataFrame:
    """Estimate the number of distinct visitor home tracts and home block groups for each place.

    Only bounded-size HyperLogLog sketches are shuffled, so a heavily skewed place costs no more to
    shuffle than any other.
    """
    when_clauses = " ".join(
        f"when contains({SOURCE_FILE}, '_{feed}_') then '{feed}'"
        for feed in ("tract", "cbgs")
    )
    domestic_flows = with_column_drop_nulls(
        origin_flows.where(is_domestic("origin_code")),
        "feed",
        f"case {when_clauses} end",
    )
    sketch_expr = f"hll_sketch_agg(origin_code, {SKETCH_BITS})"
    # An unmerged sketch derives its estimate from its update history, which depends on row order.
    # Union it with itself so that the estimate depends only on the set of origins.
    estimate_expr = f"hll_sketch_estimate(hll_union({sketch_expr}, {sketch_expr}))"
    return aggregate_by(
        domestic_flows,
        ["placekey", "feed"],
        flow_rows="count(*)",
        origins=estimate_expr,
    )


def compute_weekly_quantiles(weekly: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the weekly measures across all places, per week."""
    df = weekly.withColumnRenamed("start_date", "date")
    return approx_quantiles(df, ["date"], QUANTILE_MEASURES, PERCENTILES, RANK_ERROR)


def _select_audit_columns(
    df: DataFrame, feed: str, component_cols: Sequence[str]
) -> DataFrame:
    is_mismatched = (
        f"raw_visit_counts != {row_sum(map(or_zero, component_cols))} as is_mismatched"
    )
    return df.selectExpr(
        f"'{feed}' as feed", SOURCE_FILE, "placekey", "start_date", is_mismatched
    )
