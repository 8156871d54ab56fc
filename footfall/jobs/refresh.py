"""Incrementally update the stored gap-filled daily panel as new deliveries arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.literals import is_in, struct_of
from footfall.operators.relational import with_columns, aggregate_by
from footfall.operators.series import (
    get_daily_value,
    pack_daily_series,
    get_run_dates,
    explode_series,
)
from footfall.plans.extracts import to_single_day_runs
from footfall.runtime import materialize, run_concurrently, limit_task_size, spread
from footfall.sources.commits import PeriodPartitionedTable
from footfall.sources.store import MONTH_PARTITION_EXPR

SCHEMA = "placekey string, date date, visitors bigint, previous_visitors bigint"
_DATE_RANGE_SCHEMA = "placekey string, stored_first date, stored_last date"

_CHANGE_TYPE_EXPR = """case
    when previous_visitors is null then 'inserted'
    when previous_visitors != visitors then 'updated'
    else 'kept' end"""


def read_daily_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored panel of ``visitors`` per site and day."""
    return PeriodPartitionedTable(spark, path, SCHEMA).read().drop("previous_visitors")


def merge_deliveries(daily_runs: DataFrame, path: str) -> DataFrame:
    """Upsert newly extracted runs of daily visits into the panel at ``path``, which may not exist yet.

    The result is the same as gap-filling all deliveries at once, without rereading earlier ones: their date
    ranges and dates are stored with the panel, and a gap-filled zero is overwritten by any value delivered later.
    Only the affected month partitions are read and rewritten, in one atomic commit. The merge is idempotent:
    merging the same rows again leaves the panel unchanged.

    Returns the full panel with each row's ``previous_visitors`` and its ``change`` type in this merge.
    """
    table = PeriodPartitionedTable(daily_runs.sparkSession, path, SCHEMA)
    with limit_task_size(daily_runs, table.read()):
        affected_months = _upsert_months(daily_runs, table)
    unchanged_df = with_columns(
        table.read(set(table.periods()) - set(affected_months)),
        previous_visitors="visitors",
    )
    return with_columns(
        table.read(affected_months).unionByName(unchanged_df), change=_CHANGE_TYPE_EXPR
    )


def _upsert_months(daily_runs: DataFrame, table: PeriodPartitionedTable) -> list[int]:
    """Rewrite the month partitions that the new runs can affect, and return those months."""
    spark = daily_runs.sparkSession
    stored_ranges_df = table.read_summary("spans", _DATE_RANGE_SCHEMA)
    stored_dates_df = table.read_summary("dates", "date date")
    lazy_dfs = _sites(daily_runs, stored_ranges_df), _get_panel_dates(
        daily_runs, stored_dates_df
    )
    sites_df, dates_df = run_concurrently(
        spark, [partial(materialize, df) for df in lazy_dfs]
    )
    delivered_dates_df = dates_df.where("is_delivered").select("date")
    affected_months = table.periods_of(
        delivered_dates_df.union(
            _get_newly_covered_dates(sites_df, dates_df.select("date"))
        )
    )
    if affected_months:
        stored_series_df = pack_daily_series(
            to_single_day_runs(table.read(affected_months)), "placekey", "old"
        )
        joined_df = spread(sites_df, "placekey").join(
            stored_series_df.hint("merge"), "placekey", "left"
        )
        site_days_df = explode_series(
            joined_df,
            "span",
            dates_df.where(is_in(MONTH_PARTITION_EXPR, affected_months)).select("date"),
        )
        old_value = get_daily_value("old")
        new_value = get_daily_value("new")
        table.replace_periods(
            with_columns(
                site_days_df,
                visitors=f"greatest({old_value}, {new_value}, 0)",
                previous_visitors=old_value,
            ),
            spans=sites_df.selectExpr(
                "placekey",
                "span.first_date as stored_first",
                "span.last_date as stored_last",
            ),
            dates=dates_df.select("date"),
        )
    return affected_months


def _sites(daily_runs: DataFrame, stored_ranges_df: DataFrame) -> DataFrame:
    """Return each site's ``new`` series, its stored date range, and the ``span`` that covers both."""
    span = struct_of(
        first_date="least(stored_first, new.first_date)",
        last_date="greatest(stored_last, new.last_date)",
    )
    return with_columns(
        pack_daily_series(daily_runs, "placekey", "new").join(
            stored_ranges_df, "placekey", "full"
        ),
        span=span,
    )


def _get_panel_dates(daily_runs: DataFrame, stored_dates_df: DataFrame) -> DataFrame:
    """Return the distinct dates across all sites, with ``is_delivered`` flagging those in the current delivery."""
    dates_df = (
        get_run_dates(daily_runs)
        .selectExpr("date", "true as is_new")
        .union(stored_dates_df.selectExpr("date", "false"))
    )
    return aggregate_by(dates_df, ["date"], is_delivered="bool_or(is_new)")


def _get_newly_covered_dates(sites_df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Return the dates added to the start or end of any site's date range."""
    leading_range = struct_of(
        first_date="span.first_date",
        last_date="coalesce(date_sub(stored_first, 1), span.last_date)",
    )
    trailing_range = struct_of(
        first_date="date_add(stored_last, 1)", last_date="span.last_date"
    )
    added_ranges_df = sites_df.selectExpr(
        f"explode(array({leading_range}, {trailing_range})) as growth"
    ).distinct()
    return explode_series(added_ranges_df, "growth", dates_df).select("date")
