"""Queries for the gap-filled series, the flow tables and the three panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import datasets
from footfall.plans import flows, panels, visits
from footfall.plans.columns import SITE_DAY_KEYS, SITE_FLOW_COLUMNS
from footfall.plans.models import EVENT_DAYS
from footfall.queries.output import resolve_output_folder, write_and_return
from footfall.runtime import materialize
from footfall.study import Study


def daily_visits_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily visitors, zero-filling gaps between its first and last day."""
    study = Study(spark, data_dir)
    return visits.explode_daily_visits(study.daily_series, study.dates).select(
        *SITE_DAY_KEYS, "visitors"
    )


def weekly_stats_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's weekly measures, filling gaps between its first and last week."""
    return visits.fill_weekly_gaps(Study(spark, data_dir).weekly_stats)


def site_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly measures, with three dwell time buckets, for the weeks covered by each site's daily series."""
    study = Study(spark, data_dir)
    return visits.build_site_weeks(
        study.daily_series, study.dates, study.weekly_series, study.week_dates
    )


def capped_county_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly visitors per site and home county, capping each tract at its resident device count."""
    return Study(spark, data_dir).county_flows


def county_flow_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capped flows since 2019, zero-filling missing weeks for each site-county pair."""
    return Study(spark, data_dir).county_flow_grid


def state_flow_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uncapped visitor counts for every site, home state and week in the site's date range."""
    return flows.build_state_flow_grid(
        materialize(Study(spark, data_dir).origin_state_flows)
    )


def site_flow_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly in-state and out-of-state visitors for each eligible site."""
    study = Study(spark, data_dir)
    return (
        study.days_of(study.roster_lookup)
        .where("in_state is not null")
        .select(*SITE_DAY_KEYS, *SITE_FLOW_COLUMNS)
    )


def state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-state, inbound and outbound visitor flows per state and week."""
    return Study(spark, data_dir).storing("origin_state_flows").state_flows


def site_day_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the main panel: daily visits with weekly measures, visitor origins, state policy and case rates."""
    return write_and_return(
        datasets.SITE_PANEL, Study(spark, data_dir).site_day_panel, output_dir
    )


def sorted_panel_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the main panel sorted by event time.

    Return each row's position and whether a range scan of the event window includes it.
    """
    store = datasets.EVENT_ORDERED_PANEL
    output_path = resolve_output_folder(spark, output_dir)
    study = Study(spark, data_dir)
    with study.sized_by_feeds():
        narrow_panel, add_remaining_columns = study.slim_site_panel(store.keys)
        store.write(narrow_panel, output_path, complete=add_remaining_columns)
    window_positions = store.positions(spark, output_path, [-EVENT_DAYS], [EVENT_DAYS])
    in_range_expr = f"position >= {window_positions.start} and position < {window_positions.stop} as in_range"
    sorted_panel = store.read(spark, output_path, position="position")
    return sorted_panel.selectExpr(
        *SITE_DAY_KEYS, "relative_time_elective", "visitors", "position", in_range_expr
    )


def state_day_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the site panel to state level and add interstate flows."""
    study = Study(spark, data_dir).storing("origin_state_flows")
    return write_and_return(datasets.STATE_PANEL, study.state_day_panel, output_dir)


def origin_week_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return visitors per site, home county and week, with origin case data and destination policy."""
    return write_and_return(
        datasets.ORIGIN_PANEL, Study(spark, data_dir).origin_week_panel, output_dir
    )


def state_totals_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly state totals, skipping and counting site-level nulls instead of propagating them."""
    return panels.aggregate_state_weeks_skip_nulls(Study(spark, data_dir).site_days)
