"""Gap-filled daily and weekly time series for each site.

The vendor omits periods with no visits, so gaps within a site's date range are treated as zero. Dates
missing for all sites are gaps in the feed itself and are not filled. Restated values are deduplicated
by taking the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.literals import Sql, alias_expressions
from footfall.functions.numeric import or_zero, row_sum
from footfall.operators.relational import with_columns
from footfall.operators.series import (
    get_daily_value,
    flag_dates,
    pack_daily_series,
    pack_period_series,
    get_period_value,
    explode_series,
)
from footfall.plans.columns import (
    SITE_DAY_KEYS,
    WEEKLY_COUNT_COLUMNS,
    WEEKLY_MEDIAN_COLUMNS,
)
from footfall.plans.extracts import WEEKLY_MEASURES

# Maps each weekly count column in the panels to the feed columns summed to produce it.
WEEKLY_COUNT_PARTS = {
    "weekly_visit_counts": ("raw_visit_counts",),
    "weekly_visitor_counts": ("raw_visitor_counts",),
    "visitors_dur_1h": (
        "visitors_dur_lt5",
        "visitors_dur_5_10",
        "visitors_dur_11_20",
        "visitors_dur_21_60",
    ),
    "visitors_dur_1_4h": ("visitors_dur_61_120", "visitors_dur_121_240"),
    "visitors_dur_4h": ("visitors_dur_gt240",),
}


def daily_series(daily_runs: DataFrame) -> DataFrame:
    """Return one row per site, with its visitor counts packed into the ``daily`` series column."""
    return pack_daily_series(daily_runs, "placekey", "daily")


def explode_daily_visits(series: DataFrame, dates: DataFrame) -> DataFrame:
    """Explode the ``daily`` series into one row per ``date``, filling missing ``visitors`` with 0."""
    return with_columns(
        explode_series(series, "daily", dates),
        visitors=or_zero(get_daily_value("daily")),
    ).drop("daily")


def week_dates(weekly_stats: DataFrame) -> DataFrame:
    """Return the distinct week start dates across all sites."""
    return weekly_stats.select("date").distinct()


def fill_weekly_gaps(weekly_stats: DataFrame) -> DataFrame:
    """Return the raw feed measures for every week in each site's date range, with gaps filled."""
    series = pack_period_series(
        weekly_stats,
        "placekey",
        "weekly",
        {name: f"max({name})" for name in WEEKLY_MEASURES},
    )
    measures = {name: _weekly_value_expr(name) for name in WEEKLY_MEASURES}
    return explode_series(series, "weekly", week_dates(weekly_stats)).selectExpr(
        *SITE_DAY_KEYS, *alias_expressions(measures)
    )


def weekly_series(weekly_stats: DataFrame, date_filter: Sql = "true") -> DataFrame:
    """Pack the panel measures into one ``weekly`` series per site, for dates matching ``date_filter``."""
    counts = {
        name: row_sum(or_zero(f"max({col})") for col in source_cols)
        for name, source_cols in WEEKLY_COUNT_PARTS.items()
    }
    medians = {name: f"max({name})" for name in WEEKLY_MEDIAN_COLUMNS}
    return pack_period_series(
        weekly_stats, "placekey", "weekly", counts | medians, date_filter
    )


def with_weekly_measures(site_days: DataFrame, week_starts: DataFrame) -> DataFrame:
    """Add the measures from the ``weekly`` series on week start dates, leaving them null on other days.

    Outside the date range of a site's weekly series, counts are zero and distance and dwell time are null.
    """
    counts = {
        name: or_zero(get_period_value("weekly", name)) for name in WEEKLY_COUNT_COLUMNS
    }
    medians = {name: _weekly_value_expr(name) for name in WEEKLY_MEDIAN_COLUMNS}
    measures = {
        name: f"if(starts_week, {expr}, null)"
        for name, expr in (counts | medians).items()
    }
    return with_columns(
        flag_dates(site_days, week_starts, "starts_week"), **measures
    ).drop("weekly")


def build_site_weeks(
    daily: DataFrame, dates: DataFrame, weekly: DataFrame, week_starts: DataFrame
) -> DataFrame:
    """Return weekly measures for the weeks whose start date falls within each site's daily series."""
    site_days = explode_series(
        daily.join(weekly.hint("merge"), "placekey", "left"), "daily", dates
    )
    site_weeks = with_weekly_measures(site_days, week_starts).where("starts_week")
    return site_weeks.selectExpr(
        *SITE_DAY_KEYS, *WEEKLY_COUNT_COLUMNS, *WEEKLY_MEDIAN_COLUMNS
    )


def _weekly_value_expr(measure: str) -> Sql:
    """Build the lookup expression for a measure. Weeks with no visitors get null for distance and 0 otherwise."""
    return get_period_value(
        "weekly", measure, gap="null" if measure == "distance_from_home" else "0"
    )
