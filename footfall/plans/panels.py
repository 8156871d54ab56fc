"""The three analytic panels: site by day, state by day, and site by home county by week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import strict_sum, weighted_mean
from footfall.functions.literals import Sql, struct_of
from footfall.functions.numeric import or_zero
from footfall.operators.relational import aggregate_by
from footfall.operators.series import get_period_dates, explode_series
from footfall.plans.columns import (
    CALENDAR_COLUMNS,
    POLICY_COLUMNS,
    CASE_RATE_COLUMNS,
    SITE_DAY_KEYS,
    SITE_ATTRIBUTE_COLUMNS,
    STATE_DAY_KEYS,
    STATE_FLOW_COLUMNS,
    VISIT_COUNT_COLUMNS,
    VISIT_COLUMNS,
)
from footfall.plans.flows import with_flow_split
from footfall.plans.visits import explode_daily_visits, with_weekly_measures
from footfall.runtime import spread

# Weight column for each site-level median when averaging to the state level.
MEDIAN_WEIGHTS = {
    "distance_from_home": "weekly_visitor_counts",
    "median_dwell": "weekly_visit_counts",
}

_RATES_OR_ZERO = tuple(f"{or_zero(name)} as {name}" for name in CASE_RATE_COLUMNS)


def site_days(
    sites: DataFrame,
    daily: DataFrame,
    dates: DataFrame,
    weekly: DataFrame,
    week_dates: DataFrame,
    flows: DataFrame,
) -> DataFrame:
    """Return one row per site and day of its daily series, with all visit measures and the ``sites`` columns.

    The three series are joined by site before being exploded; newly packed series are already
    partitioned by the join key. Spark prunes the weekly or flow feed from the plan if none of its
    measures is selected.
    """
    packed_df = spread(daily, "placekey")
    for series in (weekly, flows):
        packed_df = packed_df.join(
            spread(series, "placekey").hint("merge"), "placekey", "left"
        )
    exploded_df = explode_daily_visits(packed_df.join(sites, "placekey"), dates)
    exploded_df = with_weekly_measures(exploded_df, week_dates)
    return with_flow_split(exploded_df, get_period_dates(flows, "flows"))


def site_day_panel(
    site_days: DataFrame, calendar: DataFrame, county_rates: DataFrame
) -> DataFrame:
    """Join the located sites' daily and weekly measures to state policy and county case rates.

    Case rates are joined on both state and county, so they default to 0 for a site whose county is
    outside its listed state. They are also 0 before the first case report.
    """
    return with_county_rates(
        site_days.join(F.broadcast(calendar), STATE_DAY_KEYS), county_rates
    )


def with_county_rates(policy_days: DataFrame, county_rates: DataFrame) -> DataFrame:
    """Build the site panel by adding county case rates to site-day rows with calendar and policy columns."""
    site_cols = ("state_fips", "county_fips", "pop")
    joined_df = policy_days.join(
        county_rates, ["state_fips", "county_fips", "date"], "left"
    )
    return joined_df.selectExpr(
        *SITE_DAY_KEYS,
        *site_cols,
        *VISIT_COLUMNS,
        *CALENDAR_COLUMNS,
        *POLICY_COLUMNS,
        *_RATES_OR_ZERO,
        *SITE_ATTRIBUTE_COLUMNS,
    )


def with_lookup_columns(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add the other columns of a small ``lookup_df`` using a null-safe broadcast inner join on the shared columns."""
    key_aliases = {name: f"_{name}" for name in lookup_df.columns if name in df.columns}
    join_condition = F.expr(
        " and ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(
        F.broadcast(lookup_df.withColumnsRenamed(key_aliases)), join_condition
    ).drop(*key_aliases.values())


def state_day_panel(
    site_days: DataFrame,
    calendar: DataFrame,
    state_flows: DataFrame,
    state_rates: DataFrame,
    state_population: DataFrame,
) -> DataFrame:
    """Aggregate site measures by state and day. A null for any site makes the state's value null."""
    sum_exprs = {name: strict_sum(name) for name in VISIT_COUNT_COLUMNS}
    return (
        aggregate_by(
            site_days,
            STATE_DAY_KEYS,
            **sum_exprs,
            **_weighted_median_mean_exprs(skip_nulls=False),
        )
        .join(F.broadcast(calendar), STATE_DAY_KEYS)
        .join(F.broadcast(state_flows), STATE_DAY_KEYS, "left")
        .join(F.broadcast(state_rates), STATE_DAY_KEYS, "left")
        .join(F.broadcast(state_population), "state_fips", "left")
        .selectExpr(
            *STATE_DAY_KEYS,
            "pop",
            *VISIT_COLUMNS,
            *STATE_FLOW_COLUMNS,
            *CALENDAR_COLUMNS,
            *POLICY_COLUMNS,
            *_RATES_OR_ZERO,
        )
    )


def state_days(sites: DataFrame, daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Derive the state panel's keys from the sites' date ranges without exploding each site into daily rows."""
    date_range_expr = struct_of(
        first_date="daily.first_date", last_date="daily.last_date"
    )
    state_date_ranges = (
        daily.join(sites, "placekey")
        .selectExpr("state_fips", f"{date_range_expr} as span")
        .distinct()
    )
    return (
        explode_series(state_date_ranges, "span", dates)
        .select(STATE_DAY_KEYS)
        .distinct()
    )


def aggregate_state_weeks_skip_nulls(site_days: DataFrame) -> DataFrame:
    """Aggregate site measures by state and week, ignoring nulls, and count the sites with missing values."""
    return aggregate_by(
        site_days.where("starts_week"),
        STATE_DAY_KEYS,
        sites="count(*)",
        in_state="sum(in_state)",
        out_state="sum(out_state)",
        **_weighted_median_mean_exprs(skip_nulls=True),
        sites_without_flows="count_if(in_state is null)",
        sites_without_distance="count_if(distance_from_home is null)",
    )


def origin_week_panel(
    flow_grid: DataFrame,
    roster: DataFrame,
    calendar: DataFrame,
    county_population: DataFrame,
    county_rates: DataFrame,
) -> DataFrame:
    """Join weekly flows to the origin county's population and case rates and the site's state policy."""
    key_exprs = ("placekey", "county_fips as home_county_fips", "date")
    return (
        flow_grid.join(F.broadcast(county_population.drop("state_fips")), "county_fips")
        .join(county_rates.drop("state_fips"), ["county_fips", "date"], "left")
        .join(roster, "placekey")
        .join(F.broadcast(calendar), STATE_DAY_KEYS)
        .selectExpr(
            *key_exprs,
            "visitor_count",
            "pop",
            *_RATES_OR_ZERO,
            "state_fips",
            *CALENDAR_COLUMNS,
            *POLICY_COLUMNS,
            *SITE_ATTRIBUTE_COLUMNS,
        )
    )


def _weighted_median_mean_exprs(*, skip_nulls: bool) -> dict[str, Sql]:
    return {
        name: weighted_mean(name, weight, skip_nulls=skip_nulls)
        for name, weight in MEDIAN_WEIGHTS.items()
    }
