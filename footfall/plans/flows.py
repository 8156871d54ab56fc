"""Weekly visitor flows to each site, by home county and home state.

The feed can be heavily skewed toward a single site. Every plan therefore aggregates by site, origin and
week first, which distributes that site across many keys and reduces it to at most one row per origin and week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from footfall.functions.aggregates import collect_map, strict_sum, sum_if
from footfall.functions.geocodes import COUNTY, STATE, is_domestic, parent_code
from footfall.functions.literals import Sql, literal, struct_of
from footfall.functions.numeric import or_zero, strict_least
from footfall.operators.relational import with_columns, aggregate_by
from footfall.operators.reshape import explode_over_axis, to_array_subquery
from footfall.operators.series import (
    flag_dates,
    pack_period_series,
    get_period_value,
    explode_series,
)
from footfall.plans.columns import SITE_FLOW_COLUMNS, STATE_DAY_KEYS, STATE_FLOW_COLUMNS
from footfall.runtime import materialize, spread

ORIGIN_PANEL_START = date(2019, 1, 1)

_TRACT_COLUMN = "origin_census_tract"


def filter_domestic_flows(tract_visits: DataFrame) -> DataFrame:
    """Filter to flows from known domestic tracts and add ``origin_state``."""
    return with_columns(
        tract_visits.where(is_domestic(_TRACT_COLUMN)),
        origin_state=parent_code(_TRACT_COLUMN, STATE),
    )


def capped_county_flows(
    tract_visits: DataFrame, tract_devices: DataFrame, copies: Sql = "1"
) -> DataFrame:
    """Sum visitors by site, home county and week, capping each tract's count at its resident device count.

    Small counts are reported as 4, which can exceed the tract's device count. Flows with no matching
    device row for their tract and week are dropped, and a null in either count makes the county sum null.
    ``copies`` is the number of duplicate flows each row represents. Pass ``tract_devices`` as a materialized
    table: adaptive query execution splits a skewed tract only if neither side of the join is still aggregating.
    """
    capped_df = with_columns(
        filter_domestic_flows(tract_visits).join(
            tract_devices.withColumnRenamed("census_tract", _TRACT_COLUMN),
            [_TRACT_COLUMN, "date"],
        ),
        county_fips=parent_code(_TRACT_COLUMN, COUNTY),
        capped=f"{strict_least('visitor_count', 'number_devices_residing')} * {copies}",
    )
    return aggregate_by(
        capped_df,
        ["placekey", "county_fips", "date"],
        visitor_count=strict_sum("capped"),
    )


def county_flow_grid(
    county_flows: DataFrame, start_date: date = ORIGIN_PANEL_START
) -> DataFrame:
    """Build a zero-filled weekly grid from ``start_date`` for each (site, home county) pair seen since then."""
    pair_keys = ["placekey", "county_fips"]
    recent_df = materialize(county_flows.where(f"date >= {literal(start_date)}"))
    pairs_df = aggregate_by(
        spread(recent_df, *pair_keys),
        pair_keys,
        counts=collect_map("date", "visitor_count"),
    )
    weekly_df = explode_over_axis(pairs_df, _select_distinct(recent_df, "date"))
    return weekly_df.selectExpr(
        *pair_keys, "date", f"{or_zero('counts[date]')} as visitor_count"
    )


def origin_state_flows(tract_visits: DataFrame) -> DataFrame:
    """Sum uncapped visitors by site, home state and week. The sum is 0 if any count is null."""
    keys = ["placekey", "origin_state", "date"]
    return aggregate_by(
        filter_domestic_flows(tract_visits),
        keys,
        visitor_count=or_zero(strict_sum("visitor_count")),
    )


def build_state_flow_grid(origin_flows: DataFrame) -> DataFrame:
    """Zero-fill materialized :func:`origin_state_flows` for missing home states and weeks in each site's date range."""
    series_df = pack_period_series(
        origin_flows,
        "placekey",
        "flows",
        {"counts": collect_map("origin_state", "visitor_count")},
    )
    weekly_df = explode_series(
        series_df, "flows", _select_distinct(origin_flows, "date")
    )
    sparse_df = weekly_df.selectExpr(
        "placekey", "date", f"{get_period_value('flows', 'counts')} as counts"
    )
    dense_df = explode_over_axis(
        sparse_df, _select_distinct(origin_flows, "origin_state")
    )
    return dense_df.selectExpr(
        "placekey",
        "origin_state",
        "date",
        f"{or_zero('counts[origin_state]')} as visitor_count",
    )


def flow_series(
    origin_flows: DataFrame, roster: DataFrame, condition: Sql = "true"
) -> DataFrame:
    """Return one row per site with a ``flows`` series of in-state and out-of-state visitors.

    Sites missing from the roster are kept because their weeks still count toward the feed's set of weeks.
    """
    joined_df = origin_flows.join(
        roster.select("placekey", "state_fips"), "placekey", "left"
    )
    aggregations = {
        "in_state": sum_if("origin_state = state_fips", "visitor_count"),
        "out_state": sum_if("origin_state != state_fips", "visitor_count"),
    }
    return pack_period_series(joined_df, "placekey", "flows", aggregations, condition)


def with_flow_split(site_days: DataFrame, flow_dates: DataFrame) -> DataFrame:
    """Unpack ``flows`` into in-state and out-of-state counts on week start dates shared by the weekly and flow feeds."""
    count_exprs = {
        name: get_period_value("flows", name, gap="0") for name in SITE_FLOW_COLUMNS
    }
    flow_exprs = {
        name: f"if(starts_week and has_flows, {expr}, null)"
        for name, expr in count_exprs.items()
    }
    return with_columns(
        flag_dates(site_days, flow_dates, "has_flows"), **flow_exprs
    ).drop("flows", "has_flows")


def state_flows(origin_flows: DataFrame, roster: DataFrame) -> DataFrame:
    """Sum within-state, inbound and outbound visitors by state and week.

    A destination state has a row for each week in the flow date range of any of its sites, and a home
    state for each week in the range of any site. Zeros do not affect the sums, so they are filled per state
    rather than per site. ``origin_flows`` is read several times and should be materialized.
    """
    roster_flows = origin_flows.join(
        roster.select("placekey", "state_fips"), "placekey"
    )
    # Count each flow once for its destination state and once for its origin state.
    within_state, cross_state = (
        f"if(origin_state {op} state_fips, visitor_count, 0)" for op in ("=", "!=")
    )
    stack_expr = f"stack(2, state_fips, {within_state}, {cross_state}, 0L, origin_state, 0L, 0L, {cross_state})"
    counts_df = roster_flows.selectExpr(
        "date", f"{stack_expr} as (state_fips, {', '.join(STATE_FLOW_COLUMNS)})"
    )
    counts_df = counts_df.unionByName(
        _get_reported_states(roster_flows, origin_flows), allowMissingColumns=True
    )
    return aggregate_by(
        counts_df,
        STATE_DAY_KEYS,
        **{name: or_zero(f"sum({name})") for name in STATE_FLOW_COLUMNS},
    )


def _get_reported_states(roster_flows: DataFrame, origin_flows: DataFrame) -> DataFrame:
    """For each week in any site's date range, return the states of those sites and every home state in the feed."""
    date_range_expr = struct_of(first_date="min(date)", last_date="max(date)")
    date_ranges_df = (
        aggregate_by(roster_flows, ["placekey", "state_fips"], span=date_range_expr)
        .drop("placekey")
        .distinct()
    )
    weekly_df = aggregate_by(
        explode_series(date_ranges_df, "span", _select_distinct(origin_flows, "date")),
        ["date"],
        hosts="collect_set(state_fips)",
    )
    weekly_df = weekly_df.withColumn(
        "homes", to_array_subquery(_select_distinct(origin_flows, "origin_state"))
    )
    return weekly_df.selectExpr(
        "explode(array_union(hosts, homes)) as state_fips", "date"
    )


def _select_distinct(flows: DataFrame, column: str) -> DataFrame:
    return flows.select(column).distinct()
