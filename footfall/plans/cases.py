"""Population and case rates by county and state, derived from the wide cumulative cases table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from footfall.functions.aggregates import strict_sum
from footfall.functions.geocodes import COUNTY, is_in_states
from footfall.functions.literals import Sql, array_of
from footfall.operators.relational import with_columns, aggregate_by

# Placeholder county code for cases that a state has not allocated to a county.
UNALLOCATED_COUNTY_FIPS = "0"
RATE_POPULATION_BASE = 100_000
MOVING_AVERAGE_DAYS = 7

_DATE_COLUMN_RE = re.compile(r"d[0-9]{4}_[0-9]{2}_[0-9]{2}")
_KEY_COLUMNS = ("state_fips", "county_fips", "date")
_TOTAL_COLUMNS = ("cum_cases", "day_before", "week_before", "pop")


def get_date_columns(county_cases: DataFrame) -> list[str]:
    """Return the column names matching ``dYYYY_MM_DD``, sorted by date."""
    return sorted(
        name for name in county_cases.columns if _DATE_COLUMN_RE.fullmatch(name)
    )


def county_population(county_cases: DataFrame) -> DataFrame:
    """Return ``pop`` for each county in the US states with a non-null population."""
    return _select_reported_rows(county_cases).where("county_fips is not null")


def state_population(county_cases: DataFrame) -> DataFrame:
    """Sum ``pop`` by state, including the unallocated row."""
    return aggregate_by(
        _select_reported_rows(county_cases), ["state_fips"], pop="sum(pop)"
    )


def compute_area_population(county_cases: DataFrame) -> DataFrame:
    """Return ``pop`` for each county and state. State rows have a null ``county_fips``."""
    return county_population(county_cases).unionByName(
        state_population(county_cases), allowMissingColumns=True
    )


def compute_case_counts(county_cases: DataFrame) -> DataFrame:
    """Cumulative cases per county and day, and state totals under a null county."""
    return _union_county_and_state_days(county_cases).selectExpr(
        *_KEY_COLUMNS, "cum_cases", "pop"
    )


def compute_case_rates(county_cases: DataFrame) -> DataFrame:
    """Compute daily cumulative, new and seven-day average cases per 100,000 residents for counties and states."""
    return _compute_rates(_union_county_and_state_days(county_cases))


def county_rates(county_cases: DataFrame) -> DataFrame:
    """Return the county rows of :func:`compute_case_rates`, deduplicated so Spark can infer that the keys are unique.

    This lets the optimizer eliminate the join from a plan that uses none of the rate columns.
    """
    return _compute_rates(
        _unpivot_daily_cases(county_cases).where("county_fips is not null")
    ).dropDuplicates(list(_KEY_COLUMNS))


def state_rates(county_cases: DataFrame) -> DataFrame:
    """Return the state rows of :func:`compute_case_rates`."""
    return _compute_rates(_aggregate_state_totals(_unpivot_daily_cases(county_cases)))


def _select_reported_rows(county_cases: DataFrame, *extra_exprs: Sql) -> DataFrame:
    county_expr = f"if(county_fips = '{UNALLOCATED_COUNTY_FIPS}', null, lpad(county_fips, {COUNTY}, '0')) as county_fips"
    reported_df = county_cases.where(
        f"{is_in_states('state_fips')} and population is not null"
    )
    return reported_df.selectExpr(
        "state_fips", county_expr, "population as pop", *extra_exprs
    )


def _unpivot_daily_cases(county_cases: DataFrame) -> DataFrame:
    """Unpivot to daily rows with the totals lagged by one and seven days (0 before the series starts).

    Each wide row holds its whole series, so the lags are array lookups and need no window function.
    """
    date_columns = get_date_columns(county_cases)
    dates = " ".join(name[1:].replace("_", "-") for name in date_columns)
    series_df = _select_reported_rows(
        county_cases, f"{array_of(date_columns)} as totals"
    )
    return series_df.selectExpr(
        "*", "posexplode_outer(totals) as (position, cum_cases)"
    ).selectExpr(
        "state_fips",
        "county_fips",
        f"cast(split('{dates}', ' ') as array<date>)[position] as date",
        "cum_cases",
        "if(position < 1, 0, get(totals, position - 1)) as day_before",
        f"if(position < {MOVING_AVERAGE_DAYS}, 0, get(totals, position - {MOVING_AVERAGE_DAYS})) as week_before",
        "pop",
    )


def _aggregate_state_totals(daily_cases: DataFrame) -> DataFrame:
    totals_df = aggregate_by(
        daily_cases,
        ["state_fips", "date"],
        **{name: strict_sum(name) for name in _TOTAL_COLUMNS},
    )
    return with_columns(totals_df, county_fips="string(null)")


def _union_county_and_state_days(county_cases: DataFrame) -> DataFrame:
    daily_cases = _unpivot_daily_cases(county_cases)
    return daily_cases.where("county_fips is not null").unionByName(
        _aggregate_state_totals(daily_cases)
    )


def _compute_rates(daily_cases: DataFrame) -> DataFrame:
    count_exprs = {
        "cum_cases_per100k": "cum_cases",
        "new_cases_per100k": "cum_cases - day_before",
        "new7_cases_per100k": f"(cum_cases - week_before) / {MOVING_AVERAGE_DAYS}",
    }
    rate_exprs = (
        f"try_divide(double({expr}) * {RATE_POPULATION_BASE}, pop) as {name}"
        for name, expr in count_exprs.items()
    )
    return daily_cases.selectExpr(*_KEY_COLUMNS, *rate_exprs)
