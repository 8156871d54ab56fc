"""Device panel size: devices seen per state and day, and resident devices per area."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import (
    date_from_parts,
    parse_filename_date,
    epi_week_columns,
)
from footfall.functions.geocodes import COUNTY, TRACT, is_in_states, parent_code
from footfall.functions.literals import Sql, literal, alias_expressions
from footfall.operators.relational import (
    with_columns,
    with_column_drop_nulls,
    aggregate_by,
)
from footfall.plans.columns import STATE_DAY_KEYS
from footfall.sources.feeds import SIDE_FILE_DATES
from footfall.sources.schemas import SOURCE_FILE

COUNTRY_CODE = "US"
TOTALS_CUTOFF_DATE = date(2022, 1, 1)

_COUNTRY_FILTER = f"iso_country_code = '{COUNTRY_CODE}'"
_TOTAL_COLUMNS = ("total_visits", "total_devices_seen")

# Inclusive range of file name dates used to select the supplementary files.
FileDateRange = tuple[date, date]


def coverage_table(
    device_coverage: DataFrame,
    states: DataFrame,
    file_dates: FileDateRange = SIDE_FILE_DATES,
) -> DataFrame:
    """Return visits and devices seen per state and day, keeping the maximum of any restated values."""
    df = with_columns(
        _filter_to_expected_files(device_coverage, _COUNTRY_FILTER, file_dates),
        region_code="upper(region_code)",
    )
    df = df.join(F.broadcast(states.where(is_in_states("state_fips"))), "region_code")
    df = with_column_drop_nulls(
        df, "date", date_from_parts("cal_year", "cal_month", "cal_day")
    )
    daily_df = aggregate_by(
        df, STATE_DAY_KEYS, **{name: f"max({name})" for name in _TOTAL_COLUMNS}
    )
    return daily_df.selectExpr(
        *STATE_DAY_KEYS, *alias_expressions(epi_week_columns("date")), *_TOTAL_COLUMNS
    )


def compute_device_scale(coverage: DataFrame, state_population: DataFrame) -> DataFrame:
    """Compute ``rescale``, the ratio of residents to devices seen, per state and day."""
    joined_df = coverage.join(F.broadcast(state_population), "state_fips", "left")
    return joined_df.selectExpr(
        *STATE_DAY_KEYS,
        "pop",
        *_TOTAL_COLUMNS,
        "try_divide(pop, total_devices_seen) as rescale",
    )


def coverage_totals(
    device_scale: DataFrame, cutoff_date: date = TOTALS_CUTOFF_DATE
) -> DataFrame:
    """Compute national daily totals of devices seen, visits and population-scaled visits."""
    return aggregate_by(
        device_scale.where(f"date < {literal(cutoff_date)}"),
        ["date"],
        states="count(*)",
        total_devices_seen="sum(total_devices_seen)",
        total_visits="sum(total_visits)",
        scaled_visits="sum(total_visits * rescale)",
    )


def county_devices(
    home_panel: DataFrame, file_dates: FileDateRange = SIDE_FILE_DATES
) -> DataFrame:
    """Sum resident devices by county and week."""
    return _sum_devices(
        _select_residents(
            home_panel, _COUNTRY_FILTER, COUNTY, "county_fips", file_dates
        ),
        "county_fips",
    )


def select_tract_residents(
    home_panel: DataFrame, file_dates: FileDateRange = SIDE_FILE_DATES
) -> DataFrame:
    """Select unaggregated device counts for block groups in the US states, labelled by tract and week."""
    return _select_residents(
        home_panel,
        is_in_states("census_block_group"),
        TRACT,
        "census_tract",
        file_dates,
    )


def tract_devices(
    home_panel: DataFrame, file_dates: FileDateRange = SIDE_FILE_DATES
) -> DataFrame:
    """Sum resident devices in the US states by tract and week."""
    return _sum_devices(select_tract_residents(home_panel, file_dates), "census_tract")


def _select_residents(
    home_panel: DataFrame,
    condition: Sql,
    geo_level: int,
    area_column: str,
    file_dates: FileDateRange,
) -> DataFrame:
    return _filter_to_expected_files(home_panel, condition, file_dates).selectExpr(
        f"{parent_code('census_block_group', geo_level)} as {area_column}",
        "date(date_range_start) as date",
        "number_devices_residing",
    )


def _sum_devices(resident_devices: DataFrame, area_column: str) -> DataFrame:
    return aggregate_by(
        resident_devices,
        [area_column, "date"],
        number_devices_residing="sum(number_devices_residing)",
    )


def _filter_to_expected_files(
    df: DataFrame, condition: Sql, file_dates: FileDateRange
) -> DataFrame:
    dated_df = with_column_drop_nulls(
        df.where(condition), "file_date", parse_filename_date(SOURCE_FILE)
    )
    return dated_df.where(
        f"file_date between {literal(file_dates[0])} and {literal(file_dates[1])}"
    )
