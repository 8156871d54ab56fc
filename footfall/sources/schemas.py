"""Explicit input schemas, so that reads skip schema inference and codes remain strings."""

from __future__ import annotations

from collections.abc import Iterable

SOURCE_FILE = "source_file"

DAY_COLUMNS = tuple(f"visits_by_day{offset}" for offset in range(31))
DWELL_COLUMNS = tuple(
    f"visitors_dur_{minutes}"
    for minutes in ("lt5", "5_10", "11_20", "21_60", "61_120", "121_240", "gt240")
)


def format_schema_fields(names: Iterable[str], data_type: str) -> str:
    """Return a DDL schema string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


FACILITIES = (
    "placekey string, facility_name string, region_code string, naics_code int, "
    "provides_service string, offers_medication string, offers_surgical string, notes string"
)
PLACES = "placekey string, location_name string, latitude double, longitude double"
COUNTIES = (
    "geoid string, county_name string, state_code string, postal string, state_name string, "
    "rings array<array<struct<x: double, y: double>>>"
)
STATE_POLICIES = (
    "state_name string, elective_start string, elective_end string, stay_home_start string, stay_home_end string, "
    "nonessential_start string, nonessential_end string, stance_score int, "
    "ban_intervals array<struct<coding: string, first_date: date, last_date: date, in_force: int>>"
)
REPORT_PAGES = "page_id bigint, url string, html string"

# Schemas of the raw feed files. The corresponding tables also have a ``source_file`` column.
MONTHLY_PATTERNS = (
    "placekey string, start_date date, raw_visit_counts bigint, raw_visitor_counts bigint, "
    + format_schema_fields(DAY_COLUMNS, "bigint")
)
WEEKLY_PATTERNS = (
    "placekey string, start_date date, raw_visit_counts bigint, raw_visitor_counts bigint, "
    "distance_from_home double, median_dwell double, "
    + format_schema_fields(DWELL_COLUMNS, "bigint")
)
ORIGIN_FLOWS = "placekey string, origin_code string, visitor_count bigint"
HOME_PANEL = (
    "census_block_group string, date_range_start timestamp_ntz, iso_country_code string, "
    "number_devices_residing bigint"
)
DEVICE_COVERAGE = (
    "region_code string, cal_year int, cal_month int, cal_day int, iso_country_code string, "
    "total_visits bigint, total_devices_seen bigint"
)
LABOR_SERIES = (
    "series_id string, obs_year int, period_code string, obs_value string, footnote_codes string, "
    "area_type_code string, area_code string, measure_code string"
)


def with_source_file(schema: str) -> str:
    """Append ``source_file`` to a feed's file schema to get its table schema."""
    return f"{schema}, {SOURCE_FILE} string"
