"""Definitions and schemas of the datasets shared between jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.plans.columns import (
    POLICY_COLUMNS,
    CASE_RATE_COLUMNS,
    SITE_FLOW_COLUMNS,
    STATE_FLOW_COLUMNS,
    WEEKLY_COUNT_COLUMNS,
    WEEKLY_MEDIAN_COLUMNS,
)
from footfall.runtime import run_concurrently
from footfall.sources.ordered import SortedDataset
from footfall.sources.schemas import DWELL_COLUMNS, format_schema_fields
from footfall.sources.store import CsvDataset

_SITE_COUNT_FIELDS = (
    "placekey string, date date, raw_visit_counts bigint, raw_visitor_counts bigint"
)
_MEDIAN_FIELDS = format_schema_fields(WEEKLY_MEDIAN_COLUMNS, "double")
_VISIT_FIELDS = f"visitors bigint, {format_schema_fields(WEEKLY_COUNT_COLUMNS, 'bigint')}, {_MEDIAN_FIELDS}, {format_schema_fields(SITE_FLOW_COLUMNS, 'bigint')}"
_POLICY_FIELDS = f"eyear int, eweek int, dow int, year20 int, holiday int, cf_date date, {format_schema_fields(POLICY_COLUMNS, 'int')}"
_RATE_FIELDS = format_schema_fields(CASE_RATE_COLUMNS, "double")
_SITE_ATTRIBUTE_FIELDS = (
    "region_code string, naics_code int, medication_site int, surgical_site int"
)

# Compress the datasets that scale with the number of sites: as plain text they would be many times larger than their source feeds.
DAILY_VISITS = CsvDataset(
    "daily_visits", f"{_SITE_COUNT_FIELDS}, visitors bigint", compression="gzip"
)
WEEKLY_STATS = CsvDataset(
    "weekly_patterns_stats",
    f"{_SITE_COUNT_FIELDS}, {_MEDIAN_FIELDS}, {format_schema_fields(DWELL_COLUMNS, 'bigint')}",
    compression="gzip",
)
TRACT_VISITS = CsvDataset(
    "weekly_tract_visits",
    "placekey string, origin_census_tract string, visitor_count bigint, date date",
    compression="gzip",
)
BLOCK_GROUP_VISITS = CsvDataset(
    "weekly_cbgs_visits",
    "placekey string, origin_block_group string, visitor_count bigint, date date",
    compression="gzip",
)
EXTRACTS = (DAILY_VISITS, WEEKLY_STATS, TRACT_VISITS, BLOCK_GROUP_VISITS)

COVERAGE = CsvDataset(
    "consol_normalization",
    "state_fips string, date date, eyear int, eweek int, dow int, total_visits bigint, total_devices_seen bigint",
    compression="gzip",
)
SITE_PANEL = CsvDataset(
    "combined_analytic",
    "placekey string, date date, state_fips string, county_fips string, pop bigint, "
    f"{_VISIT_FIELDS}, {_POLICY_FIELDS}, {_RATE_FIELDS}, {_SITE_ATTRIBUTE_FIELDS}",
    compression="gzip",
    by_month=True,
)
STATE_PANEL = CsvDataset(
    "state_analytic",
    f"state_fips string, date date, pop bigint, {_VISIT_FIELDS}, {format_schema_fields(STATE_FLOW_COLUMNS, 'bigint')}, {_POLICY_FIELDS}, {_RATE_FIELDS}",
)
ORIGIN_PANEL = CsvDataset(
    "county_analytic",
    "placekey string, home_county_fips string, date date, visitor_count bigint, pop bigint, "
    f"{_RATE_FIELDS}, state_fips string, {_POLICY_FIELDS}, {_SITE_ATTRIBUTE_FIELDS}",
    compression="gzip",
    by_month=True,
)
COUNTY_DEVICES = CsvDataset(
    "county_home_panel_summaries",
    "county_fips string, date date, number_devices_residing bigint",
)
PANELS = (COVERAGE, SITE_PANEL, STATE_PANEL, ORIGIN_PANEL, COUNTY_DEVICES)

# The site panel sorted by event time, so that an event study reads only the days it needs.
EVENT_ORDERED_PANEL = SortedDataset(
    "site_days_by_event_time", ("relative_time_elective", "placekey", "date")
)

# For each dataset's summary: the key column to count distinct values of, and the measure column to sum.
_SUMMARY_COLUMNS = {
    DAILY_VISITS: ("placekey", "visitors"),
    WEEKLY_STATS: ("placekey", "raw_visit_counts"),
    TRACT_VISITS: ("placekey", "visitor_count"),
    BLOCK_GROUP_VISITS: ("placekey", "visitor_count"),
    COVERAGE: ("state_fips", "total_visits"),
    SITE_PANEL: ("placekey", "visitors"),
    STATE_PANEL: ("state_fips", "visitors"),
    ORIGIN_PANEL: ("placekey", "visitor_count"),
    COUNTY_DEVICES: ("county_fips", "number_devices_residing"),
}


def write_all(
    spark: SparkSession,
    outputs: Mapping[CsvDataset, DataFrame],
    folder: str,
    tag: str = "run",
) -> None:
    """Write multiple datasets concurrently."""
    run_concurrently(
        spark,
        [partial(dataset.write, df, folder, tag) for dataset, df in outputs.items()],
    )


def summarize(
    spark: SparkSession, datasets: Iterable[CsvDataset], folder: str
) -> DataFrame:
    """Compute control totals for stored extracts or panels by reading back their files."""
    summaries = []
    for dataset in datasets:
        key_col, measure_col = _SUMMARY_COLUMNS[dataset]
        summaries.append(
            dataset.read(spark, folder).select(
                F.lit(dataset.name).alias("dataset"),
                F.count("*").alias("row_count"),
                F.count_distinct(key_col).alias("units"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.sum(measure_col).alias("total"),
            )
        )
    return reduce(DataFrame.union, summaries)
