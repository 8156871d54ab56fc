"""Queries on the vendor feeds: extracts, the device panel and data quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import datasets
from footfall.plans import devices, monitoring
from footfall.queries.output import resolve_output_folder, write_and_return
from footfall.sources import schemas
from footfall.sources.feeds import SIDE_FEEDS, read_site_list
from footfall.sources.store import CsvDataset
from footfall.sources.tables import InputTables
from footfall.study import Study


def extract_daily_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the listed sites from the wide monthly feed, unpivoted to one row per day."""
    return write_and_return(
        datasets.DAILY_VISITS, Study(spark, data_dir).daily_visits, output_dir
    )


def extract_weekly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract weekly visits, visitors, travel distance and dwell times for the listed sites."""
    return write_and_return(
        datasets.WEEKLY_STATS, Study(spark, data_dir).weekly_stats, output_dir
    )


def extract_tract_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract weekly visitors by home tract for the listed sites."""
    return write_and_return(
        datasets.TRACT_VISITS, Study(spark, data_dir).tract_visits, output_dir
    )


def extract_block_group_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract weekly visitors by home block group for the listed sites."""
    return write_and_return(
        datasets.BLOCK_GROUP_VISITS,
        Study(spark, data_dir).block_group_visits,
        output_dir,
    )


def coverage_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return observed device and visit counts per state and day."""
    return write_and_return(
        datasets.COVERAGE, Study(spark, data_dir).coverage, output_dir
    )


def county_devices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return panel device counts per home county and week."""
    return write_and_return(
        datasets.COUNTY_DEVICES, Study(spark, data_dir).county_devices, output_dir
    )


def tract_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return panel device counts per home tract and week."""
    return Study(spark, data_dir).tract_devices


def device_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaling factor (residents per observed device) for each day in the state panel."""
    return Study(spark, data_dir).panel_scale


def coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national daily device and visit totals for tracking drift in panel coverage."""
    return devices.coverage_totals(Study(spark, data_dir).panel_scale)


def facility_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the site list through plain and gzip CSV to show that free-text fields are preserved."""
    facilities = InputTables(spark, data_dir)["facilities"]
    output_path = resolve_output_folder(spark, output_dir)
    round_trip_dfs = []
    for file_format, compression in (("plain", "none"), ("gzip", "gzip")):
        dataset = CsvDataset(
            f"facilities_{file_format}", schemas.FACILITIES, compression
        )
        dataset.write(facilities, output_path)
        df = read_site_list(spark, dataset.path(spark, output_path))
        round_trip_dfs.append(df.select(F.lit(file_format).alias("file_format"), "*"))
    return reduce(DataFrame.union, round_trip_dfs)


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered visit file for duplicate keys, late-arriving rows and inconsistent totals."""
    tables = InputTables(spark, data_dir)
    return monitoring.audit_feeds(tables["monthly_patterns"], tables["weekly_patterns"])


def side_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the expected weekly side files were ingested, with their row and device counts."""
    tables = InputTables(spark, data_dir)
    return reduce(
        DataFrame.union,
        [
            monitoring.build_weekly_file_report(feed, tables[feed.table])
            for feed in SIDE_FEEDS
        ],
    )


def approx_catchment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of visitor home tracts and block groups for each place."""
    return monitoring.estimate_catchment_sizes(
        InputTables(spark, data_dir)["origin_flows"]
    )


def approx_weekly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the weekly measures across all places."""
    return monitoring.compute_weekly_quantiles(
        InputTables(spark, data_dir)["weekly_patterns"]
    )
