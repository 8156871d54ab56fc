"""Extraction job: filter the vendor's feeds down to the listed sites and write the four extracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import datasets
from footfall.operators.joins import estimate_row_equivalents
from footfall.plans import extracts, monitoring
from footfall.runtime import configured, materialize, run_concurrently, scratch_tables
from footfall.sources import schemas
from footfall.sources.feeds import read_matching_files, read_sheet, read_site_list
from footfall.sources.store import CsvDataset
from footfall.study import Study

# With a large site list, the parsed feeds are written to disk and have too many keys for Parquet dictionary encoding.
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def extract_from_files(
    spark: SparkSession,
    monthly_dir: str,
    weekly_dir: str,
    flows_dir: str,
    site_list_path: str,
    output_dir: str,
    years: Sequence[int] = extracts.YEARS,
) -> None:
    """Build the extracts from folders of delivered CSV files. The flows may share the weekly feed's folder.

    Files are selected by the feed and year in their names. Each feed is parsed once, and unlisted places are
    filtered out at scan time: all of them if the site list is small enough to broadcast, otherwise most. A rerun
    overwrites the previous output.
    """
    sites_df = materialize(read_site_list(spark, site_list_path).select("placekey"))
    site_filter = extracts.listed_keys(sites_df, estimate_row_equivalents(sites_df))
    feed_specs = (
        (
            datasets.DAILY_VISITS,
            extracts.daily_visits,
            monthly_dir,
            "patterns",
            schemas.MONTHLY_PATTERNS,
        ),
        (
            datasets.WEEKLY_STATS,
            extracts.weekly_stats,
            weekly_dir,
            "patterns",
            schemas.WEEKLY_PATTERNS,
        ),
        (
            datasets.TRACT_VISITS,
            extracts.tract_visits,
            flows_dir,
            "tract",
            schemas.ORIGIN_FLOWS,
        ),
        (
            datasets.BLOCK_GROUP_VISITS,
            extracts.block_group_visits,
            flows_dir,
            "cbgs",
            schemas.ORIGIN_FLOWS,
        ),
    )

    def extract_feed(
        dataset: CsvDataset,
        transform: Callable[..., DataFrame],
        folder: str,
        feed: str,
        schema: str,
    ) -> None:
        feed_df = read_matching_files(
            spark, folder, extracts.get_file_name_tokens(feed, years), schema
        )
        with scratch_tables(spark) as store, configured(spark, _ZSTD_PARQUET_CONF):
            feed_df = site_filter.parsed_once(feed_df, store)
            dataset.write(
                transform(feed_df, site_filter.fitted_to(feed_df, store), years),
                output_dir,
            )

    run_concurrently(spark, [partial(extract_feed, *spec) for spec in feed_specs])


def scan_flow_file(
    spark: SparkSession, flow_file: str, site_list_path: str
) -> DataFrame:
    """Compute control totals per listed site from a flow feed delivered as one CSV file. Empty cells are read as null.

    An uncompressed file with no multiline records is split across tasks, which filter out unlisted places as they read.
    """
    sites_df = materialize(
        read_site_list(spark, site_list_path).select("placekey", "notes")
    )
    site_filter = extracts.listed_keys(
        sites_df, estimate_row_equivalents(sites_df.select("placekey"))
    )
    flows_df = site_filter.parsed_once(
        read_sheet(spark, flow_file, schemas.ORIGIN_FLOWS), materialize
    )
    return monitoring.compute_listed_site_totals(
        sites_df, site_filter.fitted_to(flows_df, materialize).filter(flows_df)
    )


def extract_from_tables(
    study: Study,
    output_dir: str,
    selected_datasets: Sequence[CsvDataset] = datasets.EXTRACTS,
    tag: str = "run",
) -> None:
    """Build the extracts from feeds already loaded into the study's input tables."""
    outputs = {
        datasets.DAILY_VISITS: study.daily_visits,
        datasets.WEEKLY_STATS: study.weekly_stats,
        datasets.TRACT_VISITS: study.tract_visits,
        datasets.BLOCK_GROUP_VISITS: study.block_group_visits,
    }
    datasets.write_all(
        study.spark,
        {dataset: outputs[dataset] for dataset in selected_datasets},
        output_dir,
        tag,
    )
