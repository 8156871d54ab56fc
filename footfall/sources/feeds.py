"""Readers for the file feeds delivered by the vendor and the statistics office."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.functions.text import parse_decimal, trim_to_null
from footfall.operators.relational import with_columns
from footfall.sources import schemas
from footfall.sources.delimited import list_matching_files, read_csv_by_name
from footfall.sources.files import HadoopFolder

# The first and last Monday for which the study expects a file from each side feed.
FIRST_WEEK, LAST_WEEK = SIDE_FILE_DATES = date(2018, 1, 1), date(2021, 1, 4)

# Labour statistics columns that describe a series rather than an observation.
CATALOG_COLUMNS = ("area_type_code", "area_code", "measure_code")


class MissingFilesError(FileNotFoundError):
    """Raised when expected feed files are missing; ``names`` lists them."""

    def __init__(self, names: Iterable[str]):
        self.names = sorted(names)
        super().__init__(
            f"{len(self.names)} expected files are missing: {', '.join(self.names)}"
        )


@dataclass(frozen=True)
class WeeklyFeed:
    """A side feed delivered as one file per week, named ``<name>_yyyy_MM_dd.csv.gz``."""

    name: str
    table: str
    schema: str
    device_column: str

    def expected_files(
        self, first: date = FIRST_WEEK, last: date = LAST_WEEK
    ) -> dict[str, date]:
        """Map each expected file name to its date, at weekly intervals from ``first`` to ``last`` inclusive."""
        weeks = (
            first + timedelta(days=offset)
            for offset in range(0, (last - first).days + 1, 7)
        )
        return {f"{self.name}_{week:%Y_%m_%d}.csv.gz": week for week in weeks}


HOME_PANEL_FEED = WeeklyFeed(
    "home_panel_summary", "home_panel", schemas.HOME_PANEL, "number_devices_residing"
)
COVERAGE_FEED = WeeklyFeed(
    "normalization", "device_coverage", schemas.DEVICE_COVERAGE, "total_devices_seen"
)
SIDE_FEEDS = (HOME_PANEL_FEED, COVERAGE_FEED)


def read_matching_files(
    spark: SparkSession, folder: str, tokens: Iterable[str], schema: str
) -> DataFrame:
    """Read the CSV files whose names contain any of ``tokens``. No other file is opened."""
    return read_csv_by_name(
        spark, folder, list_matching_files(spark, folder, tokens), schema
    )


def read_weekly_files(
    spark: SparkSession,
    folder: str,
    feed: WeeklyFeed,
    first: date = FIRST_WEEK,
    last: date = LAST_WEEK,
    *,
    strict: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Read a side feed's expected files and return the DataFrame and the names of any missing files.

    With ``strict``, a missing file raises :class:`MissingFilesError` instead.
    """
    expected = feed.expected_files(first, last)
    present = expected.keys() & HadoopFolder(spark, folder).glob(f"{feed.name}_*")
    missing = sorted(expected.keys() - present)
    if strict and missing:
        raise MissingFilesError(missing)
    return read_csv_by_name(spark, folder, sorted(present), feed.schema), missing


def resolve_csv_files(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Resolve a path to a CSV file or a folder of CSV files into ``(folder, file names)``."""
    names = list_matching_files(spark, path, [".csv"])
    folder, name = posixpath.split(str(path))
    return (str(path), names) if names else (folder or ".", [name])


def read_sheet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file or a folder of CSV files, matching columns by name. Empty values become null."""
    return read_csv_by_name(
        spark, *resolve_csv_files(spark, path), schema, empty_is_null=True
    ).drop(schemas.SOURCE_FILE)


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained site list from a CSV file or folder. Empty values become null."""
    return read_sheet(spark, path, schemas.FACILITIES)


def read_labor_files(
    spark: SparkSession, folder: str, catalog: str | None = None
) -> DataFrame:
    """Read the whitespace-padded labour statistics ``.tsv`` files into one typed DataFrame.

    Values are read as strings and then cast, so malformed values become null without dropping the row. If the
    series codes are in a separate file, pass its name as ``catalog``.
    """
    columns = StructType.fromDDL(schemas.LABOR_SERIES).names

    def read_trimmed(files: Iterable[str]) -> DataFrame:
        raw_df = read_csv_by_name(
            spark,
            folder,
            files,
            schemas.format_schema_fields(columns, "string"),
            separator="\t",
        )
        return raw_df.selectExpr(
            *(f"{trim_to_null(column)} as {column}" for column in columns)
        )

    labor_df = read_trimmed(
        name for name in list_matching_files(spark, folder, [".tsv"]) if name != catalog
    )
    if catalog:
        catalog_df = (
            read_trimmed([catalog]).select("series_id", *CATALOG_COLUMNS).distinct()
        )
        labor_df = (
            labor_df.drop(*CATALOG_COLUMNS)
            .join(catalog_df, "series_id", "left")
            .select(columns)
        )
    return with_columns(
        labor_df,
        obs_year="try_cast(obs_year as int)",
        obs_value=parse_decimal("obs_value"),
    )
