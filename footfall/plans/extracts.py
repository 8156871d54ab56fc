"""Extract rows for the listed sites from the four vendor feeds.

Rows are filtered and reshaped but never aggregated or deduplicated, so duplicates and restatements
are preserved, and the same plans work for both a full feed and a streaming micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.functions.dates import parse_filename_date
from footfall.functions.literals import array_of
from footfall.functions.text import contains_any
from footfall.operators.joins import KeySet
from footfall.operators.relational import with_column_drop_nulls
from footfall.operators.reshape import explode_runs
from footfall.runtime import has_few_files, spread
from footfall.sources.schemas import DAY_COLUMNS, DWELL_COLUMNS, SOURCE_FILE

# Source files are selected by the year in the file name, not by the dates in their rows.
YEARS = (2018, 2019, 2020)

RAW_COUNTS = ("raw_visit_counts", "raw_visitor_counts")
WEEKLY_MEASURES = (*RAW_COUNTS, "distance_from_home", "median_dwell", *DWELL_COLUMNS)


def get_file_name_tokens(feed: str, years: Sequence[int] = YEARS) -> list[str]:
    """Return the substrings that identify a feed's file names; ``feed`` is ``patterns``, ``tract`` or ``cbgs``."""
    return [f"_{feed}_{year}" for year in years]


def listed_keys(facilities: DataFrame, row_count: int) -> KeySet:
    """Return every placekey on the site list, regardless of eligibility.

    ``row_count`` is the size of the keys, expressed as an equivalent number of narrow rows.
    """
    return KeySet(facilities.select("placekey"), row_count)


def daily_runs(
    monthly: DataFrame, listed: KeySet, years: Sequence[int] = YEARS
) -> DataFrame:
    """Pack the monthly feed's day columns into a ``cells`` array that starts on ``date``."""
    listed_df = _filter_to_listed_sites(monthly, listed, "patterns", years)
    return listed_df.selectExpr(
        "placekey",
        "start_date as date",
        *RAW_COUNTS,
        f"{array_of(DAY_COLUMNS)} as cells",
    )


def daily_visits(
    monthly: DataFrame, listed: KeySet, years: Sequence[int] = YEARS
) -> DataFrame:
    """Explode the monthly feed into one row per day with a non-null value.

    A compressed file is read by one task, so inputs with few files are repartitioned before the 31-fold explode.
    """
    runs_df = daily_runs(monthly, listed, years)
    return explode_runs(
        spread(runs_df) if has_few_files(monthly) else runs_df, "visitors"
    )


def to_single_day_runs(daily_visits: DataFrame) -> DataFrame:
    """Wrap each extracted daily visit count in a single-element ``cells`` array."""
    return daily_visits.selectExpr("placekey", "date", "array(visitors) as cells")


def weekly_stats(
    weekly: DataFrame, listed: KeySet, years: Sequence[int] = YEARS
) -> DataFrame:
    """Extract weekly visits, visitors, travel distance and dwell times."""
    listed_df = _filter_to_listed_sites(weekly, listed, "patterns", years)
    return listed_df.selectExpr("placekey", "start_date as date", *WEEKLY_MEASURES)


def tract_visits(
    flows: DataFrame, listed: KeySet, years: Sequence[int] = YEARS
) -> DataFrame:
    """Extract weekly visitors by home tract, parsing the date from the source file name."""
    return _select_dated_flows(
        _filter_to_listed_sites(flows, listed, "tract", years), "origin_census_tract"
    )


def block_group_visits(
    flows: DataFrame, listed: KeySet, years: Sequence[int] = YEARS
) -> DataFrame:
    """Extract weekly visitors by home block group, parsing the date from the source file name."""
    return _select_dated_flows(
        _filter_to_listed_sites(flows, listed, "cbgs", years), "origin_block_group"
    )


def _filter_to_listed_sites(
    df: DataFrame, listed: KeySet, feed: str, years: Sequence[int]
) -> DataFrame:
    return listed.filter(
        df.where(contains_any(SOURCE_FILE, get_file_name_tokens(feed, years)))
    )


def _select_dated_flows(df: DataFrame, origin_column: str) -> DataFrame:
    dated_df = with_column_drop_nulls(df, "date", parse_filename_date(SOURCE_FILE))
    return dated_df.selectExpr(
        "placekey", f"origin_code as {origin_column}", "visitor_count", "date"
    )
