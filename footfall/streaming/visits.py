"""A table of daily site visits updated incrementally from the monthly feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.joins import KeySet
from footfall.operators.relational import with_columns
from footfall.plans import extracts
from footfall.plans.columns import SITE_DAY_KEYS
from footfall.runtime import cached
from footfall.settings import DEFAULT_SETTINGS, Settings
from footfall.sources.commits import MicroBatch, PeriodPartitionedTable
from footfall.streaming.deliveries import SkippedFiles, start_foreach_batch


def daily_visits_table(spark: SparkSession, path: str) -> PeriodPartitionedTable:
    """Return the table of the maximum reported value and the number of rows reporting one, by site and day."""
    return PeriodPartitionedTable(
        spark, path, "placekey string, date date, visitors bigint, deliveries bigint"
    )


def start_daily_visits_stream(
    monthly_stream: DataFrame,
    listed_keys: KeySet,
    path: str,
    interval: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start or resume a query that upserts the monthly feed into :func:`daily_visits_table`.

    Files outside the years in ``settings`` are skipped permanently; see :class:`SkippedFiles`.
    """
    table = daily_visits_table(monthly_stream.sparkSession, path)
    skipped_files = SkippedFiles(
        monthly_stream.sparkSession, path, "monthly_patterns", settings
    )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        skipped_files.record(batch_df)
        with cached(
            with_columns(
                extracts.daily_visits(batch_df, listed_keys, settings.years),
                deliveries="1",
            )
        ) as updates_df:
            table.upsert(
                updates_df,
                SITE_DAY_KEYS,
                batch,
                visitors="max(visitors)",
                deliveries="sum(deliveries)",
            )

    return start_foreach_batch(monthly_stream, path, upsert_batch, interval)
