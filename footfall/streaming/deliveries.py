"""Read a feed as a stream and apply each micro-batch exactly once.

A vendor can restate any past period, so late data is always accepted and no watermark could expire state.
State is therefore kept in Parquet tables, partitioned by period, rather than in executor memory.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.plans.selection import is_counted, report_passed_over
from footfall.runtime import create_local_dataframe
from footfall.settings import Settings
from footfall.sources.commits import MicroBatch, CheckpointMismatchError, CommitLog
from footfall.sources.files import HadoopFolder
from footfall.sources.schemas import SOURCE_FILE
from footfall.sources.tables import SCHEMAS


class SkippedFiles:
    """Track the files of one feed that the stream under ``path`` consumed but filtered out.

    A checkpointed stream never rereads a consumed file, so settings that would include a skipped file are
    rejected. A new year can still be added at any time before its first file arrives.
    """

    def __init__(self, spark: SparkSession, path: str, table: str, settings: Settings):
        self._table = table
        self._settings = settings
        self._commits = CommitLog(spark, f"{path}/_passed_over/{table}")
        skipped_df = create_local_dataframe(
            spark, zip(self.names()), f"{SOURCE_FILE} string"
        )
        if missing := [
            name for (name,) in skipped_df.where(is_counted(table, settings)).collect()
        ]:
            raise CheckpointMismatchError(
                f"{path} was built without files of {table} that these settings count: {', '.join(missing)}."
                " Keep the earlier years and dates, or rebuild the table in a new folder."
            )

    def names(self) -> list[str]:
        return self._commits.latest().get("files", [])

    def record(self, batch_df: DataFrame) -> None:
        """Log and persist the names of the source files in ``batch_df`` that the settings exclude."""
        if newly_skipped := set(
            report_passed_over(batch_df, self._table, self._settings)
        ).difference(self.names()):
            self._commits.publish({"files": sorted(newly_skipped.union(self.names()))})


def read_deliveries(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(input_dir))


def start_foreach_batch(
    stream: DataFrame,
    path: str,
    batch_fn: Callable[[DataFrame, MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its identifier, checkpointing under ``path``.

    After a failure Spark replays the unfinished batch with the same rows and identifier, so an idempotent
    sink neither loses nor double-counts rows. A new checkpoint gives the query a new
    ID, which the target table rejects. Without a trigger ``interval`` such as ``"1 hour"``, the query stops
    after processing all available data.
    """
    checkpoint = HadoopFolder(stream.sparkSession, f"{path}/_checkpoint")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_fn(
            batch_df,
            MicroBatch(json.loads(checkpoint.read_text("metadata"))["id"], batch_id),
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", checkpoint.path).trigger(**trigger).start()
    )
