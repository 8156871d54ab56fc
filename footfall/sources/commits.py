"""Parquet tables backed by a commit log. Commit cost scales with the size of the change, not the table's history.

Each write stores its rows in a new folder and then publishes a numbered manifest listing every active
folder. Readers open only the latest manifest, so orphaned files from a failed write are never read. This module
never deletes files, and each table supports one writer at a time.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.functions.literals import Sql
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import create_local_dataframe
from footfall.sources.files import HadoopFolder
from footfall.sources.store import MONTH_PARTITION_EXPR

MANIFEST_DIR = "_manifests"

# Target number of rows that each upsert task merges and writes.
ROWS_PER_PIECE = 500_000
# If any date averages more rows per key than this, duplicates are pre-aggregated before repartitioning.
_DUPLICATE_RATIO_THRESHOLD = 1.25

# Weekly partition value: the Monday of the row's week as a yyyyMMdd integer.
WEEK_PARTITION_EXPR = "int(date_format(trunc(date, 'week'), 'yyyyMMdd'))"


class MicroBatch(NamedTuple):
    """A streaming micro-batch, identified by the query ID in the checkpoint and a zero-based batch number."""

    stream: str
    number: int


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint is out of sync with the table's last committed batch."""


class CommitLog:
    """The versioned manifests of a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = HadoopFolder(spark, path)
        self._number = 0
        self._manifest = {}

    def latest(self) -> dict:
        """Return the latest manifest (empty if there is none), using exponential search from the cached version."""
        version, step = self._number, 1
        while step:
            if self.folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._number:
            self._number, self._manifest = version, json.loads(
                self.folder.read_text(_manifest_name(version))
            )
        return self._manifest

    def new_folder(self) -> str:
        """Return a unique folder name for the next commit, avoiding collisions with failed attempts."""
        return f"v{self._number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def publish(self, manifest: dict) -> None:
        """Commit ``manifest`` as the version after the last one read."""
        self.folder.publish(_manifest_name(self._number + 1), json.dumps(manifest))


class PeriodPartitionedTable:
    """A table partitioned by a ``period`` derived from ``date``. Writes overwrite entire partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Sql = MONTH_PARTITION_EXPR,
    ):
        self._spark = spark
        self._schema = schema
        self._period = period
        self._commits = CommitLog(spark, path)
        self._path = self._commits.folder.path

    def periods(self) -> list[int]:
        return sorted(self._folders())

    def periods_of(self, df: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values for the rows in ``df``."""
        return sorted(
            {
                period
                for (period,) in df.select("date")
                .distinct()
                .selectExpr(self._period)
                .collect()
            }
        )

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``periods``."""
        partitions = (
            entry
            for entry in self._folders().items()
            if periods is None or entry[0] in periods
        )
        return self._scan(
            [f"{folder}/period={period}" for period, folder in partitions], self._schema
        )

    def read_summary(self, name: str, schema: str) -> DataFrame:
        """Read the latest summary table stored under ``name``, or return an empty DataFrame if there is none."""
        folder = self._commits.latest().get("summaries", {}).get(name)
        return self._scan([f"{folder}/{name}"] if folder else [], schema)

    def has_applied(self, batch: MicroBatch) -> bool:
        """Return whether ``batch`` replays the last applied batch. Raise unless it is that batch or the next."""
        last_batch = MicroBatch(
            *self._commits.latest().get("batch") or (batch.stream, -1)
        )
        if (
            last_batch.stream != batch.stream
            or batch.number - last_batch.number not in (0, 1)
        ):
            raise CheckpointMismatchError(
                f"{self._path} stands at {last_batch}, but its checkpoint delivers {batch}; going on would lose rows or"
                " count them twice. Restore the table together with its checkpoint, or rebuild it in a new folder."
            )
        return batch == last_batch

    def replace_periods(
        self,
        df: DataFrame | None,
        batch: MicroBatch | None = None,
        **summaries: DataFrame,
    ) -> None:
        """Atomically overwrite the partitions present in ``df`` and store ``summaries``."""
        if df is not None:
            # Rebalance to write few files per period and to split periods that are too large for a single task.
            df = with_columns(df, period=self._period).hint("rebalance", "period")
        self._commit(df, batch, summaries)

    def _commit(
        self,
        df: DataFrame | None,
        batch: MicroBatch | None,
        summaries: Mapping[str, DataFrame],
    ) -> None:
        """Write and commit ``df`` and ``summaries``. ``df`` must already be partitioned by its ``period`` column."""
        manifest = self._commits.latest()
        period_folders = self._folders()
        folder = self._commits.new_folder()
        if df is not None:
            output_df = df.select(*StructType.fromDDL(self._schema).names, "period")
            output_df.write.partitionBy("period").parquet(
                f"{self._path}/{folder}", compression="zstd"
            )
            partition_dirs = self._commits.folder.glob(f"{folder}/period=*")
            period_folders |= {
                int(name.partition("=")[2]): folder for name in partition_dirs
            }
        for name, summary_df in summaries.items():
            summary_df.write.parquet(f"{self._path}/{folder}/{name}")
        summary_folders = manifest.get("summaries", {}) | dict.fromkeys(
            summaries, folder
        )
        self._commits.publish(
            {
                "periods": period_folders,
                "summaries": summary_folders,
                "batch": batch or manifest.get("batch"),
            }
        )

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        batch: MicroBatch,
        **agg_exprs: Sql,
    ) -> list[int]:
        """Aggregate ``updates_df`` with the existing rows by ``keys`` and return the affected periods.

        Idempotent per ``batch``: replaying it, as a restarted stream does, leaves the table unchanged.
        """
        is_replay = self.has_applied(batch)
        periods = self.periods_of(updates_df)
        if not is_replay:
            combined_df = self.read(periods).unionByName(
                updates_df.select(*keys, *agg_exprs)
            )
            self._commit(
                self._merged(combined_df, keys, agg_exprs) if periods else None,
                batch,
                {},
            )
        return periods

    def superseded(self) -> list[str]:
        """Return the paths of unreferenced folders older than the latest active one, for retention cleanup."""
        active_folders = {
            *self._folders().values(),
            *self._commits.latest().get("summaries", {}).values(),
        }
        older_folders = (
            name
            for name in self._commits.folder.glob("v[0-9]*-*")
            if name < max(active_folders, default="")
        )
        return [
            f"{self._path}/{name}"
            for name in older_folders
            if name not in active_folders
        ]

    def _merged(
        self, rows: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, Sql]
    ) -> DataFrame:
        """Aggregate rows by ``keys`` and partition them by period in the same shuffle.

        Large periods are hash-bucketed on the non-date keys. This keeps an entity's daily rows together,
        so they compress well in the shuffle and in the output files regardless of the number of tasks.
        """
        date_stats_df = aggregate_by(
            rows,
            ["date"],
            size="count(*)",
            found=f"approx_count_distinct(xxhash64({', '.join(keys)}))",
        )
        period_counts, has_duplicates = Counter(), False
        for period, row_count, key_count in date_stats_df.selectExpr(
            self._period, "size", "found"
        ).collect():
            period_counts[period] += row_count
            has_duplicates |= row_count > _DUPLICATE_RATIO_THRESHOLD * key_count
        if has_duplicates:
            rows = aggregate_by(rows, keys, **agg_exprs)
        num_buckets, num_tasks = (
            math.ceil(agg(period_counts.values()) / ROWS_PER_PIECE)
            for agg in (max, sum)
        )
        bucket_keys = ", ".join(key for key in keys if key != "date") or "date"
        rows = with_columns(
            rows,
            period=self._period,
            _piece=f"pmod(xxhash64({bucket_keys}), {num_buckets})",
        )
        rows = rows.repartition(
            max(num_tasks, self._spark.sparkContext.defaultParallelism),
            "period",
            "_piece",
        )
        return aggregate_by(rows, ["period", "_piece", *keys], **agg_exprs)

    def _folders(self) -> dict[int, str]:
        return {
            int(period): folder
            for period, folder in self._commits.latest().get("periods", {}).items()
        }

    def _scan(self, names: Sequence[str], schema: str) -> DataFrame:
        if not names:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(f"{self._path}/{name}" for name in names)
        )


def _manifest_name(number: int) -> str:
    return f"{MANIFEST_DIR}/{number:08d}.json"
