"""Versioned datasets with atomic, crash-safe overwrites.

Every write goes to a new folder ``<dataset>/v<number>-<tag>``, which becomes visible only once it has
a ``_COMPLETE`` marker. Readers use the latest complete version, so they see the old rows or the new
ones but never a mixture. This module never deletes files: ``superseded`` lists the folders that are no
longer read, so you can apply your own retention policy. Concurrent writers to a dataset are not supported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.functions.literals import is_in, alias_expressions
from footfall.sources.delimited import read_csv, write_csv
from footfall.sources.files import HadoopFolder

COMPLETION_MARKER = "_COMPLETE"

# Monthly partition key, as a yyyyMM integer.
MONTH_PARTITION_EXPR = "(year(date) * 100 + month(date))"


def fingerprint(signatures: Iterable[str]) -> str:
    """Hash a list of input signatures into a short tag."""
    return hashlib.sha256("\n".join(signatures).encode()).hexdigest()[:16]


class VersionStore:
    """Manage the versions of one dataset. Each version's tag identifies its inputs."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = HadoopFolder(spark, path)

    def complete(self) -> list[str]:
        """Return the folder names of the complete versions, oldest first."""
        return [
            marker.split("/")[0]
            for marker in self.folder.glob(f"v[0-9]*-*/{COMPLETION_MARKER}")
        ]

    def tags(self) -> list[str]:
        """Return the tags of the complete versions, oldest first."""
        return [name.partition("-")[2] for name in self.complete()]

    def current(self) -> str:
        """Return the path of the latest complete version."""
        complete_versions = self.complete()
        if not complete_versions:
            raise FileNotFoundError(f"{self.folder.path} holds no complete dataset")
        return f"{self.folder.path}/{complete_versions[-1]}"

    def is_made_from(self, tag: str) -> bool:
        """Return whether the latest complete version was written with ``tag``."""
        return self.tags()[-1:] == [tag]

    def add(self, tag: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with the path of a new version, then mark that version complete."""
        last_version = max(
            (int(name[1:].partition("-")[0]) for name in self.folder.glob("v[0-9]*-*")),
            default=0,
        )
        name = f"v{last_version + 1:08d}-{tag}"
        write_fn(f"{self.folder.path}/{name}")
        self.folder.touch(f"{name}/{COMPLETION_MARKER}")

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than the latest complete one."""
        latest = max(self.complete(), default="")
        names = self.folder.glob("v[0-9]*-*")
        return [f"{self.folder.path}/{name}" for name in names if name < latest]


@dataclass(frozen=True)
class CsvDataset:
    """A named CSV dataset with an explicit schema, fully overwritten by each write.

    With ``by_month``, it is partitioned by the month of ``date``, so reads of a date range can prune partitions.
    """

    name: str
    schema: str
    compression: str = "none"
    by_month: bool = False

    @classmethod
    def like(cls, name: str, df: DataFrame) -> CsvDataset:
        """Create a dataset with the schema of ``df``."""
        return cls(
            name,
            ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes),
        )

    def write(self, df: DataFrame, folder: str, tag: str = "run") -> None:
        """Overwrite the dataset in ``folder`` with ``df``."""
        partition_exprs = {"month": MONTH_PARTITION_EXPR} if self.by_month else {}
        output_df = df.selectExpr(
            *StructType.fromDDL(self.schema).names, *alias_expressions(partition_exprs)
        )
        write_fn = partial(
            write_csv,
            output_df,
            compression=self.compression,
            partition_by=list(partition_exprs),
        )
        self._versions(df.sparkSession, folder).add(tag, write_fn)

    def read(
        self, spark: SparkSession, folder: str, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current version. For a partitioned dataset, pass ``months`` to prune the other partitions."""
        if not self.by_month:
            return read_csv(spark, self.path(spark, folder), self.schema)
        df = read_csv(spark, self.path(spark, folder), f"{self.schema}, month int")
        return (df if months is None else df.where(is_in("month", months))).drop(
            "month"
        )

    def path(self, spark: SparkSession, folder: str) -> str:
        """Return the folder containing the dataset's current CSV files."""
        return self._versions(spark, folder).current()

    def is_made_from(self, spark: SparkSession, folder: str, tag: str) -> bool:
        return self._versions(spark, folder).is_made_from(tag)

    def superseded(self, spark: SparkSession, folder: str) -> list[str]:
        return self._versions(spark, folder).superseded()

    def _versions(self, spark: SparkSession, folder: str) -> VersionStore:
        return VersionStore(spark, f"{folder}/{self.name}")
