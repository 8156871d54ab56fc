"""Globally sorted Parquet datasets with a file index for data skipping on key range queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.literals import Sql, Value, literal, alias_expressions
from footfall.operators.joins import hint_lookup_join
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import wanted_partitions
from footfall.sources.store import VersionStore

# Data file readers skip folders whose names start with an underscore.
INDEX_PATH = "_index/files"
ROWS_PER_FILE = 2_000_000

_FILE_NAME = "_metadata.file_name"
_ROW_IN_FILE = "_metadata.row_index"
# Spark file names contain the partition ID and the file's sequence number within that partition.
_FILE_ORDER_EXPR = "int(regexp_extract(file, '^part-([0-9]+)')), int(regexp_extract(file, 'c([0-9]+)[.][^-]*$'))"
# When estimating broadcast size, each file name counts as this many narrow rows.
_ROWS_PER_NAME = 3


@dataclass(frozen=True)
class SortedDataset:
    """A named dataset sorted by ``keys`` (ascending, nulls last) within and across files.

    Strings are ordered by code point. Rows are range-partitioned on all keys, so a skewed leading key value
    spans many files; together the keys should uniquely identify a row. Like every stored dataset it is versioned,
    and a write is committed only once both the data files and their index are complete.
    """

    name: str
    keys: tuple[str, ...]
    rows_per_file: int = ROWS_PER_FILE

    def write(
        self,
        df: DataFrame,
        folder: str,
        tag: str = "run",
        partitions: int | None = None,
        complete: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Replace the dataset in ``folder`` with ``df``. Rows are shuffled once; indexing reads only the key columns.

        ``complete`` adds columns after the shuffle. It must preserve partitioning, as a broadcast join does.
        """
        spark = df.sparkSession
        sort_order = [F.asc_nulls_last(key) for key in self.keys]
        partitioned_df = df.repartitionByRange(
            partitions or wanted_partitions(df), *sort_order
        )
        sorted_df = (
            complete(partitioned_df) if complete else partitioned_df
        ).sortWithinPartitions(*sort_order)

        def write_version(path: str) -> None:
            sorted_df.write.option("maxRecordsPerFile", self.rows_per_file).parquet(
                path, compression="zstd"
            )
            self._index_of(
                spark.read.schema(sorted_df.schema).parquet(path)
            ).write.parquet(f"{path}/{INDEX_PATH}")

        self._versions(spark, folder).add(tag, write_version)

    def files(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the index: one row per ``file`` with ``first_key``, ``last_key``, ``rows`` and ``rows_before``."""
        return spark.read.parquet(
            f"{self._versions(spark, folder).current()}/{INDEX_PATH}"
        )

    def read(
        self,
        spark: SparkSession,
        folder: str,
        lower_bound: Sequence[Value | None] = (),
        upper_bound: Sequence[Value | None] = (),
        position: str | None = None,
    ) -> DataFrame:
        """Read the rows from ``lower_bound`` to ``upper_bound`` inclusive, skipping files outside that key range.

        Each bound is a key prefix; an empty one leaves that side unbounded. ``None`` represents null, which
        sorts last. If ``position`` is given, a column of that name is added with each row's 1-based row number
        in the full dataset, computed from the index without a sort.
        """
        path = self._versions(spark, folder).current()
        min_keys, max_keys = (
            [f"{column}.{key}" for key in self.keys]
            for column in ("first_key", "last_key")
        )
        index_df = spark.read.parquet(f"{path}/{INDEX_PATH}")
        overlapping_df = index_df.where(
            f"{_bound_predicate(max_keys, lower_bound, '>')} and {_bound_predicate(min_keys, upper_bound, '<')}"
        )
        paths = [
            f"{path}/{file}" for (file,) in overlapping_df.select("file").collect()
        ]
        schema = StructType.fromJson(index_df.schema["rows"].metadata["schema"])
        df = spark.read.schema(schema).parquet(*paths)
        df = df.where(
            f"{_bound_predicate(self.keys, lower_bound, '>')} and {_bound_predicate(self.keys, upper_bound, '<')}"
        )
        if position is None:
            return df
        offsets_df = overlapping_df.selectExpr(
            "file as _file", "rows_before as _before"
        )
        numbered_df = with_columns(df, _file=_FILE_NAME, _row=_ROW_IN_FILE)
        numbered_df = numbered_df.join(
            hint_lookup_join(offsets_df, _ROWS_PER_NAME * len(paths)), "_file"
        )
        return numbered_df.withColumn(position, F.expr("_before + _row + 1")).drop(
            "_file", "_row", "_before"
        )

    def positions(
        self,
        spark: SparkSession,
        folder: str,
        lower_bound: Sequence[Value | None] = (),
        upper_bound: Sequence[Value | None] = (),
    ) -> range:
        """Return the contiguous range of row numbers that :meth:`read` selects for these bounds."""
        df = self.read(spark, folder, lower_bound, upper_bound, "_place")
        first, last, count = df.selectExpr(
            "min(_place)", "max(_place)", "count(*)"
        ).first()
        row_numbers = range(first, last + 1) if count else range(0)
        if len(row_numbers) != count:
            raise ValueError(
                f"{folder}/{self.name} is not in the order of {', '.join(self.keys)}"
            )
        return row_numbers

    def superseded(self, spark: SparkSession, folder: str) -> list[str]:
        return self._versions(spark, folder).superseded()

    def _index_of(self, df: DataFrame) -> DataFrame:
        """Build the file index. The unpartitioned window processes only one row per file.

        The dataset schema is stored in column metadata so that it can be read without opening a data file.
        """
        key_list = ", ".join(self.keys)
        keys_df = df.selectExpr(
            alias_expressions(
                {"file": _FILE_NAME, "row": _ROW_IN_FILE, "key": f"struct({key_list})"}
            )
        )
        index_df = aggregate_by(
            keys_df,
            ["file"],
            first_key="min_by(key, row)",
            last_key="max_by(key, row)",
            rows="count(*)",
        )
        index_df = with_columns(
            index_df, rows_before=f"sum(rows) over (order by {_FILE_ORDER_EXPR}) - rows"
        )
        return index_df.withMetadata("rows", {"schema": df.schema.jsonValue()})

    def _versions(self, spark: SparkSession, folder: str) -> VersionStore:
        return VersionStore(spark, f"{folder}/{self.name}")


def _bound_predicate(
    keys: Sequence[Sql], bound: Sequence[Value | None], direction: str
) -> Sql:
    """Build a predicate testing whether the key prefix equals ``bound`` or sorts after (``>``) or before (``<``) it."""
    if len(bound) > len(keys):
        raise ValueError(f"the bound {bound} has more values than there are keys")
    condition = "true"
    for key, value in reversed(list(zip(keys, bound))):
        if value is None:
            inequality = "false" if direction == ">" else f"{key} is not null"
            equality = f"{key} is null"
        else:
            inequality = (
                f"{key} {direction} {literal(value)}"
                + f" or {key} is null" * (direction == ">")
            )
            equality = f"{key} = {literal(value)}"
        condition = f"({inequality} or ({equality} and {condition}))"
    return condition
