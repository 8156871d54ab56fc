"""Shared scratch storage, lineage truncation and other utilities for running jobs on a cluster."""

from __future__ import annotations

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.files import HadoopFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
INPUT_BYTES_PER_TASK = 64 << 20
# Feeds of small counts expand to roughly 30x their on-disk size in a hash table or a sort.
FEED_BYTES_PER_TASK = 8 << 20

# Keep one file open per output partition in partitioned text writes. Otherwise each task sorts and spills all its rows.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 400}
# Delete shuffle files when their query finishes. Otherwise they accumulate until the driver runs garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Spark's default sizeInBytes for relations of unknown size.
_UNKNOWN_SIZE = 2**63 - 1

T = TypeVar("T")
Store = Callable[[DataFrame], DataFrame]

# Maps (session, config key) to the original value followed by each active override.
_conf_overrides: dict[tuple, list] = {}
_conf_overrides_lock = threading.Lock()


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Overrides are visible to other threads, so they must not affect query results. Blocks may overlap in
    any order; the original value is restored when the last one exits.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    override_key = spark._jsparkSession, key
    with _conf_overrides_lock:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values = _conf_overrides.setdefault(override_key, [previous_value])
        values.append(value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _conf_overrides[override_key]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that is kept until the application exits."""
    return HadoopFolder(spark, get_checkpoint_root(spark)).make_temporary(
        f"footfall-{label}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and return a DataFrame that reads it back.

    This truncates lineage, tolerates executor loss and gives the optimizer accurate size statistics. The
    files are kept until the application exits; use :func:`scratch_tables` for short-lived results.
    """
    return _written(df, create_scratch_folder(df.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted when the ``with`` block exits."""
    with HadoopFolder(spark, get_checkpoint_root(spark)).temporary(
        f"footfall-steps-{uuid.uuid4().hex}"
    ) as scratch_dir:
        yield lambda df: _written(df, scratch_dir)


def _written(df: DataFrame, scratch_dir: str) -> DataFrame:
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of coefficients) via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across the cluster, by ``keys`` if given, before a step that explodes or parses rows.

    The partition count is explicit because adaptive query execution would otherwise coalesce the
    small partitions and run the expensive step in only a few tasks.
    """
    return df.repartition(wanted_partitions(df), *keys)


def wanted_partitions(df: DataFrame) -> int:
    """``spark.sql.shuffle.partitions`` where that is set, otherwise by the size of the input; at least the cores."""
    spark = df.sparkSession
    num_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or input_bytes(df) // INPUT_BYTES_PER_TASK
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def limit_task_size(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Cap partition sizes within a ``with`` block, so larger ``inputs`` produce more tasks instead of larger ones.

    By default, Spark creates one task per core until each reads 128 MB of files or 64 MB of shuffle data, which
    for a feed expands to gigabytes in memory. Session settings that already produce smaller tasks are preserved.
    """
    spark = inputs[0].sparkSession
    parse_bytes = inputs[
        0
    ].sparkSession._jvm.org.apache.spark.util.Utils.byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        key: min(parse_bytes(spark.conf.get(key)), FEED_BYTES_PER_TASK)
        for key in size_keys
    }
    if (
        num_partitions := sum(map(input_bytes, inputs)) // FEED_BYTES_PER_TASK
    ) >= wanted_partitions(inputs[0]):
        settings["spark.sql.shuffle.partitions"] = num_partitions
    return configured(spark, settings)


def input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk input size of ``df`` from plan statistics, without running a job. Unknown sizes are skipped."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def has_few_files(df: DataFrame) -> bool:
    """Return whether ``df`` has fewer input files than the cluster has cores, which may limit scan parallelism."""
    return len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
