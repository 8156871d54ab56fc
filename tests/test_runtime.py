import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from footfall import runtime
from footfall.estimation import NEGATIVE_BINOMIAL, panel, sums
from footfall.sources import html
from footfall.study import Study
from tests.support.compare import rows


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = runtime.materialize(spark.range(5))
    assert rows(materialized_df) == [(i,) for i in range(5)]
    assert all(
        runtime.get_checkpoint_root(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_only_scratch_tables_are_deleted_on_context_exit(spark):
    with runtime.scratch_tables(spark) as materialize_scratch:
        scratch_df = materialize_scratch(spark.range(5))
        scratch_files = scratch_df.inputFiles()
        result_df = runtime.materialize(scratch_df)
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )
    assert result_df.count() == 5


def test_repartitions_by_input_size_unless_shuffle_partitions_is_set(
    spark, configure, monkeypatch
):
    materialized_df = runtime.materialize(spark.range(50_000))
    monkeypatch.setattr(
        runtime, "INPUT_BYTES_PER_TASK", runtime.input_bytes(materialized_df) // 300
    )
    configure("spark.sql.shuffle.partitions", "200")
    assert runtime.spread(materialized_df).rdd.getNumPartitions() == 200
    spark.conf.unset("spark.sql.shuffle.partitions")
    assert runtime.spread(materialized_df).rdd.getNumPartitions() == 300


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        runtime.get_checkpoint_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_root(make_cluster_session({}))


def test_task_code_unpickles_without_library_installed():
    tasks = (
        html._parse_batches,
        panel._serialize_blocks,
        panel._score_batches,
        sums.likelihood,
        sums.Design,
        NEGATIVE_BINOMIAL,
    )
    script = "import pickle, sys; sys.modules['footfall'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(tasks),
        check=True,
        timeout=120,
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(size).count for size in range(10)]
    ) == list(range(10))
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_study_materializes_dataset_once_and_uses_overrides_downstream(
    spark, small_dir
):
    study = Study(spark, small_dir).storing("states")
    first, second = study.get_all("states", "states")
    assert first is second is study.storing("states").states
    assert not any("counties" in file for file in first.inputFiles())
    study.states = first.limit(0)
    assert study.roster.count() == 0
