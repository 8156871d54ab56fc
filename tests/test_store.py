from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from footfall.runtime import create_local_dataframe
from footfall.sources.commits import (
    WEEK_PARTITION_EXPR,
    MicroBatch,
    CheckpointMismatchError,
    PeriodPartitionedTable,
)
from footfall.sources.store import MONTH_PARTITION_EXPR, CsvDataset
from tests.support.compare import rows

CODES_DATASET = CsvDataset("codes", "code string, n bigint")
JANUARY = date(2020, 1, 5)
FEBRUARY = date(2020, 2, 5)


def test_write_overwrites_dataset_atomically(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CODES_DATASET.read(spark, tmp_path)
    CODES_DATASET.write(
        create_local_dataframe(spark, [(None, "007")], "n bigint, code string"),
        tmp_path,
        "first",
    )
    first_path = CODES_DATASET.path(spark, tmp_path)
    assert (
        "".join(file.read_text() for file in Path(first_path).glob("*.csv"))
        == "code,n\n007,NA\n"
    )

    with pytest.raises(Exception, match="lost"):
        CODES_DATASET.write(
            spark.range(1).selectExpr("string(raise_error('lost')) as code", "id as n"),
            tmp_path,
            "failed",
        )
    assert rows(CODES_DATASET.read(spark, tmp_path)) == [("007", None)]
    assert CODES_DATASET.is_made_from(spark, tmp_path, "first")

    CODES_DATASET.write(
        create_local_dataframe(spark, [], CODES_DATASET.schema), tmp_path, "second"
    )
    assert rows(CODES_DATASET.read(spark, tmp_path)) == []
    assert not CODES_DATASET.is_made_from(spark, tmp_path, "first")
    assert first_path in CODES_DATASET.superseded(spark, tmp_path)
    assert CODES_DATASET.path(spark, tmp_path) not in CODES_DATASET.superseded(
        spark, tmp_path
    )


def add(spark, table, batch_id, *updates, stream="one"):
    updates = create_local_dataframe(spark, updates, "date date, n bigint")
    return table.upsert(updates, ["date"], MicroBatch(stream, batch_id), n="sum(n)")


@pytest.mark.parametrize(
    "period, first, second",
    [(MONTH_PARTITION_EXPR, 202001, 202002), (WEEK_PARTITION_EXPR, 20191230, 20200203)],
)
def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, period, first, second
):
    table = PeriodPartitionedTable(
        spark, tmp_path / "table", "date date, n bigint", period
    )
    assert (add(spark, table, 0), rows(table.read())) == ([], [])
    assert add(spark, table, 1, (JANUARY, 1), (FEBRUARY, 2), (FEBRUARY, 3)) == [
        first,
        second,
    ]
    january_files = table.read([first]).inputFiles()
    for _ in range(2):
        assert add(spark, table, 2, (FEBRUARY, 10)) == [second]
        assert rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 15)]
    assert (table.read([first]).inputFiles(), table.superseded()) == (january_files, [])
    add(spark, table, 3, (JANUARY, 1))
    assert [Path(path).name for path in table.superseded()] == [
        Path(january_files[0]).parents[1].name
    ]
    for stream, batch_id in (("another", 0), ("another", 4), ("one", 2), ("one", 5)):
        with pytest.raises(CheckpointMismatchError):
            add(spark, table, batch_id, (JANUARY, 1), stream=stream)


def test_metadata_reads_do_not_grow_with_commit_history(spark, tmp_path):
    table = PeriodPartitionedTable(spark, tmp_path, "date date, n bigint")
    calls_per_commit = []
    table._commits.folder = folder_spy = Mock(wraps=table._commits.folder)
    for batch_id in range(50):
        folder_spy.reset_mock()
        assert not table.has_applied(MicroBatch("one", batch_id))
        table.replace_periods(None, MicroBatch("one", batch_id))
        calls_per_commit.append([call[0] for call in folder_spy.mock_calls])
    assert (
        calls_per_commit[49] == calls_per_commit[2]
        and "glob" not in calls_per_commit[49]
    )
    assert PeriodPartitionedTable(spark, tmp_path, "date date, n bigint").has_applied(
        MicroBatch("one", 49)
    )
