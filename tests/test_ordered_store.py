"""Test reading and writing globally sorted datasets."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.plans.panels import with_lookup_columns
from footfall.runtime import create_local_dataframe
from footfall.sources.ordered import SortedDataset
from tests.support.compare import rows

SCHEMA = "day int, site string, visits bigint"
DATASET = SortedDataset("visits", ("day", "site"), rows_per_file=40)


def in_order(key):
    return [(value is None, value) for value in key]


@pytest.fixture(scope="module")
def ordered():
    """Return sorted rows with skewed keys: about a third have day -1 and a sixth have a null day."""
    rng = random.Random(3)
    skewed_days = [-1] * 4 + [None] * 2
    keys = {
        (
            rng.choice([*skewed_days, *rng.sample(range(-30, 30), 6)]),
            rng.choice("aBé😀￮") + str(n),
        )
        for n in range(1500)
    }
    return [
        (*key, rng.randrange(9))
        for key in sorted({*keys, (-1, None), (None, None), (4, "")}, key=in_order)
    ]


@pytest.fixture(scope="module")
def folder(spark, ordered, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("ordered")
    DATASET.write(
        create_local_dataframe(
            spark, random.Random(4).sample(ordered, len(ordered)), SCHEMA
        ),
        output_dir,
        partitions=12,
    )
    return output_dir


def test_files_are_globally_sorted_and_indexed_by_key_range(spark, folder, ordered):
    stored_rows = []
    files = DATASET.files(spark, folder).orderBy("rows_before").collect()
    for file in files:
        (path,) = folder.glob(f"visits/*/{file.file}")
        file_rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
        assert file[1:] == (
            file_rows[0][:2],
            file_rows[-1][:2],
            len(file_rows),
            len(stored_rows),
        )
        stored_rows += file_rows
    assert stored_rows == ordered
    assert len({file.file[:10] for file in files if file.first_key.day == -1}) >= 3


@pytest.mark.parametrize(
    "low, high",
    [
        ((), ()),
        ([2], [5]),
        ([-1, "B"], [-1, "b"]),
        ([25], ()),
        ([None], [None]),
        ([-1, None], [0]),
        ([40], [50]),
    ],
)
def test_range_read_prunes_files_and_returns_global_positions(
    spark, folder, ordered, low, high
):
    def overlaps(first_key, last_key):
        return in_order(last_key[: len(low)]) >= in_order(low) and in_order(
            first_key[: len(high)]
        ) <= in_order(high)

    result_df = DATASET.read(spark, folder, low, high, position="position")
    expected = [
        (*row, position)
        for position, row in enumerate(ordered, start=1)
        if overlaps(row, row)
    ]
    assert list(map(tuple, result_df.orderBy("position").collect())) == expected
    scanned_files = {
        Path(file).name for file in DATASET.read(spark, folder, low, high).inputFiles()
    }
    assert scanned_files == {
        file.file
        for file in DATASET.files(spark, folder).collect()
        if overlaps(*file[1:3])
    }


def test_empty_dataset_preserves_columns_and_can_be_overwritten(spark, tmp_path):
    DATASET.write(create_local_dataframe(spark, [], SCHEMA), tmp_path)
    empty_df = DATASET.read(spark, tmp_path, position="place")
    assert (empty_df.columns, empty_df.count()) == (
        ["day", "site", "visits", "place"],
        0,
    )
    DATASET.write(create_local_dataframe(spark, [(1, "a", 2)] * 2, SCHEMA), tmp_path)
    assert rows(DATASET.read(spark, tmp_path, position="place")) == [
        (1, "a", 2, 1),
        (1, "a", 2, 2),
    ]
    assert len(DATASET.superseded(spark, tmp_path)) == 1
    with pytest.raises(ValueError, match="more values"):
        DATASET.read(spark, tmp_path, [1, "a", 2])


def test_adding_columns_after_shuffle_preserves_sort_order(spark, ordered, tmp_path):
    full_df = create_local_dataframe(
        spark, random.Random(5).sample(ordered, len(ordered)), SCHEMA
    )
    DATASET.write(
        full_df.drop("visits"),
        tmp_path,
        partitions=3,
        complete=lambda keys_df: with_lookup_columns(keys_df, full_df),
    )
    stored_df = (
        DATASET.read(spark, tmp_path, position="position")
        .orderBy("position")
        .drop("position")
    )
    assert list(map(tuple, stored_df.collect())) == ordered


def test_positions_match_rows_in_key_range(spark, folder, ordered):
    expected = [
        position
        for position, (day, *_) in enumerate(ordered, start=1)
        if day in range(-1, 6)
    ]
    assert list(DATASET.positions(spark, folder, [-1], [5])) == expected
    assert not DATASET.positions(spark, folder, [40], [50])
