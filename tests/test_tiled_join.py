"""Test joins on skewed and null keys against a nested-loop reference implementation."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from footfall.operators.joins import HOT_KEY_ROWS_CONF
from footfall.operators.tiled_join import JOIN_TYPES, join_tables
from footfall.runtime import create_local_dataframe, run_concurrently
from tests.support.compare import rows

LEFT = "a int, b string, x int"
RIGHT = "a bigint, b string, y int"


def table(seed, num_rows):
    """Generate random rows with many duplicates. About a third of the join keys are fully null; some are partly null."""
    rng = random.Random(seed)
    keys = (
        [(None, None)] * 8
        + [(1, "hot")] * 4
        + [(None, "hot"), (1, None), (seed, "own"), (seed, "own")] * 2
    )
    return [
        (
            *rng.choice([*keys, *[(rng.randrange(50), "")] * 4]),
            rng.choice([None, 1, 2, 3]),
        )
        for _ in range(num_rows)
    ]


def nested_loop_join(left, right, how, null_safe):
    def keys_match(row, other):
        return row[:2] == other[:2] and (null_safe or None not in row[:2])

    joined_rows = [
        (*row, other[2], "both")
        for row in left
        for other in right
        if keys_match(row, other)
    ]
    if how != "inner":
        joined_rows += [
            (*row, None, "left")
            for row in left
            if not any(keys_match(row, other) for other in right)
        ]
    if how == "full":
        joined_rows += [
            (*row[:2], None, row[2], "right")
            for row in right
            if not any(keys_match(row, other) for other in left)
        ]
    return Counter(joined_rows)


@pytest.mark.parametrize(
    "left_size, right_size, hot_rows",
    [(300, 200, 6), (300, 15, 10**6), (0, 60, 2), (60, 0, 2)],
)
def test_all_join_types_match_nested_loop_join(
    spark, configure, left_size, right_size, hot_rows
):
    configure(HOT_KEY_ROWS_CONF, hot_rows)
    left = table(100, left_size)
    right = table(200, right_size)
    cases = list(product(JOIN_TYPES, (True, False)))

    def run_join(how, null_safe):
        input_dfs = create_local_dataframe(spark, left, LEFT), create_local_dataframe(
            spark, right, RIGHT
        )
        return Counter(
            rows(
                join_tables(*input_dfs, how=how, null_safe=null_safe, indicator="side")
            )
        )

    for case, actual in zip(
        cases,
        run_concurrently(spark, [lambda case=case: run_join(*case) for case in cases]),
    ):
        assert actual == nested_loop_join(left, right, *case), case


@pytest.mark.parametrize("null_safe", [True, False])
def test_full_join_distributes_null_keys_across_partitions(spark, configure, null_safe):
    configure(HOT_KEY_ROWS_CONF, "200")
    configure("spark.sql.shuffle.partitions", "32")
    left_df, right_df = (
        spark.range(size).selectExpr("if(id % 3 = 0, null, id) as key", "id")
        for size in (9_000, 3_000)
    )
    joined_df = join_tables(left_df, right_df, ["key"], "full", null_safe)
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 6_000 + (3_000 * 1_000 if null_safe else 4_000)
    assert (
        len(partition_sizes) == 32 and max(partition_sizes) < sum(partition_sizes) / 8
    )


def test_join_preserves_columns_of_any_name_and_type(spark, configure):
    configure(HOT_KEY_ROWS_CONF, "1")
    left_df = spark.range(3).selectExpr(
        "int(null) as left", "map('m', id) as key", "id as left_piece"
    )
    joined_df = join_tables(
        left_df,
        spark.range(2).selectExpr("int(null) as left"),
        how="full",
        null_safe=True,
    )
    assert joined_df.columns == left_df.columns
    assert rows(joined_df.select("key.m", "left_piece")) == [
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
    ]
    with pytest.raises(ValueError, match="needs a key"):
        join_tables(left_df, spark.range(1))
