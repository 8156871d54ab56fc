"""Equi-joins that tolerate arbitrary key skew on both sides, including null keys.

Adaptive query execution can split a skewed partition on only one side of a left join, and on neither side of
a full join. It also detects skew from input size, although the cost of a key is the product of its row counts
on both sides. This module salts both sides to split a hot key's row pairs into a grid of tiles: each left row
is replicated across one grid row and each right row across one grid column, so every pair is joined exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.joins import (
    fits_broadcast,
    get_hot_key_threshold,
    hint_hot_keys_join,
    estimate_row_equivalents,
)
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import materialize, wanted_partitions

JOIN_TYPES = ("inner", "left", "full")
# Target number of row pairs per tile, as a multiple of ``spark.footfall.hotKeyRows``.
PAIRS_PER_ROW = 10


def join_tables(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | None = None,
    how: str = "inner",
    null_safe: bool = False,
    indicator: str | None = None,
) -> DataFrame:
    """Perform an ``inner``, ``left`` or ``full`` join on the columns ``on``, which default to all shared columns.

    With ``null_safe``, nulls in join keys compare equal, so m such rows on the left and n on the right produce
    m * n rows; otherwise they never match. The result contains the join keys once, taken from whichever side is
    present, followed by the remaining columns of both sides. ``indicator`` names an extra column that records
    the source of each row: ``both``, ``left`` or ``right``.

    Except in a full join, the right side is broadcast if it fits the broadcast limit and has only a few rows
    per key. Both inputs are scanned more than once, so expensive ones should be materialized first.
    """
    on = (
        [name for name in left.columns if name in right.columns]
        if on is None
        else list(on)
    )
    if how not in JOIN_TYPES or not on:
        raise ValueError(
            f"a join needs a key, and one of the types {', '.join(JOIN_TYPES)}"
        )
    key_type = left.select(on).union(right.select(on)).schema.toNullable()
    left, right = _pack_key_and_row(left, "left", on, key_type), _pack_key_and_row(
        right, "right", on, key_type
    )
    can_match = (
        "true"
        if null_safe
        else " and ".join(f"key.`{name}` is not null" for name in on)
    )
    if how != "full" and _is_lookup_table(right.where(can_match)):
        joined = left.join(F.broadcast(right.where(can_match)), "key", how)
    else:
        joined = _join_in_tiles(left, right, how, can_match)
    row_source = F.expr(
        "case when right is null then 'left' when left is null then 'right' else 'both' end"
    )
    return joined.select(
        "key.*",
        "left.*",
        "right.*",
        *([row_source.alias(indicator)] if indicator else []),
    )


def _pack_key_and_row(
    df: DataFrame, side: str, on: Sequence[str], key_type: StructType
) -> DataFrame:
    """Pack the join keys into a ``key`` struct and the remaining columns into a struct named after ``side``.

    Spark treats null fields as equal when comparing structs, so a join on ``key`` is null-safe.
    """
    return df.select(
        F.struct(*on).cast(key_type).alias("key"),
        F.struct(*df.drop(*on).columns).alias(side),
    )


def _is_lookup_table(right: DataFrame) -> bool:
    """Check whether the table fits the broadcast limit and has at most ``PAIRS_PER_ROW`` rows per key."""
    if not fits_broadcast(right, estimate_row_equivalents(right)):
        return False
    return right.groupBy("key").count().where(f"count > {PAIRS_PER_ROW}").isEmpty()


def _join_in_tiles(
    left: DataFrame, right: DataFrame, how: str, can_match: str
) -> DataFrame:
    grids = hint_hot_keys_join(materialize(_compute_tile_grids(left, right, can_match)))
    num_partitions = max(map(wanted_partitions, (left, right)))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # The salt does not depend on row order, so a retried task sends each row to the same tiles.
        salt = f"if({side}_pieces > 1, pmod(xxhash64(spark_partition_id(), string({side})), {side}_pieces), 0)"
        # Rows with unmatchable keys get the sentinel salt -1, so they never share a tile with the other side.
        other_salts = f"case when not ({can_match}) then array(-1L) else sequence(0L, nvl({other_side}_pieces, 1) - 1) end"
        salted = with_columns(df.join(grids, "key", "left"), **{f"{side}_piece": salt})
        replicated = salted.selectExpr(
            "key",
            side,
            f"has_pairs as {side}_has_pairs",
            f"{side}_piece",
            f"explode({other_salts}) as {other_side}_piece",
        )
        # An explicit partition count stops Spark from coalescing tiles, whose input is small relative to their output.
        return replicated.repartition(
            num_partitions, "key", "left_piece", "right_piece"
        )

    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"),
        ["key", "left_piece", "right_piece"],
        how,
    )
    # A tile can be empty on one side even if its key exists on both. Drop its unmatched rows: they match in other tiles.
    has_pairs = "coalesce(left_has_pairs, right_has_pairs, false)"
    return joined.where(f"(left is not null and right is not null) or not {has_pairs}")


def _compute_tile_grids(left: DataFrame, right: DataFrame, can_match: str) -> DataFrame:
    """For each key that needs multiple tiles, compute the salt bucket count per side and whether the key has matches."""
    max_rows = get_hot_key_threshold(left)
    max_pairs = PAIRS_PER_ROW * max_rows
    keys = left.selectExpr("key", "true as is_left").union(
        right.selectExpr("key", "false")
    )
    key_counts = aggregate_by(
        keys, ["key"], left="count_if(is_left)", right="count_if(not is_left)"
    )

    def bucket_count_expr(side: str, other_side: str) -> str:
        """Size buckets for square tiles, which minimize replication, unless the other side is too small to fill one."""
        tile_width = f"if({can_match}, least(greatest({other_side}, 1), {math.isqrt(max_pairs)}), 1)"
        return (
            f"greatest(1, ceil({side} / least({max_rows}, {max_pairs} / {tile_width})))"
        )

    grids = key_counts.selectExpr(
        "key",
        f"{bucket_count_expr('left', 'right')} as left_pieces",
        f"{bucket_count_expr('right', 'left')} as right_pieces",
        f"left > 0 and right > 0 and ({can_match}) as has_pairs",
    )
    return grids.where("left_pieces > 1 or right_pieces > 1")
