"""Compare each row with its adjacent rows in a global sort order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.operators.relational import with_columns
from footfall.runtime import Store


def find_matching_neighbours(df: DataFrame, keys: int, store: Store) -> DataFrame:
    """Sort numeric rows by all columns and keep those whose first column matches an adjacent row.

    ``before`` and ``after`` hold the length of the common prefix with the previous and next row, over the
    first ``keys`` columns. Duplicate rows are dropped. Range partitioning spreads a skewed key over many
    partitions; only the first and last row of each partition are shuffled again, to compare across boundaries.
    """
    columns = df.columns
    sorted_df = store(df).repartitionByRange(*columns).sortWithinPartitions(*columns)
    schema = StructType(
        [*df.schema, *StructType.fromDDL("before byte, after byte, at_border boolean")]
    )
    compared_df = store(
        sorted_df.mapInArrow(partial(_compare_within_partition, keys), schema)
    )
    boundary_df = with_columns(
        compared_df.where("at_border"),
        before=f"greatest(before, {_common_prefix_length('lag', columns, keys)})",
        after=f"greatest(after, {_common_prefix_length('lead', columns, keys)})",
    )
    return (
        compared_df.where("not at_border")
        .union(boundary_df)
        .where("before > 0 or after > 0")
        .drop("at_border")
    )


def _common_prefix_length(offset_func: str, columns: Sequence[str], keys: int) -> str:
    window = f"over (partition by {columns[0]} order by {', '.join(columns[1:])})"
    mismatch_cases = (
        f"when not {name} <=> {offset_func}({name}) {window} then {i}"
        for i, name in enumerate(columns[:keys])
    )
    return f"tinyint(case {' '.join(mismatch_cases)} else {keys} end)"


def _compare_within_partition(
    keys: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare adjacent rows in sorted batches, buffering each batch's last row until the next row is available."""
    pending_row = None
    pending_before = 0
    is_first = True
    for batch in batches:
        batch = (
            batch if pending_row is None else pa.concat_batches([pending_row, batch])
        )
        prefix_matches = np.logical_and.accumulate(
            [values[1:] == values[:-1] for values in map(np.asarray, batch.columns)]
        )
        batch, after = (
            batch.filter(np.append(True, ~prefix_matches[-1])),
            prefix_matches[:keys].sum(axis=0)[~prefix_matches[-1]],
        )
        before = np.append(pending_before, after)
        if len(after):
            is_boundary = (np.arange(len(after)) == 0) & is_first
            yield _annotate_and_filter(
                batch.slice(0, len(after)), before[:-1], after, is_boundary
            )
            is_first = False
        pending_row = batch.slice(len(after))
        pending_before = before[-1]
    if pending_row is not None:
        yield _annotate_and_filter(
            pending_row, np.array([pending_before]), np.array([0]), np.array([True])
        )


def _annotate_and_filter(
    batch: pa.RecordBatch,
    before: np.ndarray,
    after: np.ndarray,
    is_boundary: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        *batch.columns,
        before.astype(np.int8),
        after.astype(np.int8),
        is_boundary,
    ]
    annotated = pa.record_batch(
        columns, [*batch.schema.names, "before", "after", "at_border"]
    )
    return annotated.filter((before > 0) | (after > 0) | is_boundary)
