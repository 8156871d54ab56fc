"""Running NumPy code over texts, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20

# From rows to the columns of the result, each a list, a NumPy array or an Arrow array.
BatchFn = Callable[[pa.RecordBatch], Sequence]


def map_chunks(
    df: DataFrame,
    compute: BatchFn,
    schema: str,
    sized_by: str | None = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the rows by what ``compute`` makes of them, given about ``chunk_bytes`` of one column at a time."""
    struct = StructType.fromDDL(schema)
    target = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, sized_by, chunk_bytes):
                yield _to_record_batch(compute(chunk), target)

    return df.mapInArrow(run, struct)


def flat_map_rows(
    df: DataFrame, expand: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream a partition's rows through ``expand``. Its rows leave in batches that their last column keeps small."""
    struct = StructType.fromDDL(schema)
    target = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in expand(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            held.append(row)
            if (size := size + len(row[-1])) >= CHUNK_BYTES:
                yield _to_record_batch(list(zip(*held)), target)
                held, size = [], 0
        if held:
            yield _to_record_batch(list(zip(*held)), target)

    return df.mapInArrow(run, struct)


def add_columns(
    df: DataFrame,
    compute: BatchFn,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add or replace columns with one result per row. ``compute`` gets the ``inputs``, sized by the first of them."""
    struct = StructType.fromDDL(schema)
    target = to_arrow_schema(struct)
    sized_by = next(iter(inputs))

    @F.arrow_udf(struct)
    def run(rows: pa.Array) -> pa.Array:
        chunks = _split_batch(
            pa.RecordBatch.from_struct_array(rows), sized_by, chunk_bytes
        )
        return pa.concat_arrays(
            [
                _to_record_batch(compute(chunk), target).to_struct_array()
                for chunk in chunks
            ]
        )

    result = run(F.struct(*(column.alias(name) for name, column in inputs.items())))
    return df.withColumns({name: result[name] for name in struct.names})


def numbers(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _split_batch(
    batch: pa.RecordBatch, column: str | None, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slices that exceed ``chunk_bytes`` by one row at most. A row is never cut."""
    if column is None:
        yield batch
        return
    filled = (
        np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        // chunk_bytes
    )
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(filled)) + 1), batch.num_rows]
    ):
        yield batch.slice(start, stop - start)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
