"""Distributed tall-skinny QR (TSQR): reduce row matrices to triangular R factors with the same cross-products.

Input DataFrames have the columns ``matrix`` (the matrix ID) and ``cells`` (one row's values). R factors
represent small errors more accurately than summed outer products would.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.runtime import register_pickle_by_value

# Number of intermediate tasks that merge per-partition R factors before the final merge.
TREE_REDUCE_BRANCHES = 128

_QR_FACTOR_SCHEMA = "matrix int, rows long, cells array<double>"


class QRFactor(NamedTuple):
    """The R factor of a matrix (``cells``) and the original row count (``rows``)."""

    rows: int
    cells: np.ndarray


def compute_qr_factors(df: DataFrame) -> dict[int, QRFactor]:
    """Compute the R factor of each non-empty ``matrix``. Each task holds at most one batch of rows at a time."""
    factors_df = df.selectExpr("matrix", "1L as rows", "cells").mapInArrow(
        _factorize_batches, _QR_FACTOR_SCHEMA
    )
    for partition_keys in (
        ("matrix", F.spark_partition_id() % TREE_REDUCE_BRANCHES),
        ("matrix",),
    ):
        factors_df = factors_df.repartition(*partition_keys).mapInArrow(
            _factorize_batches, _QR_FACTOR_SCHEMA
        )
    return dict(_group_by_matrix(factors_df.toArrow()))


def sum_arrays_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the equal-length ``cells`` arrays element-wise by key, with map-side aggregation.

    Sums that should be integers must be rounded by the caller.
    """
    # Spark cannot sum empty vectors, so pad each array with one extra element.
    total = vector_to_array(
        Summarizer.sum(array_to_vector(F.array_append("cells", 0.0)))
    )
    return (
        df.groupBy(*keys)
        .agg(total.alias("cells"))
        .withColumn("cells", F.expr("slice(cells, 1, size(cells) - 1)"))
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix with one row per list."""
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // len(list_array))


def _group_by_matrix(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, QRFactor]]:
    for matrix_id in pc.unique(batch["matrix"]):
        group = batch.filter(pc.equal(batch["matrix"], matrix_id))
        yield matrix_id.as_py(), QRFactor(
            pc.sum(group["rows"]).as_py(), list_array_to_matrix(group["cells"])
        )


def _factorize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factors = {}
    for batch in batches:
        for matrix_id, (n_rows, values) in _group_by_matrix(batch):
            previous = factors.get(matrix_id, QRFactor(0, values[:0]))
            factors[matrix_id] = QRFactor(
                previous.rows + n_rows,
                np.linalg.qr(np.vstack([previous.cells, values]), "r"),
            )
    for matrix_id, (n_rows, values) in factors.items():
        # Emit a placeholder row for a zero-column matrix so that its row count is preserved.
        values = values if len(values) else np.zeros((1, 0))
        row_counts = np.where(np.arange(len(values)), 0, n_rows)
        yield pa.record_batch(
            [
                np.full(len(values), matrix_id, np.int32),
                row_counts,
                matrix_to_list_array(values),
            ],
            batch.schema.names,
        )


register_pickle_by_value(__name__)
