"""Helpers for comparing results as multisets of rows, ignoring row order."""

from pathlib import Path

import numpy as np
import pyarrow as pa

_RESULT_COLUMN_LINES = (
    Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
RESULT_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMN_LINES)


def assert_result(name, df, expected, **tolerances):
    """Assert that a query result matches its published schema and the expected rows."""
    assert ", ".join(map(" ".join, df.dtypes)) == RESULT_COLUMNS[name]
    assert expected.num_rows > 0
    assert_same_rows(df, expected, **tolerances)


def rows(df):
    """Collect a small DataFrame as a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(df, expected, rtol=1e-9, atol=1e-12):
    """Assert that a DataFrame has the same columns and rows as an Arrow table, ignoring row order."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rtol,
                atol=atol,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                index
                for index, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{name} differs: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )
