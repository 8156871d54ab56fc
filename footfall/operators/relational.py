"""Helpers for building computed columns and aggregations from named SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.literals import Sql, alias_expressions


def with_columns(df: DataFrame, **columns: Sql) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )


def aggregate_by(
    df: DataFrame, group_keys: Sequence[str], **measures: Sql
) -> DataFrame:
    """Group by ``group_keys`` and compute the named aggregates."""
    return df.groupBy(*group_keys).agg(*map(F.expr, alias_expressions(measures)))


def with_column_drop_nulls(df: DataFrame, name: str, expression: Sql) -> DataFrame:
    """Add a column that is expensive to compute, and drop the rows where it is null.

    With a plain projection, Spark would inline the expression into the filter and evaluate it twice per
    row. Wrapping it in a generator ensures that it is evaluated once.
    """
    return df.selectExpr("*", f"explode(array({expression})) as {name}").where(
        f"{name} is not null"
    )
