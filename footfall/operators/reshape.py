"""Reshape tables between wide and long formats, and build grids without cross joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.literals import Value, literal
from footfall.operators.relational import with_columns, aggregate_by


def explode_runs(runs: DataFrame, value_column: str) -> DataFrame:
    """Explode the ``cells`` array into one row per non-null element, offsetting ``date`` by its index in days."""
    # Use the outer variant: before a plain explode, Spark adds a non-empty filter that recomputes the array.
    exploded = runs.selectExpr(
        "* except (cells)", f"posexplode_outer(cells) as (days_later, {value_column})"
    )
    return with_columns(
        exploded.where(f"{value_column} is not null"), date="date_add(date, days_later)"
    ).drop("days_later")


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    pivot_values: Sequence[Value],
    measures: Sequence[str],
) -> DataFrame:
    """Pivot to one ``<measure>_<value>`` column per measure and pivot value.

    Input rows must be unique on ``keys`` and ``pivot_column``.
    """
    aggregates = {
        f"{measure}_{value}": f"max(if({pivot_column} = {literal(value)}, {measure}, null))"
        for measure in measures
        for value in pivot_values
    }
    return aggregate_by(df, keys, **aggregates)


def to_array_subquery(axis: DataFrame) -> Column:
    """Return a single column of distinct values as a sorted array, in a scalar subquery usable in any DataFrame.

    The column must have low cardinality, such as dates or two-digit state codes.
    """
    (name,) = axis.columns
    return aggregate_by(axis, [], axis=f"sort_array(collect_list({name}))").scalar()


def explode_over_axis(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Repeat each row for every value of ``axis`` within its partition, so the resulting grid is never shuffled."""
    (name,) = axis.columns
    return df.withColumn(name, to_array_subquery(axis)).withColumn(
        name, F.explode(name)
    )
