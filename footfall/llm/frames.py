"""DataFrame helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.literals import Sql
from footfall.operators.joins import hint_lookup_join
from footfall.runtime import input_bytes

# Composite document key: ``id`` is the doc_id, with nulls sorted last, and ``variant`` is a hash of the text.
DOC_KEY_COLUMNS = ("id", "variant")

_NULL_ID_SENTINEL = 2**63 - 1
_MIN_SPLIT_BYTES = 4 << 20


def select_with_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and ``columns``. Rows with a null or duplicate doc_id are distinguished by text."""
    return repartition_if_small(docs.select(*key_columns(docs), *columns))


def key_columns(docs: DataFrame) -> list[Column]:
    return [
        key_expr.alias(name)
        for name, key_expr in zip(DOC_KEY_COLUMNS, _key_exprs(docs))
    ]


def doc_id_column(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("long"), F.lit(_NULL_ID_SENTINEL))


def key_join_condition(docs: DataFrame, results: DataFrame) -> list[Column]:
    """Build the condition for joining ``docs`` to ``results`` on the document key."""
    return [
        key_expr == results[name]
        for name, key_expr in zip(DOC_KEY_COLUMNS, _key_exprs(docs))
    ]


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join ``docs`` to materialized ``keys``. Shuffles texts only if ``keys`` is too large to broadcast."""
    keys = hint_lookup_join(keys.select(*DOC_KEY_COLUMNS), keys.count())
    return docs.join(keys, key_join_condition(docs, keys), how)


def with_struct_fields(df: DataFrame, struct: Sql, names: Sequence[str]) -> DataFrame:
    """Expand an expensive struct expression into the columns ``names``, replacing existing columns of those names.

    Wrapping the struct in a generator stops Spark from inlining its expression into downstream filters.
    """
    return df.select(
        *columns_except(df, names), F.expr(f"inline(array({struct}))").alias(*names)
    )


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case. ``names`` must be lowercase."""
    return [
        df["`" + name.replace("`", "``") + "`"]
        for name in df.columns
        if name.lower() not in names
    ]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its scan to use every core. Larger inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if 0 < input_bytes(df) < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by hash, so the result does not depend on partitioning."""
    hash_bucket = F.pmod(F.xxhash64(*df.columns), F.lit(max(df.count(), 1)))
    return (
        df.where(hash_bucket < 2 * max_rows)
        .distinct()
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )


def _key_exprs(docs: DataFrame) -> tuple[Column, Column]:
    return doc_id_column(docs), F.xxhash64(docs["text"])
