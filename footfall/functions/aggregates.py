"""Aggregate expressions not built into Spark, mostly variants that propagate nulls."""

from __future__ import annotations

from footfall.functions.literals import Sql


def strict_sum(value: Sql) -> Sql:
    """Return the sum, or null if any value is null."""
    return f"if(bool_and({value} is not null), sum({value}), null)"


def sum_if(condition: Sql, value: Sql) -> Sql:
    """Sum the non-null values where ``condition`` is true, returning 0 if there are none."""
    return f"coalesce(sum(if({condition}, {value}, null)), 0)"


def weighted_mean(value: Sql, weight: Sql, *, skip_nulls: bool = False) -> Sql:
    """Return the weighted mean, or null if the weights sum to 0.

    Zero-weight rows are always ignored. A null value or weight in any other row makes the result null,
    unless ``skip_nulls`` is set to exclude those rows.
    """
    mean = (
        f"try_divide(sum({value} * {weight}), sum(if({value} is null, null, {weight})))"
    )
    is_valid = f"{weight} is not null and ({value} is not null or {weight} = 0)"
    return mean if skip_nulls else f"if(bool_and({is_valid}), {mean}, null)"


def collect_map(key: Sql, value: Sql) -> Sql:
    """Collect a group's key-value pairs into a map, skipping null keys. Keys must be unique within the group.

    Use only with low-cardinality keys, such as dates or states, to keep the map size bounded.
    """
    return f"map_from_entries(collect_list(if({key} is null, null, struct({key}, {value}))))"
