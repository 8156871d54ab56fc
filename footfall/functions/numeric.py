"""Row-wise arithmetic, flag and bucketing expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from footfall.functions.literals import Sql, literal


def flag(condition: Sql) -> Sql:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"


def or_zero(value: Sql) -> Sql:
    """Replace null with a zero of the value's type."""
    return f"coalesce({value}, 0)"


def all_finite(values: Iterable[Sql]) -> Sql:
    """Check whether all values are finite. A null input yields null, unless another value is non-finite."""
    return (
        "("
        + " and ".join(f"abs(double({value})) < double('inf')" for value in values)
        + ")"
    )


def row_sum(values: Iterable[Sql]) -> Sql:
    """Return the row-wise sum, or null if any value is null."""
    return f"({' + '.join(values)})"


def strict_least(first: Sql, second: Sql) -> Sql:
    """Return the smaller of two values. Unlike ``least``, the result is null if either is null."""
    return f"if({first} is null or {second} is null, null, least({first}, {second}))"


def bucketize(score: Sql, buckets: Sequence[tuple[float, str]]) -> Sql:
    """Return the label of the first matching (inclusive upper bound, label) bucket, or null if none matches."""
    cases = " ".join(
        f"when {score} <= {literal(bound)} then {literal(label)}"
        for bound, label in buckets
    )
    return f"(case {cases} end)"


def pseudo_log10(value: Sql, sigma: float = 1.0) -> Sql:
    """Apply a pseudo-log transform that is linear near zero and approaches log10 for large values."""
    return f"(asinh({value} / {literal(2.0 * sigma)}) / ln(10))"


def from_pseudo_log10(log_value: Sql, sigma: float = 1.0) -> Sql:
    """Invert :func:`pseudo_log10`."""
    return f"({literal(2.0 * sigma)} * sinh({log_value} * ln(10)))"
