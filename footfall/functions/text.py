"""Expressions that parse numbers, flags and names from manually entered or published text."""

from __future__ import annotations

from collections.abc import Iterable

from footfall.functions.literals import Sql, literal

_DECIMAL_PATTERN = literal(r"\A *-?[0-9]+(\.[0-9]+)? *\z")
_NAME_PATTERN = literal(r"^[\p{L}, ]*")


def contains_any(text: Sql, substrings: Iterable[str]) -> Sql:
    """Check whether the text contains any of the literal ``substrings``."""
    return (
        "("
        + (
            " or ".join(
                f"contains({text}, {literal(substring)})" for substring in substrings
            )
            or "false"
        )
        + ")"
    )


def trim_to_null(text: Sql) -> Sql:
    """Trim surrounding spaces, returning null if the result is empty or ``NA``."""
    return f"if(trim({text}) in ('', 'NA'), null, trim({text}))"


def parse_decimal(text: Sql) -> Sql:
    """Parse a plain decimal, allowing surrounding spaces. Other input, such as ``-`` or ``1e3``, yields null."""
    return f"if({text} rlike {_DECIMAL_PATTERN}, try_cast({text} as double), null)"


def parse_count(text: Sql) -> Sql:
    """Parse the leading digits of a published count, defaulting to 0. For example, ``1,234 (5.6)`` yields 1234."""
    return f"coalesce(try_cast(regexp_extract(replace({text}, ','), '^[0-9]+', 0) as bigint), 0)"


def strip_footnotes(name: Sql) -> Sql:
    """Strip footnote markers by keeping only the name's leading letters, commas and spaces, then trimming."""
    return f"trim(regexp_extract({name}, {_NAME_PATTERN}, 0))"
