"""Python values as SQL text."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

Sql = str
Value = str | int | float | date


def literal(value: Value) -> Sql:
    """A constant. Text is escaped, so it may hold anything."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
            + "'"
        )
    if isinstance(value, date):
        return f"date'{value.isoformat()}'"
    return f"double('{value}')" if isinstance(value, float) else f"({value})"


def is_in(expression: Sql, values: Iterable[Value]) -> Sql:
    """Whether the expression is one of ``values``, of which there may be none."""
    listed = ", ".join(map(literal, values))
    return f"({expression} in ({listed}))" if listed else "false"


def array_of(expressions: Iterable[Sql]) -> Sql:
    return f"array({', '.join(expressions)})"


def struct_of(**fields: Sql) -> Sql:
    return f"struct({', '.join(alias_expressions(fields))})"


def alias_expressions(expressions: Mapping[str, Sql]) -> list[Sql]:
    """Select-list items that give each expression its name."""
    return [f"{expression} as {name}" for name, expression in expressions.items()]


def recode(
    expression: Sql, mapping: Mapping[Value, Value], otherwise: Sql = "null"
) -> Sql:
    """Translate the listed values, and give ``otherwise`` for the rest."""
    cases = " ".join(
        f"when {literal(old)} then {literal(new)}" for old, new in mapping.items()
    )
    return f"(case {expression} {cases} else {otherwise} end)" if cases else otherwise
