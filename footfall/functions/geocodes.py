"""Expressions for FIPS codes: strings whose prefixes form a hierarchy from state down to block group."""

from __future__ import annotations

import string

from footfall.functions.literals import Sql, is_in

# Code length at each geographic level.
STATE, COUNTY, TRACT = 2, 5, 11

# State codes at or above this value are territories.
FIRST_TERRITORY_FIPS = "57"


def parent_code(code: Sql, level: int) -> Sql:
    """Return the code of the enclosing ``STATE``, ``COUNTY`` or ``TRACT``."""
    return f"substr({code}, 1, {level})"


def is_domestic(code: Sql) -> Sql:
    """Check whether the code starts with two digits, which excludes foreign codes and values like ``unknown``."""
    second_is_digit = is_in(f"substr({code}, 2, 1)", string.digits)
    # ':' follows '9' in code point order. Unlike a regex, a range predicate is pushed down to the scan.
    return f"({code} >= '0' and {code} < ':' and {second_is_digit})"


def is_in_states(code: Sql) -> Sql:
    """Check whether the state prefix sorts before the territories. False for codes that start with a letter."""
    return f"({code} < '{FIRST_TERRITORY_FIPS}')"
