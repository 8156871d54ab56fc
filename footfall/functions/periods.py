"""Date-range flags and event-time expressions."""

from __future__ import annotations

from collections.abc import Iterable

from footfall.functions.literals import Sql
from footfall.functions.numeric import flag, or_zero

# Event time assigned to never-treated units. It is also the reference period in event studies.
NEVER_TREATED = -1


def in_period(day: Sql, start: Sql, end: Sql) -> Sql:
    """Flag days in ``[start, end)`` with 1. A null start never matches; a null end is open-ended."""
    return flag(f"{day} >= {start} and ({end} is null or {day} < {end})")


def interval_value(day: Sql, intervals: Sql, field: str) -> Sql:
    """Return ``field`` of the first interval whose ``[first_date, last_date]`` contains ``day``, or 0 if none does.

    The array is searched within each row, so overlapping intervals never duplicate rows.
    """
    matching_intervals = f"filter({intervals}, entry -> entry.first_date <= {day} and {day} <= entry.last_date)"
    return or_zero(f"get({matching_intervals}, 0).{field}")


def on_epi_days(days: Iterable[tuple[int, int, int]]) -> Sql:
    """Flag rows with 1 where (``eyear``, ``eweek``, ``dow``) matches one of ``days``."""
    conditions = (
        f"eyear = {year} and eweek = {week} and dow = {dow}" for year, week, dow in days
    )
    return flag(" or ".join(conditions) or "false")


def event_time(day: Sql, start: Sql, end: Sql = "null") -> Sql:
    """Return days since ``start``, or ``NEVER_TREATED`` if it is null. Always null on or after ``end``."""
    return (
        f"if({day} >= {end}, null, coalesce(datediff({day}, {start}), {NEVER_TREATED}))"
    )
