"""Window expressions over each time series in a panel.

All assume that rows are unique on the partition keys and ``date``. Window partition size is then
bounded by the number of dates, regardless of skew in the raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from footfall.functions.literals import Sql


def over_series(aggregate: Sql, keys: Sequence[str]) -> Sql:
    """Evaluate an aggregate such as ``count(*)`` over a window partitioned by ``keys``."""
    return f"({aggregate} over (partition by {', '.join(keys)}))"


def first_date_with(flag: Sql, keys: Sequence[str]) -> Sql:
    """Return the earliest date in the series where ``flag`` is 1, or null if there is none."""
    return over_series(f"min(if({flag} = 1, date, null))", keys)


def last_date_with(flag: Sql, keys: Sequence[str]) -> Sql:
    """Return the latest date in the series where ``flag`` is 1, or null if there is none."""
    return over_series(f"max(if({flag} = 1, date, null))", keys)


def trailing_mean(value: Sql, keys: Sequence[str], window_size: int) -> Sql:
    """Return the rolling mean of non-null values over the last ``window_size`` rows, including the current row."""
    return f"(avg({value}) over (partition by {', '.join(keys)} order by date rows {window_size - 1} preceding))"


def year_over_year(
    value: Sql, keys: Sequence[str], year: Sql, base_year: int, target_year: int
) -> Sql:
    """Subtract the ``base_year`` value with the same keys. The result is null unless both years have a row."""
    base_value = over_series(f"max(if({year} = {base_year}, {value}, null))", keys)
    has_target = over_series(f"bool_or({year} = {target_year})", keys)
    return f"if({has_target}, {value} - {base_value}, null)"
