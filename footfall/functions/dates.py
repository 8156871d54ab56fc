"""Date parsing and epidemiological calendar helpers. Invalid date strings or components yield null."""

from __future__ import annotations

from datetime import date, timedelta

from footfall.functions.literals import Sql, literal

_FILENAME_DATE_PATTERN = literal("[0-9]{4}_[0-9]{2}_[0-9]{2}")
_MONTH_FIRST_PATTERN = literal(
    r"\A *([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4}|[0-9]{2}) *\z"
)


def date_from_parts(year: Sql, month: Sql, day: Sql) -> Sql:
    """Build a date from an integer year, month and day."""
    return f"date(try_make_timestamp_ntz({year}, {month}, {day}, 0, 0, 0))"


def parse_filename_date(name: Sql) -> Sql:
    """Parse the first ``yyyy_MM_dd`` substring of a file name as a date."""
    return f"try_cast(replace(regexp_extract({name}, {_FILENAME_DATE_PATTERN}, 0), '_', '-') as date)"


def parse_month_first_date(text: Sql) -> Sql:
    """Parse a manually entered date such as ``3/7/2020``, ``03-07-2020`` or ``3/7/20``. Two-digit years mean 20yy."""
    month, day, year = (
        f"regexp_extract({text}, {_MONTH_FIRST_PATTERN}, {group})"
        for group in (1, 2, 3)
    )
    return f"try_cast(concat_ws('-', lpad({year}, 4, '20'), {month}, {day}) as date)"


def epi_week_columns(day: Sql) -> dict[str, Sql]:
    """Return expressions for ``eyear``, ``eweek`` and ``dow`` (1 is Sunday), using Sunday-to-Saturday weeks.

    Week 1 contains 4 January; equivalently, each week belongs to the year of its Wednesday.
    """
    wednesday = f"date_add({day}, 4 - dayofweek({day}))"
    return {
        "eyear": f"year({wednesday})",
        "eweek": f"int(ceil(dayofyear({wednesday}) / 7))",
        "dow": f"dayofweek({day})",
    }


def epi_week_start(year: int, week: int) -> date:
    """Return the Sunday on which an epidemiological week begins."""
    anchor = date(year, 1, 4)
    return anchor + timedelta(days=7 * (week - 1) - anchor.isoweekday() % 7)


def nearest_month_start(day: Sql) -> Sql:
    """Round ``day`` to the nearest month start, with ties rounding up."""
    return f"if(2 * (day({day}) - 1) < day(last_day({day})), trunc({day}, 'month'), date_add(last_day({day}), 1))"


def days_to_weeks(days: Sql) -> Sql:
    """Convert days to weeks using floor division, so day -1 falls in week -1."""
    return f"int(floor({days} / 7))"
