"""Calendar of observed dates and the state policy orders in effect on each date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import (
    epi_week_columns,
    nearest_month_start,
    parse_month_first_date,
)
from footfall.functions.literals import Sql
from footfall.functions.numeric import flag
from footfall.functions.periods import (
    event_time,
    in_period,
    interval_value,
    on_epi_days,
)
from footfall.functions.windows import first_date_with, over_series
from footfall.operators.relational import with_columns
from footfall.operators.reshape import explode_over_axis
from footfall.plans.columns import CALENDAR_COLUMNS, POLICY_COLUMNS, STATE_DAY_KEYS
from footfall.runtime import spread

POLICY_YEAR = 2020

# Days treated as holidays: epidemiological year, week and weekday (1 is Sunday).
HOLIDAYS = (
    (2019, 8, 1),
    (2019, 16, 5),
    (2019, 22, 1),
    (2020, 8, 1),
    (2020, 12, 2),
    (2020, 15, 5),
    (2020, 22, 1),
)

# Maps each order's flag column to the prefix of its start and end date columns in the policy sheet.
POLICY_ORDER_PREFIXES = {
    "elective_ban": "elective",
    "stay_at_home": "stay_home",
    "nonessential": "nonessential",
}
PERIOD_COLUMNS = tuple(
    f"{prefix}_{bound}"
    for prefix in POLICY_ORDER_PREFIXES.values()
    for bound in ("start", "end")
)

# Two alternative codings of when a ban on elective procedures also covered surgery at the sites.
SURGICAL_CODINGS = ("surgical", "surgical2")

EpiDays = Sequence[tuple[int, int, int]]


def build_epi_calendar(dates: DataFrame, holidays: EpiDays = HOLIDAYS) -> DataFrame:
    """Add the epidemiological week, holiday flag, aligned date and nearest month start to the distinct ``dates``."""
    return with_columns(
        _with_calendar(dates, holidays, POLICY_YEAR),
        month_start=nearest_month_start("date"),
    )


def policy_periods(state_policies: DataFrame, states: DataFrame) -> DataFrame:
    """Key the policy sheet by ``state_fips`` and parse its manually entered dates. Unknown states are dropped."""
    date_exprs = (
        f"{parse_month_first_date(name)} as {name}" for name in PERIOD_COLUMNS
    )
    return state_policies.join(F.broadcast(states), "state_name").selectExpr(
        "state_fips", *date_exprs, "ban_intervals"
    )


def policy_calendar(
    periods: DataFrame,
    dates: DataFrame,
    holidays: EpiDays = HOLIDAYS,
    policy_year: int = POLICY_YEAR,
) -> DataFrame:
    """Return one row per state for each of the distinct ``dates``, with policy flags and event times.

    Order end dates are exclusive. Surgical ban end dates are inclusive, and these bans apply only while the
    elective ban is in effect. Event times are computed from ``cf_date``, so a day in an earlier year has the
    same event time as its counterpart in the policy year.
    """
    calendar_df = _with_calendar(
        spread(explode_over_axis(periods, dates), "state_fips"),
        holidays,
        policy_year,
        "state_fips",
    )
    calendar_df = with_columns(
        calendar_df,
        **{
            name: in_period("date", f"{prefix}_start", f"{prefix}_end")
            for name, prefix in POLICY_ORDER_PREFIXES.items()
        },
    )
    calendar_df = with_columns(
        calendar_df,
        stay_at_home_ne="greatest(stay_at_home, nonessential)",
        **{coding: _surgical_ban_expr(coding) for coding in SURGICAL_CODINGS},
    )
    calendar_df = with_columns(
        calendar_df,
        relative_time_elective=event_time("cf_date", "elective_start", "elective_end"),
        relative_time_stayhome=event_time(
            "cf_date", first_date_with("stay_at_home_ne", ["state_fips"])
        ),
    )
    return calendar_df.selectExpr(*STATE_DAY_KEYS, *CALENDAR_COLUMNS, *POLICY_COLUMNS)


def _surgical_ban_expr(coding: str) -> Sql:
    in_force_expr = interval_value(
        "date", f"filter(ban_intervals, ban -> ban.coding = '{coding}')", "in_force"
    )
    return f"if(elective_ban = 1, {in_force_expr}, 0)"


def _with_calendar(
    df: DataFrame, holidays: EpiDays, policy_year: int, *partition_cols: str
) -> DataFrame:
    """Add the calendar columns. ``cf_date`` is the latest date with the same week and weekday."""
    return with_columns(
        with_columns(df, **epi_week_columns("date")),
        year20=flag(f"eyear = {policy_year}"),
        holiday=on_epi_days(holidays),
        cf_date=over_series("max(date)", [*partition_cols, "eweek", "dow"]),
    )
