"""Study samples: panel rows within the study window, scaled to the population and joined to covariates.

Samples are built in two steps. ``build_*_sample`` returns a lazy plan. ``balance_*`` needs a full pass
over the rows before it can flag any, so it materializes them. Drop unneeded columns between the two
steps so that Spark never reads their source feeds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.dates import epi_week_start, nearest_month_start
from footfall.functions.literals import Sql, is_in, literal
from footfall.functions.numeric import flag
from footfall.functions.windows import over_series
from footfall.operators.cohorts import with_cohort_time
from footfall.operators.relational import with_columns, aggregate_by
from footfall.plans.columns import (
    CALENDAR_COLUMNS,
    COVARIATE_COLUMNS,
    POLICY_COLUMNS,
    CASE_RATE_COLUMNS,
    SITE_DAY_KEYS,
    STATE_DAY_KEYS,
    STATE_FLOW_COLUMNS,
    VISIT_COUNT_COLUMNS,
    VISIT_COLUMNS,
)
from footfall.runtime import materialize, limit_task_size

IMPUTATION_FLAGS = ("interpolated", "max_interpolated")

# Columns required in every sample, and the additional columns that :func:`with_cohorts` reads.
ESSENTIAL_COLUMNS = ("state_fips", "date", "eweek", "dow", "n_days")
COHORT_INPUTS = ("elective_ban", "surgical2")

# Relative day assigned to base-year rows and never-treated units.
UNTREATED_DAY = -7

# Monthly data is joined on the nearest month start, so dates late in a month use the next month's values.
_MONTH_START = f"{nearest_month_start('date')} as month_start"


@dataclass(frozen=True)
class StudyWindow:
    """The range of weeks compared between the policy year and the base year.

    Panel balance is evaluated over all weeks up to ``last_week``, while the models use only the *core*
    period: the working days up to ``last_core_week``.
    """

    base_year: int = 2019
    policy_year: int = 2020
    first_week: int = 6
    last_core_week: int = 22
    last_week: int = 23
    working_days: tuple[int, int] = (2, 6)

    def holds_date(self) -> Sql:
        """Return a predicate matching dates in the window, using plain ranges to allow predicate pushdown."""
        range_conditions = (
            f"date >= {literal(epi_week_start(year, self.first_week))}"
            f" and date < {literal(epi_week_start(year, self.last_week + 1))}"
            for year in (self.base_year, self.policy_year)
        )
        return f"({' or '.join(range_conditions)})"

    def months(self) -> set[int]:
        """Return the months that overlap the window, as yyyyMM integers."""
        start_dates = (
            epi_week_start(year, self.first_week)
            for year in (self.base_year, self.policy_year)
        )
        num_days = 7 * (self.last_week - self.first_week + 1)
        return {
            int(f"{start + timedelta(offset):%Y%m}")
            for start in start_dates
            for offset in range(num_days)
        }

    def is_working_day(self) -> Sql:
        return f"(dow between {self.working_days[0]} and {self.working_days[1]})"

    def is_core_day(self) -> Sql:
        """Return a predicate on ``eweek`` and ``dow`` matching core days. Assumes the row is within the window."""
        return f"(eweek <= {self.last_core_week} and {self.is_working_day()})"


DEFAULT_WINDOW = StudyWindow()


def imputed_weeks(
    site_panel: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Flag whether each site-week in the window had no visits, and whether the site had any such week."""
    flagged_df = _with_imputation_flags(site_panel, window).where(
        "weekly_visit_counts is not null"
    )
    return flagged_df.selectExpr(
        "placekey", "eyear", "eweek", *IMPUTATION_FLAGS, "n_days"
    ).distinct()


def build_site_sample(
    site_panel: DataFrame,
    scale_factors: DataFrame,
    strata: DataFrame,
    unemployment: DataFrame,
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build the site sample from working days in the window that have a weekly count and all covariates."""
    df = _with_imputation_flags(site_panel, window).where("interpolated is not null")
    df = _with_unemployment(
        _scale_to_population(df, scale_factors, strata, VISIT_COUNT_COLUMNS),
        unemployment,
        "county_fips",
        window,
    )
    site_cols = ("state_fips", "county_fips", "pop", "surgical_site")
    return df.selectExpr(
        *SITE_DAY_KEYS,
        *site_cols,
        *VISIT_COLUMNS,
        *CALENDAR_COLUMNS,
        *POLICY_COLUMNS,
        *CASE_RATE_COLUMNS,
        "n_days",
        *IMPUTATION_FLAGS,
        *COVARIATE_COLUMNS,
    )


def balance_sites(
    matched: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Flag the sites with the most observed days as ``balanced`` and their core-period rows as ``core``.

    States without a core row are dropped.
    """
    with limit_task_size(matched):
        df = materialize(matched)
    max_days, core_states = _find_longest_series(df, window)
    return with_columns(
        df.where(is_in("state_fips", core_states)),
        balanced=flag(f"n_days = {max_days}"),
        core=flag(f"n_days = {max_days} and {window.is_core_day()}"),
    )


def build_state_sample(
    state_panel: DataFrame,
    scale_factors: DataFrame,
    strata: DataFrame,
    unemployment: DataFrame,
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build the state sample from days in the window that have all covariates, including weekends."""
    df = with_columns(
        state_panel.where(window.holds_date()),
        n_days=over_series("count(*)", ["state_fips"]),
        adj_weekly_visits="weekly_visit_counts - visitors_dur_4h",
    )
    df = _scale_to_population(
        df, scale_factors, strata, (*VISIT_COUNT_COLUMNS, *STATE_FLOW_COLUMNS)
    )
    df = _with_unemployment(df, unemployment, "state_fips", window)
    measure_cols = (*VISIT_COLUMNS, *STATE_FLOW_COLUMNS, "adj_weekly_visits")
    return df.selectExpr(
        *STATE_DAY_KEYS,
        "pop",
        *measure_cols,
        *CALENDAR_COLUMNS,
        *POLICY_COLUMNS,
        *CASE_RATE_COLUMNS,
        "n_days",
        *COVARIATE_COLUMNS,
    )


def balance_states(
    matched: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Flag the core-period rows of the states with the most observed days as ``core``."""
    with limit_task_size(matched):
        df = materialize(matched)
    max_days, _ = _find_longest_series(df, window)
    return with_columns(
        df, core=flag(f"n_days = {max_days} and {window.is_core_day()}")
    )


def origin_sample(
    origin_panel: DataFrame,
    county_devices: DataFrame,
    unemployment: DataFrame,
    window: StudyWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build the weekly sample of (site, home county) pairs with at least one visitor during the window."""
    pair_keys = ["placekey", "home_county_fips"]
    df = with_columns(
        origin_panel.where(window.holds_date()),
        peak=over_series("max(visitor_count)", pair_keys),
    )
    home_devices = county_devices.withColumnRenamed("county_fips", "home_county_fips")
    df = df.where("peak > 0").join(home_devices, ["home_county_fips", "date"])
    df = _with_unemployment(
        df.selectExpr("*", _MONTH_START), unemployment, "home_county_fips", window
    )
    covariate_cols = ("number_devices_residing", "month_start", "unemployment_rate")
    return df.selectExpr(
        *pair_keys,
        "date",
        "state_fips",
        "visitor_count",
        "pop",
        *CASE_RATE_COLUMNS,
        *CALENDAR_COLUMNS,
        *POLICY_COLUMNS,
        *covariate_cols,
    )


def filter_core_rows(sample: DataFrame) -> DataFrame:
    """Return the core rows used as model input."""
    return sample.where("core = 1")


def with_cohorts(
    core_df: DataFrame, unit: str, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Add each unit's start dates and relative times for both bans, and the ``before_repeal`` flag."""
    policy_cols = {"elective": "elective_ban", "surgical": "surgical2"}
    return with_cohort_time(
        core_df, [unit], policy_cols, window.base_year, UNTREATED_DAY
    )


def _with_imputation_flags(site_panel: DataFrame, window: StudyWindow) -> DataFrame:
    """Filter to the window's working days and add ``n_days`` and imputation flags. Observed zeros count as imputed."""
    had_no_visits = "max(int(weekly_visit_counts <= 0))"
    return with_columns(
        site_panel.where(f"{window.holds_date()} and {window.is_working_day()}"),
        n_days=over_series("count(*)", ["placekey"]),
        max_interpolated=over_series(had_no_visits, ["placekey"]),
        interpolated=over_series(had_no_visits, ["placekey", "eyear", "eweek"]),
    )


def _scale_to_population(
    df: DataFrame,
    scale_factors: DataFrame,
    strata: DataFrame,
    count_cols: Sequence[str],
) -> DataFrame:
    """Join the covariates that depend only on state and day, and scale ``count_cols`` to the population."""
    state_covariates = scale_factors.selectExpr(
        *STATE_DAY_KEYS, "rescale", "total_visits", _MONTH_START
    )
    joined_df = df.join(
        F.broadcast(state_covariates.join(F.broadcast(strata), "state_fips")),
        STATE_DAY_KEYS,
    )
    return with_columns(joined_df, **{name: f"{name} * rescale" for name in count_cols})


def _with_unemployment(
    df: DataFrame, unemployment: DataFrame, area_col: str, window: StudyWindow
) -> DataFrame:
    """Join unemployment rates on ``area_col`` and ``month_start``. Unmatched rows are dropped."""
    # Safe to broadcast: once filtered to the window's months, the table is bounded by the 57,000 possible area codes.
    first_month = nearest_month_start(
        literal(epi_week_start(window.base_year, window.first_week))
    )
    last_month = nearest_month_start(
        literal(epi_week_start(window.policy_year, window.last_week + 1))
    )
    rates = unemployment.where(
        f"month_start between {first_month} and {last_month}"
    ).withColumnRenamed("area_fips", area_col)
    return df.join(F.broadcast(rates), [area_col, "month_start"])


def _find_longest_series(df: DataFrame, window: StudyWindow) -> tuple[int, list[str]]:
    """Return the maximum ``n_days`` and the states where it occurs on a core day. Collects one row per state."""
    max_in_core_expr = f"max(if({window.is_core_day()}, n_days, null))"
    state_stats = aggregate_by(
        df, ["state_fips"], most="max(n_days)", most_in_core=max_in_core_expr
    ).collect()
    max_days = max((row.most for row in state_stats), default=0)
    return max_days, sorted(
        row.state_fips for row in state_stats if row.most_in_core == max_days
    )
