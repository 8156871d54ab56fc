"""Regression specifications for the study, grouped into suites that are reported together.

Unless a suite specifies otherwise, each model is a Poisson regression on the core rows of the site sample,
with site and week-by-weekday fixed effects and standard errors clustered by state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from footfall.estimation import (
    LEAST_SQUARES,
    NEGATIVE_BINOMIAL,
    PROBIT,
    Factor,
    Fit,
    Model,
    Regressor,
    fit_models,
)
from footfall.estimation.designs import (
    by_cohort,
    event_study,
    two_part,
    with_average_effect,
)
from footfall.functions.periods import NEVER_TREATED
from footfall.plans.policy import SURGICAL_CODINGS
from footfall.plans.samples import (
    COHORT_INPUTS,
    DEFAULT_WINDOW,
    StudyWindow,
    filter_core_rows,
    with_cohorts,
)
from footfall.runtime import materialize
from footfall.settings import DEFAULT_SETTINGS, Settings

Key = tuple[str, ...]
Fits = dict[Key, Fit]

SITE, STATE = "placekey", "state_fips"


@dataclass(frozen=True, eq=False)
class Suite:
    """A group of models for one panel ``unit``, indexed by their values for the ``keys`` columns."""

    name: str
    keys: tuple[str, ...]
    models: Mapping[Key, Model]
    unit: str = SITE
    finish: Callable[[Fit], Fit] = lambda fit: fit


WEEKDAY_OF_WEEK_FACTOR = Factor("weekday_of_week", ("eweek", "dow"))
STATE_FACTOR = Factor("state", ("state_fips",))

BASELINE_TERMS = ("year20", "elective_ban", "holiday", "unemployment_rate")
CONTROLS = {
    "none": (),
    "new": ("new7_cases_per100k",),
    "new_home": ("new7_cases_per100k", "stay_at_home_ne"),
    "cum": ("cum_cases_per100k",),
    "cum_home": ("cum_cases_per100k", "stay_at_home_ne"),
}
# The main model's terms with the surgical ban listed earlier. Order determines which of two collinear terms is kept.
ROBUSTNESS_TERMS = (
    "year20",
    "elective_ban",
    "surgical2",
    "holiday",
    "unemployment_rate",
    *CONTROLS["new_home"],
)
COHORT_CONTROLS = (
    "year20",
    "surgical2",
    "holiday",
    "unemployment_rate",
    *CONTROLS["new_home"],
)

# If both coefficients are zero, only policy and case rates explain the difference between the two years.
YEAR_GAP_TERMS = ("year20", "unemployment_rate")

COUNT_OUTCOMES = ("visitors", "weekly_visit_counts", "weekly_visitor_counts")
SITE_OUTCOMES = (*COUNT_OUTCOMES, "distance_from_home", "median_dwell")
WEEKLY_STATE_OUTCOMES = (
    "weekly_visit_counts",
    "weekly_visitor_counts",
    "within_state_visitors",
    "outof_state_visitors",
    "left_state_visitors",
)
STATE_OUTCOMES = (
    "visitors",
    "median_dwell",
    "distance_from_home",
    "visitors_dur_1h",
    "visitors_dur_1_4h",
    "visitors_dur_4h",
    *WEEKLY_STATE_OUTCOMES,
)

SITE_TYPES = {
    "all": "true",
    "surgical": "surgical_site = 1",
    "other": "surgical_site = 0",
}
STATE_STRATA = {
    "may_refuse": "may_refuse = 1",
    "no_refusal": "may_refuse = 0",
    "hostile": "stance = 'Hostile'",
    "supportive": "stance = 'Supportive'",
}

# Reference periods for each cohort's daily effects, in days relative to the start of the ban.
BASELINE_DAYS = (-21, -14)
# The event study covers this many days on either side of the elective ban's start.
EVENT_DAYS = 49


def policy_model(
    outcome: str, coding: str = "surgical2", controls: str = "new_home", **options
) -> Model:
    """Build the main specification with the given surgical ban coding and control set."""
    return Model(
        outcome,
        (*BASELINE_TERMS, coding, *CONTROLS[controls]),
        WEEKDAY_OF_WEEK_FACTOR,
        STATE_FACTOR,
        **options,
    )


def robustness_model(outcome: str, *extra_terms: Regressor, **options) -> Model:
    return Model(
        outcome,
        (*ROBUSTNESS_TERMS, *extra_terms),
        WEEKDAY_OF_WEEK_FACTOR,
        STATE_FACTOR,
        **options,
    )


def site_log_model(outcome: str) -> Model:
    """Build a log-linear least squares model on rows before any ban's repeal. Counts can be 0, so they use log1p."""
    response = f"log1p({outcome})" if outcome in COUNT_OUTCOMES else f"ln({outcome})"
    return policy_model(response, family=LEAST_SQUARES, where="before_repeal")


def state_log_model(outcome: str) -> Model:
    return policy_model(
        f"ln({outcome})", family=LEAST_SQUARES, where="before_repeal", weight="pop"
    )


def cohort_model(model: Model, period: str, baseline: Iterable[int]) -> Model:
    """Replace the elective ban term of a log-linear model with effects by start cohort and ``period``."""
    return by_cohort(
        replace(model, terms=COHORT_CONTROLS), "elective_start", period, baseline
    )


def event_study_model() -> Model:
    """Build an event study of daily visits around the elective ban and stay-at-home order, versus the prior year."""
    event_time_cols = {
        "elective": "relative_time_elective",
        "stay_home": "relative_time_stayhome",
    }
    condition = f"abs(relative_time_elective) <= {EVENT_DAYS} and (relative_time_elective < 0 or elective_ban = 1)"
    base_model = Model(
        "visitors",
        (),
        Factor("aligned_date", ("cf_date",)),
        STATE_FACTOR,
        where=condition,
    )
    return event_study(
        base_model,
        event_time_cols,
        treated="year20 = 1",
        suffix="_2020",
        baseline=NEVER_TREATED,
    )


DAILY_VISITS = Suite("poisson_daily_visits", (), {(): policy_model("visitors")})
ANY_VISIT_SUITE = Suite(
    "probit_any_visit", (), {(): policy_model("visitors", family=PROBIT)}
)

STATE_LEVEL_SUITE = Suite(
    "poisson_state_outcomes",
    ("outcome", "coding"),
    {
        (y, coding): policy_model(y, coding, weight="pop")
        for y in STATE_OUTCOMES
        for coding in SURGICAL_CODINGS
    },
    STATE,
)
CONTROL_GRID_SUITE = Suite(
    "poisson_control_grid",
    ("coding", "controls"),
    {
        (coding, name): policy_model("visitors", coding, name)
        for coding in SURGICAL_CODINGS
        for name in CONTROLS
    },
)
SITE_TYPE_SUITE = Suite(
    "poisson_by_site_type",
    ("stratum", "outcome", "coding"),
    {
        (stratum, y, coding): policy_model(y, coding, where=condition)
        for stratum, condition in SITE_TYPES.items()
        for y in (*SITE_OUTCOMES, "in_state", "out_state")
        for coding in SURGICAL_CODINGS
    },
)
EVENT_STUDY_SUITE = Suite(
    "event_study", ("outcome",), {("visitors",): event_study_model()}
)
NEVER_IMPUTED_SUITE = Suite(
    "poisson_never_imputed",
    ("outcome",),
    {(y,): robustness_model(y, where="max_interpolated = 0") for y in SITE_OUTCOMES},
)
SITE_LOG_LINEAR_SUITE = Suite(
    "loglinear_site_fits",
    ("outcome",),
    {(y,): site_log_model(y) for y in SITE_OUTCOMES},
)
STATE_LOG_LINEAR_SUITE = Suite(
    "loglinear_state_fits",
    ("outcome",),
    {(y,): state_log_model(y) for y in WEEKLY_STATE_OUTCOMES},
    STATE,
)
SITE_COHORT_SUITE = Suite(
    "site_average_effects",
    ("outcome",),
    {
        ("visitors",): cohort_model(
            site_log_model("visitors"), "elective_days", BASELINE_DAYS
        ),
        **{
            (y,): cohort_model(site_log_model(y), "elective_weeks", (-3, -2))
            for y in SITE_OUTCOMES[1:]
        },
    },
    finish=with_average_effect,
)
STATE_COHORT_SUITE = Suite(
    "state_average_effects",
    ("outcome",),
    {
        (y,): cohort_model(state_log_model(y), "elective_weeks", (-7,))
        for y in WEEKLY_STATE_OUTCOMES
    },
    STATE,
    finish=with_average_effect,
)
TWO_PART_SUITE = Suite(
    "two_part_models",
    ("outcome", "part"),
    {
        (y, part): model
        for y in COUNT_OUTCOMES
        for part, model in two_part(policy_model(y)).items()
    },
)
STATE_STRATA_SUITE = Suite(
    "poisson_by_state_strata",
    ("stratum", "outcome"),
    {
        (stratum, y): robustness_model(y, where=condition)
        for stratum, condition in STATE_STRATA.items()
        for y in SITE_OUTCOMES
    },
)
NEGATIVE_BINOMIAL_SUITE = Suite(
    "negbin_outcomes",
    ("outcome",),
    {(y,): robustness_model(y, family=NEGATIVE_BINOMIAL) for y in SITE_OUTCOMES},
)
MOBILITY_CONTROL_SUITE = Suite(
    "poisson_mobility_control",
    ("outcome",),
    {
        (y,): robustness_model(y, Regressor("log_total_visits", "ln(total_visits)"))
        for y in SITE_OUTCOMES
    },
)

# Panel regression suites included in the full analysis.
ALL_SUITES = (
    STATE_LEVEL_SUITE,
    CONTROL_GRID_SUITE,
    SITE_TYPE_SUITE,
    EVENT_STUDY_SUITE,
    NEVER_IMPUTED_SUITE,
    SITE_LOG_LINEAR_SUITE,
    STATE_LOG_LINEAR_SUITE,
    SITE_COHORT_SUITE,
    STATE_COHORT_SUITE,
    TWO_PART_SUITE,
    STATE_STRATA_SUITE,
    NEGATIVE_BINOMIAL_SUITE,
    MOBILITY_CONTROL_SUITE,
)


def split_suites_by_unit(suites: Sequence[Suite]) -> tuple[list[Suite], list[Suite]]:
    """Split ``suites`` into site-level and state-level lists."""
    return [suite for suite in suites if suite.unit == SITE], [
        suite for suite in suites if suite.unit == STATE
    ]


def get_required_columns(suites: Iterable[Suite]) -> set[str]:
    """Return a superset of the sample column names that the suites require."""
    identifiers = {
        name
        for suite in suites
        for model in suite.models.values()
        for name in (suite.unit, *model.words())
    }
    return (
        identifiers | set(COHORT_INPUTS)
        if "before_repeal" in identifiers
        else identifiers
    )


def with_clustered_errors(model: Model, settings: Settings) -> Model:
    """Return a copy of a site-level model with standard errors clustered by ``settings.cluster_by``."""
    return replace(model, cluster=Factor("cluster", (settings.cluster_by,)))


def fit_suites(
    sample: DataFrame, suites: Iterable[Suite], settings: Settings = DEFAULT_SETTINGS
) -> dict[str, Fits]:
    """Fit suites with the same panel unit in shared passes over ``sample``, and return the fits by suite name."""
    suites = list(suites)
    (unit,) = {suite.unit for suite in suites}
    core_df = filter_core_rows(sample)
    if "before_repeal" in get_required_columns(suites):
        core_df = with_cohorts(core_df, unit, settings.window)
    models = {
        (suite.name, *key): model
        for suite in suites
        for key, model in suite.models.items()
    }
    if unit == SITE:
        models = {
            key: with_clustered_errors(model, settings) for key, model in models.items()
        }
    fits = fit_models(core_df, unit, models)
    return {
        suite.name: {
            key: suite.finish(fits[(suite.name, *key)]) for key in suite.models
        }
        for suite in suites
    }


def fit_origin_flows(
    origin_sample: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> Fit:
    """Fit weekly visitors per resident device, with a fixed effect for each (site, home county) pair.

    A Poisson regression of this rate, weighted by device count, has the same score and information matrix
    as a regression of the visitor count with log device count as the offset.
    """
    device_col = "number_devices_residing"
    core_df = origin_sample.where(
        f"eweek <= {window.last_core_week} and {device_col} > 0"
    )
    pairs_df = materialize(
        core_df.selectExpr("*", f"to_json(struct({SITE}, home_county_fips)) as pair")
    )
    (fit,) = fit_models(
        pairs_df,
        "pair",
        {"flows": policy_model(f"visitor_count / {device_col}", weight=device_col)},
    ).values()
    return fit
