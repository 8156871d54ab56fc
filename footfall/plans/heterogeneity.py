"""Heterogeneous policy effects: models fitted by stratum, by county and day, and across sites."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from footfall.estimation import (
    INTERCEPT,
    LEAST_SQUARES,
    POISSON,
    Factor,
    Fit,
    Model,
    MultiwayModel,
    Regressor,
    fit_by,
    fit_cells,
    fit_multiway,
    fit_regression,
)
from footfall.functions.literals import is_in, literal
from footfall.operators.relational import aggregate_by
from footfall.plans.estimates import EVENT_ZERO_TOLERANCE
from footfall.plans.goodness import LIKELIHOOD_STATISTICS
from footfall.plans.models import (
    BASELINE_DAYS,
    STATE_FACTOR,
    COHORT_CONTROLS,
    SITE,
    Fits,
    policy_model,
    site_log_model,
)
from footfall.plans.samples import (
    COHORT_INPUTS,
    DEFAULT_WINDOW,
    StudyWindow,
    filter_core_rows,
    with_cohorts,
)
from footfall.runtime import materialize, run_concurrently
from footfall.settings import DEFAULT_SETTINGS, Settings

SITE_FACTOR = Factor("site", (SITE,))
COUNTY_WEEK_FACTOR = Factor("county_week", ("county_fips", "eyear", "eweek"))
WEEKDAY_FACTOR = Factor("weekday", ("dow",))
# Weekly fixed effects, from the coarsest to the finest geographic level.
WEEKLY_SHOCKS = (
    Factor("week", ("eyear", "eweek")),
    Factor("state_week", ("state_fips", "eyear", "eweek")),
    COUNTY_WEEK_FACTOR,
)

STRATIFY_COLUMNS = ("state_fips", "naics_code")
# Regressors for each site's change in visits, averaged per site over the policy year.
EXPOSURES = (
    "elective_ban",
    "surgical2",
    "stay_at_home_ne",
    "new7_cases_per100k",
    "unemployment_rate",
)

_MAIN_MODEL = policy_model("visitors")
# Sample columns required by the functions below.
REQUIRED_COLUMNS = {
    SITE,
    *_MAIN_MODEL.words(),
    *COUNTY_WEEK_FACTOR.columns,
    *COHORT_INPUTS,
    "surgical_site",
    "pop",
}


def fit_by_stratum(
    sample: DataFrame, stratify_columns: Sequence[str] = STRATIFY_COLUMNS
) -> Fits:
    """Fit the main model for each value of each column in ``stratify_columns``, and on the pooled sample.

    Results are keyed by column and value. A stratum may lie within one state, so standard errors are clustered by site.
    """
    models = {"visitors": replace(_MAIN_MODEL, cluster=SITE_FACTOR)}
    fits_by_stratum = fit_by(
        filter_core_rows(sample), SITE, models, stratify_columns, pooled=True
    )
    return {stratum: fits["visitors"] for stratum, fits in fits_by_stratum.items()}


def fit_within_county_weeks(sample: DataFrame) -> Fits:
    """Fit the main terms with site, county-week and weekday fixed effects, keyed by model family.

    A policy's effect is identified only from the weeks in which it began or ended, so local weekly shocks cannot
    confound it. The year term is absorbed by the county-week effects and omitted.
    """
    fixed_effects = (SITE_FACTOR, COUNTY_WEEK_FACTOR, WEEKDAY_FACTOR)
    nested_effects = (SITE_FACTOR.name, COUNTY_WEEK_FACTOR.name)
    models = {
        (name,): MultiwayModel(
            outcome,
            _MAIN_MODEL.terms,
            fixed_effects,
            STATE_FACTOR,
            family,
            nested=nested_effects,
        )
        for name, outcome, family in (
            ("ols", "log1p(visitors)", LEAST_SQUARES),
            ("poisson", "visitors", POISSON),
        )
    }
    fit_tasks = [
        partial(fit_multiway, filter_core_rows(sample), model)
        for model in models.values()
    ]
    return dict(zip(models, run_concurrently(sample.sparkSession, fit_tasks)))


def fit_by_weekly_shocks(
    sample: DataFrame, shocks: Sequence[Factor] = WEEKLY_SHOCKS
) -> Fits:
    """Fit the main Poisson terms with site, weekday and shock fixed effects for each of ``shocks``, keyed by its name.

    The likelihood statistics show how much finer shocks explain; the coefficients show whether policy effects
    are robust to them.
    """

    def fit_with_shock(shock: Factor) -> Fit:
        is_nested_in_state = not {"state_fips", "county_fips"}.isdisjoint(shock.columns)
        nested_effects = (
            (SITE_FACTOR.name, shock.name)
            if is_nested_in_state
            else (SITE_FACTOR.name,)
        )
        model = MultiwayModel(
            "visitors",
            _MAIN_MODEL.terms,
            (SITE_FACTOR, shock, WEEKDAY_FACTOR),
            STATE_FACTOR,
            nested=nested_effects,
        )
        return fit_multiway(
            filter_core_rows(sample), replace(model, statistics=LIKELIHOOD_STATISTICS)
        )

    fits = run_concurrently(
        sample.sparkSession, [partial(fit_with_shock, shock) for shock in shocks]
    )
    return {(shock.name,): fit for shock, fit in zip(shocks, fits)}


def estimate_county_ban_effects(
    sample: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the elective ban's effect on log daily visits per county, treatment cohort and relative day in one fit."""
    period_factor = Factor(
        "period", ("period",), f"not {is_in('period', BASELINE_DAYS)}"
    )
    return _fit_county_cells(sample, window, site_log_model("visitors"), period_factor)[
        1
    ]


def estimate_county_poisson_effects(
    sample: DataFrame, window: StudyWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Estimate the proportional change in visits per county, treatment cohort and day of the elective ban in one fit.

    The model uses untransformed counts, so ``effect`` is a proportional change even when many days have zero visits.
    The baseline is all days before the ban. A day with zero visits in its county and cohort has no finite estimate.
    """
    fit, cells_df = _fit_county_cells(
        sample, window, _MAIN_MODEL, Factor("period", ("period",), "period >= 0")
    )
    return cells_df.selectExpr(
        "*", "expm1(estimate) as effect", f"{bool(fit.converged)} as converged"
    )


def _fit_county_cells(
    sample: DataFrame, window: StudyWindow, model: Model, period_factor: Factor
) -> tuple[Fit, DataFrame]:
    cohort_df = with_cohorts(filter_core_rows(sample), SITE, window).where(
        "before_repeal"
    )
    cohort_df = materialize(
        cohort_df.withColumnsRenamed(
            {"elective_start": "cohort", "elective_days": "period"}
        )
    )
    fit, cells_df = fit_cells(
        cohort_df,
        SITE,
        replace(model, terms=COHORT_CONTROLS),
        ("county_fips", "cohort"),
        period_factor,
    )
    value_exprs = (
        f"if(abs({name}) < {literal(EVENT_ZERO_TOLERANCE)}, 0, {name}) as {name}"
        for name in ("estimate", "std_error")
    )
    return fit, cells_df.selectExpr(
        "county_fips",
        "cohort",
        "period",
        *value_exprs,
        "cell_rows",
        f"{fit.n_obs}L as n_obs",
    )


def fit_site_changes(
    sample: DataFrame, roster: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> Fit:
    """Regress each site's log change in mean visits from the base year to the policy year on its exposures and attributes."""
    window = settings.window
    attribute_columns = ("surgical_site", "pop")

    def build_yearly_mean_expr(year: int, column: str) -> str:
        return f"avg(if(eyear = {year}, {column}, null))"

    sites_df = aggregate_by(
        filter_core_rows(sample),
        [SITE, *attribute_columns],
        change=f"try_divide({build_yearly_mean_expr(window.policy_year, 'visitors')}, {build_yearly_mean_expr(window.base_year, 'visitors')})",
        **{
            name: build_yearly_mean_expr(window.policy_year, name) for name in EXPOSURES
        },
    )
    sites_df = materialize(sites_df.join(roster.select(SITE, "naics_code"), SITE))
    industry_indicators = (
        Regressor(f"naics_{code}", f"int(naics_code = {code})")
        for code in settings.industries
    )
    terms = (
        INTERCEPT,
        *EXPOSURES,
        "surgical_site",
        Regressor("log_pop", "ln(pop)"),
        *industry_indicators,
    )
    return fit_regression(sites_df, "ln(change)", terms)
