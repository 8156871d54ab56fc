"""Convert the study's fitted models to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.estimation import (
    POISSON,
    PROBIT,
    Coefficient,
    Fit,
    fitted_rows,
    usable_rows,
)
from footfall.estimation.designs import AVERAGE_EFFECT, period_effects
from footfall.functions.literals import array_of, literal
from footfall.functions.numeric import row_sum
from footfall.plans.models import SITE, YEAR_GAP_TERMS, Fits, Suite, policy_model
from footfall.plans.samples import filter_core_rows
from footfall.runtime import create_local_dataframe
from footfall.sources.schemas import format_schema_fields

POLICY_TERMS = ("elective_ban", "surgical2", "stay_at_home_ne")
BAN_TERMS = ("elective_ban", "surgical2")

# Standard normal critical value for a 95% confidence interval.
Z_95 = 1.959964

# An indicator identified by a single state has a zero standard error, up to numerical noise below these tolerances.
EVENT_ZERO_TOLERANCE = 1e-6
COHORT_ZERO_TOLERANCE = 1e-9

_TERM_SCHEMA = "term string, estimate double, std_error double, n_obs bigint"

MODEL_ROWS_SUITE = Suite(
    "model_rows",
    ("family", "outcome"),
    {
        (family.name, outcome): policy_model(outcome, family=family)
        for family in (POISSON, PROBIT)
        for outcome in ("visitors", "weekly_visit_counts")
    },
)


def coefficients(spark: SparkSession, suite: Suite, fits: Fits) -> DataFrame:
    """Return one row per fit and numeric term, with ``theta`` if any model has a dispersion parameter."""
    df = _fits_to_dataframe(
        spark,
        suite.keys,
        fits,
        f"{_TERM_SCHEMA}, theta double",
        lambda fit: [
            (name, term.estimate, term.std_error, fit.n_obs, fit.theta)
            for name, term in fit.terms.items()
        ],
    )
    return (
        df
        if any(model.family.has_dispersion for model in suite.models.values())
        else df.drop("theta")
    )


def statistics(spark: SparkSession, suite: Suite, fits: Fits) -> DataFrame:
    """Return each fit's sample size, fixed-effect counts, mean outcome and goodness of fit."""
    count_fields = format_schema_fields(
        ("n_obs", "sites", "states", "time_levels"), "bigint"
    )
    schema = f"{count_fields}, mean_outcome double, squared_correlation double"
    return _fits_to_dataframe(
        spark, suite.keys, fits, schema, lambda fit: [_get_fit_statistics(fit)]
    )


def tabulate_custom_statistics(
    spark: SparkSession, suite: Suite, fits: Fits
) -> DataFrame:
    """Return one row per fit and custom statistic configured on its model."""
    return _fits_to_dataframe(
        spark,
        suite.keys,
        fits,
        "statistic string, value double",
        lambda fit: fit.statistics.items(),
    )


def tabulate_stratum_coefficients(spark: SparkSession, fits: Fits) -> DataFrame:
    """Return one row per stratification column, stratum and term, with the fit's observation and site counts."""

    def to_rows(fit: Fit) -> Iterable[tuple]:
        for name, term in fit.terms.items():
            values = (
                zero_if_negligible(value, EVENT_ZERO_TOLERANCE)
                for value in (term.estimate, term.std_error)
            )
            yield name, *values, fit.n_obs, fit.entities

    return _fits_to_dataframe(
        spark, ("split", "stratum"), fits, f"{_TERM_SCHEMA}, sites bigint", to_rows
    )


def tabulate_terms(
    spark: SparkSession, keys: Sequence[str], fits: Fits, **level_counts: str
) -> DataFrame:
    """Return one row per fit and numeric term.

    ``level_counts`` maps each extra output column to the fixed effect whose number of levels it reports.
    """

    def to_rows(fit: Fit) -> Iterable[tuple]:
        for name, term in fit.terms.items():
            yield name, term.estimate, term.std_error, fit.n_obs, *map(
                fit.levels.get, level_counts.values()
            )

    return _fits_to_dataframe(
        spark,
        keys,
        fits,
        ", ".join([_TERM_SCHEMA, *(f"{name} bigint" for name in level_counts)]),
        to_rows,
    )


def tabulate_terms_with_statistics(
    spark: SparkSession, keys: Sequence[str], fits: Fits, statistic_names: Sequence[str]
) -> DataFrame:
    """Return one row per fit and numeric term, with a column for each statistic in ``statistic_names``."""

    def to_rows(fit: Fit) -> Iterable[tuple]:
        for name, term in fit.terms.items():
            yield name, term.estimate, term.std_error, fit.n_obs, *map(
                fit.statistics.get, statistic_names
            )

    return _fits_to_dataframe(
        spark,
        keys,
        fits,
        f"{_TERM_SCHEMA}, {format_schema_fields(statistic_names, 'double')}",
        to_rows,
    )


def compute_year_gap_tests(spark: SparkSession, suite: Suite, fits: Fits) -> DataFrame:
    """Run Wald tests of the null hypothesis that the year and unemployment coefficients are jointly zero."""
    schema = "statistic double, df int, p_value double"
    return _fits_to_dataframe(
        spark, suite.keys, fits, schema, lambda fit: [fit.wald_test(YEAR_GAP_TERMS)]
    )


def tabulate_cohort_effects(spark: SparkSession, suite: Suite, fits: Fits) -> DataFrame:
    """Return one row per fit, treatment cohort and relative period."""

    def to_rows(fit: Fit) -> Iterable[tuple]:
        for cell in fit.indicators:
            values = (
                zero_if_negligible(value, COHORT_ZERO_TOLERANCE)
                for value in (cell.estimate, cell.std_error)
            )
            yield *cell.level, *values, cell.level_rows

    schema = (
        "cohort date, period int, estimate double, std_error double, cell_rows bigint"
    )
    return _fits_to_dataframe(spark, suite.keys, fits, schema, to_rows)


def compute_relative_period_effects(
    spark: SparkSession, fits_by_level: Mapping[str, Fits]
) -> DataFrame:
    """Compute the weighted average effect across cohorts per level, outcome and relative period."""

    def to_rows(fit: Fit) -> Iterable[tuple]:
        for period, mean, cells in period_effects(fit):
            values = zero_if_negligible(
                mean.estimate, COHORT_ZERO_TOLERANCE
            ), zero_if_negligible(mean.std_error, EVENT_ZERO_TOLERANCE)
            yield period, *values, len(cells), sum(cell.level_rows for cell in cells)

    fits = {
        (level, *key): fit
        for level, level_fits in fits_by_level.items()
        for key, fit in level_fits.items()
    }
    schema = "period int, estimate double, std_error double, cohorts bigint, cell_rows bigint"
    return _fits_to_dataframe(spark, ("level", "outcome"), fits, schema, to_rows)


def tabulate_dispersion(spark: SparkSession, suite: Suite, fits: Fits) -> DataFrame:
    """Return each fit's theta and its clustered standard error; both are null if the outcome is not overdispersed."""
    schema = "theta double, theta_error double, n_obs bigint"
    return _fits_to_dataframe(
        spark,
        suite.keys,
        fits,
        schema,
        lambda fit: [(fit.theta, fit.theta_error, fit.n_obs)],
    )


def tabulate_pair_coefficients(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return one row per term for a fit whose entities are (site, home county) pairs."""
    rows = [
        (name, term.estimate, term.std_error, fit.n_obs, fit.entities)
        for name, term in fit.terms.items()
    ]
    return create_local_dataframe(spark, rows, f"{_TERM_SCHEMA}, pairs bigint")


def tabulate_event_effects(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return one row per event-study block and relative day, with a 95% confidence interval."""

    def to_row(indicator: Coefficient) -> tuple:
        std_error = zero_if_negligible(indicator.std_error, EVENT_ZERO_TOLERANCE)
        ci_bounds = (
            None if std_error is None else indicator.estimate + sign * Z_95 * std_error
            for sign in (-1, 1)
        )
        return (
            indicator.term,
            *indicator.level,
            indicator.estimate,
            std_error,
            *ci_bounds,
            fit.n_obs,
        )

    value_fields = format_schema_fields(
        ("estimate", "std_error", "ci_low", "ci_high"), "double"
    )
    return create_local_dataframe(
        spark,
        map(to_row, fit.indicators),
        f"block string, relative_day int, {value_fields}, n_obs bigint",
    )


def covariance(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return the clustered covariance for each ordered pair of non-omitted terms."""
    estimated_terms = [term for term in fit.terms.values() if term.estimate is not None]
    rows = [
        (term_i.term, term_j.term, term_i.covariance(term_j))
        for term_i in estimated_terms
        for term_j in estimated_terms
    ]
    return create_local_dataframe(
        spark, rows, "term_i string, term_j string, covariance double"
    )


def compute_proportional_effects(spark: SparkSession, fit: Fit) -> DataFrame:
    """Express each term as a proportional change in the outcome. Significance is still tested on the log scale."""
    rows = [
        (name, term.effect, term.effect_error, term.z, term.p_value, term.stars)
        for name, term in fit.terms.items()
    ]
    value_fields = format_schema_fields(
        ("effect", "effect_error", "z", "p_value"), "double"
    )
    return create_local_dataframe(
        spark, rows, f"term string, {value_fields}, stars string"
    )


def compute_policy_effects(spark: SparkSession, fit: Fit) -> DataFrame:
    """Compute the percentage change in the outcome while each policy was in force."""

    def to_row(term: Coefficient) -> tuple:
        percentages = (
            None if proportion is None else 100 * proportion
            for proportion in (term.effect, term.effect_error)
        )
        return term.term, *percentages, fit.n_obs

    schema = "term string, percent_change double, percent_error double, n_obs bigint"
    return create_local_dataframe(
        spark, [to_row(fit.terms[name]) for name in POLICY_TERMS], schema
    )


def tabulate_all_coefficients(
    spark: SparkSession, fits: Mapping[str, Fits]
) -> DataFrame:
    """Return one row per coefficient, including indicators, across all fits."""

    def to_rows(fit: Fit) -> Iterable[tuple]:
        for term in fit.coefficients:
            yield term.term, "|".join(
                map(str, term.level)
            ) or None, term.estimate, term.std_error, term.p_value

    schema = (
        "term string, level string, estimate double, std_error double, p_value double"
    )
    return _fits_to_dataframe(
        spark, ("family", "model"), _flatten_fits(fits), schema, to_rows
    )


def tabulate_all_statistics(spark: SparkSession, fits: Mapping[str, Fits]) -> DataFrame:
    """Return one row per fit with its sample size, goodness of fit, elective-ban estimate and convergence diagnostics."""

    def to_rows(fit: Fit) -> Iterable[tuple]:
        ban_term = fit.terms.get("elective_ban") or fit.terms.get(AVERAGE_EFFECT)
        omitted = " ".join(fit.omitted_terms) or None, len(fit.omitted) - len(
            fit.omitted_terms
        )
        yield *_get_fit_statistics(
            fit
        ), fit.theta, ban_term and ban_term.estimate, fit.converged, fit.steps, *omitted

    count_fields = format_schema_fields(
        ("n_obs", "units", "states", "time_levels"), "bigint"
    )
    value_fields = format_schema_fields(
        ("mean_outcome", "squared_correlation", "theta", "elective_effect"), "double"
    )
    schema = f"{count_fields}, {value_fields}, converged boolean, steps int, omitted_terms string, omitted_indicators int"
    return _fits_to_dataframe(
        spark, ("family", "model"), _flatten_fits(fits), schema, to_rows
    )


def collect_elasticity_fits(elasticity: DataFrame) -> Fits:
    """Collect the two-coefficient benchmark regressions into the same format as the panel fits."""
    rows = elasticity.collect()
    return {
        (model_row.model,): Fit(
            [
                Coefficient.with_error(
                    row.term,
                    row.estimate,
                    row.std_error,
                    degrees_of_freedom=row.n_obs - 2,
                )
                for row in rows
                if row.model == model_row.model
            ],
            n_obs=model_row.n_obs,
            squared_correlation=model_row.squared_correlation,
            converged=None if model_row.estimate is None else True,
        )
        for model_row in rows
    }


def select_model_rows(sample: DataFrame, suite: Suite = MODEL_ROWS_SUITE) -> DataFrame:
    """Select the site-days used to fit each model in a suite keyed by ``family`` and ``outcome``."""
    families, outcomes = zip(*suite.models)
    site_day_columns = [SITE, "date", "state_fips", "eweek", "dow"]
    usable_df = usable_rows(
        filter_core_rows(sample),
        SITE,
        list(suite.models.values()),
        [*site_day_columns, *dict.fromkeys(outcomes)],
    )
    return usable_df.selectExpr(
        f"{array_of(map(literal, families))}[model] as family",
        f"{array_of(map(literal, outcomes))}[model] as outcome",
        *site_day_columns,
        f"{array_of(outcomes)}[model] as y",
    )


def predict_visits(sample: DataFrame) -> DataFrame:
    """Predict visits per site-day with the main model, under the observed policies and a counterfactual with neither ban."""
    fit, fitted_df = fitted_rows(
        filter_core_rows(sample),
        SITE,
        policy_model("visitors"),
        [SITE, "date", "visitors", *BAN_TERMS],
    )
    ban_effects = row_sum(
        f"{name} * {literal(fit.terms[name].estimate or 0.0)}" for name in BAN_TERMS
    )
    counterfactual_expr = f"fitted * exp(-{ban_effects}) as fitted_without_bans"
    return fitted_df.selectExpr(
        SITE, "date", "visitors", "fitted as fitted_visitors", counterfactual_expr
    )


def zero_if_negligible(value: float | None, tolerance: float) -> float | None:
    """Return zero if the absolute value is below ``tolerance``, otherwise the value unchanged."""
    return 0.0 if value is not None and abs(value) < tolerance else value


def _fits_to_dataframe(
    spark: SparkSession,
    keys: Sequence[str],
    fits: Fits,
    schema: str,
    to_rows: Callable[[Fit], Iterable[Sequence]],
) -> DataFrame:
    keyed_rows = [(*key, *row) for key, fit in fits.items() for row in to_rows(fit)]
    return create_local_dataframe(
        spark,
        keyed_rows,
        f"{format_schema_fields(keys, 'string')}, {schema}" if keys else schema,
    )


def _flatten_fits(fits: Mapping[str, Fits]) -> Fits:
    return {
        (family, "|".join(key)): fit
        for family, family_fits in fits.items()
        for key, fit in family_fits.items()
    }


def _get_fit_statistics(fit: Fit) -> tuple:
    return (
        fit.n_obs,
        fit.entities,
        fit.clusters,
        fit.time_levels,
        fit.mean_outcome,
        fit.squared_correlation,
    )
