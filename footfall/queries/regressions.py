"""Regression queries. :mod:`footfall.plans.models` defines each model's terms and sample."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.estimation import Fit, Statistic, usable_rows
from footfall.jobs.analysis import fit_all
from footfall.plans import (
    attrition,
    estimates,
    goodness,
    heterogeneity,
    models,
    report,
    samples,
)
from footfall.queries.output import write_and_return
from footfall.runtime import materialize, run_concurrently
from footfall.sources.store import CsvDataset
from footfall.study import Study


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Poisson and probit estimation samples, dropping groups whose fixed effect is not finite."""
    return estimates.select_model_rows(
        Study.of_window(spark, data_dir).sample_for([estimates.MODEL_ROWS_SUITE])
    )


def site_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stage at which each listed site is dropped and how many of its days the main model uses."""
    study = Study(spark, data_dir).storing("located_sites", "dates", "daily_series")
    main_suite = models.DAILY_VISITS
    study.storing("weekly_series", "week_dates", "policy_calendar")
    sample = study.sample_for([main_suite])
    stages = {
        "roster": study.roster,
        "county": study.located_sites,
        "visits": study.daily_runs.where(
            "exists(cells, visitors -> visitors is not null)"
        ),
        "policy": study.site_day_panel,
        "window": samples.imputed_weeks(study.site_day_panel),
        "sample": sample,
        "balance": samples.filter_core_rows(sample),
        "fit": usable_rows(
            samples.filter_core_rows(sample),
            models.SITE,
            list(main_suite.models.values()),
            [models.SITE],
        ),
    }
    day_count_stages = {
        "panel_days": "policy",
        "sample_days": "sample",
        "fitted_days": "fit",
    }
    return attrition.site_attrition(
        study.tables["facilities"], stages, **day_count_stages
    )


def poisson_daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main model: daily visits on policies and controls, with site and time fixed effects."""
    return _get_coefficients(spark, data_dir, models.DAILY_VISITS)


def poisson_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's state-clustered covariance matrix."""
    return estimates.covariance(
        spark, _get_single_fit(spark, data_dir, models.DAILY_VISITS)
    )


def percent_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main model's coefficients as proportional changes in visits, with p-values and significance stars."""
    return estimates.compute_proportional_effects(
        spark, _get_single_fit(spark, data_dir, models.DAILY_VISITS)
    )


def poisson_fitted_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict visits for every site-day from the main model, with and without the bans."""
    return estimates.predict_visits(
        Study.of_window(spark, data_dir).sample_for([models.DAILY_VISITS])
    )


def poisson_control_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily visits under two encodings of the surgical ban and five sets of controls."""
    return _get_coefficients(spark, data_dir, models.CONTROL_GRID_SUITE)


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sample size and goodness-of-fit statistics for the ten daily-visit models."""
    return estimates.statistics(
        spark,
        models.CONTROL_GRID_SUITE,
        _fits(spark, data_dir, models.CONTROL_GRID_SUITE),
    )


def custom_fit_statistics(
    spark: SparkSession,
    data_dir: str,
    statistics: Sequence[Statistic] = goodness.POISSON_STATISTICS,
) -> DataFrame:
    """Compute user-defined statistics for the ten daily-visit models.

    The defaults are deviance, pseudo R-squared and four others.
    """
    suite = goodness.with_statistics(models.CONTROL_GRID_SUITE, statistics)
    return estimates.tabulate_custom_statistics(
        spark, suite, _fits(spark, data_dir, suite)
    )


def wald_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a joint Wald test that the year and unemployment coefficients are zero in each daily-visit model."""
    return estimates.compute_year_gap_tests(
        spark,
        models.CONTROL_GRID_SUITE,
        _fits(spark, data_dir, models.CONTROL_GRID_SUITE),
    )


def poisson_by_site_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seven outcomes under both ban encodings for all sites, surgical sites and non-surgical sites."""
    return _get_coefficients(spark, data_dir, models.SITE_TYPE_SUITE)


def poisson_state_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eleven state-level outcomes under both ban encodings, weighted by population."""
    return _get_coefficients(spark, data_dir, models.STATE_LEVEL_SUITE)


def poisson_never_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five site outcomes, excluding sites with any zero-filled week."""
    return _get_coefficients(spark, data_dir, models.NEVER_IMPUTED_SUITE)


def poisson_by_state_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five site outcomes, stratified separately by state refusal rule and by policy stance."""
    return _get_coefficients(spark, data_dir, models.STATE_STRATA_SUITE)


def fits_by_stratum(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[str] = heterogeneity.STRATIFY_COLUMNS,
) -> DataFrame:
    """Fit the main model for each distinct value of each ``splits`` column (state and industry by default)."""
    study = Study.of_window(spark, data_dir)
    industry_lookup = study.site_lookup(
        materialize(study.roster.select(models.SITE, "naics_code"))
    )
    sample = study.site_sample(heterogeneity.REQUIRED_COLUMNS | {*splits}).join(
        industry_lookup, models.SITE
    )
    return estimates.tabulate_stratum_coefficients(
        spark, heterogeneity.fit_by_stratum(sample, splits)
    )


def county_week_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log-linear and Poisson models of daily visits with site, county-week and weekday fixed effects."""
    sample = Study.of_window(spark, data_dir).site_sample(
        heterogeneity.REQUIRED_COLUMNS
    )
    fits = heterogeneity.fit_within_county_weeks(sample)
    return estimates.tabulate_terms(
        spark, ["family"], fits, county_weeks=heterogeneity.COUNTY_WEEK_FACTOR.name
    )


def weekly_shock_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main Poisson coefficients and fit statistics under national, state and county weekly fixed effects."""
    sample = Study.of_window(spark, data_dir).site_sample(
        heterogeneity.REQUIRED_COLUMNS
    )
    statistic_names = [statistic.name for statistic in goodness.LIKELIHOOD_STATISTICS]
    return estimates.tabulate_terms_with_statistics(
        spark, ["shocks"], heterogeneity.fit_by_weekly_shocks(sample), statistic_names
    )


def county_ban_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate the elective ban's effect for every county, treatment cohort and relative day."""
    return heterogeneity.estimate_county_ban_effects(
        Study.of_window(spark, data_dir).site_sample(heterogeneity.REQUIRED_COLUMNS)
    )


def county_poisson_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the proportional change in visits for every county, treatment cohort and day of the elective ban."""
    sample = Study.of_window(spark, data_dir).site_sample(
        heterogeneity.REQUIRED_COLUMNS
    )
    return heterogeneity.estimate_county_poisson_effects(sample)


def site_change_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the year-over-year change in site visits on policy exposure and site characteristics."""
    study = Study.of_window(spark, data_dir)
    fit = heterogeneity.fit_site_changes(
        study.site_sample(heterogeneity.REQUIRED_COLUMNS), study.roster_lookup
    )
    return estimates.tabulate_terms(spark, [], {(): fit})


def poisson_mobility_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five site outcomes, controlling for overall foot traffic in the state."""
    return _get_coefficients(spark, data_dir, models.MOBILITY_CONTROL_SUITE)


def negbin_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit negative binomial models of the five site outcomes, with estimated overdispersion."""
    return _get_coefficients(spark, data_dir, models.NEGATIVE_BINOMIAL_SUITE)


def negbin_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each negative binomial model's dispersion parameter (theta) and its state-clustered standard error."""
    return estimates.tabulate_dispersion(
        spark,
        models.NEGATIVE_BINOMIAL_SUITE,
        _fits(spark, data_dir, models.NEGATIVE_BINOMIAL_SUITE),
    )


def origin_flow_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of destination bans and home county conditions on weekly visitors per resident device."""
    return estimates.tabulate_pair_coefficients(
        spark, models.fit_origin_flows(Study(spark, data_dir).origin_sample())
    )


def probit_any_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a probit model of whether a site has any visits on a given day."""
    return _get_coefficients(spark, data_dir, models.ANY_VISIT_SUITE)


def two_part_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two-part models of three counts: probit for whether the count is positive, Poisson for positive values."""
    return _get_coefficients(spark, data_dir, models.TWO_PART_SUITE)


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect on daily visits for each day before and after the elective ban and the stay-at-home order."""
    return estimates.tabulate_event_effects(
        spark, _get_single_fit(spark, data_dir, models.EVENT_STUDY_SUITE)
    )


def loglinear_site_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way fixed-effects least squares for five logged site outcomes."""
    return _get_coefficients(spark, data_dir, models.SITE_LOG_LINEAR_SUITE)


def loglinear_state_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted two-way fixed-effects least squares for five logged state outcomes."""
    return _get_coefficients(spark, data_dir, models.STATE_LOG_LINEAR_SUITE)


def site_cohort_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elective ban's effect per cohort and relative period, with never-treated sites as controls."""
    return estimates.tabulate_cohort_effects(
        spark,
        models.SITE_COHORT_SUITE,
        _fits(spark, data_dir, models.SITE_COHORT_SUITE),
    )


def state_cohort_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elective ban's effect per cohort and relative week, with never-treated states as controls."""
    return estimates.tabulate_cohort_effects(
        spark,
        models.STATE_COHORT_SUITE,
        _fits(spark, data_dir, models.STATE_COHORT_SUITE),
    )


def site_average_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elective ban's average effect on treated sites (ATT) across cohorts and periods."""
    return _get_coefficients(spark, data_dir, models.SITE_COHORT_SUITE)


def state_average_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elective ban's population-weighted average effect on treated states (ATT)."""
    return _get_coefficients(spark, data_dir, models.STATE_COHORT_SUITE)


def relative_period_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elective ban's effect per relative period, averaged over cohorts, at site and state level."""
    suites = {"site": models.SITE_COHORT_SUITE, "state": models.STATE_COHORT_SUITE}
    fits = run_concurrently(
        spark, [partial(_fits, spark, data_dir, suite) for suite in suites.values()]
    )
    return estimates.compute_relative_period_effects(spark, dict(zip(suites, fits)))


def daily_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main results table comparing five daily-visit models, as text cells."""
    (suite,) = report.suites_shown([report.DAILY_VISITS])
    table = report.regression_tables(
        spark, {suite.name: _fits(spark, data_dir, suite)}, [report.DAILY_VISITS]
    )
    return table.where(F.col("kind") != "heading").drop("table_no", "title")


def report_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all sixteen regression tables in the report, as text cells."""
    tables = report.regression_tables(
        spark, _fit_all_suites(spark, data_dir, report.suites_shown())
    )
    return write_and_return(
        CsvDataset.like("report_tables", tables), tables, output_dir
    )


def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sample size, goodness of fit, convergence status and omissions for each of the 138 fits."""
    return estimates.tabulate_all_statistics(
        spark, _fit_all_suites(spark, data_dir, models.ALL_SUITES)
    )


def _fit_all_suites(
    spark: SparkSession, data_dir: str, suites: Sequence[models.Suite]
) -> dict[str, models.Fits]:
    """Fit ``suites``, materializing their shared inputs once.

    Only the benchmark needs the full date range. The two samples share series filtered to the study window.
    """
    full_range_tables = ("located_sites", "dates", "daily_series", "policy_calendar")
    sample_tables = (
        "weekly_series",
        "week_dates",
        "origin_state_flows",
        "flow_series",
        "scale",
        "strata",
        "unemployment",
    )
    full_study = Study(spark, data_dir).storing(
        *full_range_tables, "benchmark_comparison"
    )
    windowed_study = Study.of_window(spark, data_dir).storing(*sample_tables)
    materialized_dfs, _ = run_concurrently(
        spark,
        [
            partial(full_study.get_all, *full_range_tables),
            partial(windowed_study.get_all, *sample_tables),
        ],
    )
    for name, df in zip(full_range_tables, materialized_dfs):
        windowed_study.take_stored(name, df)
    sample_actions = [
        partial(windowed_study.sample_for, unit_suites)
        for unit_suites in models.split_suites_by_unit(suites)
    ]
    return fit_all(
        *run_concurrently(
            spark, [*sample_actions, lambda: full_study.benchmark_comparison]
        ),
        suites,
    )


def _fits(spark: SparkSession, data_dir: str, suite: models.Suite) -> models.Fits:
    return Study.of_window(spark, data_dir).fit(suite)


def _get_coefficients(
    spark: SparkSession, data_dir: str, suite: models.Suite
) -> DataFrame:
    return estimates.coefficients(spark, suite, _fits(spark, data_dir, suite))


def _get_single_fit(spark: SparkSession, data_dir: str, suite: models.Suite) -> Fit:
    (fit,) = _fits(spark, data_dir, suite).values()
    return fit
