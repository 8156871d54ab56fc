"""Queries that produce the data for the report's descriptive tables, figures and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import benchmarks, descriptives
from footfall.study import Study

_CLASS_INPUTS = ("eyear", *descriptives.CLASS_FLAGS)


def balanced_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the included, fully observed and never-imputed sites in each state."""
    study = Study.of_window(spark, data_dir)
    sample = study.site_sample(["placekey", "max_interpolated"])
    return descriptives.balanced_site_counts(sample, study.state_population)


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and range of each covariate in the balanced site sample."""
    return descriptives.summary_statistics(
        Study.of_window(spark, data_dir).site_sample(descriptives.SUMMARY_VARIABLES)
    )


def trend_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed difference in mean daily visits between 2020 and 2019, per state policy class."""
    sample = Study.of_window(spark, data_dir).site_sample(
        [*_CLASS_INPUTS, "cf_date", "visitors"]
    )
    return descriptives.trend_difference(sample)


def class_case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population-weighted case rates in the sites' counties, per state policy class and day."""
    sample = Study.of_window(spark, data_dir).site_sample(
        [*_CLASS_INPUTS, "pop", *descriptives.CLASS_RATES]
    )
    return descriptives.class_case_rates(sample)


def site_exposure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's coordinates and the strictest ban that applied to it in spring 2020."""
    study = Study.of_window(spark, data_dir)
    return descriptives.site_exposure_map(
        _build_site_classes(study), study.tables["places"]
    )


def state_exposure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy classes of each state's sites, with manual overrides for four states."""
    study = Study.of_window(spark, data_dir)
    return descriptives.state_exposure_map(_build_site_classes(study), study.states)


def outcome_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return density histograms of daily visits, weekly visits and weekly visitors for each year."""
    sample = Study.of_window(spark, data_dir).site_sample(
        ["eyear", *descriptives.HISTOGRAM_OUTCOMES]
    )
    return descriptives.outcome_histograms(sample)


def yearly_state_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unscaled visits by state, year and site type."""
    return benchmarks.aggregate_yearly_state_visits(
        Study(spark, data_dir).site_day_panel
    )


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each state's yearly visits to its official procedure counts."""
    return Study(spark, data_dir).benchmark_comparison


def benchmark_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit log-log regressions of official counts on visits across states."""
    return benchmarks.estimate_elasticity(Study(spark, data_dir).benchmark_comparison)


def benchmark_proportional_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit official counts as a constant multiple of visits and report each state's residual."""
    return benchmarks.fit_proportional_model(
        Study(spark, data_dir).benchmark_comparison
    )


def _build_site_classes(study: Study) -> DataFrame:
    return descriptives.site_classes(study.site_sample(["placekey", *_CLASS_INPUTS]))
