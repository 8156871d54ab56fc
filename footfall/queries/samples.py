"""Queries for the study samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import samples
from footfall.plans.columns import COHORT_COLUMNS, SITE_DAY_KEYS, STATE_DAY_KEYS
from footfall.study import Study


def imputed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-weeks in the study window, flagging those with no visits."""
    return samples.imputed_weeks(Study.of_window(spark, data_dir).site_day_panel)


def site_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-days in the study window, scaled to the population, with covariates and balance flags."""
    return Study.of_window(spark, data_dir).site_sample()


def state_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state-days in the study window, scaled to the population, with covariates and a core sample flag."""
    return Study.of_window(spark, data_dir).state_sample()


def origin_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in the study window for each (site, home county) pair that had visitors."""
    study = Study(spark, data_dir)
    window_filter = samples.DEFAULT_WINDOW.holds_date()
    # Filter early: pairs with no flows in the window are dropped downstream, so other weeks need no capping.
    study.tract_visits = study.tract_visits.where(window_filter)
    study.tract_devices = study.tract_devices.where(window_filter)
    study.county_devices = study.county_devices.where(window_filter)
    return study.origin_sample()


def site_cohort_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's treatment cohort and relative time, until either ban is repealed."""
    core_sample = samples.filter_core_rows(
        Study.of_window(spark, data_dir).site_sample(
            ["placekey", *samples.COHORT_INPUTS]
        )
    )
    return (
        samples.with_cohorts(core_sample, "placekey")
        .where("before_repeal")
        .select(*SITE_DAY_KEYS, "state_fips", *COHORT_COLUMNS)
    )


def state_cohort_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's treatment cohort and relative time, until either ban is repealed."""
    core_sample = samples.filter_core_rows(
        Study.of_window(spark, data_dir).state_sample(samples.COHORT_INPUTS)
    )
    return (
        samples.with_cohorts(core_sample, "state_fips")
        .where("before_repeal")
        .select(*STATE_DAY_KEYS, *COHORT_COLUMNS)
    )
