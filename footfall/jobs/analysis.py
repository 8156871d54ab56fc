"""Analysis job: build the samples, descriptive tables and all regression fits from the stored panels."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import datasets
from footfall.jobs.build import OUTPUTS
from footfall.plans import benchmarks, descriptives, devices, estimates, models, report
from footfall.plans.columns import STATE_DAY_KEYS
from footfall.plans.models import Fits, Suite
from footfall.runtime import SHUFFLE_CLEANUP_CONF, configured, run_concurrently
from footfall.settings import DEFAULT_SETTINGS, Settings
from footfall.sources.store import CsvDataset, VersionStore, fingerprint
from footfall.study import Study

logger = logging.getLogger(__name__)

SAMPLES = ("site_sample", "state_sample", "origin_sample")

# Input tables that the samples depend on, in addition to the panels.
SAMPLE_TABLES = ("counties", "state_policies", "labor_series", "report_pages")


def open_panels(
    spark: SparkSession,
    panel_dir: str,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    window_only: bool = False,
) -> Study:
    """Return a study backed by the panels that the build job wrote, without reading any feeds.

    ``window_only`` prunes the large panels to the months of the study window, which is enough for the samples and fits.
    """
    study = Study(spark, tables_dir, settings=settings)
    for dataset, name in OUTPUTS.items():
        setattr(
            study,
            name,
            dataset.read(
                spark, panel_dir, settings.window.months() if window_only else None
            ),
        )
    study.state_days = study.state_day_panel.select(STATE_DAY_KEYS)
    study.state_population = study.state_day_panel.select(
        "state_fips", "pop"
    ).distinct()
    return study


def analyze(
    spark: SparkSession,
    panel_dir: str,
    tables_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full analysis, write all results to ``output_dir``, and return the fit statistics.

    The three samples are written as Parquet and reused on reruns as long as the settings, panels and
    input tables are unchanged. All other outputs are written as CSV and overwritten. A fit that does not
    converge is logged, and has ``converged`` set to false in the statistics.
    """
    study = open_panels(spark, panel_dir, tables_dir, settings).storing(
        "benchmark_comparison"
    )
    sample_task = partial(
        store_samples, spark, panel_dir, tables_dir, output_dir, settings
    )
    with configured(spark, SHUFFLE_CLEANUP_CONF):
        samples, comparison = run_concurrently(
            spark, [sample_task, lambda: study.benchmark_comparison]
        )
        site_sample = samples["site_sample"]
        state_sample = samples["state_sample"]
        fit_task = partial(
            fit_all, site_sample, state_sample, comparison, settings=settings
        )
        fits, _ = run_concurrently(
            spark,
            [fit_task, partial(_write_descriptives, study, site_sample, output_dir)],
        )

    unconverged = [
        (suite_name, *key)
        for suite_name, suite_fits in fits.items()
        for key, fit in suite_fits.items()
        if fit.converged is False
    ]
    if unconverged:
        logger.warning(
            "%d fits did not converge: %s",
            len(unconverged),
            ", ".join(map("|".join, unconverged)),
        )
    results = {
        "fit_statistics": estimates.tabulate_all_statistics(spark, fits),
        "coefficients": estimates.tabulate_all_coefficients(spark, fits),
        "report_tables": report.regression_tables(spark, fits),
        "event_study": estimates.tabulate_event_effects(
            spark, *fits[models.EVENT_STUDY_SUITE.name].values()
        ),
    }
    _write_csv_tables(
        spark, {name: df.coalesce(1) for name, df in results.items()}, output_dir
    )
    return results["fit_statistics"]


def store_samples(
    spark: SparkSession,
    panel_dir: str,
    tables_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Return the three samples by name from ``output_dir``, first building any that are missing or stale."""
    study = open_panels(spark, panel_dir, tables_dir, settings, window_only=True)
    study.storing("scale", "strata", "unemployment")
    panel_paths = [dataset.path(spark, panel_dir) for dataset in datasets.PANELS]
    tag = fingerprint(
        [settings.to_json(), *panel_paths, *study.tables.signatures(*SAMPLE_TABLES)]
    )

    def load_or_build_sample(name: str) -> DataFrame:
        version_store = VersionStore(spark, f"{output_dir}/{name}")
        if version_store.is_made_from(tag):
            logger.info("reusing the stored %s", name)
        else:
            version_store.add(tag, getattr(study, name)().write.parquet)
        return spark.read.parquet(version_store.current())

    return dict(
        zip(
            SAMPLES,
            run_concurrently(
                spark, [partial(load_or_build_sample, name) for name in SAMPLES]
            ),
        )
    )


def fit_all(
    site_sample: DataFrame,
    state_sample: DataFrame,
    comparison: DataFrame,
    suites: Sequence[Suite] = models.ALL_SUITES,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, Fits]:
    """Fit the site suites, state suites and benchmark regressions concurrently."""
    site_suites, state_suites = models.split_suites_by_unit(suites)
    site_fits, state_fits, elasticity_fits = run_concurrently(
        comparison.sparkSession,
        [
            partial(models.fit_suites, site_sample, site_suites, settings),
            partial(models.fit_suites, state_sample, state_suites, settings),
            lambda: estimates.collect_elasticity_fits(
                benchmarks.estimate_elasticity(comparison)
            ),
        ],
    )
    return {**site_fits, **state_fits, benchmarks.ELASTICITY: elasticity_fits}


def _write_descriptives(study: Study, sample: DataFrame, folder: str) -> None:
    window = study.settings.window
    site_classes_df = descriptives.site_classes(sample, window)
    tables = {
        "summary_statistics": descriptives.summary_statistics(sample),
        "balanced_site_counts": descriptives.balanced_site_counts(
            sample, study.state_population
        ),
        "site_exposure_map": descriptives.site_exposure_map(
            site_classes_df, study.tables["places"]
        ),
        "state_exposure_map": descriptives.state_exposure_map(
            site_classes_df, study.states
        ),
        "trend_difference": descriptives.trend_difference(sample, window),
        "class_case_rates": descriptives.class_case_rates(sample, window),
        "outcome_histograms": descriptives.outcome_histograms(sample),
        "coverage_totals": devices.coverage_totals(study.panel_scale),
        "benchmark_comparison": study.benchmark_comparison,
        "benchmark_proportional_fit": benchmarks.fit_proportional_model(
            study.benchmark_comparison
        ),
    }
    _write_csv_tables(study.spark, tables, folder)


def _write_csv_tables(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str
) -> None:
    datasets.write_all(
        spark, {CsvDataset.like(name, df): df for name, df in tables.items()}, folder
    )
