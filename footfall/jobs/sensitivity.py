"""Sensitivity analysis: run the study on the same tables with different settings and compare the headline effects."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Hashable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.headline import EFFECTS
from footfall.plans import estimates, models
from footfall.plans.selection import report_passed_over
from footfall.runtime import materialize, run_concurrently
from footfall.settings import DEFAULT_SETTINGS, Settings
from footfall.sources.schemas import SOURCE_FILE
from footfall.sources.store import CsvDataset, fingerprint
from footfall.sources.tables import SCHEMAS
from footfall.study import Study

logger = logging.getLogger(__name__)

T = TypeVar("T")

RESULTS = CsvDataset(
    "effects",
    f"setting string, {EFFECTS.schema}, panel_rows bigint, coverage_rows bigint, "
    "converged boolean, files_passed_over string, settings string",
)

# The default study, plus four variants that each change one group of settings.
VARIATIONS = {
    "default": DEFAULT_SETTINGS,
    "calendar": Settings(
        window=replace(
            DEFAULT_SETTINGS.window, first_week=9, last_core_week=19, last_week=20
        ),
        holidays=tuple(
            (year, week, weekday + 1)
            for year, week, weekday in DEFAULT_SETTINGS.holidays
        ),
    ),
    "roster": Settings(industries=(621111, 621410, 621498), excluded_facilities=()),
    "later_files": Settings(
        years=(*DEFAULT_SETTINGS.years, 2021),
        side_file_dates=(date(2018, 1, 1), date(2021, 1, 25)),
    ),
    "site_clusters": Settings(cluster_by="placekey"),
}

_FEEDS = ("monthly_patterns", "weekly_patterns", "origin_flows", "device_coverage")
_TABLES = tuple(table for table in SCHEMAS if table != "home_panel")


def compare_studies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    studies: Mapping[str, Settings] = VARIATIONS,
) -> DataFrame:
    """Run each named study on the input tables, and return the union of their policy effects.

    Each study's effects are written to ``<output_dir>/<name>`` along with its settings, the row counts of its
    panel and coverage table, whether its fit converged, and the files it skipped. Stored results are
    reused only if both the settings and the tables are unchanged. Each step is cached by the settings it
    depends on, so it is computed once for all studies that share those settings.
    """
    run_study = partial(_run_study, _SharedResultCache(), output_dir)
    tasks = [
        partial(run_study, Study(spark, input_dir, settings=settings), name)
        for name, settings in studies.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, tasks))


class _SharedResultCache:
    """Thread-safe cache in which each result is computed by the first thread to request its key."""

    def __init__(self):
        self._results, self._locks = {}, {}

    def once(self, compute: Callable[[], T], *key: Hashable) -> T:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]


def _attach_shared_datasets(
    shared: _SharedResultCache, full_study: Study, windowed_study: Study
) -> None:
    """Attach a study's expensive datasets, materializing each once for all studies that share the settings it depends on."""
    settings = full_study.settings
    full_range_cache_keys = {
        "located_sites": (settings.industries, settings.excluded_facilities),
        "daily_series": settings.years,
        "dates": settings.years,
    }
    windowed_cache_keys = {
        "weekly_series": (settings.years, windowed_study.only),
        "week_dates": (settings.years, windowed_study.only),
        "strata": (),
        "unemployment": (),
    }

    def attach_dataset(name: str, cache_key: object) -> None:
        dataset = shared.once(
            lambda: getattr(windowed_study.storing(name), name), name, str(cache_key)
        )
        for study in (
            (full_study, windowed_study)
            if name in full_range_cache_keys
            else (windowed_study,)
        ):
            study.take_stored(name, dataset)

    run_concurrently(
        full_study.spark,
        [
            partial(attach_dataset, *entry)
            for entry in (full_range_cache_keys | windowed_cache_keys).items()
        ],
    )


def _run_study(
    shared: _SharedResultCache, output_dir: str, study: Study, name: str
) -> DataFrame:
    spark = study.spark
    settings = study.settings
    folder = f"{output_dir}/{name}"
    tag = fingerprint([settings.to_json(), *study.tables.signatures(*_TABLES)])
    if RESULTS.is_made_from(spark, folder, tag):
        logger.info("reusing the finished study %s", name)
        return RESULTS.read(spark, folder)

    def get_source_files(table: str) -> DataFrame:
        return shared.once(
            lambda: materialize(study.tables[table].select(SOURCE_FILE).distinct()),
            "files",
            table,
        )

    suite = models.DAILY_VISITS
    panel_cache_key = (
        settings.industries,
        settings.excluded_facilities,
        settings.years,
    )
    columns = frozenset({*models.get_required_columns([suite]), settings.cluster_by})
    windowed_study = Study.of_window(spark, study.tables.folder, settings)
    _attach_shared_datasets(shared, study, windowed_study)
    build_sample = partial(windowed_study.site_sample, columns)
    sample = shared.once(
        build_sample,
        "sample",
        replace(settings, cluster_by=DEFAULT_SETTINGS.cluster_by).to_json(),
        columns,
    )
    (fit,) = models.fit_suites(sample, [suite], settings)[suite.name].values()
    skipped_files = [
        file
        for table in _FEEDS
        for file in report_passed_over(get_source_files(table), table, settings)
    ]
    run_metadata = {
        "setting": name,
        "panel_rows": shared.once(
            lambda: study.site_day_panel.count(), "panel", str(panel_cache_key)
        ),
        "coverage_rows": shared.once(
            study.coverage.count, "coverage", *settings.side_file_dates
        ),
        "converged": None if fit.converged is None else str(fit.converged).lower(),
        "files_passed_over": " ".join(skipped_files),
        "settings": settings.to_json(),
    }
    columns = {
        column: F.lit(value).cast("string") for column, value in run_metadata.items()
    }
    RESULTS.write(
        estimates.compute_policy_effects(spark, fit).withColumns(columns).coalesce(1),
        folder,
        tag,
    )
    return RESULTS.read(spark, folder)
