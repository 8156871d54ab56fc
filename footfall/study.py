"""How the study's datasets depend on each other."""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.literals import Sql
from footfall.operators.joins import (
    KeySet,
    fits_broadcast,
    hint_lookup_join,
    estimate_row_equivalents,
)
from footfall.operators.series import get_run_dates
from footfall.plans import (
    benchmarks,
    cases,
    devices,
    extracts,
    flows,
    models,
    panels,
    policy,
    published,
    samples,
    sites,
    visits,
)
from footfall.plans.columns import STATE_DAY_KEYS, STATE_FLOW_COLUMNS
from footfall.runtime import materialize, run_concurrently, limit_task_size
from footfall.settings import DEFAULT_SETTINGS, Settings
from footfall.sources.tables import InputTables


def dataset(plan: Callable) -> property:
    """An attribute of a :class:`Study` that is planned once, on first use, by whichever thread comes first."""
    name = plan.__name__

    def get(study: Study):
        with study._locks.setdefault(name, threading.Lock()):
            if name not in study._planned:
                study._planned[name] = plan(study)
            if name in study._to_store - study._stored:
                with limit_task_size(study._planned[name]):
                    study._planned[name] = materialize(study._planned[name])
                study._stored.add(name)
            return study._planned[name]

    def replace(study: Study, rows: DataFrame) -> None:
        study._planned[name] = rows
        study._stored.discard(name)

    return property(get, replace, doc=plan.__doc__)


class Study:
    """Every dataset of the study as a plan over one folder of input tables, under one set of ``settings``.

    A dataset is planned on first use, and only the tables behind it are opened. Assigning to an
    attribute replaces that dataset in everything planned afterwards, which is how a job continues
    from what an earlier one stored::

        study = Study(spark, "/data/tables")
        study.weekly_stats = spark.read.parquet("/data/weekly_stats")
        study.site_day_panel.show()

    ``only`` is a condition on ``date`` that limits the site and state panels. It gives the same rows
    as filtering them afterwards, but the other weeks' values are left behind before they are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        only: Sql = "true",
        settings: Settings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.settings = settings
        self.tables = InputTables(spark, data_dir)
        self.only = only
        self._planned, self._locks = {}, {}
        self._to_store, self._stored = set(), set()

    @classmethod
    def of_window(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Study:
        """A study whose panels cover just the weeks that the samples and models use."""
        return cls(spark, data_dir, settings.window.holds_date(), settings)

    def storing(self, *names: str) -> Study:
        """Compute the named datasets into shared tables on their next use, for plans that read them often."""
        self._to_store.update(names)
        return self

    def take_stored(self, name: str, rows: DataFrame) -> None:
        """Replace a dataset by rows that another study has stored, and that are not to be stored again."""
        self._planned[name] = rows
        self._stored.add(name)

    def get_all(self, *names: str) -> list[DataFrame]:
        """Plan several datasets side by side, storing those that are marked for it."""
        return run_concurrently(
            self.spark, [partial(getattr, self, name) for name in names]
        )

    # Sites and geography

    @dataset
    def _site_list_rows(self) -> int:
        return estimate_row_equivalents(self.tables["facilities"].select("placekey"))

    def site_lookup(self, per_site: DataFrame) -> DataFrame:
        """Prepare a table with at most one row per listed site for joining to a larger one."""
        return hint_lookup_join(per_site, self._site_list_rows)

    @dataset
    def listed_keys(self) -> KeySet:
        return extracts.listed_keys(self.tables["facilities"], self._site_list_rows)

    @dataset
    def states(self) -> DataFrame:
        return sites.states(self.tables["counties"])

    @dataset
    def roster(self) -> DataFrame:
        eligible = self.settings.industries, self.settings.excluded_facilities
        return sites.roster(self.tables["facilities"], self.states, *eligible)

    @dataset
    def roster_lookup(self) -> DataFrame:
        return self.site_lookup(self.roster)

    @dataset
    def located_sites(self) -> DataFrame:
        places = self.tables["places"]
        counties = self.tables["counties"]
        return sites.located_sites(
            self.roster_lookup, places, counties, self.county_population
        )

    @dataset
    def panel_sites(self) -> DataFrame:
        """The located sites whose state is on the policy sheet."""
        return self.site_lookup(
            self.located_sites.join(
                F.broadcast(self.policy_periods), "state_fips", "left_semi"
            )
        )

    # Extracts

    @dataset
    def daily_runs(self) -> DataFrame:
        return extracts.daily_runs(
            self.tables["monthly_patterns"], self.listed_keys, self.settings.years
        )

    @dataset
    def daily_visits(self) -> DataFrame:
        return extracts.daily_visits(
            self.tables["monthly_patterns"], self.listed_keys, self.settings.years
        )

    @dataset
    def weekly_stats(self) -> DataFrame:
        return extracts.weekly_stats(
            self.tables["weekly_patterns"], self.listed_keys, self.settings.years
        )

    @dataset
    def tract_visits(self) -> DataFrame:
        return extracts.tract_visits(
            self.tables["origin_flows"], self.listed_keys, self.settings.years
        )

    @dataset
    def block_group_visits(self) -> DataFrame:
        return extracts.block_group_visits(
            self.tables["origin_flows"], self.listed_keys, self.settings.years
        )

    # Population, cases and policy

    @dataset
    def county_population(self) -> DataFrame:
        return cases.county_population(self.tables["county_cases"])

    @dataset
    def state_population(self) -> DataFrame:
        return cases.state_population(self.tables["county_cases"])

    @dataset
    def county_rates(self) -> DataFrame:
        return cases.county_rates(self.tables["county_cases"])

    @dataset
    def _county_rate_rows(self) -> int:
        wide = self.tables["county_cases"]
        return wide.count() * len(cases.get_date_columns(wide))

    @dataset
    def county_rates_lookup(self) -> DataFrame:
        return hint_lookup_join(self.county_rates, self._county_rate_rows)

    @dataset
    def state_rates(self) -> DataFrame:
        return cases.state_rates(self.tables["county_cases"])

    @dataset
    def policy_periods(self) -> DataFrame:
        return policy.policy_periods(self.tables["state_policies"], self.states)

    @dataset
    def policy_calendar(self) -> DataFrame:
        calendar = self.settings.holidays, self.settings.window.policy_year
        return policy.policy_calendar(self.policy_periods, self.dates, *calendar)

    # The device panel

    @dataset
    def coverage(self) -> DataFrame:
        return devices.coverage_table(
            self.tables["device_coverage"], self.states, self.settings.side_file_dates
        )

    @dataset
    def county_devices(self) -> DataFrame:
        return devices.county_devices(
            self.tables["home_panel"], self.settings.side_file_dates
        )

    @dataset
    def tract_devices(self) -> DataFrame:
        return devices.tract_devices(
            self.tables["home_panel"], self.settings.side_file_dates
        )

    @dataset
    def scale(self) -> DataFrame:
        """Residents per seen device for every state and day, with or without sites."""
        return devices.compute_device_scale(self.coverage, self.state_population)

    @dataset
    def panel_scale(self) -> DataFrame:
        """The same for just the states and days of the state panel."""
        return self.scale.join(
            F.broadcast(self.state_days), STATE_DAY_KEYS, "left_semi"
        )

    # Visits and flows

    @dataset
    def dates(self) -> DataFrame:
        """The days on which any listed site has a value."""
        return get_run_dates(self.daily_runs)

    @dataset
    def daily_series(self) -> DataFrame:
        return visits.daily_series(self.daily_runs)

    @dataset
    def week_dates(self) -> DataFrame:
        return visits.week_dates(self.weekly_stats.where(self.only))

    @dataset
    def weekly_series(self) -> DataFrame:
        return visits.weekly_series(self.weekly_stats, self.only)

    @dataset
    def county_flows(self) -> DataFrame:
        residents = materialize(self.tract_devices)
        return flows.capped_county_flows(
            self.tract_visits,
            hint_lookup_join(residents, estimate_row_equivalents(residents)),
        )

    @dataset
    def county_flow_grid(self) -> DataFrame:
        return flows.county_flow_grid(self.county_flows)

    @dataset
    def origin_state_flows(self) -> DataFrame:
        return flows.origin_state_flows(self.tract_visits)

    @dataset
    def flow_series(self) -> DataFrame:
        return flows.flow_series(self.origin_state_flows, self.roster_lookup, self.only)

    @dataset
    def state_flows(self) -> DataFrame:
        return flows.state_flows(self.origin_state_flows, self.roster_lookup)

    # Panels

    def sized_by_feeds(self) -> AbstractContextManager[None]:
        """A ``with`` block whose plans get a number of tasks that follows the size of the three visit feeds."""
        return limit_task_size(
            *self.get_all("daily_runs", "weekly_stats", "tract_visits")
        )

    def days_of(self, site_lookup: DataFrame) -> DataFrame:
        """The given sites' days with all visit measures, before policy and cases are attached."""
        dates = self.dates.where(self.only)
        return panels.site_days(
            site_lookup,
            self.daily_series,
            dates,
            self.weekly_series,
            self.week_dates,
            self.flow_series,
        )

    @dataset
    def site_days(self) -> DataFrame:
        with self.sized_by_feeds():
            self.get_all(
                "panel_sites",
                "daily_series",
                "weekly_series",
                "week_dates",
                "flow_series",
            )
            return self.days_of(self.panel_sites)

    @dataset
    def state_days(self) -> DataFrame:
        return panels.state_days(*self.get_all("panel_sites", "daily_series", "dates"))

    @dataset
    def site_day_panel(self) -> DataFrame:
        return panels.site_day_panel(
            *self.get_all("site_days", "policy_calendar", "county_rates_lookup")
        )

    def slim_site_panel(
        self, keys: Sequence[str]
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame] | None]:
        """The site panel in the form in which to shuffle it by ``keys``, and the function that then completes it.

        Columns that broadcasts can supply afterwards are left out. If those are too large, the panel comes whole.
        """
        if not fits_broadcast(
            self.roster, max(self._site_list_rows, self._county_rate_rows)
        ):
            return self.site_day_panel, None
        self.storing("located_sites", "policy_calendar")
        located, calendar, rates = self.get_all(
            "panel_sites", "policy_calendar", "county_rates_lookup"
        )
        site_keys = [
            name
            for name in located.columns
            if name in ("placekey", "state_fips", *keys)
        ]
        day_keys = [
            name for name in calendar.columns if name in (*STATE_DAY_KEYS, *keys)
        ]
        days = self.days_of(
            self.site_lookup(self.located_sites.select(site_keys).distinct())
        )
        days = days.join(
            F.broadcast(calendar.select(day_keys).distinct()), STATE_DAY_KEYS
        )

        def complete(rows: DataFrame) -> DataFrame:
            return panels.with_county_rates(
                panels.with_lookup_columns(
                    panels.with_lookup_columns(rows, located), calendar
                ),
                rates,
            )

        return days.drop("starts_week"), complete

    @dataset
    def state_day_panel(self) -> DataFrame:
        inputs = self.get_all(
            "site_days",
            "policy_calendar",
            "state_flows",
            "state_rates",
            "state_population",
        )
        return panels.state_day_panel(*inputs)

    @dataset
    def origin_week_panel(self) -> DataFrame:
        inputs = (
            "county_flow_grid",
            "roster_lookup",
            "policy_calendar",
            "county_population",
            "county_rates_lookup",
        )
        return panels.origin_week_panel(*self.get_all(*inputs))

    # Outside statistics

    @dataset
    def unemployment(self) -> DataFrame:
        return published.compute_unemployment_rates(self.tables["labor_series"])

    @dataset
    def strata(self) -> DataFrame:
        return published.build_state_strata(
            self.states, self.tables["state_policies"], self.tables["report_pages"]
        )

    @dataset
    def official_counts(self) -> DataFrame:
        return published.official_counts(self.tables["report_pages"], self.states)

    @dataset
    def benchmark_comparison(self) -> DataFrame:
        official_counts, site_panel = self.get_all("official_counts", "site_day_panel")
        return benchmarks.compare_with_official_counts(
            official_counts, benchmarks.aggregate_yearly_state_visits(site_panel)
        )

    # Samples

    def site_sample(self, columns: Collection[str] | None = None) -> DataFrame:
        """Compute and store the site sample. Naming the ``columns`` you need spares the other feeds."""
        window = self.settings.window
        matched = samples.build_site_sample(
            *self.get_all("site_day_panel", "scale", "strata", "unemployment"), window
        )
        return samples.balance_sites(_prune_columns(matched, columns), window)

    def state_sample(self, columns: Collection[str] | None = None) -> DataFrame:
        """Compute and store the state sample, likewise."""
        if columns is None or not set(STATE_FLOW_COLUMNS).isdisjoint(columns):
            self.storing("origin_state_flows")
        window = self.settings.window
        matched = samples.build_state_sample(
            *self.get_all("state_day_panel", "scale", "strata", "unemployment"), window
        )
        return samples.balance_states(_prune_columns(matched, columns), window)

    def origin_sample(self) -> DataFrame:
        """The sample of site and home county pairs."""
        self.storing("county_devices")
        inputs = self.get_all("origin_week_panel", "county_devices", "unemployment")
        return samples.origin_sample(*inputs, self.settings.window)

    # Models

    def sample_for(self, suites: Sequence[models.Suite]) -> DataFrame:
        """The sample that suites of one unit are fitted on, with just the columns that they read."""
        sample = (
            self.site_sample if suites[0].unit == models.SITE else self.state_sample
        )
        return sample(models.get_required_columns(suites) | {self.settings.cluster_by})

    def fit(self, suite: models.Suite) -> models.Fits:
        """Fit every model of a suite."""
        return models.fit_suites(self.sample_for([suite]), [suite], self.settings)[
            suite.name
        ]


def _prune_columns(matched: DataFrame, columns: Collection[str] | None) -> DataFrame:
    if columns is None:
        return matched
    wanted = {*columns, *samples.ESSENTIAL_COLUMNS}
    return matched.selectExpr([name for name in matched.columns if name in wanted])
