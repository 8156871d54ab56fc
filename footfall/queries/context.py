"""Queries for reference data: sites, geography, cases, policy and published statistics."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.literals import literal
from footfall.operators.tiled_join import JOIN_TYPES
from footfall.plans import cases, policy, published, sites
from footfall.runtime import materialize, run_concurrently
from footfall.sources.html import extract_table_cells
from footfall.sources.tables import InputTables
from footfall.study import Study


def site_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible sites from the manually maintained list, with their state and services."""
    return Study(spark, data_dir).roster


def place_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each place to the counties that contain it."""
    tables = InputTables(spark, data_dir)
    return sites.match_places_to_counties(tables["places"], tables["counties"])


def site_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county and county population for each eligible site."""
    return Study(spark, data_dir).located_sites.select("placekey", "county_fips", "pop")


def null_safe_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the inner, left and full joins of places to populations, using null-safe equality on county."""
    places = materialize(place_counties(spark, data_dir))
    area_populations = materialize(
        cases.compute_area_population(InputTables(spark, data_dir)["county_cases"])
    )
    joined_dfs = run_concurrently(
        spark,
        [
            partial(sites.place_populations, places, area_populations, how)
            for how in JOIN_TYPES
        ],
    )
    labelled_dfs = (
        df.selectExpr(f"{literal(how)} as join_type", "*")
        for how, df in zip(JOIN_TYPES, joined_dfs)
    )
    return reduce(DataFrame.union, labelled_dfs)


def case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative cases per county and day, with state totals under a null county."""
    return cases.compute_case_counts(InputTables(spark, data_dir)["county_cases"])


def case_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative, new and seven-day average cases per 100,000 residents, for counties and states."""
    return cases.compute_case_rates(InputTables(spark, data_dir)["county_cases"])


def epi_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed date's epidemiological week, holiday flag, aligned date and nearest month start."""
    return policy.build_epi_calendar(Study(spark, data_dir).dates)


def policy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed start and end dates of the three policy order types for each state."""
    return Study(spark, data_dir).policy_periods.drop("ban_intervals")


def policy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy flags and day offsets from each policy's start date, per state and day."""
    return Study(spark, data_dir).policy_calendar


def unemployment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly unemployment rates for counties and states."""
    return Study(spark, data_dir).unemployment


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all table cells from the stored HTML pages."""
    return extract_table_cells(InputTables(spark, data_dir)["report_pages"])


def official_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return official procedure counts per area, parsed from two tables in the annual report."""
    return Study(spark, data_dir).official_counts


def state_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's refusal rule and policy stance."""
    return Study(spark, data_dir).strata


def refusal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven flags per state indicating which providers may refuse each of three services."""
    study = Study(spark, data_dir)
    return published.extract_refusal_flags(
        study.states, study.tables["report_pages"]
    ).drop("state_name")
