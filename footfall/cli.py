"""The command line: ``python -m footfall <job> ...``, or the same file under ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import datasets, headline
from footfall.jobs.analysis import analyze
from footfall.jobs.build import build_panels
from footfall.jobs.extract import extract_from_files, scan_flow_file
from footfall.jobs.load import load_deliveries
from footfall.jobs.placebo import run_placebos
from footfall.jobs.reconcile import reconcile_flows
from footfall.jobs.refresh import merge_deliveries
from footfall.jobs.sensitivity import VARIATIONS, compare_studies
from footfall.plans import extracts
from footfall.queries import (
    context,
    descriptives,
    feeds,
    jobs,
    panels,
    regressions,
    samples,
)
from footfall.runtime import create_local_dataframe
from footfall.session import get_session
from footfall.settings import DEFAULT_SETTINGS, Settings
from footfall.sources.feeds import SIDE_FEEDS, read_weekly_files
from footfall.streaming.deliveries import read_deliveries
from footfall.streaming.flows import (
    start_county_flows_stream,
    start_state_matrix_stream,
)
from footfall.streaming.visits import start_daily_visits_stream
from footfall.study import Study

QUERIES = {
    name: function
    for module in (context, descriptives, feeds, jobs, panels, regressions, samples)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    result = options.command(get_session(options.master), options)
    if result is not None:
        result.show(options.rows, truncate=False)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring the input tables up to date with newly delivered feed files and side inputs."""
    loaded = load_deliveries(spark, options.files, options.tables)
    return create_local_dataframe(
        spark,
        [(table, len(names)) for table, names in loaded.items()],
        "name string, files_loaded int",
    )


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep the listed sites from folders of vendor files."""
    folders = options.monthly, options.weekly, options.flows
    extract_from_files(spark, *folders, options.sites, options.output, options.years)
    return datasets.summarize(spark, datasets.EXTRACTS, options.output)


def _scan(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Total a flow feed that came as one large CSV file, for each listed site."""
    return scan_flow_file(spark, options.feed, options.sites)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Check the block-group flow feed against the tract feed, and store where they disagree."""
    return (
        reconcile_flows(spark, options.tables, options.output)
        .groupBy("status")
        .count()
        .orderBy("status")
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the five analytic datasets from stored extracts and side inputs."""
    study = Study(spark, options.tables, settings=options.settings)
    if options.side_files:
        dates = options.settings.side_file_dates
        for feed in SIDE_FEEDS:
            study.tables[feed.table], _ = read_weekly_files(
                spark, options.side_files, feed, *dates
            )
    build_panels(study, options.extracts, options.output, strict=options.strict)
    return datasets.summarize(spark, datasets.PANELS, options.output)


def _analyze(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Make the samples, descriptive tables and all regression fits from stored panels."""
    return analyze(
        spark, options.panels, options.tables, options.output, options.settings
    )


def _study(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Go from the input tables to the policy effects, reusing the stages that are finished."""
    headline.run_stages(
        spark, options.tables, options.output, options.until, options.settings
    )
    return (
        headline.read_effects(spark, options.output)
        if options.until == headline.STAGES[-1]
        else None
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one study per settings file, and set their policy effects side by side."""
    studies = {
        Path(path).stem: _read_settings(path) for path in options.studies
    } or VARIATIONS
    return compare_studies(spark, options.tables, options.output, studies).drop(
        "files_passed_over", "settings"
    )


def _placebo(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the elective ban's effect among those that other states' ban calendars would give."""
    return run_placebos(
        spark, options.tables, options.output, options.settings
    ).orderBy("shift")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge some years' monthly deliveries into a stored gap-filled daily panel."""
    study = Study(spark, options.tables)
    runs = extracts.daily_runs(
        study.tables["monthly_patterns"], study.listed_keys, options.years
    )
    return merge_deliveries(runs, options.output).groupBy("change").count()


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a stored table current with the Parquet files that arrive in <inbox>/<table name>."""
    study = Study(spark, options.tables)
    target = (options.output, options.interval, options.settings)

    def feed(table: str) -> DataFrame:
        return read_deliveries(
            spark, f"{options.inbox}/{table}", table, options.files_per_batch
        )

    if options.table == "daily-visits":
        stream = start_daily_visits_stream(
            feed("monthly_patterns"), study.listed_keys, *target
        )
    elif options.table == "state-matrix":
        stream = start_state_matrix_stream(
            feed("origin_flows"), study.listed_keys, study.roster_lookup, *target
        )
    else:
        stream = start_county_flows_stream(
            feed("origin_flows"), feed("home_panel"), study.listed_keys, *target
        )
    stream.awaitTermination()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    result = QUERIES[options.name](spark, options.tables)
    if not options.save:
        return result
    result.write.parquet(options.save)
    return spark.read.parquet(options.save)


def _read_settings(path: str) -> Settings:
    return Settings.from_json(Path(path).read_text(encoding="utf-8"))


_PATH_ARG_HELP = {
    "tables": "folder of the input tables",
    "files": "folder of delivered files",
    "monthly": "folder of the monthly visit files",
    "weekly": "folder of the weekly visit files",
    "flows": "folder of the weekly tract and block-group files",
    "feed": "the flow feed as one CSV file",
    "sites": "the site list as CSV",
    "extracts": "output folder of the extract job",
    "panels": "output folder of the build job",
    "inbox": "folder in which the feeds arrive",
    "output": "folder to store the results in",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall",
        description="Foot-traffic panels and policy evaluation on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="number of result rows to print"
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        job = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        job.set_defaults(command=command)
        for name in paths:
            job.add_argument(f"--{name}", required=True, help=_PATH_ARG_HELP[name])
        if command in (_build, _analyze, _study, _placebo, _follow):
            job.add_argument(
                "--settings",
                type=_read_settings,
                default=DEFAULT_SETTINGS,
                help="JSON file of study settings",
            )
        return job

    years = {
        "type": int,
        "nargs": "+",
        "default": extracts.YEARS,
        "help": "years in the names of the files to read",
    }
    add(_load, "files", "tables")
    add(_extract, "monthly", "weekly", "flows", "sites", "output").add_argument(
        "--years", **years
    )
    add(_scan, "feed", "sites")
    add(_reconcile, "tables", "output")
    build = add(_build, "extracts", "tables", "output")
    build.add_argument(
        "--side-files", help="read the two side feeds from this folder of weekly files"
    )
    build.add_argument(
        "--strict",
        action="store_true",
        help="stop if an expected weekly side file is missing",
    )
    add(_analyze, "panels", "tables", "output")
    add(_study, "tables", "output").add_argument(
        "--until", choices=headline.STAGES, default=headline.STAGES[-1]
    )
    add(_compare, "tables", "output").add_argument(
        "studies", nargs="*", help="JSON files of study settings"
    )
    add(_placebo, "tables", "output")
    add(_refresh, "tables", "output").add_argument("--years", **years)
    follow = add(_follow, "inbox", "tables", "output")
    follow.add_argument(
        "table", choices=("daily-visits", "state-matrix", "county-flows")
    )
    follow.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 hour'",
    )
    follow.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of this many files",
    )
    query = add(_query, "tables")
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--save", help="also write the whole result to this new Parquet folder"
    )
    return parser
