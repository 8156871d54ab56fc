"""Flow tables updated incrementally from the origin flow and home panel feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.joins import KeySet
from footfall.operators.relational import with_columns, aggregate_by
from footfall.plans import devices, extracts
from footfall.plans.flows import capped_county_flows, filter_domestic_flows
from footfall.runtime import cached, run_concurrently, limit_task_size
from footfall.settings import DEFAULT_SETTINGS, Settings
from footfall.sources.commits import (
    WEEK_PARTITION_EXPR,
    MicroBatch,
    PeriodPartitionedTable,
)
from footfall.streaming.deliveries import SkippedFiles, start_foreach_batch

_MATRIX_KEYS = ("date", "origin_state", "site_state")
_MATRIX_SCHEMA = "date date, origin_state string, site_state string, visitor_count bigint, flow_rows bigint, null_rows bigint"

_FLOW_KEYS = ("placekey", "origin_census_tract", "date", "visitor_count")
_FLOW_SCHEMA = "placekey string, origin_census_tract string, date date, visitor_count bigint, copies bigint"
_DEVICE_KEYS = ("census_tract", "date")
_DEVICE_SCHEMA = "census_tract string, date date, number_devices_residing bigint"
_COUNTY_FLOW_SCHEMA = (
    "placekey string, county_fips string, date date, visitor_count bigint"
)


def state_matrix_table(spark: SparkSession, path: str) -> PeriodPartitionedTable:
    """Return the table of visitor totals, row counts and null counts by week, origin state and site state."""
    return PeriodPartitionedTable(spark, path, _MATRIX_SCHEMA)


def start_state_matrix_stream(
    flows: DataFrame,
    listed_keys: KeySet,
    roster: DataFrame,
    path: str,
    interval: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start or resume a query that upserts the flow feed into :func:`state_matrix_table`.

    Files outside the years in ``settings`` are skipped permanently; see :class:`SkippedFiles`.
    """
    table = state_matrix_table(flows.sparkSession, path)
    skipped_files = SkippedFiles(flows.sparkSession, path, "origin_flows", settings)
    count_exprs = {
        "visitor_count": "coalesce(sum(visitor_count), 0)",
        "flow_rows": "count(*)",
        "null_rows": "count_if(visitor_count is null)",
    }
    sum_exprs = {name: f"sum({name})" for name in count_exprs}

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        skipped_files.record(batch_df)
        domestic_df = filter_domestic_flows(
            extracts.tract_visits(batch_df, listed_keys, settings.years)
        )
        site_counts_df = aggregate_by(
            domestic_df, ["placekey", "origin_state", "date"], **count_exprs
        )
        joined_df = site_counts_df.join(
            roster.selectExpr("placekey", "state_fips as site_state"), "placekey"
        )
        with cached(aggregate_by(joined_df, _MATRIX_KEYS, **sum_exprs)) as updates_df:
            table.upsert(updates_df, _MATRIX_KEYS, batch, **sum_exprs)

    return start_foreach_batch(flows, path, upsert_batch, interval)


def county_flows_table(spark: SparkSession, path: str) -> PeriodPartitionedTable:
    """Return the table of capped visitor counts by site, origin county and week."""
    return PeriodPartitionedTable(
        spark, f"{path}/county_flows", _COUNTY_FLOW_SCHEMA, WEEK_PARTITION_EXPR
    )


def start_county_flows_stream(
    flows: DataFrame,
    home_panel: DataFrame,
    listed_keys: KeySet,
    path: str,
    interval: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start or resume a query that maintains :func:`county_flows_table` from two feeds arriving in any order.

    A capped sum cannot be updated incrementally, so both feeds are also stored at tract level, and every
    week that a batch affects in either feed is recomputed. Files outside the years and dates in
    ``settings`` are skipped permanently; see :class:`SkippedFiles`.
    """
    spark = flows.sparkSession
    flows_table = PeriodPartitionedTable(
        spark, f"{path}/tract_flows", _FLOW_SCHEMA, WEEK_PARTITION_EXPR
    )
    devices_table = PeriodPartitionedTable(
        spark, f"{path}/tract_devices", _DEVICE_SCHEMA, WEEK_PARTITION_EXPR
    )
    target_table = county_flows_table(spark, path)
    skipped_files = {
        table: SkippedFiles(spark, path, table, settings)
        for table in ("origin_flows", "home_panel")
    }

    def upsert_flows(rows: DataFrame, batch: MicroBatch) -> list[int]:
        skipped_files["origin_flows"].record(rows)
        tract_visits_df = with_columns(
            extracts.tract_visits(
                rows.select(flows.columns), listed_keys, settings.years
            ),
            copies="1",
        )
        return _upsert_counts(flows_table, tract_visits_df, _FLOW_KEYS, "copies", batch)

    def upsert_devices(rows: DataFrame, batch: MicroBatch) -> list[int]:
        skipped_files["home_panel"].record(rows)
        residents_df = devices.select_tract_residents(rows, settings.side_file_dates)
        return _upsert_counts(
            devices_table, residents_df, _DEVICE_KEYS, "number_devices_residing", batch
        )

    def process_batch(rows: DataFrame, batch: MicroBatch) -> None:
        feeds = (
            (upsert_flows, rows.where("is_flow")),
            (upsert_devices, rows.where("not is_flow")),
        )
        affected_weeks = set().union(
            *run_concurrently(
                spark,
                [partial(upsert_fn, feed_df, batch) for upsert_fn, feed_df in feeds],
            )
        )
        if not target_table.has_applied(batch):
            # A week missing from either feed has no capped flows, so skip it to avoid shuffling the other feed's rows.
            affected_weeks = affected_weeks.intersection(
                flows_table.periods(), devices_table.periods()
            )
            capped_df = capped_county_flows(
                flows_table.read(affected_weeks),
                devices_table.read(affected_weeks),
                "copies",
            )
            with limit_task_size(capped_df):
                target_table.replace_periods(
                    capped_df if affected_weeks else None, batch
                )

    combined_stream = with_columns(flows, is_flow="true").unionByName(
        with_columns(home_panel, is_flow="false"), allowMissingColumns=True
    )
    return start_foreach_batch(combined_stream, path, process_batch, interval)


def _upsert_counts(
    table: PeriodPartitionedTable,
    rows: DataFrame,
    keys: Sequence[str],
    count: str,
    batch: MicroBatch,
) -> list[int]:
    with cached(rows):
        return table.upsert(rows, keys, batch, **{count: f"sum({count})"})
