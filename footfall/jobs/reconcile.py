"""Reconcile the block-group flow feed with the tract feed. Both report the same visitors, so their totals should match."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import parse_filename_date
from footfall.functions.geocodes import TRACT
from footfall.jobs.datasets import write_all
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import materialize
from footfall.sources.schemas import SOURCE_FILE, format_schema_fields
from footfall.sources.store import CsvDataset
from footfall.sources.tables import InputTables

logger = logging.getLogger(__name__)

_TOTAL_COLUMNS = ("tract_rows", "group_rows", "tract_visitors", "group_visitors")

DISAGREEMENTS = CsvDataset(
    "flow_disagreements",
    f"placekey string, date date, tract string, {format_schema_fields(_TOTAL_COLUMNS, 'bigint')}, status string",
)
EXCLUDED_FLOWS = CsvDataset(
    "flows_set_aside", f"{SOURCE_FILE} string, reason string, row_count bigint"
)

_FEED_TYPE_EXPR = f"""case
    when contains({SOURCE_FILE}, '_tract_') then 'tract'
    when contains({SOURCE_FILE}, '_cbgs_') then 'group'
end"""
_STATUS_EXPR = """case
    when group_rows = 0 then 'tract_only'
    when tract_rows = 0 then 'groups_only'
    when group_visitors = tract_visitors then 'equal'
    when group_visitors < tract_visitors then 'groups_lower'
    when group_visitors > tract_visitors then 'groups_higher'
    else 'unknown'
end"""


def reconcile_flows(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Compare the two feeds for all places and years, and return the full comparison from :func:`compare_feeds`.

    Writes the rows whose status is not ``equal`` and the list of excluded files, and logs the exclusion counts.
    """
    comparison_df, excluded_df = compare_feeds(
        InputTables(spark, input_dir)["origin_flows"]
    )
    write_all(
        spark,
        {
            DISAGREEMENTS: comparison_df.where("status != 'equal'"),
            EXCLUDED_FLOWS: excluded_df,
        },
        output_dir,
    )
    file_count, row_count = excluded_df.selectExpr(
        "count(*)", "coalesce(sum(row_count), 0)"
    ).first()
    logger.log(
        logging.WARNING if row_count else logging.INFO,
        "set aside %d flow rows of %d files",
        row_count,
        file_count,
    )
    return comparison_df


def compare_feeds(origin_flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both feeds' row and visitor counts per place, week and home tract with a ``status``, and the excluded files.

    Block groups roll up to tracts by code prefix. Codes are compared as exact strings, with null-safe equality.
    The status is ``tract_only`` or ``groups_only`` if one feed has no rows, ``unknown`` if one has no visitor count,
    and otherwise ``equal``, ``groups_lower`` or ``groups_higher``. A file is excluded if its name has no feed type
    or no valid date. Every input row, including duplicates, is counted in one of the two results.

    No join is needed: both results come from one scan and one aggregation with map-side combining.
    """
    flows_df = with_columns(
        origin_flows, feed=_FEED_TYPE_EXPR, date=parse_filename_date(SOURCE_FILE)
    )
    flows_df = with_columns(
        flows_df,
        reason="case when feed is null then 'no feed' when date is null then 'no date' end",
    )
    key_exprs = {
        "placekey": "if(reason is null, placekey, null)",
        "tract": f"if(reason is null, if(feed = 'group', left(origin_code, {TRACT}), origin_code), null)",
        SOURCE_FILE: f"if(reason is null, null, {SOURCE_FILE})",
    }
    totals_df = aggregate_by(
        with_columns(flows_df, **key_exprs),
        [*key_exprs, "date", "reason"],
        row_count="count(*)",
        **{f"{feed}_rows": f"count_if(feed = '{feed}')" for feed in ("tract", "group")},
        **{
            f"{feed}_visitors": f"sum(if(feed = '{feed}', visitor_count, null))"
            for feed in ("tract", "group")
        },
    )
    totals_df = materialize(totals_df)
    comparison_df = totals_df.where("reason is null").selectExpr(
        "placekey", "date", "tract", *_TOTAL_COLUMNS, f"{_STATUS_EXPR} as status"
    )
    return comparison_df, totals_df.where("reason is not null").select(
        SOURCE_FILE, "reason", "row_count"
    )
