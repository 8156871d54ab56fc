"""Readers for side inputs joined from several CSV files. Null join keys never match."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.operators.relational import aggregate_by
from footfall.sources import schemas
from footfall.sources.delimited import read_header_columns
from footfall.sources.feeds import resolve_csv_files, read_sheet

_COUNTY_KEY = ["state_fips", "county_fips"]
_COUNTY_LABELS = ("county_fips", "county_name", "postal", "state_fips")
_BAN_INTERVAL_SCHEMA = "state_name string, position int, coding string, first_date date, last_date date, in_force int"


def read_county_cases(spark: SparkSession, cases: str, population: str) -> DataFrame:
    """Read the wide case table with all of its ``dyyyy_MM_dd`` columns and join each county's population."""
    date_columns = sorted(
        name
        for name in read_header_columns(spark, *resolve_csv_files(spark, cases))
        if re.fullmatch(r"d\d{4}(_\d\d){2}", name)
    )
    schema = ", ".join(
        [
            schemas.format_schema_fields(_COUNTY_LABELS, "string"),
            *(f"{column} bigint" for column in date_columns),
        ]
    )
    population_df = read_sheet(
        spark,
        population,
        f"{schemas.format_schema_fields(_COUNTY_KEY, 'string')}, population bigint",
    )
    population_df = aggregate_by(
        population_df, _COUNTY_KEY, population="max(population)"
    )
    joined_df = read_sheet(spark, cases, schema).join(
        population_df, _COUNTY_KEY, "left"
    )
    return joined_df.selectExpr(*_COUNTY_LABELS, "population", *date_columns)


def read_state_policies(
    spark: SparkSession, sheet: str, scores: str, intervals: str
) -> DataFrame:
    """Read the policy sheet and join each state's score and its ban intervals, ordered by ``position``."""
    columns = StructType.fromDDL(schemas.STATE_POLICIES).names
    sheet_columns = [
        name for name in columns if name not in ("stance_score", "ban_intervals")
    ]
    scores_df = read_sheet(spark, scores, "state_name string, stance_score int")
    sorted_bans_expr = "sort_array(collect_list(struct(position, struct(coding, first_date, last_date, in_force) as ban))).ban"
    bans_df = aggregate_by(
        read_sheet(spark, intervals, _BAN_INTERVAL_SCHEMA),
        ["state_name"],
        ban_intervals=sorted_bans_expr,
    )
    return (
        read_sheet(spark, sheet, schemas.format_schema_fields(sheet_columns, "string"))
        .join(
            aggregate_by(scores_df, ["state_name"], stance_score="max(stance_score)"),
            "state_name",
            "left",
        )
        .join(bans_df, "state_name", "left")
        .selectExpr(columns)
    )
