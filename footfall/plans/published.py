"""External reference data: unemployment series, official procedure counts and state rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import sum_if
from footfall.functions.dates import date_from_parts
from footfall.functions.geocodes import COUNTY, STATE, is_in_states
from footfall.functions.literals import Sql, is_in, recode
from footfall.functions.numeric import bucketize, flag
from footfall.functions.text import parse_count, parse_decimal, strip_footnotes
from footfall.operators.relational import (
    with_columns,
    with_column_drop_nulls,
    aggregate_by,
)
from footfall.runtime import materialize
from footfall.sources.html import extract_latest_table_cells

# Labor statistics codes for the unemployment rate, monthly periods (M13 is the annual average) and area types.
UNEMPLOYMENT_MEASURE = "03"
MONTH_PERIODS = tuple(f"M{month:02d}" for month in range(1, 13))
AREA_LEVELS = {"F": "county", "A": "state"}

# Annual report layout: the table numbers, and the column positions summed to produce each count.
ANNUAL_REPORT_URL = "https://reports.example/annual"
AREA_HEADING = "State/Area"
TOTALS_TABLE, METHODS_TABLE = 2, 12
TOTALS_COLUMNS = {"total_reported": (2,), "out_of_state": (5,)}
METHODS_COLUMNS = {
    "surgical_count": (2, 3, 4),
    "medical_count": (5, 6, 7),
    "other_count": (8, 9),
    "known": (10,),
}

# Refusal rules table layout: the state name, followed by flags for who may refuse each of three services.
REFUSAL_URL = "https://reports.example/refusal"
REFUSAL_TABLE = 1
REFUSAL_FLAGS = (
    "provider_a",
    "institution_a",
    "provider_b",
    "pharmacist_b",
    "institution_b",
    "provider_c",
    "institution_c",
)

# Inclusive upper bounds of the policy score, with their labels.
STANCE_BANDS = (
    (-6, "Very hostile"),
    (-4, "Hostile"),
    (-2, "Leaning hostile"),
    (1, "Middle ground"),
    (3, "Leaning supportive"),
    (5, "Supportive"),
    (6, "Very supportive"),
)
STANCES = ((-1, "Hostile"), (6, "Supportive"))


def compute_unemployment_rates(labor_series: DataFrame) -> DataFrame:
    """Return the monthly unemployment rate for each county and state, taking the maximum across revisions."""
    df = labor_series.where(f"""trim(measure_code) = '{UNEMPLOYMENT_MEASURE}'
        and {is_in("trim(period_code)", MONTH_PERIODS)}
        and {is_in("trim(area_type_code)", AREA_LEVELS)}""")
    df = with_columns(df, area_level=recode("trim(area_type_code)", AREA_LEVELS))
    fips_length = recode("area_level", {"county": COUNTY, "state": STATE})
    df = with_columns(df, area_fips=f"substr(trim(area_code), 3, {fips_length})")
    month_expr = "try_cast(substr(trim(period_code), 2) as int)"
    df = with_column_drop_nulls(
        df, "month_start", date_from_parts("obs_year", month_expr, "1")
    )
    return aggregate_by(
        df.where(
            f"length(regexp_extract(area_fips, '^[0-9]*', 0)) = {fips_length} and {is_in_states('area_fips')}"
        ),
        ["area_fips", "month_start", "area_level"],
        unemployment_rate=f"max({parse_decimal('string(obs_value)')})",
    )


def official_counts(
    pages: DataFrame, states: DataFrame, url: str = ANNUAL_REPORT_URL
) -> DataFrame:
    """Extract totals and counts by method from the latest annual report, for areas present in both tables."""
    cells = materialize(
        extract_latest_table_cells(pages, url).where(
            is_in("table_no", (TOTALS_TABLE, METHODS_TABLE))
        )
    )
    unexplained_expr = "known - surgical_count - medical_count as unexplained"
    return (
        _extract_area_counts(cells, TOTALS_TABLE, TOTALS_COLUMNS)
        .join(_extract_area_counts(cells, METHODS_TABLE, METHODS_COLUMNS), "area")
        .join(F.broadcast(states), F.expr("area = state_name"), "left")
        .selectExpr(
            "area", "state_fips", *TOTALS_COLUMNS, *METHODS_COLUMNS, unexplained_expr
        )
        .drop("known")
    )


def extract_refusal_flags(
    states: DataFrame, pages: DataFrame, url: str = REFUSAL_URL
) -> DataFrame:
    """Extract each state's ``REFUSAL_FLAGS`` from the latest refusal table: 1 for a non-empty cell, otherwise 0."""
    flag_exprs = {
        name: "max({})".format(flag(f"col_no = {col_no} and cell_text != ''"))
        for col_no, name in enumerate(REFUSAL_FLAGS, start=2)
    }
    flags_df = _pivot_table_cells(
        extract_latest_table_cells(pages, url),
        REFUSAL_TABLE,
        "state_name",
        **flag_exprs,
    )
    return (
        states.where(is_in_states("state_fips"))
        .join(
            aggregate_by(
                flags_df,
                ["state_name"],
                **{name: f"max({name})" for name in flag_exprs},
            ),
            "state_name",
            "left",
        )
        .selectExpr(
            "state_fips",
            "state_name",
            *(f"coalesce({name}, 0) as {name}" for name in flag_exprs),
        )
    )


def build_state_strata(
    states: DataFrame,
    state_policies: DataFrame,
    pages: DataFrame,
    url: str = REFUSAL_URL,
) -> DataFrame:
    """Classify states by refusal rule and policy stance. ``may_refuse`` is 0 for states not in the refusal table."""
    return (
        extract_refusal_flags(states, pages, url)
        .join(
            aggregate_by(state_policies, ["state_name"], score="max(stance_score)"),
            "state_name",
            "left",
        )
        .selectExpr(
            "state_fips",
            "greatest(provider_b, pharmacist_b) as may_refuse",
            f"{bucketize('score', STANCE_BANDS)} as stance_band",
            f"{bucketize('score', STANCES)} as stance",
        )
    )


def _pivot_table_cells(
    cells: DataFrame, table_no: int, label: str, **measures: Sql
) -> DataFrame:
    """Pivot a table's cells into rows, with the first cell as ``label`` and ``measures`` aggregated per row."""
    label_agg = {label: "max(if(col_no = 1, cell_text, null))"}
    return aggregate_by(
        cells.where(f"table_no = {table_no}"), ["row_no"], **label_agg, **measures
    )


def _extract_area_counts(
    cells: DataFrame, table_no: int, columns: Mapping[str, tuple[int, ...]]
) -> DataFrame:
    sum_exprs = {
        name: sum_if(is_in("col_no", positions), parse_count("cell_text"))
        for name, positions in columns.items()
    }
    counts_df = _pivot_table_cells(cells, table_no, "label", **sum_exprs).where(
        f"label != '{AREA_HEADING}'"
    )
    return counts_df.selectExpr(f"{strip_footnotes('label')} as area", *columns).where(
        "area != ''"
    )
