"""Validate the traffic data by comparing yearly site visits with official procedure counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.estimation.lines import fit_lines, fit_multiple
from footfall.functions.aggregates import sum_if
from footfall.functions.literals import array_of, literal, struct_of
from footfall.functions.numeric import or_zero
from footfall.operators.relational import aggregate_by
from footfall.operators.reshape import pivot_wide
from footfall.plans.extracts import YEARS
from footfall.runtime import create_local_dataframe

COMPARISON_VISIT_COLUMNS = (
    "visitors_2019",
    "surgical_visitors_2019",
    "medication_visitors_2019",
    "visitors_2020",
)

ELASTICITY = "benchmark_elasticity"

# Maps each elasticity model to its outcome (official count) and predictor (visits) columns.
ELASTICITY_MODELS = {
    "all": ("total_reported", "visitors_2019"),
    "surgical": ("surgical_count", "surgical_visitors_2019"),
}


def aggregate_yearly_state_visits(
    site_panel: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Sum unscaled visits by state, with one column per year for all, surgical and medication-only sites.

    A site that reports neither service cannot be classified, so both of its state's per-type totals
    are null for that year.
    """
    all_classified = "bool_and(surgical_site = 1 or medication_site = 1)"
    sums = {
        "visitors": "sum(visitors)",
        "surgical_visitors": f"if({all_classified}, {sum_if('surgical_site = 1', 'visitors')}, null)",
        "medication_visitors": f"if({all_classified}, {sum_if('surgical_site = 0', 'visitors')}, null)",
    }
    return pivot_wide(
        aggregate_by(site_panel, ["state_fips", "eyear"], **sums),
        ["state_fips"],
        "eyear",
        years,
        list(sums),
    )


def compare_with_official_counts(
    official_counts: DataFrame, yearly_visits: DataFrame
) -> DataFrame:
    """Join official counts to yearly visits by state, filling null visit counts with 0."""
    visit_columns = (f"{or_zero(name)} as {name}" for name in COMPARISON_VISIT_COLUMNS)
    joined = official_counts.join(F.broadcast(yearly_visits), "state_fips")
    return joined.selectExpr(
        "area",
        "state_fips",
        "total_reported",
        "surgical_count",
        "medical_count",
        *visit_columns,
    )


def estimate_elasticity(comparison: DataFrame) -> DataFrame:
    """Fit log-log regressions of official counts on visits across states, with robust standard errors."""
    points = array_of(
        struct_of(
            model=literal(model),
            log_count=f"ln({count_column})",
            log_visits=f"ln({visits_column})",
        )
        for model, (count_column, visits_column) in ELASTICITY_MODELS.items()
    )
    # Add a null placeholder row per model so that it appears in the result even if there are no states to compare.
    placeholders = create_local_dataframe(
        comparison.sparkSession,
        [(model,) for model in ELASTICITY_MODELS],
        "model string",
    )
    observations = comparison.selectExpr(f"inline({points})").unionByName(
        placeholders, allowMissingColumns=True
    )
    return fit_lines(observations, ["model"], y="log_count", x="log_visits")


def fit_proportional_model(comparison: DataFrame) -> DataFrame:
    """Fit official totals as a constant multiple of visits, and report each state's ``ratio`` to its fitted value."""
    points = comparison.select("state_fips", "total_reported", "visitors_2019")
    return fit_multiple(
        points, y="total_reported", x="visitors_2019"
    ).withColumnRenamed("fitted", "fitted_count")
