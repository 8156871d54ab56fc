"""Track which of the study's filters and joins drops each listed site."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from footfall.functions.literals import literal
from footfall.operators.relational import aggregate_by


def site_attrition(
    facilities: DataFrame, stages: Mapping[str, DataFrame], **counted: str
) -> DataFrame:
    """Return one row per listed site with ``lost_at``, the first of ``stages`` that has no rows for it.

    ``counted`` maps extra output columns to the stages whose per-site row counts they report. All stages
    are unioned and counted in a single aggregation to avoid joins.
    """
    labelled_stages = (
        df.selectExpr("placekey", f"{literal(stage)} as stage")
        for stage, df in stages.items()
    )
    listed_sites = facilities.where("placekey is not null").selectExpr(
        "placekey", "string(null) as stage"
    )
    stage_counts = {stage: f"count_if(stage = {literal(stage)})" for stage in stages}
    when_clauses = " ".join(
        f"when {row_count} = 0 then {literal(stage)}"
        for stage, row_count in stage_counts.items()
    )
    return aggregate_by(
        reduce(DataFrame.union, labelled_stages, listed_sites),
        ["placekey"],
        lost_at=f"case {when_clauses} end",
        **{name: stage_counts[stage] for name, stage in counted.items()},
    )
