"""Treatment cohorts and event time for staggered-adoption estimators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from footfall.functions.dates import days_to_weeks
from footfall.functions.windows import first_date_with, last_date_with
from footfall.operators.relational import with_columns


def with_cohort_time(
    panel: DataFrame,
    keys: Sequence[str],
    policies: Mapping[str, str],
    base_year: int,
    untreated_day: int,
) -> DataFrame:
    """Add each series' treatment cohort and event time, for policies given as ``{name: flag column}``.

    ``<name>_start`` is the first treated date, and ``<name>_days`` and ``<name>_weeks`` are relative to it.
    Rows in ``base_year`` and rows of never-treated series are assigned event day ``untreated_day``.
    ``before_repeal`` is false after the last treated date of any policy, because these estimators
    assume that treatment is never withdrawn.
    """
    start_columns = {}
    event_time_columns = {}
    not_repealed_conditions = []
    for name, flag in policies.items():
        start_columns[f"{name}_start"] = first_date_with(flag, keys)
        not_repealed_conditions.append(
            f"date <= coalesce({last_date_with(flag, keys)}, date)"
        )
        days = f"if(year(date) = {base_year} or {name}_start is null, {untreated_day}, datediff(date, {name}_start))"
        event_time_columns |= {
            f"{name}_days": days,
            f"{name}_weeks": days_to_weeks(days),
        }
    return with_columns(
        with_columns(
            panel, **start_columns, before_repeal=" and ".join(not_repealed_conditions)
        ),
        **event_time_columns,
    )
