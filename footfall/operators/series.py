"""Gap filling using packed time series.

A *series* is a struct holding an entity's ``first_date``, ``last_date`` and a map of its ``values``. It is
packed after duplicate rows have been merged, so its size is bounded by the date range, even if one entity
accounts for most of the feed. Series are shuffled and joined at one row per entity. The far more numerous
daily rows are exploded afterwards, read their values from the series locally, and are never shuffled.

Daily feeds are represented as *runs*: rows with a start ``date`` and a ``cells`` array of values for
consecutive days. Both a row of a wide monthly feed and a single day can be represented as a run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.aggregates import collect_map
from footfall.functions.literals import Sql, array_of, struct_of
from footfall.operators.relational import with_columns, aggregate_by
from footfall.operators.reshape import to_array_subquery, explode_runs
from footfall.runtime import spread

# Daily values are stored in blocks of 2^5 consecutive days, indexed from the Unix epoch.
_BLOCK_BITS = 5
_BLOCK_DAYS = 1 << _BLOCK_BITS


def merge_runs(runs: DataFrame, key: str) -> DataFrame:
    """Compact runs into non-overlapping, block-aligned runs for storage."""
    return _blocks(runs, key).selectExpr(
        key, f"date_from_unix_date(block * {_BLOCK_DAYS}) as date", "cells"
    )


def pack_daily_series(runs: DataFrame, key: str, name: str) -> DataFrame:
    """Pack runs into one row per entity, with its daily series in column ``name``. Overlaps keep the maximum value."""
    blocks = _blocks(runs, key).where("array_max(cells) is not null")
    series = struct_of(
        first_date=f"array_min({_non_null_dates('min(block)', 'min_by(cells, block)')})",
        last_date=f"array_max({_non_null_dates('max(block)', 'max_by(cells, block)')})",
        values=collect_map("block", "cells"),
    )
    return aggregate_by(spread(blocks, key), [key], **{name: series})


def get_daily_value(name: str) -> Sql:
    """Return SQL that looks up the row's ``date`` in a series from :func:`pack_daily_series`; null if missing."""
    return f"{name}.values[shiftright(unix_date(date), {_BLOCK_BITS})][unix_date(date) & {_BLOCK_DAYS - 1}]"


def get_run_dates(runs: DataFrame) -> DataFrame:
    """Return the distinct dates on which any run has a non-null value."""
    presence_masks = runs.selectExpr(
        "date", "transform(cells, cell -> if(cell is null, null, true)) as cells"
    ).distinct()
    return explode_runs(presence_masks, "is_filled").select("date").distinct()


def pack_period_series(
    df: DataFrame,
    key: str,
    name: str,
    measures: Mapping[str, Sql],
    date_filter: Sql = "true",
) -> DataFrame:
    """Aggregate ``measures`` by ``date`` and pack them into one row per entity, with the series in column ``name``.

    Values are kept only for dates matching ``date_filter``, but the series' date range still covers all rows.
    """
    periods = aggregate_by(
        with_columns(df, period=f"if({date_filter}, date, null)"),
        [key, "period"],
        first_date="min(date)",
        last_date="max(date)",
        measures=struct_of(**measures),
    )
    series = struct_of(
        first_date="min(first_date)",
        last_date="max(last_date)",
        values=collect_map("period", "measures"),
    )
    return aggregate_by(
        spread(periods.where(f"{key} is not null"), key), [key], **{name: series}
    )


def get_period_value(name: str, measure: str, gap: Sql = "null") -> Sql:
    """Return SQL that looks up ``measure`` for the row's ``date`` in a series from :func:`pack_period_series`.

    Missing values are filled with ``gap`` within the entity's date range, and are null outside it.
    """
    is_in_range = f"{name}.first_date <= date and date <= {name}.last_date"
    return f"coalesce({name}.values[date].{measure}, if({is_in_range}, {gap}, null))"


def get_period_dates(packed: DataFrame, name: str) -> DataFrame:
    """Return the distinct dates that appear in any series from :func:`pack_period_series`.

    This reads every field of the series, so Spark can reuse its shuffles in the plan that explodes the series.
    """
    dates = (
        f"concat(map_keys({name}.values), array({name}.first_date, {name}.last_date))"
    )
    return packed.selectExpr(f"explode({dates}) as date").distinct()


def explode_series(packed: DataFrame, name: str, dates: DataFrame) -> DataFrame:
    """Explode each entity into one row for each of the distinct ``dates`` within its series' date range."""
    dates_in_range = (
        f"filter(_dates, day -> {name}.first_date <= day and day <= {name}.last_date)"
    )
    packed_with_dates = with_columns(
        packed.withColumn("_dates", to_array_subquery(dates)), _dates=dates_in_range
    )
    return packed_with_dates.selectExpr(
        "* except (_dates)", "explode_outer(_dates) as date"
    ).where("date is not null")


def flag_dates(df: DataFrame, dates: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``, which is true where ``date`` is in ``dates`` and null otherwise.

    ``dates`` must be distinct, which bounds its size by the date range and makes it safe to broadcast.
    """
    return df.join(
        F.broadcast(dates.selectExpr("date", f"true as {flag_column}")), "date", "left"
    )


def _blocks(runs: DataFrame, key: str) -> DataFrame:
    """Split runs at block boundaries, and merge the segments in each block by element-wise maximum."""
    first_block, last_block = (
        f"shiftright(unix_date(date) + {offset}, {_BLOCK_BITS})"
        for offset in ("0", "size(cells) - 1")
    )
    segments = runs.selectExpr(
        key, "date", "cells", f"explode(sequence({first_block}, {last_block})) as block"
    )
    shifted = with_columns(segments, shift=f"block * {_BLOCK_DAYS} - unix_date(date)")
    merged_cells = array_of(
        f"max(get(cells, shift + {day}))" for day in range(_BLOCK_DAYS)
    )
    return aggregate_by(shifted, [key, "block"], cells=merged_cells)


def _non_null_dates(block: Sql, cells: Sql) -> Sql:
    cell_date = f"date_from_unix_date({block} * {_BLOCK_DAYS} + position)"
    return f"array_compact(transform({cells}, (cell, position) -> if(cell is null, null, {cell_date})))"
