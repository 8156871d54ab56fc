"""Reassemble the lines of a split CSV file into records, including multiline records.

A line with an odd number of quotes opens or closes a multiline record. Counting those lines identifies the
file splits that start mid-record. Each task then merges its own lines, and only the records that
cross a split boundary, at most one per split, are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.runtime import create_local_dataframe

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^"\r{separator}]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:{{separator}}{_FIELD_PATTERN})*+\z"
_HAS_ODD_QUOTE_COUNT = (
    """(octet_length(value) - octet_length(replace(value, '"', ''))) % 2 = 1"""
)
# ``from_csv`` treats this Unicode noncharacter as a record terminator.
_SENTINEL_CHAR = "\uffff"


def reassemble_records(lines: DataFrame, separator: str) -> DataFrame | None:
    """Return one ``value`` row per record, or ``None`` if malformed quoting makes record boundaries ambiguous.

    ``lines`` has the columns ``value`` (line text), ``part`` (start offset of its file split) and ``line``
    (zero-based index within the split). Each split must be one partition and be stable across scans.
    """
    lines = lines.withColumn("is_odd", F.expr(_HAS_ODD_QUOTE_COUNT))
    if (
        boundaries := _find_cross_split_records(
            _collect_split_quote_stats(lines, separator)
        )
    ) is None:
        return None
    if not boundaries:
        return _merge_lines_within_partitions(lines)
    boundaries_df = create_local_dataframe(
        lines.sparkSession,
        boundaries,
        "part bigint, begun_in bigint, closes bigint, opens bigint",
    )
    cross_split_id = F.expr(
        "case when line <= closes then begun_in when line >= opens then part end"
    )
    lines = lines.join(F.broadcast(boundaries_df), "part", "left").withColumn(
        "cut_record", cross_split_id
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "line", "value")))["value"], "\n"
    )
    cross_split_df = (
        lines.where("cut_record is not null")
        .groupBy("cut_record")
        .agg(record_text.alias("value"))
    )
    return _merge_lines_within_partitions(lines.where("cut_record is null")).union(
        cross_split_df.select("value")
    )


def _collect_split_quote_stats(lines: DataFrame, separator: str) -> list[Row]:
    """Collect each split's odd-quote line stats and its validity when starting outside or inside quotes, in file order."""
    value, is_odd = F.col("value"), F.col("is_odd")

    def is_well_formed(starts_inside: bool) -> Column:
        balanced_line = F.concat(
            F.lit('"' * starts_inside),
            value,
            F.when(is_odd != starts_inside, '"').otherwise(""),
        )
        return balanced_line.rlike(
            _RECORD_PATTERN.format(separator=re.escape(separator))
        ) & ~value.contains(_SENTINEL_CHAR)

    # All other lines are well formed both inside and outside quotes.
    lines_to_check = lines.where(
        (F.col("line") == 0)
        | value.contains('"')
        | value.contains("\r")
        | value.contains(_SENTINEL_CHAR)
    )
    flags_df = lines_to_check.select(
        "part",
        "line",
        "is_odd",
        is_well_formed(False).alias("outside"),
        is_well_formed(True).alias("inside"),
    )
    quote_state_flipped = "(count_if(is_odd) over (partition by part order by line) - int(is_odd)) % 2 = 1"
    by_split = flags_df.withColumn("is_turned", F.expr(quote_state_flipped)).groupBy(
        "part"
    )
    stats_df = by_split.agg(
        F.expr("count_if(is_odd) as odd_lines"),
        F.expr("min(if(is_odd, line, null)) as first_odd"),
        F.expr("max(if(is_odd, line, null)) as last_odd"),
        F.expr("every(if(is_turned, inside, outside)) as sound_outside"),
        F.expr("every(if(is_turned, outside, inside)) as sound_inside"),
    )
    return sorted(stats_df.collect())


def _find_cross_split_records(split_stats: list[Row]) -> list[tuple] | None:
    """Return the splits that share a record with another split, or ``None`` if the quoting is malformed.

    Each tuple holds the split, the split where its first record started, the line that closes that record,
    and the line that opens a record continuing into the next split.
    """
    boundaries, start_split = [], None
    for (
        split,
        odd_line_count,
        first_odd,
        last_odd,
        valid_outside,
        valid_inside,
    ) in split_stats:
        starts_inside = start_split is not None
        ends_inside = starts_inside != (odd_line_count % 2 == 1)
        if not (valid_inside if starts_inside else valid_outside):
            return None
        if starts_inside and not odd_line_count:
            boundaries.append((split, start_split, np.iinfo(np.int64).max, None))
        elif starts_inside or ends_inside:
            boundaries.append(
                (
                    split,
                    start_split,
                    first_odd if starts_inside else None,
                    last_odd if ends_inside else None,
                )
            )
            start_split = split if ends_inside else None
    return boundaries if start_split is None else None


def _merge_lines_within_partitions(lines: DataFrame) -> DataFrame:
    """Merge lines into records. No partition may start or end mid-record."""

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in batches:
            batch = pa.concat_batches([*remainder, batch])
            in_quotes = np.logical_xor.accumulate(
                batch["is_odd"].to_numpy(zero_copy_only=False)
            )
            offsets = np.append(0, np.flatnonzero(~in_quotes) + 1)
            records = pa.ListArray.from_arrays(offsets, batch["value"])
            yield pa.record_batch(
                {"value": pc.binary_join(records, pa.scalar("\n", batch["value"].type))}
            )
            remainder = [batch.slice(offsets[-1])]

    return lines.select("value", "is_odd").mapInArrow(merge_lines, "value string")
