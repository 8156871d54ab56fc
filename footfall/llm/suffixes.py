"""Find repeated word windows by sorting word-level suffixes.

A window has a right part (the first words of a suffix) and a left part (the words preceding it). Suffixes that share
the right part are adjacent in sort order and form a longest common prefix (LCP) interval. Sorting the reversed
preceding words does the same for the left part. Two windows are equal if both parts match, so no hashing is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.batches import map_chunks, numbers
from footfall.llm.frames import DOC_KEY_COLUMNS
from footfall.llm.neighbours import find_matching_neighbours
from footfall.llm.words import ranks_within_groups, find_run_starts
from footfall.runtime import Store

# ``ahead`` holds the words preceding ``suffix`` and begins at word index ``start``. Every word has a trailing space.
SUFFIX_SCHEMA = "id long, variant long, start int, ahead binary, suffix binary"
SECTION_BYTES = 2 << 20

_MATCH_SCHEMA = (
    "id long, variant long, start int, windows int, is_copy boolean, words binary"
)


def find_repeated_windows(suffixes: DataFrame, width: int, store: Store) -> DataFrame:
    """Return runs of repeated ``width``-word windows, each with its ``start``, length (``windows``) and ``is_copy``.

    ``is_copy`` is false for first occurrences. Equal windows must have their suffixes at the same offset. Suffixes
    are range-partitioned, sorted and read in size-bounded sections, so a passage found in most documents is spread
    across many tasks. Windows whose matches may cross a section boundary are resolved in a second sort, with one
    representative per section.
    """
    sort_columns = "suffix", "ahead", *DOC_KEY_COLUMNS, "start"
    sorted_suffixes = suffixes.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    matches = store(
        map_chunks(
            sorted_suffixes,
            partial(_match_section, width),
            _MATCH_SCHEMA,
            "suffix",
            SECTION_BYTES,
        )
    )
    boundary_matches = find_matching_neighbours(
        matches.where("words is not null").select("words", *DOC_KEY_COLUMNS, "start"),
        1,
        store,
    )
    boundary_matches = boundary_matches.selectExpr(
        *DOC_KEY_COLUMNS, "start", "1 as windows", "before = 1 as is_copy"
    )
    return matches.where("words is null").drop("words").union(boundary_matches)


def _match_section(width: int, section: pa.RecordBatch) -> Sequence:
    """Return the matches within a sorted section, plus the ``words`` of each window that may match in another section."""
    section = section.filter(_differs_from_previous(section, section.schema.names))
    starts = numbers(section, "start")
    is_new_group = _differs_from_previous(section, ["suffix", "ahead"])
    # Group adjacent rows with the same suffix and preceding words. The first represents the group; the rest are copies.
    representatives = np.flatnonzero(is_new_group)
    copies = np.flatnonzero(~is_new_group)
    group_ids = np.cumsum(is_new_group) - 1
    window_counts, window_ids, is_boundary = _assign_window_ids(
        section.take(representatives), width
    )
    rows, offsets = np.repeat(representatives, window_counts), ranks_within_groups(
        window_counts
    )

    ranks = np.lexsort(
        [starts, *(numbers(section, name) for name in reversed(DOC_KEY_COLUMNS))]
    ).argsort()
    order = np.lexsort([ranks[rows], window_ids])
    id_starts = find_run_starts(window_ids[order])
    is_copy = np.ones(len(rows), bool)
    is_repeated = np.ones(len(rows), bool)
    is_copy[order[id_starts]], is_repeated[order[id_starts]] = (
        False,
        np.diff(id_starts, append=len(rows)) > 1,
    )
    is_repeated |= np.repeat(np.bincount(group_ids) > 1, window_counts)

    run_starts = find_run_starts(3 * rows + is_repeated + is_copy)
    run_starts, run_lengths = (
        run_starts[is_repeated[run_starts]],
        np.diff(run_starts, append=len(rows))[is_repeated[run_starts]],
    )
    unresolved = np.flatnonzero(is_boundary & ~is_copy)
    words = [None] * (len(copies) + len(run_starts)) + _extract_window_text(
        section.take(rows[unresolved]), offsets[unresolved], width
    )
    match_groups = (
        (copies, 0, window_counts[group_ids[copies]], True),
        (rows[run_starts], offsets[run_starts], run_lengths, is_copy[run_starts]),
        (rows[unresolved], offsets[unresolved], 1, False),
    )
    rows, offsets, windows, is_copy = map(
        np.concatenate, zip(*(np.broadcast_arrays(*group) for group in match_groups))
    )
    return (
        *(numbers(section, name)[rows] for name in DOC_KEY_COLUMNS),
        starts[rows] + offsets,
        windows,
        is_copy,
        words,
    )


def _assign_window_ids(
    suffixes: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window count per sorted suffix, window IDs shared only by equal windows, and a boundary mask.

    A window is on the boundary if the first or last suffix starts with its right part, since suffixes in the
    adjacent section may then do so too.
    """
    right_codes, right_lengths = _encode_words(
        suffixes["suffix"], width, backwards=False
    )
    left_codes, left_lengths = _encode_words(suffixes["ahead"], width, backwards=True)
    window_counts = left_lengths + right_lengths - width + 1
    suffix_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    left_widths = left_lengths[suffix_indices] - ranks_within_groups(window_counts)

    left_order = np.lexsort(left_codes.T[::-1])
    left_ids = _compute_lcp_intervals(left_codes[left_order])[
        left_order.argsort()[suffix_indices], left_widths
    ]
    intervals = _compute_lcp_intervals(right_codes)
    right_ids = intervals[suffix_indices, width - left_widths]
    is_boundary = (right_ids == 0) | (right_ids == intervals[-1, width - left_widths])
    return (
        window_counts,
        (right_ids * len(window_counts) + left_ids) * width + left_widths,
        is_boundary,
    )


def _encode_words(
    passages: pa.Array, width: int, backwards: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary-encoded words, one row per passage padded with -1, and each passage's word count."""
    tokens = pc.split_pattern(passages, b" ")
    lengths = tokens.value_lengths().to_numpy() - 1
    passage_indices = np.repeat(np.arange(len(lengths)), lengths)
    positions = ranks_within_groups(lengths)
    word_ids = (
        tokens.flatten()
        .dictionary_encode()
        .indices.to_numpy()[tokens.offsets.to_numpy()[passage_indices] + positions]
    )
    codes = np.full((len(lengths), width), -1, np.int32)
    codes[
        passage_indices,
        lengths[passage_indices] - 1 - positions if backwards else positions,
    ] = word_ids
    return codes, lengths


def _compute_lcp_intervals(codes: np.ndarray) -> np.ndarray:
    """For each sorted row and prefix length, return the ID of the interval of rows that share that prefix."""
    lcp_lengths = np.logical_and.accumulate(
        (codes[1:] == codes[:-1]) & (codes[1:] >= 0), axis=1
    ).sum(axis=1)
    width = codes.shape[1]
    return np.cumsum(
        np.append(width, lcp_lengths)[:, None] < np.arange(width + 1), axis=0
    )


def _differs_from_previous(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    changes = (
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in columns
    )
    return np.append(True, np.logical_or.reduce(list(changes)))


def _extract_window_text(
    suffixes: pa.RecordBatch, offsets: np.ndarray, width: int
) -> list[bytes]:
    window_parts = zip(
        suffixes["ahead"].to_pylist(), suffixes["suffix"].to_pylist(), offsets.tolist()
    )
    return [
        b" ".join((preceding + suffix).split()[offset : offset + width])
        for preceding, suffix, offset in window_parts
    ]
