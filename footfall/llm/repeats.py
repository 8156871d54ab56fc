"""Deduplicate repeated passages using a sparse suffix array.

1. Each window of ``min_words`` words selects the suffix whose head (a prefix a quarter of the window long) has
   the smallest hash: its minimizer. Equal windows select equal heads, and about 1 in 20 suffixes is retained.
2. A suffix with a unique head hash cannot match, so its words are never shuffled.
3. The remaining suffixes are sorted by their words and compared with their neighbours. Matches are extended left
   and right over the span of all windows that selected the suffix. See :mod:`footfall.llm.suffixes`.
4. Overlapping or adjacent matches are merged into passages of any length.

This finds every repeated window without enumerating pairs, however often a passage occurs. Words are split on
ASCII whitespace and compared bytewise. Hash collisions affect performance, but never the result.
Texts with no shared head are not shuffled; see :mod:`footfall.llm.findings`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import add_columns, map_chunks, flat_map_rows, numbers
from footfall.llm.findings import BloomIndexedResults
from footfall.llm.frames import (
    DOC_KEY_COLUMNS,
    key_join_condition,
    key_columns,
    select_with_key,
)
from footfall.llm.neighbours import find_matching_neighbours
from footfall.llm.suffixes import SUFFIX_SCHEMA, find_repeated_windows
from footfall.llm.words import combine, find_run_starts, sliding_reduce, split_words
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import Store, materialize, scratch_tables, spread

MIN_WORDS = 50

# Heads are ranked by the high bits of their hash. The low bits store the position, so the leftmost head wins ties.
_POSITION_MASK = np.uint64(2**32 - 1)
_SPAN_ARRAY_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words already seen under a lower doc_id or in the same text.

    Adds ``repeated_spans`` (words in any window that occurs more than once, including first occurrences),
    ``removed_spans`` (words removed), and their word counts ``n_repeated_words`` and ``n_removed_words``.
    Spans are zero-based word offsets into the original text, and ``stop`` is exclusive. Whitespace that
    follows a removed span is also removed.

    No rows are dropped, even if their text becomes empty. Null, empty and short texts are unchanged. A null
    doc_id sorts last. Rows with the same id and text are treated as one document, not as duplicates of each other.
    """
    if min_words < 1:
        raise ValueError("a window needs at least one word")
    with scratch_tables(docs.sparkSession) as store:
        doc_runs = _group_runs_by_document(
            _find_repeated_runs(docs, min_words, store),
            "start, stop, is_copy",
            materialize,
        )
    deduplicated_df = add_columns(
        doc_runs.suspects(docs).join(
            doc_runs.rows, key_join_condition(docs, doc_runs.rows), "left"
        ),
        _remove_duplicate_spans,
        f"text string, repeated_spans {_SPAN_ARRAY_TYPE}, removed_spans {_SPAN_ARRAY_TYPE}, n_repeated_words long, n_removed_words long",
        text=F.make_valid_utf8(docs["text"]),
        runs=doc_runs.rows["runs"],
    )
    passthrough_df = with_columns(
        doc_runs.others(docs),
        text="make_valid_utf8(text)",
        **dict.fromkeys(
            ("repeated_spans", "removed_spans"), f"cast(array() as {_SPAN_ARRAY_TYPE})"
        ),
        **dict.fromkeys(("n_repeated_words", "n_removed_words"), "0L"),
    )
    return deduplicated_df.drop(
        *(doc_runs.rows[name] for name in doc_runs.rows.columns)
    ).unionByName(passthrough_df)


def _find_repeated_runs(docs: DataFrame, min_words: int, store: Store) -> DataFrame:
    """Return word ranges (``start``, ``stop``) covered by repeated windows; ``is_copy`` is false for first occurrences."""
    texts = with_columns(select_with_key(docs, "text"), text="make_valid_utf8(text)")
    schema = "head long, id long, variant long, start int, suffix int, stop int"
    shared_heads_df = find_matching_neighbours(
        map_chunks(texts, partial(_select_suffixes, min_words), schema), 1, store
    )
    candidates = _group_runs_by_document(shared_heads_df, "start, suffix, stop", store)
    texts = (
        candidates.suspects(docs)
        .select(*key_columns(docs), "text")
        .join(candidates.rows, list(DOC_KEY_COLUMNS))
    )
    texts = texts.selectExpr(
        *DOC_KEY_COLUMNS,
        "binary(make_valid_utf8(text)) as text",
        "runs.start",
        "runs.suffix",
        "runs.stop",
    )
    runs = find_repeated_windows(
        flat_map_rows(texts, _materialize_suffixes, SUFFIX_SCHEMA), min_words, store
    )
    runs = runs.selectExpr(
        *DOC_KEY_COLUMNS,
        "is_copy",
        "start",
        f"start + windows + {min_words - 1} as stop",
    )
    runs = spread(runs, *DOC_KEY_COLUMNS).sortWithinPartitions(*runs.columns)
    return map_chunks(
        runs,
        _merge_adjacent_runs,
        "id long, variant long, is_copy boolean, start int, stop int",
        None,
    )


def _group_runs_by_document(
    df: DataFrame, fields: str, store: Store
) -> BloomIndexedResults:
    """Collect each document's rows into a sorted ``runs`` array for joining back to the texts."""
    return BloomIndexedResults(
        aggregate_by(
            df, DOC_KEY_COLUMNS, runs=f"sort_array(collect_list(struct({fields})))"
        ),
        store,
    )


def _select_suffixes(min_words: int, batch: pa.RecordBatch) -> Sequence:
    """Return each selected ``suffix``, its ``head`` hash, and the ``start`` and ``stop`` of the windows that selected it."""
    words = split_words(batch["text"])
    head_length = (min_words + 3) // 4
    head_hashes, doc_indices = (
        sliding_reduce(words.hashes(), head_length, combine),
        words.owners(),
    )
    end_doc_indices = doc_indices[min_words - 1 :]
    starts = np.flatnonzero(doc_indices[: len(end_doc_indices)] == end_doc_indices)
    ranks = head_hashes & ~_POSITION_MASK | np.arange(len(head_hashes), dtype=np.uint64)
    minimizers = (
        sliding_reduce(ranks, min_words - head_length + 1, np.minimum)[starts]
        & _POSITION_MASK
    ).astype(np.int64)
    run_starts = find_run_starts(minimizers)
    window_counts, starts, minimizers = (
        np.diff(run_starts, append=len(starts)),
        starts[run_starts],
        minimizers[run_starts],
    )
    doc_indices = doc_indices[starts]
    return (
        head_hashes[minimizers].view(np.int64),
        *(numbers(batch, name)[doc_indices] for name in DOC_KEY_COLUMNS),
        *(
            positions - words.firsts[doc_indices]
            for positions in (
                starts,
                minimizers,
                starts + window_counts + min_words - 1,
            )
        ),
    )


def _materialize_suffixes(texts: Iterator[tuple]) -> Iterator[tuple]:
    for *key, text, starts, suffixes, stops in texts:
        words = text.split()
        for start, suffix, stop in zip(starts, suffixes, stops):
            yield *key, start, b" ".join([*words[start:suffix], b""]), b" ".join(
                [*words[suffix:stop], b""]
            )


def _merge_adjacent_runs(batch: pa.RecordBatch) -> Sequence:
    """Merge consecutive sorted runs in the same group that overlap or are adjacent."""
    *group_keys, starts, stops = (numbers(batch, name) for name in batch.schema.names)
    is_new_run = np.logical_or.reduce(
        [starts[1:] > stops[:-1], *(values[1:] != values[:-1] for values in group_keys)]
    )
    first_indices = np.flatnonzero(np.append(True, is_new_run))
    return (
        *(values[first_indices] for values in group_keys),
        starts[first_indices],
        np.maximum.reduceat(stops, first_indices),
    )


def _remove_duplicate_spans(batch: pa.RecordBatch) -> Sequence:
    runs_by_doc = [runs or [] for runs in batch["runs"].to_pylist()]
    repeated_spans = [_merged(runs) for runs in runs_by_doc]
    removed_spans = [
        _merged([run for run in runs if run["is_copy"]]) for runs in runs_by_doc
    ]
    texts = batch["text"].cast(pa.binary()).to_pylist()
    words = split_words(batch["text"])
    text_offset = 1
    for i, (text, spans) in enumerate(zip(texts, removed_spans)):
        if spans:
            word_offsets = np.append(
                words.starts[words.firsts[i] : words.firsts[i + 1]] - text_offset,
                len(text),
            )
            boundaries = [0, *word_offsets[np.ravel(spans)], len(text)]
            texts[i] = b"".join(
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2])
            )
        text_offset += len(text or b"") + 1
    word_counts = (
        [sum(stop - start for start, stop in spans) for spans in column]
        for column in (repeated_spans, removed_spans)
    )
    return texts, repeated_spans, removed_spans, *word_counts


def _merged(runs: Sequence[dict]) -> list[tuple[int, int]]:
    spans = []
    for run in runs:
        if spans and run["start"] <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], run["stop"]))
        else:
            spans.append((run["start"], run["stop"]))
    return spans
