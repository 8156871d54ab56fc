"""Ranked lexical search using integer BM25, term-at-a-time evaluation and accumulator pruning.

The index is partitioned by document into size-bounded segments, so very frequent terms do not cause task skew.
Term weights and the average document length are computed across all segments. Each segment then evaluates a
block of queries: it processes query terms from rarest to most frequent, stops creating accumulators once the upper
bounds of the remaining terms cannot reach the k-th partial score, and finishes scoring the candidates exactly.
Merging the per-segment top k gives the exact top k for the corpus.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import map_chunks
from footfall.llm.expressions import extract_words
from footfall.llm.frames import repartition_if_small, columns_except
from footfall.llm.words import find_run_starts
from footfall.operators.joins import hint_lookup_join, estimate_row_equivalents
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import materialize, spread

SEGMENT_BYTES = 16 << 20
# Each segment evaluates queries in blocks of approximately this many terms.
TERMS_PER_BLOCK = 100_000

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
# Terms are never empty, so the empty string can mark the row that holds a segment's document metadata.
_DOCUMENTS_SENTINEL_TERM = ""
_INDEX_SCHEMA = "segment long, term string, df int, occurrences long, postings binary, doc_ids array<long>"
_HITS_SCHEMA = pa.schema(
    {"query": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with k1 in tenths and b in percent. Floor division keeps scores independent of summation order."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b lies between 0 and 100 percent"
            )

    def dampings(self, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Return 1000 * k1 * (1 - b + b * length / mean length), given corpus totals ``documents`` and ``terms``."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // terms
        ).astype(np.int64)
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)


class PostingList(NamedTuple):
    """A term's postings in one segment: ascending document ``slots``, their impact scores, and the maximum impact."""

    slots: np.ndarray
    impacts: np.ndarray
    bound: int


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build a full-text inverted index in one pass without a shuffle. Persist it before searching.

    The index has one row per ``segment`` and ``term``, with its document frequency (``df``) and ``occurrences`` in
    that segment. Every row of ``docs`` counts as a document, including duplicates and rows with a null doc_id.
    Null and empty texts have no terms and never match. Other columns are ignored.
    """
    texts = repartition_if_small(docs).selectExpr(
        "bigint(doc_id) as doc_id", "make_valid_utf8(text) as text"
    )
    texts = with_columns(texts, row="monotonically_increasing_id()")
    return map_chunks(texts, _build_segment, _INDEX_SCHEMA, chunk_bytes=segment_bytes)


def build_incremental_segments(
    index: DataFrame, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return the rows to append to a persisted ``index`` to add ``docs`` as new documents.

    Segments hold no corpus-wide statistics, so existing segments stay unchanged and search results match those
    of a full rebuild. Append each batch of documents before indexing the next.
    """
    (next_segment_id,) = index.selectExpr("coalesce(max(segment) + 1, 0)").first()
    return with_columns(
        build_index(docs, segment_bytes), segment=f"segment + {next_segment_id}"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for the full ``text`` of each row in ``queries``.

    The result has the query's columns plus ``rank`` (1-based), ``doc_id`` and ``score``, which replace any columns
    with those names. Every occurrence of a query term counts. Ties are broken by doc_id, nulls last. Null, empty
    and unmatched queries produce no rows, and duplicate queries each get their own results.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    lowercase_expr = f"translate(make_valid_utf8(text), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    tokenized_queries = materialize(
        queries.select(
            F.monotonically_increasing_id().alias("query"),
            F.struct(*columns_except(queries, ("rank", "doc_id", "score"))).alias(
                "row"
            ),
            F.expr(extract_words(lowercase_expr, TERM_PATTERN)).alias("terms"),
        )
    )
    corpus_stats = (
        index.where(F.col("term") == _DOCUMENTS_SENTINEL_TERM)
        .selectExpr("nvl(sum(df), 0)", "nvl(sum(occurrences), 0)")
        .first()
    )
    term_weights = materialize(
        _compute_term_weights(
            index, tokenized_queries, corpus_stats[0], terms_per_block
        )
    )
    postings = spread(
        index.join(
            hint_lookup_join(term_weights, estimate_row_equivalents(term_weights)),
            "term",
        ),
        "segment",
        "block",
    )
    rank_segment = partial(
        _rank_segment,
        k,
        partial(scoring.dampings, documents=corpus_stats[0], terms=corpus_stats[1]),
    )
    hits = postings.groupBy("segment", "block").applyInArrow(
        lambda rows: rank_segment(rows), "query long, doc_id long, score long"
    )
    ranked = with_columns(
        hits,
        rank="row_number() over (partition by query order by score desc, doc_id nulls last)",
    )
    return (
        ranked.where(f"rank <= {k}")
        .join(tokenized_queries, "query")
        .select("row.*", "rank", "doc_id", "score")
    )


def find_top_k_documents(
    terms: Sequence[tuple[PostingList, int]], num_docs: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and scores of the top ``k`` documents, given (postings, weight) pairs ordered rarest first.

    Documents that could still tie with the k-th score are not pruned, because ties are broken by slot.
    """
    remaining_bound = sum(weight * postings.bound for postings, weight in terms)
    scores, kth_score, terms = np.zeros(num_docs, np.int64), 0, iter(terms)
    for (slots, impacts, bound), weight in terms:
        scores[slots] += weight * impacts
        remaining_bound -= weight * bound
        if remaining_bound < (kth_score := _kth_largest(scores, k)):
            break

    # Only these candidates can still reach the k-th score, so probe the remaining long posting lists just for them.
    candidates = np.flatnonzero((scores > 0) & (scores + remaining_bound >= kth_score))
    scores = scores[candidates]
    for (slots, impacts, bound), weight in terms:
        positions = np.minimum(slots.searchsorted(candidates), len(slots) - 1)
        scores += weight * impacts[positions] * (slots[positions] == candidates)
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_indices], scores[top_indices]


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0


def _compute_term_weights(
    index: DataFrame, queries: DataFrame, documents: int, terms_per_block: int
) -> DataFrame:
    """Compute ``corpus_df``, the IDF ``weight`` and ``uses`` for each query ``block`` and ``term`` in the corpus."""
    (total_terms,) = queries.selectExpr("nvl(sum(size(terms)), 0)").first()
    query_terms = with_columns(
        queries,
        block=f"pmod(xxhash64(query), {total_terms // terms_per_block + 1})",
        term="explode(terms)",
    )
    query_terms = aggregate_by(
        query_terms, ["block", "term", "query"], repeats="count(*)"
    )
    query_terms = materialize(
        aggregate_by(
            query_terms, ["block", "term"], uses="collect_list(struct(query, repeats))"
        )
    )
    matched_index = index.join(
        hint_lookup_join(
            query_terms.select("term"),
            estimate_row_equivalents(query_terms.select("term")),
        ),
        "term",
        "left_semi",
    )
    weights = aggregate_by(matched_index, ["term"], corpus_df="sum(df)")
    weights = with_columns(
        weights,
        weight=f"floor(1000 * ln(double({2 * documents + 2}) / (2 * corpus_df + 1)))",
    )
    sentinel_rows = query_terms.select(
        "block", F.lit(_DOCUMENTS_SENTINEL_TERM).alias("term")
    ).distinct()
    return query_terms.join(weights.where("weight > 0"), "term").unionByName(
        sentinel_rows, allowMissingColumns=True
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms in order, and the term count of each text."""
    padded = pc.binary_join_element_wise(
        " ", pc.ascii_lower(texts.cast(pa.string())).fill_null(""), ""
    )
    _, offsets, data_buffer = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    in_term = _IS_TERM_BYTE[data]
    boundaries = np.flatnonzero(np.diff(in_term, append=False)) + 1
    term_offsets = np.cumsum(
        np.append(0, boundaries[1::2] - boundaries[::2]), dtype=np.int32
    )
    terms = pa.StringArray.from_buffers(
        len(term_offsets) - 1, pa.py_buffer(term_offsets), pa.py_buffer(data[in_term])
    )
    return terms, np.diff(np.searchsorted(boundaries[::2], offsets))


def _build_segment(batch: pa.RecordBatch) -> Sequence:
    """Build one index segment. Slots follow doc_id order, and each posting is a (slot, count) pair of 32-bit integers.

    The first row is the sentinel, which has one posting per document with the document length as its count.
    """
    segment_id = batch["row"][0].as_py()
    batch = batch.sort_by("doc_id")
    terms, lengths = _tokenize(batch["text"])
    terms = terms.dictionary_encode()
    slots = np.arange(batch.num_rows)
    term_slot_keys = terms.indices.to_numpy().astype(np.int64) * len(slots) + np.repeat(
        slots, lengths
    )
    term_slot_keys, counts = np.unique(term_slot_keys, return_counts=True)
    term_starts = find_run_starts(term_slot_keys // len(slots))
    postings = np.column_stack(
        [np.append(slots, term_slot_keys % len(slots)), np.append(lengths, counts)]
    ).astype("<u4")
    byte_offsets = (
        np.concatenate([[0], len(slots) + term_starts, [len(postings)]]).astype(
            np.int32
        )
        * postings[0].nbytes
    )
    num_rows = len(term_starts) + 1
    return (
        np.full(num_rows, segment_id),
        pa.concat_arrays([pa.array([_DOCUMENTS_SENTINEL_TERM]), terms.dictionary]),
        np.append(
            np.count_nonzero(lengths), np.diff(term_starts, append=len(term_slot_keys))
        ),
        np.append(lengths.sum(), np.add.reduceat(counts, term_starts)),
        pa.Array.from_buffers(
            pa.binary(),
            num_rows,
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(postings)],
        ),
        pa.ListArray.from_arrays(
            np.minimum(np.arange(num_rows + 1), 1) * len(slots), batch["doc_id"]
        ),
    )


def _rank_segment(k: int, dampings_of: partial, rows: pa.Table) -> pa.Table:
    """Return the top ``k`` documents in one segment for each query in one block."""
    rows = rows.sort_by([("corpus_df", "ascending"), ("term", "ascending")])
    if rows.num_rows == 1:
        return _HITS_SCHEMA.empty_table()
    *term_postings, doc_postings = (
        np.frombuffer(packed, "<u4").reshape(-1, 2).T
        for packed in rows["postings"].to_pylist()
    )
    dampings = dampings_of(doc_postings[1])
    terms_by_query = defaultdict(list)
    for postings, weight, uses in zip(
        _compute_impacts(term_postings, dampings),
        rows["weight"].to_pylist(),
        rows["uses"].to_pylist(),
    ):
        for use in uses:
            terms_by_query[use["query"]].append((postings, weight * use["repeats"]))
    slots, scores = zip(
        *(
            find_top_k_documents(terms, len(dampings), k)
            for terms in terms_by_query.values()
        )
    )
    doc_ids = rows["doc_ids"][-1].values.take(np.concatenate(slots))
    return pa.table(
        [
            np.repeat(list(terms_by_query), list(map(len, slots))),
            doc_ids,
            np.concatenate(scores),
        ],
        schema=_HITS_SCHEMA,
    )


def _compute_impacts(
    term_postings: Sequence[np.ndarray], dampings: np.ndarray
) -> Iterator[PostingList]:
    for postings in term_postings:
        slots, counts = postings.astype(np.int64, order="C")
        impacts = 10**9 * counts // (1000 * counts + dampings[slots])
        yield PostingList(slots, impacts, int(impacts.max()))
