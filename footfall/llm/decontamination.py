"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

Winnowing keeps the minimum k-gram hash in each sliding window of words as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). A window shared by a document and a benchmark item has the same
minimum k-gram in both, so there are no false negatives. Each candidate match is expanded to the full window
and compared word for word, which eliminates false positives.

Words are runs of ASCII letters, digits and any non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.expressions import (
    covered_length,
    ngram_hashes,
    let,
    sliding_reduce,
    extract_words,
)
from footfall.llm.frames import DOC_KEY_COLUMNS, filter_by_key, select_with_key
from footfall.operators.joins import NARROW_ROW_BYTES, fits_broadcast, hint_lookup_join
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 4

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_WORDS_EXPR = extract_words(
    f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')", _WORD_PATTERN
)
# A k-gram is ranked by the high bits of its hash. The low bits hold its position, so ties go to the leftmost.
_POSITION_MASK = 2**31 - 1
_RANKS_EXPR = f"transform(grams, (gram, i) -> (gram & {~_POSITION_MASK}L) | i)"
_PREFILTER_ROWS = 2**20


def find_shared_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find every occurrence in a document of ``window_words`` consecutive words from a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window_words`` is treated as
    a single window, and an item with no words is ignored. The result contains the document key, ``item_id``,
    and the word offsets ``start`` and ``stop``. Documents are scanned once, and only candidate matches are shuffled.
    """
    items = benchmark.selectExpr(
        "item_id", f"explode(array({_WORDS_EXPR})) as words"
    ).where("size(words) > 0")
    items = materialize(
        items.selectExpr("*", f"least(size(words), {window_words}) as length")
    )
    min_windows = _min_window_by_gram_size(
        (row.length for row in items.select("length").distinct().collect()), gram_words
    )
    min_windows = min_windows or {min(gram_words, window_words): window_words}

    windows = materialize(_build_item_windows(items, min_windows, gram_words))
    window_count, passage_bytes = windows.selectExpr(
        "count(*)", "coalesce(sum(octet_length(passage)), 0)"
    ).first()
    # Deduplicate before joining: many windows may share a fingerprint, but there are few (lead, length) pairs.
    anchors = materialize(windows.select("fingerprint", "lead", "length").distinct())
    passages = windows.select("passage", "length", "item_id")

    # Slicing the words around a fingerprint is expensive, so defer it until a broadcast join has filtered the rows.
    context_expr = (
        f"slice(words, greatest(position - {window_words}, 0) + 1, {2 * window_words})"
    )
    fingerprints = _fingerprint_documents(docs, min_windows)
    if fits_broadcast(anchors, window_count):
        hits = with_columns(
            fingerprints.join(F.broadcast(anchors), "fingerprint"), nearby=context_expr
        )
    else:
        hits = with_columns(_sieve(fingerprints, anchors), nearby=context_expr).join(
            anchors.hint("merge"), "fingerprint"
        )
    candidates = hits.where("position >= lead").selectExpr(
        *DOC_KEY_COLUMNS,
        "position - lead as start",
        "length",
        f"concat_ws(' ', slice(nearby, greatest(least(position, {window_words}) - lead, 0) + 1, length)) as passage",
    )
    matched = candidates.join(
        hint_lookup_join(passages, window_count + passage_bytes // NARROW_ROW_BYTES),
        ["passage", "length"],
    )
    return matched.selectExpr(
        *DOC_KEY_COLUMNS, "item_id", "start", "start + length as stop"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row of ``docs``.

    ``n_hit`` counts the words covered by any window from :func:`find_shared_windows`, and ``item_ids`` lists the
    distinct matching items in sorted order. An item with a null id counts as contamination but is not listed.
    A null text has zero words. Each row is evaluated on its own full text, even if its id is null or duplicated.
    """
    hits = aggregate_by(
        find_shared_windows(docs, benchmark, window_words, gram_words),
        DOC_KEY_COLUMNS,
        n_hit=covered_length("collect_set(struct(start, stop))"),
        item_ids="sort_array(collect_set(item_id))",
    )
    word_counts = select_with_key(docs, "doc_id", "text").selectExpr(
        *DOC_KEY_COLUMNS,
        "doc_id",
        f"size({extract_words('text', _WORD_PATTERN)}) as n_words",
    )
    return word_counts.join(hits, list(DOC_KEY_COLUMNS), "left").selectExpr(
        "doc_id",
        "bigint(n_words) as n_words",
        "bigint(coalesce(n_hit, 0)) as n_hit",
        "coalesce(item_ids, array()) as item_ids",
        "n_hit is not null as contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving the input schema."""
    contaminated_keys = (
        find_shared_windows(docs, benchmark, window_words, gram_words)
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return filter_by_key(docs, materialize(contaminated_keys), "left_anti")


def _min_window_by_gram_size(
    window_lengths: Iterable[int], gram_words: int
) -> dict[int, int]:
    """Map each k-gram size in use to the shortest window it must detect. Very short items are a single k-gram."""
    return {
        min(length, gram_words): length
        for length in sorted(window_lengths, reverse=True)
    }


def _build_item_windows(
    items: DataFrame, gram_sizes: Iterable[int], gram_words: int
) -> DataFrame:
    """Return each window's text (``passage``), its ``fingerprint`` and the fingerprint's word offset (``lead``)."""
    when_clauses = " ".join(
        f"when {gram_size} then {ngram_hashes('words', gram_size)}"
        for gram_size in gram_sizes
    )
    return (
        items.selectExpr("*", "explode(sequence(1, size(words) - length + 1)) as start")
        .selectExpr("item_id", "length", "slice(words, start, length) as words")
        .distinct()
        .selectExpr(
            "*", f"case least(length, {gram_words}) {when_clauses} end as grams"
        )
        .selectExpr("*", f"int(array_min({_RANKS_EXPR}) & {_POSITION_MASK}) as lead")
        .selectExpr(
            "item_id",
            "length",
            "lead",
            "grams[lead] as fingerprint",
            "concat_ws(' ', words) as passage",
        )
    )


def _fingerprint_documents(docs: DataFrame, min_windows: dict[int, int]) -> DataFrame:
    """Return one row per winnowed ``fingerprint``, with its ``position`` and the document's ``words``."""
    position_expr = f"int(rank & {_POSITION_MASK})"
    fingerprint_exprs = [
        let(
            f"transform(array_distinct({sliding_reduce(_RANKS_EXPR, window_length - gram_size + 1, 'least')}),"
            f" rank -> struct(grams[{position_expr}] as fingerprint, {position_expr} as position))",
            grams=ngram_hashes("words", gram_size),
        )
        for gram_size, window_length in min_windows.items()
    ]
    return (
        select_with_key(docs, "text")
        .selectExpr(*DOC_KEY_COLUMNS, f"explode(array({_WORDS_EXPR})) as words")
        .selectExpr(
            "*", f"explode(array(concat({', '.join(fingerprint_exprs)}))) as chosen"
        )
        # Keep this step separate so it uses codegen, which avoids copying the words for every fingerprint.
        .selectExpr(*DOC_KEY_COLUMNS, "words", "inline(chosen)")
    )


def _sieve(fingerprints: DataFrame, anchors: DataFrame) -> DataFrame:
    """Prefilter with a fixed-size bitmap to drop most fingerprints with no match in ``anchors`` before the shuffle."""
    cell_expr = f"pmod(shiftright(fingerprint, 6), {_PREFILTER_ROWS}) as cell"
    mask_expr = "shiftleft(1L, int(fingerprint & 63))"
    bitmap = aggregate_by(
        anchors.selectExpr("fingerprint", cell_expr),
        ["cell"],
        bits=f"bit_or({mask_expr})",
    )
    filtered = (
        fingerprints.selectExpr("*", cell_expr)
        .join(F.broadcast(bitmap), "cell")
        .where(f"(bits & {mask_expr}) != 0")
    )
    return filtered.drop("cell", "bits")
