"""Language identification with unigram models, marginalized over all segmentations.

All languages share one public subword vocabulary, and each has its own piece probabilities, learned by
expectation-maximization (EM). The likelihood of a text is summed over all of its segmentations using the
forward algorithm. Pieces never cross word boundaries, so the likelihood factorizes over words, and each distinct
word is scored once per chunk. A long word, such as a sentence in a script without spaces, is split further at
positions that no piece crosses. These words and word segments are called units.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import add_columns, map_chunks, numbers
from footfall.llm.frames import repartition_if_small
from footfall.llm.lattice import Lattice, LogSpaceLattice, Vocabulary
from footfall.llm.words import hash_byte_ranges, find_run_starts, split_words
from footfall.operators.relational import with_columns
from footfall.runtime import scratch_tables, spread

log = logging.getLogger(__name__)

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 2_000
# The model is shipped to every task and takes eight bytes per piece per language. Log a warning above this size.
LARGE_MODEL_BYTES = 400 << 20
EM_ITERATIONS = 3
# Fraction of each language's probability mass that is distributed uniformly over all pieces.
SMOOTHING = 0.001
# The likelihood of a unit of at most this many bytes cannot underflow. Longer units are scored in log space.
SHORT_UNIT_BYTES = 32

# Batch size limits: text bytes per chunk and units per lattice, each multiplied by the number of languages.
_CHUNK_CELLS = 16 << 20
_LATTICE_CELLS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Unigram probabilities for each piece (rows) in each language (columns)."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each lowercased text (rows) in each language (columns)."""
        units = _UnitIndex(texts, self.vocabulary)
        scores = np.zeros((len(units.starts), len(self.languages)))
        for block, lattice in units.lattices(_LATTICE_CELLS // len(self.languages) + 1):
            scores[block] = lattice.log_likelihoods(self.probabilities)
        return np.column_stack(
            [
                np.bincount(units.owners, lang_scores[units.occurrences], len(texts))
                for lang_scores in scores.T
            ]
        )


def train_language_model(
    labeled_docs: DataFrame,
    vocabulary: Vocabulary,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    iterations: int = EM_ITERATIONS,
) -> LanguageModel:
    """Train a model on at most ``texts_per_language`` distinct full texts per ``lang``, sampled by hash.

    Rows with a null ``lang`` or no letters in ``text`` are ignored. Each EM iteration runs one Spark job
    that returns expected counts per language and piece.
    """
    valid_docs = labeled_docs.where(
        F.col("lang").isNotNull() & _has_letter()
    ).selectExpr("string(lang) as lang", "text")
    # Hash sampling keeps or drops duplicates together, so base each language's sampling rate on its distinct count.
    distinct_counts = valid_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(distinct_counts.orderBy("lang").collect())
    if (model_bytes := 8 * len(vocabulary) * len(text_counts)) > LARGE_MODEL_BYTES:
        log.warning(
            "a model of %d languages needs %.1f GB in every task",
            len(text_counts),
            model_bytes / 1e9,
        )
    model = LanguageModel(
        vocabulary,
        tuple(text_counts),
        np.full((len(vocabulary), len(text_counts)), 1 / len(vocabulary)),
    )
    if not text_counts:
        return model
    with scratch_tables(labeled_docs.sparkSession) as store:
        sample = store(
            _downsample_by_language(valid_docs, text_counts, texts_per_language)
        )
        for _ in range(iterations):
            model = _run_em_step(model, sample)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    The prior over languages is uniform, and ties go to the first language by name. A text that is null or has
    no letters is labeled ``und`` with a score of 0, as is every text if the model has no languages. Rows are
    scored independently, so duplicates are preserved and get the same result.
    """

    def predict(batch: pa.RecordBatch) -> Sequence:
        if not model.languages:
            return [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
        scores = model.log_likelihoods(batch["text"])
        has_letter = numbers(batch, "has_letter")
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        labels = pa.array([UNDETERMINED, *model.languages])
        return (
            labels.take((scores.argmax(axis=1) + 1) * has_letter),
            posterior * has_letter,
        )

    return add_columns(
        repartition_if_small(docs),
        predict,
        "lang_pred string, score double",
        _CHUNK_CELLS // max(len(model.languages), 4),
        text=F.lower("text"),
        has_letter=_has_letter(),
    )


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _downsample_by_language(
    docs: DataFrame, text_counts: dict[str, int], most: int
) -> DataFrame:
    """Sample up to ``most`` texts per language, prefiltering to about twice that at scan time to keep ranking cheap."""
    language_index = (
        F.array_position(F.lit(list(text_counts)), F.col("lang")).cast("int") - 1
    )
    hashed = docs.select(
        language_index.alias("language"), "text", F.xxhash64("text").alias("draw")
    )
    text_count = F.get(F.lit(list(text_counts.values())), F.col("language"))
    prefiltered = hashed.where(F.pmod("draw", text_count) < 2 * most).distinct()
    ranked = with_columns(
        prefiltered, rank="row_number() over (partition by language order by draw)"
    )
    return spread(ranked.where(f"rank <= {most}")).selectExpr(
        "language", "lower(text) as text"
    )


def _run_em_step(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Run one expectation-maximization step and return the updated model."""
    expected_counts = map_chunks(
        sample,
        partial(_compute_expected_counts, model),
        "piece int, language int, uses double",
    )
    expected_counts = (
        expected_counts.groupBy("piece", "language")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros_like(model.probabilities)
    counts[numbers(expected_counts, "piece"), numbers(expected_counts, "language")] = (
        numbers(expected_counts, "uses")
    )
    smoothed = (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(counts)
    return LanguageModel(model.vocabulary, model.languages, smoothed)


def _compute_expected_counts(model: LanguageModel, batch: pa.RecordBatch) -> Sequence:
    languages = numbers(batch, "language")
    results = []
    for language in np.unique(languages):
        units = _UnitIndex(
            batch["text"].filter(languages == language), model.vocabulary
        )
        probabilities, frequencies = model.probabilities[
            :, language
        ].copy(), np.bincount(units.occurrences)
        lattices = units.lattices(_LATTICE_CELLS)
        counts = sum(
            lattice.expected_counts(probabilities, frequencies[block])
            for block, lattice in lattices
        )
        pieces = np.flatnonzero(counts)
        results.append((pieces, np.full(len(pieces), language), counts[pieces]))
    return [np.concatenate(column) for column in zip(*results)]


class _UnitIndex:
    """Index of the distinct units in a batch of texts, mapping each occurrence to its unit and its source text."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        words = split_words(texts)
        starts = words.starts - 1
        stops = words.stops
        self.owners = words.owners()
        is_long = stops - starts > SHORT_UNIT_BYTES
        split_points = vocabulary.free_cuts(words.data, starts[is_long], stops[is_long])
        if len(split_points):
            word_indices = np.searchsorted(stops, split_points)
            starts = np.insert(starts, word_indices + 1, split_points)
            stops = np.insert(stops, word_indices, split_points)
            self.owners = np.insert(
                self.owners, word_indices, self.owners[word_indices]
            )
        encoded = pa.array(
            hash_byte_ranges(words.data, starts, stops)
        ).dictionary_encode()
        self.occurrences = encoded.indices.to_numpy()
        self._vocabulary = vocabulary
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[self.occurrences] = np.arange(len(starts))
        self.data = words.data
        self.starts = starts[representatives]
        self.stops = stops[representatives]

    def lattices(
        self, block_size: int
    ) -> Iterator[tuple[np.ndarray, Lattice | LogSpaceLattice]]:
        """Yield ``(unit indices, lattice)`` for blocks of about as many bytes as ``block_size`` short units."""
        lengths = np.maximum(self.stops - self.starts, SHORT_UNIT_BYTES)
        for lattice_cls, mask in (
            (Lattice, lengths == SHORT_UNIT_BYTES),
            (LogSpaceLattice, lengths > SHORT_UNIT_BYTES),
        ):
            unit_indices = np.flatnonzero(mask)
            for block in np.split(
                unit_indices,
                find_run_starts(
                    np.cumsum(lengths[unit_indices]) // (block_size * SHORT_UNIT_BYTES)
                ),
            )[1:]:
                yield block, lattice_cls(
                    self._vocabulary, self.data, self.starts[block], self.stops[block]
                )
