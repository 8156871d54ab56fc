import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from footfall.llm.lattice import Lattice, LogSpaceLattice, Vocabulary
from footfall.llm.queries import document_languages
from footfall.runtime import create_local_dataframe
from tests.llm.support import collect_by_doc_id

VOCABULARY = Vocabulary([b"ab", b"ba", b"aba", b"abab", b" ab", b" ba", b"bbb"])
SCHEMA = "doc_id long, text string, lang string"


def iter_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in iter_segmentations(data[len(piece) :])
            )


@pytest.mark.parametrize("kind", [Lattice, LogSpaceLattice])
def test_likelihoods_and_expected_counts_match_brute_force(kind):
    rng = random.Random(1)
    sequences = [
        bytes(rng.choices(b"aabb \0\xff", k=rng.randint(1, 9))) for _ in range(80)
    ]
    stops = np.cumsum(list(map(len, sequences)))
    lattice = kind(
        VOCABULARY,
        np.frombuffer(b"".join(sequences), np.uint8),
        np.append(0, stops[:-1]),
        stops,
    )
    probabilities = np.random.default_rng(1).random(len(VOCABULARY))
    weights = np.arange(80.0)
    likelihoods = []
    counts = np.zeros(len(VOCABULARY))
    for sequence, weight in zip(sequences, weights):
        segmentations = [
            (piece_ids, math.prod(probabilities[piece_ids]))
            for piece_ids in iter_segmentations(sequence)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for piece_ids, probability in segmentations:
            np.add.at(counts, piece_ids, weight * probability / likelihoods[-1])
    np.testing.assert_allclose(
        np.exp(lattice.log_likelihoods(probabilities)), likelihoods
    )
    np.testing.assert_allclose(lattice.expected_counts(probabilities, weights), counts)


def test_long_word_scores_match_unchunked_forward_algorithm():
    rng = random.Random(2)
    probabilities = np.random.default_rng(2).dirichlet(np.ones(len(VOCABULARY)), 3).T
    texts = [
        "ab" * 5_000,
        "",
        "b" * 31 + " " + "b" * 32,
        *("".join(rng.choices("aabb語", k=k)) for k in (20, 10_000)),
    ]
    texts.append(" ".join(texts))
    log_probs = dict(zip(VOCABULARY.pieces, np.log(probabilities)))
    expected = []
    for data in (
        "".join(f" {word}" for word in text.split()).encode() for text in texts
    ):
        forward = [np.zeros(3)]
        for stop in range(1, len(data) + 1):
            starts = [
                start
                for start in range(max(stop - 4, 0), stop)
                if data[start:stop] in log_probs
            ]
            forward.append(
                np.logaddexp.reduce(
                    [forward[start] + log_probs[data[start:stop]] for start in starts]
                )
            )
        expected.append(forward[-1])
    model = LanguageModel(VOCABULARY, ("x", "y", "z"), probabilities)
    np.testing.assert_allclose(
        model.log_likelihoods(pa.array(texts)), expected, rtol=1e-10
    )


def test_handles_edge_case_rows_and_scores_full_text(spark):
    # Two synthetic languages that share an alphabet, so only subword pieces can distinguish them.
    labelled = [(1, "ab abab ab", "one")] * 500 + [(None, "ba baba ba", "two")]
    labelled += [(3, "ba", None), (4, None, "x"), (5, "1", "y")]
    model = train_language_model(
        create_local_dataframe(spark, labelled, SCHEMA),
        VOCABULARY,
        texts_per_language=1,
    )
    assert model.languages == ("one", "two")
    np.testing.assert_allclose(model.probabilities.sum(axis=0), 1)
    cases = {
        "AB ab": "one",
        "ab " * 100_000 + "ba " * 300_000: "two",
        "baba" + "x" * 200_000: "two",
    }
    cases |= {"語" * 999: "one"} | dict.fromkeys([None, "", "12 ?"], "und")
    docs = create_local_dataframe(
        spark,
        [(None, text, "two", "old") for text in [*cases, "AB ab"]],
        f"{SCHEMA}, score string",
    )
    predictions = identify_languages(docs, model).collect()
    assert {(row.text, row.lang_pred) for row in predictions} == cases.items() and len(
        predictions
    ) == len(cases) + 1
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert identify_languages(docs.limit(0), model).collect() == []


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = create_local_dataframe(spark, [(1, "ab", None)], SCHEMA)
    assert identify_languages(docs, train_language_model(docs, VOCABULARY)).first()[
        3:
    ] == ("und", 0)


def test_training_large_model_logs_warning(spark, monkeypatch, caplog):
    monkeypatch.setattr("footfall.llm.language.LARGE_MODEL_BYTES", 3_000)
    labelled = create_local_dataframe(
        spark, [(1, "a", "x"), (2, "b" * 99, "y")], SCHEMA
    )
    model = train_language_model(labelled, VOCABULARY, iterations=1)
    assert model.languages == ("x", "y") and "2 languages needs" in caplog.text


def test_held_out_accuracy(spark, data_root):
    predictions = collect_by_doc_id(
        document_languages(spark, str(data_root / "sf0.01"))
    )
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    assert sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.97 * len(held_out)
