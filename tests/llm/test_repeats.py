import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from footfall.llm.findings import BloomIndexedResults
from footfall.llm.queries import repeated_passages
from footfall.llm.repeats import remove_repeated_passages
from footfall.runtime import create_local_dataframe, materialize
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    prose,
    text,
    split_words,
)
from tests.support.compare import rows


def assert_matches_brute_force(actual, texts, width):
    occurrences_by_ngram = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for doc_id, content in sorted(texts.items()):
        words = split_words(content)
        for pos in range(len(words) - width + 1):
            occurrences_by_ngram[tuple(words[pos : pos + width])].append(
                (doc_id, range(pos, pos + width))
            )
    for occurrences in occurrences_by_ngram.values():
        for i, (doc_id, positions) in enumerate(occurrences):
            repeated[doc_id].update(positions if len(occurrences) > 1 else ())
            removed[doc_id].update(positions if i else ())
    assert actual.keys() == texts.keys() and any(removed.values())
    for doc_id, row in actual.items():
        assert [pos for span in row.repeated_spans for pos in range(*span)] == sorted(
            repeated[doc_id]
        )
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed[doc_id]
        )
        assert (row.n_repeated_words, row.n_removed_words) == (
            len(repeated[doc_id]),
            len(removed[doc_id]),
        )
        leading_space, *tokens = re.split(
            r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", texts[doc_id] or ""
        )
        expected_text = leading_space + "".join(
            token for pos, token in enumerate(tokens) if pos not in removed[doc_id]
        )
        assert row.text == (None if texts[doc_id] is None else expected_text)


@pytest.mark.parametrize("width", [9, 12])
def test_finds_all_repeated_ngrams_across_partitions_and_batches(
    spark, configure, width
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1 if width == 9 else 50)
    rng = random.Random(width)
    # Use a tiny vocabulary so that suffixes share left and right contexts of every length.
    texts = [
        "".join(rng.choices(["a ", "a\n", "é😀  "], [1, 1, 2], k=rng.randint(0, 40)))
        for _ in range(60)
    ]
    texts += [None, "", " " + "x " * 40, *[text(prose(1, 20))] * 30]
    assert_matches_brute_force(
        collect_by_doc_id(
            remove_repeated_passages(make_documents(spark, texts), width)
        ),
        dict(enumerate(texts)),
        width,
    )


@pytest.mark.parametrize("hashes", [1, 3])
def test_hash_collisions_do_not_affect_results(spark, monkeypatch, hashes):
    monkeypatch.setattr(
        "footfall.llm.repeats.combine",
        lambda first, second: (first + second) % hashes << 40,
    )
    texts = [text(prose(seed, 70)) for seed in range(20)] + [
        text(prose(30, 9), prose(3, 70)[5:60], prose(31, 9))
    ]
    actual = collect_by_doc_id(remove_repeated_passages(make_documents(spark, texts)))
    assert_matches_brute_force(actual, dict(enumerate(texts)), 50)
    assert {
        doc_id: row.n_removed_words
        for doc_id, row in actual.items()
        if row.n_removed_words
    } == {20: 55}


def test_finds_match_when_adjacent_suffixes_differ_in_left_context(spark):
    prefixes = [prose(seed, 20) for seed in range(3)]
    middle = prose(9, 35)
    texts = [text(prefixes[i % 3], middle, [f"end{i:02}"] * 20) for i in range(12)]
    assert_matches_brute_force(
        collect_by_doc_id(remove_repeated_passages(make_documents(spark, texts))),
        dict(enumerate(texts)),
        50,
    )


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    docs = spark.range(30_000).selectExpr("int(id) as doc_id", "0 as cell", "0 as bits")
    results = BloomIndexedResults(spark.range(0, 30_000, 3), materialize)
    candidate_ids, other_ids = (
        {row.doc_id for row in select(docs).collect()}
        for select in (results.suspects, results.others)
    )
    assert candidate_ids >= set(range(0, 30_000, 3)) and len(candidate_ids) < 10_010
    assert other_ids == set(range(30_000)) - candidate_ids


def test_saturated_bloom_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr("footfall.llm.findings.BLOOM_CELLS", 1)
    texts = [text(prose(seed % 60, 60)) for seed in range(100)] + [None, ""]
    assert_matches_brute_force(
        collect_by_doc_id(remove_repeated_passages(make_documents(spark, texts))),
        dict(enumerate(texts)),
        50,
    )


def test_handles_edge_case_tables_and_very_long_text(spark):
    passage = prose(1, 50)
    long_passage = prose(2, 200_000)
    docs = [(1, text(passage), 7, 0)] * 2 + [
        (None, text(passage, ["end"]), 7, 0),
        (2, text(long_passage, passage), 7, 0),
    ]
    docs.append((2, text(passage[1:]), 7, 0))
    docs = create_local_dataframe(
        spark, docs, "doc_id long, text string, id int, removed_spans int"
    )
    assert rows(
        remove_repeated_passages(docs).select(
            "doc_id", "n_repeated_words", "id", "text"
        )
    ) == [
        (None, 50, 7, "end"),
        (1, 50, 7, text(passage)),
        (1, 50, 7, text(passage)),
        (2, 0, 7, text(passage[1:])),
        (2, 50, 7, text(long_passage) + " "),
    ]
    assert remove_repeated_passages(docs.limit(0)).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    assert_matches_brute_force(
        collect_by_doc_id(repeated_passages(spark, small_dir)),
        dict(zip(docs["doc_id"], docs["text"])),
        50,
    )
