import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm.queries import benchmark_search
from footfall.llm.search import (
    Bm25,
    PostingList,
    find_top_k_documents,
    build_index,
    build_incremental_segments,
    search,
)
from footfall.llm.sql import BENCHMARK_SEARCH
from footfall.operators.joins import BROADCAST_ROWS_CONF
from footfall.runtime import create_local_dataframe, materialize
from tests.llm.support import ascii_lower, make_documents, run_sql
from tests.support.compare import assert_same_rows, rows


def count_terms(text):
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
    )


def brute_force_search(docs, queries, k, k1, b):
    docs = [(doc_id, terms) for doc_id, text in docs if (terms := count_terms(text))]
    n_docs = len(docs)
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freq = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
        for term in doc_freq
    }
    for query_id, text in queries:
        scores, query_terms = [], count_terms(text)
        for doc_id, terms in docs:
            length_norm = 100 - b + b * terms.total() * n_docs // total_terms
            impacts = {
                term: 10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm)
                for term in query_terms & terms
            }
            score = sum(
                query_terms[term] * idf[term] * impact
                for term, impact in impacts.items()
            )
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        yield from (
            (query_id, rank, doc_id, -score)
            for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], start=1)
        )


def make_postings(impacts):
    slots = sorted(impacts)
    return PostingList(
        np.array(slots),
        np.array([impacts[slot] for slot in slots]),
        max(impacts.values()),
    )


@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.integers(0, 19), st.integers(1, 4), min_size=1),
            st.integers(1, 9),
        )
    ),
    st.integers(1, 25),
)
def test_accumulator_pruning_preserves_top_k_including_ties(terms, k):
    totals = [
        sum(weight * impacts.get(slot, 0) for impacts, weight in terms)
        for slot in range(20)
    ]
    slots, scores = find_top_k_documents(
        [(make_postings(impacts), weight) for impacts, weight in terms], 20, k
    )
    assert (
        list(zip(-scores, slots))
        == sorted((-total, slot) for slot, total in enumerate(totals) if total)[:k]
    )


def test_common_term_is_probed_only_for_remaining_candidates():
    class SpyArray(np.ndarray):
        def __array_ufunc__(self, *args, **kwargs):
            raise AssertionError("the whole list was read")

        def __getitem__(self, indices):
            probe_sizes.append(len(indices))
            return np.asarray(self)[indices]

    probe_sizes = []
    common = make_postings(dict.fromkeys(range(1_000), 1) | {9: 3})
    terms = [
        (make_postings({5: 50, 9: 49, 12: 1}), 1),
        (common._replace(impacts=common.impacts.view(SpyArray)), 1),
    ]
    assert [values.tolist() for values in find_top_k_documents(terms, 1_000, 1)] == [
        [9],
        [52],
    ]
    assert probe_sizes == [2]


@pytest.mark.parametrize(
    "k, k1, b, broadcast_rows", [(10, 8, 75, 10**6), (3, 0, 100, 0)]
)
def test_ranking_matches_brute_force_on_edge_case_corpora(
    spark, configure, k, k1, b, broadcast_rows
):
    configure(BROADCAST_ROWS_CONF, broadcast_rows)
    rng = random.Random(k)
    words = [
        "the",
        "The",
        "É",
        "é",
        "a1",
        "日本語",
        "K",
        "k",
        *map("w{}".format, range(60)),
    ]

    def make_text(size):
        sampled_words = rng.choices(words, range(len(words), 0, -1), k=size)
        return "".join(word + rng.choice(" \n_.\0\x7f") for word in sampled_words)

    docs = [
        (rng.randrange(-50, 10**12), make_text(rng.randrange(30))) for _ in range(300)
    ]
    docs += [
        (None, "w7 w7"),
        (2**63 - 1, "w7 w7"),
        (3, None),
        (4, ""),
        (5, "..."),
        (6, make_text(60_000) + "last"),
    ]
    docs += [
        *[(7, "w7 w7")] * 2,
        *((doc_id, "the same copy") for doc_id in range(500, 350, -1)),
    ]
    queries = [(str(size), make_text(size)) for size in range(25)]
    queries += [
        (None, "W7"),
        ("none", None),
        ("unknown", "zebra"),
        ("end", "last"),
        *[("copy", "copy the the")] * 2,
    ]
    docs_df = create_local_dataframe(
        spark, docs, "doc_id long, text string"
    ).selectExpr("*", "1 as row")
    index = materialize(build_index(docs_df, segment_bytes=900))
    queries_df = create_local_dataframe(
        spark, queries, "query string, text string"
    ).selectExpr("*", "'old' as score")
    actual = search(index, queries_df, k, Bm25(k1, b), terms_per_block=100)
    assert actual.columns == ["query", "text", "rank", "doc_id", "score"]
    assert Counter(rows(actual.drop("text"))) == Counter(
        brute_force_search(docs, queries, k, k1, b)
    )
    assert index.select("segment").distinct().count() > 15


def test_returns_no_rows_without_documents_terms_or_queries(spark):
    for texts, queries in (([], ["a"]), ([None, "?"], ["a"]), (["a"], [])):
        assert (
            search(
                materialize(build_index(make_documents(spark, texts))),
                make_documents(spark, queries),
            ).count()
            == 0
        )


def test_benchmark_search_matches_sql_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = benchmark_search(spark, data_dir)
    assert actual.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(actual, run_sql(BENCHMARK_SEARCH, data_dir))


def test_incremental_index_matches_full_corpus_ranking(spark, tmp_path):
    rng = random.Random(3)
    schema = "doc_id long, text string"
    path = str(tmp_path / "index")
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(0, 30)))
        for _ in range(120)
    ]
    docs = list(enumerate([None, *texts]))
    queries = list(enumerate(texts[::10]))
    build_index(create_local_dataframe(spark, [], schema)).write.parquet(path)
    for batch in (docs[60:], [], docs[:60]):
        build_incremental_segments(
            spark.read.parquet(path), create_local_dataframe(spark, batch, schema), 500
        ).write.parquet(path, "append")
    actual = search(
        spark.read.parquet(path),
        create_local_dataframe(spark, queries, "name long, text string"),
        k=5,
    )
    assert rows(actual.drop("text")) == sorted(
        brute_force_search(docs, queries, 5, 8, 75)
    )
