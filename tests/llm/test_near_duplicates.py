import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import hyperminhash, near_duplicates
from footfall.llm.components import connected_components
from footfall.llm.frames import select_with_key
from footfall.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from footfall.llm.queries import near_duplicate_groups
from footfall.llm.sql import NEAR_DUPLICATE_GROUPS
from footfall.runtime import create_local_dataframe, materialize
from tests.llm.support import (
    ascii_lower,
    make_documents,
    prose,
    run_sql,
    text,
    split_words,
)
from tests.support.compare import assert_same_rows, rows


def compute_brute_force_result(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for words in (split_words(ascii_lower(content)) for content in texts):
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    roots = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def make_near_duplicate_corpus():
    """Generate edited copies near the similarity threshold, a long transitive chain, shared boilerplate and short texts."""
    rng = random.Random(3)
    base_words = prose(1, 100)
    chain_words = prose(2, 400)
    boilerplate = prose(3, 80)
    texts = [
        None,
        "",
        " ",
        "a",
        "A ",
        "a b",
        "b a",
        "É",
        "é",
        "a a a",
        "a a a a",
        "a a",
    ]
    texts += [
        text(prose(4, 22)),
        text(prose(4, 19)),
        text(prose(5, 23)),
        text(prose(5, 19)),
    ]
    for variant in range(150):
        edit_positions = rng.sample(range(100), rng.randint(1, 4))
        texts.append(
            text(
                f"edit{variant}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            )
        )
    texts += [text(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    texts += [
        text(boilerplate, prose(100 + variant, rng.randint(4, 25)))
        for variant in range(80)
    ]
    texts += [text(prose(6, 40))] * 150
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent, block_nodes", [(3, 85, 2_000), (5, 80, 5)])
def test_groups_match_brute_force_for_small_and_oversized_buckets(
    spark, width, percent, block_nodes
):
    texts = make_near_duplicate_corpus()
    actual = find_near_duplicates(
        make_documents(spark, texts),
        SimilarityConfig(width, percent / 100),
        block_nodes,
    )
    assert rows(actual) == compute_brute_force_result(texts, width, percent)


def test_keeps_one_row_per_group_for_edge_case_inputs(spark):
    long_words = prose(1, 200_000)
    short_text = text(prose(2, 30))
    other_text = text(prose(3, 30))
    expected = [
        (None, text(prose(4, 30)), 0),
        (1, text(long_words), 0),
        (3, short_text, 0),
        (3, other_text, 0),
        (4, None, 0),
        (5, None, 0),
    ]
    duplicates = [
        (2, text(long_words[9:]), 0),
        (3, short_text, 0),
        (None, short_text, 0),
        (6, other_text.replace("a", "A"), 0),
    ]
    docs = create_local_dataframe(
        spark, duplicates + expected, "doc_id long, text string, variant int"
    )
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_pivot_comparisons_for_large_group_avoid_partition_skew(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_map_chunks = near_duplicates.map_chunks
    partition_sizes = []

    def spy_map_chunks(df, *args):
        if "pivot_shingles" in df.columns:
            partition_sizes.extend(
                size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return original_map_chunks(df, *args)

    monkeypatch.setattr(near_duplicates, "map_chunks", spy_map_chunks)
    members = spark.range(1, 9_000).selectExpr(
        "id as node", "if(id % 3 = 0, 0, id - 1) as pivot"
    )
    docs = make_documents(
        spark, [text(prose(i if i % 3 else 0, 40), [str(i)]) for i in range(9_000)]
    )
    nodes = select_with_key(docs, "doc_id").withColumnRenamed("doc_id", "node")
    shingle_sets = materialize(
        near_duplicates._recompute_shingle_sets(
            select_with_key(docs, "text"), nodes, SimilarityConfig()
        )
    )
    edges = near_duplicates._find_pivot_edges(
        members, shingle_sets, SimilarityConfig(), materialize
    )
    assert rows(edges) == [(node, 0) for node in range(3, 9_000, 3)]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.5 * np.median(
        partition_sizes
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        near_duplicate_groups(spark, data_dir), run_sql(NEAR_DUPLICATE_GROUPS, data_dir)
    )


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (500, 500),
        (999, 100),
    ]
    roots = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), materialize
    )
    assert rows(roots) == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 200), 999]
    ]


def make_sketch_pairs(num_pairs, num_shared, num_exclusive):
    rng = np.random.default_rng(5)
    hashes = rng.integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_exclusive), np.uint64
    )
    return (
        hyperminhash.compute_sketches(np.sort(subset))
        for subset in (
            hashes[:, : num_shared + num_exclusive],
            hashes[:, num_exclusive:],
        )
    )


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 3 << 56 | 0b001_1010101010_111 << 40
    (registers,) = hyperminhash.compute_sketches(
        [np.array([min_hash, min_hash + 2**55], np.uint64)]
    )
    assert registers[3] == 3 << 10 | 0b1010101010 and np.count_nonzero(registers) == 1


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right = make_sketch_pairs(2_000, 0, 1_000)
    observed = ((left == right) & (left > 0)).sum(axis=1).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(1_000, 1_000), rel=0.3
    )


@pytest.mark.parametrize("common, own", [(8, 1), (80, 10), (800, 100)])
def test_pairs_at_threshold_share_lsh_band_and_pass_candidate_filter(common, own):
    (left, right), size, band_width = (
        make_sketch_pairs(2_000, common, own),
        common + own,
        hyperminhash.choose_band_width(0.8),
    )
    assert (
        (
            hyperminhash.compute_band_keys(left, band_width)
            == hyperminhash.compute_band_keys(right, band_width)
        )
        .any(axis=1)
        .all()
    )
    assert hyperminhash.is_candidate_pair(0.8, left, right, size, size).all()
    assert hyperminhash.estimate_jaccard(left, right, size, size)[
        0
    ].mean() == pytest.approx(0.8, abs=0.003)
