"""Cluster near-duplicate documents with HyperMinHash, without enumerating all pairs in a large cluster.

1. Documents with identical shingle sets collapse into one node, so any number of exact duplicates costs one comparison.
2. Nodes that share an LSH band of registers share a bucket. Each is compared with the first node (the pivot) of
   each of its buckets, which connects most of a cluster with a few comparisons per node.
3. Buckets that still span several connected components are resolved in tiles of bounded size, where only nodes of
   different components are compared, and only edges that merge two components are returned.

Every comparison first estimates the similarity from the registers, and then verifies it on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import hyperminhash
from footfall.llm.batches import map_chunks, numbers
from footfall.llm.components import connected_components
from footfall.llm.frames import DOC_KEY_COLUMNS, filter_by_key, select_with_key
from footfall.llm.words import combine, find_run_starts, sliding_reduce, split_words
from footfall.operators.joins import hint_hot_keys_join, hint_lookup_join
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import Store, materialize, scratch_tables

# A tile compares two blocks of about this many nodes. A long document counts as several nodes.
NODES_PER_BLOCK = 2_000
_SHINGLES_PER_NODE = 500
# Nodes compared with the same pivot are salted into blocks of about this size.
NODES_PER_PIVOT_BLOCK = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words
    is one shingle, and a text without words has none. Shingles are compared by their 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that rounding cannot reject a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        hashes = words.hashes()
        shingles = sliding_reduce(hashes, width, combine)
        shingle_sets = []
        for start, stop in pairwise(words.firsts.tolist()):
            if stop - start < width:
                shingle_sets.append(
                    sliding_reduce(hashes[start:stop], stop - start, combine)
                    + np.uint64(stop - start)
                )
            else:
                sorted_shingles = np.sort(shingles[start : stop - width + 1])
                shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
        return shingle_sets

    def confirms(self, one: np.ndarray, others: Sequence[np.ndarray]) -> np.ndarray:
        """Return a mask of the ``others`` that match ``one``. All shingle sets must be sorted and non-empty."""
        flattened = np.concatenate(others)
        sizes = np.array([len(other) for other in others])
        is_common = one.take(np.searchsorted(one, flattened), mode="clip") == flattened
        intersection_sizes = np.add.reduceat(
            is_common, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        numerator, denominator = self.ratio
        return denominator * intersection_sizes >= numerator * (
            len(one) + sizes - intersection_sizes
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    nodes_per_block: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest doc_id in the connected component of matches, and that document is the one
    kept. A text that is null or has no words matches nothing. A null doc_id sorts last.
    Rows that share an id are compared by their own texts, and duplicate rows get the same result.

    There are no false positives. A match is missed with a probability of at most about
    ``hyperminhash.MAX_FALSE_NEGATIVE_RATE``.
    """
    return _groups(docs, similarity, nodes_per_block).drop(*DOC_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    nodes_per_block: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, unchanged.

    Among rows with the same id and text, the one whose JSON serialization sorts first is kept.
    """
    groups = aggregate_by(
        _groups(docs, similarity, nodes_per_block),
        DOC_KEY_COLUMNS,
        kept="any(kept)",
        copies="count(*)",
    )
    affected_keys = materialize(groups.where("not kept or copies > 1"))
    unique_docs = filter_by_key(docs, affected_keys, "left_anti")
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    tied_rows = filter_by_key(docs, duplicate_keys, "left_semi").select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    return unique_docs.union(
        aggregate_by(
            tied_rows, ["doc_id", "text"], row="min_by(row, to_json(row))"
        ).select("row.*")
    )


def _groups(
    docs: DataFrame, similarity: SimilarityConfig, nodes_per_block: int
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        texts = select_with_key(docs, "doc_id", "text")
        schema = "id long, variant long, doc_id long, n_shingles long, digest binary, registers binary"
        sketches = store(map_chunks(texts, partial(_sketch_batch, similarity), schema))
        nodes = aggregate_by(
            sketches.where("n_shingles > 0"),
            ["digest", "n_shingles", "registers"],
            first="min(struct(id, variant, doc_id))",
            copies="count(*)",
        )
        nodes = store(with_columns(nodes, node="monotonically_increasing_id()"))
        members = store(_find_candidate_buckets(nodes, similarity, store))
        candidates = store(
            nodes.join(members.select("node").distinct(), "node").select(
                "first.*", "node"
            )
        )
        shingle_sets = store(_recompute_shingle_sets(texts, candidates, similarity))

        roots = connected_components(
            _find_pivot_edges(members, shingle_sets, similarity, store), store
        )
        remaining = _with_root(members.where("node != pivot"), roots)
        edges = store(
            _find_remaining_edges(
                remaining, shingle_sets, similarity, nodes_per_block, store
            )
        )
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges), store)

        clustered = _with_root(nodes.select("node", "digest", "first", "copies"), roots)
        representatives = store(
            aggregate_by(
                clustered, ["root"], leader="min(first)", size="sum(copies)"
            ).where("size > 1")
        )
        representatives = clustered.join(representatives, "root").select(
            "digest", "leader"
        )
        return materialize(
            sketches.join(representatives, "digest", "left").selectExpr(
                *DOC_KEY_COLUMNS,
                "doc_id",
                "n_shingles",
                "if(leader is null, doc_id, leader.doc_id) as component_id",
                "leader is null or (leader.id = id and leader.variant = variant) as kept",
            )
        )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return with_columns(df.join(roots, "node", "left"), root="coalesce(root, node)")


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` for buckets of two or more nodes, deduplicating identical buckets."""
    band_width = hyperminhash.choose_band_width(similarity.threshold)

    def explode_bands(batch: pa.RecordBatch) -> Sequence:
        keys = hyperminhash.compute_band_keys(
            _deserialize_registers(batch["registers"]), band_width
        )
        return keys.ravel(), np.repeat(numbers(batch, "node"), keys.shape[1])

    bands = store(
        map_chunks(
            nodes.select("node", "registers"),
            explode_bands,
            "bucket long, node long",
            "registers",
        )
    )
    buckets = aggregate_by(
        bands,
        ["bucket"],
        pivot="min(node)",
        size="count(*)",
        content="bit_xor(xxhash64(node))",
    )
    buckets = aggregate_by(
        buckets.where("size > 1"), ["pivot", "size", "content"], bucket="min(bucket)"
    )
    return bands.join(store(buckets.select("bucket", "pivot")), "bucket")


def _recompute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute shingles from the texts of ``candidates``, which is cheaper than storing every document's shingles."""

    def compute_shingles(batch: pa.RecordBatch) -> Sequence:
        shingle_sets = similarity.shingle_sets(batch["text"])
        return (
            batch["node"],
            list(map(len, shingle_sets)),
            _serialize_arrays(hyperminhash.compute_sketches(shingle_sets)),
            _serialize_arrays(shingle_sets),
        )

    candidate_texts = (
        texts.join(
            hint_lookup_join(candidates, candidates.count()), list(DOC_KEY_COLUMNS)
        )
        .select("node", "text")
        .distinct()
    )
    return map_chunks(
        candidate_texts,
        compute_shingles,
        "node long, n_shingles long, registers binary, shingles binary",
    )


def _find_pivot_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return an edge between each node and every pivot of its buckets that it matches.

    A large cluster shares a few pivots, which skews the join. Their nodes are salted into blocks, and each pivot
    is replicated once per block.
    """
    pairs = store(members.where("node != pivot").select("node", "pivot").distinct())
    block_counts = aggregate_by(
        pairs, ["pivot"], blocks=f"ceil(count(*) / {NODES_PER_PIVOT_BLOCK})"
    )
    block_counts = hint_hot_keys_join(store(block_counts.where("blocks > 1")))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            df.join(block_counts, "pivot", "left"), block=salt_expr
        ).drop("blocks")

    def join_pair_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        pivots = shingle_sets.selectExpr(
            "node as pivot", *(f"{name} as pivot_{name}" for name in columns)
        )
        nodes = add_salt(
            pairs.join(shingle_sets.select("node", *columns), "node"),
            "pmod(xxhash64(node), nvl(blocks, 1))",
        )
        return nodes.join(
            add_salt(pivots, "explode(sequence(0L, nvl(blocks, 1) - 1))"),
            ["pivot", "block"],
        )

    def filter_candidates(batch: pa.RecordBatch) -> Sequence:
        registers = _deserialize_registers(batch["registers"]), _deserialize_registers(
            batch["pivot_registers"]
        )
        sizes = numbers(batch, "n_shingles"), numbers(batch, "pivot_n_shingles")
        is_candidate = hyperminhash.is_candidate_pair(
            similarity.threshold, *registers, *sizes
        )
        return batch.select(["node", "pivot"]).filter(is_candidate).columns

    def verify_candidates(batch: pa.RecordBatch) -> Sequence:
        set_pairs = zip(
            _deserialize_shingles(batch["shingles"]),
            _deserialize_shingles(batch["pivot_shingles"]),
        )
        is_match = [
            similarity.confirms(node_set, [pivot_set])[0]
            for node_set, pivot_set in set_pairs
        ]
        return batch.select(["node", "pivot"]).filter(is_match).columns

    pairs = map_chunks(
        join_pair_columns(pairs, "n_shingles", "registers"),
        filter_candidates,
        "node long, pivot long",
        "registers",
    )
    return map_chunks(
        join_pair_columns(pairs, "shingles"),
        verify_candidates,
        "node long, pivot long",
        "shingles",
    )


def _find_remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    nodes_per_block: int,
    store: Store,
) -> DataFrame:
    """Return enough edges to merge all matching components that still share a bucket."""
    members = store(
        _find_unresolved_buckets(store(members), store).join(
            shingle_sets.select("node", "n_shingles"), "node"
        )
    )
    hot_bucket_nodes = (
        members.where(f"size > {nodes_per_block}").select("node", "root").distinct()
    )
    if not hot_bucket_nodes.isEmpty():
        rebucketed = _find_unresolved_buckets(
            store(
                _build_prefix_filter_buckets(
                    hot_bucket_nodes.join(shingle_sets, "node"), similarity, store
                )
            ),
            store,
        )
        members = store(
            members.where(f"size <= {nodes_per_block}").unionByName(rebucketed)
        )
    tiles = _build_tiles(members, nodes_per_block, store).join(shingle_sets, "node")
    return tiles.groupBy("bucket", "row", "column").applyInArrow(
        lambda tile: _merge_components(similarity, tile), "node long, root long"
    )


def _find_unresolved_buckets(members: DataFrame, store: Store) -> DataFrame:
    """Return the members of buckets that span more than one component, with the bucket's ``size``."""
    buckets = aggregate_by(
        members, ["bucket"], size="count(*)", is_open="min(root) != max(root)"
    )
    return members.drop("pivot").join(
        store(buckets.where("is_open").drop("is_open")), "bucket"
    )


def _build_prefix_filter_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Replace oversized LSH buckets with exact ones, keyed by each node's rarest shingles (prefix filtering).

    Boilerplate fills a band's bucket with dissimilar documents. With every set sorted rarest shingle first,
    two matching sets overlap so much that their first common shingle must occur early in both.
    A node therefore needs only the buckets of its first few shingles, which are mostly unique to it.
    """
    numerator, denominator = similarity.ratio

    def explode_shingles(batch: pa.RecordBatch) -> Sequence:
        sizes = numbers(batch, "n_shingles")
        shingles = np.concatenate(_deserialize_shingles(batch["shingles"]))
        node_columns = (
            np.repeat(numbers(batch, name), sizes)
            for name in ("node", "root", "n_shingles")
        )
        return *node_columns, shingles.view(np.int64)

    schema = "node long, root long, n_shingles long, bucket long"
    shingles = map_chunks(nodes.drop("registers"), explode_shingles, schema, "shingles")
    shared_shingles = store(
        aggregate_by(shingles, ["bucket"], frequency="count(*)").where("frequency > 1")
    )
    suffix_length = (
        "row_number() over (partition by node order by frequency desc, bucket)"
    )
    ranked = with_columns(
        shingles.join(shared_shingles, "bucket"), following=f"bigint({suffix_length})"
    )
    prefixes = store(
        ranked.where(f"{denominator} * following >= {numerator} * n_shingles")
    )
    min_set_sizes = store(
        aggregate_by(prefixes, ["bucket"], smallest="min(n_shingles)")
    )
    positional_filter = f"{numerator + denominator} * following >= {numerator} * (n_shingles + smallest)"
    return (
        prefixes.join(min_set_sizes, "bucket")
        .where(positional_filter)
        .select("bucket", "node", "root", "n_shingles")
    )


def _build_tiles(members: DataFrame, nodes_per_block: int, store: Store) -> DataFrame:
    """Hash each bucket's nodes into blocks and pair them into tiles, skipping pairs within its largest component."""
    load = f"sum(greatest(1, n_shingles / {_SHINGLES_PER_NODE})) / {nodes_per_block}"
    buckets = aggregate_by(
        aggregate_by(members, ["bucket", "root"], load=load),
        ["bucket"],
        main="max_by(root, load)",
        main_blocks="ceil(max(load))",
        loose_blocks="ceil(sum(load) - max(load))",
    )
    assignments = with_columns(
        members.join(store(buckets), "bucket"),
        block="if(root = main, loose_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), loose_blocks))",
    )
    assignments = assignments.selectExpr(
        "*",
        "explode(sequence(0, loose_blocks + if(root = main, 0, main_blocks) - 1)) as partner",
    )
    tile_key = (
        "bucket",
        "least(block, partner) as row",
        "greatest(block, partner) as column",
    )
    return assignments.where("partner != block").selectExpr(
        *tile_key, "node", "root", "root = main as in_main"
    )


def _sketch_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Sequence:
    shingle_sets = similarity.shingle_sets(batch["text"])
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
    return (
        *batch.select([*DOC_KEY_COLUMNS, "doc_id"]).columns,
        list(map(len, shingle_sets)),
        digests,
        _serialize_arrays(hyperminhash.compute_sketches(shingle_sets)),
    )


def _merge_components(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare each node with later nodes in other components, merging components as matches are found."""
    tile = tile.sort_by([("in_main", "ascending"), ("node", "ascending")])
    registers = _deserialize_registers(tile["registers"])
    shingle_sets = _deserialize_shingles(tile["shingles"])
    sizes = numbers(tile, "n_shingles")
    roots, edges = numbers(tile, "root").copy(), []
    for i in np.flatnonzero(~numbers(tile, "in_main")):
        candidates = i + np.flatnonzero(roots[i:] != roots[i])
        sketches = registers[i], registers[candidates], sizes[i], sizes[candidates]
        candidates = candidates[
            hyperminhash.is_candidate_pair(similarity.threshold, *sketches)
        ]
        if len(candidates):
            for root in np.unique(
                roots[
                    candidates[
                        similarity.confirms(
                            shingle_sets[i], [shingle_sets[j] for j in candidates]
                        )
                    ]
                ]
            ):
                edges.append((root, roots[i]))
                roots[roots == root] = roots[i]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _serialize_arrays(arrays: Sequence[np.ndarray]) -> list[bytes]:
    return [array.tobytes() for array in arrays]


def _deserialize_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(
        -1, hyperminhash.BUCKETS
    )


def _deserialize_shingles(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in column.to_pylist()]
