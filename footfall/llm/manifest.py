"""A Merkle manifest of a corpus, stored as a persistent tree in which each changed leaf creates a new version.

Each source has a tree over its documents. The sources' subroots form a top-level tree, which yields the root.
Trees are split into aligned blocks: complete subtrees of a few levels, whose roots are the leaves of the next tier
of blocks. Each block is one row, so a task never holds more than a block of a source, however large the source is.

Versions use path copying and never modify the manifest. A version copies only its leaf's ancestors, first within
the leaf's block and then above it, and references all other nodes by digest. The ancestors above each block are
propagated down once, tier by tier, so the versions of a large source cause no skew on the blocks near its root.

Digests are SHA-256 in lowercase hexadecimal. A parent's digest hashes its children's digests, concatenated as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.literals import Sql, array_of, struct_of
from footfall.llm.expressions import let
from footfall.llm.frames import repartition_if_small, with_struct_fields
from footfall.operators.joins import hint_lookup_join, estimate_row_equivalents
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import (
    Store,
    create_local_dataframe,
    materialize,
    run_concurrently,
    scratch_tables,
    spread,
)

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
BLOCK_HEIGHT = 6

_PROOF_PATH_TYPE = "array<struct<children: array<string>, slot: int>>"
_NODE_ARRAY_TYPE = "array<struct<digest: string, children: array<string>>>"


def hash_leaf(fields: Sequence[Sql] = LEAF_FIELDS) -> Sql:
    """Return SQL for a row's digest. Each field is encoded as ``<byte length>:<text>``, or ``-`` if null."""
    encoded = (
        f"coalesce(concat(octet_length(string({field})), ':', string({field})), '-')"
        for field in fields
    )
    return f"sha2(concat({', '.join(encoded)}), 256)"


def compute_root(leaf: Sql, path: Sql) -> Sql:
    """Return SQL that recomputes the root from a leaf digest and a ``path`` from :meth:`Manifest.proofs`."""
    return f"aggregate({path}, {leaf}, (digest, step) -> {_hash_children(_replace_child('step', 'digest'))})"


def get_proof_siblings(path: Sql) -> Sql:
    """Return SQL for the sibling digests in a leaf's inclusion proof, ordered bottom-up and left to right."""
    return f"flatten(transform({path}, step -> filter(step.children, (child, slot) -> slot != step.slot)))"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: ``arity`` consecutive nodes per parent (the last may have just one), ``height`` levels per block."""

    arity: int = ARITY
    height: int = BLOCK_HEIGHT

    def __post_init__(self):
        if self.arity < 2 or self.height < 1:
            raise ValueError(
                "a parent needs room for two children, and a block for one level"
            )

    def blocks(self, nodes: DataFrame) -> DataFrame:
        """Group nodes (``tree``, ``position``, ``digest``) by aligned ``block`` and compute each block's ``levels``.

        Levels are added only while the whole tree, ``width`` nodes wide at this tier, has more than one node left.
        """
        blocks = aggregate_by(
            spread(self._placed(nodes), "tree", "block"),
            ["tree", "block", "width"],
            digests="sort_array(collect_list(struct(position, digest))).digest",
        )
        parent_digest = _hash_children(f"slice(level, first, {self.arity})")
        parents = let(
            f"transform(sequence(1, size(level), {self.arity}), first -> {parent_digest})",
            level=_last_element("levels"),
        )
        spans = f"filter({array_of(f'{self.arity**level}L' for level in range(self.height))}, span -> span < width)"
        levels = f"aggregate({spans}, array(digests), (levels, span) -> concat(levels, array({parents})))"
        return blocks.selectExpr("tree", "block", "width", f"{levels} as levels")

    def tops(self, blocks: DataFrame) -> DataFrame:
        """Return the block roots as the nodes of the next tier."""
        width = f"(width - 1) div {self.arity**self.height} + 1 as width"
        return blocks.selectExpr(
            "tree",
            "block as position",
            f"{_last_element('levels')}[0] as digest",
            width,
        )

    def with_paths(self, nodes: DataFrame, blocks: DataFrame) -> DataFrame:
        """Add each node's proof ``path``: the steps within its block, followed by the block's ``above`` path."""

        def build_step(level: int) -> Sql:
            index = f"int(place div {self.arity**level})"
            slot = f"{index} % {self.arity}"
            return struct_of(
                children=f"slice(get(levels, {level}), {index} - {slot} + 1, {self.arity})",
                slot=slot,
            )

        # Avoid SQL lambdas so that codegen fuses this with the join, which then does not copy a block for each node.
        path = f"concat(slice({array_of(map(build_step, range(self.height)))}, 1, size(levels) - 1), above)"
        joined = spread(self._placed(nodes), "tree", "block").join(
            blocks.hint("merge"), ["tree", "block"]
        )
        joined = with_columns(joined, place=f"position % {self.arity**self.height}")
        return with_struct_fields(joined, f"struct({path})", ["path"]).drop(
            "block", "place", "levels", "above"
        )

    def _placed(self, nodes: DataFrame) -> DataFrame:
        return with_columns(nodes, block=f"position div {self.arity**self.height}")


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree as ``leaves`` (``doc_id``, ``source``, ``position``, ``leaf`` digest) and their ``blocks``."""

    leaves: DataFrame
    blocks: DataFrame
    shape: TreeShape

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        leaves, blocks, shape = (
            spark.read.parquet(f"{folder}/{name}")
            for name in ("leaves", "blocks", "shape")
        )
        return cls(leaves, blocks, TreeShape(*shape.first()))

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. It becomes readable only after the whole write completes."""
        spark = self.leaves.sparkSession
        tables = {"leaves": self.leaves, "blocks": self.blocks}
        run_concurrently(
            spark,
            [
                partial(table.write.parquet, f"{folder}/{name}")
                for name, table in tables.items()
            ],
        )
        create_local_dataframe(
            spark, [astuple(self.shape)], "arity int, height int"
        ).write.parquet(f"{folder}/shape")

    def root(self) -> str | None:
        """Return the root digest of the corpus, or None if the corpus is empty."""
        return next((row.root for row in self.blocks.select("root").take(1)), None)

    def proofs(self) -> DataFrame:
        """Return every leaf with its source's ``subroot``, the ``root``, and its proof ``path`` to the root.

        A path has one step per ancestor: that node's ``children``, and the ``slot`` of the child on the path.
        """
        return self._with_paths(self.leaves)

    def versions(self, changes: DataFrame) -> DataFrame:
        """Return a version for each leaf that matches a ``leaf`` digest in ``changes``, replacing it with ``new_leaf``.

        Besides the columns of :meth:`proofs`, a version has ``copies`` (the ``digest`` and ``children`` of its
        new ancestors, bottom-up) and ``new_root``. Each version differs from the manifest in only one leaf.
        Changes are deduplicated, and those with a null or unknown digest are ignored.
        """
        changed_leaves = self.leaves.join(
            changes.select("leaf", "new_leaf").dropna().distinct(), "leaf"
        )
        append_copy = let(
            f"concat(copies, array({struct_of(digest=_hash_children('children'), children='children')}))",
            children=_replace_child(
                "step", f"coalesce({_last_element('copies')}.digest, new_leaf)"
            ),
        )
        copies = f"aggregate(path, cast(array() as {_NODE_ARRAY_TYPE}), (copies, step) -> {append_copy})"
        versions = with_struct_fields(
            self._with_paths(changed_leaves), f"struct({copies})", ["copies"]
        )
        return with_columns(
            versions, new_root=f"coalesce({_last_element('copies')}.digest, new_leaf)"
        )

    def differences(
        self, docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS
    ) -> DataFrame:
        """Diff a copy of the corpus against the manifest, which must have been built from the same ``fields``.

        Each row has a ``source`` and ``doc_id``, and counts the leaves absent from the copy (``n_missing``) and the
        rows absent from the manifest (``n_added``). ``change`` is ``missing``, ``added`` or, if both, ``altered``.
        Every duplicate row counts, and a null id or source is an ordinary key. The result is empty if and only if
        the copy has the manifest's root. Only digests are shuffled, after map-side aggregation of duplicates.
        """
        expected = self.leaves.selectExpr("source", "doc_id", "leaf", "-1 as surplus")
        actual = docs.selectExpr(
            "source", "doc_id", f"{hash_leaf(fields)} as leaf", "1 as surplus"
        )
        net_counts = aggregate_by(
            expected.union(actual), ["source", "doc_id", "leaf"], surplus="sum(surplus)"
        )
        counts = aggregate_by(
            net_counts.where("surplus != 0"),
            ["source", "doc_id"],
            n_missing="sum(greatest(-surplus, 0))",
            n_added="sum(greatest(surplus, 0))",
        )
        return with_columns(
            counts,
            change="if(n_added = 0, 'missing', if(n_missing = 0, 'added', 'altered'))",
        )

    def _with_paths(self, leaves: DataFrame) -> DataFrame:
        return self.shape.with_paths(
            with_columns(leaves, tree="struct(source)"), self.blocks
        ).drop("tree")


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS, shape: TreeShape = TreeShape()
) -> Manifest:
    """Build a manifest with one leaf per row, hashed from ``fields``. Texts are hashed map-side and never shuffled.

    A source's leaves are sorted by doc_id (nulls first), then by digest; duplicate rows are separate leaves. A single
    leaf is its own subroot. Sources are sorted bytewise, nulls first. Null and empty fields hash differently, texts
    are hashed in full, and other columns are ignored. An empty table has no leaves and no root.
    """
    with scratch_tables(docs.sparkSession) as store:
        hashed = repartition_if_small(docs).selectExpr(
            "struct(source) as tree", "doc_id", f"{hash_leaf(fields)} as digest"
        )
        leaves = materialize(
            _assign_positions(store(hashed), ["doc_id", "digest"], store)
        )
        tiers = _build_tiers(leaves, shape, store)

        subroots = shape.tops(tiers[-1]).selectExpr(
            "struct(0 as top) as tree", "tree as source_tree", "digest"
        )
        subroots = store(_assign_positions(subroots, ["source_tree"], store))
        top_tiers = _build_tiers(subroots, shape, store)

        root_block = with_columns(
            top_tiers[-1],
            above=f"cast(array() as {_PROOF_PATH_TYPE})",
            root=f"{_last_element('levels')}[0]",
        )
        source_paths = shape.with_paths(
            subroots, _propagate_proof_paths(root_block, top_tiers[:-1], shape)
        )
        source_paths = source_paths.selectExpr(
            "source_tree as tree", "path as above", "digest as subroot", "root"
        )
        blocks = materialize(
            _propagate_proof_paths(
                tiers[-1].join(source_paths.hint("merge"), "tree"), tiers[:-1], shape
            )
        )
    return Manifest(
        leaves.selectExpr("doc_id", "tree.source", "position", "digest as leaf"),
        blocks,
        shape,
    )


def _build_tiers(nodes: DataFrame, shape: TreeShape, store: Store) -> list[DataFrame]:
    """Build tiers of blocks bottom-up until every tree is reduced to a single block."""
    tiers, (max_width,) = [store(shape.blocks(nodes))], nodes.selectExpr(
        "coalesce(max(width), 0)"
    ).first()
    while max_width > shape.arity ** (shape.height * len(tiers)):
        tiers.append(store(shape.blocks(shape.tops(tiers[-1]))))
    return tiers


def _propagate_proof_paths(
    top_blocks: DataFrame, lower_tiers: Sequence[DataFrame], shape: TreeShape
) -> DataFrame:
    """Propagate the ``above`` path down to the lowest tier. A block is joined only with its children's positions."""
    blocks = top_blocks.drop("width")
    for tier in reversed(lower_tiers):
        paths = shape.with_paths(tier.selectExpr("tree", "block as position"), blocks)
        paths = paths.withColumnsRenamed({"position": "block", "path": "above"})
        blocks = tier.drop("width").join(paths.hint("merge"), ["tree", "block"])
    return blocks


def _assign_positions(
    nodes: DataFrame, sort_columns: Sequence[str], store: Store
) -> DataFrame:
    """Add each node's ``position`` in its ``tree``, and the tree's ``width``.

    Range partitioning spreads a large tree over many partitions. Only its per-partition counts go to a single task.
    """
    sorted_nodes = nodes.orderBy(
        *(F.col(f"tree.{name}") for name in nodes.schema["tree"].dataType.names),
        *sort_columns,
    )
    sorted_nodes = store(
        with_columns(
            sorted_nodes,
            part="spark_partition_id()",
            number="monotonically_increasing_id()",
        )
    )
    offsets = aggregate_by(
        sorted_nodes, ["tree", "part"], first="min(number)", size="count(*)"
    ).selectExpr(
        "tree",
        "part",
        "sum(size) over (partition by tree order by part) - size - first as shift",
        "sum(size) over (partition by tree) as width",
    )
    offsets = store(offsets)
    joined = sorted_nodes.join(
        hint_lookup_join(offsets, estimate_row_equivalents(offsets)), ["tree", "part"]
    )
    return with_columns(joined, position="number + shift").drop(
        "part", "number", "shift"
    )


def _hash_children(children: Sql) -> Sql:
    return f"sha2(concat_ws('', {children}), 256)"


def _replace_child(step: Sql, digest: Sql) -> Sql:
    return f"transform({step}.children, (child, slot) -> if(slot = {step}.slot, {digest}, child))"


def _last_element(values: Sql) -> Sql:
    return f"try_element_at({values}, -1)"
