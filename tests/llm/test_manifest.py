import zlib
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from footfall.llm.manifest import (
    LEAF_FIELDS,
    Manifest,
    TreeShape,
    build_manifest,
    compute_root,
    get_proof_siblings,
)
from footfall.llm.queries import tamper_audit
from footfall.runtime import create_local_dataframe
from tests.support.compare import rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_merkle_root_and_proofs(nodes, arity):
    """Return the Merkle root and, for each node, the sibling hashes on its path to the root."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for position, proof in enumerate(proofs):
            group_index, slot = divmod(position // span, arity)
            proof += groups[group_index][:slot] + groups[group_index][slot + 1 :]
        nodes, span = [digest(*group) for group in groups], span * arity
    return nodes[0], proofs


class ReferenceMerkleTree:
    """In-memory reference manifest that computes each version by rebuilding the affected trees from scratch."""

    def __init__(self, docs, arity=3):
        docs = sorted(
            docs,
            key=lambda row: (
                row[1] is not None,
                row[1],
                row[0] is not None,
                row[0],
                leaf_of(row),
            ),
        )
        self.docs = {
            source: list(source_rows)
            for source, source_rows in groupby(docs, lambda row: row[1])
        }
        self.leaves = {
            source: list(map(leaf_of, source_rows))
            for source, source_rows in self.docs.items()
        }
        self.trees = {
            source: compute_merkle_root_and_proofs(leaves, arity)
            for source, leaves in self.leaves.items()
        }
        self.arity = arity

    def proofs(self):
        root, subroot_proofs = compute_merkle_root_and_proofs(
            [subroot for subroot, _ in self.trees.values()], self.arity
        )
        for (source, (subroot, leaf_proofs)), subroot_proof in zip(
            self.trees.items(), subroot_proofs
        ):
            for position, row in enumerate(self.docs[source]):
                yield row[0], source, position, leaf_of(row), subroot, root, tuple(
                    leaf_proofs[position] + subroot_proof
                )

    def root_with(self, source, position, leaf):
        leaves = [
            *self.leaves[source][:position],
            leaf,
            *self.leaves[source][position + 1 :],
        ]
        trees = self.trees | {
            source: compute_merkle_root_and_proofs(leaves, self.arity)
        }
        return compute_merkle_root_and_proofs(
            [subroot for subroot, _ in trees.values()], self.arity
        )[0]


def collect_proofs(manifest):
    columns = (
        "doc_id",
        "source",
        "position",
        "leaf",
        "subroot",
        "root",
        get_proof_siblings("path"),
        compute_root("leaf", "path"),
    )
    proof_rows = manifest.proofs().selectExpr(*columns).collect()
    assert all(row[-1] == row.root for row in proof_rows)
    return Counter((*row[:6], tuple(row[6])) for row in proof_rows)


@pytest.fixture(scope="module")
def docs():
    """Return rows covering source sizes around each block size, one large source, and edge cases."""
    sizes = {
        "large": 250,
        "é": 1,
        "😀": 2,
        "￮": 3,
        "a": 4,
        "B": 8,
        "": 9,
        "c": 10,
        "d": 16,
        "e": 17,
        "f": 81,
        "g": 82,
    }
    regular_rows = [
        (7 * n - 50, source, "en", n, f"text {n}")
        for source, size in sizes.items()
        for n in range(size)
    ]
    edge_case_rows = [
        (None,) * 5,
        (None, None, "", 0, ""),
        (1, None, "-", -1, "é\n" * 200_000),
        (1, None, None, -1, "other"),
    ]
    return [*regular_rows, *edge_case_rows, *edge_case_rows[-1:] * 2]


@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(2, 3)])
def test_proofs_and_versions_match_reference_tree(spark, docs, shape, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conflicting_columns_df = create_local_dataframe(spark, docs, SCHEMA).selectExpr(
        "*", "1 as leaf", "2 as tree", "3 as position"
    )
    manifest = build_manifest(conflicting_columns_df, shape=shape)
    reference = ReferenceMerkleTree(docs, shape.arity)
    assert collect_proofs(manifest) == Counter(reference.proofs())
    assert (
        manifest.blocks.selectExpr("max(size(levels[0]))").first()[0]
        == shape.arity**shape.height
    )

    changes = [
        (leaf_of(row), digest(word))
        for row in docs[::-5]
        for word in ("one", "two", "two")
    ]
    changes = create_local_dataframe(
        spark,
        [*changes, ("unknown", "x"), (changes[0][0], None)],
        "leaf string, new_leaf string",
    )
    versions = manifest.versions(changes).collect()
    assert len(versions) == 2 * sum(row in docs[::-5] for row in docs)
    for version in versions:
        assert (
            version.new_root
            == reference.root_with(version.source, version.position, version.new_leaf)
            != version.root
        )
        child_hash = version.new_leaf
        for copied_node, step in zip(version.copies, version.path, strict=True):
            assert [
                (i, new)
                for i, (new, old) in enumerate(zip(copied_node.children, step.children))
                if new != old
            ] == [(step.slot, child_hash)]
            assert (child_hash := copied_node.digest) == digest(*copied_node.children)


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, docs, tmp_path):
    build_manifest(create_local_dataframe(spark, docs[:1], SCHEMA)).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    assert (manifest.root(), manifest.shape) == (leaf_of(docs[0]), TreeShape())
    assert collect_proofs(manifest) == Counter(ReferenceMerkleTree(docs[:1]).proofs())
    versions = manifest.versions(manifest.leaves.selectExpr("leaf", "'x' as new_leaf"))
    assert rows(versions.select("copies", "new_root")) == [([], "x")]
    empty_manifest = build_manifest(create_local_dataframe(spark, [], SCHEMA))
    assert (empty_manifest.root(), empty_manifest.proofs().count()) == (None, 0)


def test_tamper_audit_fails_only_texts_with_newlines_removed(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=list(LEAF_FIELDS))
    reference = ReferenceMerkleTree(tuple(row.values()) for row in table.to_pylist())
    expected = []
    for doc_id, source, position, leaf, subroot, root, proof in reference.proofs():
        *fields, text = reference.docs[source][position]
        audited_text = (
            text
            if zlib.crc32(str(doc_id).encode()) % 2
            else text and text.replace("\n", "")
        )
        recomputed_root = reference.root_with(
            source, position, leaf_of([*fields, audited_text])
        )
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                digest(*proof),
                recomputed_root,
                audited_text == text,
            )
        )
    assert rows(tamper_audit(spark, small_dir)) == sorted(expected)
    assert {row[-1] for row in expected} == {True, False}


def test_differences_reports_missing_altered_and_added_rows(spark):
    unchanged = [
        (1, "a", "en", 1, "x"),
        (None, None, None, None, None),
        (2, "a", "en", 10**6, "long " * 200_000),
    ]
    duplicate = (3, "b", "en", 1, "y")
    before = [
        *unchanged,
        duplicate,
        duplicate,
        (4, "b", "en", 0, ""),
        (5, "b", "en", 1, "z"),
    ]
    after = [
        *unchanged,
        duplicate,
        (4, "b", "en", 0, None),
        (5, None, "en", 1, "z"),
        (None, None, None, None, "new"),
    ]
    docs, modified_docs = (
        create_local_dataframe(spark, data, SCHEMA).selectExpr("*", "7 as leaf")
        for data in (before, after)
    )
    manifest = build_manifest(docs)
    assert manifest.differences(docs).collect() == []
    assert set(map(tuple, manifest.differences(modified_docs).collect())) == {
        ("b", 3, 1, 0, "missing"),
        ("b", 4, 1, 1, "altered"),
        ("b", 5, 1, 0, "missing"),
        (None, 5, 0, 1, "added"),
        (None, None, 0, 1, "added"),
    }
    assert sum(
        row.n_missing for row in manifest.differences(docs.limit(0)).collect()
    ) == len(before)
