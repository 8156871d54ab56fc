"""End-to-end queries built on the operators. Each takes a SparkSession and the folder containing ``<table>.parquet``."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.literals import Sql, is_in
from footfall.llm import manifest, quality
from footfall.llm.credentials import find_secrets
from footfall.llm.curriculum import assign_round_robin_schedules, plan_mix
from footfall.llm.decontamination import find_contamination
from footfall.llm.language import identify_languages, train_language_model
from footfall.llm.lattice import Vocabulary
from footfall.llm.main_text import extract_main_text, train_extractor
from footfall.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from footfall.llm.personal_data import find_personal_data
from footfall.llm.repeats import remove_repeated_passages
from footfall.llm.search import build_index, search
from footfall.llm.tool_calls import link_tool_calls
from footfall.llm.web_archives import build_derivatives, read_archives
from footfall.operators.relational import with_columns
from footfall.runtime import materialize
from footfall.sources.files import HadoopFolder

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Source weights at the start, middle and end of training, averaging 5, 2 and 1: high weights decay, low ones ramp up.
MIX_SCHEDULES = ((7, 5, 3), (1, 3, 1), (0, 1, 2))
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
# High-confidence PII kinds that are reported regardless of context.
CORE_PII_KINDS = ("email", "ip", "card", "phone")
CORE_SECRET_KINDS = ("assign", "access", "hex")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of email, IP address, card and phone spans, plus all detected spans."""
    return _build_span_report(
        find_personal_data(read_table(spark, folder, "documents")), CORE_PII_KINDS
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of secret assignments, access keys and hex strings, plus all spans."""
    return _build_span_report(
        find_secrets(read_table(spark, folder, "documents")), CORE_SECRET_KINDS
    )


def curriculum_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation and positions in a mix 1.5 times the corpus size, ordered by first use."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(
        docs,
        assign_round_robin_schedules(docs, MIX_SCHEDULES),
        MIX_BUDGET,
        MIX_EPOCHS,
        keep=["doc_id"],
    )
    return plan.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def document_languages(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Predict the language of every document, excluding the 25% marked ``held_out`` from model training.

    The vocabulary is read from ``tokenizer_folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    if not (tokenizer_folder := tokenizer_folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"set TOKENIZER_DIR, or pass tokenizer_folder, to the folder that holds {VOCABULARY_FILE}"
        )
    vocabulary = Vocabulary.from_rank_file(Path(tokenizer_folder, VOCABULARY_FILE))
    docs = with_columns(
        read_table(spark, folder, "documents"),
        held_out="crc32(string(doc_id)) % 4 <=> 2",
    )
    model = train_language_model(docs.where("not held_out"), vocabulary)
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repeated passages of 50 or more words, and its text with later occurrences removed."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_repeated_words > 0 as has_repeats",
        *(
            "n_repeated_words",
            "n_removed_words",
            "repeated_spans",
            "removed_spans",
            "text",
        ),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return five quality metrics per document, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = quality.evaluate_quality(
        read_table(spark, folder, "documents"), report=metrics
    )
    base_failed = f"({quality.TOO_SHORT.rejects}) or ({quality.REPETITIVE.rejects}) as base_failed"
    return evaluated_df.selectExpr("doc_id", *metrics, base_failed, "kept")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words per document covered by benchmark 10-grams, and a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% similarity of 3-word shingles and flag each cluster's representative."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def tamper_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether it still verifies after simulated tampering.

    The simulation mimics a faulty copy by stripping line feeds from half of the texts, selected by doc_id hash.
    """
    docs = read_table(spark, folder, "documents")
    tree = manifest.build_manifest(docs)
    fields = manifest.LEAF_FIELDS
    tampered_leaf = manifest.hash_leaf(
        [r"replace(text, '\n')" if field == "text" else field for field in fields]
    )
    changes_df = with_columns(
        docs.where("crc32(string(doc_id)) % 2 = 0"),
        leaf=manifest.hash_leaf(),
        new_leaf=tampered_leaf,
    )
    versions_df = tree.versions(changes_df).selectExpr(
        "struct(source, position) as place", "new_root"
    )
    proofs_df = tree.proofs().selectExpr(
        *("struct(source, position) as place", "doc_id", "leaf", "subroot", "root"),
        f"sha2(concat_ws('', {manifest.get_proof_siblings('path')}), 256) as proof_sha256",
        f"{manifest.compute_root('leaf', 'path')} as folded_root",
    )
    audit_df = with_columns(
        proofs_df.join(versions_df.hint("merge"), "place", "left"),
        folded_root="nvl(new_root, folded_root)",
    )
    return with_columns(audit_df, verified="folded_root = root").drop(
        "place", "new_root"
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    index = materialize(build_index(read_table(spark, folder, "documents")))
    items = read_table(spark, folder, "benchmark").distinct()
    return search(index, items).select("item_id", "rank", "doc_id", "score")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Build transcripts from ``chat_log``, validating tool calls against the schemas keyed by name in ``tools.json``."""
    tool_schemas = json.loads(HadoopFolder(spark, folder).read_text("tools.json"))
    return link_tool_calls(read_table(spark, folder, "chat_log"), tool_schemas)


def page_articles(
    spark: SparkSession, folder: str, training_df: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of ``pages`` with a model trained on ``training_df`` (default: the ``labelled_pages`` table)."""
    model = train_extractor(
        read_table(spark, folder, "labelled_pages")
        if training_df is None
        else training_df
    )
    extracted_df = extract_main_text(read_table(spark, folder, "pages"), model)
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars"
    )


def derive_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Build metadata and plain-text records for every response in a folder of WARC files."""
    return build_derivatives(read_archives(spark, folder))


def _build_span_report(spans_df: DataFrame, core_kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: Sql) -> Sql:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.stop)), ',')"

    core_spans = f"filter(spans, span -> {is_in('span.kind', core_kinds)})"
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) as n_{kind}"
            for kind in core_kinds
        ),
        f"sha2({serialize_spans(core_spans)}, 256) as base_sha256",
        f"{serialize_spans('spans')} as spans",
    )
