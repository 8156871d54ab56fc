"""Training data pipeline: quality filtering, deduplication, decontamination, PII redaction and source mixing.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.curriculum import assign_round_robin_schedules, build_training_mix
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.personal_data import redact
from footfall.llm.quality import drop_low_quality_documents
from footfall.llm.queries import MIX_BUDGET, MIX_EPOCHS, MIX_SCHEDULES, read_table
from footfall.runtime import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    The rules depend only on each row's full text, so duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap in five-word shingles over the full text), keeping the lowest doc_id.

    Null doc_ids sort last. Null and empty texts never match and are kept. Ties between rows with the same id
    and text are broken by the sort order of their JSON-serialized columns.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any word 10-gram of a benchmark item, or the whole item if it is shorter.

    Null and empty texts are kept. Matching depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII anywhere in the text with placeholders.

    All rows are kept, including duplicates, and null and empty texts are unchanged. If an ``n_chars`` column
    exists, it is recomputed for redacted rows.
    """
    redacted = redact(docs.select("text", F.struct("*").alias("row")))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(size(spans) > 0, length(text), row.n_chars)")
        )
    return redacted.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Arrange documents in training order, using each at most twice and without truncation.

    Adds ``epoch`` and ``position``, overwriting any existing columns with those names. Null and empty texts are
    excluded, a null source is treated as its own source, and duplicate rows are queued consecutively.
    """
    return build_training_mix(
        docs, assign_round_robin_schedules(docs, MIX_SCHEDULES), MIX_BUDGET, MIX_EPOCHS
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
