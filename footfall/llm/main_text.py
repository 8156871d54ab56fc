"""Extract the main text of a web page with a conditional random field (CRF) over its leaf blocks.

The model is trained on a bounded sample of labelled pages, and then labels every page
in one pass, without a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.batches import add_columns, map_chunks, numbers
from footfall.llm.blocks import (
    RELATIONS,
    extract_block_features,
    compute_block_relations,
    extract_leaf_blocks,
)
from footfall.llm.crf import MAX_ITERATIONS, ChainModel, Examples, fit_crf
from footfall.llm.frames import bounded_sample, repartition_if_small
from footfall.runtime import spread
from footfall.sources.files import HadoopFolder

log = logging.getLogger(__name__)

MAX_TRAINING_PAGES = 1_500
MAX_TRAINING_BLOCKS = 100_000
REGULARIZATION_PENALTY = 1.0
MODEL_FILE = "extractor.json"


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    penalty: float = REGULARIZATION_PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> ChainModel:
    """Train the extractor on pages with their ``html`` and their main ``text`` (one block per line).

    At most ``max_pages`` distinct pages are parsed on the executors, and the model is fitted on at most
    ``max_blocks`` of their blocks. Rows where either column is null are ignored. Failure to
    converge within ``max_iterations`` is logged and recorded in the model.
    """
    sample = spread(
        bounded_sample(labelled_pages.select("html", "text").dropna(), max_pages)
    )
    sample = sample.selectExpr(
        "xxhash64(html, text) as page", "make_valid_utf8(html) as html", "text"
    )
    schema = "page long, step int, label int, relation int, features array<string>"
    steps = (
        map_chunks(sample, _label_blocks, schema, "html")
        .orderBy("page", "step")
        .limit(max_blocks)
        .toArrow()
    )
    feature_lists = steps["features"].combine_chunks()
    features = feature_lists.flatten().dictionary_encode()
    examples = Examples(
        lengths=np.diff(
            np.flatnonzero(numbers(steps, "step") == 0), append=steps.num_rows
        ),
        labels=numbers(steps, "label"),
        relations=numbers(steps, "relation"),
        feature_steps=pc.list_parent_indices(feature_lists).to_numpy(),
        features=features.indices.to_numpy().astype(np.int64),
        names=features.dictionary.to_pylist(),
    )
    model = fit_crf(examples, len(RELATIONS), penalty, max_iterations)
    if not model.converged:
        log.warning("the extractor did not converge in %d iterations", max_iterations)
    return model


def save_extractor(spark: SparkSession, model: ChainModel, folder: str) -> None:
    """Save the model to a folder, which must not already contain one."""
    HadoopFolder(spark, folder).publish(MODEL_FILE, model.to_json())


def load_extractor(spark: SparkSession, folder: str) -> ChainModel:
    return ChainModel.from_json(HadoopFolder(spark, folder).read_text(MODEL_FILE))


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` classified as main text, one per line.

    Character references are decoded and whitespace within a block is collapsed. The text is empty
    for a null page and for a page without main text. Rows are processed independently, including duplicates.
    """

    def extract_batch(batch: pa.RecordBatch) -> Sequence:
        return (
            [
                extract_page_text(html or "", model)
                for html in batch["html"].to_pylist()
            ],
        )

    return add_columns(
        repartition_if_small(pages),
        extract_batch,
        "text string",
        html=F.make_valid_utf8("html"),
    )


def extract_page_text(html: str, model: ChainModel) -> str:
    blocks = extract_leaf_blocks(html)
    labels = model.decode(
        extract_block_features(blocks), compute_block_relations(blocks)
    )
    return "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def _label_blocks(batch: pa.RecordBatch) -> Sequence:
    """Label blocks by aligning them with the reference lines, so a menu entry repeating a heading is not matched."""
    pages, steps, labels, relations, features = columns = [], [], [], [], []
    for row in batch.to_pylist():
        blocks, lines = extract_leaf_blocks(row["html"]), [
            " ".join(line.split()) for line in row["text"].split("\n")
        ]
        non_link_texts = {block.text for block in blocks if block.link_share < 1}
        texts = [
            (
                None
                if block.link_share == 1 and block.text in non_link_texts
                else block.text
            )
            for block in blocks
        ]
        matches = SequenceMatcher(None, texts, lines).get_matching_blocks()
        main_indices = {
            start + offset for start, _, size in matches for offset in range(size)
        }
        pages += [row["page"]] * len(blocks)
        steps += range(len(blocks))
        labels += (int(i in main_indices) for i in range(len(blocks)))
        relations += compute_block_relations(blocks)
        features += map(sorted, extract_block_features(blocks))
    return columns
