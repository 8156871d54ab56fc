"""Join per-document results back to a corpus, using a Bloom filter to avoid shuffling unmatched documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import doc_id_column
from footfall.runtime import Store

# Each id hashes to one of this many 64-bit cells and to three bits within it. This bounds the broadcast size.
BLOOM_CELLS = 2**21


class BloomIndexedResults:
    """A materialized table of result ``rows``, one per document key, with a Bloom filter on their ids.

    The filter splits a corpus at scan time into :meth:`suspects`, which must be shuffled to join with the results,
    and :meth:`others`, which have no match. The query plan is the same at any scale. Above roughly 30 million ids
    the false positive rate climbs, which affects performance but not correctness.
    """

    def __init__(self, rows: DataFrame, store: Store):
        stored = store(rows)
        cell, mask = _bloom_cell_and_mask(stored["id"])
        self.rows = stored.hint("merge")
        self._filter = store(
            stored.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
        )

    def suspects(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass the Bloom filter: all that have a result row, plus a few false positives."""
        return self._probe(docs, "left_semi")

    def others(self, docs: DataFrame) -> DataFrame:
        """Return the documents that the Bloom filter rules out."""
        return self._probe(docs, "left_anti")

    def _probe(self, docs: DataFrame, how: str) -> DataFrame:
        cell, mask = _bloom_cell_and_mask(doc_id_column(docs))
        might_contain = (cell == self._filter["cell"]) & (
            self._filter["bits"].bitwiseAND(mask) == mask
        )
        return docs.join(F.broadcast(self._filter), might_contain, how)


def _bloom_cell_and_mask(ids: Column) -> tuple[Column, Column]:
    id_hash = F.xxhash64(ids)
    bit_positions = (
        F.shiftright(id_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(F.shiftright(id_hash, 18), BLOOM_CELLS), reduce(
        Column.bitwiseOR, bit_masks
    )
