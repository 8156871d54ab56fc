"""Panel data partitioned by entity, and the Spark jobs that run over it."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain, groupby, islice, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.estimation.model import Factor, Lookup, Model
from footfall.estimation.statistics import PartialAggregate
from footfall.estimation.sums import (
    NO_LEVEL,
    SYMMETRIC_SUMS,
    Block,
    Design,
    DesignRows,
    Sums,
    LookupTable,
    merge_sums,
)
from footfall.estimation.triangles import (
    QRFactor,
    sum_arrays_by_key,
    matrix_to_list_array,
    compute_qr_factors,
)
from footfall.functions.literals import Sql, literal, alias_expressions
from footfall.operators.relational import aggregate_by
from footfall.runtime import configured, register_pickle_by_value

logger = logging.getLogger(__name__)

# A model's Hessian is dense in its time levels and terms. At this many columns or more, log a memory warning.
WIDE_MODEL_COLUMNS = 5_000
# Approximate number of Hessian-sized matrices that a task, or the driver, holds at once.
MAX_MATRICES_IN_MEMORY = 6
# Above this many levels in total, clusters are identified by hash on the executors, not collected to the driver.
LISTED_LEVELS = 5_000

# Stratum key of an unstratified panel.
DEFAULT_STRATUM = ""

ROWS_PER_BLOCK = 30_000
ROWS_PER_PARTITION = 1_000_000
# Each serialized block is a multi-megabyte row. Limit Arrow batches to one or two, not most of a partition.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}

# Sums are shuffled in slices of this many elements, so a wide model is aggregated by many reducers.
CELLS_PER_SLICE = 8192
# If the partial sums of all partitions total at most this many elements, collect them without a shuffle.
MAX_UNREDUCED_CELLS = 1_000_000


class BlockRequest(NamedTuple):
    """A ``compute`` function to apply to every block of one ``stratum``."""

    stratum: str
    compute: Callable[[Block], Sums | tuple[np.ndarray, np.ndarray]]


class EntityPanel:
    """The variables of a set of models, partitioned by entity and cached as numeric blocks.

    ``df`` is read more than once, so it should be materialized. It must be a panel: all rows of an entity go to
    one task, which is safe because there is at most one per period. Use this class as a context manager to
    unpersist the cache on exit. The cache keeps its lineage, so Spark recomputes the blocks of a lost executor.

    ``stratum`` is a non-null string expression that splits the rows into separate panels. No block spans two
    strata. Rows are range-partitioned by stratum and entity, so a large stratum is spread across many tasks,
    while a small one returns its sums from only one or two.
    """

    def __init__(
        self,
        df: DataFrame,
        entity: str,
        models: Iterable[Model],
        partitions: int | None = None,
        stratum: Sql | None = None,
    ):
        models = list(models)
        self._df = df.where(F.col(entity).isNotNull())
        self._entity = entity
        self._stratum = stratum
        numeric_exprs = [expr for model in models for expr in model.numbers]
        # Always hash clusters when stratified: a stratum may contain few of them and must not return scores for the rest.
        collected = None if stratum else self._find_levels(models, LISTED_LEVELS)
        self.hashes_clusters = collected is None
        if self.hashes_clusters:
            numeric_exprs += [
                hash_part
                for model in models
                for hash_part in _split_level_hash(model.cluster)
            ]
        self._numbers = list(dict.fromkeys(numeric_exprs))
        row_count, levels = collected or self._find_levels(
            list(map(_with_pooled_clusters, models))
        )
        self.levels = {
            factor: list(hash_by_level)
            for factor, hash_by_level in zip(self._factors, levels)
        }
        hashes = [list(hash_by_level.values()) for hash_by_level in levels]
        self._to_block = partial(_to_block, numbers=len(self._numbers), hashes=hashes)
        self._unpack = partial(
            _unpack, numbers=len(self._numbers), factors=len(self._factors)
        )
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        self._partitions = partitions or max(
            parallelism, math.ceil(row_count / ROWS_PER_PARTITION)
        )
        block_schema = "stratum string, entity binary, numbers binary, codes binary"
        self._blocks = self._sorted_rows().mapInArrow(
            partial(_serialize_blocks, to_block=self._to_block), block_schema
        )

    def __enter__(self) -> EntityPanel:
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def design(self, model: Model) -> Design:
        """Build a model's design matrix layout: time levels first, then its terms in order."""
        factor_index = self._factors.index
        cluster_key = ()
        if self.hashes_clusters:
            cluster_key = tuple(
                map(self._numbers.index, _split_level_hash(model.cluster))
            )
            model = _with_pooled_clusters(model)
        regressors, indicators, width = {}, {}, 0
        for term in (model.time, *model.named_terms):
            if isinstance(term, Factor):
                if self.levels[term] or not indicators:
                    indicators[width] = factor_index(term)
                width += len(self.levels[term])
            else:
                is_stored = not isinstance(term, Lookup)
                regressors[width] = (
                    self._numbers.index(term.expression)
                    if is_stored
                    else self._table(term)
                )
                width += 1
        if width >= WIDE_MODEL_COLUMNS:
            gigabytes = MAX_MATRICES_IN_MEMORY * 8 * width**2 / 1e9
            logger.warning(
                "the model of %s has %d columns and needs %.1f GB per task",
                model.outcome,
                width,
                gigabytes,
            )
        return Design(
            family=model.family,
            outcome=self._numbers.index(model.outcome),
            weight=self._numbers.index(model.row_weight),
            time=factor_index(model.time),
            cluster=factor_index(model.cluster),
            screens=tuple(map(factor_index, model.screens)),
            regressors=regressors,
            indicators=indicators,
            width=width,
            level_counts=tuple(map(len, self.levels.values())),
            cluster_key=cluster_key,
            statistics=model.statistics,
            statistic_columns={
                column: self._numbers.index(column)
                for column in model.statistic_columns
            },
        )

    def add_up(self, requests: Sequence[BlockRequest]) -> list[Sums]:
        """Apply every request to the blocks of its stratum in one pass, and return each request's totals."""
        # Evaluate each request on an empty block to get zero totals with the right shapes.
        empty_block = self._unpack(b"", b"", b"")
        templates = [request.compute(empty_block) for request in requests]
        totals = [
            {name: _zero_accumulator(name, cells) for name, cells in sums.items()}
            for sums in templates
        ]
        slices_df = self._blocks_for(requests).mapInArrow(
            partial(_partition_sums, requests=requests, unpack=self._unpack),
            "request int, name string, start int, cells array<double>",
        )
        cell_count = sum(np.size(cells) for sums in totals for cells in sums.values())
        n_strata = len({request.stratum for request in requests})
        if (
            cell_count * (self._partitions + n_strata - 1) / n_strata
            > MAX_UNREDUCED_CELLS
        ):
            slices_df = sum_arrays_by_key(slices_df, "request", "name", "start")
        with configured(slices_df.sparkSession, SMALL_ARROW_BATCH_CONF):
            collected = slices_df.toArrow()
        for request, name, start, cells in zip(*collected.columns):
            sums, name, values = (
                totals[request.as_py()],
                name.as_py(),
                cells.values.to_numpy(),
            )
            if isinstance(sums[name], PartialAggregate):
                sums[name] = sums[name].with_cells(values)
            else:
                sums[name][start.as_py() :][: len(values)] += values
        return [
            {
                name: _unflatten_sum(name, cells, template[name])
                for name, cells in sums.items()
            }
            for sums, template in zip(totals, templates)
        ]

    def condense_clusters(self, requests: Sequence[BlockRequest]) -> list[QRFactor]:
        """Sum each request's scores by cluster hash, in one pass on the executors.

        Every request must produce at least one score. Its result holds the cluster count and a QR factor that
        gives the cross-products of the summed scores.
        """
        scores_df = self._blocks_for(requests).mapInArrow(
            partial(_compute_keyed_scores, requests=requests, unpack=self._unpack),
            "matrix int, cluster long, cells array<double>",
        )
        with configured(scores_df.sparkSession, SMALL_ARROW_BATCH_CONF):
            qr_factors = compute_qr_factors(
                sum_arrays_by_key(scores_df, "matrix", "cluster")
            )
        return [qr_factors[request_idx] for request_idx in range(len(requests))]

    def per_stratum(
        self,
        reduce_blocks: Callable[[Iterator[Block]], bytes],
        name: str,
        keep: Sequence[str],
        most: int | None = None,
    ) -> DataFrame:
        """Reduce the blocks of each partition and stratum to one row, with the result in column ``name``.

        The ``keep`` columns come from the first input row. If ``most`` is set, each output row covers at most
        that many blocks, and any remaining blocks produce additional rows.
        """
        schema = StructType([self._df.schema[column] for column in keep]).add(
            name, "binary"
        )
        reduce_fn = partial(
            _reduce_strata,
            reduce_blocks=reduce_blocks,
            name=name,
            keep=keep,
            to_block=self._to_block,
            most=most,
        )
        return self._sorted_rows(*keep).mapInArrow(reduce_fn, schema)

    def score(
        self,
        fits: Sequence[tuple[Design, np.ndarray | None, float]],
        keep: Sequence[str],
    ) -> DataFrame:
        """Score the rows used by each (design, coefficients, theta), returning ``keep``, ``model`` and ``fitted``."""
        schema = (
            StructType([self._df.schema[name] for name in keep])
            .add("model", "integer")
            .add("fitted", "double")
        )
        score_fn = partial(
            _score_batches, fits=fits, keep=keep, to_block=self._to_block
        )
        return self._sorted_rows(*keep).mapInArrow(score_fn, schema)

    def _blocks_for(self, requests: Sequence[BlockRequest]) -> DataFrame:
        strata = [request.stratum for request in requests]
        return (
            self._blocks.where(F.col("stratum").between(min(strata), max(strata)))
            if self._stratum
            else self._blocks
        )

    def _table(self, term: Lookup) -> LookupTable:
        axes = [[value for (value,) in self.levels[factor]] for factor in term.factors]
        cells = np.array([term.value(*key) for key in product(*axes)], float).reshape(
            tuple(map(len, axes))
        )
        return LookupTable(
            tuple(map(self._factors.index, term.factors)),
            np.pad(cells, (0, 1), constant_values=np.nan),
        )

    def _labels(self) -> dict[str, Sql]:
        """Map each factor's alias to a struct expression for the row's level, built from the ``_parts`` columns."""
        alias_by_expr = {expression: alias for alias, expression in self._parts.items()}
        labels = {}
        for factor_idx, factor in enumerate(self._factors):
            values = [alias_by_expr[column] for column in factor.columns]
            has_level = " and ".join(
                [
                    alias_by_expr[factor.where],
                    *(f"{value} is not null" for value in values),
                ]
            )
            labels[f"_factor{factor_idx}"] = (
                f"if({has_level}, struct({', '.join(values)}), null)"
            )
        return labels

    def _find_levels(
        self, models: Sequence[Model], most: int | None = None
    ) -> tuple[int, list[dict[tuple, int]]] | None:
        """Return the row count and each factor's sorted levels with their hashes, or None if over ``most`` levels."""
        self._factors = list(
            dict.fromkeys(factor for model in models for factor in model.factors)
        )
        factor_exprs = dict.fromkeys(
            expr for factor in self._factors for expr in (factor.where, *factor.columns)
        )
        self._parts = {
            f"_part{i}": expression for i, expression in enumerate(factor_exprs)
        }
        labels = self._labels()
        # There are few distinct level combinations, so pre-aggregate before the grouping sets expand rows per factor.
        combinations_df = aggregate_by(
            self._df.selectExpr(alias_expressions(self._parts)),
            list(self._parts),
            size="count(*)",
        )
        groups = (
            combinations_df.selectExpr("size", *alias_expressions(labels))
            .groupingSets([[name] for name in labels], *labels)
            .agg(F.sum("size").alias("size"))
            .withColumn("hash", F.xxhash64(*labels))
        )
        groups = groups.collect() if most is None else groups.take(most + 1)
        if most is not None and len(groups) > most:
            return None
        levels = [
            dict(sorted((tuple(row[name]), row["hash"]) for row in groups if row[name]))
            for name in labels
        ]
        if any(
            len(set(hash_by_level.values())) < len(hash_by_level)
            for hash_by_level in levels
        ):
            raise ValueError("two levels of a factor have the same hash")
        return sum(row["size"] for row in groups) // len(labels), levels

    def _sorted_rows(self, *keep: str) -> DataFrame:
        projected_df = self._df.selectExpr(
            "*", *alias_expressions(self._parts)
        ).selectExpr(
            *(f"`{name}`" for name in keep),
            f"{self._stratum or literal(DEFAULT_STRATUM)} as _stratum",
            f"`{self._entity}` as _entity",
            *(
                f"cast({expr} as double) as _number{i}"
                for i, expr in enumerate(self._numbers)
            ),
            *(
                f"nvl2({label}, xxhash64({label}), null) as {name}"
                for name, label in self._labels().items()
            ),
        )
        if self._stratum:
            sort_keys = "_stratum", "_entity"
            return projected_df.repartitionByRange(
                self._partitions, *sort_keys
            ).sortWithinPartitions(*sort_keys)
        return projected_df.repartition(
            self._partitions, "_entity"
        ).sortWithinPartitions("_entity")


def _split_level_hash(factor: Factor) -> tuple[Sql, Sql]:
    """Split a level's hash into its high and low 32 bits, each exactly representable as a double."""
    hash_expr = f"xxhash64({', '.join(factor.columns)})"
    return f"shiftright({hash_expr}, 32)", f"{hash_expr} & {2**32 - 1}"


def _with_pooled_clusters(model: Model) -> Model:
    """Return a copy of the model with all clusters pooled into a single level."""
    return replace(
        model, cluster=Factor(model.cluster.name, ("'any'",), model.cluster.has_level)
    )


def _group_by_stratum(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.Table]]]:
    """Group sorted batches by stratum, yielding each stratum with its tables from :func:`_rebatch_by_entity`."""

    def split_by_stratum() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                [0, *pc.run_end_encode(batch["_stratum"]).run_ends.to_pylist()]
            ):
                yield batch.slice(start, stop - start)

    for stratum, stratum_batches in groupby(
        split_by_stratum(), lambda batch: batch["_stratum"][0].as_py()
    ):
        yield stratum, _rebatch_by_entity(stratum_batches)


def _rebatch_by_entity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of about ``ROWS_PER_BLOCK`` rows without splitting an entity."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= ROWS_PER_BLOCK:
            table = pa.Table.from_batches(pending)
            last_entity_start = pc.index(table["_entity"], table["_entity"][-1]).as_py()
            pending = table.slice(last_entity_start).to_batches()
            if last_entity_start:
                yield table.slice(0, last_entity_start)
    if pending:
        yield pa.Table.from_batches(pending)


def _to_block(table: pa.Table, numbers: int, hashes: list[list[int]]) -> Block:
    codes = (
        pc.index_in(table[f"_factor{i}"], pa.array(level_hashes, pa.int64()))
        .fill_null(NO_LEVEL)
        .to_numpy()
        for i, level_hashes in enumerate(hashes)
    )
    return Block(
        entity=table["_entity"].combine_chunks().dictionary_encode().indices.to_numpy(),
        numbers=np.stack([table[f"_number{i}"].to_numpy() for i in range(numbers)]),
        codes=np.stack(list(codes)),
    )


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], to_block: Callable
) -> Iterator[pa.RecordBatch]:
    """Serialize each block to raw bytes, so later passes avoid row conversion between the JVM and Python."""
    for stratum, tables in _group_by_stratum(batches):
        for table in tables:
            serialized = {
                name: [values.tobytes()]
                for name, values in vars(to_block(table)).items()
            }
            yield pa.record_batch({"stratum": [stratum], **serialized})


def _unpack(
    entity_bytes, number_bytes, code_bytes, numbers: int, factors: int
) -> Block:
    entity = np.frombuffer(entity_bytes, np.int32)
    return Block(
        entity=entity,
        numbers=np.frombuffer(number_bytes, np.float64).reshape(numbers, len(entity)),
        codes=np.frombuffer(code_bytes, np.int32).reshape(factors, len(entity)),
    )


def _evaluate_requests(
    batches: Iterator[pa.RecordBatch],
    requests: Sequence[BlockRequest],
    unpack: Callable,
) -> Iterator[tuple]:
    """Evaluate each block against the requests for its stratum, yielding (request index, result) pairs."""
    requests_by_stratum = defaultdict(list)
    for request_idx, (stratum, compute) in enumerate(requests):
        requests_by_stratum[stratum].append((request_idx, compute))
    for batch in batches:
        for stratum, *serialized in zip(*batch.columns):
            block = unpack(*(value.as_buffer() for value in serialized))
            for request_idx, compute in requests_by_stratum[stratum.as_py()]:
                yield request_idx, compute(block)


def _flatten_sum(name: str, cells: np.ndarray) -> np.ndarray:
    """Flatten a sum for transfer, keeping only the lower triangle of a symmetric matrix."""
    return (
        cells[np.tri(len(cells), dtype=bool)]
        if name in SYMMETRIC_SUMS
        else np.ravel(cells)
    )


def _zero_accumulator(
    name: str, template: np.ndarray | PartialAggregate
) -> np.ndarray | PartialAggregate:
    return (
        template
        if isinstance(template, PartialAggregate)
        else _flatten_sum(name, np.zeros(np.shape(template)))
    )


def _unflatten_sum(
    name: str,
    cells: np.ndarray | PartialAggregate,
    template: np.ndarray | PartialAggregate,
) -> np.ndarray | PartialAggregate:
    if name not in SYMMETRIC_SUMS:
        return (
            cells
            if isinstance(cells, PartialAggregate)
            else cells.reshape(np.shape(template))
        )
    matrix = np.empty(template.shape)
    is_lower = np.tri(len(template), dtype=bool)
    matrix[is_lower] = matrix.T[is_lower] = cells
    return matrix


def _compute_keyed_scores(
    batches: Iterator[pa.RecordBatch],
    requests: Sequence[BlockRequest],
    unpack: Callable,
) -> Iterator[pa.RecordBatch]:
    for request_idx, (clusters, scores) in _evaluate_requests(
        batches, requests, unpack
    ):
        matrix_ids = np.full(len(clusters), request_idx, np.int32)
        yield pa.record_batch(
            {
                "matrix": matrix_ids,
                "cluster": clusters,
                "cells": matrix_to_list_array(scores),
            }
        )


def _partition_sums(
    batches: Iterator[pa.RecordBatch],
    requests: Sequence[BlockRequest],
    unpack: Callable,
) -> Iterator[pa.RecordBatch]:
    results = _evaluate_requests(batches, requests, unpack)
    # A step that overshoots may overflow. Its likelihood is then non-finite, so the line search rejects it.
    with np.errstate(all="ignore"):
        totals = merge_sums(
            {(request_idx, name): cells for name, cells in sums.items()}
            for request_idx, sums in results
        )
    slices = [
        (request_idx, name, *chunk)
        for (request_idx, name), cells in totals.items()
        for chunk in _split_into_slices(name, cells)
    ]
    if slices:
        fields = {
            "request": pa.int32(),
            "name": pa.utf8(),
            "start": pa.int32(),
            "cells": pa.list_(pa.float64()),
        }
        yield pa.record_batch(
            [list(column) for column in zip(*slices)], schema=pa.schema(fields)
        )


def _split_into_slices(
    name: str, total: np.ndarray | PartialAggregate
) -> list[tuple[int, np.ndarray]]:
    """Split a sum into (start offset, values) slices, skipping those that are all zero.

    A partial aggregate is not split. It uses the partition ID as its offset, so Spark never sums it with another.
    """
    if isinstance(total, PartialAggregate):
        return (
            []
            if total.cells is None
            else [(TaskContext.get().partitionId(), total.cells)]
        )
    cells = _flatten_sum(name, total)
    slices = (
        (start, cells[start : start + CELLS_PER_SLICE])
        for start in range(0, len(cells), CELLS_PER_SLICE)
    )
    return [(start, values) for start, values in slices if values.any()]


def _reduce_strata(
    batches: Iterator[pa.RecordBatch],
    reduce_blocks: Callable,
    name: str,
    keep: Sequence[str],
    to_block: Callable,
    most: int | None,
) -> Iterator[pa.RecordBatch]:
    for _, tables in _group_by_stratum(batches):
        for first_table in tables:
            reduced = reduce_blocks(
                map(to_block, islice(chain([first_table], tables), most))
            )
            yield from first_table.select(list(keep)).slice(0, 1).append_column(
                name, [[reduced]]
            ).to_batches()


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    fits: Sequence[tuple],
    keep: Sequence[str],
    to_block: Callable,
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_entity(batches):
        block = to_block(table)
        for model_idx, (design, coefficients, theta) in enumerate(fits):
            rows = DesignRows(block, design)
            fitted = pa.nulls(len(rows.y), pa.float64())
            if coefficients is not None:
                fitted = pa.array(
                    design.family.mean(rows.predictor(coefficients, theta)[0])
                )
            used_rows = table.select(list(keep)).take(rows.positions)
            model_ids = pa.array(np.full(len(rows.y), model_idx, np.int32))
            yield from used_rows.append_column("model", model_ids).append_column(
                "fitted", fitted
            ).to_batches()


register_pickle_by_value(__name__)
