"""Computations on row blocks and level shards for fitting models with several high-dimensional fixed effects.

The *columns* are the terms followed by the working residual. For each level, a shard stores its ``effects``, its
``projections`` (its coefficient when each column is regressed on all the fixed effects), and the conjugate
gradient state used to solve for them: ``residuals``, ``directions`` and ``products``. One set of fixed effects is
not sharded: each of its groups, called entities here, lies within a single block and is solved there exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from footfall.estimation.exchange import Arrays, serialize_block
from footfall.estimation.families import Family
from footfall.estimation.statistics import (
    FittedBlock,
    PartialAggregate,
    Statistic,
    get_required_expressions,
)
from footfall.estimation.sums import Sums, find_run_starts
from footfall.estimation.triangles import matrix_to_list_array, list_array_to_matrix
from footfall.runtime import register_pickle_by_value


def make_block(
    batches: Iterator[pa.RecordBatch], family: Family, has_entities: bool
) -> Iterator[pa.RecordBatch]:
    """Convert a partition sorted by entity into one block, dropping entities whose effect is infinite."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    if has_entities:
        entity_codes = (
            table["entity"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        positive_counts = np.bincount(entity_codes, table["y"].to_numpy() > 0)
        table = table.filter(
            family.has_finite_effect(np.bincount(entity_codes), positive_counts)[
                entity_codes
            ]
        )
    if table.num_rows:
        levels, codes = np.unique(
            list_array_to_matrix(table["levels"]).view(np.uint64).T, return_inverse=True
        )
        block = {
            name: table[name].to_numpy()
            for name in ("y", "weight", "cluster", *["entity"] * has_entities)
        }
        block |= {
            "x": list_array_to_matrix(table["x"]).T.copy(),
            "levels": levels,
            "codes": codes.astype(np.int32),
        }
        block["read"] = list_array_to_matrix(table["read"]).T.copy()
        if has_entities:
            # Subtract each entity's first row to improve precision. The entity effects absorb the shift.
            starts = find_run_starts(block["entity"])
            block["x"] -= np.repeat(
                block["x"][:, starts], np.diff(starts, append=table.num_rows), axis=1
            )
        yield serialize_block(TaskContext.get().partitionId(), block)


class _ProjectionRows:
    """A block evaluated at the given coefficients, excluding rows of levels whose effect is infinite.

    ``sent`` has one row per level: its effect, followed by one value per column. Summing those values over a
    data row's levels gives its ``spread``.
    """

    def __init__(
        self,
        block: Arrays,
        sent: np.ndarray | None,
        family: Family,
        coefficients: np.ndarray,
    ):
        sent = (
            np.zeros((len(block["levels"]), len(coefficients) + 2))
            if sent is None
            else sent
        )
        is_dropped = np.isneginf(sent[:, 0])
        row_mask = (
            ~is_dropped[block["codes"]].any(axis=0) if is_dropped.any() else slice(None)
        )
        self.y, self.weight, self.cluster = (
            block[name][row_mask] for name in ("y", "weight", "cluster")
        )
        self.x = block["x"][:, row_mask]
        self.codes = block["codes"][:, row_mask]
        self.level_count = len(sent)
        self.starts = (
            find_run_starts(block["entity"][row_mask]) if "entity" in block else None
        )
        self.positions = row_mask

        row_totals = np.zeros((sent.shape[1], len(self.y)))
        level_values = sent.T.copy()
        for codes in self.codes:
            row_totals += level_values.take(codes, axis=1)
        self.eta = row_totals[0] + coefficients @ self.x
        self.spread = row_totals[1:]
        if self.starts is not None:
            self.eta += self._per_row(family.entity_effects(self, self.eta))
        self.score, self.curvature = (
            self.weight * values
            for values in family.derivatives(self.y, self.eta, None)
        )

    def entity_mean(
        self, values: np.ndarray, weight: np.ndarray | None = None
    ) -> np.ndarray:
        weight = self.weight if weight is None else weight
        return np.add.reduceat(weight * values, self.starts, axis=-1) / np.add.reduceat(
            weight, self.starts
        )

    def centred(self, columns: np.ndarray) -> np.ndarray:
        """Demean each column within entities, weighting by curvature."""
        return (
            columns
            if self.starts is None
            else columns - self._per_row(self.entity_mean(columns, self.curvature))
        )

    def level_sums(self, *columns: np.ndarray) -> np.ndarray:
        sums = np.zeros((self.level_count, len(columns)))
        for codes in self.codes:
            sums += np.column_stack(
                [np.bincount(codes, column, self.level_count) for column in columns]
            )
        return sums

    def _per_row(self, entity_values: np.ndarray) -> np.ndarray:
        return np.repeat(
            entity_values, np.diff(self.starts, append=len(self.y)), axis=-1
        )


def send_projections(shard: Arrays) -> np.ndarray:
    return np.column_stack([shard["effects"], shard["projections"]])


def send_directions(shard: Arrays) -> np.ndarray:
    return np.column_stack([shard["effects"], shard["directions"]])


def list_levels(block: Arrays, sent: None) -> tuple[np.ndarray, Sums]:
    """One-hot encode the set of fixed effects that each level belongs to."""
    membership = np.zeros((len(block["levels"]), len(block["codes"])))
    for set_idx, codes in enumerate(block["codes"]):
        membership[codes, set_idx] = 1
    return membership, {}


def start_levels(shard: Arrays, marks: np.ndarray, columns: int) -> Sums:
    shard |= {
        "in_set": marks > 0,
        "effects": np.zeros(len(marks)),
        "projections": np.zeros((len(marks), columns)),
    }
    return {}


def sum_margins(
    block: Arrays, sent: np.ndarray, family: Family, coefficients: np.ndarray
) -> tuple[np.ndarray, Sums]:
    """Compute the observed and expected outcome totals for each level."""
    rows = _ProjectionRows(block, sent, family, coefficients)
    return (
        rows.level_sums(rows.weight * rows.y, rows.weight * family.mean(rows.eta)),
        {},
    )


def match_margins(shard: Arrays, totals: np.ndarray, of_set: int) -> Sums:
    """Update one set's effects so expected totals match observed totals. A zero total gives an effect of -inf."""
    in_set = shard["in_set"][:, of_set]
    observed, expected = totals[in_set].T
    shard["effects"][in_set] += np.where(
        observed > 0, np.log(observed / expected), -np.inf
    )
    return {}


def linearize(
    block: Arrays, sent: np.ndarray, family: Family, coefficients: np.ndarray
) -> tuple[np.ndarray, Sums]:
    """Build the weighted least-squares problem for a Newton step, residualized on the current projections."""
    rows = _ProjectionRows(block, sent, family, coefficients)
    columns = np.vstack(
        [rows.x, np.where(rows.curvature > 0, rows.score / rows.curvature, 0)]
    )
    residuals = rows.centred(columns - rows.spread)
    weighted = residuals * rows.curvature
    sums = {
        "n_obs": len(rows.y),
        "entities": 0 if rows.starts is None else len(rows.starts),
        "outcome": rows.y.sum(),
        "log_likelihood": rows.weight @ family.log_likelihood(rows.y, rows.eta, None),
        "curvature": rows.curvature.sum(),
        "squares": (columns * columns) @ rows.curvature,
        "cross_products": weighted @ residuals.T,
    }
    return rows.level_sums(rows.curvature, *weighted), sums


def start_search(shard: Arrays, totals: np.ndarray) -> Sums:
    """Initialize conjugate gradients for all columns, preconditioned by each level's total curvature."""
    preconditioner = np.where(totals[:, :1] > 0, 1 / totals[:, :1], 0)
    residuals = totals[:, 1:]
    shard |= {
        "scale": preconditioner,
        "residuals": residuals,
        "directions": preconditioner * residuals,
    }
    level_counts = shard["in_set"][~np.isneginf(shard["effects"])].sum(axis=0)
    return {
        "unsolved": (preconditioner * residuals**2).sum(axis=0),
        "levels": level_counts,
    }


def multiply(
    block: Arrays, sent: np.ndarray, family: Family, coefficients: np.ndarray
) -> tuple[np.ndarray, Sums]:
    """Multiply this block's part of the fixed-effects Hessian by the search directions, without materializing it."""
    rows = _ProjectionRows(block, sent, family, coefficients)
    return rows.level_sums(*rows.centred(rows.spread) * rows.curvature), {}


def take_products(shard: Arrays, products: np.ndarray) -> Sums:
    """Compute all inner products for the next conjugate gradient update, so it takes one pass instead of two."""
    shard["products"] = products
    preconditioner = shard["scale"]
    residuals = shard["residuals"]
    directions = shard["directions"]
    return {
        "slopes": directions.T @ residuals,
        "bends": directions.T @ products,
        "unsolved": (preconditioner * residuals**2).sum(axis=0),
        "unsolved_slope": (preconditioner * residuals * products).sum(axis=0),
        "unsolved_bend": (preconditioner * products**2).sum(axis=0),
    }


def move_projections(shard: Arrays, lengths: np.ndarray, momentum: np.ndarray) -> None:
    shard["projections"] += lengths * shard["directions"]
    shard["residuals"] -= lengths * shard.pop("products")
    shard["directions"] = (
        shard["scale"] * shard["residuals"] + momentum * shard["directions"]
    )


def step_effects(shard: Arrays, coefficient_step: np.ndarray) -> None:
    """Update the fixed effects to absorb the working residual that remains after the coefficient step."""
    shard["step"] = shard["projections"] @ np.append(-coefficient_step, 1)
    shard["effects"] += shard["step"]
    shard["projections"][:, -1] = 0


def halve_step(shard: Arrays) -> None:
    shard["step"] /= 2
    shard["effects"] -= shard["step"]


def close(
    number: int,
    block: Arrays,
    sent: np.ndarray,
    family: Family,
    coefficients: np.ndarray,
    statistics: Sequence[Statistic],
) -> pa.Table:
    """Compute each cluster's score for every term, with all fixed effects partialled out.

    The ``measured`` column of the first row also holds the block's partial aggregate for each of the ``statistics``.
    """
    rows = _ProjectionRows(block, sent, family, coefficients)
    clusters, cluster_codes = np.unique(rows.cluster, return_inverse=True)
    scores = np.zeros((len(clusters), len(coefficients)))
    np.add.at(
        scores, cluster_codes, (rows.centred(rows.x - rows.spread[:-1]) * rows.score).T
    )
    partial_aggregates = [None] * len(clusters)
    if statistics and len(clusters):
        columns = dict(
            zip(get_required_expressions(statistics), block["read"][:, rows.positions])
        )
        fitted = FittedBlock(rows.y, family.mean(rows.eta), rows.weight, None, columns)
        partial_aggregates[0] = [
            PartialAggregate.of(statistic, fitted).cells for statistic in statistics
        ]
    return pa.table(
        {
            "matrix": np.zeros(len(clusters), np.int32),
            "cluster": clusters,
            "cells": matrix_to_list_array(scores),
            "measured": pa.array(partial_aggregates, pa.list_(pa.list_(pa.float64()))),
        }
    )


register_pickle_by_value(__name__)
