"""Executor-side partial sums over blocks of complete entities.

The sums are additive across blocks, and their size depends only on the model.
Entity effects stay local to the task: they are profiled out, which by the Frisch-Waugh theorem is
equivalent to subtracting each entity's curvature-weighted mean from every column.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

import numpy as np

from footfall.estimation.families import Family
from footfall.estimation.statistics import FittedBlock, PartialAggregate, Statistic
from footfall.runtime import register_pickle_by_value

Sums = dict[str, np.ndarray | PartialAggregate]

NO_LEVEL = -1
INITIAL_THETA = 1.0
# Keys of the sums that are symmetric matrices.
SYMMETRIC_SUMS = ("within", "hessian", "information")

_ENTITY_TOLERANCE = 1e-10
_MAX_ENTITY_STEPS = 50


class LookupTable(NamedTuple):
    """A numeric array with one axis for each categorical variable that ``lines`` indexes in ``Block.codes``.

    Each axis ends in a NaN entry, used for rows with a missing level.
    """

    lines: tuple[int, ...]
    cells: np.ndarray


@dataclass(frozen=True)
class Block:
    """A batch of complete entities, numbered sequentially from 0.

    ``numbers`` and ``codes`` hold the numeric and categorical variables, indexed by variable on the first axis.
    """

    entity: np.ndarray
    numbers: np.ndarray
    codes: np.ndarray

    def once(self, compute: Callable[[], Any], *key: Hashable) -> Any:
        """Memoize ``compute`` under ``key``. All models using this block share the result, so do not mutate it."""
        cache = vars(self).setdefault("_known", {})
        if key not in cache:
            cache[key] = compute()
        return cache[key]

    def is_finite(self, source: int | LookupTable) -> np.ndarray:
        if isinstance(source, int):
            return self.once(
                lambda: np.isfinite(self.numbers[source]), "finite", source
            )
        return np.isfinite(self.values(source))

    def values(self, source: int | LookupTable) -> np.ndarray:
        """Return the value for each row, from a variable in ``numbers`` or from a lookup table."""
        if isinstance(source, int):
            return self.numbers[source]
        var_indices = source.lines
        shape = source.cells.shape
        # Wrap mode maps a missing level to the last entry of its axis.
        flat_idx = self.once(
            lambda: np.ravel_multi_index(
                self.codes[list(var_indices)], shape, mode="wrap"
            ),
            "cell",
            var_indices,
            shape,
        )
        return source.cells.take(flat_idx)


@dataclass(frozen=True)
class Design:
    """A model specified by index: variables of a block, and the ``width`` columns of the design matrix."""

    family: Family
    outcome: int
    weight: int
    time: int
    cluster: int
    screens: tuple[int, ...]
    # Map each numeric column to its value source, and each factor's first indicator column to its ``codes`` index.
    regressors: dict[int, int | LookupTable]
    indicators: dict[int, int]
    width: int
    level_counts: tuple[int, ...]
    dropped_levels: dict[int, np.ndarray] = field(default_factory=dict)
    # For clusters too numerous to enumerate, the two ``numbers`` indices that hold the cluster hash.
    cluster_key: tuple[int, ...] = ()
    # User-defined statistics, and the ``numbers`` index of each expression they read.
    statistics: tuple[Statistic, ...] = ()
    statistic_columns: dict[str, int] = field(default_factory=dict)


class DesignRows:
    """A model's estimation sample within a block. Indicators stay integer-coded and are never one-hot encoded."""

    def __init__(self, block: Block, design: Design):
        self.design = design
        # Number of entity effects that had not converged when the last solve stopped.
        self.unfinished = 0
        sample_key, self.positions, self.starts, self.sizes, self.entity = (
            _select_valid_rows(block, design)
        )
        row_indices = self.positions

        def select_values(var_idx: int) -> np.ndarray:
            return block.once(
                lambda: block.numbers[var_idx][row_indices],
                "chosen",
                sample_key,
                var_idx,
            )

        # Subtract each entity's first value to improve numerical precision; entity effects absorb the shift.
        def shift_values(source: int | LookupTable) -> np.ndarray:
            values = block.values(source)[row_indices]
            return np.subtract(values, self.per_row(values[self.starts]), out=values)

        # Rows with a missing level map to a padding column past the end of the design matrix.
        def get_indicator_columns(first_column: int, var_idx: int) -> np.ndarray:
            code = block.codes[var_idx][row_indices].astype(np.intp)
            return np.where(code == NO_LEVEL, design.width, first_column + code)

        self.y = design.family.response(select_values(design.outcome))
        self.weight = select_values(design.weight)
        self.x_columns = list(design.regressors)
        self.x = np.empty((len(self.x_columns), len(row_indices)))
        for shifted, source in zip(self.x, design.regressors.values()):
            is_stored = isinstance(source, int)
            shifted[:] = (
                block.once(partial(shift_values, source), "shifted", sample_key, source)
                if is_stored
                else shift_values(source)
            )
        self.ones = [
            block.once(
                partial(get_indicator_columns, *indicator),
                "ones",
                sample_key,
                indicator,
                design.width,
            )
            for indicator in design.indicators.items()
        ]

    def per_row(self, entity_values: np.ndarray) -> np.ndarray:
        return np.repeat(entity_values, self.sizes, axis=-1)

    def entity_sum(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, axis=-1)

    def entity_mean(self, values: np.ndarray) -> np.ndarray:
        return self.entity_sum(self.weight * values) / self.entity_sum(self.weight)

    def column_sums(
        self, values: np.ndarray, group_ids: np.ndarray, groups: int
    ) -> np.ndarray:
        """Sum ``values`` times each design column, by group."""
        width = self.design.width + 1
        sums = sum(
            _sum_by_index(group_ids * width + cols, values, groups * width)
            for cols in self.ones
        ).reshape(groups, width)
        # A group's rows are mostly contiguous, so pre-aggregate each run.
        run_starts = find_run_starts(group_ids)
        for column, run_sums in zip(
            self.x_columns, np.add.reduceat(self.x * values, run_starts, axis=1)
        ):
            sums[:, column] = _sum_by_index(group_ids[run_starts], run_sums, groups)
        return sums[:, :-1]

    def column_totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` times each design column over all rows."""
        totals = sum(
            _sum_by_index(cols, values, self.design.width + 1) for cols in self.ones
        )[:-1]
        totals[self.x_columns] = self.x @ values
        return totals

    def cross_products(self, weight: np.ndarray) -> np.ndarray:
        """Compute the weighted cross-products of the design columns."""
        width = self.design.width + 1
        weighted_x = self.x * weight
        half_gram = np.zeros((width, width))
        half_gram[np.ix_(self.x_columns, self.x_columns)] = weighted_x @ self.x.T / 2
        for factor_idx, cols in enumerate(self.ones):
            half_gram[np.diag_indices(width)] += _sum_by_index(cols, weight, width) / 2
            for column, values in zip(self.x_columns, weighted_x):
                half_gram[column] += _sum_by_index(cols, values, width)
            for other_cols in self.ones[:factor_idx]:
                np.add.at(half_gram.reshape(-1), other_cols * width + cols, weight)
        return (half_gram + half_gram.T)[:-1, :-1]

    def within(self, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross-products of the entity-demeaned columns, and the weighted entity means."""
        totals = self.column_sums(weight, self.entity, len(self.starts))
        means = totals / self.entity_sum(weight)[:, None]
        return self.cross_products(weight) - totals.T @ means, means

    def predictor(
        self, coefficients: np.ndarray, theta: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the linear predictor at the optimal entity effects, with the weighted scores and curvatures."""
        family = self.design.family
        padded_coefs = np.append(coefficients, 0.0)
        eta = coefficients[self.x_columns] @ self.x + sum(
            padded_coefs[cols] for cols in self.ones
        )
        eta += self.per_row(family.entity_effects(self, eta))
        for _ in range(_MAX_ENTITY_STEPS):
            score, curvature = (
                self.weight * values
                for values in family.derivatives(self.y, eta, theta)
            )
            if family.is_canonical:
                break
            step = self.entity_sum(score) / self.entity_sum(curvature)
            self.unfinished = np.count_nonzero(np.abs(step) > _ENTITY_TOLERANCE)
            if not self.unfinished:
                break
            eta += self.per_row(np.arcsinh(step))
        return eta, score, curvature


def census(block: Block, design: Design) -> Sums:
    """Count the sample's rows, groups and levels, and compute unweighted cross-products for rank detection."""
    return _compute_count_sums(block, DesignRows(block, design))


def census_and_start(block: Block, design: Design) -> Sums:
    """Compute :func:`census` together with :func:`likelihood` at zero coefficients and ``INITIAL_THETA``."""
    rows = DesignRows(block, design)
    return _compute_count_sums(block, rows) | _compute_likelihood_sums(
        block, rows, np.zeros(design.width), INITIAL_THETA, None
    )


def likelihood(
    block: Block,
    design: Design,
    coefficients: np.ndarray,
    theta: float,
    centre: float | None,
) -> Sums:
    """Compute the profile log-likelihood with its gradient and Hessian.

    If ``centre`` (the mean outcome) is given, also compute the sums needed to finalize the fit: expected
    information, cluster scores, moments of outcomes and fitted values about ``centre``, and user-defined statistics.
    """
    return _compute_likelihood_sums(
        block, DesignRows(block, design), coefficients, theta, centre
    )


def hashed_cluster_scores(
    block: Block, design: Design, coefficients: np.ndarray, theta: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's distinct cluster hashes and the scores of those clusters."""
    rows = DesignRows(block, design)
    high_bits, low_bits = (
        block.numbers[var_idx][rows.positions].astype(np.int64)
        for var_idx in design.cluster_key
    )
    hashes, cluster_ids = np.unique(high_bits << 32 | low_bits, return_inverse=True)
    return hashes, _compute_cluster_scores(
        rows, rows.predictor(coefficients, theta)[0], theta, cluster_ids, len(hashes)
    )


def merge_sums(partial_sums: Iterable[Sums]) -> Sums:
    """Add partial sums by key. A key may be missing from some inputs."""
    totals = {}
    for sums in partial_sums:
        for name, values in sums.items():
            totals[name] = totals[name] + values if name in totals else values
    return totals


def find_run_starts(labels: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal labels."""
    is_start = np.ones(len(labels), bool)
    is_start[1:] = labels[1:] != labels[:-1]
    return np.flatnonzero(is_start)


def _compute_count_sums(block: Block, rows: DesignRows) -> Sums:
    design = rows.design
    unit_weights = np.ones_like(rows.y)
    sums = {
        "n_obs": np.array(len(rows.y), float),
        "entities": np.array(len(rows.starts), float),
        "outcome": rows.y.sum(),
        "outcome_squares": rows.y @ rows.y,
        "within": rows.within(unit_weights)[0],
        "squares": rows.column_totals(unit_weights),
        "weights": rows.column_totals(rows.weight),
    }
    sums["squares"][rows.x_columns] = (rows.x * rows.x).sum(axis=1)
    for var_idx in {design.time, design.cluster, *design.screens}:
        bin_ids = block.codes[var_idx][rows.positions] - NO_LEVEL
        n_bins = design.level_counts[var_idx] + 1
        sums[f"rows {var_idx}"] = _sum_by_index(bin_ids, unit_weights, n_bins)[1:]
        sums[f"positives {var_idx}"] = _sum_by_index(bin_ids, rows.y > 0, n_bins)[1:]
    return sums


def _compute_likelihood_sums(
    block: Block,
    rows: DesignRows,
    coefficients: np.ndarray,
    theta: float,
    centre: float | None,
) -> Sums:
    design, family = rows.design, rows.design.family
    eta, score, curvature = rows.predictor(coefficients, theta)
    hessian, means = rows.within(curvature)

    def sum_demeaned_columns(values: np.ndarray) -> np.ndarray:
        return rows.column_totals(values) - rows.entity_sum(values) @ means

    sums = {
        "log_likelihood": rows.weight @ family.log_likelihood(rows.y, eta, theta),
        "gradient": sum_demeaned_columns(score),
        "hessian": hessian,
        "unfinished": np.array(rows.unfinished, float),
    }
    if family.has_dispersion:
        theta_score, theta_curvature, mixed = (
            rows.weight * values
            for values in family.dispersion_derivatives(rows.y, eta, theta)
        )
        absorbed = (rows.entity_sum(mixed) ** 2 / rows.entity_sum(curvature)).sum()
        sums |= {
            "theta_gradient": theta_score.sum(),
            "theta_hessian": theta_curvature.sum() - absorbed,
            "theta_mixed": sum_demeaned_columns(mixed),
        }
    if centre is not None:
        if not family.is_canonical:
            sums["information"], _ = rows.within(
                rows.weight * family.information(eta, theta)
            )
        cluster_ids = block.codes[design.cluster][rows.positions]
        n_clusters = design.level_counts[design.cluster]
        sums["cluster_scores"] = _compute_cluster_scores(
            rows, eta, theta, cluster_ids.astype(np.intp), n_clusters
        )
        columns = {
            name: block.numbers[var_idx][rows.positions]
            for name, var_idx in design.statistic_columns.items()
        }
        fitted_block = FittedBlock(
            rows.y, family.mean(eta), rows.weight, rows.entity, columns
        )
        deviations = np.stack(
            [np.ones_like(eta), rows.y - centre, fitted_block.fitted - centre]
        )
        sums["moments"] = deviations @ deviations.T
        sums |= {
            f"statistic {statistic.name}": PartialAggregate.of(statistic, fitted_block)
            for statistic in design.statistics
        }
    return sums


def _compute_cluster_scores(
    rows: DesignRows,
    eta: np.ndarray,
    theta: float,
    cluster_ids: np.ndarray,
    n_clusters: int,
) -> np.ndarray:
    """Compute each cluster's score for every column, partialling out entity effects under expected information.

    For a family with dispersion, append the scores under observed information, then the score for log(theta).
    """
    family = rows.design.family
    score, curvature = (
        rows.weight * values for values in family.derivatives(rows.y, eta, theta)
    )
    run_starts = find_run_starts(rows.entity * n_clusters + cluster_ids)
    run_scores = np.add.reduceat(score, run_starts)

    def partial_out_entities(
        totals: np.ndarray, mixed: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        means = mixed / rows.entity_sum(weight)[:, None]
        np.subtract.at(
            totals,
            cluster_ids[run_starts],
            run_scores[:, None] * means[rows.entity[run_starts]],
        )
        return totals

    def compute_column_scores(weight: np.ndarray) -> np.ndarray:
        mixed = rows.column_sums(weight, rows.entity, len(rows.starts))
        return partial_out_entities(
            rows.column_sums(score, cluster_ids, n_clusters), mixed, weight
        )

    expected_info_scores = compute_column_scores(
        curvature
        if family.is_canonical
        else rows.weight * family.information(eta, theta)
    )
    if not family.has_dispersion:
        return expected_info_scores
    theta_score, _, mixed = (
        rows.weight * values
        for values in family.dispersion_derivatives(rows.y, eta, theta)
    )
    cluster_theta_scores = partial_out_entities(
        _sum_by_index(cluster_ids, theta_score, n_clusters)[:, None],
        rows.entity_sum(mixed)[:, None],
        curvature,
    )
    return np.hstack(
        [expected_info_scores, compute_column_scores(curvature), cluster_theta_scores]
    )


def _select_valid_rows(
    block: Block, design: Design
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Select the valid rows and return their cache key, row indices, entity offsets, entity sizes and entity IDs."""
    y = block.numbers[design.outcome]
    is_valid = design.family.admits(y) & (block.numbers[design.weight] > 0)
    for source in (design.outcome, design.weight, *design.regressors.values()):
        is_valid &= block.is_finite(source)
    for var_idx in (design.time, design.cluster):
        is_valid &= block.codes[var_idx] != NO_LEVEL
    for var_idx, levels in design.dropped_levels.items():
        is_valid &= ~np.isin(block.codes[var_idx], levels)

    def filter_entities() -> np.ndarray:
        starts = find_run_starts(block.entity)
        counts = (
            np.add.reduceat(mask, starts, dtype=np.int32)
            for mask in (is_valid, is_valid & (y > 0))
        )
        return is_valid & np.repeat(
            design.family.has_finite_effect(*counts), np.diff(starts, append=len(y))
        )

    def compute_layout() -> tuple[np.ndarray, ...]:
        row_indices = np.flatnonzero(sample_mask)
        starts = find_run_starts(block.entity[row_indices])
        sizes = np.diff(starts, append=len(row_indices))
        return row_indices, starts, sizes, np.repeat(np.arange(len(starts)), sizes)

    sample_mask = block.once(
        filter_entities,
        "kept",
        np.packbits(is_valid).tobytes(),
        design.outcome,
        type(design.family),
    )
    sample_key = np.packbits(sample_mask).tobytes()
    return sample_key, *block.once(compute_layout, "layout", sample_key)


def _sum_by_index(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(index, values, size).astype(float, copy=False)


register_pickle_by_value(__name__)
