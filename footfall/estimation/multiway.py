"""Least squares and Poisson fits with any number of high-dimensional fixed effects.

Levels are never collected to the driver, and no levels-by-levels matrix is built. Each Newton step
partials the fixed effects out of the terms and the working residual by conjugate gradients, whose vectors stay
on the executors (see :mod:`footfall.estimation.exchange`). Each step warm-starts from the previous step's
projections, and solves them to a tolerance that depends on the step size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from footfall.estimation import projections
from footfall.estimation.algebra import find_independent_columns, solve
from footfall.estimation.exchange import LevelExchange
from footfall.estimation.families import POISSON, Family
from footfall.estimation.model import Factor, Regressor, to_named_terms
from footfall.estimation.newton import MAX_STEPS, is_step_acceptable
from footfall.estimation.results import Coefficient, Fit, small_sample_factor
from footfall.estimation.statistics import (
    PartialAggregate,
    Statistic,
    get_required_expressions,
)
from footfall.estimation.sums import Sums
from footfall.estimation.triangles import sum_arrays_by_key, compute_qr_factors
from footfall.functions.literals import Sql, array_of, literal
from footfall.functions.numeric import all_finite
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import scratch_tables

# Rows per task, and therefore the most rows that a single entity may contribute to a block.
ROWS_PER_BLOCK = 500_000
# Target block size within a task, kept smaller because processing a block requires several copies of it.
USUAL_BLOCK_ROWS = 100_000
# Smaller blocks do not justify the overhead of a separate task.
MIN_BLOCK_ROWS = 20_000
MAX_SWEEPS = 5_000

# Convergence tolerance and noise floor for the fraction of a column's sum of squares the effects could still explain.
SOLVED, NOISE = 1e-20, 1e-26
# Projection tolerance for intermediate steps, relative to a term's remaining sum of squares.
COARSE_TOLERANCE = 1e-4
# Step size thresholds, measured as the root mean square change in the linear predictor.
NEARLY_DONE = 3e-4
TOLERANCE = 1e-7
NO_STEP = 1e-11
# Convergence is superlinear near a finite optimum. This many consecutive small steps that fail to halve imply none.
SLOW_CONVERGENCE_STEPS = 6
SLOW_CONVERGENCE_STEP_SIZE = 1e-2


@dataclass(frozen=True)
class MultiwayModel:
    """A regression of ``outcome`` on ``terms``, with a fixed effect for every level of each of ``effects``.

    Row filtering, omitted terms and clustering follow :class:`~footfall.estimation.model.Model`. The order of the
    effects does not matter. Those named in ``nested`` are assumed to be nested in the clusters, so the small-sample
    correction does not count their levels. Levels and clusters are identified by 64-bit hashes. The ``statistics``
    are computed in the same pass as the standard errors.
    """

    outcome: Sql
    terms: tuple[Sql | Regressor, ...]
    effects: tuple[Factor, ...]
    cluster: Factor
    family: Family = POISSON
    where: Sql = "true"
    weight: Sql = "1"
    nested: tuple[str, ...] = ()
    statistics: tuple[Statistic, ...] = ()

    def __post_init__(self):
        effect_names = {factor.name for factor in self.effects}
        if (
            not effect_names
            or len(effect_names) < len(self.effects)
            or not effect_names.issuperset(self.nested)
        ):
            raise ValueError(
                "a model needs sets of effects with different names, and only those can be nested"
            )
        if not self.family.is_canonical:
            raise ValueError(
                f"{self.family} fits take one large set of effects only; use fit_models"
            )
        if len({statistic.name for statistic in self.statistics}) < len(
            self.statistics
        ):
            raise ValueError("the statistics of a model need different names")


def fit_multiway(
    df: DataFrame,
    model: MultiwayModel,
    partitions: int | None = None,
    max_sweeps: int = MAX_SWEEPS,
) -> Fit:
    """Fit a model to a materialized table, which need not be a panel and may have arbitrarily skewed levels.

    Omitted terms and convergence failures, including exceeding ``max_sweeps``, are logged and recorded.
    """
    valid_df = _filter_valid_rows(df, model)
    sizes = _compute_fixed_effect_sizes(valid_df, model)
    factors_by_size = sorted(
        sizes, key=lambda factor: (-sizes[factor].levels, factor.name)
    )
    # Solve the highest-cardinality factor within the blocks, skipping any with a group too large for one block.
    entity_factor = next(
        (
            factor
            for factor in factors_by_size
            if sizes[factor].largest <= ROWS_PER_BLOCK
        ),
        None,
    )
    other_factors = [factor for factor in factors_by_size if factor != entity_factor]
    row_count = sizes[factors_by_size[0]].rows if sizes else 1
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitions = partitions or max(
        math.ceil(row_count / ROWS_PER_BLOCK),
        min(parallelism, row_count // MIN_BLOCK_ROWS),
    )

    blocks_df = _blocks(
        valid_df,
        model,
        entity_factor,
        other_factors,
        max(partitions, math.ceil(row_count / USUAL_BLOCK_ROWS)),
    )
    with LevelExchange(blocks_df, partitions) as exchange, scratch_tables(
        df.sparkSession
    ) as materialize:
        solver = _NewtonSolver(exchange, model, len(other_factors), max_sweeps)
        n_obs = int(solver.sums.get("n_obs", 0))
        term_names = [term.name for term in to_named_terms(model.terms)]
        if not n_obs:
            levels = {factor.name: 0 for factor in model.effects}
            statistics = {
                statistic.name: statistic.of_no_rows for statistic in model.statistics
            }
            omitted = [Coefficient(name, None) for name in term_names]
            return Fit(
                omitted, 0, clusters=0, statistics=statistics, levels=levels
            ).logged(model.outcome)
        converged = solver.maximise()
        final_pass_df = exchange.visit(
            projections.send_projections,
            partial(solver.bind(projections.close), statistics=model.statistics),
            "matrix int, cluster long, cells array<double>, measured array<array<double>>",
        )
        final_pass_df = materialize(final_pass_df)
        n_clusters, scores = compute_qr_factors(
            sum_arrays_by_key(final_pass_df.drop("measured"), "matrix", "cluster")
        )[0]
        statistics = (
            _merge_statistics(final_pass_df, model.statistics)
            if model.statistics
            else {}
        )

    level_counts = dict(zip(other_factors, solver.sums["levels"].tolist())) | {
        entity_factor: solver.sums["entities"]
    }
    levels, free, influences = (
        {factor.name: int(level_counts[factor]) for factor in model.effects},
        solver.free.tolist(),
        {},
    )
    n_params = len(free) + sum(
        count for name, count in levels.items() if name not in model.nested
    )
    if n_clusters > 1 and n_obs > n_params:
        raw_influences = solve(solver.information, scores[:, free].T)
        influences = dict(
            zip(free, small_sample_factor(n_clusters, n_obs, n_params) * raw_influences)
        )
    estimates = {idx: float(solver.coefficients[idx]) for idx in free}
    degrees_of_freedom = n_clusters - 1 if model.family.is_linear else None
    return Fit(
        [
            Coefficient(
                name, estimates.get(idx), influences.get(idx), degrees_of_freedom
            )
            for idx, name in enumerate(term_names)
        ],
        n_obs,
        clusters=n_clusters,
        mean_outcome=float(solver.sums["outcome"]) / n_obs,
        converged=converged,
        steps=solver.steps,
        statistics=statistics,
        levels=levels,
    ).logged((model.family, model.outcome))


class _NewtonSolver:
    """Newton's method on the coefficients and all fixed effects jointly. ``sums`` are for the current iterate."""

    def __init__(
        self,
        exchange: LevelExchange,
        model: MultiwayModel,
        n_factors: int,
        max_sweeps: int,
    ):
        self._exchange = exchange
        self._family = model.family
        self._max_sweeps = max_sweeps
        self.coefficients = np.zeros(len(model.terms))
        self.free = None
        self.steps = 0
        init_levels = partial(projections.start_levels, columns=len(model.terms) + 1)
        exchange.sweep(
            projections.send_projections, projections.list_levels, init_levels
        )
        # Matching each factor's marginal totals in turn gives good starting values and detects all-zero levels.
        for factor_idx in range(0 if model.family.is_linear else n_factors):
            match_margins = partial(projections.match_margins, of_set=factor_idx)
            exchange.sweep(
                projections.send_projections,
                self.bind(projections.sum_margins),
                match_margins,
            )
        self.sums = self._linearize()

    @property
    def information(self) -> np.ndarray:
        return self.sums["cross_products"][np.ix_(self.free, self.free)]

    def bind(self, compute: Callable) -> Callable:
        return partial(compute, family=self._family, coefficients=self.coefficients)

    def maximise(self) -> bool:
        """Omit collinear terms and maximise the likelihood over the rest. Return whether the solver converged."""
        last_step_size, slow_steps = 0.0, 0
        while True:
            is_precise = last_step_size < NEARLY_DONE
            is_projected, explained_ss = self._project(
                None if is_precise else last_step_size
            )
            cross_products = self.sums["cross_products"]
            if self.free is None:
                self.free = find_independent_columns(
                    cross_products[:-1, :-1], self.sums["squares"][:-1]
                )
            step = np.zeros(len(self.coefficients))
            step[self.free] = solve(self.information, cross_products[self.free, -1])
            step_size = math.sqrt(
                abs(explained_ss + step @ cross_products[:-1, -1])
                / self.sums["curvature"]
            )
            self.coefficients = self.coefficients + step
            self._exchange.update(
                partial(projections.step_effects, coefficient_step=step)
            )

            slow_steps = (
                slow_steps + 1
                if last_step_size / 2 < step_size < SLOW_CONVERGENCE_STEP_SIZE
                else 0
            )
            if self._family.is_linear or (
                is_precise and step_size <= (NO_STEP if slow_steps else TOLERANCE)
            ):
                return is_projected
            if (
                not is_projected
                or slow_steps >= SLOW_CONVERGENCE_STEPS
                or not self._accept(step)
            ):
                return False
            last_step_size = step_size

    def _linearize(self) -> Sums:
        self.steps += 1
        linearize = self.bind(projections.linearize)
        return self._exchange.sweep(
            projections.send_projections, linearize, projections.start_search
        )

    def _accept(self, step: np.ndarray) -> bool:
        """Halve the last step while it lowers the likelihood. Return False if ``MAX_STEPS`` is reached first."""
        while self.steps < MAX_STEPS:
            if is_step_acceptable(sums := self._linearize(), self.sums):
                self.sums = sums
                return True
            step = step / 2
            self.coefficients = self.coefficients - step
            self._exchange.update(projections.halve_step)
        return False

    def _project(self, last_step_size: float | None) -> tuple[bool, float]:
        """Partial the fixed effects out of the cross-products, to a looser tolerance if ``last_step_size`` is given.

        Return whether the projection converged, and the working residual's sum of squares explained by the effects.
        """
        cross_products, total_ss, residual_ss = (
            self.sums[name] for name in ("cross_products", "squares", "unsolved")
        )
        tolerance, explained_ss = SOLVED * total_ss, 0.0
        if last_step_size is not None:
            coarse_tolerance = np.append(
                COARSE_TOLERANCE * np.diag(cross_products)[:-1],
                min(0.1, last_step_size) ** 2 * residual_ss[-1],
            )
            tolerance = np.maximum(tolerance, coarse_tolerance)
        while (residual_ss > tolerance).any():
            if self._exchange.sweeps >= self._max_sweeps:
                return False, explained_ss
            multiply = self.bind(projections.multiply)
            cg_sums = self._exchange.sweep(
                projections.send_directions, multiply, projections.take_products
            )
            slopes = cg_sums["slopes"]
            curvatures = cg_sums["bends"]
            old_residual_ss = cg_sums["unsolved"]
            is_active = (old_residual_ss > NOISE * total_ss) & (np.diag(curvatures) > 0)
            step_lengths = np.divide(
                np.diag(slopes),
                np.diag(curvatures),
                out=np.zeros(len(is_active)),
                where=is_active,
            )
            new_residual_ss = (
                old_residual_ss
                - 2 * step_lengths * cg_sums["unsolved_slope"]
                + step_lengths**2 * cg_sums["unsolved_bend"]
            )
            residual_ss = np.where(is_active, np.maximum(new_residual_ss, 0), 0)
            momentum = np.divide(
                residual_ss,
                old_residual_ss,
                out=np.zeros(len(is_active)),
                where=is_active,
            )
            self._exchange.update(
                partial(
                    projections.move_projections,
                    lengths=step_lengths,
                    momentum=momentum,
                )
            )
            reductions = step_lengths[:, None] * slopes
            cross_products += (
                np.outer(step_lengths, step_lengths) * curvatures
                - reductions
                - reductions.T
            )
            explained_ss += reductions[-1, -1]
        return True, explained_ss


def _merge_statistics(
    final_pass_df: DataFrame, statistics: tuple[Statistic, ...]
) -> dict[str, float | None]:
    """Merge the per-block partial aggregates in the ``measured`` column into each statistic's final value."""
    totals = [PartialAggregate(statistic.merge) for statistic in statistics]
    for (block_aggregates,) in final_pass_df.select("measured").dropna().collect():
        totals = [
            total.with_cells(cells) for total, cells in zip(totals, block_aggregates)
        ]
    return {
        statistic.name: statistic.value(total)
        for statistic, total in zip(statistics, totals)
    }


def _filter_valid_rows(df: DataFrame, model: MultiwayModel) -> DataFrame:
    numeric_exprs = [
        model.outcome,
        model.weight,
        *(term.expression for term in to_named_terms(model.terms)),
    ]
    conditions = [
        model.where,
        all_finite(numeric_exprs),
        f"({model.weight}) > 0",
        "true" if model.family.is_linear else f"({model.outcome}) >= 0",
        *(factor.has_level for factor in (*model.effects, model.cluster)),
    ]
    return df.where(" and ".join(f"({condition})" for condition in conditions))


def _level_hash(factor: Factor) -> Sql:
    return f"xxhash64({literal(factor.name)}, {', '.join(factor.columns)})"


def _compute_fixed_effect_sizes(rows: DataFrame, model: MultiwayModel) -> dict:
    """Return each factor's level count (``levels``), row count (``rows``) and maximum group size (``largest``)."""
    levels_df = rows.selectExpr(
        f"posexplode({array_of(map(_level_hash, model.effects))}) as (number, level)"
    )
    level_sizes_df = aggregate_by(levels_df, ["number", "level"], size="count(*)")
    factor_sizes_df = aggregate_by(
        level_sizes_df,
        ["number"],
        levels="count(*)",
        rows="sum(size)",
        largest="max(size)",
    )
    return {model.effects[row.number]: row for row in factor_sizes_df.collect()}


def _blocks(
    rows: DataFrame,
    model: MultiwayModel,
    entities: Factor | None,
    other_factors: list[Factor],
    partitions: int,
) -> DataFrame:
    """Partition the rows into serialized blocks.

    Entities with the same minimum level hash in the next factor are co-located to reduce each sweep's shuffle.
    """
    terms_expr = array_of(
        f"double({term.expression})" for term in to_named_terms(model.terms)
    )
    statistic_inputs_expr = array_of(
        f"coalesce(double({expr}), double('nan'))"
        for expr in get_required_expressions(model.statistics)
    )
    rows = rows.selectExpr(
        f"double({model.outcome}) as y",
        f"double({model.weight}) as weight",
        f"cast({terms_expr} as array<double>) as x",
        f"cast({statistic_inputs_expr} as array<double>) as read",
        f"cast({array_of(map(_level_hash, other_factors))} as array<bigint>) as levels",
        f"{_level_hash(model.cluster)} as cluster",
        f"{_level_hash(entities) if entities else 0} as entity",
    )
    if entities:
        rows = with_columns(
            rows, neighbourhood="min(get(levels, 0)) over (partition by entity)"
        )
        rows = rows.repartitionByRange(
            partitions, "neighbourhood", "entity"
        ).sortWithinPartitions("entity")
    else:
        rows = rows.repartition(partitions)
    make_block = partial(
        projections.make_block, family=model.family, has_entities=entities is not None
    )
    return rows.mapInArrow(make_block, "target int, links long, payload binary")
