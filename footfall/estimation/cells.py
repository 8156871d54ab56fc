"""Least squares and Poisson regression with one indicator per cell of each entity group, for any number of cells.

Cells in different groups have no entities in common, so their Hessian is block diagonal. Each group's block is
aggregated and eliminated on the executors. Only its Schur complement, with one column per time level and
remaining term, enters the system solved on the driver. Cell estimates and standard errors are then recovered
by back-substitution per group and returned as a DataFrame. Least squares aggregates the rows in a single pass.
Poisson solves one such system per Newton step and stores its cell effects in a table between steps.
"""

from __future__ import annotations

import logging
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from footfall.estimation.algebra import find_independent_columns, solve
from footfall.estimation.model import Factor, Model
from footfall.estimation.newton import (
    FLAT_CURVATURE_THRESHOLD,
    MAX_STEPS,
    is_step_acceptable,
)
from footfall.estimation.panel import SMALL_ARROW_BATCH_CONF, EntityPanel
from footfall.estimation.results import Coefficient, Fit, small_sample_factor
from footfall.estimation.sums import (
    NO_LEVEL,
    Block,
    Design,
    DesignRows,
    Sums,
    merge_sums,
)
from footfall.estimation.triangles import (
    sum_arrays_by_key,
    matrix_to_list_array,
    list_array_to_matrix,
    compute_qr_factors,
)
from footfall.functions.literals import literal
from footfall.operators.joins import NARROW_ROW_BYTES, hint_lookup_join
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import (
    Store,
    configured,
    materialize,
    scratch_tables,
    register_pickle_by_value,
    spread,
)

logger = logging.getLogger(__name__)

# Indicators are 0 or 1, so any indicator involved in a linear dependency has a weight far above this.
_DEPENDENCY_TOLERANCE = 1e-7
# A Poisson fit has converged once no coefficient update would change the linear predictor by more than this.
TOLERANCE = 1e-7

_COLUMN_SUMS = "squares", "rows", "positives"
_TOTALS = "entities", "curvature", "log_likelihood"


class CellFit(NamedTuple):
    """``fit`` holds the non-cell terms; ``cells`` has the cell keys, ``estimate``, ``std_error`` and ``cell_rows``."""

    fit: Fit
    cells: DataFrame


def fit_cells(
    df: DataFrame,
    entity: str,
    model: Model,
    groups: Sequence[str],
    cell: Factor,
    partitions: int | None = None,
) -> CellFit:
    """Fit ``model`` with an additional indicator for each combination of ``groups`` key and ``cell`` level.

    The indicators precede the model's numeric terms, in ascending order of group and level. An indicator that is
    collinear with the fixed effects and earlier indicators is omitted and has null results. Rows with a null in
    ``groups`` get no indicator. ``cell`` must reference columns by name and should have low cardinality, e.g.
    relative days. Each entity must belong to exactly one group and one cluster. A group may span several clusters
    and group sizes may be arbitrarily skewed. ``df`` should be materialized.

    A Poisson fit drops the rows of any entity, time level, cell or group baseline whose outcomes are all zero.
    Such a cell has null results and no ``cell_rows``. Non-convergence is logged and recorded in the result.
    """
    if (
        not model.family.is_canonical
        or model.screens
        or any(isinstance(term, Factor) for term in model.terms)
    ):
        raise ValueError(
            "cells are fitted by least squares or Poisson, beside numeric terms only"
        )
    if model.statistics:
        raise ValueError("a fit with cells gathers no statistics; use fit_models")
    keyed_df = _add_group_and_cluster(df, entity, groups, model.cluster)
    cell = replace(
        cell, where=f"({cell.where}) and {Factor('group', tuple(groups)).has_level}"
    )
    cell_model = replace(model, terms=(cell, *model.terms))
    panel = EntityPanel(
        keyed_df, entity, [cell_model], partitions, stratum="concat(_group, _cluster)"
    )
    design = panel.design(cell_model)
    n_times = len(panel.levels[model.time])
    levels = panel.levels[cell]
    cell_columns = np.arange(n_times, n_times + len(levels))
    layout = _ColumnLayout(
        cell_columns, np.setdiff1d(np.arange(design.width + 1), cell_columns), n_times
    )
    key_schema = keyed_df.select(*groups, *cell.columns).schema
    level_keys = pa.Table.from_pylist(
        [dict(zip(cell.columns, level)) for level in levels],
        to_arrow_schema(key_schema[len(groups) :]),
    )

    spark = df.sparkSession
    with configured(spark, SMALL_ARROW_BATCH_CONF), scratch_tables(
        spark
    ) as store, ExitStack() as step_stack:
        key_columns = [*groups, "_group", "_cluster"]
        if model.family.is_linear:
            partial_sums = panel.per_stratum(
                partial(_aggregate_blocks, design, np.zeros(design.width)),
                "_sums",
                key_columns,
            )
            system, shared = _drop_collinear_cells(
                _GroupSystems.of(
                    with_columns(partial_sums, _effects=layout.no_effects),
                    groups,
                    layout,
                    store,
                )
            )
            shared_coefs, converged, steps = np.zeros(len(layout.shared)), True, 1
        else:
            blocks_df = panel.per_stratum(
                _serialize_blocks, "_blocks", key_columns, most=1
            )
            solver = _NewtonSolver(blocks_df, design, groups, layout, store, step_stack)
            converged = solver.maximise()
            system, shared, shared_coefs, steps = (
                solver.system,
                solver.shared,
                solver.coefficients,
                solver.steps,
            )

        solution = _SharedSolution.of(shared)
        n_obs = round(shared["rows"][-1])
        free = solution.free
        influence_df = system.map(
            partial(_compute_cluster_influences, solution),
            "_cluster string, cells array<double>",
        )
        influence_df = store(
            with_columns(
                sum_arrays_by_key(influence_df, "_cluster"),
                _rows="cells[0]",
                cells=f"slice(cells, 2, {len(free)})",
            )
        )
        # Exclude clusters whose rows were all dropped from the cluster count; their cells still appear in the output.
        qr_factors = compute_qr_factors(
            with_columns(influence_df.where("_rows > 0"), matrix="0")
        )
        n_clusters, r_factor = qr_factors.get(0, (0, np.zeros((0, len(free)))))

        n_time_levels = np.count_nonzero(shared["rows"][:n_times])
        term_indices = (free[free >= n_times] - n_times).tolist()
        n_params = n_time_levels + round(shared["free_cells"]) + len(term_indices)
        correction = (
            small_sample_factor(n_clusters, n_obs, n_params)
            if n_clusters > 1 and n_obs > n_params
            else None
        )
        influence_df = hint_lookup_join(
            influence_df.drop("_rows"),
            influence_df.count() * (2 + 8 * len(free) // NARROW_ROW_BYTES),
        )
        system = replace(system, pieces=system.pieces.join(influence_df, "_cluster"))
        estimate_group = partial(
            _estimate_cells, solution, r_factor, correction, level_keys
        )
        cells_df = materialize(
            system.map(
                estimate_group,
                "estimate double, std_error double, cell_rows bigint",
                key_schema,
            )
        )

    if n_omitted := round(shared["found_cells"] - shared["free_cells"]):
        logger.warning(
            "fit %s omits %d cells, which depend on its effects and earlier cells",
            model.outcome,
            n_omitted,
        )
    estimates = dict(
        zip(
            term_indices,
            (shared_coefs[free] + solution.coefficients)[free >= n_times].tolist(),
        )
    )
    influences = (
        dict(zip(term_indices, correction * r_factor.T[free >= n_times]))
        if correction
        else {}
    )
    coefficients = [
        Coefficient(
            term.name,
            estimates.get(i),
            influences.get(i),
            n_clusters - 1 if model.family.is_linear else None,
        )
        for i, term in enumerate(model.named_terms)
    ]
    n_entities = round(shared["entities"])
    converged = converged if n_obs else None
    fit = Fit(
        coefficients,
        n_obs,
        n_entities,
        n_clusters,
        int(n_time_levels),
        converged=converged,
        steps=steps,
    )
    return CellFit(fit.logged(model.outcome), cells_df)


@dataclass(frozen=True)
class _ColumnLayout:
    """Column indices into a group's sums: its own ``cells`` and the columns ``shared`` by all groups.

    The shared columns are the ``times`` time levels, the terms and the outcome. ``displaced`` holds the
    (group, column) pair of each cell omitted for collinearity with the time effects.
    """

    cells: np.ndarray
    shared: np.ndarray
    times: int
    displaced: frozenset[tuple[str, int]] = frozenset()

    @property
    def no_effects(self) -> str:
        """SQL for a group's initial ``_effects``: the baseline, then each cell. An effect of -inf drops its rows."""
        return f"array_repeat(0d, {1 + len(self.cells)})"


class _SharedSolution(NamedTuple):
    """The linearly independent shared columns, their coefficients, and the inverse of their Schur complement."""

    free: np.ndarray
    coefficients: np.ndarray
    inverse: np.ndarray

    @classmethod
    def of(cls, shared: Sums) -> _SharedSolution:
        complement = shared["complement"]
        free = find_independent_columns(complement[:-1, :-1], shared["squares"][:-1])
        inverse = solve(complement[np.ix_(free, free)], np.eye(len(free)))
        return cls(free, inverse @ complement[free, -1], inverse)


class _GroupSystem:
    """One group's sums, split by cluster. ``response`` is the regression of each shared column on its ``free`` cells."""

    def __init__(self, table: pa.Table, groups: Sequence[str], layout: _ColumnLayout):
        self.table = table
        self.layout = layout
        self.name = table["_group"][0].as_py()
        self._key = table.select(list(groups)).slice(0, 1)
        self.pieces = [pickle.loads(payload.as_buffer()) for payload in table["_sums"]]
        self.sums = merge_sums(self.pieces)
        self.effects = table["_effects"][0].values.to_numpy()
        self.found = layout.cells[self.sums["rows"][layout.cells] > 0]
        free = self.found[
            find_independent_columns(
                self.products(self.found, self.found), self.sums["squares"][self.found]
            )
        ]
        self.free = np.array(
            [column for column in free if (self.name, column) not in layout.displaced],
            np.intp,
        )
        self.response = solve(
            self.products(self.free, self.free), self.products(self.free, layout.shared)
        )

    def products(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self.sums["products"][np.ix_(rows, columns)]

    def keys(self, n_rows: int) -> list[pa.ChunkedArray]:
        """Return the group's key columns, repeated for ``n_rows`` rows."""
        return self._key.take(np.zeros(n_rows, np.intp)).columns

    def step(self, solution: _SharedSolution) -> np.ndarray:
        """Return each column's coefficient update, relative to the point at which the sums were evaluated."""
        step = np.zeros(len(self.sums["rows"]) - 1)
        step[self.layout.shared[solution.free]] = solution.coefficients
        step[self.free] = (
            self.response[:, -1]
            - self.response[:, solution.free] @ solution.coefficients
        )
        return step

    def scores(self, solution: _SharedSolution) -> np.ndarray:
        """Return each cluster's scores (columns times residuals). They are linear in the sums, so no rows are read."""
        residual_weights = np.append(-self.step(solution), 1)
        return np.array(
            [
                cluster_sums["products"] @ residual_weights
                for cluster_sums in self.pieces
            ]
        )


@dataclass(frozen=True)
class _GroupSystems:
    """The materialized sums of all groups."""

    pieces: DataFrame
    groups: Sequence[str]
    layout: _ColumnLayout

    @classmethod
    def of(
        cls,
        partial_sums: DataFrame,
        groups: Sequence[str],
        layout: _ColumnLayout,
        store: Store,
    ) -> _GroupSystems:
        merged_df = (
            spread(partial_sums, "_group")
            .groupBy("_group", "_cluster")
            .applyInArrow(_merge_partial_sums, partial_sums.schema)
        )
        return cls(store(merged_df), groups, layout)

    def map(
        self,
        func: Callable[[_GroupSystem], Sequence],
        columns: str,
        key_fields: Iterable[StructField] = (),
    ) -> DataFrame:
        """Apply ``func`` to each group. The output schema is ``key_fields`` followed by the DDL string ``columns``."""
        schema = StructType([*key_fields, *StructType.fromDDL(columns)])
        make_system = partial(_GroupSystem, groups=self.groups, layout=self.layout)
        arrow_schema = to_arrow_schema(schema)
        grouped = spread(self.pieces, "_group").groupBy("_group")
        return grouped.applyInArrow(
            lambda rows: pa.table(func(make_system(rows)), schema=arrow_schema), schema
        )

    def shared_sums(self) -> Sums:
        """Sum the output of :func:`_compute_shared_sums` over all groups."""
        width = len(self.layout.shared)
        shapes = {"complement": (width, width), "products": (width, width)}
        shapes |= dict.fromkeys(_COLUMN_SUMS, width) | dict.fromkeys(
            (*_TOTALS, "found_cells", "free_cells"), ()
        )
        totals_df = sum_arrays_by_key(
            self.map(_compute_shared_sums, "name string, cells array<double>"), "name"
        )
        totals = dict(totals_df.collect())
        return {
            name: np.reshape(totals.get(name, np.zeros(shape)), shape)[()]
            for name, shape in shapes.items()
        }


class _NewtonSolver:
    """Newton's method over all coefficients. ``system`` and ``shared`` hold the sums at the current iterate.

    The rows are serialized and materialized once. Each step joins every chunk of rows to its group's effects, and
    only the latest step's sums are retained, in ``step_stack``. All state is on shared storage, so losing an
    executor only requires rerunning its tasks.
    """

    def __init__(
        self,
        rows: DataFrame,
        design: Design,
        groups: Sequence[str],
        layout: _ColumnLayout,
        store: Store,
        step_stack: ExitStack,
    ):
        self._design = design
        self._groups = groups
        self._layout = layout
        self._store = store
        self._latest = step_stack
        self._rows = store(with_columns(rows, _share="monotonically_increasing_id()"))
        self._sent_rows = self._rows.count() * (
            2 + 8 * len(layout.cells) // NARROW_ROW_BYTES
        )
        self.steps = 0
        self._move_to(
            np.zeros(len(layout.shared)),
            with_columns(self._rows, _effects=layout.no_effects),
        )
        # One screening pass is enough: dropping only zero outcomes cannot make another level all-zero.
        all_zero_times = np.flatnonzero(
            np.rint(self.system.shared_sums()["positives"][: layout.times]) == 0
        )
        self._design = replace(design, dropped_levels={design.time: all_zero_times})
        screened_df = store(
            self.system.map(
                _screen_cell_effects, "_group string, _effects array<double>"
            )
        )
        self._move_to(self.coefficients, self._with_effects(screened_df))
        self.system, self.shared = _drop_collinear_cells(self.system)
        self._layout = self.system.layout

    def maximise(self) -> bool:
        """Iterate to convergence. Return False at the step limit, or if the likelihood flattens with no finite optimum."""
        schema = "_group string, _effects array<double>, _step array<double>, size double, gain double"
        while self.shared["curvature"]:
            solution = _SharedSolution.of(self.shared)
            step = np.zeros(len(self.coefficients))
            step[solution.free] = solution.coefficients
            cell_steps_df = self._store(
                self.system.map(partial(_compute_cell_steps, solution), schema)
            )
            step_size, gain = cell_steps_df.selectExpr("max(size)", "sum(gain)").first()
            column_scales = np.sqrt(self.shared["squares"] / self.shared["curvature"])
            column_scales[: self._layout.times] = 1
            if (
                step_size := max(step_size, np.abs(column_scales * step).max())
            ) <= TOLERANCE:
                break
            is_flat = (
                gain
                <= FLAT_CURVATURE_THRESHOLD
                * step_size**2
                * self.shared["curvature"]
                / self.shared["rows"][-1]
            )
            if is_flat or self.steps >= MAX_STEPS:
                return False
            self._advance(step, cell_steps_df)
        return True

    def _advance(self, step: np.ndarray, cell_steps_df: DataFrame) -> None:
        """Halve the step while it lowers the likelihood. Cell steps are damped so an outlier does not slow the rest."""
        start_coefs = self.coefficients
        previous_sums = self.shared
        step_length = 1.0
        while True:
            effects_expr = f"zip_with(_effects, _step, (effect, step) -> effect + asinh({literal(step_length)} * step))"
            self._move_to(
                start_coefs + step_length * step,
                self._with_effects(with_columns(cell_steps_df, _effects=effects_expr)),
            )
            self.shared = self.system.shared_sums()
            if is_step_acceptable(self.shared, previous_sums) or not step_length:
                return
            step_length = step_length / 2 if self.steps < MAX_STEPS else 0.0

    def _with_effects(self, effects_df: DataFrame) -> DataFrame:
        """Join the effects on the chunk ID ``_share``, so large groups cause no skew even without a broadcast."""
        chunk_effects_df = (
            self._rows.select("_group", "_share")
            .join(effects_df.hint("merge"), "_group")
            .select("_share", "_effects")
        )
        return self._rows.join(
            hint_lookup_join(chunk_effects_df, self._sent_rows), "_share"
        )

    def _move_to(self, coefficients: np.ndarray, rows: DataFrame) -> None:
        schema = StructType([*rows.drop("_blocks").schema]).add("_sums", "binary")
        partial_sums = rows.mapInArrow(
            partial(_compute_partial_sums, self._design, self._layout, coefficients),
            schema,
        )
        self._latest.close()
        store = self._latest.enter_context(scratch_tables(rows.sparkSession))
        self.coefficients, self.system = coefficients, _GroupSystems.of(
            partial_sums, self._groups, self._layout, store
        )
        self.steps += 1


def _drop_collinear_cells(system: _GroupSystems) -> tuple[_GroupSystems, Sums]:
    """Drop the cells found by :func:`_find_collinear_cells` and return the system with its shared sums."""
    shared = system.shared_sums()
    if collinear_cells := _find_collinear_cells(system, shared):
        system = replace(
            system, layout=replace(system.layout, displaced=collinear_cells)
        )
        shared = system.shared_sums()
    return system, shared


def _add_group_and_cluster(
    df: DataFrame, entity: str, groups: Sequence[str], cluster: Factor
) -> DataFrame:
    """Add the ``_group`` and ``_cluster`` key columns and validate that each entity has only one of each."""
    group_expr, cluster = (
        f"to_json(struct({', '.join(columns)}))"
        for columns in (groups, cluster.columns)
    )
    keyed_df = with_columns(
        df.where(F.col(entity).isNotNull()), _group=group_expr, _cluster=cluster
    )
    key_counts = aggregate_by(
        keyed_df.select(entity, "_group", "_cluster").distinct(),
        [entity],
        places="count(*)",
    )
    if violations := key_counts.where("places > 1").take(1):
        raise ValueError(
            f"{entity} {violations[0][0]} lies in more than one group or cluster"
        )
    return keyed_df


def _find_collinear_cells(
    system: _GroupSystems, shared: Sums
) -> frozenset[tuple[str, int]]:
    """Find cells that are collinear with the time effects and earlier cells, but not within their own group alone.

    Cells are eliminated first, so each such dependency appears as a time level fully explained by the cells. It is
    resolved by omitting the last cell involved, so there are fewer such cells than time levels.
    """
    times = np.arange(system.layout.times)
    times = find_independent_columns(
        shared["products"][np.ix_(times, times)], shared["squares"][times]
    )
    complement = shared["complement"][np.ix_(times, times)]
    independent = find_independent_columns(complement, shared["squares"][times])
    dependent = np.setdiff1d(np.arange(len(times)), independent)
    dependencies = np.eye(len(times))[:, dependent]
    dependencies[independent] = -solve(
        complement[np.ix_(independent, independent)],
        complement[np.ix_(independent, dependent)],
    )

    key_schema = system.pieces.select(*system.groups).schema
    columns = "_group string, _column long, _weights array<double>"
    collinear_cells = set()
    while dependencies.shape[1]:
        candidates_df = system.map(
            partial(_find_cells_in_dependencies, times, dependencies),
            columns,
            key_schema,
        )
        last_cells = candidates_df.orderBy(
            *map(F.desc, (*system.groups, "_column"))
        ).take(len(times))
        if not last_cells:
            break
        for cell in last_cells:
            loadings = np.array(cell["_weights"]) @ dependencies
            if np.abs(loadings).max(initial=0) > _DEPENDENCY_TOLERANCE:
                collinear_cells.add((cell["_group"], cell["_column"]))
                pivot = np.abs(loadings).argmax()
                dependencies = np.delete(
                    dependencies
                    - np.outer(dependencies[:, pivot], loadings / loadings[pivot]),
                    pivot,
                    1,
                )
    return frozenset(collinear_cells)


def _serialize_blocks(blocks: Iterator[Block]) -> bytes:
    return pickle.dumps([vars(block) for block in blocks])


def _compute_partial_sums(
    design: Design,
    layout: _ColumnLayout,
    shared: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each serialized chunk into sums evaluated at the ``shared`` coefficients and its group's effects."""
    for chunk in (
        batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
    ):
        effects = chunk["_effects"][0].values.to_numpy()
        coefficients = np.zeros(design.width + 1)
        coefficients[layout.shared], coefficients[layout.cells] = shared, np.nan_to_num(
            effects[1:], neginf=0
        )
        dropped = dict(design.dropped_levels)
        if len(layout.cells):
            dropped[design.indicators[layout.times]] = NO_LEVEL + np.flatnonzero(
                np.isneginf(effects)
            )
        blocks = (
            Block(**block) for block in pickle.loads(chunk["_blocks"][0].as_buffer())
        )
        sums = _aggregate_blocks(
            replace(design, dropped_levels=dropped), coefficients[:-1], blocks
        )
        yield chunk.drop_columns("_blocks").append_column("_sums", [sums])


def _aggregate_blocks(
    design: Design, coefficients: np.ndarray, blocks: Iterator[Block]
) -> bytes:
    with np.errstate(all="ignore"):
        sums = merge_sums(
            _compute_block_sums(DesignRows(block, design), coefficients)
            for block in blocks
        )
    if coefficients.any() and not all(
        np.isfinite(values).all() for values in sums.values()
    ):
        # The step overshot. A log-likelihood of -inf forces backtracking, and zeroed sums avoid a wasted solve.
        sums = {name: np.zeros_like(values) for name, values in sums.items()} | {
            "log_likelihood": -np.inf
        }
    return pickle.dumps(sums)


def _compute_block_sums(rows: DesignRows, coefficients: np.ndarray) -> Sums:
    """Compute the within-entity cross-products of all columns (working residual last) and per-column totals."""
    eta, score, curvature = rows.predictor(coefficients, None)
    (within, means), gradient = rows.within(curvature), rows.column_totals(score)
    return {
        "products": np.block([[within, gradient[:, None]], [gradient, 0]]),
        "squares": np.append(
            np.diag(within) + rows.entity_sum(curvature) @ means**2, 0
        ),
        "rows": np.append(rows.column_totals(np.ones_like(eta)), len(eta)),
        "positives": np.append(
            rows.column_totals(1.0 * (rows.y > 0)), np.count_nonzero(rows.y > 0)
        ),
        "entities": len(rows.starts),
        "curvature": curvature.sum(),
        "log_likelihood": rows.weight
        @ rows.design.family.log_likelihood(rows.y, eta, None),
    }


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the per-partition sums for one group and cluster, one batch at a time."""
    total = {}
    for batch in batches:
        total = merge_sums(
            [total, *(pickle.loads(payload.as_buffer()) for payload in batch["_sums"])]
        )
    yield batch.slice(0, 1).drop_columns("_sums").append_column(
        "_sums", [pickle.dumps(total)]
    )


def _compute_shared_sums(group: _GroupSystem) -> Sequence:
    """Return the shared columns' sums and their Schur ``complement`` after eliminating the group's cells."""
    shared = group.layout.shared
    sums = {
        "products": group.products(shared, shared),
        "complement": group.products(shared, shared)
        - group.products(shared, group.free) @ group.response,
        **{name: group.sums[name][shared] for name in _COLUMN_SUMS},
        **{name: group.sums[name] for name in _TOTALS},
        "found_cells": len(group.found),
        "free_cells": len(group.free),
    }
    return [list(sums), [np.ravel(values).astype(float) for values in sums.values()]]


def _screen_cell_effects(group: _GroupSystem) -> Sequence:
    """Return initial effects: -inf for a baseline or cell that has rows but no positive outcome, otherwise zero."""
    counts = np.array([group.sums["rows"], group.sums["positives"]])
    cell_counts = counts[:, group.layout.cells]
    rows, positives = np.column_stack(
        [counts[:, -1] - cell_counts.sum(axis=1), cell_counts]
    )
    return [[group.name], [np.where((rows > 0) & (positives == 0), -np.inf, 0)]]


def _compute_cell_steps(solution: _SharedSolution, group: _GroupSystem) -> Sequence:
    """Return the effects, their Newton step and its max norm, and the group's term of the directional derivative."""
    step = group.step(solution)
    effects_step = np.append(0, step[group.layout.cells])
    gain = step @ group.sums["products"][-1, :-1]
    return [
        [group.name],
        [group.effects],
        [effects_step],
        [np.abs(effects_step).max()],
        [gain],
    ]


def _find_cells_in_dependencies(
    times: np.ndarray, dependencies: np.ndarray, group: _GroupSystem
) -> Sequence:
    weights = group.response[:, times]
    indices = np.flatnonzero(
        np.abs(weights @ dependencies).max(axis=1) > 2 * _DEPENDENCY_TOLERANCE
    )
    return [
        *group.keys(len(indices)),
        [group.name] * len(indices),
        group.free[indices],
        matrix_to_list_array(weights[indices]),
    ]


def _compute_cluster_influences(
    solution: _SharedSolution, group: _GroupSystem
) -> Sequence:
    """Return, per cluster, the group's row count followed by those rows' influence on the shared coefficients."""
    scores = group.scores(solution)
    partialled_scores = (
        scores[:, group.layout.shared[solution.free]]
        - scores[:, group.free] @ group.response[:, solution.free]
    )
    row_counts = [cluster_sums["rows"][-1] for cluster_sums in group.pieces]
    return [
        group.table["_cluster"],
        matrix_to_list_array(
            np.column_stack([row_counts, partialled_scores @ solution.inverse])
        ),
    ]


def _estimate_cells(
    solution: _SharedSolution,
    triangle: np.ndarray,
    factor: float | None,
    level_keys: pa.Table,
    group: _GroupSystem,
) -> Sequence:
    """Compute the estimates and cluster-robust standard errors of a group's cells.

    Every cluster influences a cell through the shared coefficients; the group's own clusters also do so directly.
    """
    response = group.response[:, solution.free]
    direct = solve(
        group.products(group.free, group.free), group.scores(solution)[:, group.free].T
    )
    indirect = response @ list_array_to_matrix(group.table["cells"]).T
    variances = ((response @ triangle.T) ** 2).sum(axis=1) + (
        direct * (direct - 2 * indirect)
    ).sum(axis=1)

    output_cells = np.union1d(
        group.found, group.layout.cells[np.isneginf(group.effects[1:])]
    )
    estimates = (
        group.effects[1:][group.free - group.layout.times]
        + group.step(solution)[group.free]
    )
    results = np.full((2, len(output_cells)), np.nan)
    results[:, np.isin(output_cells, group.free)] = estimates, (
        factor or np.nan
    ) * np.sqrt(np.maximum(variances, 0))
    keys = (
        *group.keys(len(output_cells)),
        *level_keys.take(output_cells - group.layout.times).columns,
    )
    cell_rows = np.rint(group.sums["rows"][output_cells]).astype(np.int64)
    return [
        *keys,
        *(pa.array(values, from_pandas=True) for values in results),
        cell_rows,
    ]


register_pickle_by_value(__name__)
