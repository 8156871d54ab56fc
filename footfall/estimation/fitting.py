"""Fit many models to one panel. The models share each Spark job, so the slowest determines the number of passes."""

from __future__ import annotations

import logging
from collections.abc import Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import DataFrame

from footfall.estimation.algebra import solve
from footfall.estimation.model import Factor, Model
from footfall.estimation.newton import Passes, Solution, maximise, drop_separated_levels
from footfall.estimation.panel import DEFAULT_STRATUM, EntityPanel, BlockRequest
from footfall.estimation.results import Coefficient, Fit, small_sample_factor
from footfall.estimation.sums import hashed_cluster_scores
from footfall.functions.literals import array_of, literal

logger = logging.getLogger(__name__)

K = TypeVar("K", bound=Hashable)
T = TypeVar("T")

# Strata are fitted in batches whose Hessians have at most this many entries in total, which bounds memory use.
CELLS_PER_WAVE = 4_000_000


class Stratum(NamedTuple):
    """The subset of rows where the column ``split``, cast to string, equals ``value``."""

    split: str
    value: str


POOLED = Stratum("all", "all")


def fit_models(
    df: DataFrame, entity: str, models: Mapping[K, Model], partitions: int | None = None
) -> dict[K, Fit]:
    """Fit all ``models`` to a materialized panel with one row per ``entity`` and period.

    Omitted terms and convergence failures are logged, and recorded in each :class:`Fit`.
    """
    with EntityPanel(df, entity, models.values(), partitions) as panel:
        return {
            key: _build_fit(key, models[key], panel, solution)
            for (_, key), solution in _solve_models(panel, models).items()
        }


def fit_by(
    df: DataFrame,
    entity: str,
    models: Mapping[K, Model],
    splits: Sequence[str],
    pooled: bool = False,
    partitions: int | None = None,
) -> dict[Stratum, dict[K, Fit]]:
    """Fit all ``models`` separately for each distinct non-null value of each column in ``splits``.

    With ``pooled``, fits on all rows are added as the stratum ``POOLED``. Each fit has its own fixed effects,
    dropped rows and omitted terms, and one without an optimum does not affect the others. The fits share passes
    over the data; each pass processes a row once per split and model, regardless of the number of strata.
    """
    # Stratum labels have the form "<split index>:<value>".
    split_names = [*splits, POOLED.split]
    pooled_labels = [f"{len(splits)}:{POOLED.value}"] if pooled else []
    label_exprs = [
        *(
            f"concat('{split_idx}:', string({split}))"
            for split_idx, split in enumerate(splits)
        ),
        *map(literal, pooled_labels),
    ]
    labelled_df = df.selectExpr(
        "*", f"explode({array_of(label_exprs)}) as _label"
    ).where("_label is not null")
    labels = sorted(
        {
            *pooled_labels,
            *(label for (label,) in labelled_df.select("_label").distinct().collect()),
        }
    )
    fits = {}
    with EntityPanel(
        labelled_df, entity, models.values(), partitions, stratum="_label"
    ) as panel:
        batch_size = max(
            1,
            CELLS_PER_WAVE
            // (1 + sum(panel.design(model).width ** 2 for model in models.values())),
        )
        for start in range(0, len(labels), batch_size):
            for (label, key), solution in _solve_models(
                panel, models, labels[start : start + batch_size]
            ).items():
                split_idx, _, value = label.partition(":")
                stratum = Stratum(split_names[int(split_idx)], value)
                fits.setdefault(stratum, {})[key] = _build_fit(
                    (*stratum, key), models[key], panel, solution
                )
    return fits


def fitted_rows(
    df: DataFrame, entity: str, model: Model, keep: Sequence[str]
) -> tuple[Fit, DataFrame]:
    """Fit one model and return the fit and its rows, with the ``keep`` columns and the prediction ``fitted``."""
    with EntityPanel(df, entity, [model]) as panel:
        (solution,) = _solve_models(panel, {model: model}).values()
        fit = _build_fit(model.outcome, model, panel, solution)
    fitted_df = panel.score(
        [(solution.design, solution.coefficients, solution.theta)], keep
    ).drop("model")
    return fit, fitted_df


def usable_rows(
    df: DataFrame, entity: str, models: Sequence[Model], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns of each model's estimation sample, with the model's index as ``model``."""
    with EntityPanel(df, entity, models) as panel:
        separation_checks = {
            (DEFAULT_STRATUM, idx): drop_separated_levels(panel.design(model))
            for idx, model in enumerate(models)
        }
        designs = [
            design for design, _ in _run_solvers(panel, separation_checks).values()
        ]
    return panel.score([(design, None, 1.0) for design in designs], keep).drop("fitted")


def _solve_models(
    panel: EntityPanel,
    models: Mapping[K, Model],
    strata: Sequence[str] = (DEFAULT_STRATUM,),
) -> dict[tuple[str, K], Solution]:
    """Return the solution of every model in every stratum, including its cluster scores."""
    designs = {key: panel.design(model) for key, model in models.items()}
    solutions = _run_solvers(
        panel,
        {
            (stratum, key): maximise(designs[key])
            for stratum in strata
            for key in models
        },
    )
    hashed_solutions = [
        (stratum, solution)
        for (stratum, _), solution in solutions.items()
        if panel.hashes_clusters and solution.n_obs
    ]
    if hashed_solutions:
        requests = [
            BlockRequest(stratum, solution.bind(hashed_cluster_scores))
            for stratum, solution in hashed_solutions
        ]
        for (_, solution), qr_result in zip(
            hashed_solutions, panel.condense_clusters(requests)
        ):
            solution.clusters, solution.sums["cluster_scores"] = qr_result
    return solutions


def _run_solvers(
    panel: EntityPanel, fits: Mapping[tuple[str, K], Passes[T]]
) -> dict[tuple[str, K], T]:
    """Run solver generators, keyed by stratum and model, to completion and return their results."""
    results = dict.fromkeys(fits)
    pending = {key: next(solver) for key, solver in fits.items()}
    while pending:
        requests = [
            BlockRequest(stratum, compute) for (stratum, _), compute in pending.items()
        ]
        for key, totals in zip(list(pending), panel.add_up(requests)):
            try:
                pending[key] = fits[key].send(totals)
            except StopIteration as stop:
                results[key] = stop.value
                del pending[key]
    return results


def _build_fit(
    key: Hashable, model: Model, panel: EntityPanel, solution: Solution
) -> Fit:
    counts = solution.counts
    n_clusters = solution.clusters
    has_rows = solution.n_obs > 0
    n_time_levels = int(np.count_nonzero(counts[f"rows {solution.design.time}"]))
    has_theta = (
        has_rows and model.family.has_dispersion and not solution.is_at_poisson_limit
    )
    fit = Fit(
        coefficients=list(
            _extract_coefficients(model, panel, solution, n_clusters, n_time_levels)
        ),
        n_obs=solution.n_obs,
        entities=int(np.rint(counts["entities"])),
        clusters=n_clusters,
        time_levels=n_time_levels,
        mean_outcome=solution.mean_outcome if has_rows else None,
        squared_correlation=(
            _squared_correlation(solution.sums["moments"], solution.mean_outcome)
            if has_rows
            else None
        ),
        theta=solution.theta if has_theta else None,
        theta_error=(
            _theta_std_error(solution, n_clusters, n_time_levels) if has_theta else None
        ),
        converged=solution.converged if has_rows else None,
        steps=solution.steps,
        statistics={
            statistic.name: (
                statistic.value(solution.sums[f"statistic {statistic.name}"])
                if has_rows
                else statistic.of_no_rows
            )
            for statistic in model.statistics
        },
    )
    if has_rows and solution.sums["unfinished"]:
        logger.warning(
            "fit %s did not find the effects of %d entities",
            key,
            solution.sums["unfinished"],
        )
    return fit.logged(key)


def _extract_coefficients(
    model: Model,
    panel: EntityPanel,
    solution: Solution,
    n_clusters: int,
    n_time_levels: int,
) -> Iterator[Coefficient]:
    """Yield a coefficient for each numeric term and each factor level present in the estimation sample."""
    first_term_column = len(panel.levels[model.time])
    estimates = {
        column: float(solution.coefficients[column])
        for column in solution.free.tolist()
        if column >= first_term_column
    }
    influences = _compute_influences(
        solution, n_clusters, parameters=n_time_levels + len(estimates)
    )
    degrees_of_freedom = n_clusters - 1 if model.family.is_linear else None
    labels = (
        (term.name, level)
        for term in model.named_terms
        for level in (panel.levels[term] if isinstance(term, Factor) else [()])
    )
    for column, (name, level) in enumerate(labels, start=first_term_column):
        fields = name, estimates.get(column), influences.get(column), degrees_of_freedom
        if not level:
            yield Coefficient(*fields)
        elif row_count := int(np.rint(solution.counts["squares"][column])):
            yield Coefficient(
                *fields, level, row_count, float(solution.counts["weights"][column])
            )


def _compute_influences(
    solution: Solution, n_clusters: int, parameters: int
) -> dict[int, np.ndarray]:
    """Return each cluster's influence on each free coefficient, scaled so that inner products are covariances.

    The ``parameters`` count in the small-sample correction excludes the entity effects, which are assumed
    to be nested in the clusters.
    """
    sums = solution.sums
    free = solution.free
    n_obs = solution.n_obs
    if n_clusters < 2 or n_obs <= parameters:
        return {}
    information = sums.get("information", sums["hessian"])[np.ix_(free, free)]
    raw_influences = solve(information, sums["cluster_scores"][:, free].T)
    return dict(
        zip(
            free.tolist(),
            small_sample_factor(n_clusters, n_obs, parameters) * raw_influences,
        )
    )


def _theta_std_error(
    solution: Solution, n_clusters: int, n_time_levels: int
) -> float | None:
    """Return the clustered standard error of theta (not its log), from the joint observed information."""
    sums = solution.sums
    free = solution.free
    design = solution.design
    n_params = (
        n_time_levels + np.count_nonzero(free >= design.level_counts[design.time]) + 1
    )
    if n_clusters < 2 or solution.n_obs <= n_params:
        return None
    mixed_curvature = sums["theta_mixed"][free]
    scores = sums["cluster_scores"]
    sensitivity = solve(solution.hessian, mixed_curvature)
    raw_influences = (scores[:, -1] - scores[:, design.width + free] @ sensitivity) / (
        sums["theta_hessian"] - mixed_curvature @ sensitivity
    )
    return float(
        solution.theta
        * small_sample_factor(n_clusters, solution.n_obs, n_params)
        * np.linalg.norm(raw_influences)
    )


def _squared_correlation(moments: np.ndarray, centre: float) -> float | None:
    """Return the squared correlation of the outcome and fitted values, or None if either is constant.

    ``moments`` holds the cross-products of (1, outcome - centre, fitted - centre).
    """
    means = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(means, means)
    variances = np.diag(covariance)
    # The computed variance of a constant is rounding error, from both the values and the subtraction.
    if (
        not variances.min()
        > 1e-20 * (centre**2 + variances.max()) + 1e-12 * (means**2).max()
    ):
        return None
    return float(covariance[0, 1] ** 2 / variances.prod())
