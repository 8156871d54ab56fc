"""Newton's method for a single model, implemented as a generator.

The generator yields the next aggregation to run over the panel and receives the totals. It never runs
a Spark job itself, so the caller can batch requests from many models into one job.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Generator
from dataclasses import dataclass, replace
from functools import partial
from typing import TypeVar

import numpy as np

from footfall.estimation.algebra import find_independent_columns, solve
from footfall.estimation.statistics import PartialAggregate
from footfall.estimation.sums import (
    INITIAL_THETA,
    Block,
    Design,
    Sums,
    census,
    census_and_start,
    likelihood,
)

T = TypeVar("T")
Passes = Generator[Callable[[Block], Sums], Sums, T]

MAX_STEPS = 100
# Step sizes are measured as changes in the linear predictor. Convergence is quadratic, so the pass after a step
# below NEAR_CONVERGENCE_TOLERANCE may be the last, and also computes the sums needed for standard errors.
NEAR_CONVERGENCE_TOLERANCE = 1e-3
TOLERANCE = 1e-10
# Below this size, steps that have stopped shrinking are treated as floating-point noise.
NOISE_FLOOR = 1e-6
# Relative decrease in log-likelihood that is tolerated as floating-point noise.
LIKELIHOOD_TOLERANCE = 1e-9
# The likelihood has no finite optimum if its curvature along the step has fallen by this factor.
FLAT_CURVATURE_THRESHOLD = 1e-8
# Once theta exceeds the outcome scale by this factor, the log-likelihood is quadratic in 1 / theta.
POISSON_LIMIT_THETA = 1e4


@dataclass
class Solution:
    """Optimizer state: ``sums`` are evaluated at ``coefficients``, and ``free`` indexes the non-omitted columns."""

    design: Design
    counts: Sums
    free: np.ndarray
    coefficients: np.ndarray
    clusters: int
    theta: float = INITIAL_THETA
    sums: Sums | None = None
    converged: bool = False
    steps: int = 0

    @property
    def n_obs(self) -> int:
        return int(np.rint(self.counts["n_obs"]))

    @property
    def mean_outcome(self) -> float:
        return float(self.counts["outcome"]) / self.n_obs

    @property
    def hessian(self) -> np.ndarray:
        return self.sums["hessian"][np.ix_(self.free, self.free)]

    @property
    def is_at_poisson_limit(self) -> bool:
        """Whether the likelihood keeps increasing as theta goes to infinity, so theta has no finite estimate.

        Near that limit the log-likelihood is s / theta - j / (2 theta^2), where s is the overdispersion score of
        a Poisson fit. The gradient and curvature in log(theta) give the sign of s, which alone determines the
        result; theta is not capped.
        """
        outcome_scale = 1 + self.counts["outcome_squares"] / self.counts["outcome"]
        if self.theta < POISSON_LIMIT_THETA * outcome_scale:
            return False
        *_, gradient, curvature = _profile_in_theta(self)
        return bool(curvature <= 2 * gradient)

    def bind(self, compute: Callable[..., T]) -> Callable[[Block], T]:
        """Bind the current design, coefficients and theta to ``compute``, returning a function of a block."""
        return partial(
            compute,
            design=self.design,
            coefficients=self.coefficients,
            theta=self.theta,
        )


def drop_separated_levels(
    design: Design, count_fn: Callable[..., Sums] = census
) -> Passes[tuple[Design, Sums]]:
    """Iteratively drop levels with no finite effect. Separated entities are dropped locally by each task."""
    while True:
        counts = yield partial(count_fn, design=design)
        dropped = {}
        for factor_idx in (design.time, *design.screens):
            row_counts = np.rint(counts[f"rows {factor_idx}"])
            positive_counts = np.rint(counts[f"positives {factor_idx}"])
            is_finite = design.family.has_finite_effect(row_counts, positive_counts)
            if row_counts[~is_finite].any():
                dropped[factor_idx] = np.flatnonzero(~is_finite)
        if not dropped:
            return design, counts
        design = replace(design, dropped_levels=design.dropped_levels | dropped)


def maximise(design: Design) -> Passes[Solution]:
    """Drop separated levels, omit collinear columns, and maximise the likelihood over the remaining columns.

    The optimizer starts from the sums of the last separation check, so least squares needs two passes in total.
    """
    design, counts = yield from drop_separated_levels(design, census_and_start)
    free = find_independent_columns(counts.pop("within"), counts["squares"])
    n_clusters = int(np.count_nonzero(counts[f"rows {design.cluster}"]))
    solution = Solution(design, counts, free, np.zeros(design.width), n_clusters)
    if solution.n_obs:
        solution.sums, solution.steps = counts, 1
        solution.converged = yield from _run_newton(solution)
        if "cluster_scores" not in solution.sums:
            yield from _line_search(solution, 0.0, 0.0, is_closing=True)
    return solution


def _run_newton(solution: Solution) -> Passes[bool]:
    """Run damped Newton iterations and return whether they converged to a finite optimum."""
    is_linear = solution.design.family.is_linear
    scales = _coefficient_scales(solution)
    initial_hessian = solution.hessian
    # In a linear model the predictor has the outcome's units; in other families it is dimensionless.
    predictor_scale = max(1.0, abs(solution.mean_outcome)) if is_linear else 1.0
    is_closing, prev_step_size = False, math.inf
    while solution.steps < MAX_STEPS:
        step, theta_step = _compute_newton_step(solution)
        step_size = max(
            np.abs(step * scales).max(initial=0.0) / predictor_scale, abs(theta_step)
        )
        if is_closing and (
            step_size <= TOLERANCE or prev_step_size / 2 <= step_size <= NOISE_FLOOR
        ):
            solution.coefficients[solution.free] += step
            theta_diverged = (
                solution.design.family.has_dispersion and solution.is_at_poisson_limit
            )
            return not (theta_diverged or solution.sums["unfinished"])
        if not step @ solution.hessian @ step >= FLAT_CURVATURE_THRESHOLD * (
            step @ initial_hessian @ step
        ):
            return False
        damping = (
            1.0
            if is_linear or step_size <= 1
            else (1 + math.log(step_size)) / step_size
        )
        is_closing = is_linear or step_size < NEAR_CONVERGENCE_TOLERANCE
        prev_step_size = step_size
        yield from _line_search(
            solution, damping * step, damping * theta_step, is_closing
        )
    return False


def _line_search(
    solution: Solution, step: np.ndarray | float, theta_step: float, is_closing: bool
) -> Passes[None]:
    """Apply a step with backtracking, halving it until the likelihood no longer decreases."""
    while True:
        coefficients = solution.coefficients.copy()
        coefficients[solution.free] += step
        theta = solution.theta * math.exp(theta_step)
        centre = solution.mean_outcome if is_closing else None
        sums = yield partial(
            likelihood,
            design=solution.design,
            coefficients=coefficients,
            theta=theta,
            centre=centre,
        )
        solution.steps += 1
        if not (np.any(step) or theta_step) or is_step_acceptable(sums, solution.sums):
            solution.coefficients, solution.theta, solution.sums = (
                coefficients,
                theta,
                sums,
            )
            return
        if solution.steps >= MAX_STEPS:
            return
        step, theta_step = step / 2, theta_step / 2


def is_step_acceptable(sums: Sums, prev_sums: Sums) -> bool:
    """Return whether all sums are finite and the log-likelihood has not decreased beyond the tolerance."""
    lower_bound = prev_sums["log_likelihood"] - LIKELIHOOD_TOLERANCE * (
        abs(prev_sums["log_likelihood"]) + 1
    )
    numeric_sums = (
        values for values in sums.values() if not isinstance(values, PartialAggregate)
    )
    return bool(sums["log_likelihood"] >= lower_bound) and all(
        np.isfinite(values).all() for values in numeric_sums
    )


def _coefficient_scales(solution: Solution) -> np.ndarray:
    """Return the typical change in an affected row's predictor per unit change in each free coefficient."""
    is_numeric = np.isin(solution.free, list(solution.design.regressors))
    return np.where(
        is_numeric,
        np.sqrt(solution.counts["squares"][solution.free] / solution.n_obs),
        1.0,
    )


def _compute_newton_step(solution: Solution) -> tuple[np.ndarray, float]:
    """Compute the joint Newton step for the free coefficients and log(theta)."""
    if not solution.design.family.has_dispersion or solution.is_at_poisson_limit:
        return solve(solution.hessian, solution.sums["gradient"][solution.free]), 0.0
    step, sensitivity, gradient, curvature = _profile_in_theta(solution)
    # The likelihood is concave in log(theta) only near its maximum. Elsewhere, take a unit step along the gradient.
    theta_step = float(
        np.arcsinh(gradient / curvature) if curvature > 0 else np.sign(gradient)
    )
    return step - sensitivity * theta_step, theta_step


def _profile_in_theta(
    solution: Solution,
) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Return the step at fixed theta, its sensitivity to log(theta), and the profile gradient and curvature."""
    sums, free = solution.sums, solution.free
    mixed_partials = sums["theta_mixed"][free]
    step, sensitivity = solve(
        solution.hessian, np.column_stack([sums["gradient"][free], mixed_partials])
    ).T
    return (
        step,
        sensitivity,
        sums["theta_gradient"] - mixed_partials @ step,
        sums["theta_hessian"] - mixed_partials @ sensitivity,
    )
