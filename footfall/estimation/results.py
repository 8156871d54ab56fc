"""Model fit results: coefficients, cluster-robust covariances, hypothesis tests and coefficient averages."""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from footfall.estimation.algebra import solve

logger = logging.getLogger(__name__)

# Pairs of (exclusive p-value threshold, significance marker).
SIGNIFICANCE_STARS = ((0.01, "***"), (0.05, "**"), (0.1, "*"))

_MAX_EXPONENT = math.log(sys.float_info.max)


@dataclass(frozen=True, eq=False)
class Coefficient:
    """The coefficient of one term, or of one ``level`` of a factor. Omitted terms have no estimate.

    ``influence`` holds each cluster's influence on the estimate, or a rotation of that vector. The inner product
    of two such vectors is their covariance, which avoids materializing the covariance matrix of a wide model.
    """

    term: str
    estimate: float | None
    influence: np.ndarray | None = field(default=None, repr=False)
    degrees_of_freedom: int | None = None
    level: tuple = ()
    level_rows: int | None = None
    level_weight: float | None = None

    @classmethod
    def with_error(
        cls, term: str, estimate: float | None, std_error: float | None, **kwargs
    ) -> Coefficient:
        """Create a coefficient from its standard error alone, when covariances are unknown."""
        return cls(
            term,
            estimate,
            None if std_error is None else np.array([std_error]),
            **kwargs,
        )

    @property
    def std_error(self) -> float | None:
        return None if self.influence is None else float(np.linalg.norm(self.influence))

    def covariance(self, other: Coefficient) -> float | None:
        return (
            None
            if self.influence is None or other.influence is None
            else float(self.influence @ other.influence)
        )

    @property
    def effect(self) -> float | None:
        """The proportional change in the outcome for a log-scale coefficient, or None on overflow."""
        return (
            None
            if self.estimate is None or self.estimate >= _MAX_EXPONENT
            else math.expm1(self.estimate)
        )

    @property
    def effect_error(self) -> float | None:
        """The delta-method standard error of ``effect``."""
        if self.effect is None or self.std_error is None:
            return None
        error = math.exp(self.estimate) * self.std_error
        return error if math.isfinite(error) else None

    @property
    def z(self) -> float | None:
        return self.estimate / self.std_error if self.std_error else None

    @property
    def p_value(self) -> float | None:
        """The two-sided p-value, using Student's t if ``degrees_of_freedom`` is set and the normal otherwise."""
        if self.z is None:
            return None
        if self.degrees_of_freedom is None:
            return math.erfc(abs(self.z) / math.sqrt(2))
        return _student_t_p_value(self.z, self.degrees_of_freedom)

    @property
    def stars(self) -> str | None:
        p_value = self.p_value
        return (
            None
            if p_value is None
            else next(
                (marker for alpha, marker in SIGNIFICANCE_STARS if p_value < alpha), ""
            )
        )


class WaldTest(NamedTuple):
    statistic: float | None
    df: int
    p_value: float | None


@dataclass(frozen=True, eq=False)
class Fit:
    """A fitted model. All metrics refer to the estimation sample; ``converged`` is None if that is empty.

    ``statistics`` maps the name of each requested statistic to its value. ``levels`` maps the name of each
    user-specified set of fixed effects to its number of levels.
    """

    coefficients: Sequence[Coefficient]
    n_obs: int
    entities: int | None = None
    clusters: int | None = None
    time_levels: int | None = None
    mean_outcome: float | None = None
    squared_correlation: float | None = None
    theta: float | None = None
    theta_error: float | None = None
    converged: bool | None = None
    steps: int = 0
    statistics: Mapping[str, float | None] = field(default_factory=dict)
    levels: Mapping[str, int] = field(default_factory=dict)

    @property
    def terms(self) -> dict[str, Coefficient]:
        """The coefficients of the numeric terms, keyed by name."""
        return {
            coefficient.term: coefficient
            for coefficient in self.coefficients
            if not coefficient.level
        }

    @property
    def indicators(self) -> list[Coefficient]:
        """The coefficients of the factor levels present in the estimation sample."""
        return [coefficient for coefficient in self.coefficients if coefficient.level]

    @property
    def omitted(self) -> list[Coefficient]:
        """The terms and levels omitted for collinearity with the fixed effects and earlier terms."""
        return [
            coefficient
            for coefficient in self.coefficients
            if coefficient.estimate is None
        ]

    @property
    def omitted_terms(self) -> list[str]:
        """The names of the omitted numeric terms."""
        return [
            coefficient.term for coefficient in self.omitted if not coefficient.level
        ]

    def logged(self, name: Hashable) -> Fit:
        """Log the convergence status and omitted terms, and return ``self``."""
        if self.converged is False:
            logger.warning(
                "fit %s did not converge in %d steps; it may have no finite optimum",
                name,
                self.steps,
            )
        if self.n_obs and self.omitted_terms:
            logger.warning(
                "fit %s omits %s, which depend on its effects and earlier terms",
                name,
                self.omitted_terms,
            )
        summary = name, self.n_obs, self.converged, len(self.omitted)
        logger.info("fit %s: %d rows, converged: %s, %d coefficients omitted", *summary)
        return self

    def wald_test(self, terms: Sequence[str]) -> WaldTest:
        """Run a chi-squared Wald test that ``terms`` are jointly zero. Requires more clusters than terms."""
        coefs = [self.terms.get(term) for term in terms]
        undefined_result = WaldTest(None, len(terms), None)
        if any(coef is None or not coef.std_error for coef in coefs) or (
            self.clusters or 0
        ) <= len(terms):
            return undefined_result
        normalized_influence = np.array(
            [coef.influence / coef.std_error for coef in coefs]
        )
        correlation = normalized_influence @ normalized_influence.T
        if (
            not np.isfinite(correlation).all()
            or np.linalg.eigvalsh(correlation)[0] < 1e-12
        ):
            return undefined_result
        z = np.array([coef.z for coef in coefs])
        statistic = float(z @ solve(correlation, z))
        return WaldTest(
            statistic, len(terms), _chi_squared_p_value(statistic, len(terms))
        )


def small_sample_factor(n_clusters: int, n_obs: int, n_params: int) -> float:
    """Return the standard small-sample correction for clustered standard errors.

    Requires at least two clusters and more observations than parameters.
    """
    return math.sqrt(n_clusters / (n_clusters - 1) * (n_obs - 1) / (n_obs - n_params))


def average_coefficients(name: str, indicators: Sequence[Coefficient]) -> Coefficient:
    """Average the non-omitted indicator coefficients, weighting each by the total weight of its rows."""
    estimated = [
        indicator for indicator in indicators if indicator.estimate is not None
    ]
    if not estimated:
        return Coefficient(name, None)
    weights = [indicator.level_weight for indicator in estimated]
    estimate = float(
        np.average([indicator.estimate for indicator in estimated], weights=weights)
    )
    if estimated[0].influence is None:
        return Coefficient(name, estimate)
    influence = np.average(
        [indicator.influence for indicator in estimated], axis=0, weights=weights
    )
    return Coefficient(name, estimate, influence, estimated[0].degrees_of_freedom)


def _chi_squared_p_value(statistic: float, df: int) -> float:
    """Compute the upper-tail probability using the finite series for integer degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    powers = (df / 2 - k for k in range(1, df // 2 + 1))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return series + (math.erfc(math.sqrt(half)) if df % 2 else 0.0)


def _student_t_p_value(t: float, df: int) -> float:
    """Compute the two-sided p-value using the finite series for integer ``df`` (Abramowitz and Stegun, 26.7.3-4)."""
    angle = math.atan(abs(t) / math.sqrt(df))
    series = 0.0
    term = math.sin(angle) * math.cos(angle) ** (df % 2)
    for power in range(df % 2, df - 1, 2):
        series += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    return max(0.0, 1 - (2 / math.pi * (angle + series) if df % 2 else series))
