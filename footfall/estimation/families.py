"""Likelihood families, as functions of a block's outcomes ``y`` and linear predictors ``eta``."""

from __future__ import annotations

import math
from typing import TYPE_CHECKING

import numpy as np

from footfall.runtime import register_pickle_by_value

if TYPE_CHECKING:
    from footfall.estimation.sums import DesignRows


class Family:
    """Base class for likelihood families. Only families with ``has_dispersion`` use ``theta``."""

    name: str
    is_linear = False
    has_dispersion = False
    # With a canonical link, ``entity_effects`` is exact and the curvature is the expected information.
    is_canonical = True

    def admits(self, y: np.ndarray) -> np.ndarray:
        """Return a mask of the outcomes for which the likelihood is defined."""
        return y >= 0

    def has_finite_effect(
        self, row_counts: np.ndarray, positive_counts: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the groups with a finite fixed effect, given their row and positive-outcome counts."""
        return positive_counts > 0

    def response(self, y: np.ndarray) -> np.ndarray:
        return y

    def mean(self, eta: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def entity_effects(self, rows: DesignRows, offset: np.ndarray) -> np.ndarray:
        """Return each entity's optimal effect given the rest of the linear predictor, or an approximation."""
        raise NotImplementedError

    def log_likelihood(
        self, y: np.ndarray, eta: np.ndarray, theta: float
    ) -> np.ndarray:
        """Return each row's log-likelihood, up to a constant."""
        raise NotImplementedError

    def derivatives(
        self, y: np.ndarray, eta: np.ndarray, theta: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's score and curvature: the first and negated second derivatives in ``eta``."""
        raise NotImplementedError

    def information(self, eta: np.ndarray, theta: float) -> np.ndarray:
        """Return each row's expected (Fisher) information, for non-canonical links."""
        raise NotImplementedError

    def __repr__(self) -> str:
        return self.name


class LeastSquares(Family):
    name = "least squares"
    is_linear = True

    def admits(self, y):
        return np.isfinite(y)

    def has_finite_effect(self, row_counts, positive_counts):
        return row_counts > 0

    def mean(self, eta):
        return eta

    def entity_effects(self, rows, offset):
        return rows.entity_mean(rows.y - offset)

    def log_likelihood(self, y, eta, theta):
        return -0.5 * (y - eta) ** 2

    def derivatives(self, y, eta, theta):
        return y - eta, np.ones_like(y)


class Poisson(Family):
    """Poisson pseudo-likelihood, which allows non-integer outcomes."""

    name = "poisson"

    def mean(self, eta):
        return np.exp(eta)

    def entity_effects(self, rows, offset):
        return np.log(rows.entity_mean(rows.y) / rows.entity_mean(np.exp(offset)))

    def log_likelihood(self, y, eta, theta):
        return y * eta - np.exp(eta)

    def derivatives(self, y, eta, theta):
        mean = np.exp(eta)
        return y - mean, mean


class NegativeBinomial(Poisson):
    """Negative binomial with mean m and variance m + m^2 / theta, in gamma form to allow non-integer outcomes.

    The leading terms of Stirling's formula are cancelled analytically to preserve precision at very large theta.
    """

    name = "negative binomial"
    has_dispersion = True
    is_canonical = False

    def log_likelihood(self, y, eta, theta):
        log_y_term = np.log1p(y / theta)
        log_ratio = log_y_term - np.log1p(np.exp(eta) / theta)
        return (
            y * (eta - 1)
            + (y + theta) * log_ratio
            - log_y_term / 2
            + _stirling_remainder_diff(y, theta, 0)
        )

    def derivatives(self, y, eta, theta):
        mean = np.exp(eta)
        total = theta + mean
        theta_ratio = theta / total
        return theta_ratio * (y - mean), theta_ratio * mean * (y + theta) / total

    def information(self, eta, theta):
        mean = np.exp(eta)
        return theta * mean / (theta + mean)

    def dispersion_derivatives(self, y, eta, theta):
        """Return each row's score and curvature in log(theta), and its mixed curvature with ``eta``."""
        mean = np.exp(eta)
        total, y_ratio = theta + mean, y / (y + theta)
        scaled_residual = (y - mean) / total
        # Compute log(1 + x) - x for the scaled residual, using the Taylor series near zero to avoid cancellation.
        series = -(scaled_residual**2) * np.polyval(
            [1 / power for power in range(7, 1, -1)], -scaled_residual
        )
        log1pmx = np.where(
            np.abs(scaled_residual) < 0.003,
            series,
            np.log((y + theta) / total) - scaled_residual,
        )
        score = theta * (log1pmx + _stirling_remainder_diff(y, theta, 1)) + y_ratio / 2
        second_order_term = theta**2 * (
            scaled_residual**2 / (y + theta) + _stirling_remainder_diff(y, theta, 2)
        ) - y_ratio * (1 - y_ratio / 2)
        return (
            score,
            -second_order_term - score,
            -theta * mean * scaled_residual / total,
        )


class Probit(Family):
    """Probit model for the probability that the outcome is positive."""

    name = "probit"
    is_canonical = False

    def has_finite_effect(self, row_counts, positive_counts):
        return (positive_counts > 0) & (positive_counts < row_counts)

    def response(self, y):
        return (y > 0).astype(float)

    def mean(self, eta):
        return normal_cdf(eta)

    def entity_effects(self, rows, offset):
        positive_rate = rows.entity_mean(rows.y)
        return np.log(
            positive_rate / (1 - positive_rate)
        ) / _LOGITS_PER_PROBIT - rows.entity_mean(offset)

    def log_likelihood(self, y, eta, theta):
        return np.log(normal_cdf((2 * y - 1) * eta))

    def derivatives(self, y, eta, theta):
        sign = 2 * y - 1
        z = np.clip(sign * eta, -_NORMAL_RANGE, _NORMAL_RANGE)
        inverse_mills = normal_density(z) / normal_cdf(z)
        return sign * inverse_mills, inverse_mills * (inverse_mills + z)

    def information(self, eta, theta):
        z = np.maximum(-np.abs(eta), -_NORMAL_RANGE)
        tail, density = normal_cdf(z), normal_density(z)
        return (density / tail) * (density / (1 - tail))


LEAST_SQUARES = LeastSquares()
POISSON = Poisson()
NEGATIVE_BINOMIAL = NegativeBinomial()
PROBIT = Probit()

_LOGITS_PER_PROBIT = 1.7
# Normal tail probabilities underflow beyond this bound.
_NORMAL_RANGE = 35.0

# The Bernoulli numbers B2 to B14, enough for Stirling's series to reach double precision for x >= 10.
_BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6)
_STIRLING_THRESHOLD = 10


def normal_density(z: np.ndarray) -> np.ndarray:
    return np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)


def normal_cdf(z: np.ndarray) -> np.ndarray:
    """Return the standard normal CDF, with full relative precision far into the lower tail."""
    abs_z = np.fmin(np.abs(z), _MILLS_NODES[-1])
    node_idx = np.rint(abs_z * _NODES_PER_UNIT).astype(np.intp)
    offset = abs_z - _MILLS_NODES.take(node_idx)
    mills_ratio = np.zeros(len(z))
    for coefficients in reversed(_MILLS_COEFFICIENTS):
        mills_ratio *= offset
        mills_ratio += coefficients.take(node_idx)
    tail = mills_ratio * normal_density(z)
    return np.where(z < 0, tail, 1 - tail)


def _mills_taylor_coefficients(x: np.ndarray, terms: int) -> list[np.ndarray]:
    """Return the Taylor coefficients at ``x`` of the Mills ratio M (upper tail / density), using M' = x M - 1."""
    mills_ratio = np.array(
        [math.erfc(value / math.sqrt(2)) / 2 for value in x]
    ) / normal_density(x)
    series = [mills_ratio, x * mills_ratio - 1]
    for power in range(2, terms):
        series.append((x * series[-1] + series[-2]) / power)
    return series


_NODES_PER_UNIT = 32
_MILLS_NODES = np.arange(37 * _NODES_PER_UNIT + 1) / _NODES_PER_UNIT
_MILLS_COEFFICIENTS = _mills_taylor_coefficients(_MILLS_NODES, terms=7)


def log_gamma(x: np.ndarray, derivative: int) -> np.ndarray:
    """Return the log-gamma function at positive ``x``, or its first or second derivative."""
    return _stirling_leading_terms(x, derivative) + _stirling_remainder(x, derivative)


def _stirling_leading_terms(x: np.ndarray, derivative: int) -> np.ndarray:
    if derivative == 0:
        return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi)
    return np.log(x) - 0.5 / x if derivative == 1 else (1 + 0.5 / x) / x


def _stirling_remainder(x: np.ndarray, derivative: int) -> np.ndarray:
    """Return :func:`log_gamma` minus the leading terms of Stirling's formula."""
    is_small = x < _STIRLING_THRESHOLD
    z = x + _STIRLING_THRESHOLD * is_small
    inverse_square, remainder = 1 / (z * z), 0.0
    for k, bernoulli in reversed(list(enumerate(_BERNOULLI, start=1))):
        remainder = (
            remainder + bernoulli / math.perm(2 * k, 2 - derivative)
        ) * inverse_square
    remainder = (
        remainder * z
        if derivative == 0
        else -remainder if derivative == 1 else remainder / z
    )

    # Small arguments were shifted up by an integer; undo the shift with the gamma function's recurrence.
    shifted_args = x[is_small] + np.arange(_STIRLING_THRESHOLD)[:, None]
    correction = (
        -np.log(shifted_args.prod(axis=0))
        if derivative == 0
        else ((-1 / shifted_args) ** derivative).sum(axis=0)
    )
    remainder[is_small] += (
        _stirling_leading_terms(z[is_small], derivative)
        + correction
        - _stirling_leading_terms(x[is_small], derivative)
    )
    return remainder


def _stirling_remainder_diff(
    y: np.ndarray, theta: float, derivative: int
) -> np.ndarray:
    return _stirling_remainder(y + theta, derivative) - _stirling_remainder(
        np.array([theta]), derivative
    )


register_pickle_by_value(__name__)
