import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.estimation import Coefficient, Fit
from footfall.estimation.algebra import find_independent_columns, solve
from footfall.estimation.families import (
    LEAST_SQUARES,
    NEGATIVE_BINOMIAL,
    POISSON,
    PROBIT,
    log_gamma,
    normal_cdf,
)


def make_independent_fit(*estimates):
    influence = np.eye(len(estimates))
    return Fit(
        [
            Coefficient(f"b{i}", value, influence[i])
            for i, value in enumerate(estimates)
        ],
        n_obs=1234,
        clusters=9,
    )


def test_wald_tests():
    assert make_independent_fit(1, 2).wald_test(["b0", "b1"]) == pytest.approx(
        (5, 2, 0.082085), rel=1e-5
    )
    assert make_independent_fit(1.959964).wald_test(["b0"]).p_value == pytest.approx(
        0.05, rel=1e-5
    )
    joint_test = make_independent_fit(math.sqrt(7.814728), 0, 0).wald_test(
        ["b0", "b1", "b2"]
    )
    assert joint_test.p_value == pytest.approx(0.05, rel=1e-5)
    assert make_independent_fit(1, 2).wald_test(["b0", "b0"]) == (None, 2, None)
    assert make_independent_fit(1, 2).wald_test(["b0", "absent"]) == (None, 2, None)


@pytest.mark.parametrize(
    "freedom, critical",
    [(1, 12.706205), (2, 4.302653), (5, 2.570582), (30, 2.042272), (None, 1.959964)],
)
def test_p_values_match_critical_value_tables(freedom, critical):
    coefficient = Coefficient.with_error(
        "b", -critical, 1.0, degrees_of_freedom=freedom
    )
    assert coefficient.p_value == pytest.approx(0.05, rel=1e-5)


def test_effects_are_proportional_changes():
    doubling_coef = Coefficient.with_error("b", math.log(2), 0.1)
    assert (doubling_coef.effect, doubling_coef.effect_error, doubling_coef.stars) == (
        pytest.approx(1),
        pytest.approx(0.2),
        "***",
    )
    assert [Coefficient.with_error("b", z, 1.0).stars for z in (1.6, 1.7, 2.0)] == [
        "",
        "*",
        "**",
    ]
    zero_se_coef = Coefficient.with_error("b", 1.0, 0.0)
    assert (
        zero_se_coef.effect_error,
        zero_se_coef.z,
        zero_se_coef.p_value,
        zero_se_coef.stars,
    ) == (0, None, None, None)
    overflow_coef = Coefficient.with_error("b", 800.0, 1.0)
    assert (overflow_coef.effect, overflow_coef.effect_error) == (None, None)


def test_normal_cdf_is_accurate_in_both_tails():
    z = np.append(np.linspace(-37, 37, 20_001), [-np.inf, -50, 0, 50, np.inf, np.nan])
    np.testing.assert_allclose(
        normal_cdf(z), [math.erfc(-value / math.sqrt(2)) / 2 for value in z], rtol=1e-12
    )


@given(st.floats(1e-3, 1e7))
def test_log_gamma_and_its_recurrences(x):
    pair = np.array([x, x + 1])
    assert log_gamma(pair, 0)[0] == pytest.approx(math.lgamma(x), rel=1e-13, abs=1e-13)
    assert np.diff(log_gamma(pair, 1))[0] == pytest.approx(1 / x, rel=1e-12, abs=1e-14)
    assert np.diff(log_gamma(pair, 2))[0] == pytest.approx(-1 / x**2, rel=1e-8)


@pytest.mark.parametrize(
    "family", [LEAST_SQUARES, POISSON, PROBIT, NEGATIVE_BINOMIAL], ids=repr
)
def test_derivatives_match_finite_differences(family):
    y = family.response(np.array([0, 0, 0.5, 3, 40]))
    eta = np.array([-4, 6, 0.1, -7, 3])
    h = 1e-3
    left, center, right = (
        family.log_likelihood(y, eta + shift, 2.5) for shift in (-h, 0, h)
    )
    score, curvature = family.derivatives(y, eta, 2.5)
    np.testing.assert_allclose(score, (right - left) / (2 * h), rtol=1e-5)
    np.testing.assert_allclose(curvature, (2 * center - left - right) / h**2, rtol=1e-4)


@pytest.mark.parametrize("theta", [1e9, 1e13])
def test_dispersion_derivatives_are_accurate_near_poisson_limit(theta):
    y = np.array([0, 0.5, 3, 40])
    eta = np.array([-1, 0.1, 2, 3])
    limit_score = ((y - np.exp(eta)) ** 2 - y) / 2
    score, curvature, _ = NEGATIVE_BINOMIAL.dispersion_derivatives(y, eta, theta)
    np.testing.assert_allclose(
        [score * theta, curvature * theta], [-limit_score] * 2, rtol=1e-6
    )


def test_rank_detection_handles_badly_scaled_columns():
    # The third column is the tiny difference between the first two, with weights simulating about 1e8 rows.
    row_weights = np.array([1e8 / 3, 1e8 / 7, 1.0, 1.0])
    columns = np.array(
        [
            [1, 1, 0, 0],
            [1, 1, 1, 0],
            [0, 0, 1, 0],
            [0, 0, 0, 0],
            [0, 0, 0, 1],
            [1, 0, 0, 0],
        ]
    )
    cross_products = (columns * row_weights) @ columns.T
    assert find_independent_columns(
        cross_products, np.diag(cross_products)
    ).tolist() == [0, 1, 4, 5]


def test_solves_nonsingular_and_singular_systems():
    factor = np.random.default_rng(0).normal(size=(6, 9))
    matrix = factor @ factor.T
    expected = np.arange(12.0).reshape(6, 2)
    np.testing.assert_allclose(solve(matrix, matrix @ expected), expected, atol=1e-10)
    np.testing.assert_allclose(solve(np.ones((2, 2)), np.array([2.0, 2.0])), [1, 1])
