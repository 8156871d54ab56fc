"""Plain least squares with robust errors, against NumPy."""

import numpy as np
import pandas as pd
import pytest

from footfall.estimation import INTERCEPT, Regressor, fit_regression
from tests.support.panels import materialize_panel


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(11)
    points = pd.DataFrame(
        {
            "a": rng.normal(size=30_000),
            "b": rng.integers(0, 2, 30_000),
            "w": rng.random(30_000),
        }
    )
    return points.assign(
        y=1 + 2 * points.a - points.b + rng.normal(size=30_000) * (1 + points.a**2)
    )


@pytest.fixture(scope="module")
def df(spark, points):
    invalid_rows = pd.DataFrame(
        {
            "a": [None, np.inf, 1, 1],
            "b": 1,
            "w": [1, 1, 1, None],
            "y": [1, 1, -np.inf, np.nan],
        }
    )
    return materialize_panel(spark, pd.concat([points, invalid_rows])).repartition(5)


@pytest.mark.parametrize("weight", ["1", "w"])
def test_estimates_and_hc1_covariance_match_closed_form(df, points, weight, caplog):
    terms = [
        INTERCEPT,
        "a",
        Regressor("zero", "0"),
        "b",
        Regressor("not_b", "1 - b"),
        Regressor("mix", "a / 3 + b"),
    ]
    fit = fit_regression(df, "y", terms, weight)
    sqrt_w = np.sqrt(points.w.to_numpy()) if weight == "w" else np.ones(len(points))
    x = np.column_stack([sqrt_w, sqrt_w * points.a, sqrt_w * points.b])
    y = sqrt_w * points.y.to_numpy()
    x_pinv = np.linalg.pinv(x)
    influence = x_pinv * (y - x @ (x_pinv @ y))
    covariance = influence @ influence.T * len(y) / (len(y) - 3)
    coefficients = [fit.terms[name] for name in ("intercept", "a", "b")]
    assert (fit.n_obs, fit.omitted_terms) == (
        len(points),
        ["zero", "not_b", "mix"],
    ) and "'not_b'" in caplog.text
    np.testing.assert_allclose(
        [term.estimate for term in coefficients], x_pinv @ y, rtol=1e-10
    )
    np.testing.assert_allclose(
        [[term.covariance(other) for other in coefficients] for term in coefficients],
        covariance,
        rtol=1e-8,
    )


def test_large_regressor_mean_preserves_precision(df):
    baseline, shifted = (
        fit_regression(df, "y", [INTERCEPT, Regressor("a", expr)]).terms["a"]
        for expr in ("a", "a + 1e7")
    )
    assert (shifted.estimate, shifted.std_error) == pytest.approx(
        (baseline.estimate, baseline.std_error), rel=1e-6
    )


def test_saturated_fit_has_no_standard_errors_and_empty_fit_has_no_estimates(spark):
    df = materialize_panel(
        spark, pd.DataFrame({"a": [1.0, 3], "b": [5.0, 2], "y": [2.0, 8]})
    )
    saturated_fit = fit_regression(df, "y", [INTERCEPT, "a", "b"])
    assert [term.estimate for term in saturated_fit.coefficients] == pytest.approx(
        [-1, 3, None]
    )
    assert [term.std_error for term in saturated_fit.coefficients] == [None] * 3
    empty_fit = fit_regression(df, "y", [INTERCEPT, "a"], weight="0")
    assert (empty_fit.n_obs, empty_fit.omitted_terms, empty_fit.converged) == (
        0,
        ["intercept", "a"],
        None,
    )
