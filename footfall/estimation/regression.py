"""Plain least squares on several terms, with heteroskedasticity-robust errors."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from footfall.estimation.algebra import (
    find_independent_columns_qr,
    solve_cholesky,
    solve_upper_triangular,
)
from footfall.estimation.model import Regressor, to_named_terms
from footfall.estimation.results import Coefficient, Fit
from footfall.estimation.triangles import QRFactor, compute_qr_factors
from footfall.functions.literals import Sql, array_of, literal, alias_expressions
from footfall.functions.numeric import all_finite, row_sum

INTERCEPT = Regressor("intercept", "1")


def fit_regression(
    df: DataFrame, outcome: Sql, terms: Sequence[Sql | Regressor], weight: Sql = "1"
) -> Fit:
    """Regress ``outcome`` on ``terms``; include ``INTERCEPT`` in ``terms`` to fit a constant.

    Rows with a null or non-finite value, or without a positive ``weight``, are dropped. A term that is collinear
    with earlier terms is omitted. Standard errors use the HC1 estimator (the row-level sandwich scaled by
    n / (n - K)) and are missing unless there are more rows than retained terms.

    ``df`` is read twice, so it should be materialized: once for the QR factor of the rows, and once for that of
    their scores. Cross-products are never formed, so terms with very different scales or large means lose no precision.
    """
    regressors = to_named_terms(terms)
    numeric_exprs = {f"x{i}": term.expression for i, term in enumerate(regressors)} | {
        "y": outcome
    }
    weighted_exprs = {
        name: f"double({expr}) * sqrt({weight})" for name, expr in numeric_exprs.items()
    }
    weighted_df = (
        df.where(f"({weight}) > 0")
        .selectExpr(alias_expressions(weighted_exprs))
        .where(all_finite(numeric_exprs))
    )
    n_obs, r_full = _compute_qr_factor(weighted_df, list(numeric_exprs))
    independent_cols = find_independent_columns_qr(r_full[:, :-1])
    r_reduced = np.linalg.qr(r_full[:, [*independent_cols, -1]], "r")[
        : len(independent_cols)
    ]
    estimates, influences = (
        dict(
            zip(
                independent_cols,
                solve_upper_triangular(r_reduced[:, :-1], r_reduced[:, -1]).tolist(),
            )
        ),
        {},
    )

    residual_dof = n_obs - len(independent_cols)
    if independent_cols and residual_dof > 0:
        residual = row_sum(
            [
                "y",
                *(f"x{i} * {literal(-estimate)}" for i, estimate in estimates.items()),
            ]
        )
        _, r_scores = _compute_qr_factor(
            weighted_df, [f"x{i} * {residual}" for i in independent_cols]
        )
        influences = dict(
            zip(
                independent_cols,
                math.sqrt(n_obs / residual_dof)
                * solve_cholesky(r_reduced[:, :-1].T, r_scores.T),
            )
        )
    coefficients = [
        Coefficient(term.name, estimates.get(i), influences.get(i), residual_dof)
        for i, term in enumerate(regressors)
    ]
    return Fit(coefficients, n_obs, converged=True if n_obs else None).logged(outcome)


def _compute_qr_factor(df: DataFrame, columns: Sequence[Sql]) -> QRFactor:
    qr_factors = compute_qr_factors(
        df.selectExpr("0 as matrix", f"{array_of(columns)} as cells")
    )
    return qr_factors.get(0, QRFactor(0, np.zeros((0, len(columns)))))
