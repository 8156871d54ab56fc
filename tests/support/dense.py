"""Dense reference fits with a dummy column per fixed-effect level, used to validate the distributed estimator."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

_erfc = np.vectorize(math.erfc, otypes=[float])
_lgamma = np.vectorize(math.lgamma, otypes=[float])


@dataclass
class DenseFit:
    rows: pd.DataFrame
    estimates: dict
    covariance: pd.DataFrame | None = None
    response: np.ndarray | None = None
    fitted: np.ndarray | None = None
    theta: float | None = None
    theta_error: float | None = None

    def error(self, term):
        if self.estimates[term] is None or self.covariance is None:
            return None
        return math.sqrt(self.covariance.at[term, term])


def drop_separated_groups(df, groups, family):
    """Iteratively drop groups whose outcome ``y`` implies an infinite fixed effect (perfect separation)."""
    while family != "ols":
        previous_count = len(df)
        for group in groups:
            positive_share = (
                (df.y > 0).groupby([df[name] for name in group]).transform("mean")
            )
            df = df[
                ~(
                    (positive_share == 0)
                    | ((positive_share == 1) & (family == "probit"))
                )
            ]
        if len(df) == previous_count:
            break
    return df


def fit_dense(df, terms, fixed_effects, cluster, family, counted=(1,)):
    """Regress ``y`` on the ``terms`` columns, using the weight column ``w`` and the ``offset`` column if present.

    ``counted`` holds the indices of the fixed effects whose levels count as parameters in the small-sample correction.
    """
    if df.empty:
        return DenseFit(df, dict.fromkeys(terms))
    dummies = [
        pd.get_dummies(df.groupby(list(group)).ngroup()).to_numpy(float)
        for group in fixed_effects
    ]
    x = np.hstack([*dummies, df[terms].to_numpy(float)])
    is_independent = _independent_column_mask(x)
    identified_terms = [
        term
        for term, keep in zip(terms, is_independent[x.shape[1] - len(terms) :])
        if keep
    ]
    x, y = x[:, is_independent], df.y.to_numpy(float)
    w = df.w.to_numpy(float) if "w" in df else np.ones(len(df))
    y = (y > 0) * 1.0 if family == "probit" else y

    theta = 1.0 if family == "negbin" else None
    eta = y - 0.5 if family in ("ols", "probit") else np.log((y + y.mean()) / 2)
    offset = df.offset.to_numpy(float) if "offset" in df else 0.0
    # Weight the initial fit by the means so it is accurate for large counts and the first step does not overshoot.
    weighted_xt = x.T * np.exp(eta) if family == "poisson" else x.T
    beta = _scaled_pinv(weighted_xt @ x) @ (weighted_xt @ (eta - offset))
    for _ in range(200):
        mean, dmean_deta, variance = _moments(family, x @ beta + offset, theta)
        inverse_information = _scaled_pinv((x.T * (w * dmean_deta**2 / variance)) @ x)
        scores = w * (y - mean) * dmean_deta / variance
        step = inverse_information @ (x.T @ scores)
        if family == "negbin":
            step = _scaled_pinv(
                (x.T * (w * theta * mean * (y + theta) / (mean + theta) ** 2)) @ x
            ) @ (x.T @ scores)
            step /= max(1.0, np.abs(x @ step).max())
        beta = beta + step
        if np.abs(x @ step).max() < 1e-9:
            break
        if family == "negbin":
            theta = _update_theta(y, mean, theta)
    else:
        raise ArithmeticError("the dense fit has no finite optimum")

    n_dummies = x.shape[1] - len(identified_terms)
    fit = DenseFit(
        df,
        dict.fromkeys(terms) | dict(zip(identified_terms, beta[n_dummies:])),
        response=y,
        fitted=mean,
        theta=theta,
    )
    influence = (
        pd.DataFrame(x * scores[:, None])
        .groupby(df[cluster].to_numpy())
        .sum()
        .to_numpy()
        @ inverse_information[:, n_dummies:]
    )
    n = len(df)
    n_clusters = len(influence)
    n_params = len(identified_terms) + sum(dummies[i].shape[1] for i in counted)
    if n_clusters > 1 and n > n_params:
        correction = n_clusters / (n_clusters - 1) * (n - 1) / (n - n_params)
        fit.covariance = correction * pd.DataFrame(
            influence.T @ influence, identified_terms, identified_terms
        )
        if family == "negbin":
            theta_influence = (
                _theta_influence(x, y, x @ beta, theta)
                .groupby(df[cluster].to_numpy())
                .sum()
            )
            fit.theta_error = math.sqrt(
                correction
                * (n - n_params)
                / (n - n_params - 1)
                * (theta_influence**2).sum()
            )
    return fit


def _theta_influence(x, y, eta, theta):
    """Return each row's influence on theta, using the joint observed information and finite differences in theta."""
    mean, h = np.exp(eta), theta / 100
    thetas = [theta + k * h for k in range(-2, 3)]
    log_likelihoods = np.array(
        [
            _lgamma(y + t)
            - math.lgamma(t)
            + t * math.log(t)
            - (y + t) * np.log(t + mean)
            for t in thetas
        ]
    )
    theta_scores = np.array([1, -8, 0, 8, -1]) @ log_likelihoods / (12 * h)
    theta_info = np.array([1, -16, 30, -16, 1]) @ log_likelihoods / (12 * h * h)
    eta_info = theta * mean * (y + theta) / (mean + theta) ** 2
    cross_info = x.T @ (mean * (mean - y) / (mean + theta) ** 2)
    information = np.block(
        [[(x.T * eta_info) @ x, cross_info[:, None]], [cross_info, theta_info.sum()]]
    )
    scores = np.column_stack(
        [x * (theta * (y - mean) / (mean + theta))[:, None], theta_scores]
    )
    return pd.Series(scores @ _scaled_pinv(information)[-1])


def _independent_column_mask(x):
    """Flag linearly independent columns of ``x`` by running Gram-Schmidt, in column order, on its QR factor R."""
    r_factor = np.linalg.qr(x, mode="r")
    basis = np.zeros((0, len(r_factor)))
    is_independent = []
    for columns in np.array_split(r_factor.T, x.shape[1] // 100 + 1):
        block_basis, residuals = basis[:0], columns
        for _ in range(2):
            residuals = residuals - residuals @ basis.T @ basis
        for column, residual in zip(columns, residuals):
            for _ in range(2):
                residual = residual - block_basis.T @ (block_basis @ residual)
            is_independent.append(
                np.linalg.norm(residual) > 1e-8 * np.linalg.norm(column)
            )
            if is_independent[-1]:
                block_basis = np.vstack(
                    [block_basis, residual / np.linalg.norm(residual)]
                )
        basis = np.vstack([basis, block_basis])
    return np.array(is_independent)


def _scaled_pinv(matrix):
    if len(matrix) > 1_000:
        half = len(matrix) // 2
        top_left_inverse = _scaled_pinv(matrix[:half, :half])
        multiplier = top_left_inverse @ matrix[:half, half:]
        schur_inverse = _scaled_pinv(
            matrix[half:, half:] - matrix[half:, :half] @ multiplier
        )
        off_diagonal = -multiplier @ schur_inverse
        return np.block(
            [
                [top_left_inverse - off_diagonal @ multiplier.T, off_diagonal],
                [off_diagonal.T, schur_inverse],
            ]
        )
    scale = np.sqrt(np.outer(np.diag(matrix), np.diag(matrix)))
    return np.linalg.pinv(matrix / scale, hermitian=True) / scale


def _moments(family, eta, theta):
    """Return the mean, its derivative with respect to the linear predictor, and the variance."""
    if family == "ols":
        return eta, np.ones_like(eta), np.ones_like(eta)
    if family == "probit":
        cdf = _erfc(-eta / math.sqrt(2)) / 2
        survival = _erfc(eta / math.sqrt(2)) / 2
        return cdf, np.exp(-(eta**2) / 2) / math.sqrt(2 * math.pi), cdf * survival
    mean = np.exp(eta)
    return mean, mean, mean + mean**2 / theta if theta else mean


def _update_theta(y, mean, theta):
    """Return theta after one Newton step in log(theta), using finite-difference derivatives."""

    def log_likelihood(shift):
        t = theta * math.exp(shift)
        return math.fsum(
            _lgamma(y + t)
            - math.lgamma(t)
            + t * math.log(t)
            - (y + t) * np.log(t + mean)
        )

    h = 0.01
    ll_minus2, ll_minus1, ll_center, ll_plus1, ll_plus2 = (
        log_likelihood(k * h) for k in range(-2, 3)
    )
    gradient = (8 * (ll_plus1 - ll_minus1) - (ll_plus2 - ll_minus2)) / (12 * h)
    hessian = (ll_plus1 - 2 * ll_center + ll_minus1) / h**2
    return theta * math.exp(np.clip(gradient / abs(hessian), -1, 1))
