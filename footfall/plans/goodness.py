"""Goodness-of-fit statistics for the Poisson models, defined independently of the estimator."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from footfall.estimation import FittedBlock, Statistic
from footfall.estimation.families import log_gamma
from footfall.plans.models import Suite
from footfall.runtime import register_pickle_by_value

_BAN_COLUMN = "elective_ban"


def _deviance(rows: FittedBlock) -> float:
    ratio = np.where(rows.y > 0, rows.y / rows.fitted, 1)
    return 2 * (rows.y * np.log(ratio) - (rows.y - rows.fitted)).sum()


def _log_likelihood(rows: FittedBlock) -> float:
    return (
        rows.y * np.log(np.where(rows.y > 0, rows.fitted, 1))
        - rows.fitted
        - log_gamma(rows.y + 1, 0)
    ).sum()


def _likelihood_sums(rows: FittedBlock) -> tuple[float, ...]:
    return (
        _log_likelihood(rows),
        log_gamma(rows.y + 1, 0).sum(),
        rows.y.sum(),
        len(rows.y),
    )


def _pseudo_r2(
    log_likelihood: float, log_factorials: float, total: float, count: float
) -> float:
    """Compute McFadden's pseudo R-squared relative to an intercept-only model."""
    return 1 - log_likelihood / (
        total * math.log(total / count) - total - log_factorials
    )


def _treated_sums(rows: FittedBlock) -> tuple[float, float]:
    treated_outcomes = rows.y[rows.columns[_BAN_COLUMN] == 1]
    return treated_outcomes.sum(), len(treated_outcomes)


def _count_treated_sites(rows: FittedBlock) -> int:
    return len(np.unique(rows.entity[rows.columns[_BAN_COLUMN] == 1]))


LIKELIHOOD_STATISTICS = (
    Statistic("deviance", _deviance),
    Statistic("log_likelihood", _log_likelihood),
    Statistic("pseudo_r2", _likelihood_sums, _pseudo_r2),
)
POISSON_STATISTICS = (
    *LIKELIHOOD_STATISTICS,
    Statistic(
        "largest_error",
        lambda rows: np.abs(rows.y - rows.fitted).max(),
        merge=np.maximum,
    ),
    Statistic(
        "treated_mean",
        _treated_sums,
        lambda total, count: total / count if count else None,
        reads=(_BAN_COLUMN,),
    ),
    Statistic(
        "treated_sites", _count_treated_sites, reads=(_BAN_COLUMN,), of_no_rows=0.0
    ),
)


def with_statistics(
    suite: Suite, statistics: Sequence[Statistic] = POISSON_STATISTICS
) -> Suite:
    """Return a copy of the suite with ``statistics`` added to every model."""
    models = {
        key: replace(model, statistics=(*model.statistics, *statistics))
        for key, model in suite.models.items()
    }
    return replace(suite, models=models)


register_pickle_by_value(__name__)
