"""Distributed regression with entity and time fixed effects and cluster-robust standard errors.

The panel is partitioned by entity. Each task solves for its own entities' fixed effects and aggregates its
rows into a gradient and Hessian for the remaining coefficients; only those aggregates leave the executors.
Any number of models and strata can be fitted in the same pass over the data.

==================  ==============================================================================
``fit_models``      multiple models on one panel, with four supported families
``fit_by``          the same, for each stratum defined by the grouping columns
``fit_multiway``    arbitrary sets of fixed effects, including several high-dimensional ones
``fit_cells``       one indicator per cell for a very large number of cells, estimated jointly
``fit_regression``  ordinary least squares with heteroskedasticity-robust standard errors
==================  ==============================================================================
"""

from footfall.estimation.cells import CellFit, fit_cells
from footfall.estimation.families import (
    LEAST_SQUARES,
    NEGATIVE_BINOMIAL,
    POISSON,
    PROBIT,
)
from footfall.estimation.fitting import (
    POOLED,
    Stratum,
    fit_by,
    fit_models,
    fitted_rows,
    usable_rows,
)
from footfall.estimation.model import Factor, Lookup, Model, Regressor
from footfall.estimation.multiway import MultiwayModel, fit_multiway
from footfall.estimation.regression import INTERCEPT, fit_regression
from footfall.estimation.results import Coefficient, Fit
from footfall.estimation.statistics import FittedBlock, Statistic

__all__ = [
    "INTERCEPT",
    "LEAST_SQUARES",
    "NEGATIVE_BINOMIAL",
    "POISSON",
    "POOLED",
    "PROBIT",
    "CellFit",
    "Coefficient",
    "Factor",
    "Fit",
    "FittedBlock",
    "Lookup",
    "Model",
    "MultiwayModel",
    "Regressor",
    "Statistic",
    "Stratum",
    "fit_by",
    "fit_cells",
    "fit_models",
    "fit_multiway",
    "fit_regression",
    "fitted_rows",
    "usable_rows",
]
