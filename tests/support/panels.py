"""Helpers for simulating panels and comparing their fits with dense reference fits."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from footfall.estimation import (
    LEAST_SQUARES,
    NEGATIVE_BINOMIAL,
    POISSON,
    PROBIT,
    Factor,
    Model,
)
from footfall.estimation.panel import EntityPanel
from footfall.runtime import materialize
from tests.support.dense import drop_separated_groups, fit_dense

FAMILIES = {
    "ols": LEAST_SQUARES,
    "poisson": POISSON,
    "probit": PROBIT,
    "negbin": NEGATIVE_BINOMIAL,
}
TERMS = ["ban", "x"]
BASE_MODEL = Model(
    "y", tuple(TERMS), Factor("week", ("week",)), Factor("state", ("state",))
)


def simulate_panel(n_sites, n_weeks, seed):
    """Simulate an unbalanced panel of overdispersed counts with a staggered ban effect of -0.4 on the log scale."""
    rng = np.random.default_rng(seed)
    panel = pd.DataFrame(
        {
            "site": np.repeat(np.arange(n_sites), n_weeks),
            "week": np.tile(np.arange(n_weeks), n_sites),
        }
    )
    panel["state"] = np.maximum(panel.site % 12, 3)
    panel["start"] = np.where(panel.state % 3 == 0, np.nan, 4 + panel.state % 4)
    panel["ban"] = (panel.week >= panel.start) * 1
    panel["x"] = 1000 + rng.normal(size=len(panel))
    panel["w"] = rng.uniform(0.5, 4, len(panel))
    fixed_effects = rng.normal(0.5, 1, n_sites)[panel.site] + np.sin(panel.week) / 3
    panel["eta"] = fixed_effects - 0.4 * panel.ban + (panel.x - 1000) / 5
    panel["y"] = 1.5 * rng.poisson(np.exp(panel.eta) * rng.gamma(3, 1 / 3, len(panel)))
    return panel.sample(frac=0.9, random_state=seed)


def materialize_panel(spark, panel):
    return materialize(
        spark.createDataFrame(pa.Table.from_pandas(panel, preserve_index=False))
    )


def fit_dense_reference(panel, family="poisson", cluster="state", weighted=False):
    sample_df = drop_separated_groups(
        panel.dropna(subset=["y", *TERMS]), [["site"], ["week"]], family
    )
    return fit_dense(
        sample_df if weighted else sample_df.drop(columns="w"),
        TERMS,
        [["site"], ["week"]],
        cluster,
        family,
    )


def assert_same_fit(actual, expected):
    assert actual.converged
    assert (actual.n_obs, actual.entities) == (
        len(expected.rows),
        expected.rows.site.nunique(),
    )
    for name in TERMS:
        assert actual.terms[name].estimate == pytest.approx(
            expected.estimates[name], rel=1e-7
        )
        assert actual.terms[name].std_error == pytest.approx(
            expected.error(name), rel=1e-6
        )
    assert actual.terms["ban"].covariance(actual.terms["x"]) == pytest.approx(
        expected.covariance.at["ban", "x"], rel=1e-5
    )
    assert actual.theta == (
        None if expected.theta is None else pytest.approx(expected.theta, rel=1e-6)
    )
    assert actual.theta_error == (
        None
        if expected.theta is None
        else pytest.approx(expected.theta_error, rel=1e-5)
    )


def record_passes(monkeypatch):
    """Spy on ``EntityPanel.add_up`` and return a list that records the requests of each pass over a panel."""
    original_add_up, passes = EntityPanel.add_up, []

    def add_up_spy(self, requests):
        passes.append(requests)
        return original_add_up(self, requests)

    monkeypatch.setattr(EntityPanel, "add_up", add_up_spy)
    return passes
