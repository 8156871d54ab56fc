"""Test the distributed estimator against dense dummy-variable fits on simulated panels."""

import logging
from dataclasses import replace

import numpy as np
import pytest

from footfall.estimation import (
    LEAST_SQUARES,
    NEGATIVE_BINOMIAL,
    POISSON,
    PROBIT,
    Factor,
    Lookup,
    Regressor,
    fit_models,
    fitted_rows,
    usable_rows,
)
from footfall.estimation.panel import EntityPanel
from footfall.runtime import create_local_dataframe
from tests.support.compare import rows
from tests.support.panels import (
    BASE_MODEL,
    FAMILIES,
    TERMS,
    assert_same_fit,
    fit_dense_reference,
    record_passes,
    simulate_panel,
    materialize_panel,
)


@pytest.fixture(scope="module")
def panel():
    panel = simulate_panel(60, 12, seed=1)
    panel.loc[(panel.site == 7) | (panel.week == 2), "y"] = 0
    panel.loc[panel.index % 37 == 0, "y"] = np.nan
    panel.loc[panel.index % 41 == 0, "x"] = np.nan
    panel["shift"] = (panel.site + panel.week) % 5
    return panel[(panel.site != 8) | (panel.week == 5)]


@pytest.fixture(scope="module")
def df(spark, panel):
    return materialize_panel(spark, panel)


@pytest.mark.parametrize(
    "partitions, unreduced_cells", [(1, 10**9), (8, 10**9), (20, 0)]
)
def test_all_families_match_dense_fit_regardless_of_partitioning(
    df, panel, monkeypatch, partitions, unreduced_cells
):
    monkeypatch.setattr(
        "footfall.estimation.panel.MAX_UNREDUCED_CELLS", unreduced_cells
    )
    models = {
        (name, cluster, weighted): replace(
            BASE_MODEL,
            family=family,
            cluster=Factor(cluster, (cluster,)),
            weight="w * 1e6" if weighted else "1",
        )
        for name, family in FAMILIES.items()
        for cluster, weighted in (("state", False), ("shift", name != "negbin"))
    }
    for key, fit in fit_models(df, "site", models, partitions).items():
        assert_same_fit(fit, fit_dense_reference(panel, *key))


def test_fit_is_correct_after_cache_eviction(spark, df, panel, monkeypatch):
    original_add_up = EntityPanel.add_up

    def add_up_and_clear_cache(self, requests):
        totals = original_add_up(self, requests)
        spark.catalog.clearCache()
        return totals

    monkeypatch.setattr(EntityPanel, "add_up", add_up_and_clear_cache)
    assert_same_fit(
        fit_models(df, "site", {0: BASE_MODEL})[0], fit_dense_reference(panel)
    )


def test_least_squares_takes_two_passes(df, panel, monkeypatch):
    passes = record_passes(monkeypatch)
    assert_same_fit(
        fit_models(df, "site", {0: replace(BASE_MODEL, family=LEAST_SQUARES)})[0],
        fit_dense_reference(panel, "ols"),
    )
    assert len(passes) == 2


def test_collinear_terms_are_omitted_in_order(df, panel, caplog):
    collinear = [
        Regressor("mix", "3 * ban - x / 7 + week"),
        Regressor("trait", "sqrt(site)"),
        Regressor("zero", "0"),
    ]
    with caplog.at_level(logging.INFO, "footfall"):
        fit = fit_models(
            df,
            "site",
            {"wide": replace(BASE_MODEL, terms=("week", *TERMS, *collinear))},
        )["wide"]
    assert fit.omitted_terms == ["week", "mix", "trait", "zero"]
    assert (fit.terms["mix"].estimate, fit.terms["mix"].std_error) == (None, None)
    assert "'mix'" in caplog.text
    assert_same_fit(fit, fit_dense_reference(panel))


def test_degenerate_samples_return_nulls(df):
    filters = {
        "no rows": "false",
        "no visits": "y = 0",
        "one state": "state = 4",
        "one row each": "week = 5",
    }
    fits = fit_models(
        df,
        "site",
        {
            name: replace(BASE_MODEL, where=predicate)
            for name, predicate in filters.items()
        },
    )
    fits["no input"] = fit_models(df.limit(0), "site", {0: BASE_MODEL})[0]
    for fit in (fits["no rows"], fits["no visits"], fits["no input"]):
        assert (fit.n_obs, fit.omitted_terms, fit.converged, fit.mean_outcome) == (
            0,
            TERMS,
            None,
            None,
        )
    assert fits["one state"].terms["x"].estimate is not None
    assert fits["one state"].terms["x"].std_error is None
    assert fits["one state"].wald_test(["x"]).statistic is None
    assert fits["one row each"].n_obs > 0
    assert fits["one row each"].omitted_terms == TERMS


def test_reports_non_convergence_without_finite_optimum(df, caplog):
    separating_terms = (*TERMS, Regressor("closed", "int(y = 0 and week = 4)"))
    models = {
        "poisson": replace(BASE_MODEL, terms=separating_terms),
        "probit": replace(BASE_MODEL, terms=separating_terms, family=PROBIT),
        "underdispersed": replace(
            BASE_MODEL, outcome="5 + w / 4", family=NEGATIVE_BINOMIAL
        ),
    }
    fits = fit_models(df, "site", models)
    assert [(fit.converged, fit.steps < 40) for fit in fits.values()] == [
        (False, True)
    ] * 3
    assert caplog.text.count("did not converge") == 3
    assert (fits["underdispersed"].theta, fits["underdispersed"].theta_error) == (
        None,
        None,
    )


def test_recovers_very_large_theta(spark):
    panel = simulate_panel(100, 40, seed=5)
    rng, theta = np.random.default_rng(5), 3e7
    panel["y"] = (
        rng.poisson(1e8 * np.exp(panel.eta) * rng.gamma(theta, 1 / theta, len(panel)))
        * 1.0
    )
    fit = fit_models(
        materialize_panel(spark, panel),
        "site",
        {0: replace(BASE_MODEL, family=NEGATIVE_BINOMIAL)},
    )[0]
    assert fit.converged and fit.theta == pytest.approx(theta, rel=0.1)
    assert 0.005 < fit.theta_error / fit.theta < 0.1


def test_lookup_term_matches_stored_column(df, panel):
    bans = panel.groupby(["state", "week"]).ban.max().drop((4, 6)).to_dict()
    model = replace(
        BASE_MODEL,
        terms=(Lookup("ban", ("state", "week"), lambda *key: bans.get(key)), "x"),
    )
    assert_same_fit(
        fit_models(df, "site", {0: model})[0],
        fit_dense_reference(panel.query("state != 4 or week != 6")),
    )


def test_reports_unconverged_entity_effects(df, monkeypatch, caplog):
    monkeypatch.setattr("footfall.estimation.sums._ENTITY_TOLERANCE", -1)
    assert (
        fit_models(df, "site", {0: replace(BASE_MODEL, family=PROBIT)})[0].converged
        is False
    )
    assert "did not find the effects of" in caplog.text


def test_high_cardinality_clusters_match_dense_standard_errors(df, panel, monkeypatch):
    monkeypatch.setattr("footfall.estimation.panel.LISTED_LEVELS", 0)
    keys = [("poisson", "site"), ("ols", "shift"), ("negbin", "shift")]
    models = {
        (name, col): replace(
            BASE_MODEL, family=FAMILIES[name], cluster=Factor(col, (col,))
        )
        for name, col in keys
    }
    for key, fit in fit_models(df, "site", models).items():
        assert_same_fit(fit, fit_dense_reference(panel, *key))


def test_clustering_scales_to_many_sites(spark):
    panel = simulate_panel(120_000, 3, seed=4)
    model = replace(
        BASE_MODEL,
        terms=("x",),
        family=LEAST_SQUARES,
        cluster=Factor("site", ("site",)),
    )
    fit = fit_models(materialize_panel(spark, panel), "site", {0: model})[0]
    assert fit.clusters == panel.site.nunique() > 100_000
    assert len(fit.terms["x"].influence) <= 4 and fit.terms["x"].std_error > 0


def test_converges_when_optimum_is_far_from_initial_values(spark, panel):
    scaled_panel = panel.assign(
        y=panel.y * np.exp(9 * panel.ban + 2 * (panel.x - 1000))
    )
    assert_same_fit(
        fit_models(materialize_panel(spark, scaled_panel), "site", {0: BASE_MODEL})[0],
        fit_dense_reference(scaled_panel),
    )


def test_separated_groups_are_dropped_iteratively(spark):
    # Week 0 is all ones. Dropping it leaves site a all zeros, and dropping site a leaves week 1 all ones.
    outcomes = {
        "a": [1, 0, 0, 0],
        "b": [1, 1, 0, 1],
        "c": [1, 1, 1, 0],
        "d": [None, -1, 0, 0],
        None: [0, 0, 1, 1],
    }
    records = [
        (site, week, y, 1)
        for site, series in outcomes.items()
        for week, y in enumerate(series)
    ]
    df = create_local_dataframe(
        spark, records, "site string, week int, y int, state int"
    )
    models = [
        replace(BASE_MODEL, terms=(), family=family) for family in (PROBIT, POISSON)
    ]
    assert rows(
        usable_rows(df, "site", models, ["site", "week"]).select(
            "model", "site", "week"
        )
    ) == [
        *((0, site, week) for site in "bc" for week in (2, 3)),
        *((1, site, week) for site in "abc" for week in range(4)),
    ]


def test_recovers_simulated_effect_across_many_blocks(spark):
    panel = simulate_panel(12_000, 25, seed=2)
    fit, scored = fitted_rows(
        materialize_panel(spark, panel), "site", BASE_MODEL, ["site", "week", "y"]
    )
    assert fit.terms["ban"].estimate == pytest.approx(-0.4, abs=0.03)
    assert fit.entities == (panel.groupby("site").y.sum() > 0).sum()
    scored = scored.toArrow().to_pandas()
    assert len(scored) == fit.n_obs
    assert fit.squared_correlation == pytest.approx(scored.y.corr(scored.fitted) ** 2)
    for effect in ("site", "week"):
        totals = scored.groupby(effect).sum()
        np.testing.assert_allclose(totals.fitted, totals.y, rtol=1e-9)


def test_very_wide_model_is_accepted_with_memory_warning(spark, caplog):
    df = spark.range(10_050).selectExpr(
        "id % 7 as site", "id as week", "1 as state", "1 as y"
    )
    model = replace(BASE_MODEL, terms=())
    assert EntityPanel(df, "site", [model]).design(model).width == 10_050
    assert "10050 columns and needs 4.8 GB" in caplog.text
