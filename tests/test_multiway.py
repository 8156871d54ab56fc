"""Test multiway high-dimensional fixed effects fits against dense dummy-variable regressions."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from footfall.estimation import (
    PROBIT,
    Factor,
    MultiwayModel,
    Regressor,
    Statistic,
    fit_multiway,
)
from footfall.estimation.exchange import LevelExchange
from footfall.runtime import run_concurrently
from tests.support.dense import drop_separated_groups, fit_dense
from tests.support.panels import FAMILIES, TERMS, simulate_panel, materialize_panel

SITE = Factor("site", ("site",))
SHIFT = Factor("shift", ("shift",))
COUNTY_WEEK = Factor("county_week", ("county", "week"))
BASE_MODEL = MultiwayModel(
    "y",
    tuple(TERMS),
    (SITE, COUNTY_WEEK, SHIFT),
    Factor("state", ("state",)),
    nested=("site",),
)


@pytest.fixture(scope="module")
def panel():
    """Simulate a panel where counties are not nested in states and one county contains half of the sites."""
    panel = simulate_panel(80, 10, seed=7)
    panel["county"] = np.maximum(panel.site // 10, 3)
    panel["shift"] = (panel.site + panel.week) % 3
    panel.loc[(panel.site == 7) | ((panel.county == 4) & (panel.week == 2)), "y"] = 0
    panel.loc[panel.index % 37 == 0, "y"] = np.nan
    panel.loc[panel.index % 41 == 0, "county"] = np.nan
    return panel.astype({"county": "Int32"})


@pytest.fixture(scope="module")
def df(spark, panel):
    return materialize_panel(spark, panel)


def assert_matches_dummy_regression(fit, panel, model):
    family = "ols" if model.family.is_linear else "poisson"
    effects = [list(factor.columns) for factor in model.effects]
    sample = drop_separated_groups(
        panel.dropna(subset=["y", *sum(effects, [])]), effects, family
    )
    non_nested_indices = [
        i for i, factor in enumerate(model.effects) if factor.name not in model.nested
    ]
    expected = fit_dense(
        sample.eval(f"w = {model.weight}"),
        TERMS,
        effects,
        "state",
        family,
        non_nested_indices,
    )
    assert fit.converged and fit.n_obs == len(sample)
    assert fit.levels == {
        factor.name: sample.groupby(list(factor.columns)).ngroups
        for factor in model.effects
    }
    for name in TERMS:
        assert fit.terms[name].estimate == pytest.approx(
            expected.estimates[name], rel=1e-7
        )
        assert fit.terms[name].std_error == pytest.approx(
            expected.error(name), rel=1e-6
        )
    return expected


def fit_all(df, models, **options):
    return run_concurrently(
        df.sparkSession,
        [lambda model=model: fit_multiway(df, model, **options) for model in models],
    )


def test_matches_dummy_regression_for_any_choice_and_order_of_effects(
    df, panel, monkeypatch
):
    monkeypatch.setattr("footfall.estimation.exchange.LINKS_PER_SHARD", 40)
    ols_model = replace(BASE_MODEL, family=FAMILIES["ols"])
    models = [
        replace(BASE_MODEL, weight="w"),
        replace(
            ols_model,
            effects=BASE_MODEL.effects[::-1],
            weight="w",
            nested=("site", "county_week"),
        ),
        replace(BASE_MODEL, effects=(SITE,)),
        replace(
            ols_model,
            effects=(
                SITE,
                Factor("state", ("state",)),
                SHIFT,
                replace(SHIFT, name="again"),
            ),
        ),
    ]
    for model, fit in zip(models, fit_all(df, models, partitions=2)):
        assert_matches_dummy_regression(fit, panel, model)


def test_splits_oversized_groups_and_recomputes_evicted_blocks(
    spark, df, panel, monkeypatch
):
    original_sweep = LevelExchange.sweep

    def sweep_and_clear_cache(self, *args):
        totals = original_sweep(self, *args)
        spark.catalog.clearCache()
        return totals

    monkeypatch.setattr(LevelExchange, "sweep", sweep_and_clear_cache)
    monkeypatch.setattr("footfall.estimation.multiway.ROWS_PER_BLOCK", 50)
    model = replace(
        BASE_MODEL,
        effects=(Factor("week", ("week",)), SHIFT),
        nested=(),
        family=FAMILIES["ols"],
    )
    assert_matches_dummy_regression(fit_multiway(df, model, partitions=3), panel, model)


def test_omits_terms_collinear_with_fixed_effects(df, panel, caplog):
    local_shock = Regressor("shock", "sin(county * week) + site")
    linear_combination = Regressor("mix", "3 * ban - x / 7 + shift")
    model = replace(
        BASE_MODEL,
        terms=(local_shock, *TERMS, linear_combination, "0"),
        family=FAMILIES["ols"],
    )
    fit = fit_multiway(df, model)
    assert fit.omitted_terms == ["shock", "mix", "0"] and "'shock'" in caplog.text
    assert_matches_dummy_regression(fit, panel, model)


def test_statistics_match_dense_fit_and_reuse_standard_error_pass(
    df, panel, monkeypatch
):
    original_visit = LevelExchange.visit
    visit_calls = []

    def visit_and_record(self, *args):
        visit_calls.append(self)
        return original_visit(self, *args)

    monkeypatch.setattr(LevelExchange, "visit", visit_and_record)
    statistics = (
        Statistic(
            "squared_error",
            lambda rows: rows.weight @ (rows.y - rows.fitted) ** 2,
            of_no_rows=0.0,
        ),
        Statistic(
            "mean_fitted",
            lambda rows: (rows.fitted.sum(), len(rows.y)),
            lambda total, count: total / count,
        ),
        Statistic("least_fitted", lambda rows: rows.fitted.min(), merge=np.minimum),
        Statistic(
            "never_treated",
            lambda rows: rows.fitted @ np.isnan(rows.columns["start"]),
            reads=("start",),
        ),
    )
    model = replace(BASE_MODEL, weight="w", statistics=statistics)
    fit = fit_multiway(df, model, partitions=3)
    assert len(visit_calls) == visit_calls[0].sweeps + 1
    expected = assert_matches_dummy_regression(fit, panel, model)
    assert fit.statistics == pytest.approx(
        {
            "squared_error": expected.rows.w
            @ (expected.response - expected.fitted) ** 2,
            "mean_fitted": expected.fitted.mean(),
            "least_fitted": expected.fitted.min(),
            "never_treated": expected.fitted[expected.rows.start.isna()].sum(),
        }
    )
    assert list(
        fit_multiway(df, replace(model, where="false")).statistics.values()
    ) == [0, None, None, None]
    with pytest.raises(ValueError, match="different names"):
        replace(model, statistics=statistics * 2)


def test_degenerate_fits_are_reported(df):
    separating_terms = (*TERMS, Regressor("closed", "int(y = 0 and week = 4)"))
    empty_fit, all_zero_fit, single_cluster_fit, separated_fit = fit_all(
        df,
        [
            replace(BASE_MODEL, where="false"),
            replace(BASE_MODEL, where="y = 0"),
            replace(BASE_MODEL, where="state = 3", effects=(SITE,)),
            replace(BASE_MODEL, terms=separating_terms, effects=(SITE,)),
        ],
    )
    for fit in (empty_fit, all_zero_fit):
        assert (
            fit.n_obs,
            fit.omitted_terms,
            fit.converged,
            set(fit.levels.values()),
        ) == (0, TERMS, None, {0})
    assert (
        single_cluster_fit.terms["x"].estimate is not None
        and single_cluster_fit.terms["x"].std_error is None
    )
    assert separated_fit.converged is False and separated_fit.steps < 20
    assert (
        fit_multiway(
            df, replace(BASE_MODEL, family=FAMILIES["ols"]), max_sweeps=3
        ).converged
        is False
    )
    for invalid_options in (
        {"family": PROBIT},
        {"effects": ()},
        {"nested": ("unknown",)},
    ):
        with pytest.raises(ValueError):
            replace(BASE_MODEL, **invalid_options)


def test_fits_two_high_cardinality_factors_without_shuffling_rows_per_sweep(
    spark, monkeypatch
):
    original_visit, plans = LevelExchange.visit, []

    def visit_and_record(self, *args):
        result_df = original_visit(self, *args)
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        return result_df

    monkeypatch.setattr(LevelExchange, "visit", visit_and_record)
    rng = np.random.default_rng(8)
    site = np.repeat(np.arange(120_000), 4)
    week = np.tile(np.arange(4), 120_000)
    panel = pd.DataFrame(
        {"site": site, "week": week, "county": site // 4, "state": site // 4 % 50}
    )
    shocks = (
        rng.normal(size=120_000)[site]
        + rng.normal(size=120_000)[panel.county * 4 + week]
    )
    panel["x"] = shocks + rng.normal(size=len(panel))
    panel["y"] = 3 * shocks + 0.25 * panel.x
    model = replace(
        BASE_MODEL, terms=("x",), effects=(SITE, COUNTY_WEEK), family=FAMILIES["ols"]
    )
    fit = fit_multiway(materialize_panel(spark, panel), model)
    assert fit.levels == {"site": 120_000, "county_week": 120_000}
    assert fit.terms["x"].estimate == pytest.approx(0.25, abs=1e-9)
    assert (
        "InMemoryTableScan" in plans[-1]
        and "Exchange" not in plans[-1].partition("InMemoryTableScan")[0]
    )
