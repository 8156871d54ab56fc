"""Test fits with one indicator per group cell against dense dummy-variable reference fits."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from footfall.estimation import (
    LEAST_SQUARES,
    POISSON,
    PROBIT,
    Factor,
    Statistic,
    fit_cells,
)
from footfall.operators.joins import BROADCAST_ROWS_CONF
from footfall.runtime import run_concurrently
from tests.support.compare import rows
from tests.support.dense import drop_separated_groups, fit_dense
from tests.support.panels import BASE_MODEL, simulate_panel, materialize_panel

MODEL = replace(BASE_MODEL, terms=("ban", "x"), family=LEAST_SQUARES, weight="w")
GROUP_COLUMNS = ["county", "start"]


def with_cells(panel, sites_per_county):
    """Add county and period columns. Counties cross state boundaries, so a group can span clusters."""
    panel = panel.assign(
        county=panel.site // sites_per_county, period=panel.week - panel.start
    )
    return panel.astype({"start": "Int32", "period": "Int32"})


@pytest.fixture(scope="module")
def panel():
    panel = with_cells(simulate_panel(96, 9, seed=9), 32)
    panel.loc[panel.index % 37 == 0, "y"] = np.nan
    return panel


@pytest.mark.parametrize(
    "sample, baseline, omits_cells",
    [
        ("site >= 0", [-1], False),
        # Without a baseline, each group's cells are collinear with its site effects.
        ("site >= 0", [], True),
        # If some or all weeks have no untreated sites, cells across groups are collinear with the time effects.
        ("start.notna() or week < 7", [-1], True),
        ("start.notna()", [-1], True),
        ("start.notna()", [], True),
    ],
)
def test_matches_dense_fit_and_omits_collinear_columns_in_order(
    spark, panel, sample, baseline, omits_cells, caplog
):
    panel = panel.query(sample)
    cell = Factor(
        "period",
        ("period",),
        " and ".join(["true", *(f"period != {period}" for period in baseline)]),
    )
    fit, cells = fit_cells(
        materialize_panel(spark, panel),
        "site",
        MODEL,
        GROUP_COLUMNS,
        cell,
        partitions=5,
    )

    usable = panel.dropna(subset="y")
    cell_indices = (
        usable[usable.start.notna() & ~usable.period.isin(baseline)]
        .groupby([*GROUP_COLUMNS, "period"])
        .groups
    )
    indicators = pd.DataFrame(
        {str(key): usable.index.isin(idx) for key, idx in cell_indices.items()},
        usable.index,
    )
    terms = [*indicators, *MODEL.terms]
    dense_fit = fit_dense(
        usable.join(indicators), terms, [["site"], ["week"]], "state", "ols"
    )
    actual = rows(cells)
    assert [(*row[:3], row[5]) for row in actual] == [
        (*key, len(idx)) for key, idx in cell_indices.items()
    ]
    results = [
        *(row[3:5] for row in actual),
        *((term.estimate, term.std_error) for term in fit.coefficients),
    ]
    dense_results = [
        (dense_fit.estimates[term], dense_fit.error(term)) for term in terms
    ]
    np.testing.assert_allclose(
        np.array(results, float), np.array(dense_results, float), rtol=1e-6, atol=1e-6
    )
    assert (fit.n_obs, fit.entities, fit.clusters) == (
        len(usable),
        usable.site.nunique(),
        usable.state.nunique(),
    )
    assert (
        any(row[3] is None for row in actual)
        == ("cells, which depend" in caplog.text)
        == omits_cells
    )


def test_recovers_thirty_thousand_cell_effects_from_noiseless_data(spark):
    panel = with_cells(simulate_panel(6_000, 40, seed=10), 18)
    panel["county"] = np.maximum(panel.county, 110)
    panel["effect"] = (
        np.sin(panel.county + panel.start * panel.period)
        .where(panel.period != -1)
        .fillna(0)
    )
    panel["y"] = (
        np.cos(panel.site) + np.sin(panel.week) + panel.x / 4 + panel.effect
    ).astype(float)
    panel = panel[
        panel.groupby(GROUP_COLUMNS, dropna=False).period.transform(
            lambda periods: (periods.fillna(-1) == -1).any()
        )
        > 0
    ]
    cell = Factor("period", ("period",), "period != -1")
    fit, cells = fit_cells(
        materialize_panel(spark, panel),
        "site",
        replace(MODEL, terms=("x",)),
        GROUP_COLUMNS,
        cell,
    )
    cells = cells.toArrow().to_pandas()
    assert len(cells) > 30_000 and cells.cell_rows.sum() == (panel.period != -1).sum()
    np.testing.assert_allclose(
        cells.estimate, np.sin(cells.county + cells.start * cells.period), atol=1e-8
    )
    assert (
        fit.terms["x"].estimate == pytest.approx(0.25) and cells.std_error.max() < 1e-7
    )


def test_degenerate_samples_return_nulls_and_invalid_designs_raise(spark, panel):
    df = materialize_panel(spark, panel)
    cell = Factor("period", ("period",), "period >= 0")
    for unusable_df in (df.limit(0), df.where("isnan(y) or y is null")):
        fit, cells = fit_cells(unusable_df, "site", MODEL, GROUP_COLUMNS, cell)
        assert (fit.n_obs, fit.omitted_terms, cells.count()) == (0, ["ban", "x"], 0)
    fit, cells = fit_cells(
        df, "site", replace(MODEL, cluster=Factor("one", ("1",))), GROUP_COLUMNS, cell
    )
    assert fit.terms["x"].std_error is None and rows(
        cells.select("std_error").distinct()
    ) == [(None,)]
    with pytest.raises(ValueError, match="more than one group"):
        fit_cells(df, "site", MODEL, ["week"], cell)
    with pytest.raises(ValueError, match="least squares"):
        fit_cells(df, "site", replace(MODEL, family=PROBIT), GROUP_COLUMNS, cell)


def test_rejects_models_with_statistics():
    with pytest.raises(ValueError, match="no statistics"):
        fit_cells(
            None,
            "site",
            replace(MODEL, statistics=(Statistic("rows", len),)),
            GROUP_COLUMNS,
            MODEL.time,
        )


def fit_poisson_cells(spark, panels, terms=MODEL.terms):
    model = replace(MODEL, family=POISSON, terms=terms)
    cell = Factor("period", ("period",), "period >= 0")
    tasks = [
        partial(
            fit_cells,
            materialize_panel(spark, panel),
            "site",
            model,
            GROUP_COLUMNS,
            cell,
            partitions=3,
        )
        for panel in panels
    ]
    return run_concurrently(spark, tasks)


def test_poisson_cells_match_dense_fit_after_dropping_separated_rows(
    spark, panel, configure
):
    configure(BROADCAST_ROWS_CONF, 0)
    separated = panel.copy()
    group_mask = (panel.county == 1) & (panel.start == 5).fillna(False)
    separated.loc[
        (panel.site == 7) | (panel.week == 1) | (group_mask & (panel.period == 2)), "y"
    ] = 0
    separated.loc[
        (panel.county == 2) & (panel.start == 6) & (panel.period < 0), "y"
    ] = 0
    separated.loc[group_mask & (panel.period == 1), "y"] *= 40
    samples = [separated, panel.query("start.notna()")]
    fits = fit_poisson_cells(spark, samples)
    assert (1, 5, 2, None, None, 0) in rows(fits[0].cells)

    for sample, (fit, cells) in zip(samples, fits):
        usable = drop_separated_groups(sample.dropna(subset="y"), [["site"]], "poisson")
        usable = usable.assign(
            cell=usable.groupby(
                [*GROUP_COLUMNS, usable.period.clip(lower=-1)], dropna=False
            ).ngroup()
        )
        cell_ids = (
            usable[(usable.period >= 0).fillna(False)]
            .groupby([*GROUP_COLUMNS, "period"])
            .cell.first()
        )
        usable = drop_separated_groups(usable, [["week"], ["cell"]], "poisson")
        indicators = pd.DataFrame(
            {str(key): usable.cell == cell_id for key, cell_id in cell_ids.items()}
        )
        terms = [*indicators, *MODEL.terms]
        dense_fit, actual = fit_dense(
            usable.join(indicators), terms, [["site"], ["week"]], "state", "poisson"
        ), rows(cells)
        assert fit.converged and fit.n_obs == len(usable)
        assert [(*row[:3], row[5]) for row in actual] == [
            (*key, indicators[str(key)].sum()) for key in cell_ids.index
        ]
        results = [
            *(row[3:5] for row in actual),
            *((term.estimate, term.std_error) for term in fit.coefficients),
        ]
        dense_results = [
            (dense_fit.estimates[term], dense_fit.error(term)) for term in terms
        ]
        np.testing.assert_allclose(
            np.array(results, float),
            np.array(dense_results, float),
            rtol=1e-6,
            atol=1e-6,
        )


def test_all_zero_cluster_does_not_affect_standard_errors(spark, panel):
    keep_mask = panel.state != 9
    zeroed, dropped = fit_poisson_cells(
        spark, [panel.assign(y=panel.y.where(keep_mask, 0)), panel[keep_mask]]
    )
    assert zeroed.fit.clusters == dropped.fit.clusters == panel.state.nunique() - 1
    assert zeroed.fit.terms["x"].std_error == pytest.approx(
        dropped.fit.terms["x"].std_error
    )


def test_recovers_ten_thousand_poisson_cell_effects_from_noiseless_data(spark):
    panel = with_cells(simulate_panel(2_400, 40, seed=11), 18)
    panel["county"] = np.maximum(panel.county, 44)
    effect = (
        np.sin(panel.county + panel.start * panel.period)
        .where(panel.period >= 0)
        .fillna(0)
    )
    panel["y"] = np.exp(
        (
            np.cos(panel.site) + np.sin(panel.week) / 3 + (panel.x - 1000) / 4 + effect
        ).astype(float)
    )
    ((fit, cells),) = fit_poisson_cells(spark, [panel], ("x",))
    cells = cells.toArrow().to_pandas()
    assert (
        fit.converged
        and len(cells) > 10_000
        and fit.terms["x"].estimate == pytest.approx(0.25)
    )
    np.testing.assert_allclose(
        cells.estimate, np.sin(cells.county + cells.start * cells.period), atol=1e-8
    )


def test_poisson_fit_reports_empty_samples_and_non_convergence(
    spark, panel, monkeypatch, caplog
):
    monkeypatch.setattr("footfall.estimation.cells.MAX_STEPS", 2)
    *empty_results, unconverged = fit_poisson_cells(
        spark, [panel.head(0), panel.assign(y=0.0), panel]
    )
    for fit, cells in empty_results:
        assert (fit.n_obs, fit.converged, fit.omitted_terms, cells.count()) == (
            0,
            None,
            ["ban", "x"],
            0,
        )
    assert unconverged.fit.converged is False and "did not converge" in caplog.text
