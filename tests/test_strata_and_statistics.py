"""Tests for stratified model fits and user-defined statistics."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from footfall.estimation import (
    POOLED,
    Factor,
    Regressor,
    Statistic,
    Stratum,
    fit_by,
    fit_models,
)
from footfall.estimation.panel import EntityPanel, BlockRequest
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

STATISTICS = (
    Statistic("squared_error", lambda rows: rows.weight @ (rows.y - rows.fitted) ** 2),
    Statistic(
        "mean_fitted",
        lambda rows: (rows.fitted.sum(), len(rows.y)),
        lambda total, n: total / n,
    ),
    Statistic("least_fitted", lambda rows: rows.fitted.min(), merge=np.minimum),
    Statistic("least_outcome", lambda rows: rows.y.min(), merge=np.minimum),
    Statistic("sites", lambda rows: rows.entity.max() + 1, of_no_rows=0),
    Statistic(
        "weeks",
        lambda rows: np.unique(rows.columns["week"]),
        lambda *weeks: len(weeks),
        np.union1d,
        ("week",),
    ),
    Statistic("undefined", lambda rows: np.nan, lambda value: None),
)


@pytest.fixture(scope="module")
def panel():
    """Simulate a panel where one region contains half of the sites and each season spans multiple sites."""
    panel = simulate_panel(90, 14, seed=6)
    panel["region"] = np.array(["big", "a:b", "big", "", "big", None])[panel.site // 15]
    panel["season"] = panel.week % 2
    panel.loc[(panel.region == "") & (panel.week == 2), "y"] = 0
    return panel


@pytest.fixture(scope="module")
def df(spark, panel):
    return materialize_panel(spark, panel)


@pytest.mark.parametrize("partitions, cells_per_wave", [(1, 10**6), (7, 2_000)])
def test_each_stratum_matches_dense_reference(
    df, panel, monkeypatch, partitions, cells_per_wave
):
    monkeypatch.setattr("footfall.estimation.fitting.CELLS_PER_WAVE", cells_per_wave)
    models = {
        name: replace(BASE_MODEL, family=FAMILIES[name])
        for name in ("ols", "poisson", "negbin")
    }
    rows_by_stratum = {
        Stratum(column, str(value)): rows
        for column in ("region", "season")
        for value, rows in panel.groupby(column)
    }
    fits = fit_by(
        df, "site", models, ["region", "season"], pooled=True, partitions=partitions
    )
    assert fits.keys() == {POOLED, *rows_by_stratum}
    for stratum, rows in (rows_by_stratum | {POOLED: panel}).items():
        for name in models:
            assert_same_fit(fits[stratum][name], fit_dense_reference(rows, name))


def test_degenerate_stratum_does_not_affect_other_strata(spark, panel):
    panel = panel.assign(
        closed=((panel.region == "a:b") & (panel.y == 0)) * 1,
        region=panel.region.fillna("idle"),
    )
    panel.loc[panel.region == "idle", "y"] = 0
    panel.loc[panel.site == 45, "region"] = "alone"
    model = replace(
        BASE_MODEL, terms=(*TERMS, "closed"), cluster=Factor("site", ("site",))
    )
    fits_by_stratum = fit_by(
        materialize_panel(spark, panel), "site", {0: model}, ["region"]
    )
    fits = {
        stratum.value: stratum_fits[0]
        for stratum, stratum_fits in fits_by_stratum.items()
    }
    assert fits["a:b"].converged is False
    assert (
        fits["idle"].n_obs,
        fits["idle"].converged,
        fits["idle"].terms["x"].estimate,
    ) == (0, None, None)
    assert (fits["alone"].entities, fits["alone"].omitted_terms) == (
        1,
        list(model.terms),
    )
    assert fits["big"].omitted_terms == ["closed"]
    assert_same_fit(
        fits["big"], fit_dense_reference(panel.query("region == 'big'"), cluster="site")
    )


def test_empty_input_returns_only_pooled_fit(df):
    assert fit_by(df.limit(0), "site", {0: BASE_MODEL}, ["region"]) == {}
    fits = fit_by(df.limit(0), "site", {0: BASE_MODEL}, ["region"], pooled=True)
    assert [
        (stratum, stratum_fits[0].n_obs) for stratum, stratum_fits in fits.items()
    ] == [(POOLED, 0)]


def test_strata_share_data_passes(df, monkeypatch):
    passes = record_passes(monkeypatch)
    assert (
        len(
            fit_by(
                df, "site", {0: replace(BASE_MODEL, family=FAMILIES["ols"])}, ["site"]
            )
        )
        == 90
    )
    assert list(map(len, passes)) == [90, 90]


def test_partitioning_isolates_strata_and_splits_large_ones(df, panel):
    def count_rows_and_blocks(block):
        return {
            "rows": np.array(len(block.entity)),
            "blocks": np.array(len(block.entity) > 0, float),
        }

    row_counts = Counter(panel.region.fillna("none"))
    with EntityPanel(
        df, "site", [BASE_MODEL], partitions=12, stratum="coalesce(region, 'none')"
    ) as stratified_panel:
        totals = dict(
            zip(
                row_counts,
                stratified_panel.add_up(
                    [
                        BlockRequest(stratum, count_rows_and_blocks)
                        for stratum in row_counts
                    ]
                ),
            )
        )
    assert {stratum: sums["rows"] for stratum, sums in totals.items()} == row_counts
    assert totals["big"]["blocks"] >= 5 and sum(
        sums["blocks"] for sums in totals.values()
    ) < 12 + len(row_counts)


@pytest.mark.parametrize("partitions, unreduced_cells", [(1, 10**9), (200, 0)])
def test_statistics_match_dense_reference_without_extra_passes(
    df, panel, monkeypatch, partitions, unreduced_cells
):
    monkeypatch.setattr(
        "footfall.estimation.panel.MAX_UNREDUCED_CELLS", unreduced_cells
    )
    model = replace(
        BASE_MODEL,
        weight="w",
        where="region = ''",
        family=FAMILIES["ols" if partitions > 1 else "poisson"],
    )
    passes = record_passes(monkeypatch)
    assert fit_models(df, "site", {0: model}, 1)[0].statistics == {}
    baseline_pass_count = len(passes)
    fit = fit_models(
        df, "site", {0: replace(model, statistics=STATISTICS)}, partitions
    )[0]
    assert len(passes) == 2 * baseline_pass_count

    expected = fit_dense_reference(
        panel.query("region == ''"),
        "ols" if partitions > 1 else "poisson",
        weighted=True,
    )
    assert fit.statistics == pytest.approx(
        {
            "squared_error": expected.rows.w
            @ (expected.response - expected.fitted) ** 2,
            "mean_fitted": expected.fitted.mean(),
            "least_fitted": expected.fitted.min(),
            "least_outcome": 0,
            "sites": expected.rows.site.nunique(),
            "weeks": expected.rows.week.nunique(),
            "undefined": None,
        }
    )


def test_statistics_per_stratum_and_for_empty_samples(df, panel):
    missing_count = Statistic(
        "missing", lambda rows: np.isnan(rows.columns["start"]).sum(), reads=("start",)
    )
    model = replace(
        BASE_MODEL, family=FAMILIES["ols"], statistics=(*STATISTICS, missing_count)
    )
    models = {
        "all": model,
        "none": replace(model, terms=(Regressor("unknown", "null"),)),
    }
    for (_, region), fits in fit_by(df, "site", models, ["region"]).items():
        rows = panel[panel.region == region]
        assert fits["all"].statistics["mean_fitted"] == pytest.approx(rows.y.mean())
        assert (fits["all"].n_obs, fits["all"].statistics["missing"]) == (
            len(rows),
            rows.start.isna().sum(),
        )
        assert {
            name: value
            for name, value in fits["none"].statistics.items()
            if value is not None
        } == {"sites": 0}
