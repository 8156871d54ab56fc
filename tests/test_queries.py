"""Test the built-in queries against their SQL definitions, or a brute-force reference if they have none."""

from concurrent.futures import ThreadPoolExecutor
from math import exp, expm1

import pyarrow.compute as pc
import pytest

from footfall.cli import QUERIES
from footfall.plans.benchmarks import ELASTICITY
from footfall.queries import context, panels
from footfall.runtime import materialize
from footfall.study import Study
from tests.support.compare import rows

CELL_KINDS = ("effect", "error", "estimate", "std_error")
# Allowed rounding error for each report statistic. Counts must match exactly.
ROUNDING_TOLERANCES = {
    "Squared correlation": {"abs": 0.00051},
    "Wald p": {"abs": 0.00001},
    **dict.fromkeys(("Mean outcome", "Theta", "Theta error"), {"rel": 0.006}),
}
SEPARATELY_TESTED_QUERIES = (
    "approx_catchment_sizes",
    "approx_weekly_quantiles",
    "report_tables",
    "fit_diagnostics",
    "fits_by_stratum",
)
PANEL_MODULES = (
    "site_day_panel",
    "state_day_panel",
    "scale",
    "strata",
    "unemployment",
    "official_counts",
)


def get_query_names(*modules):
    module_names = {module.__name__ for module in modules}
    return [
        name
        for name, query in QUERIES.items()
        if query.__module__ in module_names and name not in SEPARATELY_TESTED_QUERIES
    ]


@pytest.fixture(scope="class")
def running(request, spark, data_dir):
    """Yield futures for the class's selected queries, run concurrently because one small query leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if test.cls is request.cls and "running" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: materialize(query(spark, data_dir)), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def shared_panels(spark, data_dir):
    """Patch Study to reuse panels materialized once, so tests cover only the downstream steps."""
    panel_dfs = Study(spark, data_dir).storing(*PANEL_MODULES).get_all(*PANEL_MODULES)
    with pytest.MonkeyPatch.context() as patch:
        for name, panel_df in zip(PANEL_MODULES, panel_dfs):
            patch.setattr(Study, name, panel_df)
        yield


@pytest.mark.parametrize("query", [panels.site_day_panel, panels.state_day_panel])
def test_panel_is_materialized_once(spark, small_dir, monkeypatch, query):
    written_columns = []
    monkeypatch.setattr(
        "footfall.runtime._written",
        lambda df, folder: written_columns.append(df.columns) or df,
    )
    monkeypatch.setattr("footfall.sources.store.CsvDataset.write", lambda *_: None)
    assert written_columns.count(query(spark, small_dir).columns) == 1
