"""Expected query results for a directory of input tables, computed without Spark."""

from collections import Counter

import duckdb
import pyarrow as pa

from footfall.queries.sql import SqlDefinitions
from footfall.sources.tables import SCHEMAS
from tests.support.pages import parse_table_cells
from tests.support.regressions import ReferenceRegressions

# The queries whose fits make up the full analysis.
MODEL_QUERIES = (
    "poisson_state_outcomes",
    "poisson_control_grid",
    "poisson_by_site_type",
    "event_study",
    "poisson_never_imputed",
    "benchmark_elasticity",
    "loglinear_site_fits",
    "loglinear_state_fits",
    "site_average_effects",
    "state_average_effects",
    "two_part_models",
    "poisson_by_state_strata",
    "negbin_outcomes",
    "poisson_mobility_control",
)
TERM_COLUMNS = ("term", "estimate", "std_error")


def model_key(row):
    """Return the key that identifies a model: the values of the columns before ``term``."""
    return tuple(row.values())[: list(row).index("term")]


class ExpectedResults:
    """Callable that returns a query's expected Arrow table, from its SQL definition or a reference implementation."""

    def __init__(self, data_dir, definitions=None):
        self._definitions = definitions or SqlDefinitions()
        self._regressions = ReferenceRegressions(self)
        self._results, self._fits = {}, {}
        self.database = duckdb.connect()
        for table in SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def __call__(self, name):
        if name not in self._results:
            self._results[name] = self._compute(name)
            self.database.register(name, self._results[name])
        return self._results[name]

    def fit(self, family, key):
        """Return the dense fit for model ``key`` of the query ``family``."""
        self(family)
        return self._fits[family, key]

    def terms(self):
        """Return the family, model, term, estimate and standard error of every numeric term in the full analysis."""
        return pa.Table.from_pylist(
            [
                dict(
                    family=family,
                    model="|".join(model_key(row)),
                    **{name: row[name] for name in TERM_COLUMNS},
                )
                for family in MODEL_QUERIES
                for row in self(family).to_pylist()
                if "term" in row
            ]
        )

    def _compute(self, name):
        if name not in self._definitions.texts:
            rows = list(
                (getattr(self, f"_{name}", None) or getattr(self._regressions, name))()
            )
            self._fits |= {
                (name, model_key(row)): row.pop("fit") for row in rows if "fit" in row
            }
            return pa.Table.from_pylist(rows)
        for dependency in self._definitions.needs(name):
            self(dependency)
        return pa.table(self.database.sql(self._definitions.texts[name]))

    def _html_table_cells(self):
        pages = self.database.sql(
            "SELECT page_id, html FROM report_pages WHERE html IS NOT NULL"
        ).fetchall()
        for page_id, page in pages:
            for cell in parse_table_cells(page):
                yield dict(
                    zip(
                        ("page_id", "table_no", "row_no", "col_no", "cell_text"),
                        (page_id, *cell),
                    )
                )

    def _site_attrition(self):
        stages = {
            "roster": "site_roster",
            "county": "site_counties",
            "visits": "daily_visits_filled",
            "policy": "site_day_panel",
            "window": "imputed_weeks",
            "sample": "site_sample",
            "balance": "site_sample WHERE core = 1",
            "fit": "model_rows WHERE family = 'poisson' AND outcome = 'visitors'",
        }
        day_counts = {}
        for stage, source in stages.items():
            self(source.split()[0])
            day_counts[stage] = Counter(
                site
                for (site,) in self.database.sql(
                    f"SELECT placekey FROM {source}"
                ).fetchall()
            )
        for (site,) in self.database.sql(
            "SELECT DISTINCT placekey FROM facilities WHERE placekey NOT NULL"
        ).fetchall():
            lost_at = next(
                (stage for stage in stages if not day_counts[stage][site]), None
            )
            panel_days, sample_days, fitted_days = (
                day_counts[stage][site] for stage in ("policy", "sample", "fit")
            )
            yield dict(
                placekey=site,
                lost_at=lost_at,
                panel_days=panel_days,
                sample_days=sample_days,
                fitted_days=fitted_days,
            )

    def _run_analysis(self):
        summaries = {}
        for family in MODEL_QUERIES:
            for row in self(family).to_pylist():
                keys = model_key(row) if "term" in row else ["visitors"]
                defaults = {
                    "family": family,
                    "model": "|".join(keys),
                    "n_obs": row["n_obs"],
                    "elective_effect": None,
                }
                summary = summaries.setdefault((family, *keys), defaults)
                if row.get("term") in ("elective_ban", "att"):
                    summary["elective_effect"] = row["estimate"]
        return summaries.values()
