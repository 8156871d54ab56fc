"""The study's input tables, each stored as a Parquet file or folder under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import schemas
from footfall.sources.commits import CommitLog
from footfall.sources.files import HadoopFolder

# File schemas of the tables that are delivered as multi-file feeds.
FEED_SCHEMAS = {
    "monthly_patterns": schemas.MONTHLY_PATTERNS,
    "weekly_patterns": schemas.WEEKLY_PATTERNS,
    "origin_flows": schemas.ORIGIN_FLOWS,
    "home_panel": schemas.HOME_PANEL,
    "device_coverage": schemas.DEVICE_COVERAGE,
    "labor_series": schemas.LABOR_SERIES,
}
SCHEMAS = {
    "facilities": schemas.FACILITIES,
    "places": schemas.PLACES,
    "counties": schemas.COUNTIES,
    "state_policies": schemas.STATE_POLICIES,
    "report_pages": schemas.REPORT_PAGES,
    **{name: schemas.with_source_file(schema) for name, schema in FEED_SCHEMAS.items()},
    # Gains a column every day, so its schema is inferred from the file.
    "county_cases": None,
}


class InputTables:
    """Lazily opened scans of ``<folder>/<name>.parquet``, accessed by name: ``tables["places"]``.

    For tables managed by the load job, only committed data is read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._scans:
            reader = (
                self.spark.read.schema(SCHEMAS[name])
                if SCHEMAS[name]
                else self.spark.read
            )
            path = f"{self.folder}/{name}.parquet"
            committed_paths = [
                f"{path}/{subfolder}"
                for subfolder in CommitLog(self.spark, path).latest().get("folders", ())
            ]
            self._scans[name] = reader.parquet(*committed_paths or [path])
        return self._scans[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Override a table with a DataFrame from another source, such as raw feed files."""
        if name not in SCHEMAS:
            raise KeyError(name)
        self._scans[name] = rows

    def signatures(self, *names: str) -> list[str]:
        """Return one signature per stored table, which changes whenever the table is rewritten."""
        folder = HadoopFolder(self.spark, self.folder)
        return [folder.signature(f"{name}.parquet") for name in names]
