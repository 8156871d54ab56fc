"""Load job: ingest delivered CSV and TSV files into the study's input tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.functions.literals import Sql, array_of, literal, struct_of
from footfall.functions.text import trim_to_null
from footfall.runtime import run_concurrently
from footfall.sources import schemas
from footfall.sources.commits import CommitLog
from footfall.sources.delimited import list_matching_files, read_csv_by_name
from footfall.sources.feeds import read_sheet, read_site_list
from footfall.sources.files import HadoopFolder
from footfall.sources.sheets import read_county_cases, read_state_policies
from footfall.sources.tables import FEED_SCHEMAS, InputTables

# File name substrings that identify each feed.
FILE_TOKENS = {
    "monthly_patterns": ("monthly_patterns_",),
    "weekly_patterns": ("weekly_patterns_",),
    "origin_flows": ("_tract_", "_cbgs_"),
    "home_panel": ("home_panel_summary_",),
    "device_coverage": ("normalization_",),
    "labor_series": (".tsv",),
}
# The reader and source files for each side input. Each source may also be a folder of CSV files.
SIDE_INPUTS = {
    "facilities": (read_site_list, ("facilities.csv",)),
    "places": (partial(read_sheet, schema=schemas.PLACES), ("places.csv",)),
    "county_cases": (read_county_cases, ("county_cases.csv", "county_population.csv")),
    "state_policies": (
        read_state_policies,
        ("state_policies.csv", "stance_scores.csv", "ban_intervals.csv"),
    ),
}
TABLES = (*FILE_TOKENS, *SIDE_INPUTS)

# SQL templates, by data type, that convert a value to a number for the control total. Numeric values are summed as is.
_CONTROL_TOTAL_EXPRS = {
    "string": "length({})",
    "array": "size({})",
    "date": "unix_date({})",
    "timestamp_ntz": "timestampdiff(microsecond, timestamp_ntz'1970-01-01', {}) / 86400e6",
}


def load_deliveries(
    spark: SparkSession, files_dir: str, tables_dir: str
) -> dict[str, list[str]]:
    """Incrementally load a folder of deliveries into the input tables, and return the files read for each table.

    Each table is updated in one atomic commit, so rerunning an interrupted load ingests every row exactly once.
    """
    loaders = {
        table: load_feed if table in FEED_SCHEMAS else load_side_input
        for table in TABLES
    }
    tasks = [
        partial(loader, spark, table, files_dir, tables_dir)
        for table, loader in loaders.items()
    ]
    return dict(zip(TABLES, run_concurrently(spark, tasks)))


def load_feed(
    spark: SparkSession, table: str, files_dir: str, tables_dir: str
) -> list[str]:
    """Append the feed's files that are not yet in the table's manifest, and return their names.

    No rows are dropped. Empty strings and ``NA`` become null, and labour statistics values are trimmed.
    Compressed text is parsed once here so that downstream jobs avoid that cost.
    """
    commit_log = CommitLog(spark, f"{tables_dir}/{table}.parquet")
    manifest = _read_manifest(commit_log)
    new_files = sorted(
        set(list_matching_files(spark, files_dir, FILE_TOKENS[table]))
        - set(manifest["files"])
    )
    if new_files or not manifest["folders"]:
        folder = _write_data_files(
            _read_feed(spark, table, files_dir, new_files), commit_log
        )
        commit_log.publish(
            {
                "folders": [*manifest["folders"], folder],
                "files": [*manifest["files"], *new_files],
            }
        )
    return new_files


def load_side_input(
    spark: SparkSession, table: str, files_dir: str, tables_dir: str
) -> list[str]:
    """Overwrite a side input if its files have changed, and return their names. Skip it if none were delivered."""
    (reader, file_names), source_folder = SIDE_INPUTS[table], HadoopFolder(
        spark, files_dir
    )
    if not any(map(source_folder.exists, file_names)):
        return []
    commit_log = CommitLog(spark, f"{tables_dir}/{table}.parquet")
    signatures = list(map(source_folder.signature, file_names))
    if _read_manifest(commit_log)["files"] == signatures:
        return []
    folder = _write_data_files(
        reader(spark, *(f"{files_dir}/{name}" for name in file_names)), commit_log
    )
    commit_log.publish({"folders": [folder], "files": signatures})
    return list(file_names)


def compute_control_totals(
    spark: SparkSession, tables_dir: str, tables: Iterable[str] = TABLES
) -> DataFrame:
    """Return the row count, non-null count and sum for each column of each stored table.

    Strings and arrays are summed by length, and dates and timestamps as days since the Unix epoch.
    """
    input_tables = InputTables(spark, tables_dir)
    return reduce(
        DataFrame.union,
        (_compute_column_totals(input_tables[table], table) for table in tables),
    )


def _read_manifest(commit_log: CommitLog) -> dict:
    manifest = commit_log.latest()
    if not manifest and commit_log.folder.glob("*.parquet"):
        raise FileExistsError(
            f"{commit_log.folder.path} was not made by the loading job, which would hide its rows"
        )
    return manifest or {"folders": [], "files": []}


def _write_data_files(df: DataFrame, commit_log: CommitLog) -> str:
    folder = commit_log.new_folder()
    df.write.parquet(f"{commit_log.folder.path}/{folder}", compression="zstd")
    return folder


def _read_feed(
    spark: SparkSession, table: str, folder: str, file_names: list[str]
) -> DataFrame:
    if table != "labor_series":
        return read_csv_by_name(
            spark, folder, file_names, FEED_SCHEMAS[table], empty_is_null=True
        )
    schema = StructType.fromDDL(FEED_SCHEMAS[table])
    raw_df = read_csv_by_name(
        spark,
        folder,
        file_names,
        schemas.format_schema_fields(schema.names, "string"),
        separator="\t",
    )
    cast_exprs = (
        f"cast({trim_to_null(field.name)} as {field.dataType.simpleString()}) as {field.name}"
        for field in schema
    )
    return raw_df.selectExpr(*cast_exprs, schemas.SOURCE_FILE)


def _compute_column_totals(df: DataFrame, table: str) -> DataFrame:
    def build_totals_struct(name: str, type_name: str) -> Sql:
        value_expr = _CONTROL_TOTAL_EXPRS.get(type_name, "{}").format(name)
        total_expr = f"sum(if({name} is null, null, double({value_expr})))"
        return struct_of(
            column_name=literal(name),
            row_count="count(*)",
            filled=f"count({name})",
            total=total_expr,
        )

    totals_array = array_of(
        build_totals_struct(field.name, field.dataType.typeName())
        for field in df.schema
    )
    return df.selectExpr(f"{totals_array} as totals").selectExpr(
        f"{literal(table)} as table_name", "inline(totals)"
    )
