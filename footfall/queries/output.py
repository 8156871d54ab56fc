"""Helpers for writing query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime import materialize, create_scratch_folder, limit_task_size
from footfall.sources.store import CsvDataset


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return str(output_dir) if output_dir else create_scratch_folder(spark, "output")


def write_and_return(
    dataset: CsvDataset, df: DataFrame, output_dir: str | None
) -> DataFrame:
    """Materialize ``df``, write it as a CSV dataset and return the materialized DataFrame.

    The output is not read back because CSV cannot distinguish the string ``NA`` from null.
    """
    with limit_task_size(df):
        df = materialize(df)
    dataset.write(df, resolve_output_folder(df.sparkSession, output_dir))
    return df
