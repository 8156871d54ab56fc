"""I/O for CSV and TSV files with headers, optionally compressed, where ``NA`` represents null.

Spark can split an uncompressed file across tasks only at line boundaries, which would break records that contain
quoted newlines. A quick parallel text scan therefore first identifies the files without multiline records.
Those are parsed in parallel splits. Delivered files that have multiline records and are too large for one task
are also parsed in parallel, after their records are reassembled. Every other file is parsed by a single task.
"""

from __future__ import annotations

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from footfall.functions.literals import is_in
from footfall.runtime import (
    CONCURRENT_WRITER_CONF,
    configured,
    input_bytes,
    create_local_dataframe,
)
from footfall.sources.files import HadoopFolder
from footfall.sources.records import reassemble_records
from footfall.sources.schemas import SOURCE_FILE, with_source_file

logger = logging.getLogger(__name__)

NULL_TEXT = "NA"

# Files that may contain multiline records are read by a single task, so keep output files small.
ROWS_PER_FILE = 250_000
# Up to this size, parsing a multiline file in one task is faster than finding its record boundaries.
ONE_TASK_BYTES = 16 << 20

_CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    "escape": '"',
    # Defaults to NUL, which would make the parser drop NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reports URI-encoded file names, so escape plus signs to avoid decoding them as spaces.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
# File extensions that Spark recognizes as compressed.
_COMPRESSED_EXTENSIONS = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst", ".zstd")
# A line is a complete record if every field is either unquoted or has a closing quote.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|(?!")[^{separator}]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:{{separator}}{_FIELD_PATTERN})*+\z"
_HEADER_SCAN_CONF = {
    # Force one task per file: the size limit prevents splitting, and the open cost prevents packing files together.
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    # AQE would prune an empty scan from the plan, along with its observation.
    "spark.sql.adaptive.enabled": "false",
}
# Use the maximum split size regardless of core count, with one split per task.
_FIXED_SPLIT_CONF = {
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}
_LINE_INDEX_EXPR = "monotonically_increasing_id() % shiftleft(1L, 33)"
_HEADER_BYTES = 1 << 20


def write_csv(
    df: DataFrame,
    path: str,
    compression: str = "none",
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV files with headers to a new folder, escaping quotes by doubling them and writing null as ``NA``."""
    writer = df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        compression=compression,
        maxRecordsPerFile=ROWS_PER_FILE,
    )
    with configured(df.sparkSession, CONCURRENT_WRITER_CONF if partition_by else {}):
        writer.partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of :func:`write_csv`. Fail on malformed values or a header that does not match ``schema``."""

    def scan_csv(by_line: bool) -> DataFrame:
        return (
            _create_csv_reader(spark, ",", False, by_line)
            .option("lineSep", "\n")
            .schema(schema)
            .csv(path)
        )

    multiline_df = scan_csv(by_line=False)
    split_threshold = _get_split_threshold_bytes(multiline_df)
    if input_bytes(multiline_df) <= split_threshold:
        return multiline_df
    is_uncompressed = " and ".join(
        f"not endswith(_metadata.file_name, '{ext}')" for ext in _COMPRESSED_EXTENSIONS
    )
    splittable = _find_splittable_in_scan(
        spark.read.text(path).where(
            f"_metadata.file_size > {split_threshold} and {is_uncompressed}"
        )
    )
    if not splittable:
        return multiline_df
    return _filter_by_file_name(scan_csv(by_line=True), splittable).union(
        multiline_df.where(f"not {is_in(_FILE_NAME_EXPR, sorted(splittable))}")
    )


def list_matching_files(
    spark: SparkSession, folder: str, tokens: Iterable[str]
) -> list[str]:
    """List the data files in ``folder`` whose names contain any of ``tokens``."""
    tokens = tuple(tokens)
    names = HadoopFolder(spark, folder).glob()
    return [
        name
        for name in names
        if not name.startswith((".", "_")) and any(token in name for token in tokens)
    ]


def read_csv_by_name(
    spark: SparkSession,
    folder: str,
    names: Iterable[str],
    schema: str,
    *,
    separator: str = ",",
    empty_is_null: bool = False,
) -> DataFrame:
    """Read the named files into one DataFrame, matching columns by header name, and add ``source_file``.

    A single Spark scan binds columns by position, which would misalign values when files have different
    column orders. Files are therefore grouped by header and each group is scanned separately. Schema
    columns missing from a file are filled with null, and extra columns are ignored.
    """
    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    files_by_header = _group_files_by_header(spark, folder, names, separator)
    dfs = []
    names = [name for files in files_by_header.values() for name in files]
    # TSV files have no quoting, so every record is a single line.
    splittable = (
        set(names)
        if separator == "\t"
        else find_splittable_files(spark, folder, names, separator)
    )
    for header, files in files_by_header.items():
        raw_names = {column.strip(): column for column in header}
        if column_types.keys().isdisjoint(raw_names):
            raise ValueError(
                f"{folder}/{files[0]} does not start with a header of the expected columns"
            )
        file_schema = StructType(
            [
                StructField(column, column_types.get(column.strip(), StringType()))
                for column in header
            ]
        )
        select_exprs = [
            (
                f"`{raw_names[name]}` as {name}"
                if name in raw_names
                else f"cast(null as {data_type.simpleString()}) as {name}"
            )
            for name, data_type in column_types.items()
        ]
        unsplittable = set(files) - splittable
        for name in sorted(unsplittable):
            if (
                records_df := _read_split_records(spark, folder, name, separator)
            ) is not None:
                parsed_df = _parse_records(
                    records_df, file_schema, separator, empty_is_null
                ).selectExpr(*select_exprs)
                dfs.append(parsed_df.select("*", F.lit(name).alias(SOURCE_FILE)))
                unsplittable.remove(name)
        for by_line, file_group in (
            (True, splittable.intersection(files)),
            (False, unsplittable),
        ):
            if file_group:
                df = (
                    _create_csv_reader(spark, separator, empty_is_null, by_line)
                    .schema(file_schema)
                    .csv(str(folder))
                )
                dfs.append(
                    _filter_by_file_name(df, file_group).selectExpr(
                        *select_exprs, f"{_FILE_NAME_EXPR} as {SOURCE_FILE}"
                    )
                )
    return (
        reduce(DataFrame.union, dfs)
        if dfs
        else create_local_dataframe(spark, [], with_source_file(schema))
    )


def find_splittable_files(
    spark: SparkSession, folder: str, names: Iterable[str], separator: str = ","
) -> set[str]:
    """Return the named CSV files that are splittable: uncompressed and without multiline records."""
    uncompressed = [name for name in names if not name.endswith(_COMPRESSED_EXTENSIONS)]
    return (
        _find_splittable_in_scan(
            _filter_by_file_name(spark.read.text(str(folder)), uncompressed), separator
        )
        if uncompressed
        else set()
    )


def read_header_columns(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return the distinct column names in the headers of the named CSV files."""
    files_by_header = _group_files_by_header(spark, folder, names, ",")
    return list(
        dict.fromkeys(column.strip() for header in files_by_header for column in header)
    )


def read_first_lines(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, str]:
    """Return the first line of each named file, compressed or not. Skip empty files and raise on missing ones.

    Files are read on the executors, one task per file, and ``limit(1)`` stops each task after its first line.
    An observation collects the lines before the limit. Spark may satisfy the limit without running every task,
    so the remaining files are rescanned and treated as empty only when a scan of them returns no lines.
    """
    pending, first_lines = set(names), {}
    if missing := pending.difference(HadoopFolder(spark, folder).glob()):
        raise FileNotFoundError(f"{folder} has no file {min(missing)}")
    session = _create_session_with_conf(spark, _HEADER_SCAN_CONF)
    is_first_line = f"_metadata.file_block_start = 0 and {_LINE_INDEX_EXPR} = 0"
    while pending:
        lines_df = _filter_by_file_name(session.read.text(str(folder)), pending)
        observation = Observation()
        headers_df = lines_df.selectExpr(
            f"if({is_first_line}, struct({_FILE_NAME_EXPR}, value), null) as head"
        )
        headers_df.observe(observation, F.collect_set("head").alias("heads")).limit(
            1
        ).write.format("noop").mode("append").save()
        if not (observed_lines := dict(observation.get["heads"])):
            break
        first_lines |= observed_lines
        pending -= observed_lines.keys()
    return first_lines


def _create_session_with_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with ``spark``'s storage config plus ``settings``, isolated from later changes to ``spark``."""
    session = spark.newSession()
    storage_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if not key.startswith("spark.")
    }
    for key, value in {**storage_settings, **settings}.items():
        session.conf.set(key, value)
    return session


def _group_files_by_header(
    spark: SparkSession, folder: str, names: Iterable[str], separator: str
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header, reading only the first line of each. Empty files are skipped."""
    files_by_header = defaultdict(list)
    for name, line in sorted(read_first_lines(spark, folder, names).items()):
        files_by_header[
            tuple(next(csv.reader([line.lstrip("\ufeff")], delimiter=separator)))
        ].append(name)
    return files_by_header


def _find_splittable_in_scan(lines_df: DataFrame, separator: str = ",") -> set[str]:
    """Return the files in a text scan whose lines are all complete records, excluding any with ambiguous quoting."""
    line = F.col("value")
    all_complete = F.every(
        ~line.contains('"')
        | line.rlike(_COMPLETE_RECORD_PATTERN.format(separator=re.escape(separator)))
    )
    # Group by the encoded file name so that it is decoded only once per file.
    files_df = lines_df.groupBy(F.struct("_metadata.file_name").alias("_metadata")).agg(
        all_complete.alias("is_whole")
    )
    splittable_by_file = dict(
        files_df.selectExpr(_FILE_NAME_EXPR, "is_whole").collect()
    )
    if multiline_files := sorted(
        name for name, is_splittable in splittable_by_file.items() if not is_splittable
    ):
        logger.info(
            "records cross lines in %s; such a file cannot be parsed by line",
            ", ".join(multiline_files),
        )
    return splittable_by_file.keys() - multiline_files


def _read_split_records(
    spark: SparkSession, folder: str, name: str, separator: str
) -> DataFrame | None:
    """Read a file's records in splits, skipping the header. Return ``None`` if compressed, small or unsafe to split."""
    source_dir = HadoopFolder(spark, folder)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if name.endswith(_COMPRESSED_EXTENSIONS) or source_dir.size(name) <= max(
        split_bytes, ONE_TASK_BYTES
    ):
        return None
    line_ending = re.search(rb"\r\n?|\n", source_dir.head(name, _HEADER_BYTES))
    if not line_ending or line_ending[0] == b"\r":
        logger.warning(
            "%s does not end its lines with line feeds; it is read by one task", name
        )
        return None
    # Match Spark's CSV reader: normalize the line ending detected in the header to LF, even inside quoted fields.
    line_expr = (
        r"regexp_replace(value, r'\r\z', '')" if line_ending[0] == b"\r\n" else "value"
    )
    session = _create_session_with_conf(
        spark, {**_FIXED_SPLIT_CONF, "spark.sql.files.maxPartitionBytes": split_bytes}
    )
    text_df = _filter_by_file_name(session.read.text(str(folder), lineSep="\n"), [name])
    lines_df = text_df.selectExpr(
        "_metadata.file_block_start as part", f"{_LINE_INDEX_EXPR} as line", "value"
    )
    lines_df = lines_df.selectExpr(
        "part", "line", f"if(part = 0 and line = 0, '', {line_expr}) as value"
    )
    # Union with an empty DataFrame to bind the scan to the caller's session.
    records_df = reassemble_records(
        create_local_dataframe(
            spark, [], "part bigint, line bigint, value string"
        ).union(lines_df),
        separator,
    )
    if records_df is None:
        logger.warning("the quoting of %s is in doubt; it is read by one task", name)
        return None
    return records_df.where("value != ''")


def _parse_records(
    records_df: DataFrame, layout: StructType, separator: str, empty_is_null: bool
) -> DataFrame:
    positional_schema = ", ".join(
        f"_{index} {field.dataType.simpleString()}"
        for index, field in enumerate(layout)
    )
    parsed_record = F.from_csv(
        "value", positional_schema, _get_read_options(separator, empty_is_null)
    )
    # The generator blocks predicate pushdown, which would otherwise reparse each record to filter on its fields.
    return records_df.select(F.inline(F.array(parsed_record))).toDF(*layout.names)


def _get_split_threshold_bytes(df: DataFrame) -> int:
    """Return the file size above which splitting is worthwhile: twice Spark's split size for this scan."""
    spark = df.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = input_bytes(df) // spark.sparkContext.defaultParallelism
    return 2 * min(
        sql_conf.filesMaxPartitionBytes(),
        max(sql_conf.filesOpenCostInBytes(), bytes_per_core),
    )


def _filter_by_file_name(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Restrict a scan to the named files. Spark prunes the file listing, so other files are never opened."""
    return df.where(is_in(_FILE_NAME_EXPR, sorted(names)))


def _create_csv_reader(
    spark: SparkSession, separator: str, empty_is_null: bool, by_line: bool
) -> DataFrameReader:
    quote_options = {"quote": ""} if separator == "\t" else {"multiLine": not by_line}
    return spark.read.options(
        **_get_read_options(separator, empty_is_null),
        **quote_options,
        enforceSchema=False,
    )


def _get_read_options(separator: str, empty_is_null: bool) -> dict:
    return {
        **_CSV_OPTIONS,
        "sep": separator,
        "emptyValue": NULL_TEXT if empty_is_null else "",
        "mode": "FAILFAST",
    }
