import gzip
import itertools
from datetime import date

import pytest

from footfall.jobs.extract import scan_flow_file
from footfall.plans.monitoring import build_day_column_report, build_weekly_file_report
from footfall.plans.published import compute_unemployment_rates
from footfall.runtime import create_local_dataframe
from footfall.sources import feeds, schemas
from footfall.sources.delimited import (
    find_splittable_files,
    read_first_lines,
    read_csv_by_name,
    read_csv,
    write_csv,
)
from tests.support.compare import rows


def write_text_file(directory, name, text):
    (directory / name).write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, compression):
    # Synthetic data: every short combination of CSV special characters.
    special_chars = '",\\\n\r #é\t\0 ' + "\uffff"
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    source_df = create_local_dataframe(
        spark,
        [(text, text, 0.1) for text in [*texts, None, "x" * 100_000]],
        "a string, b string, c double",
    )
    write_csv(source_df, str(tmp_path / "rows"), compression)
    assert rows(
        read_csv(spark, str(tmp_path / "rows"), "a string, b string, c double")
    ) == rows(source_df)


def test_mismatched_header_or_malformed_value_raises(spark, tmp_path):
    write_text_file(tmp_path, "swapped.csv", "b,a\n1,2\n")
    write_text_file(tmp_path, "bad.csv", "a,b\n1,many\n")
    for name in ("swapped.csv", "bad.csv"):
        with pytest.raises(Exception, match=name):
            read_csv(spark, str(tmp_path / name), "a int, b int").collect()
    with pytest.raises(ValueError, match="header"):
        read_csv_by_name(spark, tmp_path, ["bad.csv"], "c int")


def test_columns_are_resolved_by_name(spark, tmp_path):
    files = {
        "one.csv.gz": "code,a,b\n007,1,2\n",
        "two, [a+b] 100%.csv": 'b,extra,"a",code\r\n3,x,4,NA\r\n',
        "three.csv": "\ufeffa\n5\n",
        "empty.csv": "",
        "header only.csv": "code,a,b\n",
    }
    for name, text in {**files, "unwanted.csv": "code,a,b\n9,9,9\n"}.items():
        write_text_file(tmp_path, name, text)
    assert rows(
        read_csv_by_name(spark, tmp_path, files, "a int, b int, code string")
    ) == [
        (1, 2, "007", "one.csv.gz"),
        (4, 3, None, "two, [a+b] 100%.csv"),
        (5, None, None, "three.csv"),
    ]


def test_uncompressed_files_without_multiline_records_are_splittable(spark, tmp_path):
    files = {
        "bare.csv": "1,2\r\n3,",
        "quoted.csv": '"1,""2""","\\"\n"",5" pipe',
        "feed.csv": '1,"two\nlines"',
        "return.csv": '1,"two\rlines"',
        "escaped end.csv": '1,"two""\n""lines"',
        # A multiline record, even though each line has an even number of quotes.
        "stray.csv": '5" pipe,"two\nlines",6" pipe',
        "packed.csv.gz": "1,2",
    }
    for name, text in files.items():
        write_text_file(tmp_path, name, f"a,b\n{text}\n")
    assert find_splittable_files(spark, tmp_path, files) == {"bare.csv", "quoted.csv"}
    write_text_file(tmp_path, "bars.csv", 'a|b\n1|"two\nlines"\n')
    assert find_splittable_files(spark, tmp_path, ["bars.csv"], "|") == set()


def test_splits_large_uncompressed_files_and_preserves_multiline_records(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1009")
    # Synthetic data: every short combination of CSV special characters, excluding line breaks.
    texts = [
        "".join(chars)
        for length in range(1, 4)
        for chars in itertools.product('",\\ #é\t\0', repeat=length)
    ]
    files = {
        "lines.csv": [*texts, "a", "b"],
        "records.csv": [*texts, "a\nb,c\n" * 900, "d\r\ne\r"],
    }
    for name, values in files.items():
        records = ('"{0}","{0}"'.format(text.replace('"', '""')) for text in values)
        write_text_file(tmp_path, name, "\n".join(["a,b", *records, "a,b"]))
    expected = {
        name: sorted([*((text, text) for text in values), ("a", "b")])
        for name, values in files.items()
    }

    for name in files:
        by_name_df = read_csv_by_name(
            spark, tmp_path, [name], "a string, b string"
        ).drop("source_file")
        for df in (
            by_name_df,
            read_csv(spark, str(tmp_path / name), "a string, b string"),
        ):
            assert rows(df) == expected[name]
            num_partitions = df.selectExpr("spark_partition_id()").distinct().count()
            assert num_partitions > 5 if name == "lines.csv" else num_partitions == 1
    assert rows(read_csv(spark, str(tmp_path), "a string, b string")) == sorted(
        sum(expected.values(), [])
    )


def test_flow_file_is_aggregated_for_listed_sites(spark, tmp_path):
    write_text_file(
        tmp_path, "sites.csv", 'placekey,notes\na,"né\n\n"\na,x\nb,NA\n"",lost\n'
    )
    write_text_file(
        tmp_path,
        "flows.csv",
        'placekey,origin_code,visitor_count\na,01,4\na,"",4\na,NA,NA\n a,01,9\n"",01,9\n',
    )
    result_df = scan_flow_file(spark, tmp_path / "flows.csv", tmp_path / "sites.csv")
    assert rows(result_df) == [("a", 2, 5, 2, 3, 1, 8), ("b", 1, 0, 0, 0, 0, None)]


def test_reads_thousands_of_files_with_mixed_schemas(spark, tmp_path):
    templates = ("a,b\n{0},-{0}\n", "b,a\n-{0},{0}\n", "b,note,a\n-{0},x,{0}\n")
    names = [f"part_{i}.csv{'.gz' * (i % 2)}" for i in range(2_000)]
    for i, name in enumerate(names):
        write_text_file(tmp_path, name, templates[i % 3].format(i))
    result_df = read_csv_by_name(spark, tmp_path, names, "a int, b int")
    assert rows(result_df) == [(i, -i, name) for i, name in enumerate(names)]


def test_reads_header_without_scanning_whole_file(spark, tmp_path):
    # Both files are deliberately corrupt, so reading either one to the end raises an error.
    compressed = gzip.compress("\n".join(["a,b", *map(str, range(500_000))]).encode())
    (tmp_path / "cut.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    (tmp_path / "unwanted.csv.gz").write_bytes(b"not gzip")
    write_text_file(tmp_path, "empty.csv.gz", "")
    write_text_file(tmp_path, "plain.csv", "b\r\n1\r\n")
    headers = read_first_lines(
        spark, tmp_path, ["cut.csv.gz", "empty.csv.gz", "plain.csv"]
    )
    assert headers == {"cut.csv.gz": "a,b", "plain.csv": "b"}
    with pytest.raises(FileNotFoundError, match="lost.csv"):
        read_first_lines(spark, tmp_path, ["plain.csv", "lost.csv"])


def test_monthly_files_are_filtered_by_name(spark, tmp_path):
    write_text_file(
        tmp_path,
        "m_patterns_2019_01.csv.gz",
        "visits_by_day1,placekey,visits_by_day0\n5,a,NA\n6,b,2\n",
    )
    write_text_file(tmp_path, "m_patterns_2021_01.csv.gz", "not even CSV")
    monthly_df = feeds.read_matching_files(
        spark, tmp_path, ["_patterns_2019"], schemas.MONTHLY_PATTERNS
    )
    report = [row[1:] for row in rows(build_day_column_report(monthly_df))]
    assert report == [
        (0, 2, 1, 2),
        (1, 2, 2, 11),
        *((offset, 2, 0, None) for offset in range(2, 31)),
    ]
    assert (
        feeds.read_matching_files(
            spark, tmp_path, ["_tract_"], schemas.ORIGIN_FLOWS
        ).count()
        == 0
    )


def test_missing_weekly_files_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    write_text_file(
        tmp_path,
        "normalization_2018_01_01.csv.gz",
        "region_code,total_devices_seen\nab,5\ncd,NA\n",
    )
    write_text_file(
        tmp_path,
        "normalization_2018_01_02.csv.gz",
        "region_code,total_devices_seen\nab,1000\n",
    )
    write_text_file(
        tmp_path, "normalization_2018_01_15.csv.gz", "region_code,total_devices_seen\n"
    )
    report = rows(
        build_weekly_file_report(
            feeds.COVERAGE_FEED,
            *feeds.read_weekly_files(spark, tmp_path, feeds.COVERAGE_FEED),
        )
    )
    assert len(report) == 158
    assert [row[2:] for row in report[:3]] == [
        (True, 2, 5),
        (False, 0, None),
        (True, 0, None),
    ]
    with pytest.raises(feeds.MissingFilesError) as exc_info:
        feeds.read_weekly_files(
            spark, tmp_path, feeds.COVERAGE_FEED, last=date(2018, 1, 15), strict=True
        )
    assert exc_info.value.names == ["normalization_2018_01_08.csv.gz"]


def test_labor_files_are_trimmed_without_dropping_rows(spark, tmp_path):
    write_text_file(
        tmp_path,
        "a.tsv",
        'series_id   \tobs_year\t  obs_value\tarea_code\nS1  \t 2019\t   4.5\t"01\n NA \t2020\t-\t\n',
    )
    write_text_file(
        tmp_path, "b.tsv", "obs_value\tseries_id\tobs_year\n1e3\tS2\tlast\n"
    )
    result_df = feeds.read_labor_files(spark, tmp_path).select(
        "series_id", "obs_year", "obs_value", "area_code"
    )
    assert rows(result_df) == [
        (None, 2020, None, None),
        ("S1", 2019, 4.5, '"01'),
        ("S2", None, None, None),
    ]


def test_computes_unemployment_rates_with_separate_catalog_file(spark, tmp_path):
    observations = [
        "S1 \t2020\tM04\t 14.5",
        "S1 \t2020\tM13\t 8.0",
        "S2\t2020\tM04\t 3.0",
    ]
    write_text_file(
        tmp_path,
        "data.tsv",
        "\n".join(["series_id\tobs_year\tperiod_code\tobs_value", *observations]),
    )
    write_text_file(
        tmp_path,
        "series.tsv",
        "series_id\tarea_type_code\tarea_code\tmeasure_code\nS1\tF\tKC01003000\t03\n",
    )
    series_df = feeds.read_labor_files(spark, tmp_path, catalog="series.tsv")
    assert series_df.count() == 3
    assert rows(compute_unemployment_rates(series_df)) == [
        ("01003", date(2020, 4, 1), "county", 14.5)
    ]


def test_reads_site_list_from_single_file(spark, tmp_path):
    write_text_file(
        tmp_path, "sites.csv", 'notes,placekey,offers_surgical\n"two\nlines",a,""\n'
    )
    result_df = feeds.read_site_list(spark, tmp_path / "sites.csv").select(
        "placekey", "notes", "offers_surgical"
    )
    assert rows(result_df) == [("a", "two\nlines", None)]
