import gzip
import logging
from datetime import date

import pyarrow.compute as pc
import pytest

from footfall import cli
from footfall.jobs import datasets
from footfall.jobs.load import compute_control_totals, load_deliveries
from footfall.jobs.reconcile import compare_feeds
from footfall.jobs.refresh import merge_deliveries, read_daily_panel
from footfall.jobs.sensitivity import VARIATIONS
from footfall.operators.joins import BROADCAST_ROWS_CONF
from footfall.runtime import create_local_dataframe
from footfall.sources.commits import MANIFEST_DIR, CommitLog
from footfall.sources.feeds import MissingFilesError
from footfall.study import Study
from tests.support.compare import rows

PANEL_QUERIES = (
    "coverage_table",
    "site_day_panel",
    "state_day_panel",
    "origin_week_panel",
    "county_devices",
)


def test_compare_feeds_matches_on_exact_codes(spark):
    tract_file = "w_tract_cbgs_2021_01_04"
    block_group_file = "w_cbgs_2021_01_04"
    week = date(2021, 1, 4)
    flows = [
        *(
            ("a", code, 4, tract_file)
            for code in ("01003000100", "010030001001", None, "")
        ),
        *(
            ("a", code, count, block_group_file)
            for code, count in (("010030001001", 4), ("010030001002", 4), (None, None))
        ),
        *[("a", "01", 4, "w_2021_01_04")] * 2,
    ]
    schema = (
        "placekey string, origin_code string, visitor_count long, source_file string"
    )
    comparison_df, excluded_df = compare_feeds(
        create_local_dataframe(spark, flows, schema)
    )
    assert rows(comparison_df) == [
        ("a", week, None, 1, 1, 4, None, "unknown"),
        ("a", week, "", 1, 0, 4, None, "tract_only"),
        ("a", week, "01003000100", 1, 2, 4, 8, "groups_higher"),
        ("a", week, "010030001001", 1, 0, 4, None, "tract_only"),
    ]
    assert rows(excluded_df) == [("w_2021_01_04", "no feed", 2)]


def test_cli_extracts_datasets_from_files(spark, tmp_path, capsys, configure):
    files = {
        "sites.csv": "placekey\na\na\nNA\n",
        "monthly/m_patterns_2019_02_01.csv": "visits_by_day30,start_date,placekey\n7,2019-02-01,a\n8,2019-02-01,b\n",
        "monthly/m_patterns_2021_01_01.csv": "placekey,start_date,visits_by_day0\na,2020-12-01,9\n",
        "weekly/w_patterns_2019_02_04.csv": "placekey,start_date,raw_visit_counts\na,2019-02-04,5\na,2019-02-04,NA\n",
        "weekly/w_tract_2019_02_04.csv": "placekey,origin_code,visitor_count\na,01003000100,4\n",
        "weekly/w_tract_2019_02_30.csv": "placekey,origin_code,visitor_count\na,01003000100,4\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    path_options = {
        "monthly": "monthly",
        "weekly": "weekly",
        "flows": "weekly",
        "sites": "sites.csv",
        "output": "out",
    }
    week_start = date(2019, 2, 4)
    visit_date = date(2019, 3, 3)
    for broadcast_rows in (100, 0):
        configure(BROADCAST_ROWS_CONF, broadcast_rows)
        cli.main(
            [
                "extract",
                *(
                    f"--{option}={tmp_path / name}"
                    for option, name in path_options.items()
                ),
            ]
        )
        assert rows(datasets.summarize(spark, datasets.EXTRACTS, tmp_path / "out")) == [
            ("daily_visits", 1, 1, visit_date, visit_date, 7),
            ("weekly_cbgs_visits", 0, 0, None, None, None),
            ("weekly_patterns_stats", 2, 1, week_start, week_start, 5),
            ("weekly_tract_visits", 1, 1, week_start, week_start, 4),
        ]
    assert rows(datasets.TRACT_VISITS.read(spark, tmp_path / "out")) == [
        ("a", "01003000100", 4, week_start)
    ]
    assert "weekly_tract_visits" in capsys.readouterr().out


def test_incremental_load_appends_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "files"
    tables_dir = tmp_path / "tables"
    input_dir.mkdir()
    file_names = ["weekly_tract_2019_02_04.csv", "weekly_cbgs_2019_02_11.csv"]
    (input_dir / "labor.tsv").write_text(
        "series_id\tobs_year\tobs_value\nS1 \t2019\t  4.5\n"
    )
    for name in file_names:
        (input_dir / name).write_text(
            "visitor_count,placekey,origin_code\n4,a,01\n4,a,01\n"
        )
        cli.main(["load", f"--files={input_dir}", f"--tables={tables_dir}"])
    tables = Study(spark, tables_dir).tables
    assert rows(tables["origin_flows"]) == [
        ("a", "01", 4, name) for name in sorted(file_names * 2)
    ]
    assert [row[:4] for row in rows(tables["labor_series"])] == [
        ("S1", 2019, None, "4.5")
    ]


def test_retried_load_ingests_rows_exactly_once_and_joins_side_inputs(
    spark, tmp_path, monkeypatch
):
    files = {
        "weekly_tract_2019_02_04.csv": 'placekey,origin_code,visitor_count\na,"",4\na,NA,4\n',
        "county_cases.csv": "d2020_01_23,state_fips,county_fips,d2020_01_22\n5,01,1003,2\n",
        "county_population.csv": "county_fips,state_fips,population\n1003,01,90\n1003,02,7\n",
        "state_policies.csv": "state_name,elective_start\nA,3/1/20\nNA,\n",
        "stance_scores.csv": "state_name,stance_score\nA,-2\nNA,3\n",
        "ban_intervals.csv": "state_name,position,coding,in_force\nA,1,a,0\nA,0,b,1\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "publish", lambda *_: 1 / 0)
        load_deliveries(spark, tmp_path, tmp_path / "tables")
    assert sorted(
        sum(load_deliveries(spark, tmp_path, tmp_path / "tables").values(), [])
    ) == sorted(files)
    assert not any(load_deliveries(spark, tmp_path, tmp_path / "tables").values())

    tables = Study(spark, tmp_path / "tables").tables
    assert rows(tables["county_cases"]) == [("1003", None, None, "01", 90, 2, 5)]
    policies = tables["state_policies"].select(
        "state_name", "stance_score", "ban_intervals.coding"
    )
    assert rows(policies) == [(None, None, None), ("A", -2, ["b", "a"])]
    assert [
        row[1:]
        for row in rows(
            compute_control_totals(spark, tmp_path / "tables", ["origin_flows"])
        )
    ] == [
        ("origin_code", 2, 0, None),
        ("placekey", 2, 2, 2),
        ("source_file", 2, 2, 54),
        ("visitor_count", 2, 2, 8),
    ]


def test_merge_fills_date_gaps_and_is_idempotent_and_atomic(spark, tmp_path):
    january, february, march, april = (date(2020, month, 1) for month in (1, 2, 3, 4))

    def merge(*records):
        delivery_rows = [(site, day, [visitors]) for site, day, visitors in records]
        return rows(
            merge_deliveries(
                create_local_dataframe(
                    spark,
                    delivery_rows,
                    "placekey string, date date, cells array<bigint>",
                ),
                tmp_path,
            )
        )

    first_batch = [("a", january, 1), ("b", february, 2), ("b", march, 3)]
    assert merge(*first_batch) == [(*row, None, "inserted") for row in first_batch]
    second_batch = [("a", april, 4), ("b", march, 9), ("b", march, 1)]
    merge(*second_batch)
    max(tmp_path.glob(f"{MANIFEST_DIR}/*.json")).unlink()
    assert rows(read_daily_panel(spark, tmp_path)) == first_batch

    merged = merge(*second_batch)
    assert merged == [
        ("a", january, 1, 1, "kept"),
        ("a", february, 0, None, "inserted"),
        ("a", march, 0, None, "inserted"),
        ("a", april, 4, None, "inserted"),
        ("b", february, 2, 2, "kept"),
        ("b", march, 9, 3, "updated"),
    ]
    assert len(list(tmp_path.glob("*/period=202001"))) == 1
    assert merge(*second_batch) == [
        (site, day, visitors, visitors, "kept") for site, day, visitors, _, _ in merged
    ]
