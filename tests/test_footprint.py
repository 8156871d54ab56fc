"""Test job output size, shuffle volume and memory usage."""

import gzip
import time
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from footfall import runtime
from footfall.jobs import datasets, load, refresh, sensitivity
from footfall.jobs.extract import extract_from_files, scan_flow_file
from footfall.operators.joins import BROADCAST_ROWS_CONF
from footfall.plans import monitoring, samples
from footfall.sources import commits, schemas
from footfall.study import Study
from tests.support.compare import rows
from tests.support.usage import stages_run


def make_sample_df(spark, dataset):
    """Build a DataFrame with the dataset's schema and dates that cycle through three months."""
    exprs = {
        "date": "date_add(date'2020-01-01', int(id % 90))",
        "string": "lpad(id div 90, 5, '0')",
    }
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(dataset.schema)
    }
    columns = [
        f"cast({exprs.get(dtype, 'nullif(id % 7, 0)')} as {dtype}) as {name}"
        for name, dtype in dtypes.items()
    ]
    return spark.range(0, 1800, numPartitions=1).selectExpr(columns)


def assert_stored_compactly(spark, dataset, output_dir):
    source_df = make_sample_df(spark, dataset)
    dataset.write(source_df, output_dir)
    files = list(Path(dataset.path(spark, output_dir)).rglob("part-*"))
    texts = [gzip.decompress(file.read_bytes()).decode() for file in files]
    assert {text.partition("\n")[0] for text in texts} == {",".join(source_df.columns)}
    assert 3 * sum(file.stat().st_size for file in files) < sum(map(len, texts))
    assert rows(dataset.read(spark, output_dir)) == rows(source_df)


def test_site_panel_is_compressed(spark, tmp_path):
    assert_stored_compactly(spark, datasets.SITE_PANEL, tmp_path)


def test_write_partitions_by_month_without_sorting(spark, tmp_path):
    with stages_run(spark) as stages:
        datasets.SITE_PANEL.write(make_sample_df(spark, datasets.SITE_PANEL), tmp_path)
    assert [(stage.written_rows, stage.memory) for stage in stages] == [(1800, 0)]
    assert len(list(tmp_path.rglob("part-*"))) == 3


def test_overlapping_config_contexts_restore_original_values(spark, configure):
    keys = "spark.footfall.given", "spark.footfall.unset"
    configure(keys[0], "a")
    first, second = (
        runtime.configured(spark, dict.fromkeys(keys, value)) for value in "ab"
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert [spark.conf.get(key) for key in keys] == ["b", "b"]
    assert [spark.conf.get(key, None) for key in keys] == ["a", None]


@pytest.mark.parametrize(
    "dataset", [datasets.DAILY_VISITS, datasets.WEEKLY_STATS, datasets.TRACT_VISITS]
)
def test_build_inputs_are_compressed(spark, tmp_path, dataset):
    assert_stored_compactly(spark, dataset, tmp_path)


def test_block_group_visits_are_compressed(spark, tmp_path):
    assert_stored_compactly(spark, datasets.BLOCK_GROUP_VISITS, tmp_path)


def test_origin_panel_is_compressed(spark, tmp_path):
    assert_stored_compactly(spark, datasets.ORIGIN_PANEL, tmp_path)


def test_studies_reuse_datasets_when_relevant_settings_match(spark, tmp_path):
    names = (
        "located_sites",
        "daily_series",
        "dates",
        "weekly_series",
        "week_dates",
        "strata",
        "unemployment",
    )
    cache = sensitivity._SharedResultCache()
    cache_misses = {}
    for label, settings in sensitivity.VARIATIONS.items():
        windowed_study = Study.of_window(spark, tmp_path, settings)
        for name in names:
            setattr(windowed_study, name, spark.sql(f"select '{label}' as made_by"))
        sensitivity._attach_shared_datasets(
            cache, Study(spark, tmp_path, settings=settings), windowed_study
        )
        cache_misses[label] = [
            name
            for name in names
            if getattr(windowed_study, name).first().made_by == label
        ]
    assert cache_misses == {
        "default": list(names),
        "calendar": ["weekly_series", "week_dates"],
        "roster": ["located_sites"],
        "later_files": ["daily_series", "dates", "weekly_series", "week_dates"],
        "site_clusters": [],
    }


@pytest.mark.parametrize("copies, most_shuffled", [(0, 10_000), (90_000, 20_000)])
def test_upsert_deduplicates_before_single_shuffle(
    spark, tmp_path, monkeypatch, copies, most_shuffled
):
    monkeypatch.setattr(commits, "ROWS_PER_PIECE", 2000)
    table = commits.PeriodPartitionedTable(
        spark, tmp_path, "site bigint, date date, n bigint"
    )
    ids_df = spark.range(0, 9000 + copies, numPartitions=2).selectExpr(
        "if(id < 9000, id, 0) as id"
    )
    changes_df = ids_df.selectExpr(
        "nullif(id div 60, 5) as site",
        "date'2020-01-01' + int(id % 60) as date",
        "1L as n",
    )
    with stages_run(spark) as stages:
        table.upsert(
            changes_df, ["site", "date"], commits.MicroBatch("one", 0), n="sum(n)"
        )
    assert sum(stage.shuffled_rows for stage in stages) < most_shuffled
    assert set(map(tuple, table.read().collect())) == set(
        map(tuple, changes_df.groupBy("site", "date").count().collect())
    )
    assert len(table.read([202001]).inputFiles()) > 1


def assert_tasks_scale_with_input(spark, monkeypatch, feed_df, run_job):
    """Assert that a stored ``feed_df`` sized for 12 tasks gets at least 12, even though it is a single small file."""
    monkeypatch.setattr(
        runtime, "FEED_BYTES_PER_TASK", runtime.input_bytes(feed_df) // 12
    )
    original_conf = spark.conf.getAll
    with stages_run(spark) as stages:
        result = run_job()
    assert stages[-1].tasks >= 12 and spark.conf.getAll == original_conf
    return result


def test_audit_task_count_scales_with_input_size(spark, monkeypatch):
    metrics = (
        f"1L as {name}" for name in (*schemas.DAY_COLUMNS, *schemas.DWELL_COLUMNS)
    )
    keys = (
        "'a_2020_02_01' as source_file",
        "string(id % 4000) as placekey",
        "date'2020-01-01' as start_date",
    )
    feed_df = runtime.materialize(
        spark.range(0, 5000, 1, 1).selectExpr(
            *keys, "31L as raw_visit_counts", *metrics
        )
    )
    audit = assert_tasks_scale_with_input(
        spark,
        monkeypatch,
        feed_df,
        lambda: rows(monitoring.audit_feeds(feed_df, feed_df)),
    )
    counts = "a_2020_02_01", 5000, 4000, 1000, 5000
    assert audit == [("monthly", *counts, 0, 0), ("weekly", *counts, 5000, 0)]


@pytest.mark.parametrize("balance", [samples.balance_sites, samples.balance_states])
def test_balancing_task_count_scales_with_input_size(spark, monkeypatch, balance):
    columns = "id", "'01' as state_fips", "7 as eweek", "3 as dow", "id % 2 as n_days"
    matched_df = runtime.materialize(spark.range(0, 5000, 1, 1).selectExpr(*columns))
    sample_df = assert_tasks_scale_with_input(
        spark, monkeypatch, matched_df, lambda: balance(matched_df)
    )
    assert rows(sample_df.groupBy("core").count()) == [(0, 2500), (1, 2500)]


def test_merge_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    columns = (
        "string(id) as placekey",
        "date'2020-01-31' as date",
        "array(id, 1L) as cells",
    )
    runs_df = runtime.materialize(spark.range(0, 2000, 1, 1).selectExpr(*columns))
    panel_df = assert_tasks_scale_with_input(
        spark, monkeypatch, runs_df, lambda: refresh.merge_deliveries(runs_df, tmp_path)
    )
    assert rows(panel_df.groupBy("change").sum("visitors")) == [
        ("inserted", sum(range(2000)) + 2000)
    ]


def test_loaded_feed_is_stored_compactly(spark, tmp_path):
    lines = (f"site-{i // 3:014d},{i * 7:011d},{i % 9}\n" for i in range(20_000))
    (tmp_path / "w_tract_2019_02_04.csv").write_text(
        "placekey,origin_code,visitor_count\n" + "".join(lines)
    )
    load.load_feed(spark, "origin_flows", str(tmp_path), f"{tmp_path}/_tables")
    loaded_df = Study(spark, f"{tmp_path}/_tables").tables["origin_flows"]
    assert loaded_df.count() == 20_000
    assert runtime.input_bytes(loaded_df) < 0.7 * runtime.input_bytes(
        runtime.materialize(loaded_df)
    )


@pytest.fixture
def long_list(tmp_path, configure):
    """Return a 50-site list above the broadcast threshold, an 80-site flow file, and the listed sites' flows."""
    configure(BROADCAST_ROWS_CONF, "10")
    site_list = tmp_path / "sites.csv"
    flow_file = tmp_path / "w_tract_2019_02_04.csv"
    site_list.write_text("placekey\n" + "".join(f"s{site}\n" for site in range(50)))
    flows = [
        (f"s{site}", f"{tract:011d}", tract % 9)
        for site in range(80)
        for tract in range(200)
    ]
    lines = "".join(f"{site},{tract},{visitors}\n" for site, tract, visitors in flows)
    flow_file.write_text(f"placekey,origin_code,visitor_count\n{lines}")
    return site_list, flow_file, sorted(flows[:10_000])


def test_extract_with_large_site_list_does_not_shuffle_feed(
    spark, tmp_path_factory, long_list
):
    site_list, flow_file, expected_flows = long_list
    feed_dir = flow_file.parent
    output_dir = tmp_path_factory.mktemp("extracts")
    with stages_run(spark) as stages:
        extract_from_files(spark, feed_dir, feed_dir, feed_dir, site_list, output_dir)
    assert (
        rows(datasets.TRACT_VISITS.read(spark, output_dir).drop("date"))
        == expected_flows
    )
    assert sum(stage.shuffled_rows for stage in stages) < 1_000


def test_scan_with_large_site_list_does_not_shuffle_feed(spark, configure, long_list):
    site_list, flow_file, _ = long_list
    with stages_run(spark) as stages:
        totals = rows(scan_flow_file(spark, flow_file, site_list))
    configure(BROADCAST_ROWS_CONF, "50")
    assert len(totals) == 50 and totals == rows(
        scan_flow_file(spark, flow_file, site_list)
    )
    assert sum(stage.shuffled_rows for stage in stages) < 1_000
