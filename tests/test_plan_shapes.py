"""Test the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.operators import joins
from footfall.operators.joins import (
    BROADCAST_ROWS_CONF,
    HOT_KEY_ROWS_CONF,
    KeySet,
    hint_lookup_join,
    estimate_row_equivalents,
)
from footfall.plans import flows, samples, sites
from footfall.queries import regressions
from footfall.queries.feeds import extract_tract_visits
from footfall.runtime import materialize
from footfall.study import Study
from tests.support.compare import rows
from tests.support.usage import stages_run


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def study(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return Study(spark, small_dir)


def test_plans_avoid_cartesian_joins_python_udfs_and_global_windows(study):
    site_sample = samples.build_site_sample(
        study.site_day_panel, study.scale, study.strata, study.unemployment
    )
    for df in (
        site_sample,
        study.state_day_panel,
        study.origin_sample(),
        flows.build_state_flow_grid(study.origin_state_flows),
    ):
        plan = get_executed_plan(df)
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert "windowspecdefinition(specifiedwindowframe" not in plan


def test_extraction_pushes_down_filters_and_avoids_shuffle(study):
    plan = get_executed_plan(study.tract_visits)
    assert "StringContains(source_file,_tract_2019)" in plan
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_materialized_extract_does_not_rescan_feed(spark, small_dir):
    assert "origin_flows" not in " ".join(
        extract_tract_visits(spark, small_dir).inputFiles()
    )


def test_column_pruning_skips_unused_feeds(study):
    plan = get_executed_plan(
        study.site_day_panel.select("placekey", "date", "visitors", "elective_ban")
    )
    assert "monthly_patterns" in plan
    assert not re.search("origin_flows|weekly_patterns|d2020_", plan)


def test_exploded_daily_rows_avoid_shuffles_and_series_copies(study, configure):
    configure("spark.sql.adaptive.enabled", "false")
    panel = study.site_day_panel
    site_sample = samples.build_site_sample(
        panel, study.scale, study.strata, study.unemployment
    )
    assert (
        "Exchange"
        not in get_executed_plan(site_sample).partition("Generate explode(_dates")[0]
    )
    # Within a whole-stage codegen stage, marked *(n), rows reference their site's series without copying it.
    plan_lines = (
        get_executed_plan(panel).partition("Generate explode(_dates")[0].splitlines()
    )
    assert len({re.search(r"\*\(\d+\)|$", line)[0] for line in plan_lines}) == 1


def test_enriched_slim_panel_matches_full_panel(study):
    slim_df, enrich = study.slim_site_panel(["relative_time_elective"])
    full_df = study.site_day_panel
    enriched_df = enrich(slim_df)
    assert enriched_df.dtypes == full_df.dtypes and 2 * len(slim_df.columns) < len(
        full_df.columns
    )
    checksum_exprs = "count(*)", "bit_xor(xxhash64(to_json(struct(*))))"
    assert rows(enriched_df.selectExpr(*checksum_exprs)) == rows(
        full_df.selectExpr(*checksum_exprs)
    )


def test_report_samples_share_materialized_series_limited_to_date_window(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(
        Study,
        "sample_for",
        lambda study, suites: study.get_all("weekly_series", "flow_series"),
    )
    monkeypatch.setattr(Study, "benchmark_comparison", None)
    monkeypatch.setattr(
        regressions,
        "fit_all",
        lambda site_sample, state_sample, *_: zip(site_sample, state_sample),
    )
    for name, (site_series, state_series) in zip(
        ("weekly", "flows"),
        regressions._fit_all_suites(spark, small_dir, ()),
        strict=True,
    ):
        weeks = site_series.selectExpr(f"explode(map_keys({name}.values)) as date")
        assert site_series is state_series and "Aggregate" not in get_executed_plan(
            site_series
        )
        assert rows(
            weeks.selectExpr(samples.DEFAULT_WINDOW.holds_date()).distinct()
        ) == [(True,)]


def test_lookup_is_broadcast_only_within_threshold(spark, configure):
    configure(BROADCAST_ROWS_CONF, "100")
    assert "BroadcastHashJoin" in get_executed_plan(
        spark.range(9).join(hint_lookup_join(spark.range(100), 100), "id")
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        spark.range(9).join(hint_lookup_join(spark.range(101), 101), "id")
    )


def test_key_length_counts_towards_broadcast_threshold(spark, study, configure):
    assert (
        estimate_row_equivalents(
            spark.range(50).selectExpr(
                "id", "string(id) as short", "string(null) as missing"
            )
        )
        == 50
    )
    assert (
        estimate_row_equivalents(spark.range(0).selectExpr("string(id) as short")) == 0
    )
    configure(BROADCAST_ROWS_CONF, "100")
    study.tables["facilities"] = spark.range(50).selectExpr(
        "lpad(id, 1000, '0') as placekey"
    )
    assert "SortMergeJoin" in get_executed_plan(study.weekly_stats)


def test_large_key_set_parses_feed_once_and_prefilters_before_materializing(
    spark, tmp_path, configure
):
    configure(BROADCAST_ROWS_CONF, "100")
    (tmp_path / "feed.csv").write_text(
        "".join(f"{site},7\n" for site in ["", *range(50_000)])
    )
    keys = KeySet(spark.range(900).toDF("site"), 900)
    parsed_df = keys.parsed_once(
        spark.read.csv(str(tmp_path), "site int, x int"), materialize
    )
    assert parsed_df.count() < 950
    (tmp_path / "feed.csv").write_text("")
    assert rows(keys.filter(parsed_df)) == [(site, 7) for site in range(900)]


def test_large_key_set_splits_hot_key_of_duplicate_rows_across_partitions(
    spark, configure
):
    configure(BROADCAST_ROWS_CONF, "100")
    configure(HOT_KEY_ROWS_CONF, "200")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    feed = spark.range(0, 90_000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 1000, 1)) as site", "7 as x"
    )
    filtered_df = KeySet(spark.range(900).toDF("site"), 900).filter(feed)
    assert rows(filtered_df.groupBy("site", "x").count()) == rows(
        feed.where("site < 900").groupBy("site", "x").count()
    )
    assert (
        max(
            size
            for _, size in rows(filtered_df.groupBy(F.spark_partition_id()).count())
        )
        < 9_000
    )


@pytest.fixture
def leaky_keys(spark, configure, monkeypatch):
    """Return a key set (null and sites 0-899, twice each) too large to broadcast, whose Bloom filter accepts all keys."""
    configure(BROADCAST_ROWS_CONF, "100")
    monkeypatch.setattr(joins, "_BLOOM_CELLS", 1)
    return KeySet(spark.range(1802).selectExpr("nullif(id % 901, 900) as site"), 1802)


def test_fitted_key_set_drops_few_false_positives_without_shuffling_feed(
    spark, leaky_keys
):
    feed = spark.range(0, 95_000, numPartitions=2).selectExpr(
        "nullif(id % 950, 1) as site", "id % 3 as x"
    )
    parsed_df = leaky_keys.parsed_once(feed, materialize)
    assert parsed_df.count() == 95_000
    with stages_run(spark) as stages:
        filtered_rows = rows(
            leaky_keys.fitted_to(parsed_df, materialize).filter(parsed_df)
        )
    assert filtered_rows == rows(feed.where("site < 900"))
    assert sum(stage.shuffled_rows for stage in stages) < 3_000


@pytest.mark.parametrize("other_keys, is_shuffled", [(100, False), (101, True)])
def test_fitted_key_set_broadcasts_false_positives_only_within_threshold(
    spark, leaky_keys, other_keys, is_shuffled
):
    feed = spark.range(3000).selectExpr(
        f"int(nullif(id % {900 + other_keys}, 1)) as site", "7 as x"
    )
    parsed_df = leaky_keys.parsed_once(feed, materialize)
    filtered_df = leaky_keys.fitted_to(parsed_df, materialize).filter(parsed_df)
    assert ("SortMergeJoin" in get_executed_plan(filtered_df)) == is_shuffled
    assert rows(filtered_df) == rows(feed.where("site < 900"))


@pytest.fixture
def skew_prone(configure):
    """Disable auto-broadcast and lower the AQE skew thresholds so small tables are joined like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", "32")


def test_aqe_splits_skewed_grid_cell(spark, study, skew_prone):
    places = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(id) as placekey",
        "if(id % 3 = 0, -95.1D, -120 + id % 499 / 10) as longitude",
        "if(id % 3 = 0, 30.2D, 26 + id % 199 / 10) as latitude",
    )
    place_counties = sites.match_places_to_counties(places, study.tables["counties"])
    assert len({placekey for placekey, _ in place_counties.collect()}) == 60_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(place_counties)


def test_aqe_splits_skewed_tract(spark, skew_prone):
    week_expr = "date'2020-01-06' as date"
    visits = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "string(id % 7) as placekey",
        "lpad(if(id % 3 = 0, 0, id % 999), 11, '0') as origin_census_tract",
        "id as visitor_count",
        week_expr,
    )
    devices = spark.range(999).selectExpr(
        "lpad(id, 11, '0') as census_tract", "5 as number_devices_residing", week_expr
    )
    capped_flows = flows.capped_county_flows(visits, materialize(devices))
    assert len(capped_flows.collect()) == 7
    assert "SortMergeJoin(skew=true)" in get_executed_plan(capped_flows)
