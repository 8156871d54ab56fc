"""Test streaming queries against the reference batch SQL, including restarts and failure recovery."""

import shutil
from datetime import date
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.operators.joins import KeySet
from footfall.runtime import create_local_dataframe
from footfall.settings import Settings
from footfall.sources.commits import CheckpointMismatchError, PeriodPartitionedTable
from footfall.streaming import flows, visits
from footfall.streaming.deliveries import SkippedFiles, read_deliveries
from footfall.study import Study
from tests.support.compare import assert_same_rows
from tests.support.expected import ExpectedResults


@pytest.fixture(scope="module")
def batch(small_dir):
    return ExpectedResults(small_dir)


@pytest.fixture
def study(spark, small_dir):
    return Study(spark, small_dir)


@pytest.fixture
def deliver(spark, small_dir, tmp_path):
    """Return a helper that opens a table's landing directory as a stream.

    If ``offset`` is given, the helper first writes every second row of the table there, starting at that index.
    """

    def stage_delivery(table_name, offset=None):
        landing_dir = tmp_path / table_name
        landing_dir.mkdir(exist_ok=True)
        if offset is not None:
            source_table = pq.read_table(f"{small_dir}/{table_name}.parquet")
            pq.write_table(
                source_table.take(list(range(offset, len(source_table), 2))),
                landing_dir / f"{offset}.parquet",
            )
        return read_deliveries(spark, landing_dir, table_name, files_per_batch=1)

    return stage_delivery


def run_stream_failing_before_checkpoint(monkeypatch, start_query):
    """Run a stream that fails after writing its tables but before checkpointing the micro-batch."""
    original_upsert = PeriodPartitionedTable.upsert

    def upsert_and_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(PeriodPartitionedTable, "upsert", upsert_and_fail)
        start_query().awaitTermination()


def test_daily_visits_count_replayed_batch_exactly_once(
    spark, study, batch, deliver, tmp_path, monkeypatch
):
    def start_query(offset):
        return visits.start_daily_visits_stream(
            deliver("monthly_patterns", offset), study.listed_keys, tmp_path / "table"
        )

    run_stream_failing_before_checkpoint(monkeypatch, lambda: start_query(1))
    start_query(0).awaitTermination()
    batch("extract_daily_visits")
    expected_sql = """
        SELECT placekey, date, max(visitors) AS visitors, count(*) AS deliveries
        FROM extract_daily_visits
        GROUP BY ALL"""
    assert_same_rows(
        visits.daily_visits_table(spark, tmp_path / "table").read(),
        pa.table(batch.database.sql(expected_sql)),
    )


def test_flows_are_not_reread_before_device_counts_arrive(
    spark, deliver, tmp_path, monkeypatch
):
    streams = (deliver("origin_flows"), deliver("home_panel"))
    capped_flows_spy = Mock(wraps=flows.capped_county_flows)
    flow = {
        "placekey": "a",
        "origin_code": "01003000100",
        "visitor_count": 4,
        "source_file": "w_tract_2019_02_04.csv",
    }
    pq.write_table(
        pa.Table.from_pylist([flow]), tmp_path / "origin_flows" / "early.parquet"
    )
    monkeypatch.setattr(flows, "capped_county_flows", capped_flows_spy)
    listed_keys = KeySet(create_local_dataframe(spark, [("a",)], "placekey string"), 1)
    flows.start_county_flows_stream(
        *streams, listed_keys, tmp_path / "table"
    ).awaitTermination()
    assert list(tmp_path.glob("table/tract_flows/*/period=20190204"))
    assert [call.args[0].inputFiles() for call in capped_flows_spy.call_args_list] == [
        []
    ]


@pytest.mark.parametrize("name", ["daily visits", "state matrix", "county flows"])
def test_rejects_table_restored_without_checkpoint(
    study, small_dir, deliver, tmp_path, name
):
    monthly_patterns, origin_flows, home_panel = map(
        deliver, ("monthly_patterns", "origin_flows", "home_panel")
    )
    for table_name in ("monthly_patterns", "origin_flows"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{table_name}.parquet")[:5],
            tmp_path / table_name / "few.parquet",
        )
    start_query = {
        "daily visits": lambda path: visits.start_daily_visits_stream(
            monthly_patterns, study.listed_keys, path
        ),
        "state matrix": lambda path: flows.start_state_matrix_stream(
            origin_flows, study.listed_keys, study.roster, path
        ),
        "county flows": lambda path: flows.start_county_flows_stream(
            origin_flows, home_panel, study.listed_keys, path
        ),
    }[name]
    start_query(tmp_path / "table").awaitTermination()
    shutil.copytree(
        tmp_path / "table",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    with pytest.raises(StreamingQueryException, match="together with its checkpoint"):
        start_query(tmp_path / "restored").awaitTermination()


def test_later_year_files_are_ingested_or_logged_as_skipped(
    spark, study, deliver, tmp_path, caplog
):
    stream = deliver("monthly_patterns")
    file_name = "monthly_patterns_2021_02_01.csv.gz"
    sample_df = (
        study.listed_keys.filter(study.tables["monthly_patterns"])
        .where("visits_by_day0 is not null")
        .limit(1)
    )
    sample_df = sample_df.drop("source_file").selectExpr(
        "*", f"'{file_name}' as source_file"
    )
    pq.write_table(sample_df.toArrow(), tmp_path / "monthly_patterns" / "late.parquet")
    for years, should_ingest in (((2021,), True), ((2020,), False)):
        path = tmp_path / str(years[0])
        visits.start_daily_visits_stream(
            stream, study.listed_keys, path, settings=Settings(years=years)
        ).awaitTermination()
        assert (
            (visits.daily_visits_table(spark, path).read().count() > 0)
            == should_ingest
            == (file_name not in caplog.text)
        )

    extended_settings = Settings(years=(2020, 2021))
    visits.start_daily_visits_stream(
        stream, study.listed_keys, tmp_path / "2021", settings=extended_settings
    ).awaitTermination()
    with pytest.raises(CheckpointMismatchError, match=file_name):
        visits.start_daily_visits_stream(
            stream, study.listed_keys, tmp_path / "2020", settings=extended_settings
        )


def test_date_range_can_be_extended_until_first_skipped_file(spark, tmp_path):
    def load_skipped_files(last_day):
        settings = Settings(side_file_dates=(date(2021, 1, 1), date(2021, 1, last_day)))
        return SkippedFiles(spark, tmp_path, "home_panel", settings)

    file_names = [f"home_panel_summary_2021_01_{day:02d}.csv.gz" for day in (4, 18, 25)]
    for batch_files in (
        file_names[:2],
        file_names[:2],
        [file_names[2], "undated.csv.gz", None],
    ):
        load_skipped_files(10).record(
            create_local_dataframe(spark, zip(batch_files), "source_file string")
        )
    assert load_skipped_files(17).names() == [*file_names[1:], "undated.csv.gz"]
    with pytest.raises(CheckpointMismatchError, match=f"count: {file_names[1]}. Keep"):
        load_skipped_files(18)
