"""Test reading large CSV files with multiline records. All data is synthetic, including the malformed records."""

import csv
import random

import pytest

from footfall.jobs.extract import scan_flow_file
from footfall.sources import delimited
from footfall.sources.delimited import read_csv_by_name
from tests.support.usage import stages_run

SCHEMA = "id bigint, note string, remark string"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TEXT_FRAGMENTS = (
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    '"',
    '""',
    ",",
    " ",
    "\\",
    "\0",
    "NA",
    "é",
    "日本",
    "7,a,b",
    "word",
)


@pytest.fixture(autouse=True)
def small_parts(configure, monkeypatch):
    monkeypatch.setattr(delimited, "ONE_TASK_BYTES", 0, raising=False)
    configure(MAX_PARTITION_BYTES_KEY, 1000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)


def write_notes_csv(path, line_end="\n"):
    rng = random.Random(1)
    texts = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5))) for _ in range(2)]
        for _ in range(600)
    ]
    # This field spans several input splits and contains lines that look like records.
    texts[300][0] = "7,a,b\n" * 600
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows(
            [
                ("remark", "id", "note"),
                (),
                *((remark, i, note) for i, (remark, note) in enumerate(texts)),
            ]
        )


def read(spark, input_dir, **options):
    return read_csv_by_name(
        spark,
        str(input_dir),
        [file.name for file in input_dir.iterdir()],
        SCHEMA,
        **options,
    )


@pytest.mark.parametrize("line_end, empty_is_null", [("\n", True), ("\r\n", False)])
def test_split_multiline_read_matches_single_partition_read(
    spark, tmp_path, configure, line_end, empty_is_null
):
    write_notes_csv(tmp_path / "a b+c.csv", line_end)
    split_df = read(spark, tmp_path, empty_is_null=empty_is_null)
    # Splits are fixed when record boundaries are detected, so this config change does not affect split_df.
    configure(MAX_PARTITION_BYTES_KEY, "1g")
    unsplit_df = read(spark, tmp_path, empty_is_null=empty_is_null)
    assert unsplit_df.rdd.getNumPartitions() == 1
    partitions = split_df.rdd.glom().collect()
    assert max(map(len, partitions)) < 100
    assert sorted(sum(partitions, [])) == unsplit_df.collect()
    assert split_df.sparkSession is spark


@pytest.mark.parametrize(
    "record",
    ['900,5" pipe,x\n901,6" pipe,y\n', "900,a\uffffb,x\n", '900,x,"never closed\n'],
)
def test_file_with_ambiguous_records_is_not_split(spark, tmp_path, record):
    valid_records = "".join(f'{i},"a\nb",c\n' for i in range(300))
    (tmp_path / "a.csv").write_text(
        f"id,note,remark\n{valid_records}{record}", encoding="utf-8"
    )
    assert read(spark, tmp_path).rdd.glom().map(len).collect() == [
        300 + record.count("\n")
    ]


def test_malformed_value_in_split_file_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,note,remark\n" + '1,"a\nb",c\n' * 300 + "one,a,b\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read(spark, tmp_path).collect()


def test_flow_feed_with_embedded_newline_is_read_in_parallel(spark, tmp_path):
    flows_path = tmp_path / "flows.csv"
    sites_path = tmp_path / "sites.csv"
    flows_path.write_text(
        'placekey,origin_code,visitor_count\na,"0\n1",5\n'
        + "a,01,2\nb,NA,3\nc,02,4\n" * 1000
    )
    sites_path.write_text('placekey,notes\na,"x\ny"\nb,NA\n')
    totals = scan_flow_file(spark, str(flows_path), str(sites_path))
    with stages_run(spark) as stages:
        assert sorted(totals.collect()) == [
            ("a", 1, 3, 1, 1001, 1001, 2005),
            ("b", 1, 0, 0, 1000, 0, 3000),
        ]
    assert max(stage.tasks for stage in stages) > 20
