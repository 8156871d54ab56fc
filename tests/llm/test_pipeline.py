"""All documents and email addresses in these tests are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footfall.runtime import create_local_dataframe
from tests.llm.support import prose, text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans int, row int, id int, kept int"
BENCHMARK_ITEM = prose(0, 20)

# Omits n_chars and includes column names that collide with the stages' internal columns.
EDGE_CASE_SCHEMA = "doc_id long, text string, source string, row int, spans int"
COPY = text(prose(6, 40))
LONG = text(prose(7, 60_000), BENCHMARK_ITEM, ["ann@example.org"])
EMPTY_TEXT_ROWS = [(None, None, None, None, None), (1, "", "a", 1, 1)]
DUPLICATE_ROWS = [
    (2, COPY, "b", 2, 2),
    (2, COPY, "a", 3, 3),
    (2, COPY, "a", 3, 3),
    (None, COPY, "a", 4, 4),
]
EDGE_CASE_ROWS = [*EMPTY_TEXT_ROWS, *DUPLICATE_ROWS, (3, LONG, None, 5, 5)]


def run_on(spark, data_dir, docs):
    create_local_dataframe(spark, docs, SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    return corpus_pipeline.run_pipeline(spark, str(data_dir))


@pytest.fixture(autouse=True)
def benchmark(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [text(BENCHMARK_ITEM)]}),
        tmp_path / "benchmark.parquet",
    )


@pytest.mark.parametrize(
    "name, wanted",
    [
        ("quality", EDGE_CASE_ROWS[2:]),
        ("near_duplicates", [*EMPTY_TEXT_ROWS, DUPLICATE_ROWS[1], EDGE_CASE_ROWS[-1]]),
        ("decontamination", EDGE_CASE_ROWS[:-1]),
        (
            "personal_data",
            [
                *EDGE_CASE_ROWS[:-1],
                (3, LONG.replace("ann@example.org", "[EMAIL]"), None, 5, 5),
            ],
        ),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, wanted):
    docs = create_local_dataframe(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA)
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert actual.dtypes == docs.dtypes
    assert Counter(map(tuple, actual.collect())) == Counter(wanted)


def test_mix_sources_handles_edge_case_rows_in_isolation(spark, tmp_path):
    docs = create_local_dataframe(spark, EDGE_CASE_ROWS, EDGE_CASE_SCHEMA).selectExpr(
        "*", "'old' as epoch", "'old' as position"
    )
    mix = corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect()
    assert Counter(row[:5] for row in mix) == Counter(
        [*DUPLICATE_ROWS * 2, EDGE_CASE_ROWS[-1]]
    )
    assert [row.position for row in mix] == sorted({row.position for row in mix})


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_words = prose(1, 200)
    pii_doc_words = prose(2, 50)
    null_id_text = text(prose(3, 60))
    long_text = text(prose(4, 100_000))
    texts = [
        (1, text(clean_words)),
        (1, text(clean_words)),
        (2, text(clean_words[1:])),
        (3, text(prose(5, 40), BENCHMARK_ITEM[3:13])),
        (4, None),
    ]
    texts += [
        (5, ""),
        (6, "spam " * 90),
        (7, text(pii_doc_words, ["ann@example.org"])),
        (None, null_id_text),
        (8, long_text),
    ]
    docs = [
        (doc_id, content, None, "big" if doc_id == 8 else None, None, 1, 2, 3, 4)
        for doc_id, content in texts
    ]
    result = run_on(spark, tmp_path, docs).orderBy("position").collect()
    redacted = text(pii_doc_words, ["[EMAIL]"])
    assert {row.doc_id: (row.text, row.n_chars) for row in result} == {
        1: (text(clean_words), None),
        7: (redacted, len(redacted)),
        8: (long_text, None),
        None: (null_id_text, None),
    }
    assert [row.epoch for row in result if row.source is None] == [0, 0, 0, 1, 1, 1]
    assert {(row.spans, row.row, row.id, row.kept) for row in result} == {(1, 2, 3, 4)}


def test_preserves_columns_for_empty_input(spark, tmp_path):
    result = run_on(spark, tmp_path, [])
    assert result.dtypes == [
        *create_local_dataframe(spark, [], SCHEMA).dtypes,
        ("epoch", "int"),
        ("position", "double"),
    ]
    assert result.collect() == []
