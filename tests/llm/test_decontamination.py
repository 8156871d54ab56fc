import random
import re

import pytest

from footfall.llm.decontamination import drop_contaminated, find_contamination
from footfall.llm.queries import contamination_report
from footfall.llm.sql import CONTAMINATION_REPORT
from footfall.operators.joins import BROADCAST_ROWS_CONF
from footfall.runtime import create_local_dataframe
from tests.llm.support import (
    ascii_lower,
    collect_by_doc_id,
    make_documents,
    prose,
    run_sql,
    text,
)
from tests.support.compare import assert_same_rows, rows


def make_benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def tokenize(content):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(content))


def compute_reference_result(content, items):
    words = tokenize(content)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        length = min(len(tokenize(item)), 10)
        ngrams = [
            tokenize(item)[i : i + length]
            for i in range(len(tokenize(item)) - length + 1)
            if length
        ]
        for i in range(len(words)):
            if words[i : i + length] in ngrams:
                matched_positions.update(range(i, i + length))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    "broadcast_rows, shortest", [(2_000_000, 10), (2_000_000, 2), (0, 2)]
)
def test_ngram_overlap_matches_reference(spark, configure, broadcast_rows, shortest):
    configure(BROADCAST_ROWS_CONF, broadcast_rows)
    rng = random.Random(shortest)

    # Use a tiny vocabulary so that ties, overlaps and near misses are common.
    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(num_words)
        )

    items = [(length, generate_text(length)) for length in range(shortest, 22)]
    items += [(30, None), (31, "?!"), (32, "a " * 12), (21, generate_text(12))] + [
        (33, "É")
    ] * (shortest < 10)
    texts = (
        [generate_text(rng.randint(0, 40)) for _ in range(250)]
        + [item for _, item in items]
        + ["É", "x É😀"]
    )
    actual = collect_by_doc_id(
        find_contamination(make_documents(spark, texts), make_benchmark(spark, items))
    )
    assert [actual[i][1:] for i in range(len(texts))] == [
        compute_reference_result(content, items) for content in texts
    ]


def test_handles_edge_case_inputs_and_very_long_text(spark):
    item = prose(1, 15)
    clean_text = text(prose(2, 30))
    docs = [(1, text(item), 0)] * 2 + [
        (1, clean_text, 0),
        (None, text(item[:10]), 0),
        (None, text(item[:9]), 0),
    ]
    docs += [(2, None, 0), (3, text(prose(3, 200_000), item), 0)]
    docs = create_local_dataframe(spark, docs, "doc_id long, text string, id int")
    items = make_benchmark(spark, [(None, text(item))] * 2)
    assert rows(find_contamination(docs, items)) == [
        (None, 9, 0, [], False),
        (None, 10, 10, [], True),
        (1, 15, 15, [], True),
        (1, 15, 15, [], True),
        (1, 30, 0, [], False),
        (2, 0, 0, [], False),
        (3, 200_015, 15, [], True),
    ]
    assert rows(drop_contaminated(docs, items)) == [
        (None, text(item[:9]), 0),
        (1, clean_text, 0),
        (2, None, 0),
    ]
    assert drop_contaminated(docs, items.limit(0)).count() == 7
    assert find_contamination(docs.limit(0), items).collect() == []


def test_report_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_same_rows(
        contamination_report(spark, data_dir), run_sql(CONTAMINATION_REPORT, data_dir)
    )
