import random
from collections import Counter

import pyarrow.parquet as pq

from footfall.llm import quality
from footfall.llm.quality import (
    QualityRule,
    drop_low_quality_documents,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from footfall.llm.queries import quality_report
from footfall.llm.sql import QUALITY_REPORT
from footfall.runtime import create_local_dataframe
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    prose,
    run_sql,
    text,
    split_words,
)
from tests.support.compare import assert_same_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(content):
    words = split_words(content)
    lines = [line for line in (content or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in content or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(2)
    parts = ["a ", "a ", "a ", "a\n", "b\t", "😀#", "\n", "\r", "\x0b", "\xa0", "|\x0c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(300)]
    texts += [
        None,
        " \n \n",
        "a " * 8,
        "a " * 9,
        text(prose(1, 150_000), prose(1, 50_000)),
    ]
    rows = collect_by_doc_id(
        evaluate_quality(make_documents(spark, texts), report=COUNT_COLUMNS)
    )
    assert [
        tuple(rows[i][name] for name in COUNT_COLUMNS) for i in range(len(texts))
    ] == list(map(plain_counts, texts))


def test_each_rule_rejects_matching_documents(spark):
    # Synthetic text, corrupted on purpose.
    words = prose(3, 60)
    cases = {
        text(words): None,
        text(words[:19]): "too_short",
        text(words, words): "repetitive",
        text(word * 8 for word in words): "odd_word_length",
        text(word + "##" for word in words): "many_symbols",
        text(words).upper(): "mostly_capitals",
        text(map(str, range(1000, 1060))): "mostly_digits",
        text(words) + "\nmore" * 4: "mostly_repeated_lines",
        None: "too_short",
    }
    docs = make_documents(spark, cases)
    assert {
        row.text: row.rejected_by for row in evaluate_quality(docs).collect()
    } == cases
    assert drop_low_quality_documents(docs).collect() == [(0, text(words))]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    slow, fast, redundant, noop = (QualityRule(name, "true") for name in "abcd")
    seconds_by_rule = {noop: 0.5, slow: 10, redundant: 2, fast: 1}
    steps = order_rules(
        seconds_by_rule,
        {frozenset({slow}): 50, frozenset({fast, redundant}): 20, frozenset(): 900},
    )
    assert [(step.rule, step.rejected) for step in steps] == [
        (fast, 20),
        (slow, 50),
        (noop, 0),
        (redundant, 0),
    ]


def test_rule_with_no_rejections_is_ordered_last(spark):
    noop = QualityRule("never", "n_words < 0")
    steps = plan_cascade(
        make_documents(spark, ["short", "brief", text(prose(4, 30))]),
        [noop, quality.TOO_SHORT],
    )
    assert [(step.rule, step.rejected) for step in steps] == [
        (quality.TOO_SHORT, 2),
        (noop, 0),
    ]


def test_later_rules_are_not_evaluated_on_rejected_rows(spark, monkeypatch):
    rules = [
        quality.TOO_SHORT,
        QualityRule("fragile", "if(n_words < 20, raise_error('reached'), false)"),
    ]
    monkeypatch.setattr(
        quality,
        "plan_cascade",
        lambda *_, **__: [quality.CascadeStep(rule, 1, 0) for rule in rules],
    )
    assert list(
        collect_by_doc_id(
            drop_low_quality_documents(
                make_documents(spark, ["short", text(prose(4, 30))]), rules
            )
        )
    ) == [1]


def test_explicit_rule_order_determines_rejected_by(spark):
    docs = make_documents(spark, ["spam " * 12])
    rules = [quality.TOO_SHORT, quality.REPETITIVE]
    for ordered_rules in (rules, rules[::-1]):
        assert (
            evaluate_quality(docs, ordered_rules, sample_rows=0).first().rejected_by
            == ordered_rules[0].name
        )


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    row = (None, text(prose(5, 30)), "x", 0, 7)
    docs = create_local_dataframe(
        spark,
        [row] * 2,
        "doc_id long, text string, kept string, n_words int, words int",
    )
    assert (
        evaluate_quality(docs).select("n_words", "words", "kept").collect()
        == [(0, 7, True)] * 2
    )
    assert drop_low_quality_documents(docs).collect() == [row] * 2
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_report_matches_sql_reference_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report = quality_report(spark, data_dir)
    assert_same_rows(report, run_sql(QUALITY_REPORT, data_dir))
    rows = collect_by_doc_id(report)
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    assert sum(
        rows[label["doc_id"]].kept == label["quality"] for label in labels
    ) >= 0.93 * len(labels)
