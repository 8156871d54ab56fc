from collections import defaultdict
from itertools import cycle

import numpy as np
import pytest

from footfall.llm.curriculum import (
    assign_round_robin_schedules,
    build_training_mix,
    build_named_schedules,
    plan_mix,
)
from footfall.llm.queries import curriculum_plan
from footfall.runtime import create_local_dataframe
from tests.llm.support import split_words
from tests.support.compare import rows

SCHEMA = "doc_id long, source string, text string"


def make_corpus(spark, counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return create_local_dataframe(
        spark, [(i, source, "word " * 10) for i, source in enumerate(sources)], SCHEMA
    )


def test_shortfall_from_capped_sources_is_redistributed_by_weight(spark):
    docs = make_corpus(spark, {"Z": 10, "a": 15, "é": 45, None: 30})
    plan = plan_mix(
        docs,
        assign_round_robin_schedules(docs, [(5, 5), (4, 0), (0, 2)]),
        budget=1.5,
        max_epochs=2,
    )
    totals = plan.groupBy("source", "source_size", "target").sum("taken")
    assert rows(totals) == [
        (None, 300, 600, 600),
        ("Z", 100, 200, 200),
        ("a", 150, 300, 300),
        ("é", 450, 400, 400),
    ]


def test_schedules_are_assigned_round_robin_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names = [*(f"host{i}" for i in range(5_000)), "", "\uffff", "\U0001f600"]
    schedules = assign_round_robin_schedules(
        make_corpus(spark, dict.fromkeys([None, *names], 2)), [(0, 0), (1, 1), (2, 2)]
    )
    actual = {source: weights[0] for source, weights in schedules.collect()}
    assert actual == {name: i % 3 for i, name in enumerate([*sorted(names), None])}


def test_training_mix_follows_cumulative_schedules(spark):
    schedules = {"fading": (4, 1, 0, 0), "late": (0, 0, 2, 6), "steady": (1, 1, 1, 1)}
    mix = build_training_mix(
        make_corpus(spark, dict.fromkeys(schedules, 200)),
        build_named_schedules(spark, schedules),
        1,
        2,
    ).collect()
    grid = np.linspace(0, 3, 30_001)
    cumulative = {
        source: np.cumsum(np.interp(grid, range(4), weights))
        for source, weights in schedules.items()
    }
    scale = 6000 / sum(cumulative.values())[-1]
    word_counts = dict.fromkeys(schedules, 0)
    for row in mix:
        expected = np.interp(
            row.position,
            sum(cumulative.values()) * scale,
            cumulative[row.source] * scale,
        )
        assert word_counts[row.source] + 5 == pytest.approx(expected, abs=0.5)
        assert abs(row.position - sum(word_counts.values()) - 5) <= 11
        assert row.epoch == word_counts[row.source] // 2000
        word_counts[row.source] += 10
    assert word_counts == {"fading": 1640, "late": 2730, "steady": 1640}


def test_handles_edge_case_inputs(spark):
    docs = [(None, "a", "x y", 1, 2)] * 2 + [
        (1, "a", None, 1, 2),
        (2, "a", " ", 1, 2),
        (3, "unlisted", "x", 1, 2),
    ]
    docs += [
        (4, "idle", "x", 1, 2),
        (5, "hollow", "", 1, 2),
        (6, "a", "x " * 200_000, 1, 2),
    ]
    docs = create_local_dataframe(spark, docs, f"{SCHEMA}, size int, position int")
    schedules = build_named_schedules(
        spark, {"a": (1, 1), "idle": (0, 0), "hollow": (1, 1), "absent": (1, 1)}
    )
    taken = rows(
        plan_mix(docs, schedules, budget=5, max_epochs=3).select("doc_id", "taken")
    )
    assert taken == [
        (None, 6),
        (None, 6),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
        (6, 600_000),
    ]
    mix = build_training_mix(docs, schedules)
    assert mix.columns == ["doc_id", "source", "text", "size", "epoch", "position"]
    assert rows(mix.select("doc_id", "size")) == [(None, 1), (None, 1), (6, 1)]
    assert (
        build_training_mix(
            docs.limit(0), assign_round_robin_schedules(docs.limit(0), [(1, 1)])
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "schedules", [{"a": (1,)}, {"a": (1, -1)}, {"a": (1, 1), "b": (1, 1, 1)}]
)
def test_rejects_invalid_schedules(spark, schedules):
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(make_corpus(spark, {"a": 1}), build_named_schedules(spark, schedules))


def test_targets_and_positions_match_reference_plan(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "*", "xxhash64(0, doc_id, text) as draw"
    )
    docs, queues = docs.collect(), defaultdict(dict)
    for doc in sorted(
        docs,
        key=lambda doc: (doc.source, doc.draw % (int(len(docs) ** 0.5) + 1), doc.draw),
    ):
        queues[doc.source][doc.doc_id] = len(split_words(doc.text))
    sizes = np.array([sum(queue.values()) for queue in queues.values()])
    weights = np.resize([5, 2, 1], len(queues))
    breakpoints = np.sort([0, *(2 * sizes / weights)])
    scale = np.interp(
        1.5 * sizes.sum(),
        np.minimum(2 * sizes, np.outer(breakpoints, weights)).sum(axis=1),
        breakpoints,
    )
    targets = np.minimum(2 * sizes, scale * weights)
    grid = (np.arange(200_000) + 0.5) / 100_000
    rates = [
        np.interp(grid, range(3), schedule)
        for _, schedule in zip(queues, cycle([(7, 5, 3), (1, 3, 1), (0, 1, 2)]))
    ]
    cumulative = [
        np.append(0, np.cumsum(rate)) * target / rate.sum()
        for rate, target in zip(rates, targets)
    ]

    plan = {row.doc_id: row for row in curriculum_plan(spark, small_dir).collect()}
    total_cumulative = sum(cumulative)
    for queue, size, target, source_cumulative in zip(
        queues.values(), sizes, targets, cumulative
    ):
        lengths = np.array(list(queue.values()))
        for doc_id, midpoint in zip(queue, np.cumsum(lengths) - lengths / 2):
            positions = np.interp(
                [offset for offset in (midpoint, size + midpoint) if offset < target],
                source_cumulative,
                total_cumulative,
            )
            assert plan[doc_id][1:5] == pytest.approx(
                (queue[doc_id], size, target, queue[doc_id] * len(positions))
            )
            assert plan[doc_id].positions == pytest.approx(positions, abs=0.01)


def test_plan_meets_targets_and_is_deterministic(spark, small_dir, configure):
    plan = curriculum_plan(spark, small_dir).collect()
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source_size, row.target].append(row)
    for (size, target), source_rows in rows_by_source.items():
        assert sum(row.size for row in source_rows) == size >= target / 2
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert sum(target for _, target in rows_by_source) == pytest.approx(
        1.5 * sum(size for size, _ in rows_by_source)
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert curriculum_plan(spark, small_dir).collect() == plan
