"""Filter out low-quality documents with a short-circuiting rule cascade, using built-in Spark functions.

Rules are profiled on a sample and ordered by how many of the remaining documents they reject per second.
The cascade is a single conditional expression, so evaluation stops at the first rule that rejects a document
and each metric is computed at most once. Rule order never affects which documents are kept.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.literals import Sql, array_of, literal
from footfall.llm.expressions import (
    WORD_PATTERN,
    count_characters,
    covered_length,
    ngram_hashes,
    let,
    extract_words,
)
from footfall.llm.frames import bounded_sample, repartition_if_small, with_struct_fields
from footfall.operators.relational import with_columns
from footfall.runtime import cached

log = logging.getLogger(__name__)

SAMPLE_ROWS = 1_000
REPEAT_WINDOW_WORDS = 8
# Minimum rule cost: smaller differences from the baseline timing are measurement noise.
_MIN_RULE_SECONDS = 0.005


def _count_repeated_words(width: int) -> Sql:
    """Count the words covered by n-grams of ``width`` words that occur more than once, comparing n-grams by hash."""
    is_repeated = (
        "one.gram = get(ordered, i - 1).gram or one.gram = get(ordered, i + 1).gram"
    )
    span = f"struct(one.start as start, one.start + {width} as stop)"
    count = let(
        covered_length(
            f"transform(filter(ordered, (one, i) -> {is_repeated}), one -> {span})"
        ),
        ordered="sort_array(transform(grams, (gram, i) -> struct(gram as gram, i as start)))",
    )
    return let(
        f"if(size(array_distinct(grams)) = size(grams), 0, {count})",
        grams=ngram_hashes("words", width),
    )


_LINES = f"filter(split(coalesce(text, ''), '\\n'), line -> line rlike {literal(WORD_PATTERN)})"

# Metrics that rules can reference by name, as SQL over ``text`` and ``words``. Lines without a word are ignored.
QUALITY_METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": count_characters("text", "#*$%&|<>"),
    "n_capitals": count_characters("text", r"\p{Lu}"),
    "n_digits": count_characters("text", "0-9"),
    "n_lines": f"size({_LINES})",
    "n_dup_lines": let("size(filled) - size(array_distinct(filled))", filled=_LINES),
    "n_repeat_words": _count_repeated_words(REPEAT_WINDOW_WORDS),
}


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate over ``text``, ``words`` and ``QUALITY_METRICS`` that rejects a document when true."""

    name: str
    rejects: Sql

    def needs(self, known: Sequence[str] = ()) -> list[str]:
        """Return the metrics this rule references, excluding the precomputed ones in ``known``."""
        return [
            name
            for name in QUALITY_METRICS
            if name not in known and re.search(rf"\b{name}\b", self.rejects)
        ]

    def condition(self, known: Sequence[str] = ()) -> Sql:
        """Return the predicate with bindings for any required metrics not in ``known``."""
        return let(
            f"coalesce({self.rejects}, false)", **_build_metric_exprs(self.needs(known))
        )


TOO_SHORT = QualityRule("too_short", "n_words < 20")
REPETITIVE = QualityRule("repetitive", "100 * n_repeat_words > 30 * n_words")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "odd_word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"
    ),
    QualityRule("many_symbols", "100 * n_symbols > 25 * n_words"),
    QualityRule("mostly_capitals", "2 * n_capitals > word_chars"),
    QualityRule("mostly_digits", "2 * n_digits > word_chars"),
    QualityRule("mostly_repeated_lines", "2 * n_dup_lines > n_lines"),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its runtime on the full sample and the number of rows it is the first to reject."""

    rule: QualityRule
    seconds: float
    rejected: int


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add columns for the ``QUALITY_METRICS`` named in ``report``, followed by ``rejected_by`` and ``kept``.

    ``rejected_by`` is the first rule in the cascade that rejects the document. If several rules match, it
    depends on the profiled timings; ``kept`` is deterministic. For a reproducible run, pass the rules in the
    order returned by :func:`plan_cascade` with ``sample_rows=0``. Null text is treated as empty, so all its
    metrics are 0. Each row is evaluated independently and in full, regardless of its length, id or duplicates.
    """
    result_struct = let(
        f"struct({', '.join([*report, 'rejected_by', 'rejected_by is null'])})",
        words=extract_words("text"),
        **_build_metric_exprs(report),
        rejected_by=_first_failed_rule(
            plan_cascade(docs, rules, report, sample_rows), report
        ),
    )
    return with_struct_fields(
        repartition_if_small(docs), result_struct, [*report, "rejected_by", "kept"]
    )


def drop_low_quality_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` would mark as ``kept``, with the schema unchanged."""
    rejected_by = _first_failed_rule(plan_cascade(docs, rules, sample_rows=sample_rows))
    return docs.where(let(f"{rejected_by} is null", words=extract_words("text")))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    known: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Profile the rules on at most ``sample_rows`` texts and return them in evaluation order.

    Metrics in ``known`` are precomputed and add no cost. With ``sample_rows=0``, the input order is preserved.
    """
    if not sample_rows:
        return [CascadeStep(rule, 0.0, 0) for rule in rules]
    tokenized_df = with_columns(
        bounded_sample(docs.select("text"), sample_rows), words=extract_words("text")
    )
    with cached(with_columns(tokenized_df, **_build_metric_exprs(known))) as sample:
        # This pass also populates the cache and acts as a warm-up, so neither affects the rule timings.
        outcome_counts = (
            sample.groupBy(F.expr(array_of(rule.condition(known) for rule in rules)))
            .count()
            .collect()
        )
        timings = {
            rule: _time_condition(sample, rule.condition(known)) for rule in rules
        }
        overhead = _time_condition(sample, "octet_length(text) < size(words)")
    costs = {
        rule: max(elapsed - overhead, _MIN_RULE_SECONDS)
        for rule, elapsed in timings.items()
    }
    rejection_counts = {
        frozenset(rule for rule, failed in zip(rules, flags) if failed): count
        for flags, count in outcome_counts
    }
    steps = order_rules(costs, rejection_counts)
    for step in steps:
        log.info(
            "rule %s: %.3f s, first to reject %d sampled texts",
            step.rule.name,
            step.seconds,
            step.rejected,
        )
    return steps


def order_rules(
    costs: Mapping[QualityRule, float],
    rejection_counts: Mapping[frozenset[QualityRule], int],
) -> list[CascadeStep]:
    """Order rules greedily by remaining rows rejected per second, breaking ties by lowest cost.

    ``rejection_counts`` maps each set of failed rules to its row count, so rows already rejected by an
    earlier rule do not count towards later ones.
    """
    steps, remaining_rules = [], list(costs)
    while remaining_rules:
        gains = {
            rule: sum(
                count
                for failed_rules, count in rejection_counts.items()
                if rule in failed_rules
            )
            for rule in remaining_rules
        }
        best_rule = max(
            remaining_rules, key=lambda rule: (gains[rule] / costs[rule], -costs[rule])
        )
        steps.append(CascadeStep(best_rule, costs[best_rule], gains[best_rule]))
        remaining_rules.remove(best_rule)
        rejection_counts = {
            failed_rules: count
            for failed_rules, count in rejection_counts.items()
            if best_rule not in failed_rules
        }
    return steps


def _build_metric_exprs(names: Sequence[str]) -> dict[str, Sql]:
    return {name: f"bigint({QUALITY_METRICS[name]})" for name in names}


def _first_failed_rule(steps: Sequence[CascadeStep], known: Sequence[str] = ()) -> Sql:
    if not steps:
        return "string(null)"
    rule = steps[0].rule
    required_metrics = steps[0].rule.needs(known)
    else_expr = _first_failed_rule(steps[1:], [*known, *required_metrics])
    return let(
        f"if({rule.rejects}, {literal(rule.name)}, {else_expr})",
        **_build_metric_exprs(required_metrics),
    )


def _time_condition(sample: DataFrame, condition: Sql) -> float:
    result_df = sample.selectExpr(f"{condition} as rejected")
    start = time.perf_counter()
    result_df.write.format("noop").mode("append").save()
    return time.perf_counter() - start
