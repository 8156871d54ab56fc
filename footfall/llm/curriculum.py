"""Mix data sources using weights that vary over the course of training.

A source's schedule is a piecewise linear function, defined by weights at evenly spaced knots from the start
of training to the end. Its integral sets the source's share of the word budget, and its cumulative integral
gives the number of words scheduled up to each time. A source's documents are shuffled with a seed; inverting
the cumulative integral at a document's word offset gives its position in the training stream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.literals import Sql, array_of, literal
from footfall.llm.expressions import let, extract_words
from footfall.llm.frames import repartition_if_small, columns_except
from footfall.operators.joins import hint_lookup_join, estimate_row_equivalents
from footfall.operators.relational import with_columns, aggregate_by
from footfall.runtime import create_local_dataframe, materialize

Schedule = Sequence[float]

_PLAN_COLUMNS = ("size", "source_size", "target", "taken", "positions")
_PRECEDING_ROWS_FRAME = "rows between unbounded preceding and 1 preceding"


def build_named_schedules(
    spark: SparkSession, schedules: Mapping[str | None, Schedule]
) -> DataFrame:
    """Build a schedule DataFrame from a mapping of source name to weights."""
    rows = [
        (source, list(map(float, weights))) for source, weights in schedules.items()
    ]
    return create_local_dataframe(spark, rows, "source string, weights array<double>")


def assign_round_robin_schedules(
    docs: DataFrame, schedules: Sequence[Schedule]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the distinct sources, sorted by code point with nulls last.

    There may be as many sources as documents, so they are numbered within range partitions, and only the
    partition sizes are processed in a single task.
    """
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    sources = materialize(
        with_columns(
            sources, part="spark_partition_id()", number="monotonically_increasing_id()"
        )
    )
    partitions = aggregate_by(sources, ["part"], first="min(number)", size="count(*)")
    partitions = with_columns(
        partitions,
        ahead=f"coalesce(sum(size) over (order by part {_PRECEDING_ROWS_FRAME}), 0)",
    )
    schedule_array = F.array(
        *(F.lit(list(map(float, weights))) for weights in schedules)
    )
    schedule_index = F.expr(f"int((ahead + number - first) % {len(schedules)})")
    return sources.join(F.broadcast(partitions), "part").select(
        "source", F.get(schedule_array, schedule_index).alias("weights")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute how often and where each row of ``docs`` appears in the training stream.

    ``schedules`` has one row per ``source``, with ``weights`` arrays of equal length. The total word budget is
    ``budget`` times the corpus word count. Each source is capped at ``max_epochs`` times its own word count, and
    any shortfall is redistributed to the others by weight. Returns the ``keep`` columns (default: all) plus:

    - ``size``, the document's word count, and ``source_size`` and ``target``, its source's word count and allocation;
    - ``taken``, the words it contributes to the mix. Documents are never split, so a source misses its target by
      at most half a document;
    - ``positions``: for each occurrence, the word offset of the document's midpoint in the stream.

    A null source is treated as a regular source. Null or empty texts, and sources with no schedule or zero
    weight, are never sampled. Duplicate rows are adjacent in their source's order. The plan is deterministic.
    """
    # Shard each source so that both levels of the cumulative sum cover roughly sqrt(n) rows.
    num_shards = isqrt(docs.count()) + 1
    projected = docs if keep is None else docs.select(*keep)
    keyed_docs = repartition_if_small(docs).select(
        F.struct(*columns_except(projected, _PLAN_COLUMNS)).alias("document"),
        F.struct("source").alias("queue"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.expr(f"bigint(size({extract_words('text')})) as size"),
    )
    keyed_docs = with_columns(keyed_docs, shard=f"pmod(draw, {num_shards})")
    shard_sizes = materialize(
        aggregate_by(keyed_docs, ["queue", "shard"], size="sum(size)")
    )
    sources, total_rates = _compute_source_targets(
        shard_sizes, schedules, budget, max_epochs
    )

    shard_offset_expr = f"coalesce(sum(size) over (partition by queue order by shard {_PRECEDING_ROWS_FRAME}), 0) as ahead"
    shard_offsets = shard_sizes.selectExpr("queue", "shard", shard_offset_expr).join(
        sources, "queue"
    )
    doc_offset_expr = f"coalesce(sum(size) over (partition by queue, shard order by draw {_PRECEDING_ROWS_FRAME}), 0)"
    shard_offsets = hint_lookup_join(
        shard_offsets, estimate_row_equivalents(shard_sizes.select("queue.source"))
    )
    plan = with_columns(keyed_docs, within=doc_offset_expr).join(
        shard_offsets, ["queue", "shard"]
    )
    plan = with_columns(plan, middle="ahead + within + size / 2")

    epoch_offsets = f"transform(sequence(0, {max_epochs - 1}), epoch -> epoch * source_size + middle)"
    epoch_offsets = f"filter({epoch_offsets}, words -> size > 0 and words < target)"
    position = let(
        _integral(array_of(map(literal, total_rates)), "moment"),
        moment=_inverse_integral("rates", "words"),
    )
    plan = with_columns(
        plan, positions=f"transform({epoch_offsets}, words -> {position})"
    )
    return with_columns(plan, taken="size * size(positions)").select(
        "document.*", *_PLAN_COLUMNS
    )


def build_training_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build the training stream from :func:`plan_mix`, with one row per document occurrence in training order.

    Adds ``epoch`` (zero-based) and ``position``. Rows are range-partitioned and sorted by position, so
    output files must be read in file name order.
    """
    packed_docs = docs.select(
        "doc_id",
        "source",
        "text",
        F.struct(*columns_except(docs, ["epoch", "position"])).alias("row"),
    )
    plan = plan_mix(packed_docs, schedules, budget, max_epochs, seed, keep=["row"])
    return plan.select(
        "row.*", F.posexplode("positions").alias("epoch", "position")
    ).orderBy("position", "doc_id")


def _compute_source_targets(
    shard_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, list[float]]:
    """Return each source's ``target`` and ``rates``, and the total rate across sources at each knot.

    ``rates`` is the source's schedule, scaled so that it integrates to ``target``.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and max_epochs must be at least 1"
        )
    schedules = materialize(schedules.selectExpr("struct(source) as queue", "weights"))
    num_knots = _validate_schedule_length(schedules)
    sources = aggregate_by(shard_sizes, ["queue"], source_size="sum(size)").join(
        schedules, "queue", "left"
    )
    sources = with_columns(
        sources, weights=f"coalesce(weights, array_repeat(0d, {num_knots}))"
    )
    sources = materialize(
        with_columns(
            sources,
            weight=_segment_integral("weights", num_knots - 1),
            most=f"source_size * {max_epochs}",
        )
    )
    sources = with_columns(
        sources,
        target=f"least(double(most), weight * {literal(_solve_water_filling_level(sources, budget))})",
    )
    sources = with_columns(
        sources,
        rates="transform(weights, one -> if(target > 0, one * target / weight, 0d))",
    )
    total_rates = sources.selectExpr(
        *(_stable_sum(f"rates[{i}]") for i in range(num_knots))
    ).first()
    return sources.select("queue", "source_size", "target", "rates"), list(total_rates)


def _stable_sum(value: Sql) -> Sql:
    """Build a sum in decimal arithmetic, so that rounding does not depend on task completion order."""
    return f"coalesce(double(sum(cast({value} as decimal(38, 18)))), 0d)"


def _validate_schedule_length(schedules: DataFrame) -> int:
    is_valid = "size(weights) >= 2 and forall(weights, one -> one >= 0 and one < double('inf'))"
    num_knots, all_valid = schedules.selectExpr(
        "max(size(weights))",
        f"every(coalesce({is_valid}, false)) and min(size(weights)) = max(size(weights))"
        " and count(*) = count(distinct queue)",
    ).first()
    if all_valid is False:
        raise ValueError(
            "each source needs one schedule, all with the same two or more finite weights from 0 up"
        )
    return num_knots or 2


def _solve_water_filling_level(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight that fill the budget, subject to each source's cap."""
    level = 0.0
    while True:
        is_capped = f"most < weight * {literal(level)}"
        remaining_budget = f"{literal(float(budget))} * sum(source_size) - sum(if({is_capped}, most, 0))"
        uncapped_weight = _stable_sum(f"if({is_capped}, 0d, weight)")
        (next_level,) = sources.selectExpr(
            f"try_divide({remaining_budget}, {uncapped_weight})"
        ).first()
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _segment_integral(rates: Sql, num_segments: Sql | int) -> Sql:
    """Integrate a schedule's first ``num_segments`` segments by the trapezoidal rule. Each spans one time unit."""
    trapezoids = f"transform(slice({rates}, 2, {num_segments}), (rate, i) -> ({rates}[i] + rate) / 2)"
    return f"aggregate({trapezoids}, 0d, (area, part) -> area + part)"


def _integral(rates: Sql, time: Sql) -> Sql:
    """Build an expression for the cumulative word count scheduled up to ``time``."""
    return let(
        f"{_segment_integral('curve', 'segment')} + part * (curve[segment] + part * (curve[segment + 1] - curve[segment]) / 2)",
        curve=rates,
        segment=f"least(int({time}), size(curve) - 2)",
        part=f"{time} - segment",
    )


def _inverse_integral(rates: Sql, word_count: Sql) -> Sql:
    """Build an expression for the earliest time the integral reaches ``word_count``, solving a quadratic in that segment."""
    rate = f"{rates}[segment]"
    slope = f"({rates}[segment + 1] - {rates}[segment])"
    sqrt_discriminant = f"sqrt(greatest(0d, {rate} * {rate} + 2 * {slope} * rest))"
    return let(
        f"segment + least(1d, try_divide(2 * rest, {rate} + {sqrt_discriminant}))",
        segment=f"size(filter(sequence(0, size({rates}) - 2), knot -> {_segment_integral(rates, 'knot')} < {word_count})) - 1",
        rest=f"{word_count} - {_segment_integral(rates, 'segment')}",
    )
