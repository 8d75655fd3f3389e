"""Mix data sources according to target weights that vary over training.

Training time is normalized to [0, 1]. A source's `schedule` lists its weights at evenly spaced
times, with linear interpolation between them. The schedule's integral determines the source's share
of the budget, and its cumulative integral (the demand) gives how much of that share is due at each
time. A document's position is the time at which demand reaches its offset in the source's queue.

Neither the set of sources nor the documents of a single source need to fit in one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cepmill.llm.corpus import deduplicate_by_id, prepare_texts
from cepmill.scratch import materialize
from cepmill.skew.limits import shuffle_partitions
from cepmill.skew.ordering import OrderedGroups

_WORD_PATTERN = r"[^\x20\x09-\x0D]++"
_SLICES_PER_TASK = 8


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count), materialized for downstream reuse.

    Null text has size 0, and a null source is treated as its own source. Rows with a null id are
    dropped, ids are deduplicated, and other columns are ignored.
    """
    size = regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("size")
    texts = prepare_texts(docs, col("source").cast("string"))
    return materialize(texts.select("doc_id", "source", size))


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` to sources round-robin, ordered by source name with nulls last."""
    sources = sizes.select("source", isnull("source").alias("is_null")).distinct()
    numbered = (
        _order_globally(sources, "is_null", "source")
        .with_running_sum("number", lit(1))
        .rows
    )
    choices = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((col("number") - 1) % len(schedules)).cast("int")
    return numbered.select("source", choices[schedule_index].alias("schedule"))


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when to sample each document from `compute_document_sizes`.

    `schedules` has columns `source` and `schedule`. The total budget is `budget` times the corpus
    word count. Each source is capped at `max_epochs` times its own word count, and the excess is
    redistributed to the others by weight. Sources without a schedule are not sampled, and null or
    negative weights are treated as 0. If a source has several schedules, the lexicographically
    largest is used.

    Each epoch visits a source's documents in an order determined only by `seed` and their ids. The
    last draw is truncated so that the number of sampled words equals the rounded target.

    Returns one row per document with `doc_id`, `source`, `size`, `source_size`, the source's
    `target` and `draws` (epoch, words, position). Documents without words are never sampled.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget cannot be negative, and max_epochs must be positive"
        )
    # Slice each queue by the leading bits of the hash so cumulative sums can run in parallel.
    slice_bits = (
        shuffle_partitions(sizes.sparkSession) * _SLICES_PER_TASK
    ).bit_length()
    hashed = sizes.withColumns(
        {"queue": struct("source"), "ticket": xxhash64("doc_id", lit(seed))}
    ).withColumn("slice", shiftright("ticket", 64 - slice_bits))
    slices = hashed.groupBy("queue", "slice").agg(F.sum("size").alias("words"))
    targets = _compute_source_targets(slices, schedules, budget, max_epochs)
    slice_offsets = slices.withColumn(
        "ahead", _exclusive_cumsum("words", ["queue"], ["slice"])
    )
    offset_in_slice = _exclusive_cumsum(
        "size", ["queue", "slice"], ["ticket", "doc_id"]
    )
    queued = hashed.join(
        slice_offsets.join(targets, "queue").drop("words"), ["queue", "slice"]
    )
    queued = queued.withColumn("ahead", col("ahead") + offset_in_slice)

    draws = transform(sequence(lit(0), lit(math.ceil(max_epochs) - 1)), _schedule_draw)
    nonempty_draws = F.filter(draws, lambda draw: draw.words > 0).alias("draws")
    return queued.select(
        "doc_id", "source", "size", "source_size", "target", nonempty_draws
    )


def build_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per `plan_mix` draw, globally sorted by position, then id and epoch.

    Each row has the document's columns plus `epoch`, `words` (the number of words to read) and
    `position`. These three overwrite any existing columns with the same names.
    """
    draws = materialize(plan.select("doc_id", inline("draws")))
    rows = (
        deduplicate_by_id(docs).drop("epoch", "words", "position").join(draws, "doc_id")
    )
    return rows.orderBy("position", "doc_id", "epoch")


def _compute_source_targets(
    slices: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget across sources.

    Returns one row per `queue` with `source_size`, `target`, `weights`, `demand` (the cumulative
    integral of the weights) and `wanted` (the target rounded to whole words).
    """
    queue = struct(col("source").cast("string").alias("source")).alias("queue")
    deduped_schedules = schedules.groupBy(queue).agg(
        F.max("schedule").cast("array<double>").alias("schedule")
    )
    knots = transform("schedule", lambda weight: greatest(weight, lit(0.0)))
    constant_schedule = array_repeat(coalesce(get(knots, 0), lit(0.0)), 2)
    sources = (
        slices.groupBy("queue")
        .agg(F.sum("words").alias("source_size"))
        .join(deduped_schedules, "queue", "left")
        .withColumn(
            "weights", when(F.size(knots) > 1, knots).otherwise(constant_schedule)
        )
        .withColumn("demand", _cumulative_integral(col("weights")))
    )
    weight = element_at("demand", -1)
    cap = col("source_size") * float(max_epochs)

    # Water-filling: sources saturate in order of cap / weight. If all earlier sources are capped,
    # the rest get `level` words per unit of weight. The true level is the maximum of these values.
    cumulative = (
        _order_globally(
            sources.withColumn("room", try_divide(cap, weight)), "room", "queue"
        )
        .with_running_sum("caps", when(weight > 0, cap).otherwise(0.0))
        .with_running_sum("weighed", weight)
        .rows
    )
    total_words, total_weight = cumulative.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    remaining_budget = budget * (total_words or 0) - (col("caps") - cap)
    level = try_divide(
        remaining_budget, (total_weight or 0.0) - (col("weighed") - weight)
    )
    max_level = cumulative.filter(weight > 0).agg(F.max(level)).first()[0] or 0.0
    target = least(cap, weight * max_level).alias("target")
    targets = cumulative.select("queue", "source_size", target, "weights", "demand")
    return targets.withColumn("wanted", F.round("target").cast("long"))


def _cumulative_integral(weights: Column) -> Column:
    """Integrate the schedule up to each knot using the trapezoidal rule."""
    n_segments = F.size(weights) - 1

    def append_area(areas: Column, segment: Column) -> Column:
        trapezoid = (weights[segment - 1] + weights[segment]) / (2 * n_segments)
        return array_append(areas, element_at(areas, -1) + trapezoid)

    return aggregate(sequence(lit(1), n_segments), array(lit(0.0)), append_area)


def _schedule_draw(epoch: Column) -> Column:
    """Build a document's draw for one epoch, positioned where demand reaches the draw's midpoint."""
    target_words = col("wanted")
    offset = epoch * col("source_size") + col("ahead")
    words = least(col("size"), target_words - offset)
    position = when(
        words > 0, _invert_cumulative_demand((offset + words / 2) / target_words)
    )
    return struct(
        epoch.alias("epoch"), words.alias("words"), position.alias("position")
    )


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Find the segment where demand reaches `fraction` of its total and solve the quadratic for time."""
    weights = col("weights")
    demand = col("demand")
    n_segments = F.size(weights) - 1
    area = fraction * element_at(demand, -1)
    segment = F.size(F.filter(demand, lambda cumulative: cumulative < area)) - 1
    residual = (area - demand[segment]) * n_segments
    weight = weights[segment]
    discriminant = weight * weight + 2 * (weights[segment + 1] - weight) * residual
    return (
        segment + 2 * residual / (weight + sqrt(greatest(discriminant, lit(0.0))))
    ) / n_segments


def _exclusive_cumsum(
    column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - col(column)


def _order_globally(sources: DataFrame, *order_by: str) -> OrderedGroups:
    return OrderedGroups.of(
        sources.withColumn("everything", lit(0)), ["everything"], order_by
    )
