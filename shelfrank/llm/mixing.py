"""Interleave sources into a training order with time-varying mixture weights.

A *schedule* defines a source's weight at evenly spaced times from the start (0) to the end (1) of training,
with linear interpolation in between. Its integral is the source's cumulative word target. Each source's
documents are shuffled deterministically, and a document is scheduled when that target reaches its midpoint.
Sorting all documents by scheduled time interleaves the sources according to their schedules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.corpus import (
    nest_passthrough_columns,
    deduplicate_by_id,
    stage_to_storage,
    word_count,
)
from shelfrank.operators.ranking import number_rows
from shelfrank.operators.skew import spread_join
from shelfrank.session import get_parallelism

# Mean weights of 1, 2 and 3. The first schedule ramps down while the third ramps up.
DEFAULT_SCHEDULE_CYCLE = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))
SLICES_PER_TASK = 8

_PLACEMENT_COLUMNS = ("step", "position", "epoch", "taken")


class Curriculum:
    """A mixture of ``docs`` (``doc_id``, ``text``, ``source``) weighted by ``schedules`` (``source``, ``weights``).

    A total of ``budget`` times the corpus word count is allocated to sources in proportion to their schedule
    integrals. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed proportionally
    among the others. A source's last document counts only up to the target, so the word target is met exactly.

    Null is treated as a regular source. Sources without a schedule get no allocation, sources with several use
    the maximum, and null or negative weights count as 0. Texts without words are never sampled. Null and
    duplicate ids are handled by :func:`deduplicate_by_id`, other columns do not affect the mix, and empty input
    produces empty output. The result depends on ``seed`` but not on partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedules: DataFrame,
        budget: float = 1.0,
        max_epochs: float = 3,
        seed: int = 0,
    ):
        if budget < 0 or max_epochs < 0:
            raise ValueError("budget and max_epochs must not be negative")
        self._docs = deduplicate_by_id(docs)
        sort_key = F.xxhash64(F.lit(seed), "doc_id").alias("draw")
        self._sizes = stage_to_storage(
            self._docs.select(
                "doc_id", _source_key(), word_count("text").alias("size"), sort_key
            )
        )
        self._targets = stage_to_storage(
            _compute_capped_targets(self._sizes, schedules, budget, max_epochs)
        )

    def placements(self) -> DataFrame:
        """Return each occurrence's ``doc_id``, zero-based ``step``, ``position`` in time, ``epoch`` and words ``taken``."""
        quotas = self._targets.withColumn(
            "quota", F.round("target").cast("long")
        ).filter("quota > 0")
        docs_with_quotas = spread_join(
            _with_offsets(self._sizes), quotas, "source", skew_of=self._sizes
        )
        last_epoch = F.expr("(quota - offset - 1) div source_size")
        occurrences = docs_with_quotas.filter("offset < quota").withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
        )
        word_offset = F.col("epoch") * F.col("source_size") + F.col("offset")
        words_taken = F.least("size", F.col("quota") - word_offset)
        position = _invert_schedule_integral(
            F.col("weights"),
            (word_offset + words_taken / 2) / F.col("quota") * F.col("weight"),
        )
        scheduled = occurrences.select(
            "doc_id", position.alias("position"), "epoch", words_taken.alias("taken")
        )
        return number_rows(scheduled, ["position", "doc_id", "epoch"], "step").select(
            "doc_id", *_PLACEMENT_COLUMNS
        )

    def training_order(self) -> DataFrame:
        """Return one row per document occurrence, range-sorted by ``step``. Placement columns overwrite existing ones."""
        scheduled_docs = nest_passthrough_columns(
            self._docs, replaced=_PLACEMENT_COLUMNS
        ).join(self.placements(), "doc_id")
        return scheduled_docs.select("carried.*", *_PLACEMENT_COLUMNS).orderBy("step")

    def usage(self) -> DataFrame:
        """Return each document's ``size``, words ``taken`` and ``steps``, with its source's size and ``target``."""
        steps = F.sort_array(F.collect_list("step")).alias("steps")
        usage_by_doc = (
            self.placements()
            .groupBy("doc_id")
            .agg(F.sum("taken").alias("taken"), steps)
        )
        report = (
            spread_join(self._sizes, self._targets, "source")
            .join(usage_by_doc, "doc_id", "left")
            .fillna(0, ["taken"])
        )
        report = report.withColumns(
            {"source": F.col("source.name"), "steps": F.coalesce("steps", F.array())}
        )
        return report.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "steps"
        )


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]] = DEFAULT_SCHEDULE_CYCLE
) -> DataFrame:
    """Assign the schedules in ``cycle`` round-robin to the sources, ordered by code point with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    schedules = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in cycle)
    )
    return sources.select(
        "source",
        F.get(schedules, (F.col("number") % len(cycle)).cast("int")).alias("weights"),
    )


def _source_key() -> Column:
    # Wrap the source in a struct to make the join key null-safe.
    return F.struct(F.col("source").alias("name")).alias("source")


def _compute_capped_targets(
    doc_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, schedule, mean ``weight`` and ``target``. Only global aggregates are collected."""
    knots = F.transform(
        F.max("weights"), lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    knots = F.when(F.size(knots) > 1, knots).when(
        F.size(knots) == 1, F.concat(knots, knots)
    )
    schedules = schedules.groupBy(_source_key()).agg(knots.alias("weights"))
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules, "source", "left")
    )
    integral = F.aggregate(
        _schedule_segments(F.col("weights")),
        F.lit(0.0),
        lambda acc, segment: acc + segment["area"],
    )
    sources = stage_to_storage(
        sources.withColumn("weight", F.coalesce(integral, F.lit(0.0)))
    )

    # Water-filling: raise the words per unit of weight until the uncapped sources cover the remaining budget.
    capacity = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _with_offsets(doc_sizes: DataFrame) -> DataFrame:
    """Add ``offset``, the number of words preceding each document in its source's shuffled order.

    Documents are bucketed by the leading bits of the sort key. Prefix sums are computed within and then across
    buckets, so no task has to sort an entire source.
    """
    bucket_bits = (
        SLICES_PER_TASK * get_parallelism(doc_sizes.sparkSession)
    ).bit_length()
    bucketed = doc_sizes.filter("size > 0").withColumn(
        "slice", F.shiftright("draw", 64 - bucket_bits)
    )

    def count_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_totals = bucketed.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    bucket_starts = bucket_totals.select(
        "source",
        "slice",
        count_preceding_words(Window.partitionBy("source").orderBy("slice")).alias(
            "start"
        ),
    )
    offset_in_bucket = count_preceding_words(
        Window.partitionBy("source", "slice").orderBy("draw", "doc_id")
    )
    return bucketed.join(bucket_starts, ["source", "slice"]).withColumn(
        "offset", F.col("start") + offset_in_bucket
    )


def _schedule_segments(weights: Column) -> Column:
    """Split a schedule into linear segments, each with a starting ``weight``, ``slope``, ``length`` and ``area``."""
    n_segments = F.size(weights) - 1

    def build_segment(start_weight: Column, end_weight: Column) -> Column:
        slope = (end_weight - start_weight) * n_segments
        length = 1 / n_segments
        area = (start_weight + end_weight) / 2 / n_segments
        return F.struct(
            start_weight.alias("weight"),
            slope.alias("slope"),
            length.alias("length"),
            area.alias("area"),
        )

    return F.zip_with(
        F.slice(weights, 1, n_segments), F.slice(weights, 2, n_segments), build_segment
    )


def _invert_schedule_integral(weights: Column, target_area: Column) -> Column:
    """Return the earliest time at which a schedule's integral reaches ``target_area``."""

    def accumulate_segment(acc: Column, segment: Column) -> Column:
        remaining, weight = acc["left"], segment["weight"]
        # Solve weight * t + slope * t^2 / 2 = remaining, in a form that also holds for a slope of 0.
        root = F.try_divide(
            2 * remaining,
            weight + F.sqrt(F.abs(weight * weight + 2 * segment["slope"] * remaining)),
        )
        elapsed = (
            F.when(remaining <= 0, 0.0)
            .when(remaining >= segment["area"], segment["length"])
            .otherwise(root)
        )
        return F.struct(
            (acc["time"] + elapsed).alias("time"),
            (remaining - segment["area"]).alias("left"),
        )

    return F.aggregate(
        _schedule_segments(weights),
        F.struct(F.lit(0.0).alias("time"), target_area.alias("left")),
        accumulate_segment,
    )["time"]
