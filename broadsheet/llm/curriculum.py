"""Mix sources with weights that vary over training, using only DataFrame functions.

Training runs from position 0 to 1. The area under a source's weight schedule sets its share of the
word budget. The cumulative area up to a position gives the words required from the source by then,
so its inverse gives each document's position. Sorting by position gives the training order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    to_json,
    transform,
    when,
)

from broadsheet.functions.hashing import seeded_uniform
from broadsheet.llm.rows import checkpoint, restore_columns, stash_columns, text_of
from broadsheet.llm.words import count_words
from broadsheet.operators.numbering import number_rows
from broadsheet.operators.relational import lookup
from broadsheet.schemas import DEFAULT_SEED

BUDGET = 1.5
MAX_EPOCHS = 2


class Schedule:
    """A piecewise-linear weight schedule defined by ``(position, weight)`` knots.

    Knots must be sorted from position 0 to 1. Two knots at the same position define a step change.
    """

    def __init__(self, *knots: tuple[float, float]) -> None:
        positions, weights = zip(*knots, strict=True)
        if (positions[0], positions[-1]) != (0, 1) or list(positions) != sorted(
            positions
        ):
            raise ValueError("A schedule's positions must rise from 0 to 1.")
        if min(weights) < 0:
            raise ValueError("A schedule's weights must not be negative.")
        self.area = 0.0
        self._pieces = []
        for (start, start_weight), (end, end_weight) in pairwise(knots):
            if end > start and start_weight + end_weight > 0:
                slope = (end_weight - start_weight) / (end - start)
                self._pieces.append((self.area, start, start_weight, slope))
                self.area += (end - start) * (start_weight + end_weight) / 2

    def position_of(self, fraction: Column) -> Column:
        """Return the position where the cumulative area reaches ``fraction`` of the total."""
        position = lit(None).cast("double")
        for area_before, start, start_weight, slope in self._pieces:
            remainder = fraction * self.area - area_before
            end_weight = sqrt(
                greatest(start_weight**2 + 2 * slope * remainder, lit(0.0))
            )
            mean_weight = (start_weight + end_weight) / 2
            position = when(remainder > 0, start + remainder / mean_weight).otherwise(
                position
            )
        return position


# Mean weights of 5, 2 and 1: linear decay for a bulk source, a constant, and a late ramp-up.
SCHEDULES = (
    Schedule((0, 6), (1, 4)),
    Schedule((0, 2), (1, 2)),
    Schedule((0, 0.5), (0.5, 0.5), (1, 2.5)),
)


class Curriculum:
    """A training data mixture over ``docs``, which must have ``doc_id``, ``text`` and ``source``.

    Sources are sorted by code point, nulls last, and assigned ``schedules`` round-robin; ``named``
    overrides the schedule for specific sources. A total of ``budget`` times the corpus word count
    is allocated in proportion to schedule area. Each source is capped at ``max_epochs`` times its
    own word count, and the excess is redistributed to the other sources.

    Each source's documents are shuffled deterministically by ``seed``, ID and text. Whole documents
    are selected in that order, repeating across epochs, until one's midpoint would pass the target,
    so a target is missed by at most half a document. Null texts and texts with no words are never
    selected. Duplicate rows count as separate documents and are scheduled consecutively. Empty
    input gives an empty mixture.
    """

    def __init__(
        self,
        docs: DataFrame,
        schedules: Sequence[Schedule] = SCHEDULES,
        named: Mapping[str | None, Schedule] | None = None,
        budget: float = BUDGET,
        max_epochs: int = MAX_EPOCHS,
        seed: int = DEFAULT_SEED,
    ) -> None:
        if not schedules or budget < 0 or max_epochs < 1:
            raise ValueError(
                "Needs a schedule, a budget of at least 0 and at least one epoch."
            )
        named = named or {}
        self._docs, self._max_epochs = docs, max_epochs
        self._schedules = [*schedules, *named.values()]

        # Bucket each source to limit window partitions to about sqrt(total row count) rows.
        n_buckets = math.isqrt(docs.count()) + 1
        source = col("source").cast("string")
        self._rows = stash_columns(
            docs,
            source=source,
            source_key=to_json(array(source)),
            size=count_words(text_of()),
            draw=seeded_uniform(
                seed, "curriculum", col("doc_id").cast("bigint"), text_of()
            ),
        ).withColumn("slot", floor(col("draw") * n_buckets))
        self._slots = checkpoint(
            self._rows.groupBy("source", "source_key", "slot").agg(
                F.sum("size").alias("size")
            )
        )

        sizes = self._slots.groupBy("source", "source_key").agg(
            F.sum("size").alias("source_size")
        )
        sources, _ = number_rows(
            sizes, [col("source").asc_nulls_last()], "turn", start=0
        )
        schedule = col("turn") % len(schedules)
        for index, name in enumerate(named, len(schedules)):
            schedule = when(col("source").eqNullSafe(name), index).otherwise(schedule)
        areas = array(*[lit(s.area) for s in self._schedules])
        sources = sources.withColumns(
            {"schedule": schedule, "weight": areas[schedule.cast("int")]}
        )
        self._sources = _with_targets(sources, budget, max_epochs)

    def plan(self) -> DataFrame:
        """Return one row per document, sorted by first position with unselected documents last.

        Adds ``size`` (word count), the source's ``source_size`` and ``target``, the scheduled
        ``positions``, and ``taken`` (total words the document contributes across epochs).
        """
        scheduled = self._placed().withColumn("taken", col("size") * size("positions"))
        # Also sort by the random draw so unselected documents do not skew one range partition.
        ordered = scheduled.orderBy(get("positions", 0).asc_nulls_last(), "draw")
        return restore_columns(
            ordered, self._docs, "size", "source_size", "target", "taken", "positions"
        )

    def training_order(self) -> DataFrame:
        """Return one row per scheduled occurrence of a document, globally sorted by ``position``.

        Adds ``size`` (word count) and a zero-based ``epoch``. The random draw breaks position ties.
        """
        exploded = self._placed().select(
            "*", posexplode("positions").alias("epoch", "position")
        )
        ordered = exploded.orderBy("position", "draw", "source_key")
        return restore_columns(ordered, self._docs, "size", "epoch", "position")

    def _placed(self) -> DataFrame:
        buckets = self._slots.select(
            "source_key",
            "slot",
            _preceding_size(["source_key"], "slot").alias("slot_start"),
        )
        buckets = lookup(buckets, self._sources, ["source_key"])
        df = self._rows.withColumn(
            "start", _preceding_size(["source_key", "slot"], "draw")
        )
        df = df.join(buckets, ["source_key", "slot"])

        midpoint = col("slot_start") + col("start") + col("size") / 2
        offsets = [
            midpoint + epoch * col("source_size") for epoch in range(self._max_epochs)
        ]
        selected = F.filter(
            array(*offsets), lambda offset: (col("size") > 0) & (offset < col("target"))
        )
        return df.withColumn(
            "positions", transform(selected, lambda x: self._position(x))
        )

    def _position(self, word_offset: Column) -> Column:
        fraction = word_offset / col("target")
        return coalesce(
            *[
                when(col("schedule") == index, schedule.position_of(fraction))
                for index, schedule in enumerate(self._schedules)
            ]
        )


def _preceding_size(keys: Sequence[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing capped sources' excess (water-filling)."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * weight
        n_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            target = least(cap.cast("double"), words_per_weight * weight).alias(
                "target"
            )
            return sources.select("source_key", "schedule", "source_size", target)
        words_per_weight = max(
            words_per_weight, (budget * n_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
