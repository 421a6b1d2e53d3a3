"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the queue's
cumulative word count through that document, divided by the source's target. The queues are merged by finish time
and truncated at the budget, so every prefix of the schedule approximates the target proportions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from axlecast.llm.common.columns import (
    string_or_empty,
    pack_columns,
    unpack_columns,
    word_count,
)
from axlecast.llm.common.ranges import add_running_totals
from axlecast.operators.joins import join_null_safe, join_small_dimension
from axlecast.scratch import Workspace, materialize, workspace


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    ``sizes`` has one row per document. ``schedule`` has one row per scheduled document and epoch, with its virtual
    ``finish`` time and the cumulative word count ``mixed_words``. ``sources`` holds each source's ``source_size``,
    ``target`` and ``last_turn``, its last scheduled position. That cutoff alone determines which documents are
    sampled, so applying a plan does not shuffle the text.
    """

    sizes: DataFrame
    schedule: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return sampling statistics for each document.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
        (the number of words sampled).
        """
        with_copies = self._with_copies(self.sizes).withColumn(
            "taken", col("copies") * col("size")
        )
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies", "taken"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each row once per sampled copy, with all its columns. ``docs`` must be the rows the plan was built for."""
        with_copies = self._with_copies(
            pack_columns(docs, source=col("source"), ticket=_document_hash())
        )
        return unpack_columns(
            with_copies.withColumn("copy", explode(array_repeat(lit(0), "copies")))
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        last_epoch = col("last_turn.epoch")
        copies = last_epoch + (
            _draw(self.seed, last_epoch) <= col("last_turn.draw")
        ).cast("int")
        joined = join_small_dimension(df, self.sources, ["source"], null_safe=True)
        return joined.withColumn("copies", coalesce(copies, lit(0)))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Allocate a word budget across the sources of ``docs`` according to ``weights`` (``source``, ``weight``).

    The budget is ``budget_share`` times the total word count. Each target is capped at ``max_epochs`` times its
    source's word count, and any excess is redistributed to the other sources by weight. Documents are never
    truncated, and the budget is never exceeded.

    A null source is treated like any other. A source with no words or no positive weight contributes nothing. A
    null or empty text has size 0 and is scheduled normally. Rows with the same source, id and text are scheduled
    together, and ties in finish time are broken by source. Empty input gives an empty mix. Other columns are
    ignored, and the result is deterministic for the same rows and ``seed``.
    """
    size = word_count(string_or_empty("text")).alias("size")
    sizes = materialize(
        docs.select("doc_id", "source", _document_hash().alias("ticket"), size)
    )
    with workspace(docs.sparkSession) as work:
        targets, budget = _compute_source_targets(
            sizes, weights, budget_share, max_epochs, work
        )
        queue_entries = work.store(
            sizes.groupBy("source", "ticket")
            .agg(F.min("doc_id").alias("doc_id"), F.sum("size").alias("size"))
            .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
            .select(
                "source",
                "epoch",
                _draw(seed, col("epoch")).alias("draw"),
                "doc_id",
                "size",
            )
        )
        source_queues = add_running_totals(
            queue_entries,
            ["epoch", "draw"],
            {"source_words": col("size")},
            by=["source"],
        )
        with_finish_times = work.store(
            join_small_dimension(
                source_queues,
                targets.where(col("target") > 0),
                ["source"],
                "inner",
                null_safe=True,
            ).select(
                *queue_entries.columns,
                (col("source_words") / col("target")).alias("finish"),
            )
        )
        merged_queue = add_running_totals(
            with_finish_times,
            ["finish", "source", "epoch", "draw"],
            {"mixed_words": col("size")},
        )
        schedule = materialize(merged_queue.where(col("mixed_words") <= budget))
        cutoffs = schedule.groupBy("source").agg(
            F.max(struct("epoch", "draw")).alias("last_turn")
        )
        return MixPlan(
            sizes,
            schedule,
            materialize(join_null_safe(targets, cutoffs, ["source"], "left")),
            seed,
        )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources of ``docs``, in code point order with nulls last."""
    sources = materialize(
        docs.select(isnull("source").alias("is_null"), "source").distinct()
    )
    ranked_sources = add_running_totals(
        sources, ["is_null", "source"], {"place": lit(1)}
    )
    return ranked_sources.select(
        "source", lit(list(cycle))[(col("place") - 1) % len(cycle)].alias("weight")
    )


def _compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    work: Workspace,
) -> tuple[DataFrame, float]:
    """Return the per-source word targets and the total budget.

    Targets are computed by water-filling: each is the source's weight times a common level, capped at its capacity.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.sum("weight").cast("double").alias("weight")
    positive_weights = weights.where(col("weight") > 0).groupBy("source").agg(weight)
    sources = work.store(
        join_null_safe(source_sizes, positive_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    capacity = max_epochs * col("source_size")
    has_weight = col("weight") > 0
    total_words, total_capacity = sources.select(
        F.sum("source_size"), F.sum(when(has_weight, capacity))
    ).first()
    budget = budget_share * (total_words or 0)

    # For each source, assume that it and all sources with a higher capacity-to-weight ratio are uncapped, and the
    # rest are at capacity. Each split gives a lower bound on the level, and the correct split gives it exactly.
    weighted_sources = sources.where(has_weight).withColumn(
        "lasts", -capacity / col("weight")
    )
    sum_exprs = {"open_weight": col("weight"), "open_capacity": capacity}
    uncapped_totals = add_running_totals(
        weighted_sources, ["lasts", "source"], sum_exprs
    )
    remaining_budget = col("open_capacity") + (budget - (total_capacity or 0))
    level = (
        uncapped_totals.select(F.max(remaining_budget / col("open_weight"))).first()[0]
        or 0.0
    )
    return (
        sources.select(
            "source",
            "source_size",
            least(level * col("weight"), capacity).alias("target"),
        ),
        budget,
    )


def _document_hash() -> Column:
    return xxhash64("doc_id", string_or_empty("text"))


def _draw(seed: int, epoch: Column) -> Column:
    """Return a document's pseudorandom sort key for the given epoch."""
    return xxhash64(lit(seed), epoch, "ticket")
