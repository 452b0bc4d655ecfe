"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source queues its documents in shuffled order, one epoch at a time. A document's virtual finish time is its
source's cumulative word count, including that document, divided by the source's target. Merging all queues by finish
time gives an order in which every segment has the target proportions; the mix is that order, truncated at the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.nulls import null_to_zero
from storepulse.llm.corpus import WORD_PATTERN, document_key, lookup_documents, stored
from storepulse.operators.joins import lookup
from storepulse.operators.ordered import running_sum, with_rank, with_running

# A duplicated input row that appears in the mix more often than this is treated as a hot key and spread across tasks.
_HOT_KEY_THRESHOLD = 1000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and word budget for a mix.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is cycled over
    the sources in code point order, nulls last. The budget is ``share`` times the total word count. Each source is
    capped at ``max_epochs`` times its own word count, and any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


class MixPlan(NamedTuple):
    """A planned mix, as two DataFrames that join on ``row_id``."""

    # Every input row with its ``size`` in words and its source's ``source_size`` and ``target``.
    rows: DataFrame
    # Every occurrence of a row in the mix, with its ``epoch``, ``finish`` time and ``position`` (inclusive word total).
    schedule: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan which documents to sample, how often and in what order, from ``doc_id``, ``text`` and ``source``.

    Documents are never split, and every source ends up less than one document from its target. Null is a valid
    source, documents without words are never sampled, and duplicate rows count separately. The order is derived from
    hashes of ids and texts, so it is deterministic. Running totals use range slices to handle skewed sources.
    """
    size = (
        null_to_zero(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    # Wrap the source in a struct to make the join key null-safe.
    queue = F.struct("source").alias("queue")
    sizes = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            document_key(),
            queue,
            size,
        )
    )
    sources = _with_weights(
        sizes.groupBy("queue").agg(F.sum("size").alias("source_size")), config.weights
    )
    total_words, total_weight = sources.agg(
        null_to_zero(F.sum("source_size")), null_to_zero(F.sum("weight"))
    ).first()
    budget = config.share * total_words
    rows = lookup(
        sizes,
        _with_target_sizes(sources, budget, total_weight, config.max_epochs),
        ["queue"],
    )

    schedule = with_running(
        _build_source_queues(rows, config),
        [],
        ["finish", "queue"],
        inclusive=True,
        position=running_sum(F.col("size")),
    )
    return MixPlan(rows, schedule.where(F.col("position") <= budget).drop("queue"))


def build_mix_report(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``."""
    plan = plan_mix(docs, config)
    sampled_words = plan.schedule.groupBy("row_id").agg(F.sum("size").alias("taken"))
    return plan.rows.join(sampled_words, "row_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        null_to_zero("taken").alias("taken"),
        "queue.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs`` in schedule order, once for each time they are sampled."""
    schedule = stored(
        plan_mix(docs, config).schedule.select("document_key", "position")
    )
    (max_key_count,) = (
        schedule.groupBy("document_key")
        .count()
        .agg(null_to_zero(F.max("count")))
        .first()
    )
    return (
        lookup_documents(docs, schedule, max_key_count > _HOT_KEY_THRESHOLD)
        .orderBy("position")
        .select("document.*")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("queue.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    pattern = F.lit([float(weight) for weight in weights])
    ranked = with_rank(sources, [], [source.asc_nulls_last()], "rank")
    return ranked.select(
        *sources.columns,
        pattern[((F.col("rank") - 1) % len(weights)).cast("int")].alias("weight"),
    )


def _with_target_sizes(
    sources: DataFrame, budget: float, total_weight: float, max_epochs: int
) -> DataFrame:
    """Compute targets by single-pass water-filling: each source's weight times a common level, up to its cap.

    Sources saturate in order of cap / weight. For each source, assuming that only the preceding ones are saturated
    gives a lower bound on the level. The bound is exact for one source, so the level is the maximum of the bounds.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    prefix_sums = {"spent": running_sum(cap), "full_weights": running_sum(weight)}
    cumulative = with_running(
        sources.where(weight > 0),
        [],
        [cap / weight, "queue"],
        inclusive=False,
        **prefix_sums,
    )
    candidate_levels = F.try_divide(
        budget - F.col("spent"), total_weight - F.col("full_weights")
    )
    (level,) = cumulative.agg(null_to_zero(F.max(candidate_levels))).first()
    return sources.select(
        "queue",
        "source_size",
        F.least(cap, weight * level).cast("double").alias("target"),
    )


def _build_source_queues(rows: DataFrame, config: MixConfig) -> DataFrame:
    """Build each source's queue with virtual ``finish`` times, ending at the document that reaches its target."""
    size, target = F.col("size"), F.col("target")
    n_epochs = F.least(
        F.ceil(target / F.col("source_size")), F.lit(config.max_epochs)
    ).cast("int")
    epoch_rows = rows.where((size > 0) & (target > 0)).select(
        "row_id",
        "document_key",
        "queue",
        "size",
        "target",
        F.explode(F.sequence(F.lit(1), n_epochs)).alias("epoch"),
    )
    shuffle_order = [
        "epoch",
        F.xxhash64("document_key", "epoch", F.lit(config.seed)),
        "document_key",
        "row_id",
    ]
    queued = with_running(
        epoch_rows, ["queue"], shuffle_order, inclusive=True, words=running_sum(size)
    )
    return queued.where(F.col("words") - size < target).select(
        "row_id",
        "document_key",
        "queue",
        "size",
        "epoch",
        (F.col("words") / target).alias("finish"),
    )
