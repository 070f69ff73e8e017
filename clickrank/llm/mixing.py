"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count up to and including that document, divided by the source's weight.
Sorted by finish time, every prefix of the corpus has the target proportions, and the mix is the
longest prefix that fits the budget. When a source reaches the epoch limit, its remaining share is
redistributed to the other sources.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from clickrank.llm.frames import (
    digest_of,
    unused_column_name,
    text_or_empty,
    split_words,
)
from clickrank.operators.hot_keys import lookup_join
from clickrank.operators.ordering import add_global_row_number, add_running_aggregate
from clickrank.operators.rows import get_shuffle_partitions
from clickrank.storage import materialize, materialize_with_metrics

# Compute each queue's running total in 1,024 buckets to spread a large source across many tasks.
_QUEUE_BUCKET_WIDTH = 2**54


class MixBudget(NamedTuple):
    """Word budget (the corpus size by default), maximum epochs per document and shuffle seed."""

    words: int | None = None
    max_epochs: int = 3
    seed: int = 0


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``source, weight``, cycling weights over sources in code point order, nulls last."""
    ranked_sources = add_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight_index = ((col("rank_no") - 1) % len(weight_cycle)).cast("int")
    return ranked_sources.select(
        "source", lit(list(map(float, weight_cycle)))[weight_index].alias("weight")
    )


def compute_mix_allocations(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies, taken`` for each input row.

    Sizes are in words. ``weights`` has ``source`` and ``weight`` columns; weights for the same
    source are summed. Null is treated as a regular source, and a source without a positive weight
    has a target of 0. Duplicate rows count as separate documents. Texts with no words, including
    nulls, are never sampled. The result is deterministic for the given rows and seed, regardless
    of row order or partitioning.
    """
    doc_sizes, schedule = _plan_mix(docs, weights, budget)
    copy_counts = schedule.groupBy("row").agg(count("*").alias("copies"))
    return (
        doc_sizes.join(copy_counts, "row", "left")
        .select(
            "doc_id",
            "queue.source",
            "size",
            "source_size",
            "target",
            zeroifnull("copies"),
        )
        .toDF("doc_id", "source", "size", "source_size", "target", "copies")
        .withColumn("taken", col("copies") * col("size"))
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``epoch`` and ``position``.

    ``position`` is the 1-based training order. See :func:`compute_mix_allocations` for the
    sampling rules.
    """
    _, schedule = _plan_mix(docs, weights, budget)
    join_key = unused_column_name(docs, "identity")
    samples = schedule.select(col("identity").alias(join_key), "epoch", "position")
    unique_docs = (
        docs.drop("epoch", "position")
        .withColumn(join_key, _row_digest())
        .dropDuplicates([join_key])
    )
    return unique_docs.join(samples, join_key).drop(join_key)


def _plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their sizes and source targets, and the samples that fit the budget."""
    # Wrap the source in a struct to make the join key null-safe.
    queue_key = struct(col("source")).alias("queue")
    rows, metrics = materialize_with_metrics(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            queue_key,
            _row_digest().alias("identity"),
            size(split_words(text_or_empty())).cast("bigint").alias("size"),
        ),
        words=F.sum("size"),
        rows=count("*"),
    )
    word_budget = (metrics["words"] or 0) if budget.words is None else budget.words
    source_weights = weights.groupBy(queue_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        rows.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights.filter("weight > 0"), "queue", "left")
    )
    doc_sizes = lookup_join(
        rows, _with_source_targets(sources, word_budget, budget.max_epochs), "queue"
    )
    ordered_samples = _order_by_finish_time(doc_sizes, budget)
    bucket_width = metrics["rows"] // get_shuffle_partitions(docs.sparkSession) + 1
    window_kwargs = {"keys": [], "order": ["position"], "span": bucket_width}
    running_totals = add_running_aggregate(
        ordered_samples, "spent", F.sum, "size", inclusive=True, **window_kwargs
    )
    return doc_sizes, running_totals.filter(col("spent") <= word_budget)


def _with_source_targets(
    sources: DataFrame, word_budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity."""
    capacity = max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * col("weight")
        capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            uncapped_weight is None
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", least(capacity, words_per_weight * zeroifnull("weight"))
            )
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _order_by_finish_time(doc_sizes: DataFrame, budget: MixBudget) -> DataFrame:
    """Emit one sample per eligible row and epoch, with its ``position`` in a global range sort."""
    samples = (
        doc_sizes.filter("size > 0 AND weight > 0")
        .select("row", "identity", "queue", "size", "source_size", "weight")
        .withColumn("epoch", explode(sequence(lit(0), lit(budget.max_epochs - 1))))
        .withColumn("lot", xxhash64(lit(budget.seed), "epoch", "identity"))
    )
    window_kwargs = {
        "keys": ["queue", "epoch"],
        "order": ["lot", "row"],
        "span": _QUEUE_BUCKET_WIDTH,
    }
    running_totals = add_running_aggregate(
        samples, "served", F.sum, "size", inclusive=True, **window_kwargs
    )
    finish_time = (col("epoch") * col("source_size") + col("served")) / col("weight")
    with_finish_time = running_totals.select(
        "row", "identity", "size", "epoch", "lot", finish_time.alias("finish")
    )
    return add_global_row_number(
        with_finish_time, ["finish", "lot", "row"]
    ).withColumnRenamed("rank_no", "position")


def _row_digest() -> Column:
    """Return a digest of the row's id, source and text."""
    return digest_of(to_json(struct("doc_id", "source", md5(text_or_empty()))))
