"""Tests for mixing sources according to target weights."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickrank.llm.mixing import (
    MixBudget,
    assign_round_robin_weights,
    mix_documents,
    compute_mix_allocations,
)
from tests.llm.corpus import documents, make_prose, table, words
from tests.support import assert_same_rows, rows

WEIGHT_SCHEMA = pa.schema({"source": pa.string(), "weight": pa.float64()})


@pytest.fixture(scope="module")
def docs(spark):
    """Return 5- and 15-word documents from sources totalling 3,000, 600, 300 and 100 words."""
    sources = ["big"] * 300 + ["mid"] * 60 + [None] * 30 + ["tiny"] * 10
    return documents(
        spark,
        [
            (n, make_prose(n, 5 + n % 2 * 10), source)
            for n, source in enumerate(sources)
        ],
    )


def test_assigns_round_robin_weights_in_code_point_order(spark):
    sources = [None, "𝄞", "￿", "b10", "b2", "B", "", "B"]
    weights = assign_round_robin_weights(
        documents(spark, [(1, "", source) for source in sources])
    )
    expected = {"": 1, "B": 2, "b10": 3, "b2": 1, "￿": 2, "𝄞": 3, None: 1}
    assert dict(rows(weights)) == expected


def test_iteratively_redistributes_unused_budget_of_small_sources(spark, docs):
    weights = table(
        spark, WEIGHT_SCHEMA, [("big", 1), ("mid", 2), (None, 2), ("tiny", 5)]
    )
    allocations = compute_mix_allocations(docs, weights)
    by_source = allocations.groupBy("source", "source_size", "target").agg(
        F.sum("taken")
    )
    targets = [("big", 3000, 1000.0), ("mid", 600, 1800.0), ("tiny", 100, 300.0)]
    targets += [(None, 300, 900.0)]
    actual = rows(by_source)
    assert_same_rows([row[:3] for row in actual], targets)
    assert all(
        abs(sampled_words - target) <= 15 for _, _, target, sampled_words in actual
    )
    assert 4_000 - 15 < sum(row[3] for row in actual) <= 4_000
    expected_copies = {("big", 0), ("big", 1), ("mid", 3), ("tiny", 3), (None, 3)}
    assert set(rows(allocations, "source", "copies")) == expected_copies


def test_every_prefix_of_the_mix_has_the_target_proportions(spark, docs):
    weights = table(
        spark,
        WEIGHT_SCHEMA,
        [("big", 2), ("big", 1), ("mid", 1), ("tiny", 0), ("gone", 9)],
    )
    mix = rows(
        mix_documents(docs, weights, MixBudget(words=4_400)),
        "position",
        "source",
        "text",
    )
    assert [position for position, _, _ in mix] == list(range(1, len(mix) + 1))
    word_counts = Counter()
    for _, source, text in mix:
        word_counts[source] += len(words(text))
        assert abs(word_counts["big"] / 3 - word_counts["mid"]) <= 15
    assert (
        set(word_counts) == {"big", "mid"} and 4_400 - 15 < word_counts.total() <= 4_400
    )
    assert set(Counter(text for _, _, text in mix).values()) == {1, 2}


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_allocations(df, seed: int) -> list[tuple]:
        allocations = compute_mix_allocations(
            df, assign_round_robin_weights(docs), MixBudget(seed=seed)
        )
        return rows(allocations, "doc_id", "taken")

    assert (
        collect_allocations(docs.repartition(5), 1)
        == collect_allocations(docs, 1)
        != collect_allocations(docs, 2)
    )


def test_counts_duplicate_rows_separately_and_never_samples_empty_texts(spark):
    docs = documents(
        spark, [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s"), (2, None, "t")]
    )
    allocations = compute_mix_allocations(docs, assign_round_robin_weights(docs))
    assert rows(allocations, "doc_id", "size", "source_size", "target", "taken") == [
        (1, 2, 5, 5.0, 2),
        (1, 2, 5, 5.0, 2),
        (2, 0, 0, 0.0, 0),
        (None, 1, 5, 5.0, 1),
    ]
    epoch_capped_mix = mix_documents(
        docs, assign_round_robin_weights(docs), MixBudget(words=99)
    )
    assert Counter(rows(epoch_capped_mix, "doc_id")) == {(1,): 6, (None,): 3}
