"""Tests for near-duplicate clustering against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickrank.llm import near_duplicates
from clickrank.llm.bag_minhash import build_shingle_bags, compute_signatures
from clickrank.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    number_to_letters,
    make_prose,
    words,
)
from tests.support import rows


def bag(text: str | None, size: int = 5) -> Counter:
    tokens = words((text or "").casefold())
    return Counter(
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    )


def jaccard(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def cluster_brute_force(texts: list[str | None]) -> list[tuple]:
    bags, cluster_ids = list(map(bag, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if cluster_ids[i] != cluster_ids[j] and jaccard(bags[i], bags[j]) >= 0.8:
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def signed(texts: list[str], slots: int, size: int = 1) -> np.ndarray:
    return compute_signatures(build_shingle_bags(pa.array(texts), size), slots)


@pytest.mark.parametrize(
    "one, other",
    [
        ("a b c d", "a b c e"),
        ("a " * 5, "a " * 7),
        ("a " * 1_000 + "b", "a " * 600 + "b " * 3),
        (make_prose(1, 3_000), make_prose(1, 2_400)),
    ],
    ids=["sets", "counts within one range", "heavy counts", "long texts"],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    first, second = signed([one, other], slots=20_000)
    assert np.mean(first == second) == pytest.approx(
        jaccard(bag(one, 1), bag(other, 1)), abs=0.015
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "",
        "two words",
        make_prose(1, 30),
        "again and " * 40,
        make_prose(2, 40_000),
    ]
    unbatched = np.concatenate([signed([text], 160, 5) for text in texts])
    assert np.array_equal(signed(texts, 160, 5), unbatched)


@pytest.mark.parametrize("tile_load", [300_000, 1_500])
def test_clusters_match_brute_force_reference(spark, tile_load):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "short",
        "SHORT",
        "short one",
        "echo " * 50,
        "echo " * 45,
        "echo " * 9,
    ]
    for group in range(8):
        base = make_prose(group, rng.randint(60, 150))
        for variant in range(5 * group):
            positions = rng.sample(range(60), rng.randint(0, 4))
            texts.append(
                replace_words(base, *positions, mark=number_to_letters(variant))
            )
    rng.shuffle(texts)
    docs = documents(spark, enumerate(texts))
    config = SimilarityConfig(tile_load=tile_load)
    assert rows(cluster_near_duplicates(docs, config)) == cluster_brute_force(texts)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = [make_prose(1, 4 + n_shingles) for n_shingles in (63, 80, 100, 125)]
    clusters = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert rows(clusters) == [(0, 0), (1, 1), (2, 1), (3, 1)]


def test_compares_full_texts_and_does_not_split_large_clusters(spark):
    long_text = make_prose("long", 120_000)
    base = make_prose("base", 150)
    texts = [
        long_text,
        replace_words(long_text, 5),
        f"{long_text[: len(long_text) // 2]} {make_prose('end', 60_000)}",
    ]
    texts += [base] * 3_000 + [
        replace_words(base, n % 150, mark=number_to_letters(n)) for n in range(3_000)
    ]
    deduplicated = drop_near_duplicates(documents(spark, enumerate(texts)))
    assert rows(deduplicated, "doc_id") == [(0,), (2,), (3,)]


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_links = near_duplicates._links

    def spy_on_links(tiled, *args):
        tiled_row_counts.append(tiled.count())
        return original_links(tiled, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    passage = make_prose("passage", 104)
    texts = [f"{passage} {make_prose(n, 26 + n % 20)}" for n in range(2_000)]
    # Each of these variants meets the similarity threshold only against the standalone passage.
    texts += [f"{passage} {make_prose(seed, 25)}" for seed in "abc"] + [passage]
    docs = documents(spark, enumerate(texts))
    clusters = cluster_near_duplicates(docs, SimilarityConfig(tile_load=9_000))
    assert rows(clusters.filter("doc_id != class_id")) == [
        (n, 2_000) for n in (2_001, 2_002, 2_003)
    ]
    assert sum(tiled_row_counts) < 12 * len(texts)


def test_merges_rows_with_same_id_and_does_not_compare_null_ids(spark):
    text = make_prose(1, 50)
    docs = documents(spark, [(None, text), (1, text)] * 2 + [(None, "b"), (2, text)])
    assert rows(cluster_near_duplicates(docs)) == [(1, 1), (2, 1)] + [(None, None)] * 3
    deduplicated = rows(drop_near_duplicates(docs), "doc_id", "text")
    assert deduplicated == [(1, text), (None, "b"), (None, text)]
