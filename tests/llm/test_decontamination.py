"""Tests for benchmark decontamination. The benchmark items and documents are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex

from clickrank.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contaminated,
)
from clickrank.llm.plans import benchmark_leaks
from clickrank.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.corpus import documents, replace_words, make_prose, table
from tests.support import get_physical_plan, rows

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def leaks(spark, texts, items, config=MatchConfig()) -> list[list[int]]:
    flagged = flag_contaminated(
        documents(spark, enumerate(texts)), table(spark, ITEM_SCHEMA, items), config
    )
    return [
        [leak.item_id for leak in row.leaks]
        for row in flagged.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("size", [1, 14, 255, 300])
def test_window_fingerprints_equal_bitwise_majority_of_word_hashes(size):
    hashes = np.random.default_rng(1).integers(0, 2**64, 9_000, np.uint64)
    hashes[500:900] = 2**64 - 1
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[i : i + size].sum(axis=0) > size for i in range(9_001 - size)
    ]
    expected = np.packbits(majority_bits).view(np.uint64)
    assert np.array_equal(
        compute_window_fingerprints(hashes, [1, size])[size], expected
    )


@pytest.mark.parametrize("radius", [0, 2, 3, 7, 9, 12])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 40, np.uint64)
    flip_masks = np.packbits(rng.random((20_000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 20_000) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("block_bytes", [2**20, 8_000])
def test_detects_exact_matches_at_any_position_and_length(spark, block_bytes):
    lengths = [*range(5, 70), 300]
    items = [(length, make_prose(f"item {length}", length)) for length in lengths]
    texts = [
        f"{make_prose(n, n % 7)} {text} {make_prose(-n, n % 3)}" for n, text in items
    ]
    matches = leaks(
        spark, [*texts, make_prose(0, 500)], items, MatchConfig(block_bytes=block_bytes)
    )
    assert matches == [[length] for length in lengths] + [[]]


def test_matching_ignores_case_and_punctuation_but_not_word_order(spark):
    item = make_prose("item", 40)
    words = item.split()
    texts = [
        f"“{item.upper()}”!!",
        ",\n".join(words),
        " ".join(reversed(words)),
        " ".join(words[:20]),
        " ".join(words[20:]),
    ]
    assert leaks(spark, texts, [(1, item)]) == [[1], [1], [], [], []]


def test_recall_is_high_with_one_word_changed(spark):
    items = [(n, make_prose(f"item {n}", 40 + n % 20)) for n in range(200)]
    texts = [
        f"{make_prose(n, 30)} {replace_words(text, n % 40)} {make_prose(-n - 1, 30)}"
        for n, text in items
    ]
    matches = leaks(spark, texts, items)
    assert sum(ids == [n] for n, ids in enumerate(matches)) >= 196


@pytest.mark.parametrize("n_inserted", [4, 8, 30, 1_000])
def test_detects_items_with_inserted_words(spark, n_inserted):
    def insert_words(n: int, item: str) -> str:
        words, pos = item.split(), n + 1
        return " ".join(
            [
                make_prose(n, 9),
                *words[:pos],
                make_prose(-n - 1, n_inserted),
                *words[pos:],
            ]
        )

    def get_shingles(text: str) -> set[str]:
        words = text.casefold().split()
        return {"".join(words[i : i + 5]) for i in range(len(words) - 4)}

    def count_bytes(shingles: set[str]) -> int:
        return len("".join(shingles).encode())

    items = [(n, make_prose(f"item {n}", 39)) for n in range(38)]
    texts = [insert_words(n, item) for n, item in items]
    flagged = flag_contaminated(
        documents(spark, enumerate(texts)), table(spark, ITEM_SCHEMA, items)
    )
    assert [row.leaks for row in flagged.orderBy("doc_id").collect()] == [
        [
            (
                n,
                count_bytes(get_shingles(item) & get_shingles(texts[n]))
                / count_bytes(get_shingles(item)),
            )
        ]
        for n, item in items
    ]


def test_detects_items_missing_first_or_last_sixth(spark):
    items = [(n, make_prose(f"item {n}", 40)) for n in range(100)]
    truncated = [
        " ".join(item.split()[6:] if n % 2 else item.split()[:-6]) for n, item in items
    ]
    assert leaks(spark, truncated, items) == [[n] for n, _ in items]


def test_candidate_overlap_excludes_shingles_from_other_documents(spark):
    item = make_prose("item", 40)
    reordered = " ".join(reversed(item.split()))
    assert leaks(spark, [item, reordered, item], [(1, item)]) == [[1], [], [1]]


def test_matches_long_item_lines_independently(spark):
    question = make_prose("question", 13)
    answer = make_prose("answer", 12)
    assert leaks(spark, [question, answer], [(1, f"{question}\n{answer}")]) == [[1], []]


def test_detects_all_items_in_very_long_document(spark):
    items = [(n, make_prose(f"item {n}", 50)) for n in range(700)]
    text = " ".join([make_prose(0, 150_000), *(text for _, text in items)])
    assert leaks(spark, [text], items) == [list(range(700))]


def test_handles_null_short_and_duplicate_items_and_documents(spark):
    item = make_prose("item", 20)
    benchmark = table(
        spark,
        ITEM_SCHEMA,
        [(1, None), (2, ""), (3, "of the"), (None, item), (None, item)],
    )
    docs = documents(
        spark, [(None, item), (1, item), (1, "of the"), (1, "of the"), (2, None)]
    )
    expected = [(1, "of the"), (1, "of the"), (2, None)]
    assert rows(drop_contaminated(docs, benchmark), "doc_id", "text") == expected
    assert rows(drop_contaminated(docs, table(spark, ITEM_SCHEMA, []))) == rows(docs)


def test_sample_leaks_match_substring_search(spark, data_root):
    def read_normalized(table_name: str) -> list[tuple[int, str]]:
        ids, texts = pq.read_table(data_root / f"sf0.01/{table_name}.parquet").columns[
            :2
        ]
        normalized = (
            regex.sub(r"\P{Alnum}+", " ", f" {text} ").casefold() for text in texts
        )
        return list(zip(ids.to_pylist(), normalized))

    items = read_normalized("benchmark")
    expected = [
        (doc_id, ",".join(str(item_id) for item_id, item in items if item in text))
        for doc_id, text in read_normalized("documents")
    ]
    assert (
        rows(benchmark_leaks(spark, str(data_root / "sf0.01")), "doc_id", "items")
        == expected
    )
    assert any(matches for _, matches in expected)


@pytest.mark.parametrize("operator", [flag_contaminated, drop_contaminated])
def test_single_item_block_uses_one_search_and_no_shuffle(spark, operator):
    item = make_prose(1, 30)
    plan = get_physical_plan(
        operator(documents(spark, [(1, item)]), table(spark, ITEM_SCHEMA, [(1, item)]))
    )
    assert "Exchange" not in plan and plan.count("on_batch(") == 1


@pytest.mark.parametrize("block_bytes", [2**20, 200])
def test_deduplicates_leaks_by_item_id_across_blocks(spark, block_bytes):
    items = [
        (item_id, make_prose(seed, 20))
        for seed, item_id in enumerate([7, 7, 7, None, None, 3])
    ]
    texts = [" ".join(text for _, text in items), None, make_prose(9, 50)]
    assert leaks(spark, texts, items, MatchConfig(block_bytes=block_bytes)) == [
        [None, 3, 7],
        [],
        [],
    ]
