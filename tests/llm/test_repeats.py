"""Tests for byte-level substring deduplication against a brute-force sliding-window reference."""

import os
import random
import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank.llm.plans import repeated_bytes
from clickrank.llm.repeats import ShardingConfig, remove_duplicate_substrings
from clickrank.llm.suffixes import build_lcp_array, build_suffix_array
from tests.llm.corpus import documents, replace_words, make_prose
from tests.support import rows


def remove_repeats_reference(records: list[tuple], length: int) -> list[tuple]:
    """Return the ID, removed spans and remaining bytes of each record."""
    first_seen, results = {}, []
    for doc_id, text in sorted(
        records, key=lambda record: (record[0] is None, record[0])
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if first_seen.setdefault(data[offset : offset + length], doc_id) != doc_id:
                removal_mask[offset : offset + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                remaining,
            )
        )
    return sorted(results, key=repr)


def run_repeat_removal(
    spark, records: list[tuple], length: int, sharding=ShardingConfig()
) -> list[tuple]:
    result = remove_duplicate_substrings(
        documents(spark, records), length, sharding
    ).collect()
    return sorted(
        ((row.doc_id, list(map(tuple, row.spans)), row.kept) for row in result),
        key=repr,
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    text=st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abcabcab"]), min_size=1
    ),
    limit=st.integers(1, 30),
)
def test_lcp_array_matches_naive_comparison_of_adjacent_suffixes(text, limit):
    data = b"".join(text)
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), limit)
    prefixes = [
        (data * (limit + 1))[offset : offset + limit] for offset in suffix_array
    ]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(data))
    )
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert (
        build_lcp_array(np.frombuffer(data, np.uint8), suffix_array, limit).tolist()
        == expected
    )


def test_suffix_array_is_sorted_when_text_is_too_long_for_packed_keys():
    data = np.random.default_rng(1).integers(0, 4, 2**22, np.uint8)
    doubled = data.tobytes() * 2
    prefixes = [
        doubled[offset : offset + 50]
        for offset in build_suffix_array(data, 50)[:50_000]
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "length, sharding",
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(block_bytes=3_000, few=3, crowd=12)),
        (7, ShardingConfig(block_bytes=9_000, few=5, crowd=200)),
        (1, ShardingConfig(block_bytes=20_000)),
    ],
)
def test_result_matches_reference_regardless_of_sharding(spark, length, sharding):
    rng = random.Random(length)
    passages = [make_prose(seed, rng.randint(3, 40)) for seed in range(12)]
    passages += ["a" * 130, "\0", "𝄞ab" * 30]

    def make_random_text() -> str:
        sampled = rng.choices(passages, k=rng.randint(0, 5))
        return "".join(passage[rng.randint(0, 9) :] for passage in sampled)

    records = [(rng.randint(-40, 80), make_random_text()) for _ in range(100)]
    records += [
        *records[:5],
        (7, None),
        (8, ""),
        (None, passages[0]),
        (None, make_prose("new", 30)),
    ]
    assert run_repeat_removal(
        spark, records, length, sharding
    ) == remove_repeats_reference(records, length)


def test_match_requires_fifty_bytes_within_one_earlier_document(spark):
    text = "".join(f"{number:03}" for number in range(100))
    records = [
        (1, text[:100]),
        (2, text[100:130] * 3),
        (3, f"<{text[:49]}>{text[50:100]}>"),
    ]
    records += [(4, text[70:130])]
    spans = [spans for _, spans, _ in run_repeat_removal(spark, records, 50)]
    assert spans == [[], [], [(51, 101)], []]


def test_handles_very_long_and_highly_repetitive_texts(spark):
    long_text = make_prose(1, 40_000)
    records = [(1, long_text), (2, replace_words(long_text, 9, 20_000))]
    records += [(3, "=" * 400_000), (4, f"a{'=' * 90_000}b")]
    assert run_repeat_removal(spark, records, 50) == remove_repeats_reference(
        records, 50
    )


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    result = remove_duplicate_substrings(
        documents(spark, [(1, "a" * 50 + "é"), (2, "a" * 50 + "è!")])
    )
    assert rows(result.filter("doc_id = 2"), "kept", "text") == [(b"\xa8!", "�!")]


def test_report_matches_reference_on_sample_data(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    sizes = {doc["doc_id"]: len(doc["text"].encode()) for doc in docs}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in remove_repeats_reference(
            [(d["doc_id"], d["text"]) for d in docs], 50
        )
    ]
    assert rows(repeated_bytes(spark, str(data_root / "sf0.001"))) == sorted(expected)
