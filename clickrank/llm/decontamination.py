"""Benchmark decontamination: detect test items in training documents.

Each document is scanned one word at a time with sliding windows of the full and half item lengths.
A document becomes a candidate if a window's SimHash is within a Hamming radius of an item's.
Candidates are verified by matching the item's weighted shingles anywhere in the document. The
benchmark is sent to the tasks in size-bounded blocks. The last block is searched lazily when the
result is read, so a single-block benchmark needs one scan and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from clickrank.llm.batches import (
    sizes_to_offsets,
    iter_chunk_ranges,
    make_slice_udf,
    concat_ranges,
)
from clickrank.llm.frames import digest_of, unused_column_name, bind_once, text_or_empty
from clickrank.llm.hashing import (
    GOLDEN_GAMMA,
    HashedWords,
    tokenize_alphanumeric,
    hash_shingles,
)
from clickrank.llm.simhash import HammingIndex, compute_window_fingerprints
from clickrank.operators.hot_keys import lookup_join
from clickrank.operators.rows import stack
from clickrank.storage import materialize

_CHUNK_WORDS = 2**17
_VERIFY_BATCH_WORDS = 2**19
_SIZE_BITS = 3
_LEAKS_SCHEMA = "array<struct<item_id:bigint,similarity:double>>"


class MatchConfig(NamedTuple):
    """Settings that determine when a text matches a benchmark item.

    The text must contain at least a ``threshold`` fraction of the item's shingles, weighted by
    length and count so that common short words contribute less than rare long ones. Item lines
    with at least ``line_words`` words, such as a question without its answer, are also matched
    separately. ``block_bytes`` sets how much of the benchmark is searched per pass and does not
    affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 9
    line_words: int = 13
    block_bytes: int = 2**20


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of ``item_id, similarity``, sorted by id.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Case and punctuation are ignored.
    A copy that meets the threshold is always detected if the item's first or last half is intact.
    Otherwise, it is detected if one of its window fingerprints is within the radius.
    Null documents, null items and items shorter than a shingle never match. Items that share an
    id, including a null id, are reported as one. Identical texts get identical results regardless
    of their ids.
    """
    matches_col = unused_column_name(docs, "found")
    leaks = bind_once(sort_array(matches_col), _deduplicate_leaks)
    result_cols = {"contaminated": F.size(matches_col) > 0, "leaks": leaks}
    return (
        _with_benchmark_leaks(docs, matches_col, benchmark, matching)
        .withColumns(result_cols)
        .drop(matches_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving the input schema."""
    matches_col = unused_column_name(docs, "found")
    return (
        _with_benchmark_leaks(docs, matches_col, benchmark, matching)
        .filter(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _with_benchmark_leaks(
    docs: DataFrame, output_col: str, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Add an array column with the ``item_id, similarity`` matches from all benchmark blocks."""
    items_df = benchmark.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = ceil(total_bytes / matching.block_bytes)
    item_block = pmod(xxhash64("item_id", "text"), lit(n_blocks))

    def find_block_leaks(block: int) -> Column:
        block_items = [
            tuple(item) for item in items_df.filter(item_block == block).collect()
        ]
        return make_slice_udf(_BlockSearch(block_items, matching).leaks, _LEAKS_SCHEMA)(
            text_or_empty()
        )

    *earlier_blocks, last_block = range(n_blocks)
    if not earlier_blocks:
        return docs.withColumn(output_col, find_block_leaks(last_block))
    join_key = unused_column_name(docs, "digest")
    keyed_df = docs.withColumn(join_key, digest_of(text_or_empty()))
    block_dfs = [
        materialize(keyed_df.select(join_key, explode(find_block_leaks(block))))
        for block in earlier_blocks
    ]
    leaks_df = (
        stack(*block_dfs).groupBy(join_key).agg(collect_set("col").alias(output_col))
    )
    all_leaks = concat(coalesce(output_col, array()), find_block_leaks(last_block))
    return (
        lookup_join(keyed_df, leaks_df, join_key, how="left")
        .withColumn(output_col, all_leaks)
        .drop(join_key)
    )


def _deduplicate_leaks(leaks: Column) -> Column:
    def is_last_for_item(leak: Column, idx: Column) -> Column:
        next_leak = get(leaks, idx + 1)
        return next_leak.isNull() | ~next_leak["item_id"].eqNullSafe(leak["item_id"])

    return F.filter(leaks, is_last_for_item)


class _BlockSearch:
    """Match one benchmark block. The index is built per task, as it is far larger than the items."""

    def __init__(self, items: list[tuple[int | None, str]], matching: MatchConfig):
        self._items, self._matching = items, matching

    @cached_property
    def _index(self) -> "_ItemIndex":
        return _ItemIndex(self._items, self._matching)

    def leaks(self, texts: pa.Array) -> list[list[tuple[int | None, float]]]:
        """Return the matching item ids for each text, each with its highest similarity."""
        best_scores: list[dict[int | None, float]] = [{} for _ in range(len(texts))]
        for text_idx, probe_idx, similarities in self._index.copies(
            tokenize_alphanumeric(texts)
        ):
            item_ids = self._index.item_ids.take(probe_idx).to_pylist()
            for row, item_id, similarity in zip(
                text_idx.tolist(), item_ids, similarities.tolist()
            ):
                best_scores[row][item_id] = max(
                    similarity, best_scores[row].get(item_id, similarity)
                )
        return [list(item_scores.items()) for item_scores in best_scores]


class _ItemIndex:
    """An index of fingerprints and weighted shingles for *probes* (items and their long lines)."""

    def __init__(self, items: list[tuple[int | None, str]], matching: MatchConfig):
        lines = [
            (item_id, line)
            for item_id, text in items
            if "\n" in text
            for line in text.split("\n")
        ]
        probes = tokenize_alphanumeric(
            pa.array([text for _, text in items + lines], pa.string())
        )
        min_words = np.repeat([0, matching.line_words], [len(items), len(lines)])
        self.item_ids = pa.array([item_id for item_id, _ in items + lines], pa.int64())
        self._matching = matching
        self._lengths = np.diff(probes.bounds)
        eligible_idx = np.flatnonzero(
            self._lengths >= np.maximum(min_words, matching.shingle_words)
        )
        self._index_windows(probes, eligible_idx)
        self._index_shingles(probes, eligible_idx)

    def copies(
        self, words: HashedWords
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, probe indices and similarities of candidates that meet the threshold."""
        text_keys = self._held_shingles(words)
        for chunk_start in range(
            0, len(words.hashes) if self._windows else 0, _CHUNK_WORDS
        ):
            for text_idx, probe_idx in self._candidates(words, chunk_start):
                similarities = self._similarities(text_keys, text_idx, probe_idx)
                is_match = similarities >= self._matching.threshold
                if is_match.any():
                    yield text_idx[is_match], probe_idx[is_match], similarities[
                        is_match
                    ]

    def _index_windows(self, probes: HashedWords, eligible_idx: np.ndarray) -> None:
        """Index each probe's first and last full-length and half-length windows by window size.

        A copy that is truncated, or split by an insertion of any length, keeps one half intact.
        Lengths are rounded down by less than 20% so that probes share a few window sizes.
        """
        fingerprints_by_size = defaultdict(list)
        probes_by_size = defaultdict(list)
        for probe_idx, length in zip(
            eligible_idx.tolist(), self._lengths[eligible_idx].tolist()
        ):
            half_length = max(length // 2, self._matching.shingle_words)
            hashes = probes.hashes[
                probes.bounds[probe_idx] : probes.bounds[probe_idx + 1]
            ]
            sizes = {_round_window_size(length), _round_window_size(half_length)}
            for size, fingerprints in compute_window_fingerprints(
                hashes, sizes
            ).items():
                for offset in {0, length - size}:
                    fingerprints_by_size[size].append(fingerprints[offset])
                    probes_by_size[size].append(probe_idx)
        self._windows = {
            size: (
                HammingIndex(np.array(fingerprints), self._matching.radius),
                np.array(probes_by_size[size]),
            )
            for size, fingerprints in fingerprints_by_size.items()
        }

    def _index_shingles(self, probes: HashedWords, eligible_idx: np.ndarray) -> None:
        """Store each probe's distinct shingles contiguously, with their counts and weights."""
        size = self._matching.shingle_words
        n_shingles = self._lengths[eligible_idx] - size + 1
        probe_idx = np.repeat(eligible_idx, n_shingles)
        starts = concat_ranges(probes.bounds[eligible_idx], n_shingles)
        weights = sum(probes.lengths[starts + offset] for offset in range(size))
        shingles = hash_shingles(probes.hashes, size)[starts]
        keys = _hash_with_owner(shingles, probe_idx)
        _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
        first_idx, self._counts = np.sort(first_idx), counts[np.argsort(first_idx)]
        self._shingles, self._weights = shingles[first_idx], weights[first_idx]
        self._bounds = sizes_to_offsets(np.bincount(probe_idx[first_idx]))
        self._totals = np.bincount(probe_idx, weights)

    def _held_shingles(self, words: HashedWords) -> np.ndarray:
        """Return sorted hash keys, one for each shingle occurrence in each text."""
        size = self._matching.shingle_words
        n_shingles = np.maximum(np.diff(words.bounds) - size + 1, 0)
        shingles = hash_shingles(words.hashes, size)[
            concat_ranges(words.bounds[:-1], n_shingles)
        ]
        return np.sort(
            _hash_with_owner(
                shingles, np.repeat(np.arange(len(n_shingles)), n_shingles)
            )
        )

    def _candidates(
        self, words: HashedWords, chunk_start: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield distinct (text, probe) pairs where a window inside the text is within the radius."""
        hashes = words.hashes[
            chunk_start : chunk_start + _CHUNK_WORDS + max(self._windows) - 1
        ]
        fingerprints_by_size = compute_window_fingerprints(hashes, self._windows)
        pair_keys, n_probes = [], len(self._lengths)
        for size, (index, entry_probes) in self._windows.items():
            window_idx, entry_idx = index.search(fingerprints_by_size[size])
            starts = chunk_start + window_idx
            text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
            is_within_text = starts + size <= words.bounds[text_idx + 1]
            pair_keys.append(
                (text_idx * n_probes + entry_probes[entry_idx])[is_within_text]
            )
        text_idx, probe_idx = np.divmod(np.unique(np.concatenate(pair_keys)), n_probes)
        for start, end in iter_chunk_ranges(
            self._lengths[probe_idx], _VERIFY_BATCH_WORDS
        ):
            yield text_idx[start:end], probe_idx[start:end]

    def _similarities(
        self, text_keys: np.ndarray, text_idx: np.ndarray, probe_idx: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of each probe's shingle weight found anywhere in its paired text."""
        n_shingles = self._bounds[probe_idx + 1] - self._bounds[probe_idx]
        pair_idx = np.repeat(np.arange(len(probe_idx)), n_shingles)
        entry_idx = concat_ranges(self._bounds[probe_idx], n_shingles)
        lookup_keys = _hash_with_owner(self._shingles[entry_idx], text_idx[pair_idx])
        counts = np.searchsorted(
            text_keys, lookup_keys, side="right"
        ) - np.searchsorted(text_keys, lookup_keys)
        matched_weights = (
            np.minimum(counts, self._counts[entry_idx]) * self._weights[entry_idx]
        )
        return (
            np.bincount(pair_idx, matched_weights, len(probe_idx))
            / self._totals[probe_idx]
        )


def _round_window_size(length: int) -> int:
    dropped_bits = max(length.bit_length() - _SIZE_BITS, 0)
    return length >> dropped_bits << dropped_bits


def _hash_with_owner(shingles: np.ndarray, owner_idx: np.ndarray) -> np.ndarray:
    """Combine each shingle hash with the index of its text or probe."""
    return shingles + owner_idx.view(np.uint64) * GOLDEN_GAMMA
