"""BagMinHash signatures of shingle multisets (Ertl, "BagMinHash", KDD 2018).

The probability that two signatures match in a slot equals the weighted Jaccard similarity of their
bags: the sum of the minimum counts divided by the sum of the maximum counts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickrank.llm.batches import concat_ranges, find_run_starts
from clickrank.llm.hashing import (
    GOLDEN_GAMMA,
    mix64,
    hash_shingles,
    tokenize_on_whitespace,
)

_SHINGLE_BITS = 48
_EMPTY_SLOT = np.iinfo(np.uint64).max
_POINTS_PER_STEP = 2**14


class ShingleBags(NamedTuple):
    """Distinct ``(text, shingle)`` pairs for ``n_texts`` texts, with their counts as ``weight``."""

    n_texts: int
    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.bincount(self.text, self.weight, self.n_texts).astype(np.int64)

    def elements(self) -> np.ndarray:
        """Expand the bags into sets, with a distinct element for each occurrence of a shingle."""
        return (
            np.repeat(self.shingle, self.weight)
            + concat_ranges(0, self.weight).view(np.uint64) * GOLDEN_GAMMA
        )


def build_shingle_bags(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> ShingleBags:
    """Build shingle bags for up to 65,536 texts. Empty or too-short texts yield one shingle."""
    words = tokenize_on_whitespace(texts)
    padding_offsets = shingle_words * np.arange(len(texts))
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], shingle_words), 0)
    n_shingles = np.maximum(np.diff(words.bounds) - shingle_words + 1, 1)
    shingles = hash_shingles(padded, shingle_words)[
        concat_ranges(words.bounds[:-1] + padding_offsets, n_shingles)
    ]

    text_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), n_shingles)
    keys = np.sort(text_idx << _SHINGLE_BITS | shingles >> (64 - _SHINGLE_BITS))
    run_starts = find_run_starts(keys)
    distinct_keys = keys[run_starts]
    return ShingleBags(
        len(texts),
        (distinct_keys >> _SHINGLE_BITS).view(np.int64),
        distinct_keys & (2**_SHINGLE_BITS - 1),
        np.diff(run_starts, append=len(keys)),
    )


def compute_signatures(bags: ShingleBags, n_slots: int) -> np.ndarray:
    """Return one signature row of ``n_slots`` 32-bit values per text.

    Each unit level of a shingle's weight has a unit-rate Poisson process seeded by the shingle.
    Points are assigned to random slots, and each slot keeps its earliest point. Levels are merged
    into the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, each with one higher-rate process.
    Each point is assigned a random level in its range and accepted if the weight reaches that
    level. A process stops once it passes the latest point stored in its text's slots.
    """
    text_idx, rng_state, rate, covered_levels = _build_poisson_processes(bags)
    current_time = np.zeros(len(text_idx), np.float32)
    min_points = np.full((bags.n_texts, n_slots), _EMPTY_SLOT)
    while len(text_idx):
        n_draws = min(max(_POINTS_PER_STEP // len(text_idx), 1), n_slots)
        draw_states = (
            rng_state
            + GOLDEN_GAMMA * np.arange(1, n_draws + 1, dtype=np.uint64)[:, None]
        )
        random_bits = mix64(draw_states)
        times = (
            np.log(((random_bits >> 40).astype(np.float32) + 1) / (2**24 + 2)) / -rate
        )
        times[0] += current_time
        if n_draws > 1:
            np.cumsum(times, axis=0, out=times)

        # Positive floats sort like their bit patterns, so pack time and id into one sortable integer.
        point_ids = random_bits & 0xFFFFFFFF
        points = times.view(np.uint32).astype(np.uint64) << 32 | point_ids
        latest_points = points[-1].copy()
        partial_idx = np.flatnonzero(covered_levels < rate)
        level = mix64(random_bits[:, partial_idx]) % rate[partial_idx].astype(np.uint64)
        points[:, partial_idx] = np.where(
            level < covered_levels[partial_idx], points[:, partial_idx], _EMPTY_SLOT
        )
        slot_idx = text_idx * n_slots + (point_ids * n_slots >> 32).view(np.int64)
        np.minimum.at(min_points.ravel(), slot_idx.ravel(), points.ravel())

        active_idx = np.flatnonzero(latest_points < min_points.max(axis=1)[text_idx])
        text_idx = text_idx[active_idx]
        rate = rate[active_idx]
        covered_levels = covered_levels[active_idx]
        rng_state = draw_states[-1][active_idx]
        current_time = times[-1][active_idx]
    return min_points & 0xFFFFFFFF


def _build_poisson_processes(
    bags: ShingleBags,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, seed, width and covered level count of each range a weight reaches."""
    repeated_idx = np.flatnonzero(bags.weight > 1)
    n_ranges = np.frexp(bags.weight[repeated_idx] - 1)[1]
    entry_idx = np.repeat(repeated_idx, n_ranges)
    width = 1 << concat_ranges(0, n_ranges)
    seed = mix64(bags.shingle[entry_idx]) + width.view(np.uint64)
    ones = np.ones(len(bags.text), np.float32)
    return (
        np.concatenate([bags.text, bags.text[entry_idx]]),
        np.concatenate([bags.shingle, mix64(seed)]),
        np.concatenate([ones, width.astype(np.float32)]),
        np.concatenate([ones, (bags.weight[entry_idx] - width).astype(np.float32)]),
    )
