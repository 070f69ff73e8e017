"""SimHash fingerprints of sliding word windows, with Hamming radius search."""

from collections.abc import Collection

import numpy as np

from clickrank.llm.batches import sizes_to_offsets, concat_ranges

_CACHED_WORDS = 2**12
_BLOCKS, _BLOCK_VALUES = 4, 2**16
_BIT_COUNTS = np.bitwise_count(np.arange(_BLOCK_VALUES))


def compute_window_fingerprints(
    hashes: np.ndarray, sizes: Collection[int]
) -> dict[int, np.ndarray]:
    """Return the SimHash (bitwise majority) of every window of word hashes, keyed by window size.

    Prefix sums for the 64 bits are packed into lanes of a few machine words. They may overflow into
    adjacent lanes, but the difference across a window is exact because each count fits in its lane.
    """
    lane_dtype = np.min_scalar_type(max(sizes))
    overlap = max(sizes) - 1
    fingerprints = {
        size: np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes
    }
    step = max(_CACHED_WORDS, overlap)
    for start in range(0, len(hashes), step):
        chunk = hashes[start : start + step + overlap]
        bits = np.unpackbits(chunk.view(np.uint8)).astype(lane_dtype, copy=False)
        prefix_sums = np.zeros((len(chunk) + 1, 8 * lane_dtype.itemsize), np.uint64)
        np.cumsum(
            bits.view(np.uint64).reshape(len(chunk), -1), axis=0, out=prefix_sums[1:]
        )
        for size in sizes:
            end_sums = prefix_sums[size : size + step]
            counts = (end_sums - prefix_sums[: len(end_sums)]).ravel().view(lane_dtype)
            fingerprints[size][start : start + step] = np.packbits(
                counts > size // 2
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) over 64-bit fingerprints.

    The radius is split across four blocks so that any two fingerprints within it are also within
    the sub-radius of at least one block. Each block is indexed under all values within its
    sub-radius, so four lookups find every fingerprint within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius = radius
        self._tables = []
        for block, values in enumerate(_split_into_blocks(fingerprints)):
            flip_masks = np.flatnonzero(_BIT_COUNTS <= (radius - block) // _BLOCKS)
            neighbours = (values[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            entries = (np.argsort(neighbours) // max(len(flip_masks), 1)).astype(
                np.int32
            )
            bounds = sizes_to_offsets(counts).astype(np.int32)
            self._tables.append((counts > 0, bounds, entries, fingerprints[entries]))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and entry indices of all pairs within the radius; pairs may repeat."""
        pairs = []
        for values, (occupied, bounds, entries, fingerprints) in zip(
            _split_into_blocks(queries), self._tables
        ):
            candidate_queries = np.flatnonzero(occupied.take(values))
            values = values.take(candidate_queries)
            starts = bounds.take(values)
            counts = (bounds[1:].take(values) - starts).astype(np.int64)
            positions = concat_ranges(starts, counts)
            diff_bits = np.repeat(
                queries.take(candidate_queries), counts
            ) ^ fingerprints.take(positions)
            matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
            query_indices = candidate_queries[
                np.searchsorted(np.cumsum(counts), matches, side="right")
            ]
            pairs.append((query_indices, entries[positions[matches]]))
        return tuple(np.concatenate(indices) for indices in zip(*pairs))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T, np.int64
    )
