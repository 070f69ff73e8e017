"""Bounded-depth suffix arrays, and LCP arrays computed from the Burrows-Wheeler transform (BWT).

The text is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

import numpy as np

from clickrank.llm.batches import concat_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Each pass packs the ranks of consecutive prefixes, and the position, into one sort key.
    """
    position_bits = len(text).bit_length()
    positions = np.arange(len(text), dtype=np.uint64)
    rank = text.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = rank.copy()
        for i in range(1, max(ranks_per_key, 2)):
            keys <<= rank_bits
            keys |= np.roll(rank, -i * prefix_length)
        if ranks_per_key >= 2:
            packed = np.sort(keys << position_bits | positions)
            order = (packed & (2**position_bits - 1)).view(np.int64)
            keys = packed >> position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        prefix_length *= max(ranks_per_key, 2)
        if prefix_length >= depth:
            return order
        new_ranks = np.cumsum(keys != np.roll(keys, 1), dtype=np.uint64)
        rank[order], rank_bits = new_ranks, max(int(new_ranks[-1]).bit_length(), 8)


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``limit``.

    Uses the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger ("Computing the
    longest common prefix array based on the Burrows-Wheeler transform", 2013). Level ``n`` extends
    the intervals of ``n``-byte strings backwards by every byte that precedes them. Where such an
    interval ends at an unvisited boundary, the LCP is exactly ``n``, and only those intervals are
    expanded further. The search stops at the limit, so long repeats cost no more than short ones.
    """
    size = len(text)
    bwt = text[suffix_array - 1]
    bwt_order = np.argsort(bwt, kind="stable").astype(np.int32)
    same_byte = np.diff(bwt[bwt_order]) == 0
    # Per BWT row: the LF mapping, and the previous and next rows with the same byte.
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[bwt_order] = np.arange(size, dtype=np.int32)
    prev_row[bwt_order] = np.append(-1, np.where(same_byte, bwt_order[:-1], -1))
    next_row[bwt_order] = np.append(np.where(same_byte, bwt_order[1:], size), size)

    lcp = np.full(size + 1, limit, np.min_scalar_type(limit))
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(limit):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A byte's first and last rows in an interval map to the bounds of the extended interval.
        # The intervals of a level are disjoint, so their sorted starts and ends pair up.
        first_rows = rows.compress(prev_row.take(rows) < np.repeat(starts, widths))
        last_rows = rows.compress(next_row.take(rows) >= np.repeat(ends, widths))
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        is_new = lcp.take(ends) == limit
        starts = starts.compress(is_new)
        ends = ends.compress(is_new)
        lcp[ends] = length
    return lcp[:size]
