"""Exact pairwise Jaccard comparison of a bounded group of texts (a tile) within a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from clickrank.llm.bag_minhash import build_shingle_bags
from clickrank.llm.batches import (
    sizes_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    find_run_starts,
    rebatch_by_group,
)

_MATRIX_CELLS = 2**22
_TABLE_BYTES = 2**19


def link_tiles(
    shingle_words: int, threshold: float, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Cluster similar texts within each tile and link each one to its cluster's first document.

    Expects ``tile, doc_id, text`` rows sorted by tile.
    """
    for tiles in rebatch_by_group(rows, "tile", "text", _TABLE_BYTES):
        bags = build_shingle_bags(tiles["text"], shingle_words)
        elements, sizes = bags.elements(), bags.sizes()
        text_offsets = sizes_to_offsets(sizes)
        starts = find_run_starts(tiles["tile"].to_numpy()).tolist()
        roots = np.arange(len(tiles))
        for start, end in zip(starts, [*starts[1:], len(tiles)]):
            bag_sizes = sizes[start:end]
            overlaps = _count_pairwise_overlaps(
                elements[text_offsets[start] : text_offsets[end]], bag_sizes
            )
            adjacency = (
                overlaps / (bag_sizes[:, None] + bag_sizes - overlaps) >= threshold
            )
            roots[start:end] = start + _find_component_roots(adjacency)
        doc_ids = tiles["doc_id"].to_numpy()
        is_duplicate = roots != np.arange(len(tiles))
        yield pa.record_batch(
            {"doc_id": doc_ids[is_duplicate], "class_id": doc_ids[roots[is_duplicate]]}
        )


def _count_pairwise_overlaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the sets concatenated in ``elements``."""
    order = np.argsort(elements)
    starts = find_run_starts(elements[order])
    frequencies = np.diff(starts, append=len(order))
    starts = starts[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    overlaps = np.zeros((len(sizes), len(sizes)))
    for start, end in iter_chunk_ranges(
        np.full(len(starts), len(sizes)), _MATRIX_CELLS
    ):
        incidence = np.zeros((end - start, len(sizes)), np.float32)
        element_ids = np.repeat(np.arange(end - start), frequencies[start:end])
        incidence[
            element_ids,
            set_ids[order[concat_ranges(starts[start:end], frequencies[start:end])]],
        ] = 1
        overlaps += incidence.T @ incidence
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
