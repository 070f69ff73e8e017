"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the minimum hash
of its substrings of half that length, so identical windows always share an anchor and adjacent ones
usually do. Four steps co-locate identical windows without sorting or shuffling unique text:

1. Hash-partition documents into blocks and emit each block's anchors.
2. Count anchors and assign a shard to those that recur. A unique anchor cannot be in a duplicate.
3. Shuffle the pieces of text around recurring anchors to their shards.
4. Find identical windows in each shard and send the spans to remove back to their blocks.

Anchors are only used for routing. Windows are compared byte for byte, so results are exact.
Anchors and spans are passed as packed arrays; one row each would be several times the text size.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from clickrank.llm.batches import (
    sizes_to_offsets,
    flatten_to_bytes,
    concat_ranges,
    find_run_starts,
    rebatch_by_group,
)
from clickrank.llm.frames import text_or_empty
from clickrank.llm.hashing import mix64, hash_byte_windows
from clickrank.llm.suffixes import build_lcp_array, build_suffix_array
from clickrank.operators.rows import repartition_by_keys

_CHUNK_BYTES = 2**15
_PAGE_BYTES = 2**12
_SORT_BATCH_BYTES = 2**17
_RUN_WINDOWS = 64
_PIECE_WINDOWS = 2**12
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_BY_WINDOW = np.iinfo(np.int64).min


class ShardingConfig(NamedTuple):
    """Partitioning settings, which affect performance but not results.

    An anchor with up to ``few`` occurrences is routed to the shard of the text page where it first
    occurs, so a duplicated passage is shuffled in one piece. A more frequent anchor gets its own
    shard. Above ``crowd`` occurrences, its windows are hash-partitioned individually to limit skew.
    """

    block_bytes: int = 2**22
    few: int = 64
    crowd: int = 20_000


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, end exclusive), the ``kept`` bytes, and those bytes decoded as ``text``, where a split
    character becomes U+FFFD. Substrings are matched against the original input and never cross
    document boundaries. Rows with the same id are not deduplicated against each other, and null ids
    sort last. Null text is treated as empty. All other columns are dropped.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = ceil(total_bytes / sharding.block_bytes)
    search = _DuplicateSearch(min_length, ceil(n_blocks / 2), sharding)

    with_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    )
    blocks = (
        repartition_by_keys(with_block, "block")
        .groupBy("block", "doc_id", "text")
        .count()
        .groupBy("block")
    )
    anchor_stats = blocks.applyInArrow(
        lambda rows: search.report_anchors(rows),
        "bucket bigint, names binary, pages binary, counts binary, block bigint",
    )
    routes = (
        repartition_by_keys(anchor_stats, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: search.route_anchors(rows),
            "block bigint, names binary, shards binary, bucket bigint",
        )
    )
    pieces = blocks.cogroup(routes.groupBy("block")).applyInArrow(
        lambda rows, block_routes: search.cut_pieces(rows, block_routes),
        "shard bigint, block bigint, doc_id bigint, start bigint, end bigint, piece binary",
    )
    spans = _shard_pieces(pieces, min_length).mapInArrow(
        search.find_repeats, "block bigint, start bigint, end bigint"
    )
    results = blocks.cogroup(spans.groupBy("block")).applyInArrow(
        lambda rows, block_spans: _remove_spans(rows, block_spans),
        "doc_id bigint, count bigint, n_bytes bigint, "
        "spans array<struct<start:bigint,end:bigint>>, kept binary",
    )
    exploded = results.withColumn("count", explode(sequence(lit(1), "count"))).drop(
        "count"
    )
    return exploded.withColumn("text", make_valid_utf8(col("kept").cast("string")))


class _TextBlock:
    """A block's concatenated texts, in an order that is deterministic across steps and retries."""

    def __init__(self, rows: pa.Table):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.rows["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
        self.data, self.bounds = flatten_to_bytes(self.rows["text"])

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, side="right") - 1

    def merge(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within the same document."""
        starts, ends = np.sort(starts), np.sort(ends)
        is_start = np.ones(len(starts), bool)
        is_start[1:] = (starts[1:] > ends[:-1]) | (np.diff(self.row_at(starts)) > 0)
        return starts[is_start], ends[np.roll(is_start, -1)]


class _DuplicateSearch(NamedTuple):
    """Executor-side logic for the four steps. An anchor packs a bucket and a 32-bit hash."""

    window: int
    n_buckets: int
    sharding: ShardingConfig

    def report_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors, each with its first page and occurrence count."""
        block = _TextBlock(rows)
        starts, _, anchors = self._runs(block)
        order = np.argsort(anchors)
        group_starts = find_run_starts(anchors[order])
        distinct = anchors[order[group_starts]]
        return _pack_arrays(
            {"bucket": distinct >> 32},
            {"block": block.number},
            names=distinct.astype(np.uint32),
            pages=(
                np.minimum.reduceat(starts[order], group_starts) // _PAGE_BYTES
            ).astype(np.uint16),
            counts=np.diff(group_starts, append=len(order)).astype(np.uint32),
        )

    def route_anchors(self, stats: pa.Table) -> pa.Table:
        """Assign shards to one bucket's recurring anchors and return the routes per block."""
        hashes, row_indices = _unpack_arrays(stats["names"], np.uint32)
        order = np.argsort(hashes)
        group_starts = find_run_starts(hashes[order])
        counts = _unpack_arrays(stats["counts"], np.uint32)[0][order]
        totals = np.add.reduceat(counts, group_starts, dtype=np.int64)
        is_repeated = totals > 1
        sizes = np.diff(group_starts, append=len(order))[is_repeated]
        totals = totals[is_repeated]
        entries = order[concat_ranges(group_starts[is_repeated], sizes)]
        group_starts = sizes_to_offsets(sizes)[:-1]

        bucket = stats["bucket"][0].as_py()
        blocks = stats["block"].to_numpy()[row_indices[entries]]
        pages = blocks << 16 | _unpack_arrays(stats["pages"], np.uint16)[0][entries]
        dedicated_shards = ~(
            bucket << 32 | hashes[entries[group_starts]].astype(np.int64)
        )
        shards = np.select(
            [totals <= self.sharding.few, totals <= self.sharding.crowd],
            [np.minimum.reduceat(pages, group_starts), dedicated_shards],
            _BY_WINDOW,
        )
        input_order = np.argsort(entries)
        return _pack_arrays(
            {"block": blocks[input_order]},
            {"bucket": bucket},
            names=hashes[entries[input_order]],
            shards=np.repeat(shards, sizes)[input_order],
        )

    def cut_pieces(self, rows: pa.Table, routes: pa.Table) -> pa.Table:
        """Extract each run of consecutive windows routed to the same shard, with its bytes.

        A piece identical to one from an earlier document in the block is a known duplicate. It is
        emitted as a span with null bytes, which avoids shuffling redundant copies to the shards.
        """
        block = _TextBlock(rows)
        starts, ends, shards = self._stretches(block, routes.sort_by("bucket"))
        ends += self.window - 1
        data = block.data.tobytes()
        ids = block.ids[block.row_at(starts)]
        slices = map(slice, starts.tolist(), ends.tolist())
        pieces = pa.array(map(data.__getitem__, slices), pa.binary())
        codes = pieces.dictionary_encode().indices.to_numpy()
        is_candidate = ids[np.unique(codes, return_index=True)[1]][codes] == ids

        dup_starts, dup_ends = block.merge(starts[~is_candidate], ends[~is_candidate])
        dup_ids = block.ids[block.row_at(dup_starts)]
        dup_shards = mix64((dup_starts + (block.number << 32)).view(np.uint64)) >> 1
        return pa.table(
            {
                "shard": np.append(shards[is_candidate], dup_shards.view(np.int64)),
                "block": np.full(is_candidate.sum() + len(dup_ids), block.number),
                "doc_id": np.append(ids[is_candidate], dup_ids),
                "start": np.append(starts[is_candidate], dup_starts),
                "end": np.append(ends[is_candidate], dup_ends),
                "piece": pa.concat_arrays(
                    [pieces.filter(is_candidate), pa.nulls(len(dup_ids), pa.binary())]
                ),
            }
        )

    def find_repeats(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans from pieces sorted by shard. Small shards share a suffix array."""
        for rows in rebatch_by_group(batches, "shard", "piece", _SORT_BATCH_BYTES):
            known_duplicates = rows.filter(rows["piece"].is_null())
            yield from known_duplicates.select(["block", "start", "end"]).to_batches()
            if len(known_duplicates) < len(rows):
                yield self._later_windows(rows.filter(rows["piece"].is_valid()))

    def _later_windows(self, pieces: pa.Table) -> pa.RecordBatch:
        """Return the spans of windows that also occur in a piece with a smaller ``doc_id``."""
        text, bounds = flatten_to_bytes(pieces["piece"])
        doc_ids = np.repeat(pieces["doc_id"].to_numpy(), np.diff(bounds))
        invalid_starts = (bounds[1:, None] - np.arange(1, self.window)).ravel()
        doc_ids[invalid_starts] = _NULL_ID_SENTINEL

        suffix_array = build_suffix_array(text, self.window)
        group_starts = np.flatnonzero(
            build_lcp_array(text, suffix_array, self.window) < self.window
        )
        doc_ids = doc_ids[suffix_array]
        min_ids = np.repeat(
            np.minimum.reduceat(doc_ids, group_starts),
            np.diff(group_starts, append=len(text)),
        )
        is_duplicate = np.zeros(len(text), bool)
        is_duplicate[suffix_array] = doc_ids > min_ids
        is_duplicate[invalid_starts] = False

        starts = np.union1d(find_run_starts(is_duplicate), bounds[:-1])
        starts, ends = (
            starts[is_duplicate[starts]],
            np.append(starts[1:], len(text))[is_duplicate[starts]],
        )
        piece_indices = np.searchsorted(bounds, starts, side="right") - 1
        shift = pieces["start"].to_numpy()[piece_indices] - bounds[piece_indices]
        return pa.record_batch(
            {
                "block": pieces["block"].to_numpy()[piece_indices],
                "start": starts + shift,
                "end": ends + shift + self.window - 1,
            }
        )

    def _stretches(self, block: _TextBlock, routes: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the start, end and shard of each run of windows routed to the same shard."""
        hashes, row_indices = _unpack_arrays(routes["names"], np.uint32)
        routed_anchors = np.append(
            routes["bucket"].to_numpy()[row_indices] << 32 | hashes, _NULL_ID_SENTINEL
        )
        starts, ends, anchors = self._runs(block)
        route_indices = np.searchsorted(routed_anchors, anchors)
        is_repeated = routed_anchors[route_indices] == anchors
        starts = starts[is_repeated]
        ends = ends[is_repeated]
        shards = _unpack_arrays(routes["shards"], np.int64)[0][
            route_indices[is_repeated]
        ]

        is_start = shards == _BY_WINDOW
        is_start[find_run_starts(shards)] = True
        is_start[1:] |= starts[1:] != ends[:-1]
        is_start[find_run_starts(block.row_at(starts))] = True
        starts, ends, range_indices = _split_ranges(
            starts[is_start], ends[np.roll(is_start, -1)], _PIECE_WINDOWS
        )
        return starts, ends, shards[is_start][range_indices]

    def _runs(self, block: _TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor of each bounded run of windows sharing an anchor."""
        text_starts = block.bounds[:-1]
        window_ends = np.maximum(block.bounds[1:] - self.window + 1, text_starts)
        boundaries = np.union1d(text_starts, window_ends)
        run_starts = [np.empty(0, np.int64)]
        min_hashes = [np.empty(0, np.uint64)]
        for offset in range(0, len(block.data) - self.window + 1, _CHUNK_BYTES):
            hashes = self._least_hashes(
                block.data[offset : offset + _CHUNK_BYTES + self.window - 1]
            )
            is_start = np.append(True, hashes[1:] != hashes[:-1])
            first, end = np.searchsorted(boundaries, [offset, offset + len(hashes)])
            is_start[boundaries[first:end] - offset] = True
            indices = np.flatnonzero(is_start)
            run_starts.append(indices + offset)
            min_hashes.append(hashes[indices])

        starts = np.concatenate(run_starts)
        hashes = mix64(np.concatenate(min_hashes))
        limits = np.repeat(window_ends, np.diff(np.searchsorted(starts, block.bounds)))
        ends = np.minimum(np.append(starts, len(block.data))[1:], limits)
        anchors = (
            (hashes >> 32) * self.n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF
        ).view(np.int64)
        starts, ends, range_indices = _split_ranges(
            starts, np.maximum(starts, ends), _RUN_WINDOWS
        )
        return starts, ends, anchors[range_indices]

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute each window's minimum substring hash over ranges of doubling width."""
        length = self.window // 2 + 1
        min_hashes = hash_byte_windows(data, length)
        width = 1
        target_width = self.window - length + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return min_hashes


def _shard_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Partition and sort by shard; among identical pieces, only the smallest id keeps its bytes."""
    is_skewed = col("shard") == _BY_WINDOW
    offset = col("offset")
    last_offset = when(is_skewed, F.length("piece") - window).otherwise(0)
    window_bytes = substring("piece", offset + 1, window)
    exploded = pieces.withColumn(
        "offset", explode(sequence(lit(0), last_offset))
    ).select(
        when(is_skewed, xxhash64(window_bytes)).otherwise(col("shard")).alias("shard"),
        "block",
        "doc_id",
        (col("start") + offset).alias("start"),
        when(is_skewed, col("start") + offset + window)
        .otherwise(col("end"))
        .alias("end"),
        when(is_skewed, window_bytes).otherwise(col("piece")).alias("piece"),
    )
    rank = F.rank().over(Window.partitionBy("shard", "piece").orderBy("doc_id"))
    deduplicated = repartition_by_keys(exploded, "shard").withColumn(
        "piece", when(rank == 1, col("piece"))
    )
    return deduplicated.sortWithinPartitions("shard")


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    block = _TextBlock(rows)
    starts, ends = block.merge(spans["start"].to_numpy(), spans["end"].to_numpy())
    span_bounds = np.searchsorted(starts, block.bounds)
    doc_offsets = np.repeat(block.bounds[:-1], np.diff(span_bounds))
    doc_spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )

    kept_slices = map(slice, [0, *ends.tolist()], [*starts.tolist(), len(block.data)])
    kept_bytes = b"".join(map(block.data.data.__getitem__, kept_slices))
    kept_bounds = block.bounds - sizes_to_offsets(ends - starts)[span_bounds]
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "count": block.rows["count"],
            "n_bytes": np.diff(block.bounds),
            "spans": pa.ListArray.from_arrays(span_bounds, doc_spans),
            "kept": [
                kept_bytes[start:end] for start, end in pairwise(kept_bounds.tolist())
            ],
        }
    )


def _split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into parts of at most ``max_length``, each with its source range index."""
    n_parts = (ends - starts + max_length - 1) // max_length
    range_indices = np.repeat(np.arange(len(starts)), n_parts)
    part_starts = starts[range_indices] + max_length * concat_ranges(0, n_parts)
    return (
        part_starts,
        np.minimum(part_starts + max_length, ends[range_indices]),
        range_indices,
    )


def _pack_arrays(
    group_by: dict[str, np.ndarray], constants: dict[str, int], **arrays: np.ndarray
) -> pa.Table:
    """Build one row per run of equal keys, packing the matching slice of each array as bytes."""
    ((key_column, keys),) = group_by.items()
    starts = find_run_starts(keys)
    ranges = list(pairwise([*starts.tolist(), len(keys)]))
    columns = {key_column: keys[starts]}
    for name, values in arrays.items():
        columns[name] = pa.array(
            [values[start:end].tobytes() for start, end in ranges], pa.binary()
        )
    return pa.table(
        columns
        | {name: np.full(len(starts), value) for name, value in constants.items()}
    )


def _unpack_arrays(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of values and the source row index of each."""
    data, bounds = flatten_to_bytes(packed)
    values = data.view(dtype)
    return values, np.repeat(np.arange(len(packed)), np.diff(bounds) // values.itemsize)
