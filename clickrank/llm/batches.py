"""Helpers for splitting Arrow batches into size-bounded slices and reading them as arrays in tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_BYTES = 2**19
_ROW_BYTES = 64


def make_slice_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each slice from :func:`iter_text_slices`.

    The UDF's last argument must be the text column. ``func`` takes one array per column and
    returns one value per row, of the DDL type ``return_type``.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(*(column[start:end] for column in columns)), arrow_type)
            for start, end in iter_text_slices(columns[-1])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Like :func:`make_slice_udf`, but call ``func`` once per row with Python values."""

    def process_slice(*columns: pa.Array) -> list:
        return list(map(func, *(column.to_pylist() for column in columns)))

    return make_slice_udf(process_slice, return_type)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` row ranges with about half a megabyte of text each."""
    return iter_chunk_ranges(byte_lengths(texts) + _ROW_BYTES, _SLICE_BYTES)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str, payload_col: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key_col`` into tables of about ``target_bytes``, keeping groups intact."""

    def split_table(table: pa.Table) -> Iterator[pa.Table]:
        group_starts = find_run_starts(table[key_col].to_numpy())
        group_bytes = np.add.reduceat(
            byte_lengths(table[payload_col]) + _ROW_BYTES, group_starts
        )
        offsets = np.append(group_starts, len(table))
        return (
            table[offsets[start] : offsets[end]]
            for start, end in iter_chunk_ranges(group_bytes, target_bytes)
        )

    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        last_group_start = find_run_starts(table[key_col].to_numpy())[-1]
        yield from split_table(table[:last_group_start])
        pending_batches = table[last_group_start:].to_batches()
    if pending_batches:
        yield from split_table(pa.Table.from_batches(pending_batches))


def iter_chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges whose total size, excluding the last item, is below ``target_size``."""
    starts = find_run_starts((np.cumsum(sizes) - sizes) // target_size)
    return pairwise([*starts.tolist(), len(sizes)])


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of ``texts``, which must have no nulls."""
    joined = b"".join(texts.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(joined, np.uint8), sizes_to_offsets(byte_lengths(texts))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
