"""Pack many rows into one streaming state entry, since each entry costs several reads and writes.

A streaming aggregation would buffer rows until their window closes. Packs are instead built with
Arrow within each micro-batch, so rows are not delayed.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Non-null 32-bit integer join key for matching the rows of two packs.
TAG_COLUMN = "tag"

PACK_ROWS = 2**15

# Number of hash buckets for keys. One Python call per key would be too costly for so few rows.
_LOTS = 2_048
_SORT_BYTES = 2**25


def pack_rows(df: DataFrame, keys: Sequence[str], pack_column: str) -> DataFrame:
    """Group rows by ``keys`` into ``pack_column``, a struct with one array per non-key column.

    Keys must be non-null. The arrays are sorted by ``tag``. A key with many rows is split into
    several packs of at most ``PACK_ROWS`` rows. A watermark on a key column is preserved.
    """
    arrays = [
        array(column).alias(column) for column in df.columns if column not in keys
    ]
    schema = df.select(*keys, struct(*arrays).alias(pack_column)).schema
    arrow_schema = to_arrow_schema(schema)

    def pack_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merged(batches):
            yield _pack_batch(batch, keys, pack_column).cast(arrow_schema)

    return df.groupBy(pmod(xxhash64(*keys), lit(_LOTS))).applyInArrow(
        pack_bucket, schema
    )


def join_packed_rows(joined: DataFrame, left: str, right: str) -> DataFrame:
    """Inner-join the contents of each row's ``left`` and ``right`` packs on ``tag``.

    Each matching pair is returned as two struct columns named after the pack columns.
    """

    def build_row_struct(pack_column: str) -> Column:
        columns = joined.schema[pack_column].dataType.names
        return struct(
            *(col(pack_column)[column][0].alias(column) for column in columns)
        ).alias(pack_column)

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_pair_batches(batch)

    schema = joined.select(build_row_struct(left), build_row_struct(right)).schema
    return joined.select(left, right).mapInArrow(join_batches, schema)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SORT_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_batch(
    batch: pa.RecordBatch, keys: Sequence[str], pack_column: str
) -> pa.RecordBatch:
    batch = batch.take(
        np.lexsort([batch[column].to_numpy() for column in (TAG_COLUMN, *keys)])
    )
    is_pack_start = np.arange(len(batch)) % PACK_ROWS == 0
    for key in keys:
        values = batch[key].to_numpy()
        is_pack_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_pack_start)
    offsets = np.append(starts, len(batch))
    payload = batch.drop_columns(keys)
    arrays = [pa.ListArray.from_arrays(offsets, column) for column in payload.columns]
    packs = pa.StructArray.from_arrays(arrays, payload.column_names)
    return batch.select(keys).take(starts).append_column(pack_column, packs)


def _iter_pair_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    (left_rows, left_tags), (right_rows, right_tags) = map(_unpack, batch.columns)
    match_ends = np.searchsorted(left_tags, right_tags, "right")
    cumulative_pairs = np.cumsum(
        match_ends - np.searchsorted(left_tags, right_tags, "left")
    )
    # Rows that share a tag form a cross product, so index the pairs and build them in chunks.
    for chunk_start in range(0, cumulative_pairs[-1], PACK_ROWS):
        pair_indices = np.arange(
            chunk_start, min(chunk_start + PACK_ROWS, cumulative_pairs[-1])
        )
        right_indices = np.searchsorted(cumulative_pairs, pair_indices, "right")
        left_indices = match_ends[right_indices] - (
            cumulative_pairs[right_indices] - pair_indices
        )
        yield pa.record_batch(
            [left_rows.take(left_indices), right_rows.take(right_indices)],
            batch.column_names,
        )


def _unpack(packs: pa.StructArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the flattened rows and their tags, offset by pack index to stay sorted across packs."""
    columns = [arrays.flatten() for arrays in packs.flatten()]
    rows = pa.StructArray.from_arrays(columns, packs.type.names)
    pack_indices = packs.field(TAG_COLUMN).value_parent_indices().to_numpy()
    return rows, (pack_indices << 32) + rows.field(TAG_COLUMN).to_numpy()
