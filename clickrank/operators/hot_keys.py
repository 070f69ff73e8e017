"""Joins that handle data skew from hot keys, such as a best seller or a crawler.

Adaptive query execution cannot split a skewed join whose other side is an aggregate on the same
key, which is the common case here. These joins broadcast or salt instead, based on two settings:

``spark.clickrank.broadcastBytes``
    the maximum estimated size of a broadcast table
``spark.clickrank.hotKeyRows``
    the minimum number of rows for a key to be worth salting
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from clickrank.functions.scoring import sum_or_zero
from clickrank.operators.rows import named, get_shuffle_partitions
from clickrank.storage import is_materialized, materialize_with_metrics

BROADCAST_BYTES_CONF = "spark.clickrank.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.clickrank.hotKeyRows"

_SALT_COLUMN = "_salt"
_CONF_DEFAULTS = {BROADCAST_BYTES_CONF: 16 * 2**20, HOT_KEY_ROWS_CONF: 50_000}
_MAX_SALT_BUCKETS = 1_024
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 100


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, as the left side, to a lookup table that has only a few rows per key.

    The lookup table is materialized once and its size estimated. It is broadcast if small enough;
    otherwise this falls back to :func:`salted_join`.
    """
    if is_materialized(lookup_df):
        stored = lookup_df
        metrics = lookup_df.agg(estimate_size_bytes(lookup_df).alias("size")).first()
    else:
        stored, metrics = materialize_with_metrics(
            lookup_df, size=estimate_size_bytes(lookup_df)
        )
    if fits_broadcast(df.sparkSession, metrics["size"]):
        return df.join(broadcast(stored), list(keys), how)
    return salted_join(df, stored, *keys, how=how, skewed_like=skewed_like)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, spreading the hot keys of ``df`` across tasks.

    Hot key detection takes an extra scan of the join keys. If ``df`` is expensive to compute, pass
    a DataFrame with similar skew as ``skewed_like`` to scan instead.
    """
    hot_keys = HotKeys.among(df if skewed_like is None else skewed_like, *keys)
    return (
        hot_keys.scatter(df)
        .join(hot_keys.replicate(lookup_df), hot_keys.join_keys, how)
        .drop(_SALT_COLUMN)
    )


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the uncompressed size of ``df`` in bytes."""
    return sum_or_zero(_estimate_value_bytes(struct(*df.columns), df.schema))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(8).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return slot_bytes + zeroifnull(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return slot_bytes + slot_bytes * zeroifnull(array_size(value))
    if isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_value_bytes(element, data_type.elementType)
        )
        return coalesce(
            aggregate(sizes, slot_bytes, lambda total, size: total + size), slot_bytes
        )
    return slot_bytes


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a size from :func:`estimate_size_bytes` is within the broadcast threshold."""
    return size_bytes <= _get_int_conf(spark, BROADCAST_BYTES_CONF)


class HotKeys(NamedTuple):
    """Hashes of the keys that would each fill at least half a shuffle partition.

    Detection is approximate, which can affect how balanced a join is but never its result.
    """

    columns: dict[str, str]
    hashes: list[int]
    salts: int

    @classmethod
    def among(cls, df: DataFrame, *keys: str) -> "HotKeys":
        """Detect hot keys from a sample sized to hold roughly 100 or more rows per hot key."""
        spark = df.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        min_rows = _get_int_conf(spark, HOT_KEY_ROWS_CONF)
        max_keys = min(2 * num_partitions, _MAX_HOT_KEYS)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        sample = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .select(xxhash64(*keys).alias("hash"))
        )
        key_counts = (
            sample.rollup("hash").count().filter(col("count") >= fraction * min_rows)
        )
        counts_by_hash = dict(
            key_counts.orderBy(desc("count"), "hash").limit(max_keys + 1).collect()
        )
        total = counts_by_hash.pop(None, 0)
        hashes = [
            key_hash
            for key_hash, count in counts_by_hash.items()
            if count >= total / max_keys
        ]
        return cls(
            dict(df.select(*keys).dtypes),
            hashes,
            min(4 * num_partitions, _MAX_SALT_BUCKETS),
        )

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt column if there are hot keys."""
        return [*self.columns, _SALT_COLUMN] if self.hashes else [*self.columns]

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        typed_keys = [
            col(name).try_cast(data_type) for name, data_type in self.columns.items()
        ]
        return xxhash64(*typed_keys).isin(self.hashes)

    def scatter(self, df: DataFrame, *salt_by: str) -> DataFrame:
        """Add a salt column that spreads hot key rows across buckets; all other rows get 0.

        If ``salt_by`` columns are given, rows with equal values in them stay co-located.
        """
        if not self.hashes:
            return df
        # The partition id separates duplicate rows and, unlike a random salt, is stable on retry.
        hashable_columns = (
            name
            for name, data_type in df.dtypes
            if not re.search("map<|variant", data_type)
        )
        hash_inputs = salt_by or (spark_partition_id(), *map(named, hashable_columns))
        salt = pmod(xxhash64(*hash_inputs), lit(self.salts)).cast("int")
        return df.withColumn(_SALT_COLUMN, when(self.is_hot(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate hot key rows for every salt value, so they match all salted rows."""
        if not self.hashes:
            return lookup_df
        max_salt = when(self.is_hot(), self.salts - 1).otherwise(0)
        return lookup_df.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))


def _get_int_conf(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(name, str(_CONF_DEFAULTS[name])))
