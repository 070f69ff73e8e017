"""Publish the current ranking to the two serving keys read by the web shop.

``top_products`` is a hash from product id to a JSON object and never expires.
``top_products_list`` is the full ranking as one JSON array. It has a TTL so the shop can detect
when refreshes have stopped.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    concat,
    current_timestamp,
    from_json,
    inline,
    lit,
    make_dt_interval,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clickrank import schemas
from clickrank.functions.payloads import encode_json
from clickrank.storage import VersionLog

HASH_KEY = "top_products"
LIST_KEY = "top_products_list"
LIST_TTL_SECONDS = 600

_ENTRY_SCHEMA: schemas.Schema = {
    "store_key": "string",
    "hash_field": "string",
    "value": "string",
    "ttl_seconds": "int",
}


class ServingStore(Protocol):
    """A key-value store that holds the serving keys."""

    def replace(self, entries: DataFrame) -> None:
        """Delete both keys, then write ``store_key, hash_field, value, ttl_seconds`` entries."""


def publish_serving(
    ranking: DataFrame, store: ServingStore, ttl: int = LIST_TTL_SECONDS
) -> None:
    """Replace both keys with a top-k ranking. An empty ranking deletes both keys."""
    store.replace(build_serving_entries(ranking, ttl))


def build_serving_entries(ranking: DataFrame, ttl: int = LIST_TTL_SECONDS) -> DataFrame:
    """Build one hash entry per top-k product, plus one list entry ordered by ``rank_no``.

    The ranking is evaluated only once, which keeps the two keys consistent.
    """

    def build_entry(
        key: str, field: Column, value: Column, ttl_seconds: int | None
    ) -> Column:
        entry = struct(lit(key), field, encode_json(value), lit(ttl_seconds))
        return entry.cast(f"struct<{schemas.to_ddl(_ENTRY_SCHEMA)}>")

    ranked_item = struct("rank_no", struct(*schemas.RANKED_ITEM).alias("item"))
    hash_entries = transform(
        "items", lambda item: build_entry(HASH_KEY, item["product_id"], item, None)
    )
    list_entry = build_entry(LIST_KEY, lit(None), col("items"), ttl)
    return (
        ranking.agg(sort_array(collect_list(ranked_item))["item"].alias("items"))
        .filter(size("items") > 0)
        .select(inline(array_append(hash_entries, list_entry)))
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Parse stored entries into one row per key and product, with positions for list items."""
    is_hash_entry = col("hash_field").isNotNull()
    json_array = when(is_hash_entry, concat(lit("["), "value", lit("]"))).otherwise(
        col("value")
    )
    items = from_json(
        json_array, f"array<struct<{schemas.to_ddl(schemas.RANKED_ITEM)}>>"
    )
    return entries.select("*", posexplode(items).alias("index", "item")).select(
        "store_key",
        "item.product_id",
        "hash_field",
        when(~is_hash_entry, col("index") + 1).alias("list_position"),
        "ttl_seconds",
        *[f"item.{name}" for name in schemas.RANKED_ITEM if name != "product_id"],
    )


def redis_client(url: str) -> Any:
    """Create a Redis client from a ``redis://`` or ``rediss://`` URL."""
    try:
        import redis
    except ImportError as error:
        raise RuntimeError("publishing to Redis needs the redis package") from error
    return redis.Redis.from_url(url)


@dataclass(frozen=True)
class RedisStore:
    """Redis serving store. Keys are replaced in one transaction to avoid partial reads."""

    client: Any

    @classmethod
    def from_url(cls, url: str) -> "RedisStore":
        return cls(redis_client(url))

    def replace(self, entries: DataFrame) -> None:
        transaction = self.client.pipeline(transaction=True)
        transaction.delete(HASH_KEY, LIST_KEY)
        # Safe to collect: a top-k ranking has at most k + 1 entries.
        for entry in entries.collect():
            if entry.hash_field is None:
                transaction.set(entry.store_key, entry.value, ex=entry.ttl_seconds)
            else:
                transaction.hset(entry.store_key, entry.hash_field, entry.value)
        transaction.execute()


@dataclass(frozen=True)
class FileServingStore:
    """Parquet serving store for shops that load the keys into their own cache.

    The current keys are in the latest numbered version under ``<path>/keys``. Versions are
    committed atomically, so a failed write leaves the previous keys in place.
    """

    spark: SparkSession
    path: str

    def replace(self, entries: DataFrame) -> None:
        expires_at = current_timestamp() + make_dt_interval(secs=col("ttl_seconds"))
        self._versions.supersede(
            entries.select(*_ENTRY_SCHEMA, expires_at.alias("expires_at")).coalesce(1)
        )

    def entries(self, now: datetime | None = None) -> DataFrame:
        """Return the entries that have not expired as of ``now``."""
        entries_df = self._versions.read(
            schemas.to_ddl({**_ENTRY_SCHEMA, "expires_at": "timestamp"})
        )
        expires_at = col("expires_at")
        return entries_df.filter(
            expires_at.isNull() | (expires_at > (now or datetime.now(UTC)))
        ).select(*_ENTRY_SCHEMA)

    @cached_property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}/keys")
