"""Publish user profiles to the serving store as one JSON object per user.

Unlike the ranking, profiles grow with the user base, so they are written from the executors. Writes
are staged and then swapped in atomically, so readers never see a mix of old and new profiles.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any, Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, from_json, inline, struct

from clickrank import schemas
from clickrank.functions.payloads import encode_json
from clickrank.storage import VersionLog

PROFILES_KEY = "user_features"

_PROFILE_SCHEMA: schemas.Schema = {"user_id": "bigint", "value": "string"}
_WRITES_PER_REQUEST = 1_000


class ProfileStore(Protocol):
    """A key-value store for user profiles."""

    def replace(self, profiles: DataFrame) -> None:
        """Replace all stored profiles with the given ``user_id, value`` rows."""


def publish_profiles(features: DataFrame, store: ProfileStore) -> None:
    """Replace all profiles with the rows of a user feature table, preserving null fields."""
    payload = encode_json(struct(*schemas.USER_FEATURES))
    store.replace(features.select("user_id", payload.alias("value")))


def parse_profiles(profiles: DataFrame) -> DataFrame:
    """Parse stored JSON profiles into user feature columns."""
    parsed = from_json("value", schemas.to_ddl(schemas.USER_FEATURES))
    return profiles.select(inline(array(parsed)))


@dataclass(frozen=True)
class RedisProfileStore:
    """Profile store sharded over Redis hashes ``user_features:<user_id % shards>``.

    Hash fields are user ids. ``connect`` is a client factory called in every task, so it must be
    picklable.
    """

    connect: Callable[[], Any]
    shards: int = 1_024

    def replace(self, profiles: DataFrame) -> None:
        staging_prefix = f"{PROFILES_KEY}-staging-{uuid.uuid4().hex}"
        client = self.connect()
        staging_to_live = {
            f"{staging_prefix}:{shard}": f"{PROFILES_KEY}:{shard}"
            for shard in range(self.shards)
        }
        try:
            profiles.foreachPartition(partial(self._stage, staging_prefix))
            transaction = client.pipeline(transaction=True)
            transaction.unlink(*staging_to_live.values())
            for staging_key in filter(client.exists, staging_to_live):
                transaction.rename(staging_key, staging_to_live[staging_key])
            transaction.execute()
        finally:
            client.unlink(*staging_to_live)

    def _stage(self, staging_prefix: str, profiles: Iterator[Row]) -> None:
        """Write one partition to the staging hashes. Idempotent, so task retries are safe."""
        pipeline = self.connect().pipeline(transaction=False)
        for row_count, (user_id, value) in enumerate(profiles, 1):
            pipeline.hset(
                f"{staging_prefix}:{user_id % self.shards}", str(user_id), value
            )
            if row_count % _WRITES_PER_REQUEST == 0:
                pipeline.execute()
        pipeline.execute()


@dataclass(frozen=True)
class FileProfileStore:
    """Parquet profile store that serves the latest numbered version in ``<path>/user_features``."""

    spark: SparkSession
    path: str

    def replace(self, profiles: DataFrame) -> None:
        self._versions.supersede(profiles)

    def profiles(self) -> DataFrame:
        """Return the current ``user_id, value`` rows (empty before the first write)."""
        return self._versions.read(schemas.to_ddl(_PROFILE_SCHEMA))

    @cached_property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}/{PROFILES_KEY}")
