"""Test user profiles and retention cohorts against hand-computed results."""

import json
import uuid
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from clickrank import schemas
from clickrank.jobs.profiles import refresh_profiles
from clickrank.operators.shoppers import build_retention_cohorts, user_features
from clickrank.sinks.profiles import FileProfileStore, RedisProfileStore, parse_profiles
from tests.support import (
    W0,
    W1,
    assert_same_rows,
    at,
    click,
    frame,
    order,
    get_physical_plan,
    rows,
)

# 2024-03-04T00:00:00Z
MONDAY, WEEK = 1_709_510_400_000, 7 * 86_400_000


class FolderRedis:
    """Fake Redis client and pipeline, backed by a directory so Spark tasks can share state."""

    def __init__(self, folder: Path):
        self.folder = folder

    def pipeline(self, transaction: bool) -> "FolderRedis":
        return self

    def execute(self) -> None:
        pass

    def hset(self, key: str, field: str, value: str) -> None:
        (self.folder / key).mkdir(exist_ok=True)
        (self.folder / key / field).write_text(value)

    def exists(self, key: str) -> bool:
        return (self.folder / key).exists()

    def rename(self, key: str, new_key: str) -> None:
        (self.folder / key).rename(self.folder / new_key)

    def unlink(self, *keys: str) -> None:
        for key in filter(self.exists, keys):
            self.rename(key, f"unlinked-{uuid.uuid4().hex}")

    def fields(self) -> dict[tuple[str, str], str]:
        field_paths = self.folder.glob("user_features*/*")
        return {(path.parent.name, path.name): path.read_text() for path in field_paths}


def make_input_dfs(spark, clicks=(), orders=()):
    return frame(spark, schemas.CLICK, clicks), frame(spark, schemas.ORDER, orders)


def test_profile_counts_only_events_strictly_before_run_time(spark):
    clicks = [click(5, W0, 1), click(5, W0, 1), click(None, W1 - 1, 1), click(6, W1, 1)]
    clicks += [click(7, None, 1), click(7, W0), click(7, W1, 2), click(None, -5, 4)]
    orders = [
        order(5, 2, 3.0, 1, W0, order_id=10),
        order(6, 1, None, 1, W0 + 1, order_id=10),
        order(6, 1, 1.0, 1, W0 + 2),
        order(5, -1, 3.0, 1, W0 + 9, order_id=11),
        order(5, 9, 9.0, 1, W1, order_id=12),
        order(5, None, 9.0, 3, W0, order_id=13),
        {**order(5, 1, 2.0, 5, order_id=14), "order_ts": at(W1, -1)},
    ]
    features_df = user_features(
        *make_input_dfs(spark, clicks, orders), at(W1).replace(tzinfo=None)
    )
    assert features_df.dtypes == list(schemas.USER_FEATURES.items())
    assert rows(features_df) == [
        (1, 3, W1 - 1, (5,), 1, W0 + 2, 3, 4.0),
        (3, 0, None, (), 0, None, 0, 0.0),
        (4, 1, -5, (), 0, None, 0, 0.0),
        (5, 0, None, (), 1, W1 - 1, 1, 2.0),
    ]


def test_recent_products_are_ordered_by_last_click_and_limited_before_shuffle(spark):
    clicks = [click(product_id, W0, 1) for product_id in range(500)]
    clicks += [click(499, W0 + 1, 1), click(7, W0 + 2, 1), click(None, W0 + 3, 1)]
    features_df = user_features(*make_input_dfs(spark, clicks), at(W1))
    assert "Partial" in get_physical_plan(features_df).partition("WindowGroupLimit")[2]
    assert rows(features_df, "recent_products") == [((7, 499, 0, 1, 2, 3, 4, 5, 6, 8),)]


def test_publish_preserves_nulls_and_removes_stale_profiles(spark, warehouse, tmp_path):
    table = warehouse.user_features
    store = FileProfileStore(spark, str(tmp_path))
    input_dfs = make_input_dfs(spark, [click(5, W0, 1), click(6, W1, 2)])
    assert store.profiles().isEmpty()
    refresh_profiles(*input_dfs, table, store)
    assert rows(store.profiles(), "user_id") == [(1,), (2,)]

    for _ in range(2):
        refresh_profiles(
            *input_dfs, table, FileProfileStore(spark, str(tmp_path)), at(W1)
        )
        ((_, value),) = rows(store.profiles())
        assert json.loads(value) == dict(
            zip(schemas.USER_FEATURES, (1, 1, W0, [5], 0, None, 0, 0))
        )
    assert rows(parse_profiles(store.profiles())) == rows(table.read())

    refresh_profiles(*input_dfs, table, store, at(W0))
    assert store.profiles().isEmpty()


def test_redis_profiles_are_replaced_atomically(spark, tmp_path):
    store = RedisProfileStore(partial(FolderRedis, tmp_path), shards=2)
    redis = FolderRedis(tmp_path)
    store.replace(spark.range(-1, 1).select("id", lit("old")))
    old_entries = {("user_features:1", "-1"): "old", ("user_features:0", "0"): "old"}
    assert redis.fields() == old_entries

    failing_col = when(col("id") < 3, "new").otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        store.replace(spark.range(4, numPartitions=1).select("id", failing_col))
    assert redis.fields().items() >= old_entries.items()

    store.replace(spark.range(2, 3).select("id", lit("new")))
    live_entries = {
        key_field: value
        for key_field, value in redis.fields().items()
        if "staging" not in key_field[0]
    }
    assert live_entries == {("user_features:0", "2"): "new"}


def test_cohorts_start_at_midnight_on_monday_and_skip_weeks_without_purchases(spark):
    orders = [
        order(1, 2, 5.0, 1, MONDAY),
        order(1, 2, 5.0, 1, MONDAY),
        order(None, 1, 4.0, 2, MONDAY + WEEK - 1),
        order(1, 1, None, 2, MONDAY + WEEK),
        order(1, 1, 6.0, 1, MONDAY + 3 * WEEK),
        order(1, -1, 5.0, 3, MONDAY),
        order(1, 0, 5.0, 3, MONDAY),
        order(1, 1, 7.0, 3, MONDAY + WEEK),
        order(1, 1, 1.0, 4, -4 * 86_400_000),
        order(1, 1, 9.0, None, MONDAY),
        order(1, 1, 9.0, 5),
    ]
    assert_same_rows(
        rows(build_retention_cohorts(frame(spark, schemas.ORDER, orders))),
        [
            (date(1969, 12, 22), 0, 1, 1, 1.0, 1.0, 1.0),
            (date(2024, 3, 4), 0, 2, 2, 1.0, 24.0, 12.0),
            (date(2024, 3, 4), 1, 2, 1, 0.5, 0.0, 12.0),
            (date(2024, 3, 4), 3, 2, 1, 0.5, 6.0, 15.0),
            (date(2024, 3, 11), 0, 1, 1, 1.0, 7.0, 7.0),
        ],
    )
