"""End-to-end refresh tests, from a small count log and order file to the mart and serving keys."""

import json
from datetime import UTC, datetime, timedelta
from unittest.mock import Mock, call

import pytest

from clickrank import schemas
from clickrank.errors import BadInputError
from clickrank.functions.scoring import ScoreWeights
from clickrank.jobs.refresh import refresh_recommendations
from clickrank.operators.ranking import RankingConfig
from clickrank.sinks.serving import HASH_KEY, LIST_KEY, RedisStore, parse_entries
from tests.support import W0, W1, W3, count, rows, send_messages, write_csv

ORDER_CSV_LINES = [
    "product_id,quantity,price",
    "1,2,10",
    "1,7,20",
    "2,2,5.5",
    "3,4,",
    "4,,8",
    "9,50,1",
]

COUNT_PAYLOADS = [
    count(9, W0, 99),
    count(7, W1, 1),
    count(1, W1, 1),
    count(2, W1, 4),
    count(4, W1, 2),
    "[1,2]",
    count(7, W1, 2),
    count(8, W1, None),
    count(3, W1, 1),
    count(1, W0, 50),
]

WINDOW_BOUNDS = ("2024-03-09T16:05:00+00:00", "2024-03-09T16:10:00+00:00")

# Product 9, the best seller, has no clicks in the window. The scores of 2 and 1 differ only by
# floating-point error, and 7 wins the tie with 4 because it was logged first.
EXPECTED_RANKING = [
    (2, 4, 2, 11.0, 3.4, *WINDOW_BOUNDS),
    (1, 1, 9, 160.0, 3.3999999999999995, *WINDOW_BOUNDS),
    (3, 1, 4, 0.0, 1.9, *WINDOW_BOUNDS),
    (7, 2, 0, 0.0, 1.4, *WINDOW_BOUNDS),
    (4, 2, 0, 0.0, 1.4, *WINDOW_BOUNDS),
]


@pytest.fixture
def refresh(count_log, tmp_path, warehouse, store):
    orders_dir = write_csv(tmp_path / "orders", "orders.csv", *ORDER_CSV_LINES)

    def run_refresh(serving_store=store, **kwargs):
        return refresh_recommendations(
            count_log, orders_dir, warehouse, serving_store, **kwargs
        )

    return run_refresh


def listed(store) -> list[tuple]:
    list_entries_df = parse_entries(store.entries()).filter(f"store_key = '{LIST_KEY}'")
    return [
        row[1:] for row in rows(list_entries_df, "list_position", *schemas.RANKED_ITEM)
    ]


def read_mart_rows(warehouse) -> list[tuple]:
    return rows(warehouse.top_products.read(), *schemas.RANKED_ITEM)


def test_mart_and_serving_keys_contain_same_ranking(
    refresh, count_log, warehouse, store
):
    send_messages(count_log, *COUNT_PAYLOADS)
    assert refresh() == (2, 0)
    assert listed(store) == EXPECTED_RANKING
    assert read_mart_rows(warehouse) == sorted(EXPECTED_RANKING)
    after_expiry = datetime.now(UTC) + timedelta(seconds=601)
    assert rows(store.entries(after_expiry), "store_key", "hash_field") == [
        (HASH_KEY, product_id) for product_id in "12347"
    ]


def test_weights_and_top_k_are_configurable(refresh, count_log, store):
    send_messages(count_log, *COUNT_PAYLOADS)
    refresh(rule=RankingConfig(ScoreWeights(clicks=2, orders=0), k=2))
    assert [(item[0], item[4]) for item in listed(store)] == [(2, 8.0), (7, 4.0)]


def test_empty_latest_window_clears_mart_and_serving_keys_but_keeps_orders(
    refresh, count_log, tmp_path, warehouse, store
):
    send_messages(count_log, *COUNT_PAYLOADS)
    refresh()
    write_csv(tmp_path / "orders", "orders.csv", ORDER_CSV_LINES[0])
    send_messages(count_log, {"window_end_ms": W3}, first_offset=len(COUNT_PAYLOADS))
    refresh()
    assert warehouse.top_products.read().dtypes == list(schemas.MAIN_MART.items())
    assert read_mart_rows(warehouse) == rows(store.entries()) == []
    assert warehouse.orders.read().count() == len(ORDER_CSV_LINES) - 1


def test_missing_window_bounds_are_served_as_null(refresh, count_log, store):
    send_messages(count_log, {"product_id": "7", "click_count": 7.9})
    refresh()
    (_, hash_value), _ = rows(store.entries(), "store_key", "value")
    assert tuple(json.loads(hash_value).values()) == (7, 7, 0, 0.0, 0.7 * 7, None, None)


def test_strict_mode_fails_before_any_write(spark, refresh, count_log, warehouse):
    send_messages(count_log, *COUNT_PAYLOADS)
    with pytest.raises(BadInputError, match="2 count messages"):
        refresh(strict=True)
    assert not spark.catalog.databaseExists(warehouse.raw)


def test_rerun_recovers_from_serving_store_failure(
    refresh, count_log, warehouse, store
):
    send_messages(count_log, *COUNT_PAYLOADS)
    with pytest.raises(ConnectionError):
        refresh(serving_store=Mock(**{"replace.side_effect": ConnectionError}))
    assert read_mart_rows(warehouse) == sorted(EXPECTED_RANKING)
    refresh()
    assert (read_mart_rows(warehouse), listed(store)) == (
        sorted(EXPECTED_RANKING),
        EXPECTED_RANKING,
    )


def test_failed_publish_keeps_previous_serving_keys(refresh, count_log, store):
    send_messages(count_log, *COUNT_PAYLOADS)
    refresh()
    with pytest.raises(Exception, match="lost"):
        store.replace(store.entries().filter("assert_true(value = '', 'lost') IS NULL"))
    assert listed(store) == EXPECTED_RANKING


def test_redis_store_writes_both_keys_in_one_transaction(refresh, count_log):
    client = Mock()
    pipeline = client.pipeline.return_value
    refresh(serving_store=RedisStore(client))
    assert pipeline.mock_calls == [call.delete(HASH_KEY, LIST_KEY), call.execute()]

    client.reset_mock()
    send_messages(count_log, *COUNT_PAYLOADS)
    refresh(serving_store=RedisStore(client))
    client.pipeline.assert_called_once_with(transaction=True)
    assert [name for name, _, _ in pipeline.mock_calls] == [
        "delete",
        *["hset"] * 5,
        "set",
        "execute",
    ]
    items = [dict(zip(schemas.RANKED_ITEM, item)) for item in EXPECTED_RANKING]
    hash_entries = [
        (key, field, json.loads(value))
        for (key, field, value), _ in pipeline.hset.call_args_list
    ]
    assert hash_entries == [(HASH_KEY, str(item["product_id"]), item) for item in items]
    (key, value), set_kwargs = pipeline.set.call_args
    assert (key, json.loads(value), set_kwargs) == (LIST_KEY, items, {"ex": 600})
