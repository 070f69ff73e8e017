"""Tests for streaming queries that update tables, with restarts between input batches.

The malformed messages and lines are synthetic test data.
"""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, struct

from clickrank import schemas
from clickrank.sinks.tables import AppendTable
from clickrank.sources.files import read_file_stream
from clickrank.streaming import ingest, journeys, rankings, totals, windows
from clickrank.streaming.runner import append_to_parquet, monitor_query
from tests import support
from tests.support import (
    W0,
    W1,
    W2,
    W3,
    at,
    click,
    count,
    frame,
    order,
    rows,
    send_messages,
    write_csv,
)

HALF_HOUR_MS = 1_800_000


class IncrementalSource:
    """A Parquet streaming source that tests write to one batch at a time."""

    def __init__(self, spark, folder: Path, schema: schemas.Schema):
        folder.mkdir()
        self.stream = read_file_stream(spark, str(folder), "parquet", schema)
        self.deliver = lambda *records: support.deliver(folder, schema, records)


@pytest.fixture
def clicks(spark, tmp_path) -> IncrementalSource:
    return IncrementalSource(spark, tmp_path / "click-feed", schemas.CLICK)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def delete_last_commit(options) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(options.checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def get_removed_state_row_counts(query) -> list[int]:
    """Return removed row counts per stateful operator in the final micro-batch, last operator first."""
    return [operator.numRowsRemoved for operator in query.lastProgress.stateOperators]


def test_ingest_deduplicates_events_and_quarantines_invalid_messages(
    spark, click_topic, warehouse, options, output
):
    warehouse.clicks.replace(
        frame(spark, schemas.CLICK, [click(1, W0, event_id="old")] * 2)
    )
    quarantine = AppendTable(spark, output, ingest.QUARANTINE_SCHEMA)
    start_ingest = partial(
        ingest.ingest_clicks, click_topic, warehouse.clicks, quarantine, options
    )
    messages = [
        click(2, W0, event_id="old"),
        click(3, W0, event_id="new"),
        "oops",
        click(4, W0),
    ]
    send_messages(click_topic, *messages)
    monitor_query(start_ingest())
    delete_last_commit(options)
    send_messages(
        click_topic,
        click(5, W0, event_id="new"),
        click(6, W0, event_id="NEW"),
        partition=1,
    )
    monitor_query(start_ingest())
    expected_clicks = [("NEW", 6), ("new", 3), ("old", 1), ("old", 1)]
    assert rows(warehouse.clicks.read(), "event_id", "product_id") == expected_clicks
    expected_quarantined = [(2, "invalid_json"), (3, "no_event_id")]
    assert rows(quarantine.read(), "log_offset", "reason") == expected_quarantined


def test_ingest_reads_stored_ids_once_and_deduplicates_without_expiry(
    spark, click_topic, warehouse, options, output
):
    def ingest_and_count_input_rows(*event_ids: str) -> int:
        send_messages(
            click_topic, *(click(2, W3, event_id=event_id) for event_id in event_ids)
        )
        quarantine = AppendTable(spark, output, ingest.QUARANTINE_SCHEMA)
        query = ingest.ingest_clicks(click_topic, warehouse.clicks, quarantine, options)
        monitor_query(query)
        return sum(batch.numInputRows for batch in query.recentProgress)

    history = [
        click(1, None if n % 2 else n, event_id=f"old {n}") for n in range(1_000)
    ]
    warehouse.clicks.replace(frame(spark, schemas.CLICK, history))
    assert ingest_and_count_input_rows("first") > 1_000
    warehouse.clicks.append(
        frame(spark, schemas.CLICK, [click(1, W0, event_id="by another job")])
    )
    assert (
        ingest_and_count_input_rows(
            "old 0", "old 1", "by another job", "first", "second"
        )
        < 20
    )
    inserted_df = warehouse.clicks.read().filter("product_id = 2")
    assert rows(inserted_df, "event_id") == [("first",), ("second",)]


def test_stale_or_empty_batch_does_not_roll_back_ranking(
    spark, count_log, warehouse, store, options
):
    order_records = []

    def refresh_ranking() -> list[tuple]:
        load_orders = partial(frame, spark, schemas.ORDER, order_records)
        mart = warehouse.top_products
        monitor_query(
            rankings.start_recommendation_refresh(
                count_log, load_orders, mart, store, options
            )
        )
        assert store.entries().count() == mart.read().count() + 1
        return rows(mart.read(), "product_id", "click_count", "total_orders")

    send_messages(count_log, count(1, W1, 5), count(2, W1, 1), first_offset=10)
    assert refresh_ranking() == [(1, 5, 0), (2, 1, 0)]
    delete_last_commit(options)
    send_messages(count_log, count(1, W1, 99), count(3, W0, 99), first_offset=0)
    send_messages(count_log, count(2, W1, 2), first_offset=20)
    assert refresh_ranking() == [(1, 5, 0), (2, 2, 0)]
    order_records.append(order(2, quantity=7))
    assert refresh_ranking() == [(1, 5, 0), (2, 2, 7)]
    send_messages(count_log, count(4, W2, 1), first_offset=30)
    assert refresh_ranking() == [(4, 1, 0)]


def test_each_window_is_ranked_once(spark, clicks, options, output):
    history = AppendTable(spark, output, schemas.WINDOW_RANKING)
    load_orders = partial(frame, spark, schemas.ORDER, [order(2, quantity=9)])
    clicks.deliver(click(1, W0), click(2, W0), click(1, W1 + 5_000))
    monitor_query(
        rankings.rank_closed_windows(clicks.stream, load_orders, history, options)
    )
    delete_last_commit(options)
    clicks.deliver(click(3, W0), click(1, W1), click(1, W3))
    monitor_query(
        rankings.rank_closed_windows(clicks.stream, load_orders, history, options)
    )
    ranked_rows = rows(
        history.read(), "window_end_ms", "rank_no", "product_id", "click_count"
    )
    assert ranked_rows == [(W1, 1, 2, 1), (W1, 2, 1, 1), (W2, 1, 1, 2)]


def test_popularity_includes_late_clicks_and_counts_replayed_batch_once(
    spark, clicks, options, output
):
    table = totals.popularity_table(spark, output)
    clicks.deliver(click(1, W2), click(2, W1), click(None, W1))
    monitor_query(totals.track_popularity(clicks.stream, table, options))
    delete_last_commit(options)
    clicks.deliver(click(1, W0), click(1, None))
    monitor_query(totals.track_popularity(clicks.stream, table, options))
    assert rows(table.read()) == [(1, 2, at(W0), at(W2)), (2, 1, at(W1), at(W1))]


def test_single_click_batch_writes_one_product_row(spark, clicks, options, output):
    table = totals.popularity_table(spark, output)
    files = []
    for batch in ([click(product, W0) for product in range(1_000)], [click(7, W1)]):
        clicks.deliver(*batch)
        monitor_query(totals.track_popularity(clicks.stream, table, options))
        files.append(set(table.read().inputFiles()))
    assert files[0] < files[1] and spark.read.parquet(*files[1] - files[0]).count() == 1
    assert rows(table.read().filter("click_count > 1")) == [(7, 2, at(W0), at(W1))]


def test_each_order_file_is_aggregated_once(spark, tmp_path, options, output):
    table = totals.order_totals_table(spark, output)
    history_df = frame(spark, schemas.ORDER, [order(1, 2, 10.0), order(None)])
    files = write_csv(
        tmp_path / "orders", "a.csv", "product_id,quantity,price", "1,1,5", "oops"
    )
    monitor_query(totals.track_order_totals(files, history_df, table, options))
    delete_last_commit(options)
    write_csv(
        tmp_path / "orders", "b.csv", "price,quantity,product_id", "2,-1,1", ",,2"
    )
    monitor_query(totals.track_order_totals(files, history_df, table, options))
    assert rows(table.read()) == [(1, 3, 2, 23.0), (2, 1, 0, 0.0)]


def test_events_are_deduplicated_across_restarts(spark, clicks, options, output):
    retried_click = click(1, W0, event_id="a")
    click_without_id = click(1, W0)
    for batch in (
        [retried_click, click_without_id],
        [retried_click, click_without_id, click(1, W2, event_id="a")],
    ):
        clicks.deliver(*batch)
        query = append_to_parquet(
            windows.deduplicated_counts(clicks.stream), output, options
        )
        monitor_query(query)
    assert rows(spark.read.parquet(output)) == [(1, W0, W1, 3)]
    assert get_removed_state_row_counts(query) == [1, 2]


def test_late_event_is_counted_in_open_sliding_windows(spark, clicks, options, output):
    for max_event_ms in (W0 + 125_000, W3):
        clicks.deliver(click(1, W0), click(2, max_event_ms))
        monitor_query(
            append_to_parquet(windows.sliding_counts(clicks.stream), output, options)
        )
    counts_df = spark.read.parquet(output).filter("product_id = 1")
    window_starts = range(W0 - 240_000, W0 + 1, 60_000)
    assert rows(counts_df, "window_start_ms", "click_count") == list(
        zip(window_starts, [1, 1, 2, 2, 2])
    )


def test_open_session_continues_after_restart(spark, clicks, options, output):
    def process_batch(*records) -> list[tuple]:
        clicks.deliver(*records)
        monitor_query(journeys.write_sessions(clicks.stream, output, options))
        return rows(
            spark.read.schema(schemas.to_ddl(journeys.SESSION_SCHEMA)).parquet(output)
        )

    last_ms = W0 + HALF_HOUR_MS
    assert process_batch(click(7, W0, user_id=1), click(None, W0, user_id=1)) == []
    assert (
        process_batch(
            click(3, last_ms, user_id=1),
            click(1, last_ms + HALF_HOUR_MS + 4_999, user_id=2),
        )
        == []
    )
    assert process_batch(click(1, last_ms + HALF_HOUR_MS + 5_000, user_id=2)) == [
        (1, W0, last_ms, 3, (3, 7))
    ]


def test_clicks_and_orders_match_regardless_of_arrival_order(
    spark, clicks, tmp_path, options, output
):
    orders = IncrementalSource(spark, tmp_path / "order-feed", schemas.ORDER)

    def run_join() -> list[int]:
        query = journeys.write_matches(clicks.stream, orders.stream, output, options)
        monitor_query(query)
        return get_removed_state_row_counts(query)

    click_burst = [click(1, W0 + offset_ms, user_id=1) for offset_ms in range(20)]
    clicks.deliver(*click_burst)
    orders.deliver(order(2, user_id=2, order_ms=W1))
    run_join()
    clicks.deliver(click(2, W1, user_id=2), click(2, W1 + 1, user_id=2))
    orders.deliver(order(1, user_id=1, order_ms=W0 + HALF_HOUR_MS + 1))
    run_join()
    expected_matches = [(1, W0 + offset_ms) for offset_ms in range(1, 20)] + [(2, W1)]
    assert (
        rows(spark.read.parquet(output), "user_id", "event_ts_ms") == expected_matches
    )

    clicks.deliver(click(9, W3 + HALF_HOUR_MS, user_id=9))
    orders.deliver(order(8, user_id=8, order_ms=W3 + HALF_HOUR_MS))
    (evicted_count,) = run_join()
    assert evicted_count > len(click_burst) + 4


def test_hot_join_key_on_either_side_is_spread_across_partitions(
    spark, clicks, tmp_path, options, output
):
    orders = IncrementalSource(spark, tmp_path / "order-feed", schemas.ORDER)
    for rows_per_key in (1, 400):
        clicks.deliver(*(click(1, W0 + n, user_id=1) for n in range(rows_per_key)))
        orders.deliver(
            *(order(2, user_id=2, order_ms=W0, order_id=n) for n in range(rows_per_key))
        )
        monitor_query(
            journeys.write_matches(clicks.stream, orders.stream, output, options)
        )
    for side in ("left", "right"):
        state_df = spark.read.format("statestore").load(
            options.checkpoint, joinSide=side
        )
        assert (
            max(size for (size,) in rows(state_df.groupBy("key").count(), "count"))
            < 250
        )
        assert state_df.select("partition_id").distinct().count() > 3


def test_backlog_uses_far_fewer_state_entries_than_input_rows(
    spark, clicks, tmp_path, options, output
):
    orders = IncrementalSource(spark, tmp_path / "order-feed", schemas.ORDER)
    users, buyers = range(10_000), range(0, 10_000, 5)
    clicks.deliver(*(click(1, W0 + user, user_id=user) for user in users))
    orders.deliver(*(order(1, user_id=user, order_ms=W1) for user in buyers))
    query = journeys.write_matches(clicks.stream, orders.stream, output, options)
    monitor_query(query)
    assert rows(spark.read.parquet(output), "user_id") == [(user,) for user in buyers]
    state_update_count = sum(
        batch.stateOperators[0].numRowsUpdated for batch in query.recentProgress
    )
    assert state_update_count < len(users) / 5


def test_matches_are_emitted_exactly_once_across_time_buckets_and_crashes(
    spark, clicks, tmp_path, options, output
):
    orders = IncrementalSource(spark, tmp_path / "order-feed", schemas.ORDER)
    times = [
        W0 + step * 300_000 + offset_ms
        for step in range(24)
        for offset_ms in (-1, 0, 0, 1)
    ]
    for click_times, order_times in [
        (times[:50], times[:10]),
        (times[50:60], times[10:80]),
        (times[60:], times[80:]),
    ]:
        clicks.deliver(*(click(1, ms, user_id=1) for ms in click_times))
        orders.deliver(
            *(order(1, user_id=1, order_ms=ms, order_id=ms) for ms in order_times)
        )
        monitor_query(
            journeys.write_matches(clicks.stream, orders.stream, output, options)
        )
        delete_last_commit(options)
    expected = [
        (click_ms, order_ms)
        for click_ms in times
        for order_ms in times
        if 0 <= order_ms - click_ms <= HALF_HOUR_MS
    ]
    assert rows(spark.read.parquet(output), "event_ts_ms", "order_id") == sorted(
        expected
    )


def test_join_keys_with_hash_collision_do_not_match(spark):
    keys_df = spark.range(300_000).selectExpr(
        "id AS user_id", "id % 1000 AS product_id"
    )
    collected_keys = collect_list(struct(*keys_df.columns)).alias("alike")
    keys_by_hash_df = keys_df.groupBy(F.hash(*keys_df.columns)).agg(collected_keys)
    order_key, colliding_key = keys_by_hash_df.filter("size(alike) = 2").first().alike
    click_records = [
        click(key.product_id, W0, user_id=key.user_id)
        for key in (order_key, colliding_key)
    ]
    order_records = [
        order(order_key.product_id, user_id=order_key.user_id, order_ms=W0)
    ]
    join_inputs = frame(spark, schemas.CLICK, click_records), frame(
        spark, schemas.ORDER, order_records
    )
    assert rows(
        journeys.join_clicks_to_orders(*join_inputs), "user_id", "product_id"
    ) == [tuple(order_key)]
