"""Tests for streaming counts across micro-batches and restarts. Invalid messages are synthetic."""

import time
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import greatest, lit, now, reflect, unix_millis

from clickrank.functions.instants import DAY_MS, to_epoch_millis
from clickrank.operators.messages import decode_counts
from clickrank.plans import streams
from clickrank.plans.sandbox import create_stream_options
from clickrank.plans.streams_sql import ARRIVAL_WINDOW_COUNTS
from clickrank.streaming import counters
from clickrank.streaming.runner import StreamReport, monitor_query
from tests.support import (
    W0,
    W1,
    W2,
    W3,
    at,
    click,
    messages,
    rows,
    run_sql,
    send_messages,
    write_shop_tables,
)


def read_logged_counts(count_log) -> list[tuple]:
    return rows(
        decode_counts(count_log.read()), "window_start_ms", "product_id", "click_count"
    )


def test_window_closes_after_five_second_watermark_delay_and_never_reopens(
    click_topic, count_log, options, tmp_path
):
    def run_batch(*payloads) -> StreamReport:
        send_messages(click_topic, *payloads)
        return monitor_query(
            counters.count_by_event_time(click_topic, count_log, options)
        )

    report = run_batch(
        click(35, W0), click(0, W1 - 1), click(35, W1), click(9, W1 + 4_999), "oops"
    )
    assert (report, read_logged_counts(count_log)) == (
        StreamReport(5, skipped_messages=1),
        [],
    )

    run_batch(click(35, W0), click(9, W1 + 5_000))
    assert read_logged_counts(count_log) == [(W0, 0, 1), (W0, 35, 2)]

    assert run_batch(click(35, W0), click(6, W2 + 5_000)) == StreamReport(
        2, late_groups=1
    )
    assert read_logged_counts(count_log) == [
        (W0, 0, 1),
        (W0, 35, 2),
        (W1, 9, 2),
        (W1, 35, 1),
    ]
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()


@pytest.mark.parametrize("written_before_the_crash", [False, True])
def test_counts_are_written_exactly_once_after_sink_failure(
    click_topic, count_log, options, written_before_the_crash
):
    def fail_after_first_batch(batch_df, token):
        is_first_batch = token.endswith("-0")
        if is_first_batch or written_before_the_crash:
            count_log.publish(batch_df, token)
        if not is_first_batch:
            raise ConnectionError

    send_messages(click_topic, click(1, W0), click(2, W2))
    failing_sink = Mock(publish=fail_after_first_batch)
    with pytest.raises(StreamingQueryException):
        monitor_query(counters.count_by_event_time(click_topic, failing_sink, options))
    send_messages(click_topic, click(2, W2), click(3, W3 + 5_000))
    monitor_query(counters.count_by_event_time(click_topic, count_log, options))
    assert read_logged_counts(count_log) == [(W0, 1, 1), (W2, 2, 2)]


def test_strict_mode_reports_invalid_message_partition_and_offset(
    click_topic, count_log, options
):
    send_messages(click_topic, click(1, W0), click(None, W0), click(1, W3), partition=4)
    with pytest.raises(
        StreamingQueryException, match="incomplete. in partition 4 at offset 1"
    ):
        monitor_query(
            counters.count_by_event_time(
                click_topic, count_log, replace(options, strict=True)
            )
        )
    assert read_logged_counts(count_log) == []


def test_start_latest_skips_backlog_but_reads_messages_sent_during_downtime(
    click_topic, count_log, options
):
    latest_options = replace(options, start="latest")
    send_messages(click_topic, click(1, W0))
    monitor_query(counters.count_by_event_time(click_topic, count_log, latest_options))
    send_messages(
        click_topic, click(2, W0), click(3, W2), arrival_ms=time.time_ns() // 10**6
    )
    monitor_query(counters.count_by_event_time(click_topic, count_log, latest_options))
    assert read_logged_counts(count_log) == [(W0, 2, 1)]


def test_max_lead_prevents_clock_skew_from_closing_windows(
    click_topic, count_log, options
):
    for product, event_ms, arrival_ms in (
        (1, W0 + DAY_MS, W0),
        (2, W1, W1),
        (3, W3, W3),
    ):
        send_messages(click_topic, click(product, event_ms), arrival_ms=arrival_ms)
        monitor_query(
            counters.count_by_event_time(
                click_topic, count_log, options, max_lead_ms=5_000
            )
        )
    assert read_logged_counts(count_log) == [(W0, 1, 1), (W1, 2, 1)]


def test_arrival_windows_close_on_wall_clock_and_survive_restarts(
    click_topic, count_log, options
):
    def run_at(now_ms: int) -> list[tuple]:
        monitor_query(
            counters.count_by_arrival_time(
                click_topic, count_log, options, now_ms=now_ms
            )
        )
        return read_logged_counts(count_log)

    send_messages(
        click_topic, click(1, W3), {"product_id": 0}, click(None, W0), arrival_ms=W1 - 1
    )
    send_messages(click_topic, click(1, W0), arrival_ms=W1)
    assert run_at(W1 + 5_000) == [(W0, 0, 1), (W0, 1, 1)]
    send_messages(click_topic, click(1, W0), arrival_ms=W1 + 9_000)
    assert run_at(W2) == [(W0, 0, 1), (W0, 1, 1)]
    assert run_at(W3) == [(W0, 0, 1), (W0, 1, 1), (W1, 1, 2)]


def test_running_query_flushes_last_window_when_source_is_idle(
    click_topic, count_log, options
):
    live_options = replace(options, period_seconds=0.2, start=at(W0).isoformat())
    arrival_ms = time.time_ns() // 10**6 + 4_000
    send_messages(click_topic, click(1, None), arrival_ms=arrival_ms)
    query = counters.count_by_arrival_time(
        click_topic, count_log, live_options, 1_000, allowance_ms=0
    )
    deadline = time.monotonic() + 120
    monitor_query(
        query,
        lambda: bool(read_logged_counts(count_log)) or time.monotonic() > deadline,
        poll_seconds=0.5,
    )
    assert read_logged_counts(count_log) == [(arrival_ms // 1_000 * 1_000, 1, 1)]


@pytest.mark.parametrize("shop", ["odd", "empty"])
def test_wall_clock_count_flushes_every_click(spark, shops, shop):
    started_ms = time.time_ns() // 10**6
    counts = streams.stream_idle_window_flush(spark, shops[shop])
    totals_sql = f"SELECT product_id, sum(click_count) FROM ({ARRIVAL_WINDOW_COUNTS}) GROUP BY ALL"
    expected = rows(run_sql(totals_sql, shops[shop]))
    assert rows(counts.groupBy("product_id").sum("click_count")) == expected
    for (end_ms,) in rows(counts, "window_end_ms"):
        assert started_ms < end_ms <= time.time_ns() // 10**6


def test_plans_use_rocksdb_state_store_even_for_small_inputs(
    spark, click_topic, count_log
):
    options = create_stream_options(spark)
    send_messages(click_topic, click(1, W0))
    monitor_query(counters.count_by_event_time(click_topic, count_log, options))
    offset_log = spark.read.text(f"{options.checkpoint}/offsets/0", wholetext=True)
    assert "RocksDB" in offset_log.first().value


def test_pre_epoch_windows_close_normally(click_topic, count_log, options):
    send_messages(click_topic, click(1, -900_000), click(2, -1), click(3, 6_000))
    monitor_query(counters.count_by_event_time(click_topic, count_log, options))
    assert read_logged_counts(count_log) == [(-900_000, 1, 1), (-300_000, 2, 1)]


def test_clock_skew_guard_keeps_clicks_otherwise_dropped_as_late(spark, tmp_path):
    restart_ms = to_epoch_millis(streams.RESTART_TIME)
    sent = messages([click(1, restart_ms + DAY_MS)], arrival_ms=restart_ms - 1)
    sent += messages(
        [click(2, restart_ms), click(3, restart_ms + 900_000)],
        1,
        arrival_ms=restart_ms + 900_000,
    )
    data_dir = write_shop_tables(tmp_path, click_messages=sent)
    assert rows(streams.stream_late_click_drop(spark, data_dir)) == []
    assert rows(
        streams.stream_guarded_window_counts(spark, data_dir), "product_id"
    ) == [(1,), (2,)]


def test_no_data_loss_when_publish_latency_exceeds_allowed_lateness(
    spark, click_topic, count_log, options
):
    def count_until(now_ms: int) -> None:
        monitor_query(
            counters.count_by_arrival_time(
                click_topic, count_log, options, 100, 0, now_ms
            )
        )

    # Advance the query's clock to a time when the publish below is still in progress.
    mid_publish_ms = time.time_ns() // 10**6 + 8_000
    count_until(mid_publish_ms)
    sleep_ms = greatest(mid_publish_ms + 1 - unix_millis(now()), lit(0))
    sleep_filter = reflect(lit("java.lang.Thread"), lit("sleep"), sleep_ms).isNotNull()
    payload = lit('{"product_id": 1}').alias("payload")
    click_topic.publish(spark.range(1).filter(sleep_filter).select(payload))
    count_until(mid_publish_ms + DAY_MS)
    assert [row[1:] for row in read_logged_counts(count_log)] == [(1, 1)]
