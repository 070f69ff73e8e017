"""Streaming jobs that aggregate the click topic into the count log. Run only one per log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from clickrank.functions.instants import WINDOW_MS, to_epoch_millis
from clickrank.operators.lateness import correct_future_timestamps
from clickrank.operators.messages import decode_clicks, encode_counts, is_ok
from clickrank.sources.topics import Topic
from clickrank.streaming import windows
from clickrank.streaming.clock import WATERMARK_DELAY_MS
from clickrank.streaming.runner import StreamOptions, for_each_batch, validate_messages


def count_by_event_time(
    clicks: Topic,
    count_log: Topic,
    options: StreamOptions,
    size_ms: int = WINDOW_MS,
    allowance_ms: int = WATERMARK_DELAY_MS,
    max_lead_ms: int | None = None,
) -> StreamingQuery:
    """Start counting clicks by device event time. Windows close as clicks advance the watermark.

    A single device whose clock is a day fast would close a day of windows prematurely. If
    ``max_lead_ms`` is set, clicks dated more than that after their arrival use the arrival time.
    """
    valid_clicks = read_valid_clicks(clicks, options, "product_id", "event_ts_ms")
    if max_lead_ms is not None:
        valid_clicks = correct_future_timestamps(valid_clicks, max_lead_ms)
    return _publish_counts(
        windows.tumbling_counts(valid_clicks, size_ms, allowance_ms), count_log, options
    )


def count_by_arrival_time(
    clicks: Topic,
    count_log: Topic,
    options: StreamOptions,
    size_ms: int = WINDOW_MS,
    allowance_ms: int = WATERMARK_DELAY_MS,
    now_ms: int | None = None,
) -> StreamingQuery:
    """Start counting clicks by broker arrival time. Windows close on wall-clock time.

    ``allowance_ms`` covers the delay between a message being timestamped and becoming readable. To
    replay an archive, set ``now_ms`` to the time up to which it has been published.
    """
    now = current_timestamp() if now_ms is None else timestamp_millis(lit(now_ms))
    valid_clicks = read_valid_clicks(clicks, options, "product_id")
    counts = windows.arrival_counts(
        valid_clicks, col("arrival_ts"), now, size_ms, allowance_ms
    )
    return _publish_counts(counts, count_log, options)


def count_by_wall_clock(
    clicks: Topic, count_log: Topic, options: StreamOptions, size_ms: int = WINDOW_MS
) -> StreamingQuery:
    """Start counting clicks by processing time, so no click is ever late."""
    now = current_timestamp()
    valid_clicks = read_valid_clicks(clicks, options, "product_id")
    return _publish_counts(
        windows.arrival_counts(valid_clicks, now, now, size_ms, 0), count_log, options
    )


def has_flushed(query: StreamingQuery, size_ms: int = WINDOW_MS) -> bool:
    """Return whether :func:`count_by_wall_clock` has emitted windows for all clicks read so far."""
    batches = query.recentProgress
    if not batches:
        return False

    def get_window_index(iso_timestamp: str) -> int:
        return to_epoch_millis(datetime.fromisoformat(iso_timestamp)) // size_ms

    first_open_window = get_window_index(batches[-1].eventTime["watermark"])
    non_empty_batches = [batch for batch in batches if batch.sources[0].numInputRows]
    return all(
        get_window_index(batch.eventTime["max"]) < first_open_window
        for batch in non_empty_batches
    )


def read_valid_clicks(
    topic: Topic, options: StreamOptions, *required: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Stream the clicks that have all required fields; other messages are counted as skipped.

    Messages are decoded with the six-field click schema, pruned to the requested fields.
    """
    messages = topic.read_stream(options.checkpoint, options.start)
    decoded = decode_clicks(messages, [*required, *optional], required)
    return validate_messages(decoded, options.strict).filter(is_ok())


def _publish_counts(
    counts: DataFrame, count_log: Topic, options: StreamOptions
) -> StreamingQuery:
    count_log.prepare()
    return for_each_batch(encode_counts(counts), count_log.publish, options)
