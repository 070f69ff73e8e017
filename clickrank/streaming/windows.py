"""Windowed click counts. Each window is emitted once, when it closes, then evicted from state.

All queries pre-aggregate before the shuffle, so a hot product or a heavily duplicated event
reaches the state store as one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_add, when, window

from clickrank import schemas
from clickrank.functions.instants import (
    MINUTE_MS,
    WINDOW_MS,
    millis_to_timestamp,
    timestamp_to_millis,
    window_floor,
)
from clickrank.operators.clicks import filter_countable_clicks
from clickrank.operators.rows import filter_not_null, stack
from clickrank.streaming.clock import (
    WATERMARK_DELAY_MS,
    WATERMARK_COLUMN,
    MAX_TIMESTAMP_MS,
    format_duration,
    heartbeat_stream,
    with_watermark,
)


def tumbling_counts(
    clicks: DataFrame, size_ms: int = WINDOW_MS, allowance_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Count clicks per product and event-time window. Late clicks for closed windows are dropped."""
    counts = (
        _with_event_time_watermark(clicks, size_ms, allowance_ms)
        .groupBy(*_window_keys("event_ts_ms", size_ms))
        .agg(count("*").alias("click_count"))
    )
    return _with_window_bounds(counts, size_ms)


def deduplicated_counts(
    clicks: DataFrame, size_ms: int = WINDOW_MS, allowance_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Compute :func:`tumbling_counts`, deduplicating by event ID within each product and window.

    Clicks with a null event ID cannot be deduplicated, so they are all counted.
    """
    event_counts = (
        _with_event_time_watermark(clicks, size_ms, allowance_ms)
        .groupBy(*_window_keys("event_ts_ms", size_ms), "event_id")
        .count()
    )
    clicks_per_event = when(col("event_id").isNull(), col("count")).otherwise(1)
    counts = event_counts.groupBy("window", "window_start_ms", "product_id").agg(
        F.sum(clicks_per_event).alias("click_count")
    )
    return _with_window_bounds(counts, size_ms)


def sliding_counts(
    clicks: DataFrame,
    size_ms: int = WINDOW_MS,
    slide_ms: int = MINUTE_MS,
    allowance_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Compute each product's click count and last click time in windows sliding by ``slide_ms``."""
    counts = (
        _with_event_time_watermark(clicks, slide_ms, allowance_ms)
        .groupBy(
            window(
                WATERMARK_COLUMN, format_duration(size_ms), format_duration(slide_ms)
            ),
            "product_id",
        )
        .agg(
            count("*").alias("click_count"),
            millis_to_timestamp(F.max("event_ts_ms")).alias("last_click_ts"),
        )
        .withColumn(
            "window_start_ms",
            timestamp_to_millis("window.start") - _epoch_offset_ms(slide_ms),
        )
    )
    return _with_window_bounds(counts, size_ms, "last_click_ts")


def arrival_counts(
    clicks: DataFrame,
    arrival_ts: Column,
    now: Column,
    size_ms: int = WINDOW_MS,
    allowance_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Count clicks per product and ``arrival_ts`` window, closing windows on processing time.

    Each micro-batch reads all available data plus a heartbeat with timestamp ``now``, which
    advances the watermark. A window is therefore emitted on time even if no later click arrives.
    """
    arrivals = filter_not_null(clicks, "product_id").select(
        "product_id", arrival_ts.alias("arrival_ts")
    )
    with_heartbeats = stack(
        arrivals, heartbeat_stream(clicks).select(now.alias("arrival_ts"))
    )
    arrival_ms = timestamp_to_millis("arrival_ts")
    counts = (
        with_watermark(with_heartbeats, arrival_ms, allowance_ms)
        .groupBy(*_window_keys(arrival_ms, size_ms))
        .agg(count("product_id").alias("click_count"))
        # A product_id filter would be pushed below the watermark and drop the heartbeats it needs.
        .filter("click_count > 0")
    )
    return _with_window_bounds(counts, size_ms)


def _with_event_time_watermark(
    clicks: DataFrame, step_ms: int, allowance_ms: int
) -> DataFrame:
    return with_watermark(
        filter_countable_clicks(clicks),
        "event_ts_ms",
        allowance_ms,
        _epoch_offset_ms(step_ms),
    )


def _epoch_offset_ms(step_ms: int) -> int:
    """Return an event-time offset that supports pre-1970 timestamps and keeps windows aligned."""
    return MAX_TIMESTAMP_MS - MAX_TIMESTAMP_MS % step_ms


def _window_keys(timestamp_ms: Column | str, size_ms: int) -> list[Column]:
    return [
        window(WATERMARK_COLUMN, format_duration(size_ms)),
        window_floor(timestamp_ms, size_ms).alias("window_start_ms"),
        col("product_id"),
    ]


def _with_window_bounds(
    counts: DataFrame, size_ms: int, *extra_columns: str
) -> DataFrame:
    window_end_ms = try_add("window_start_ms", lit(size_ms))
    return counts.withColumn("window_end_ms", window_end_ms).select(
        *schemas.WINDOW_COUNT, *extra_columns
    )
