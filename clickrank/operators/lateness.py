"""Late data and device clock skew in the click topic, and their impact on window counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    percentile_approx,
    struct,
    try_add,
    try_subtract,
    when,
)

from clickrank.functions.instants import (
    HOUR_MS,
    SECOND_MS,
    WINDOW_MS,
    millis_to_timestamp,
    timestamp_to_millis,
    window_end,
    window_floor,
)
from clickrank.operators.messages import LOG_POSITION, decode_valid_clicks
from clickrank.operators.ordering import add_running_aggregate
from clickrank.operators.rows import filter_not_null
from clickrank.storage import materialize

_PERCENTILES = (50, 95, 99)


def audit_late_clicks(
    messages: DataFrame,
    watermark_delays_seconds: Sequence[int] = (0, 5, 60, 300, 3600),
    size_ms: int = WINDOW_MS,
    offsets_per_slice: int = 100_000,
) -> DataFrame:
    """Count clicks that arrived after their window closed, per partition and watermark delay."""
    clicks = decode_valid_clicks(messages, "product_id", "event_ts_ms")
    with_running_max = add_running_aggregate(
        materialize(clicks.select(*LOG_POSITION, "event_ts_ms")),
        "newest_before",
        F.max,
        "event_ts_ms",
        keys=["log_partition"],
        order=["log_offset"],
        span=offsets_per_slice,
    )
    max_event_ms = col("newest_before")
    end = window_end("event_ts_ms", size_ms)
    lateness_stats = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            count("*").alias("click_count"),
            count_if(max_event_ms >= try_add(end, lit(seconds * SECOND_MS))).alias(
                "late_clicks"
            ),
        )
        for seconds in watermark_delays_seconds
    ]
    return (
        with_running_max.groupBy("log_partition")
        .agg(array(*lateness_stats).alias("outcomes"))
        .select("log_partition", inline("outcomes"))
        .withColumn("late_share", col("late_clicks") / col("click_count"))
    )


def correct_future_timestamps(clicks: DataFrame, max_lead_ms: int) -> DataFrame:
    """Reset a decoded click's event time to its arrival time if over ``max_lead_ms`` ahead of it."""
    arrival_ms = timestamp_to_millis("arrival_ts")
    event_ms = col("event_ts_ms")
    corrected_ms = when(event_ms > arrival_ms + max_lead_ms, arrival_ms).otherwise(
        event_ms
    )
    return clicks.withColumn("event_ts_ms", corrected_ms)


def compare_clocks(messages: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Return the products and windows whose event-time and arrival-time counts differ."""
    window_starts = create_map(
        lit(False),
        window_floor("event_ts_ms", size_ms),
        lit(True),
        window_floor(timestamp_to_millis("arrival_ts"), size_ms),
    )
    windowed_clicks = decode_valid_clicks(
        messages, "product_id", optional=["event_ts_ms"]
    ).select(
        "product_id", explode(window_starts).alias("by_arrival", "window_start_ms")
    )
    return (
        filter_not_null(windowed_clicks, "window_start_ms")
        .groupBy("product_id", "window_start_ms")
        .agg(
            count_if(~col("by_arrival")).alias("event_count"),
            count_if("by_arrival").alias("arrival_count"),
        )
        .withColumn("difference", col("arrival_count") - col("event_count"))
        .filter("difference != 0")
    )


def compute_delay_quantiles(messages: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Compute hourly click-to-arrival delay percentiles with relative rank error ``1 / accuracy``.

    Delays that overflow are clamped to the 64-bit range.
    """
    arrival_ms = timestamp_to_millis("arrival_ts")
    overflow_bound = when(col("event_ts_ms") < 0, 2**63 - 1).otherwise(-(2**63))
    delay = coalesce(try_subtract(arrival_ms, "event_ts_ms"), overflow_bound)
    quantiles = percentile_approx(delay, [p / 100 for p in _PERCENTILES], accuracy)
    return (
        decode_valid_clicks(messages, "event_ts_ms")
        .groupBy(
            millis_to_timestamp(window_floor(arrival_ms, HOUR_MS)).alias("hour_start")
        )
        .agg(
            count("*").alias("message_count"),
            *[
                quantiles[index].alias(f"p{p}_ms")
                for index, p in enumerate(_PERCENTILES)
            ],
        )
    )
