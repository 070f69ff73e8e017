"""Queries over the count log, whose messages are upserts (last write wins), not increments.

Every function expects the log as returned by :func:`clickrank.operators.messages.decode_counts`.
Log order is ``log_partition``, then ``log_offset``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    try_subtract,
    unix_micros,
    when,
    zeroifnull,
)

from clickrank import schemas
from clickrank.functions.instants import WINDOW_MS, floor_div, timestamp_to_millis
from clickrank.operators.messages import LOG_POSITION, is_object, is_ok
from clickrank.operators.ordering import with_previous_row
from clickrank.operators.rows import filter_not_null

# Log position of a product's first message in its window, used to break ties between equal scores.
FIRST_SEEN_COLUMNS = ("first_partition", "first_offset")

DECODED_SCHEMA: schemas.Schema = {
    "log_partition": "bigint",
    "log_offset": "bigint",
    "arrival_ts": "timestamp",
    "status": "string",
    **schemas.WINDOW_COUNT,
}


class LogSummary(NamedTuple):
    """Metadata for the latest window, plus the number of invalid messages in the whole log."""

    window_start_ms: int | None
    window_end_ms: int | None
    first_arrival_us: int | None
    has_counts: bool
    skipped_messages: int


def reported_window_end() -> Column:
    """Return a message's window end, defaulting to 0 if it is missing."""
    return zeroifnull("window_end_ms")


def summarize_log(log: DataFrame) -> LogSummary:
    """Find the latest window with a single-pass global aggregation.

    Incomplete messages are included, so a newer window supersedes older ones even if all of its
    messages are incomplete.
    """
    end = when(is_object(), reported_window_end())

    def get_latest_window_value(value: Column, *tiebreakers: Column) -> Column:
        return max_by(value, when(is_object(), struct(end, *tiebreakers)))

    arrival_us = unix_micros("arrival_ts")
    earliest_in_log = [bitwise_not(name) for name in LOG_POSITION]
    summary = log.agg(
        get_latest_window_value(col("window_start_ms"), *earliest_in_log),
        F.max(end),
        get_latest_window_value(arrival_us, bitwise_not(arrival_us)),
        coalesce(get_latest_window_value(is_ok(), is_ok()), lit(False)),
        count_if(~is_ok()),
    )
    return LogSummary(*summary.first())


def get_latest_window_messages(log: DataFrame, summary: LogSummary) -> DataFrame:
    """Return the latest window's messages, without parsing any that predate its first arrival."""
    first_arrival = timestamp_micros(lit(summary.first_arrival_us).cast("bigint"))
    recent = log.filter(col("arrival_ts") >= first_arrival)
    return recent.filter(
        is_object() & (reported_window_end() == lit(summary.window_end_ms))
    )


def get_latest_counts_by_key(messages: DataFrame, *keys: str) -> DataFrame:
    """Return the latest click count and window start for each key.

    Also includes the first message's log position, the message count and whether counts conflict.
    """
    last = F.max(struct(*LOG_POSITION, "window_start_ms", "click_count"))
    first = F.min(struct(*LOG_POSITION))
    return messages.groupBy(*keys).agg(
        last["window_start_ms"].alias("window_start_ms"),
        last["click_count"].alias("click_count"),
        *[
            first[source].alias(name)
            for source, name in zip(LOG_POSITION, FIRST_SEEN_COLUMNS)
        ],
        count("*").alias("versions"),
        (F.min("click_count") != F.max("click_count")).alias("conflicting"),
    )


def get_latest_window_snapshot(
    log: DataFrame, summary: LogSummary | None = None
) -> DataFrame:
    """Return each product's current count in the latest window.

    The window start is taken from the window's first message.
    """
    summary = summary or summarize_log(log)
    counts = get_latest_counts_by_key(
        get_latest_window_messages(log, summary).filter(is_ok()), "product_id"
    )
    bounds = {
        "window_start_ms": lit(summary.window_start_ms).cast("bigint"),
        "window_end_ms": lit(summary.window_end_ms).cast("bigint"),
    }
    return counts.withColumns(bounds).select(*schemas.WINDOW_COUNT, *FIRST_SEEN_COLUMNS)


def get_snapshot_messages(log: DataFrame) -> DataFrame:
    """Compact the log to messages that yield the same snapshot, even after further appends.

    Within the latest window, keeps each product's first and last message, plus the first and last
    incomplete message.
    """
    message = struct(*DECODED_SCHEMA)
    return (
        get_latest_window_messages(log, summarize_log(log))
        .groupBy(when(is_ok(), col("product_id")))
        .agg(array_distinct(array(F.min(message), F.max(message))).alias("ends"))
        .select(inline("ends"))
    )


def is_complete_with_window() -> Column:
    """Return whether a message is complete and has a non-null window end."""
    return is_ok() & col("window_end_ms").isNotNull()


def current_counts(log: DataFrame) -> DataFrame:
    """Apply :func:`get_latest_counts_by_key` to every product and window in the log."""
    valid_messages = filter_not_null(log, "product_id", "window_end_ms", "click_count")
    return get_latest_counts_by_key(valid_messages, "product_id", "window_end_ms")


def compute_window_health(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Report message, product and conflict counts, delays and the preceding gap for each window."""
    arrival_ms = timestamp_to_millis("arrival_ts")
    per_product = (
        filter_not_null(log, "product_id", "window_end_ms", "click_count")
        .groupBy("window_end_ms", "product_id")
        .agg(
            count("*").alias("messages"),
            (F.min("click_count") != F.max("click_count")).alias("conflicting"),
            F.min(arrival_ms).alias("first_ms"),
            F.max(arrival_ms).alias("last_ms"),
        )
    )
    windows = per_product.groupBy("window_end_ms").agg(
        F.sum("messages").alias("message_count"),
        count("*").alias("product_count"),
        count_if("conflicting").alias("conflicting_products"),
        try_subtract(F.min("first_ms"), "window_end_ms").alias("first_delay_ms"),
        try_subtract(F.max("last_ms"), "window_end_ms").alias("last_delay_ms"),
    )
    previous_boundary_index = floor_div(try_subtract("window_end_ms", lit(1)), size_ms)
    missing_windows = previous_boundary_index - floor_div(
        "previous.window_end_ms", size_ms
    )
    return with_previous_row(windows, "window_end_ms").select(
        *windows.columns, zeroifnull(missing_windows).alias("missing_before")
    )
