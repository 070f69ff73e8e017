"""Streaming user journeys: sessionization and click-to-purchase matching."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    session_window,
    sort_array,
    spark_partition_id,
    try_multiply,
    try_subtract,
    unix_micros,
    window,
    window_time,
)
from pyspark.sql.streaming import StreamingQuery

from clickrank import schemas
from clickrank.functions.instants import timestamp_to_millis
from clickrank.operators.journeys import SESSION_GAP_MS
from clickrank.operators.orders import filter_purchases
from clickrank.operators.rows import filter_not_null
from clickrank.storage import load_or_initialize
from clickrank.streaming.clock import (
    WATERMARK_DELAY_MS,
    WATERMARK_COLUMN,
    MAX_TIMESTAMP_MS,
    format_duration,
    with_watermark,
)
from clickrank.streaming.packs import TAG_COLUMN, pack_rows, join_packed_rows
from clickrank.streaming.runner import StreamOptions, append_to_parquet

SESSION_SCHEMA: schemas.Schema = {
    "user_id": "bigint",
    "start_ms": "bigint",
    "end_ms": "bigint",
    "click_count": "bigint",
    "product_ids": "array<bigint>",
}

MATCH_SCHEMA: schemas.Schema = {
    "user_id": "bigint",
    "product_id": "bigint",
    "event_id": "string",
    "event_ts_ms": "bigint",
    "order_id": "bigint",
    "order_ts": "timestamp",
    "quantity": "bigint",
}

_MATCH_KEYS = ["user_id", "product_id"]
_BUCKET_KEYS = ["expiry", "bucket"]

# Time slots per match interval. More slots evict state sooner but replicate each order more often.
_SLOTS = 3


class SaltFactors(NamedTuple):
    """The number of salt values for the clicks and orders of each user, product and time slot.

    Every click salt is joined with every order salt, so each side is replicated once per salt of
    the other. All join keys are salted equally, since hot keys are not known in advance. Keys are
    hashed into ``buckets``, and rows in the same bucket are stored together.
    """

    clicks: int = 4
    orders: int = 2
    buckets: int = 32


def closed_sessions(
    clicks: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    allowance_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Emit each session with its viewed products after more than ``gap_ms`` of inactivity."""
    valid_clicks = filter_not_null(clicks, "user_id", "event_ts_ms")
    return (
        with_watermark(
            valid_clicks, "event_ts_ms", allowance_ms, lead_ms=MAX_TIMESTAMP_MS
        )
        .groupBy("user_id", session_window(WATERMARK_COLUMN, format_duration(gap_ms)))
        .agg(
            F.min("event_ts_ms").alias("start_ms"),
            F.max("event_ts_ms").alias("end_ms"),
            count("*").alias("click_count"),
            sort_array(collect_set("product_id")).alias("product_ids"),
        )
        .select(*SESSION_SCHEMA)
    )


def write_sessions(
    clicks: DataFrame, path: str, options: StreamOptions, gap_ms: int = SESSION_GAP_MS
) -> StreamingQuery:
    """Start appending the output of :func:`closed_sessions` to a Parquet folder."""
    return append_to_parquet(closed_sessions(clicks, gap_ms), path, options)


def join_clicks_to_orders(
    clicks: DataFrame,
    orders: DataFrame,
    salts: SaltFactors = SaltFactors(),
    within_ms: int = SESSION_GAP_MS,
    allowance_ms: int = WATERMARK_DELAY_MS,
) -> DataFrame:
    """Join each click to purchases with the same user and product up to ``within_ms`` later.

    Either side may arrive first. Rows are packed by bucket and time slot, and a slot's clicks are
    joined with the orders from that slot and the following ``within_ms``. Both are evicted from
    state once the slot's last click can no longer match; only rows arriving after that are late.
    """
    slot_ms = -(-within_ms // _SLOTS)
    join_window = window(
        WATERMARK_COLUMN, format_duration(slot_ms + within_ms), format_duration(slot_ms)
    )
    click_side = filter_not_null(clicks, *_MATCH_KEYS, "event_ts_ms").select(
        *_MATCH_KEYS, "event_id", "event_ts_ms"
    )
    click_side = (
        with_watermark(click_side, "event_ts_ms", allowance_ms)
        .withColumn("click_share", _assign_salt(click_side, salts.clicks))
        .withColumn("reach", join_window)
        .filter(
            col(WATERMARK_COLUMN)
            < expr(f"reach.start + INTERVAL {format_duration(slot_ms)}")
        )
        .transform(_pack_join_side, "click", salts.buckets)
        .withColumn("order_share", _explode_salts(salts.orders))
    )
    order_side = filter_not_null(filter_purchases(orders), *_MATCH_KEYS, "order_ts")
    order_side = (
        with_watermark(order_side, timestamp_to_millis("order_ts"), allowance_ms)
        .withColumn("order_share", _assign_salt(order_side, salts.orders))
        .select(
            *_MATCH_KEYS,
            "order_id",
            "order_ts",
            "quantity",
            "order_share",
            join_window.alias("reach"),
        )
        .transform(_pack_join_side, "order", salts.buckets)
        .withColumn("click_share", _explode_salts(salts.clicks))
    )
    # Key hashes and windows only find candidates; the original ids and timestamps confirm a match.
    lag_us = try_subtract(
        unix_micros("order_ts"), try_multiply("event_ts_ms", lit(1000))
    )
    return (
        join_packed_rows(
            click_side.join(order_side, [*_BUCKET_KEYS, "click_share", "order_share"]),
            "click",
            "order",
        )
        .filter(col("click.user_id") == col("order.user_id"))
        .filter(col("click.product_id") == col("order.product_id"))
        .select("click.*", "order.order_id", "order.order_ts", "order.quantity")
        .filter(lag_us.between(0, within_ms * 1000))
        .select(*MATCH_SCHEMA)
    )


def write_matches(
    clicks: DataFrame,
    orders: DataFrame,
    path: str,
    options: StreamOptions,
    salts: SaltFactors = SaltFactors(),
) -> StreamingQuery:
    """Start appending the output of :func:`join_clicks_to_orders` to a Parquet folder.

    The first run's salt factors are saved with the checkpoint and reused on restart, since the
    state layout depends on them.
    """
    saved_salts = load_or_initialize(
        clicks.sparkSession, f"{options.checkpoint}/salts", lambda: salts
    )
    matches = join_clicks_to_orders(clicks, orders, SaltFactors(*saved_salts))
    return append_to_parquet(matches, path, options)


def _pack_join_side(rows: DataFrame, side: str, buckets: int) -> DataFrame:
    # Cast ids to bigint before hashing, since the two streams may use different integer types.
    key_hash = F.hash(*(col(name).try_cast("bigint") for name in _MATCH_KEYS))
    bucket_columns = {
        "expiry": window_time("reach"),
        "bucket": pmod(key_hash, lit(buckets)),
    }
    bucketed = rows.withColumns({TAG_COLUMN: key_hash, **bucket_columns}).drop(
        "reach", WATERMARK_COLUMN
    )
    return pack_rows(bucketed, [*_BUCKET_KEYS, f"{side}_share"], side)


def _assign_salt(rows: DataFrame, num_salts: int) -> Column:
    # The partition id spreads duplicate rows and, unlike a random number, is stable across retries.
    return pmod(F.hash(spark_partition_id(), *rows.columns), lit(num_salts))


def _explode_salts(num_salts: int) -> Column:
    return explode(sequence(lit(0), lit(num_salts - 1)))
