"""User journeys: sessionization, product transitions, attribution and conversion.

A crawler can account for a third of all clicks, so no single task sorts all of such a user's clicks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lead,
    struct,
    try_subtract,
    zeroifnull,
)

from clickrank.functions.instants import (
    DAY_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    timestamp_to_millis,
)
from clickrank.functions.scoring import sum_or_zero
from clickrank.operators.hot_keys import HotKeys, lookup_join, salted_join
from clickrank.operators.ordering import add_running_aggregate
from clickrank.operators.orders import filter_purchases
from clickrank.operators.rows import filter_not_null, stack
from clickrank.storage import materialize

# Inactivity longer than this ends a session.
SESSION_GAP_MS = 30 * MINUTE_MS

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def user_clicks(clicks: DataFrame) -> DataFrame:
    """Select ``user_id, event_ts_ms, product_id`` from clicks where all three are non-null."""
    columns = ["user_id", "event_ts_ms", "product_id"]
    return filter_not_null(clicks, *columns).select(*columns)


def sessions(
    clicks: DataFrame, orders: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Sessionize clicks, flagging sessions with a purchase during or up to ``gap_ms`` after them.

    Time is bucketed into slots of ``gap_ms``. A user's clicks in one slot always share a session,
    so each slot is aggregated to its first and last click and purchase, and only slots are sorted.
    """
    slot = floor_div(coalesce("event_ts_ms", "order_ms"), gap_ms).alias("slot")
    valid_clicks = filter_not_null(clicks, "user_id", "event_ts_ms").select(
        *_USER_PRODUCT_KEYS, "event_ts_ms"
    )
    purchases = _with_order_millis(
        filter_not_null(filter_purchases(orders), "user_id", "order_ts")
    ).select("user_id", "order_ms")
    slots = (
        stack(valid_clicks, purchases)
        .groupBy("user_id", slot)
        .agg(
            F.min("event_ts_ms").alias("start_ms"),
            F.max("event_ts_ms").alias("end_ms"),
            F.min("order_ms").alias("first_order_ms"),
            F.max("order_ms").alias("last_order_ms"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = (
        try_subtract("start_ms", lag("end_ms").over(user_window)) <= gap_ms
    )
    has_next_slot_purchase = (
        try_subtract(lead("first_order_ms").over(user_window), "end_ms") <= gap_ms
    )
    has_purchase = (col("last_order_ms") >= col("start_ms")) | has_next_slot_purchase
    sessionized = (
        slots.withColumns(
            {
                "opens": ~continues_session.eqNullSafe(True),
                "buys": has_purchase.eqNullSafe(True),
            }
        )
        .filter("start_ms IS NOT NULL")
        .withColumn("session_no", count_if("opens").over(user_window).cast("int"))
    )
    slotted_clicks = valid_clicks.withColumn("slot", floor_div("event_ts_ms", gap_ms))
    session_slots = sessionized.select("user_id", "slot", "session_no", "buys")
    return (
        lookup_join(slotted_clicks, session_slots, "user_id", "slot")
        .groupBy("user_id", "session_no")
        .agg(
            F.min("event_ts_ms").alias("start_ms"),
            F.max("event_ts_ms").alias("end_ms"),
            count("*").alias("click_count"),
            count_distinct("product_id").alias("product_count"),
            bool_or("buys").alias("has_order"),
        )
    )


def steps(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return ``user_id, from_product_id, to_product_id`` for each product change within a session.

    Timestamp ties are broken by product id, and duplicate rows do not affect the result. Clicks
    from hot users are spread across tasks in one-second buckets.
    """
    valid_clicks = user_clicks(clicks)
    sort_columns = ["event_ts_ms", "product_id"]
    click = struct(*sort_columns)
    hot_users = HotKeys.among(valid_clicks, "user_id")
    is_hot = hot_users.is_hot()
    user_window = Window.partitionBy("user_id").orderBy(*sort_columns)
    with_previous = valid_clicks.filter(~is_hot).withColumn(
        "previous", lag(click).over(user_window)
    )
    if hot_users.hashes:
        hot_clicks = valid_clicks.filter(is_hot).distinct()
        with_previous = with_previous.unionByName(
            add_running_aggregate(
                hot_clicks,
                "previous",
                F.max,
                click,
                keys=["user_id"],
                order=sort_columns,
                span=SECOND_MS,
            )
        )
    is_same_session = try_subtract("event_ts_ms", "previous.event_ts_ms") <= gap_ms
    return with_previous.filter(
        is_same_session & (col("previous.product_id") != col("product_id"))
    ).select(
        "user_id",
        col("previous.product_id").alias("from_product_id"),
        col("product_id").alias("to_product_id"),
    )


def aggregate_transitions(transitions: DataFrame) -> DataFrame:
    """Compute the count, distinct users and transition probability per ordered product pair."""
    pairs = materialize(
        transitions.groupBy("from_product_id", "to_product_id").agg(
            count("*").alias("step_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )
    outgoing_totals = pairs.groupBy("from_product_id").agg(
        F.sum("step_count").alias("leaving")
    )
    probability = col("step_count") / col("leaving")
    return lookup_join(pairs, outgoing_totals, "from_product_id").select(
        *pairs.columns, probability.alias("probability")
    )


def attribute_last_click(
    orders: DataFrame, clicks: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Join each order line to the buyer's last click on the product within the lookback, if any.

    This as-of join merges clicks and order times into one timeline per user and product and
    forward-fills the latest click, which avoids joining each line to all of its candidate clicks.
    """
    lines = _with_order_millis(orders)
    order_events = filter_not_null(lines, *_USER_PRODUCT_KEYS, "order_ts").select(
        *_USER_PRODUCT_KEYS, col("order_ms").alias("at_ms")
    )
    # The minimum struct breaks timestamp ties by smallest event id, nulls last.
    click = struct("event_ts_ms", col("event_id").isNull().alias("no_id"), "event_id")
    click_events = filter_not_null(clicks, *_USER_PRODUCT_KEYS, "event_ts_ms").select(
        *_USER_PRODUCT_KEYS, col("event_ts_ms").alias("at_ms"), click.alias("click")
    )
    candidate_clicks = lookup_join(
        click_events,
        order_events.select(*_USER_PRODUCT_KEYS).distinct(),
        *_USER_PRODUCT_KEYS,
        how="left_semi",
    )
    timeline = materialize(
        stack(candidate_clicks, order_events)
        .groupBy(*_USER_PRODUCT_KEYS, "at_ms")
        .agg(
            F.min("click").alias("click"),
            bool_or(col("click").isNull()).alias("ordered"),
        )
    )
    forward_filled = add_running_aggregate(
        timeline,
        "last",
        F.max,
        "click",
        keys=_USER_PRODUCT_KEYS,
        order=["at_ms"],
        span=MINUTE_MS,
        inclusive=True,
        hot=HotKeys.among(timeline, *_USER_PRODUCT_KEYS),
    )
    attributions = (
        forward_filled.filter("ordered")
        .select(
            *_USER_PRODUCT_KEYS,
            col("at_ms").alias("order_ms"),
            col("last.event_id").alias("click_event_id"),
            col("last.event_ts_ms").alias("click_ts_ms"),
            try_subtract("at_ms", "last.event_ts_ms").alias("lag_ms"),
        )
        .filter(col("lag_ms") <= lookback_ms)
    )
    return lookup_join(
        lines, attributions, *_USER_PRODUCT_KEYS, "order_ms", how="left"
    ).select(*orders.columns, "click_event_id", "click_ts_ms", "lag_ms")


def compute_product_conversion(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each product's clicker-to-buyer conversion rate and exact median time to purchase."""
    first_clicks = materialize(
        user_clicks(clicks)
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(F.min("event_ts_ms").alias("click_ms"))
    )
    purchases = _with_order_millis(
        filter_not_null(filter_purchases(orders), *_USER_PRODUCT_KEYS, "order_ts")
    ).select(*_USER_PRODUCT_KEYS, "order_ms")
    wait_histogram = materialize(
        salted_join(purchases, first_clicks, *_USER_PRODUCT_KEYS)
        .filter("order_ms >= click_ms")
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(F.min(try_subtract("order_ms", "click_ms")).alias("wait_ms"))
        .groupBy("product_id", "wait_ms")
        .agg(count("*").alias("users"))
    )
    clickers = first_clicks.groupBy("product_id").agg(
        count("click_ms").alias("clickers")
    )
    buyers = zeroifnull("buyers")
    return clickers.join(
        _median_time_to_purchase(wait_histogram), "product_id", "left"
    ).select(
        "product_id",
        "clickers",
        buyers.alias("buyers"),
        (buyers / col("clickers")).alias("conversion_rate"),
        "median_wait_ms",
    )


def _median_time_to_purchase(wait_histogram: DataFrame) -> DataFrame:
    """Compute each product's buyer count and median wait from counts of ``users`` by ``wait_ms``.

    Spark's built-in ``median`` would hold all of a product's wait times in memory.
    """
    buyers = wait_histogram.groupBy("product_id").agg(
        sum_or_zero("users").alias("buyers")
    )
    cumulative_counts = add_running_aggregate(
        wait_histogram,
        "through",
        F.sum,
        "users",
        keys=["product_id"],
        order=["wait_ms"],
        span=MINUTE_MS,
        inclusive=True,
        hot=HotKeys.among(wait_histogram, "product_id"),
    )
    is_median_row = expr("buyers BETWEEN 2 * (through - users) AND 2 * through")
    return (
        lookup_join(cumulative_counts, buyers, "product_id", skewed_like=wait_histogram)
        .filter(is_median_row)
        .groupBy("product_id", "buyers")
        .agg(avg("wait_ms").alias("median_wait_ms"))
    )


def _with_order_millis(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_ms", timestamp_to_millis("order_ts"))
