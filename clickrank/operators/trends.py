"""Popularity over time: rollups, spike detection and time-decayed scores."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    try_subtract,
    zeroifnull,
)

from clickrank.functions.instants import (
    DAY_MS,
    HOUR_MS,
    WINDOW_MS,
    to_epoch_millis,
    floor_div,
    millis_to_timestamp,
    timestamp_to_millis,
    window_floor,
)
from clickrank.functions.scoring import (
    DEFAULT_WEIGHTS,
    ScoreWeights,
    sum_or_zero,
    weighted_score,
)
from clickrank.operators.clicks import filter_countable_clicks
from clickrank.operators.orders import filter_purchases
from clickrank.operators.rows import filter_not_null, stack

_GRAINS = {"hour": HOUR_MS, "day": DAY_MS}


def rollup_counts(counts: DataFrame) -> DataFrame:
    """Roll up window counts to hourly and daily totals per product.

    Each window is assigned to the period that contains its last millisecond.
    """
    last_ms = try_subtract("window_end_ms", lit(1))
    periods = [
        struct(
            lit(grain).alias("grain"),
            millis_to_timestamp(window_floor(last_ms, period_ms)).alias("period_start"),
        )
        for grain, period_ms in _GRAINS.items()
    ]
    return (
        counts.select("product_id", "click_count", inline(array(*periods)))
        .groupBy("grain", "period_start", "product_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            count("*").alias("window_count"),
            F.max("click_count").alias("peak_count"),
        )
    )


def find_trending_products(
    counts: DataFrame,
    min_clicks: int = 5,
    min_lift: int = 3,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Return windows where a product's clicks reach ``min_lift`` times its previous-hour mean."""
    windows_per_hour = HOUR_MS // window_ms
    product_window = Window.partitionBy("product_id").orderBy(
        floor_div("window_start_ms", window_ms)
    )
    lookback_window = product_window.rangeBetween(-windows_per_hour, -1)
    baseline = col("previous_hour_clicks")
    hourly_rate = col("click_count") * windows_per_hour
    return (
        counts.select(
            "product_id",
            "window_start_ms",
            "click_count",
            zeroifnull(F.sum("click_count").over(lookback_window)).alias(
                "previous_hour_clicks"
            ),
        )
        .filter(
            (col("click_count") >= min_clicks) & (hourly_rate >= min_lift * baseline)
        )
        .withColumn("lift", try_divide(hourly_rate, baseline))
    )


def compute_decayed_popularity(
    clicks: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    click_half_life_ms: int = 6 * HOUR_MS,
    order_half_life_ms: int = 14 * DAY_MS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Score each clicked product by its exponentially decayed clicks and units sold."""

    def decay_factor(event_ms: Column, half_life_ms: int) -> Column:
        age_ms = greatest(to_epoch_millis(as_of) - event_ms.cast("double"), lit(0.0))
        return F.pow(0.5, age_ms / half_life_ms)

    decayed_clicks = filter_countable_clicks(clicks).select(
        "product_id",
        decay_factor(col("event_ts_ms"), click_half_life_ms).alias("click"),
    )
    decayed_units = col("quantity") * decay_factor(
        timestamp_to_millis("order_ts"), order_half_life_ms
    )
    decayed_sales = filter_not_null(
        filter_purchases(orders), "product_id", "order_ts"
    ).select("product_id", decayed_units.alias("units"))
    totals = (
        stack(decayed_clicks, decayed_sales)
        .groupBy("product_id")
        .agg(
            F.sum("click").alias("decayed_clicks"),
            sum_or_zero("units").alias("decayed_units"),
        )
    )
    score = weighted_score(weights, "decayed_clicks", "decayed_units")
    return filter_not_null(totals, "decayed_clicks").withColumn("score", score)
