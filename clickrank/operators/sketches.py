"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
)

from clickrank.functions.instants import utc_date
from clickrank.operators.clicks import filter_countable_clicks
from clickrank.operators.rows import filter_not_null, stack

_MERGE_BRANCHES = 256


def build_daily_reach_sketches(clicks: DataFrame, precision: int = 13) -> DataFrame:
    """Compute the exact ``click_count`` and a HyperLogLog ``users`` sketch per product and date.

    A sketch has at most ``2 ** precision`` registers; the default has a relative error of about 1%.
    """
    user_sketch = hll_sketch_agg("user_id", precision)
    return (
        filter_not_null(filter_countable_clicks(clicks), "user_id")
        .groupBy("product_id", utc_date("event_ts_ms").alias("click_date"))
        .agg(count("*").alias("click_count"), user_sketch.alias("users"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per product and date, with all-time totals under a null date."""
    overall = sketches.groupBy("product_id").agg(
        F.sum("click_count").alias("click_count"), hll_union_agg("users").alias("users")
    )
    estimate = least(hll_sketch_estimate("users"), "click_count")
    return stack(sketches, overall).select(
        "product_id", "click_date", "click_count", estimate.alias("user_estimate")
    )


def find_heavy_hitters(
    clicks: DataFrame, min_share: float = 0.004, tolerance: float = 0.0005
) -> DataFrame:
    """Return products whose estimated share of a day's clicks is at least ``min_share``.

    Each day has one frequent-items sketch, whose size depends only on ``tolerance``. The error is
    at most ``tolerance`` times the day's clicks, regardless of input order. Partial sketches are
    merged in two stages so that no single task has to read all of them for a high-volume day.
    """
    # The error of a frequent-items sketch with m counters is at most 3.5 / m of the total count.
    num_counters = lit(math.ceil(3.5 / tolerance))
    top_k = lit(math.ceil(1 / (min_share - tolerance)))
    partial_sketch = call_function(
        "approx_top_k_accumulate", "product_id", num_counters
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", num_counters)
    top_items = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    return (
        filter_countable_clicks(clicks)
        .withColumn("branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy(utc_date("event_ts_ms").alias("click_date"), "branch")
        .agg(partial_sketch.alias("sketch"), count("*").alias("clicks"))
        .groupBy("click_date")
        .agg(merged_sketch.alias("sketch"), F.sum("clicks").alias("day_clicks"))
        .select(
            "click_date", top_items.alias("product_id", "click_estimate"), "day_clicks"
        )
        .filter(col("click_estimate") >= min_share * col("day_clicks"))
    )
