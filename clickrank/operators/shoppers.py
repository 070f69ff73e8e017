"""User-level aggregates: profile features and buyer retention cohorts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_from_unix_date,
    desc,
    first,
    sort_array,
    struct,
    when,
)

from clickrank.functions.instants import (
    DAY_MS,
    to_epoch_millis,
    floor_div,
    timestamp_to_millis,
)
from clickrank.functions.scoring import line_revenue, sum_or_zero
from clickrank.operators.ordering import top_k_per_group
from clickrank.operators.orders import filter_purchases
from clickrank.operators.rows import filter_not_null, stack
from clickrank.storage import materialize

# The Unix epoch falls on a Thursday.
_DAYS_SINCE_MONDAY = 3


def user_features(
    clicks: DataFrame, orders: DataFrame, as_of: datetime, max_recent: int = 10
) -> DataFrame:
    """Build features for each user who clicked or ordered before ``as_of`` (UTC if naive).

    ``recent_products`` lists the most recently clicked distinct products, newest first, with ties
    broken by ID. Only purchases count as orders, but returns reduce units and revenue. Rows with a
    null user or timestamp are dropped, and duplicate rows are counted. Clicks are pre-aggregated by
    product and order lines by order, which spreads a crawler's rows across tasks to avoid skew.
    """
    as_of = as_of if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    by_product = materialize(
        filter_not_null(clicks, "user_id")
        .filter(col("event_ts_ms") < to_epoch_millis(as_of))
        .groupBy("user_id", "product_id")
        .agg(count("*").alias("clicks"), F.max("event_ts_ms").alias("click_ms"))
    )
    newest_first = [desc("click_ms"), "product_id"]
    latest = top_k_per_group(
        filter_not_null(by_product, "product_id"), ["user_id"], newest_first, max_recent
    )
    ranked_products = latest.select(
        "user_id", struct("rank_no", "product_id").alias("placed")
    )

    is_purchase = col("quantity") > 0
    by_order = (
        filter_not_null(orders, "user_id")
        .filter(col("order_ts") < as_of)
        .groupBy("user_id", when(is_purchase, col("order_id")).alias("order_id"))
        .agg(
            F.max(when(is_purchase, timestamp_to_millis("order_ts"))).alias("order_ms"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )
    return (
        stack(by_product, ranked_products, by_order)
        .groupBy("user_id")
        .agg(
            sum_or_zero("clicks").alias("click_count"),
            F.max("click_ms").alias("last_click_ms"),
            sort_array(collect_list("placed"))["product_id"].alias("recent_products"),
            count("order_id").alias("order_count"),
            F.max("order_ms").alias("last_order_ms"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def build_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Compute buyer retention, with one row per first-purchase cohort and active week.

    Weeks start on Monday in UTC. ``revenue_per_buyer`` is cumulative. Purchases with a null user or
    timestamp are dropped, and those with a null price add no revenue. Each window partition holds
    at most one row per week.
    """
    epoch_day = floor_div(timestamp_to_millis("order_ts"), DAY_MS)
    weekly_totals = (
        filter_not_null(filter_purchases(orders), "user_id", "order_ts")
        .groupBy(
            "user_id",
            floor_div(epoch_day + _DAYS_SINCE_MONDAY, 7).cast("int").alias("week"),
        )
        .agg(F.sum(line_revenue()).alias("revenue"))
        .withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort", "week")
        .agg(count("*").alias("active_buyers"), sum_or_zero("revenue").alias("revenue"))
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("week")
    cohort_size = first("active_buyers").over(cumulative_window)
    return weekly_totals.select(
        date_from_unix_date(7 * col("cohort") - _DAYS_SINCE_MONDAY).alias(
            "cohort_week"
        ),
        (col("week") - col("cohort")).alias("week_no"),
        cohort_size.alias("cohort_size"),
        "active_buyers",
        (col("active_buyers") / cohort_size).alias("retention"),
        "revenue",
        (F.sum("revenue").over(cumulative_window) / cohort_size).alias(
            "revenue_per_buyer"
        ),
    )
