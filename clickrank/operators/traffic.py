"""Traffic and sales by day, category and product, with exact distinct counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    when,
)

from clickrank.functions.categories import normalize_category
from clickrank.functions.instants import (
    WINDOW_MS,
    timestamp_to_millis,
    utc_date,
    window_floor,
)
from clickrank.functions.scoring import line_revenue, sum_or_zero
from clickrank.operators.clicks import filter_countable_clicks
from clickrank.operators.hot_keys import lookup_join
from clickrank.operators.rows import filter_not_null, stack


def count_daily_category_clicks(clicks: DataFrame) -> DataFrame:
    """Count clicks per date, reported category and product; a product can span categories."""
    return (
        _with_date_and_category(filter_countable_clicks(clicks))
        .groupBy("click_date", "category", "product_id")
        .agg(count("*").alias("click_count"))
    )


def compute_category_totals(clicks: DataFrame) -> DataFrame:
    """Count clicks, users and products by date and category, with subtotals and a grand total.

    IDs are deduplicated at the finest grain first, so the grouping sets expand distinct IDs rather
    than raw clicks.
    """
    dimensions = ["click_date", "category"]
    entity_cols = ["is_user", "id"]
    entity_ids = create_map(lit(True), "user_id", lit(False), "product_id")
    base_counts = (
        _with_date_and_category(filter_not_null(clicks, "event_ts_ms"))
        .select(*dimensions, explode(entity_ids).alias(*entity_cols))
        .groupBy(*dimensions, *entity_cols)
        .agg(count("*").alias("clicks"))
    )
    levels = [
        [*level, *entity_cols]
        for level in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    per_id = base_counts.groupingSets(levels, *dimensions, *entity_cols).agg(
        F.sum("clicks").alias("clicks")
    )
    is_user = col("is_user")
    return per_id.groupBy(*dimensions).agg(
        F.sum(when(is_user, col("clicks"))).alias("click_count"),
        count(when(is_user, col("id"))).alias("user_count"),
        count(when(~is_user, col("id"))).alias("product_count"),
    )


def build_product_daily_facts(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate clicks, visitors, orders, units and revenue per product and UTC date.

    ``units_to_date`` is the product's running total of units.
    """
    visits = (
        filter_countable_clicks(clicks)
        .groupBy("product_id", utc_date("event_ts_ms").alias("fact_date"), "user_id")
        .agg(count("*").alias("clicks"))
    )
    order_date = utc_date(timestamp_to_millis("order_ts"))
    sales = (
        filter_not_null(orders, "product_id", "order_ts")
        .groupBy("product_id", order_date.alias("fact_date"), "order_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue"))
    )
    cumulative_window = Window.partitionBy("product_id").orderBy("fact_date")
    return (
        stack(visits, sales)
        .groupBy("product_id", "fact_date")
        .agg(
            sum_or_zero("clicks").alias("click_count"),
            count("user_id").alias("visitor_count"),
            count("order_id").alias("order_count"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("units_to_date", F.sum("units").over(cumulative_window))
    )


def find_flooding_users(
    clicks: DataFrame, flood_threshold: int = 20, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Return users with at least ``flood_threshold`` clicks in any single window."""
    return (
        filter_not_null(filter_countable_clicks(clicks), "user_id")
        .groupBy("user_id", window_floor("event_ts_ms", window_ms))
        .count()
        .filter(col("count") >= flood_threshold)
        .select("user_id")
        .distinct()
    )


def compute_flood_filtered_counts(
    clicks: DataFrame, flood_threshold: int = 20, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Count clicks per product and window, split between flooding users and everyone else.

    A user who reaches ``flood_threshold`` in any window is flagged in all windows.
    """
    flooding_users = find_flooding_users(clicks, flood_threshold, window_ms).withColumn(
        "floods", lit(True)
    )
    window_start = window_floor("event_ts_ms", window_ms).alias("window_start_ms")
    windowed_clicks = filter_countable_clicks(clicks).select(
        "product_id", window_start, "user_id"
    )
    is_clean = col("floods").isNull()
    return (
        lookup_join(windowed_clicks, flooding_users, "user_id", how="left")
        .groupBy("product_id", "window_start_ms")
        .agg(
            count("*").alias("click_count"),
            count("floods").alias("flood_clicks"),
            count_if(is_clean).alias("clean_clicks"),
            count_distinct(when(is_clean, col("user_id"))).alias("clean_users"),
        )
    )


def compute_daily_coverage(archived_clicks: DataFrame) -> DataFrame:
    """Return the row count, distinct event count and time range per archived ``click_date``."""
    return archived_clicks.groupBy("click_date").agg(
        count("*").alias("row_count"),
        count_distinct("event_id").alias("event_count"),
        F.min("event_ts_ms").alias("first_ms"),
        F.max("event_ts_ms").alias("last_ms"),
    )


def _with_date_and_category(clicks: DataFrame) -> DataFrame:
    return clicks.withColumns(
        {
            "click_date": utc_date("event_ts_ms"),
            "category": normalize_category("category"),
        }
    )
