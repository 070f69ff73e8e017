"""Cleaning and aggregation of stored clicks."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from clickrank import schemas
from clickrank.functions.categories import CATEGORY_COUNT, category_name
from clickrank.functions.instants import (
    DAY_MS,
    WINDOW_MS,
    day_start_millis,
    format_iso_utc,
    lookback_cutoff,
    millis_to_timestamp,
    timestamp_to_millis,
    window_end,
    window_floor,
)
from clickrank.operators.rows import filter_not_null


def filter_countable_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks with a non-null product id and event time. Product id 0 is valid."""
    return filter_not_null(clicks, "product_id", "event_ts_ms")


def filter_clicks_by_day(clicks: DataFrame, day: date | None) -> DataFrame:
    """Filter to one UTC day with predicate pushdown, or return all clicks if ``day`` is None."""
    if day is None:
        return clicks
    return clicks.filter(
        col("event_ts_ms").between(
            day_start_millis(day), day_start_millis(day) + DAY_MS - 1
        )
    )


def enrich_clicks(clicks: DataFrame, num_categories: int = CATEGORY_COUNT) -> DataFrame:
    """Derive the product category, fill missing epoch times and format them as ISO strings."""
    millis = coalesce("event_ts_ms", timestamp_to_millis("event_ts"))
    derived_columns = {
        "category": category_name("product_id", num_categories),
        "event_ts_ms": millis,
        "event_ts": format_iso_utc(millis_to_timestamp(millis)),
    }
    return clicks.withColumns(derived_columns).select(*schemas.CLICK)


def deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Keep the earliest row per event id, with the number of occurrences in ``copies``.

    Rows with a null event id cannot be deduplicated and are all kept.
    """
    sort_columns = ["event_ts_ms", "event_ts", "user_id", "product_id", "category"]
    nulls_last = [
        expr
        for name in sort_columns
        for expr in (col(name).isNull().alias(f"no_{name}"), col(name))
    ]
    deduplicated = (
        filter_not_null(clicks, "event_id")
        .groupBy("event_id")
        .agg(F.min(struct(*nulls_last)).alias("kept"), count("*").alias("copies"))
        .select("event_id", "kept.*", "copies")
    )
    null_id_clicks = clicks.filter("event_id IS NULL").withColumn("copies", lit(1))
    columns = [*schemas.CLICK, "copies"]
    return deduplicated.select(*columns).union(null_id_clicks.select(*columns))


def count_tumbling_window_clicks(
    clicks: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Count clicks, including duplicates, per product and epoch-aligned event-time window.

    A window bound that overflows 64 bits is null.
    """
    start = window_floor("event_ts_ms", size_ms).alias("window_start_ms")
    end = window_end("event_ts_ms", size_ms).alias("window_end_ms")
    windows = filter_countable_clicks(clicks).groupBy("product_id", start, end)
    return windows.agg(count("*").alias("click_count"))


def count_latest_window_clicks(
    clicks: DataFrame, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Apply :func:`count_tumbling_window_clicks` to the latest non-empty window.

    Older clicks are filtered out before the shuffle.
    """
    start = filter_countable_clicks(clicks).select(
        window_floor(F.max("event_ts_ms"), size_ms)
    )
    return count_tumbling_window_clicks(
        clicks.filter(col("event_ts_ms") >= start.scalar()), size_ms
    )


def filter_trailing_clicks(
    clicks: DataFrame, as_of: datetime | None = None, lookback_ms: int = WINDOW_MS
) -> DataFrame:
    """Keep clicks at or after ``as_of`` minus the lookback, including future-dated clicks."""
    return clicks.filter(col("event_ts_ms") >= lookback_cutoff(as_of, lookback_ms))


def compute_click_stats(clicks: DataFrame) -> DataFrame:
    """Return the click count and latest click time per product. Null ids form their own group."""
    return clicks.groupBy("product_id").agg(
        count("*").alias("click_count"),
        millis_to_timestamp(F.max("event_ts_ms")).alias("last_click_ts"),
    )


def popular_products(
    clicks: DataFrame, as_of: datetime | None = None, lookback_ms: int = WINDOW_MS
) -> DataFrame:
    """Measure current popularity by applying :func:`compute_click_stats` to the trailing clicks."""
    return compute_click_stats(filter_trailing_clicks(clicks, as_of, lookback_ms))
