"""Running per-product totals, maintained by upserting each micro-batch.

Sum, min and max are order-independent, so late data never has to be dropped.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from clickrank import schemas
from clickrank.functions.instants import millis_to_timestamp
from clickrank.functions.scoring import line_revenue, sum_or_zero
from clickrank.operators.clicks import filter_countable_clicks
from clickrank.operators.rows import filter_not_null
from clickrank.sinks.tables import TotalsTable
from clickrank.sources.order_files import load_orders, stream_lines
from clickrank.streaming.runner import StreamOptions, for_each_batch

log = logging.getLogger(__name__)

POPULARITY_SCHEMA: schemas.Schema = {
    "product_id": "bigint",
    "click_count": "bigint",
    "first_click_ts": "timestamp",
    "last_click_ts": "timestamp",
}

ORDER_TOTALS_SCHEMA: schemas.Schema = {
    "product_id": "bigint",
    "order_lines": "bigint",
    "total_orders": "bigint",
    "revenue": "double",
}


def popularity_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the table of click counts and first and last click timestamps per product."""

    def merge_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id").agg(
            F.sum("click_count").alias("click_count"),
            F.min("first_click_ts").alias("first_click_ts"),
            F.max("last_click_ts").alias("last_click_ts"),
        )

    return TotalsTable(spark, path, POPULARITY_SCHEMA, merge_totals)


def order_totals_table(spark: SparkSession, path: str) -> TotalsTable:
    """Return the table of order line counts, units ordered and revenue per product."""

    def merge_totals(df: DataFrame) -> DataFrame:
        sums = [
            sum_or_zero(column).alias(column)
            for column in ORDER_TOTALS_SCHEMA
            if column != "product_id"
        ]
        return df.groupBy("product_id").agg(*sums)

    return TotalsTable(spark, path, ORDER_TOTALS_SCHEMA, merge_totals)


def track_popularity(
    clicks: DataFrame, table: TotalsTable, options: StreamOptions
) -> StreamingQuery:
    """Start a query that upserts clicks into a :func:`popularity_table`."""
    click_ts = millis_to_timestamp("event_ts_ms")
    increments = filter_countable_clicks(clicks).select(
        "product_id", lit(1), click_ts, click_ts
    )
    return for_each_batch(increments.toDF(*POPULARITY_SCHEMA), table.upsert, options)


def track_order_totals(
    orders_path: str, history: DataFrame, table: TotalsTable, options: StreamOptions
) -> StreamingQuery:
    """Start a query that upserts order files into an :func:`order_totals_table`.

    A new table is seeded from ``history``. The files must not repeat any orders from ``history``.
    """

    def upsert_orders(orders: DataFrame, token: str) -> None:
        order_lines = filter_not_null(orders, "product_id")
        increments = order_lines.select(
            "product_id", lit(1), "quantity", line_revenue()
        )
        table.upsert(increments.toDF(*ORDER_TOTALS_SCHEMA), token)

    def process_batch(raw_lines: DataFrame, token: str) -> None:
        if table.holds(token):
            return
        if n_rejected := load_orders(
            raw_lines, lambda orders: upsert_orders(orders, token), options.strict
        ):
            log.warning("rejected %d order lines", n_rejected)

    if not table.exists():
        upsert_orders(history, "history")
    return for_each_batch(
        stream_lines(table.spark, orders_path), process_batch, options
    )
