"""Aggregations and filters for order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickrank.functions.scoring import line_revenue
from clickrank.operators.rows import filter_not_null


def order_totals(orders: DataFrame) -> DataFrame:
    """Compute all-time ``total_orders`` (units, not orders) and ``revenue`` per product.

    Returned units are subtracted and nulls are ignored. A total is null if all its inputs are null.
    """
    return orders.groupBy("product_id").agg(
        F.sum("quantity").alias("total_orders"),
        F.sum(line_revenue()).cast("double").alias("revenue"),
    )


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Keep order lines with a positive quantity, excluding returns and empty lines."""
    return orders.filter(col("quantity") > 0)


def select_basket_lines(orders: DataFrame) -> DataFrame:
    """Select ``order_id, product_id`` from purchases where both are non-null."""
    return filter_not_null(filter_purchases(orders), "order_id", "product_id").select(
        "order_id", "product_id"
    )
