"""Plans for the batch warehouse pipeline, including raw table cleaning and data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickrank.jobs import warehouse as jobs
from clickrank.operators import clicks, orders, quality
from clickrank.operators.ranking import get_latest_mart_rows
from clickrank.operators.rows import stack
from clickrank.plans.sandbox import (
    RUN_TIME,
    create_warehouse,
    create_warehouse_from_exports,
)
from clickrank.sources.shop import ShopData


def ensure_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the warehouse tables, then describe their columns.

    Setup runs on every deployment, so it is run twice here to exercise idempotency. Returns one row
    per column with its data type and non-null count.
    """
    shop = ShopData(spark, data_dir)
    warehouse = create_warehouse(spark)
    for _ in range(2):
        jobs.ensure_tables(warehouse, shop.clicks(), shop.orders())
    tables = {
        "raw.clicks": warehouse.clicks,
        "raw.orders": warehouse.orders,
        "dwh.top_products": warehouse.top_products,
    }
    return stack(
        *[
            quality.describe_columns(table.read()).select(
                lit(name).alias("table_name"), "*"
            )
            for name, table in tables.items()
        ]
    )


def build_popular_products(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild and return the table of clicks per product over the trailing five minutes.

    This supports ranking without a streaming job. Clicks with a null product id are kept as their
    own group so the data quality check can detect them.
    """
    warehouse = create_warehouse_from_exports(ShopData(spark, data_dir))
    jobs.build_popular_products(warehouse, as_of)
    return warehouse.popular_products.read()


def build_trailing_top_products(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild and return the top ten products, scored on trailing clicks and all-time orders.

    This mart is for warehouse-only deployments and has no window columns.
    """
    warehouse = create_warehouse_from_exports(ShopData(spark, data_dir))
    jobs.build_trailing_top_products(warehouse, as_of)
    return warehouse.top_products.read()


def check_model_product_ids(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Build both derived tables and report the null product ids in each.

    Returns one row per table. A failure means the table includes clicks with a null product id.
    """
    warehouse = create_warehouse_from_exports(ShopData(spark, data_dir))
    jobs.build_trailing_top_products(warehouse, as_of)
    return jobs.check_models(warehouse)


def top_products_latest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products in the latest click window and return the mart with timestamp window bounds.

    The window may still be open, so the result is as fresh as the clicks table.
    """
    warehouse = create_warehouse_from_exports(ShopData(spark, data_dir))
    jobs.build_latest_window_mart(warehouse)
    return get_latest_mart_rows(warehouse.top_products.read())


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time units sold and revenue per product.

    These totals feed the sales component of the score. Returned units are subtracted, and order
    lines with a null product id form their own group.
    """
    return orders.order_totals(ShopData(spark, data_dir).orders())


def batch_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored clicks per product and five-minute tumbling window over the full history.

    Batch aggregation drops no late events, so this is the baseline for validating streaming counts.
    """
    return clicks.count_tumbling_window_clicks(ShopData(spark, data_dir).clicks())


def enrich_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored clicks with a derived category, backfilled epoch time and ISO-8601 timestamp.

    The source category and timestamp string are unreliable, so both are recomputed.
    """
    return clicks.enrich_clicks(ShopData(spark, data_dir).clicks())


def deduplicate_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate clicks by event id, removing duplicate loads and device retries.

    Keeps the earliest record per event, with the event's row count in ``copies``. All rows with a
    null event id are kept.
    """
    return clicks.deduplicate_clicks(ShopData(spark, data_dir).clicks())


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, duplicates and inconsistent values in the raw click and order tables.

    Returns one row per table and check, including passing checks, so the metrics can be charted
    over time.
    """
    shop = ShopData(spark, data_dir)
    return quality.build_source_quality_report(shop.clicks(), shop.orders())
