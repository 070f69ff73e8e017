"""The main pipeline: build the top-ten mart and serving keys from clicks or click counts."""

from pyspark.sql import DataFrame, SparkSession

from clickrank import schemas
from clickrank.jobs import main_path, refresh
from clickrank.operators.count_log import FIRST_SEEN_COLUMNS
from clickrank.operators.ranking import get_latest_mart_rows, rank_all
from clickrank.plans.sandbox import (
    create_serving_store,
    create_stream_options,
    create_topic,
    create_warehouse,
)
from clickrank.plans.topics import latest_window_snapshot
from clickrank.sinks.serving import parse_entries
from clickrank.sources.order_files import summarize_line_outcomes
from clickrank.sources.shop import ShopData
from clickrank.streaming.rankings import start_recommendation_refresh
from clickrank.streaming.runner import monitor_query


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the count log's latest window using the order files, publish it and return the mart.

    The scheduler runs this every ten minutes. The mart holds the top ten products with their
    clicks, units, revenue and score; the same rows are written to the serving keys.
    """
    shop = ShopData(spark, data_dir)
    warehouse = create_warehouse(spark)
    refresh.refresh_recommendations(
        shop.count_topic(), shop.order_files(), warehouse, create_serving_store(spark)
    )
    return get_latest_mart_rows(warehouse.top_products.read())


def clicks_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the click topic into a new count log, refresh from it and return the mart.

    Runs the pipeline end to end, from raw messages to served recommendations. Only the latest
    window closed by the event-time watermark is ranked.
    """
    shop = ShopData(spark, data_dir)
    warehouse = create_warehouse(spark)
    main_path.run_recommendation_pipeline(
        shop.click_topic(),
        create_topic(spark),
        shop.order_files(),
        warehouse,
        create_serving_store(spark),
        create_stream_options(spark),
    )
    return get_latest_mart_rows(warehouse.top_products.read())


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh recommendations incrementally from the count log stream and return the final mart.

    Equivalent to the scheduled refresh, except that it reads the raw orders table and its cost does
    not grow with the size of the log.
    """
    shop = ShopData(spark, data_dir)
    mart = create_warehouse(spark).top_products
    store = create_serving_store(spark)
    options = create_stream_options(spark)
    monitor_query(
        start_recommendation_refresh(
            shop.count_topic(), shop.orders, mart, store, options
        )
    )
    return get_latest_mart_rows(mart.read())


def reload_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw orders table with the valid lines of the order files and return it.

    Exports vary in column order and contain malformed lines. Each file is parsed using its own
    header, and lines that do not match it are counted and dropped. Only the three required columns
    are returned.
    """
    orders_table = create_warehouse(spark).orders
    refresh.reload_orders(ShopData(spark, data_dir).order_files(), orders_table)
    return orders_table.read().select(*schemas.EXPORTED_ORDER)


def order_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each order file that a reload accepts or rejects, by reason.

    Returns one row per file and outcome, with a sample line to share with the export's owner.
    """
    return summarize_line_outcomes(ShopData(spark, data_dir).order_lines())


def publish_serving_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current top ten under both serving keys and return the stored entries.

    Every product appears twice: in the hash, for lookups by product, and in the list, which
    preserves rank order and expires if refreshes stop.
    """
    shop = ShopData(spark, data_dir)
    store = create_serving_store(spark)
    refresh.republish_serving_keys(shop.count_topic(), shop.orders(), store)
    return parse_entries(store.entries())


def rank_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every product in the count log's latest window, without a top-ten limit.

    The ranks are consecutive and are used to paginate listings sorted by popularity.
    """
    counts_df = latest_window_snapshot(spark, data_dir)
    ranked_df = rank_all(
        counts_df, ShopData(spark, data_dir).orders(), ties=FIRST_SEEN_COLUMNS
    )
    return ranked_df.select("product_id", "rank_no", *schemas.MEASURES)
