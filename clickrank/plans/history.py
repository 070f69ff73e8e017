"""Plans that build and repair the date-partitioned history tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickrank import schemas
from clickrank.jobs import history
from clickrank.operators.sketches import estimate_reach
from clickrank.operators.traffic import compute_daily_coverage
from clickrank.sources.shop import ShopData
from clickrank.storage import new_scratch_path

REPAIR_DAY = date(2025, 3, 5)


def archive_clicks_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored clicks partitioned by event date and return per-partition statistics.

    Daily jobs can then read a single partition. Clicks without a timestamp go in a null partition.
    """
    archive_table = history.get_click_archive_table(
        spark, new_scratch_path(spark, "archive")
    )
    history.archive_clicks(ShopData(spark, data_dir).clicks(), archive_table)
    return compute_daily_coverage(archive_table.read())


def compact_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the count log into a table with one current count per product and window.

    The table persists beyond the topic's retention period and flags counts that had conflicting
    messages.
    """
    count_table = history.get_count_table(spark, new_scratch_path(spark, "counts"))
    history.compact_count_log(ShopData(spark, data_dir).count_topic(), count_table)
    return count_table.read().select(*schemas.WINDOW_COUNT, "versions", "conflicting")


def repair_window_counts(
    spark: SparkSession, data_dir: str, day: date = REPAIR_DAY
) -> DataFrame:
    """Build the count table, merge in a day's counts recomputed from stored clicks, and return it.

    This recovers clicks the stream missed because of an outage or late arrival. ``outcome`` records
    the merge result for each row.
    """
    shop = ShopData(spark, data_dir)
    count_table = history.get_count_table(spark, new_scratch_path(spark, "counts"))
    history.compact_count_log(shop.count_topic(), count_table)
    history.repair_counts(shop.clicks(), count_table, day)
    return count_table.read().select(
        "product_id", "window_end_ms", "click_count", "outcome"
    )


def backfill_window_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top ten products for every window in the count log.

    The mart holds only the latest ranking; this backfills its history using current order totals.
    """
    shop = ShopData(spark, data_dir)
    ranking_table = history.get_ranking_history_table(
        spark, new_scratch_path(spark, "rankings")
    )
    history.backfill_rankings(shop.count_topic(), shop.orders(), ranking_table)
    return ranking_table.read().select(*schemas.WINDOW_RANKING)


def product_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily fact table of clicks, visitors, orders, units and revenue.

    The table has one row per product and UTC date with clicks or orders, for dashboards to query
    instead of the raw tables.
    """
    shop = ShopData(spark, data_dir)
    fact_table = history.get_daily_facts_table(spark, new_scratch_path(spark, "facts"))
    history.build_daily_facts(shop.clicks(), shop.orders(), fact_table)
    return fact_table.read()


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of each product's users, and estimate daily and overall reach.

    Distinct user counts are not additive across days, but sketches can be merged. Overall rows have
    a null date.
    """
    sketch_table = history.get_reach_sketch_table(
        spark, new_scratch_path(spark, "reach")
    )
    history.store_reach_sketches(ShopData(spark, data_dir).clicks(), sketch_table)
    return estimate_reach(sketch_table.read())
