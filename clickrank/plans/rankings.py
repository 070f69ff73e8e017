"""Ranking and popularity reports over the full history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators import ranking_history, sketches, traffic, trends
from clickrank.operators.clicks import count_tumbling_window_clicks
from clickrank.operators.messages import decode_counts
from clickrank.operators.ranking import top_products_by
from clickrank.plans.sandbox import RUN_TIME
from clickrank.sources.shop import ShopData

_SCORED_COLUMNS = ("product_id", "click_count", "total_orders", "score")


def replay_scheduled_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products that each ten-minute refresh would have served.

    Each run uses only the counts that arrived before it, which reconstructs the ranking served at a
    given time.
    """
    shop = ShopData(spark, data_dir)
    count_log_df = decode_counts(shop.count_topic().read())
    served_df = ranking_history.replay_refreshes(count_log_df, shop.orders())
    return served_df.select("run_ts", "rank_no", "window_end_ms", *_SCORED_COLUMNS)


def served_ranking_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the window served by each ten-minute refresh.

    Returns one row per run. The skipped window count shows whether refreshes are frequent enough,
    and ``served`` is false if the run left the shop without a ranking.
    """
    count_log_df = decode_counts(ShopData(spark, data_dir).count_topic().read())
    return ranking_history.compute_refresh_staleness(count_log_df)


def point_in_time_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per window, using only orders placed before the window ended.

    Use these to evaluate the score: rankings based on current order totals leak future sales.
    """
    shop = ShopData(spark, data_dir)
    ranked_df = ranking_history.point_in_time_rankings(shop.clicks(), shop.orders())
    return ranked_df.select("window_end_ms", "rank_no", *_SCORED_COLUMNS)


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category and day.

    These populate the category pages. Categories come from the click events, lowercased and
    trimmed.
    """
    shop = ShopData(spark, data_dir)
    group_cols = ("click_date", "category")
    ranked_df = top_products_by(
        traffic.count_daily_category_clicks(shop.clicks()), shop.orders(), group_cols
    )
    return ranked_df.select(*group_cols, "rank_no", *_SCORED_COLUMNS)


def score_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how sensitive the per-window top ten is to the click and order weights.

    Returns one row per click weight from 0 to 1 in steps of 0.1, compared with the 0.7 baseline, to
    show whether tuning is worthwhile.
    """
    shop = ShopData(spark, data_dir)
    return ranking_history.run_weight_sweep(
        count_tumbling_window_clicks(shop.clicks()), shop.orders()
    )


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products enter, leave, rise or fall in the top ten between windows.

    Returns one row per window and product in the current or previous top ten. High churn means an
    unstable page for shoppers.
    """
    return ranking_history.compute_ranking_changes(
        _build_window_rankings(ShopData(spark, data_dir))
    )


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's streaks of consecutive windows in the top ten.

    Returns one row per streak, to distinguish steady sellers from short spikes.
    """
    return ranking_history.find_ranking_streaks(
        _build_window_rankings(ShopData(spark, data_dir))
    )


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the top ten on subsequent orders, against clicks-only and orders-only baselines.

    Returns one row per strategy and day, with the hit rate and mean reciprocal rank of purchases in
    the previous window's top ten.
    """
    shop = ShopData(spark, data_dir)
    return ranking_history.backtest(shop.clicks(), shop.orders())


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the windows in which a product's clicks spike above its previous-hour average.

    Best sellers dominate the score and mask these products. A spike requires at least five clicks
    and at least three times the average.
    """
    return trends.find_trending_products(
        count_tumbling_window_clicks(ShopData(spark, data_dir).clicks())
    )


def decayed_popularity(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Score every clicked product using exponentially decayed clicks and orders.

    The half-life is six hours for clicks and two weeks for units sold, making the score more stable
    than a single window and fresher than all-time sales.
    """
    shop = ShopData(spark, data_dir)
    return trends.compute_decayed_popularity(shop.clicks(), shop.orders(), as_of)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's approximate heavy hitters by click count, using bounded memory.

    Returns one row per day and product with roughly 0.4% or more of that day's clicks. These
    products are worth caching and monitoring.
    """
    return sketches.find_heavy_hitters(ShopData(spark, data_dir).clicks())


def _build_window_rankings(shop: ShopData) -> DataFrame:
    return top_products_by(count_tumbling_window_clicks(shop.clicks()), shop.orders())
