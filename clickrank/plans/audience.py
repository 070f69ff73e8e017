"""User reports: sessions, conversion and crawler detection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickrank.jobs.profiles import refresh_profiles
from clickrank.operators import journeys, personal, shoppers, traffic
from clickrank.operators.clicks import filter_countable_clicks, popular_products
from clickrank.operators.ranking import rank_all
from clickrank.plans.sandbox import RUN_TIME, create_profile_store, create_warehouse
from clickrank.sinks.profiles import parse_profiles
from clickrank.sources.shop import ShopData


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks and flag the sessions that led to an order.

    A session ends after more than 30 minutes of inactivity. A purchase up to 30 minutes after its
    last click is still attributed to it.
    """
    shop = ShopData(spark, data_dir)
    return journeys.sessions(shop.clicks(), shop.orders())


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order line to the buyer's last click on the product in the prior 24 hours.

    Unmatched lines are kept with null click columns, so the share of sales attributed to clicks can
    be calculated.
    """
    shop = ShopData(spark, data_dir)
    return journeys.attribute_last_click(shop.orders(), shop.clicks())


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's click-to-purchase conversion rate and time to conversion.

    This identifies products with clicks but no sales. Time to conversion is measured from a user's
    first click to their next purchase.
    """
    shop = ShopData(spark, data_dir)
    return journeys.compute_product_conversion(shop.clicks(), shop.orders())


def category_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, users and products by day and category, with subtotals and a grand total.

    A null date or category marks a total. Distinct user and product counts are exact at each level.
    """
    return traffic.compute_category_totals(ShopData(spark, data_dir).clicks())


def flood_filtered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window counts with and without click-flooding users.

    All of a user's clicks are flagged if they reach 20 clicks in any window, since a crawler could
    push any product into the top ten.
    """
    return traffic.compute_flood_filtered_counts(ShopData(spark, data_dir).clicks())


def unbought_top_products_per_user(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the current top ten for each user, excluding products they have already purchased.

    Excluded products are replaced by the next-ranked ones from the trailing five minutes.
    """
    shop = ShopData(spark, data_dir)
    ranking = rank_all(
        popular_products(filter_countable_clicks(shop.clicks()), as_of), shop.orders()
    )
    recommendations = personal.recommend_unbought_products(
        shop.clicks(), shop.orders(), ranking
    )
    return recommendations.select("user_id", "rank_no", "product_id", "score")


def publish_user_features(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Publish users' click, order and spend features to the serving store and read them back.

    The feature table is overwritten first, then published as one JSON object per user. Only events
    before ``as_of`` are included, so the profiles of a past run are reproducible.
    """
    shop = ShopData(spark, data_dir)
    store = create_profile_store(spark)
    refresh_profiles(
        shop.clicks(),
        shop.orders(),
        create_warehouse(spark).user_features,
        store,
        as_of,
    )
    return parse_profiles(store.profiles())


def buyer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for each weekly cohort of new buyers.

    The result shows repeat purchasing and cumulative revenue per buyer by week since acquisition.
    """
    return shoppers.build_retention_cohorts(ShopData(spark, data_dir).orders())
