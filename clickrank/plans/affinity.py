"""Product affinity reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickrank import schemas
from clickrank.operators import affinity, graph, itemsets, journeys, ranking
from clickrank.operators.clicks import filter_countable_clicks, popular_products
from clickrank.plans.sandbox import RUN_TIME
from clickrank.sources.shop import ShopData


def co_clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-clicked products for each product.

    These populate the "also viewed" list. Products are ranked by the cosine similarity of their
    audiences, so best sellers do not dominate every list.
    """
    return affinity.find_co_clicked_products(ShopData(spark, data_dir).clicks())


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are clicked by largely the same users.

    Such pairs tend to be variants or substitutes. Every pair with at least two shared users and a
    Jaccard similarity of at least 0.3 is found deterministically.
    """
    return affinity.similar_audiences(ShopData(spark, data_dir).clicks())


def next_product_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-click transition probabilities between products.

    Returns one row per ordered pair of products clicked consecutively within 30 minutes, for
    next-product recommendations.
    """
    return journeys.aggregate_transitions(
        journeys.steps(ShopData(spark, data_dir).clicks())
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the click transition graph.

    Unlike a click count, PageRank favours the products that browsing leads to. The scores sum to 1.
    """
    transitions = journeys.steps(ShopData(spark, data_dir).clicks())
    ranks = graph.pagerank(transitions.select("from_product_id", "to_product_id"))
    return ranks.withColumnRenamed("node", "product_id")


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Returns one row per purchased product with its group, as a starting point for bundles.
    """
    return affinity.product_groups(ShopData(spark, data_dir).orders())


def varied_top_products(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the current top ten with at most one product per co-purchase group.

    This prevents a product and its accessories from taking several of the ten slots.
    """
    shop = ShopData(spark, data_dir)
    counts = popular_products(filter_countable_clicks(shop.clicks()), as_of)
    diversified = ranking.diversified_top_products(
        counts, shop.orders(), product_groups(spark, data_dir)
    )
    return diversified.select("rank_no", "group_id", *schemas.SCORED_PRODUCT)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return all frequent itemsets of products ordered together.

    These are candidates for "bought together" offers. A ``lift`` well above 1 means the products
    co-occur more often than their individual popularity would predict.
    """
    return itemsets.find_frequent_itemsets(
        ShopData(spark, data_dir).orders(), min_baskets
    )
