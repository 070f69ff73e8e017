"""Personalized rankings for individual users and user segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    isnull,
    least,
    lit,
    sequence,
    size,
)

from clickrank.functions.instants import floor_div
from clickrank.functions.scoring import sum_or_zero, weighted_score
from clickrank.operators.hot_keys import lookup_join, salted_join
from clickrank.operators.ordering import top_k_per_group
from clickrank.operators.orders import filter_purchases
from clickrank.operators.ranking import TOP_TEN, RankingConfig, score_sort_order
from clickrank.operators.rows import filter_not_null, stack


def top_k_unseen(
    users: DataFrame,
    ranking: DataFrame,
    seen: DataFrame,
    k: int = 10,
    page_size: int = 256,
) -> DataFrame:
    """Return each user's top ``k`` ranked products, excluding those they have ``seen``.

    ``ranking`` must have a contiguous 1-based ``rank_no``; the result is renumbered per user.
    ``users`` and ``seen`` may contain duplicates. Users are never cross joined with the catalogue:
    a user who has seen ``n`` products needs only the top ``n + k`` ranks, checked page by page.
    """
    page_size = max(page_size, k)
    ranked_products = ranking.withColumnRenamed("rank_no", "place")
    seen_ranks = salted_join(
        seen, ranked_products.select("product_id", "place"), "product_id"
    ).select("user_id", floor_div(col("place") - 1, page_size).alias("page"), "place")
    last_page = floor_div(col("seen_count") + (k - 1), page_size)
    extra_pages = (
        seen_ranks.groupBy("user_id")
        .agg(count_distinct("place").alias("seen_count"))
        .filter(last_page > 0)
        .select("user_id", explode(sequence(lit(1), last_page)).alias("page"))
    )
    first_pages = users.select("user_id", lit(0).alias("page")).distinct()
    pages = (
        stack(first_pages, extra_pages, seen_ranks)
        .groupBy("user_id", "page")
        .agg(
            collect_set("place").alias("taken"),
            bool_or(isnull("place")).alias("needed"),
        )
        .filter("needed")
    )
    page_offset = col("page") * page_size
    page_ranks = sequence(
        page_offset + 1, page_offset + least(size("taken") + k, lit(page_size))
    )
    unseen_ranks = F.slice(array_except(page_ranks, "taken"), 1, k)
    candidates = pages.select("user_id", explode(unseen_ranks).alias("place"))
    top_unseen = top_k_per_group(candidates, ["user_id"], ["place"], k)
    # The join key is heavily skewed towards the top ranks, so broadcast the first page.
    on_first_page = col("place") <= page_size
    return stack(
        top_unseen.join(broadcast(ranked_products.filter(on_first_page)), "place"),
        top_unseen.filter(~on_first_page).join(ranked_products, "place"),
    ).drop("place")


def recommend_unbought_products(
    clicks: DataFrame, orders: DataFrame, ranking: DataFrame, k: int = 10
) -> DataFrame:
    """For each user with clicks, return the top ``k`` ranked products they have not purchased."""
    purchases = filter_not_null(filter_purchases(orders), "user_id").select(
        "user_id", "product_id"
    )
    return top_k_unseen(filter_not_null(clicks, "user_id"), ranking, purchases, k)


def top_products_by_segment(
    clicks: DataFrame,
    orders: DataFrame,
    user_segments: DataFrame,
    rule: RankingConfig = TOP_TEN,
) -> DataFrame:
    """Return each segment's top clicked products, scored by its own users' clicks and orders.

    ``user_segments`` has one row per ``user_id``, with the user's ``segment``.
    """
    key_cols = ["user_id", "product_id"]
    click_events = clicks.select(*key_cols, lit(True).alias("click"))
    events = stack(click_events, orders.select(*key_cols, "quantity"))
    scored = (
        lookup_join(
            filter_not_null(events, *key_cols),
            user_segments.select("user_id", "segment"),
            "user_id",
        )
        .groupBy("segment", "product_id")
        .agg(
            count("click").alias("click_count"),
            sum_or_zero("quantity").alias("total_orders"),
        )
        .filter("click_count > 0")
        .withColumn("score", weighted_score(rule.weights))
    )
    ranked = top_k_per_group(scored, ["segment"], score_sort_order(), rule.k)
    return ranked.select(
        "segment", "rank_no", "product_id", "click_count", "total_orders", "score"
    )
