"""Frequent itemset mining for products that are ordered together.

Itemsets are extended one product at a time, from least to most frequent. The working table has one
row per frequent itemset and basket that contains it, so neither a basket nor a product's list of
baskets is ever collected in one place. A best seller always sorts last and is never extended.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    lit,
    size,
    sort_array,
    struct,
)

from clickrank.operators.hot_keys import salted_join
from clickrank.operators.orders import select_basket_lines
from clickrank.operators.overlap import DEFAULT_LIMITS, Baskets, OverlapLimits
from clickrank.operators.rows import stack
from clickrank.storage import materialize, materialize_with_metrics, release

_ITEMSET_KEYS = ["prefix", "last"]


def find_frequent_itemsets(
    orders: DataFrame, min_baskets: int = 3, limits: OverlapLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return every itemset of two or more products found in at least ``min_baskets`` baskets.

    ``support`` is the fraction of all baskets that contain the itemset, and ``lift`` is its ratio
    to the support expected if the products were independent.
    """
    lines = select_basket_lines(orders)
    pairs = Baskets(lines, "order_id", min_baskets, limits).occurrences(
        lambda overlap, *_: overlap >= min_baskets
    )
    first, last = (
        struct(col(f"{side}_size").alias("size"), col(side).alias("item"))
        for side in ("left", "right")
    )
    candidates = materialize(
        pairs.select(array(first), last, "basket").toDF(*_ITEMSET_KEYS, "basket")
    )
    levels = []
    while True:
        itemset_counts = (
            candidates.groupBy(*_ITEMSET_KEYS)
            .count()
            .filter(col("count") >= min_baskets)
        )
        frequent, metrics = materialize_with_metrics(itemset_counts, sets=count("*"))
        levels.append(frequent)
        # Generating a longer candidate requires at least two frequent itemsets.
        if metrics["sets"] < 2:
            release(candidates)
            break
        previous = candidates
        candidates = materialize(
            _extend_itemsets(
                salted_join(previous, frequent, *_ITEMSET_KEYS, how="left_semi")
            )
        )
        release(previous)

    num_baskets = lit(lines.select("order_id").distinct().count())
    products = array_append("prefix", col("last"))
    support = col("count") / num_baskets
    expected_support = aggregate(
        products, lit(1.0), lambda acc, item: acc * item["size"] / num_baskets
    )
    return stack(*levels).select(
        sort_array(products["item"]).alias("product_ids"),
        size(products).alias("set_size"),
        col("count").alias("basket_count"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate longer candidates by self-joining frequent itemsets on their prefix and basket."""
    return (
        occurrences.withColumnRenamed("last", "next_to_last")
        .join(occurrences, ["prefix", "basket"])
        .filter("next_to_last < last")
        .select(
            array_append("prefix", col("next_to_last")).alias("prefix"),
            "last",
            "basket",
        )
    )
