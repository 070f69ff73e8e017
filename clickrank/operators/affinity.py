"""Product affinity: products clicked by the same users or bought in the same orders."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, sqrt

from clickrank.operators.orders import select_basket_lines
from clickrank.operators.overlap import DEFAULT_LIMITS, Baskets, OverlapLimits


def find_nearest_products(
    clicks: DataFrame,
    k: int,
    min_shared: int = 2,
    limits: OverlapLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each ``left`` product's exact top ``k`` neighbours by audience cosine similarity."""
    return Baskets(clicks, "user_id", min_shared, limits).closest_partners(
        min_shared, k
    )


def find_co_clicked_products(
    clicks: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    limits: OverlapLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Build "also viewed" lists from nearest neighbours sharing at least ``min_shared`` users."""
    cosine = col("shared") / sqrt(col("left_size").cast("double") * col("right_size"))
    return find_nearest_products(clicks, k, min_shared, limits).select(
        col("left").alias("product_id"),
        "rank_no",
        col("right").alias("neighbour_id"),
        col("shared").alias("shared_users"),
        cosine.alias("similarity"),
    )


def similar_audiences(
    clicks: DataFrame,
    min_jaccard: float = 0.3,
    min_shared: int = 2,
    limits: OverlapLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return all product pairs whose audience Jaccard similarity is at least ``min_jaccard``.

    Crawlers generate a candidate pair only if crawler traffic alone could meet the threshold.
    """

    def is_similar(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (overlap >= min_shared) & _meets_min_ratio(
            overlap, min_jaccard, size_a + size_b - overlap
        )

    pairs = Baskets(clicks, "user_id", min_shared, limits).overlapping_pairs(is_similar)
    return pairs.select(
        least("left", "right").alias("product_a"),
        greatest("left", "right").alias("product_b"),
        col("shared").alias("shared_users"),
        expr("shared / (left_size + right_size - shared)").alias("jaccard"),
    )


def product_groups(
    orders: DataFrame,
    min_share: float = 0.05,
    min_shared: int = 2,
    limits: OverlapLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Assign each purchased product to its connected component in the co-purchase graph.

    Two products are linked if they share at least ``min_shared`` baskets, making up at least
    ``min_share`` of each product's baskets. The group id is the smallest product id in the group.
    """

    def is_linked(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (overlap >= min_shared) & _meets_min_ratio(
            overlap, min_share, greatest(size_a, size_b)
        )

    lines = select_basket_lines(orders)
    groups = Baskets(lines, "order_id", min_shared, limits).components(is_linked)
    return (
        lines.select("product_id")
        .distinct()
        .join(groups.withColumnRenamed("node", "product_id"), "product_id", "left")
        .select(
            "product_id",
            coalesce("component", "product_id").alias("group_id"),
            coalesce("component_size", lit(1)).alias("group_size"),
        )
    )


def _meets_min_ratio(value: Column, min_ratio: float, total: Column) -> Column:
    """Check ``value >= min_ratio * total`` in integers to avoid rounding at the threshold."""
    ratio = Fraction(min_ratio).limit_denominator(1_000_000)
    return value * ratio.denominator >= total * ratio.numerator
