"""Item-based collaborative filtering on click history.

The model is a sparse table of each product's nearest neighbours, so recommending is a join that
scales with the size of the click history. Users are never scored against the full catalogue.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, log1p

from clickrank.operators.affinity import find_nearest_products
from clickrank.operators.hot_keys import HotKeys, salted_join
from clickrank.operators.journeys import user_clicks
from clickrank.operators.ordering import add_global_row_number, top_k_per_group
from clickrank.operators.personal import top_k_unseen
from clickrank.operators.rows import stack

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


class HitMetrics(NamedTuple):
    """Counts of recommended user-product pairs clicked later, for the model and the baseline."""

    model: int
    popularity_list: int


def count_user_product_clicks(clicks: DataFrame) -> DataFrame:
    """Count ``clicks`` per user and product."""
    return (
        user_clicks(clicks).groupBy(*_USER_PRODUCT_KEYS).agg(count("*").alias("clicks"))
    )


@dataclass(frozen=True)
class Recommender:
    """An item-based model: each product's ``neighbours``, with a ``popularity`` fallback ranking."""

    neighbours: DataFrame
    popularity: DataFrame

    @classmethod
    def train(
        cls,
        history: DataFrame,
        path: str,
        num_neighbours: int = 30,
        shrinkage: float = 10,
    ) -> "Recommender":
        """Train on :func:`count_user_product_clicks` output and save the model under ``path``.

        A neighbour's ``strength`` is the fraction of the product's users who also clicked it.
        ``shrinkage`` is added to the denominator to discount products with few users.
        """
        find_nearest_products(history, num_neighbours).select(
            col("left").alias("product_id"),
            col("right").alias("neighbour_id"),
            (col("shared") / (col("left_size") + shrinkage)).alias("strength"),
        ).write.parquet(f"{path}/neighbours")
        user_counts = history.groupBy("product_id").agg(count("*").alias("users"))
        popularity = add_global_row_number(
            user_counts, [desc("users"), "product_id"]
        ).drop("users")
        popularity.write.parquet(f"{path}/popularity")
        return cls.load(history.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        return cls(
            *(
                spark.read.parquet(f"{path}/{name}")
                for name in ("neighbours", "popularity")
            )
        )

    def most_popular(self, history: DataFrame, k: int = 10) -> DataFrame:
        """Return the popularity baseline: the top ``k`` products each user has not clicked."""
        return top_k_unseen(
            history, self.popularity, history.select(*_USER_PRODUCT_KEYS), k
        )

    def recommend(
        self, history: DataFrame, popular_products: DataFrame, k: int = 10
    ) -> DataFrame:
        """Return each user's top ``k`` unseen products: ``user_id, rank_no, product_id, affinity``.

        Click counts are log-weighted. ``popular_products``, from :meth:`most_popular`, fill any
        remaining slots with an affinity too small to outrank a neighbour.
        """
        neighbour_candidates = salted_join(
            history, self.neighbours, "product_id"
        ).select(
            "user_id",
            col("neighbour_id").alias("product_id"),
            (log1p("clicks") * col("strength")).alias("affinity"),
        )
        fallback_candidates = popular_products.select(
            *_USER_PRODUCT_KEYS, (1e-12 / col("rank_no")).alias("affinity")
        )
        # The aggregation and partial top-k share one shuffle; only hot users (crawlers) are salted.
        hot_users = HotKeys.among(history, "user_id")
        unseen_candidates = (
            hot_users.scatter(
                stack(neighbour_candidates, fallback_candidates, history), "product_id"
            )
            .repartition(*hot_users.join_keys)
            .groupBy(*hot_users.join_keys, "product_id")
            .agg(F.sum("affinity").alias("affinity"), F.max("clicks").alias("clicks"))
            .filter("clicks IS NULL")
        )
        order_by = [desc("affinity"), "product_id"]
        partial_top_k = top_k_per_group(
            unseen_candidates, hot_users.join_keys, order_by, k
        ).drop("rank_no")
        top_k = top_k_per_group(partial_top_k, ["user_id"], order_by, k)
        return top_k.select("user_id", "rank_no", "product_id", "affinity")


def evaluate_recommendations(
    recommendations: DataFrame, popular_products: DataFrame, holdout_clicks: DataFrame
) -> HitMetrics:
    """Count hits for the model and the popularity baseline against later, held-out clicks."""
    all_recommendations = stack(
        recommendations.select(*_USER_PRODUCT_KEYS, lit(True).alias("by_model")),
        popular_products.select(*_USER_PRODUCT_KEYS, lit(False).alias("by_model")),
    )
    hits = all_recommendations.join(
        user_clicks(holdout_clicks).select(*_USER_PRODUCT_KEYS).distinct(),
        _USER_PRODUCT_KEYS,
        "left_semi",
    )
    return HitMetrics(
        *hits.agg(count_if("by_model"), count_if(~col("by_model"))).first()
    )
