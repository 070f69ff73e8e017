"""User segmentation by k-means clustering on per-category click shares."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from clickrank.functions.categories import CATEGORY_COUNT, category_number
from clickrank.operators.rows import filter_not_null
from clickrank.storage import load_json, save_json


def category_shares(
    clicks: DataFrame, num_categories: int = CATEGORY_COUNT
) -> DataFrame:
    """Return each user's share of clicks per category, as an array that sums to 1."""
    category = category_number("product_id", num_categories)
    shares = [
        count_if(category == index) / count("*") for index in range(num_categories)
    ]
    valid_clicks = filter_not_null(clicks, "user_id", "product_id")
    return valid_clicks.groupBy("user_id").agg(array(*shares).alias("category_shares"))


@dataclass(frozen=True)
class Segments:
    """A segmentation model: cluster ``centres`` indexed by segment number."""

    centres: list[list[float]]

    @classmethod
    def train(
        cls, users: DataFrame, path: str, num_segments: int = 8, seed: int = 1
    ) -> "Segments":
        """Fit k-means on :func:`category_shares` output and save the centres under ``path``."""
        shares = users.select("category_shares")
        # MLlib fails with fewer distinct points than clusters; in that case use each as a centre.
        centres = sorted(point for (point,) in shares.distinct().take(num_segments + 1))
        if len(centres) > num_segments:
            training_set = shares.select(
                array_to_vector("category_shares").alias("features")
            )
            model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=2e-3).fit(
                training_set
            )
            centres = sorted(centre.tolist() for centre in model.clusterCenters())
        save_json(users.sparkSession, f"{path}/model", {"centres": centres})
        return cls(centres)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        return cls(load_json(spark, f"{path}/model")["centres"])

    def assign(self, users: DataFrame) -> DataFrame:
        """Add the ``segment`` with the nearest centre, including for users not seen in training."""
        shares = col("category_shares")
        distances = array(
            *[
                sum((shares[index] - value) ** 2 for index, value in enumerate(centre))
                for centre in self.centres
            ]
        ).cast("array<double>")
        nearest_segment = array_position(distances, array_min(distances)) - 1
        return users.withColumn("segment", nearest_segment.cast("int"))
