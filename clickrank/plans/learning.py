"""Plans that train each model on data before a cutoff and evaluate it on the holdout period."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickrank.jobs import learning
from clickrank.learning import weights
from clickrank.operators.personal import top_products_by_segment
from clickrank.plans.sandbox import create_model_store
from clickrank.sources.shop import ShopData

HOLDOUT_START = datetime(2025, 3, 6, tzinfo=UTC)


def learn_score_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the click and order weights that best predict the next hour's sales.

    Returns one row for comparison with the fixed weights of 0.7 and 0.3. The weights are null if
    the fit has no unique solution.
    """
    shop = ShopData(spark, data_dir)
    fitted = weights.fit_weights(
        weights.build_sales_examples(shop.clicks(), shop.orders())
    )
    return spark.range(1, numPartitions=1).select(
        lit(fitted.example_count).cast("bigint").alias("example_count"),
        lit(fitted.click_weight).cast("double").alias("click_weight"),
        lit(fitted.order_weight).cast("double").alias("order_weight"),
        lit(fitted.rmse).cast("double").alias("rmse"),
    )


def learn_user_recommendations(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Recommend ten unseen products per user using collaborative filtering on clicks.

    Logs holdout hits for both the recommendations and a popularity baseline.
    """
    clicks = ShopData(spark, data_dir).clicks()
    return learning.train_recommender(clicks, create_model_store(spark), holdout_start)


def learn_purchase_propensity(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the purchase probability for each user and product clicked on the first holdout day.

    The scores help target reminders. ``bought`` is the ground-truth label, which is withheld from
    the model.
    """
    shop = ShopData(spark, data_dir)
    store = create_model_store(spark)
    return learning.train_propensity(shop.clicks(), shop.orders(), store, holdout_start)


def learn_click_forecast(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each known product's actual and predicted clicks for the first 24 holdout hours.

    Each hour is forecast from earlier clicks, so a ranking could use the prediction in advance.
    """
    clicks = ShopData(spark, data_dir).clicks()
    return learning.forecast_clicks(clicks, create_model_store(spark), holdout_start)


def learn_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments and return each user's category distribution and segment.

    Segments are a compromise between global and per-user rankings, and need few clicks to assign.
    """
    return learning.train_segments(
        ShopData(spark, data_dir).clicks(), create_model_store(spark)
    )


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per learned segment, based on its users' clicks and orders.

    The result has one row per segment and rank, over all time. Anonymous users have no segment.
    """
    shop = ShopData(spark, data_dir)
    user_segments = learn_user_segments(spark, data_dir)
    return top_products_by_segment(shop.clicks(), shop.orders(), user_segments)


def learn_product_vectors(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Write and return product embeddings trained on clicks before ``holdout_start``.

    Products on the same browsing paths get a high dot product, which other models can use as a
    feature.
    """
    clicks = ShopData(spark, data_dir).clicks()
    return learning.train_vectors(clicks, create_model_store(spark), holdout_start)
