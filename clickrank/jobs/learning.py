"""Jobs that train models on data before a cutoff, save them, and evaluate them on later data.

Each saved version contains everything needed for inference, with holdout metrics in ``quality``.
"""

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickrank.functions.instants import DAY_MS, to_epoch_millis
from clickrank.learning import forecast, propensity, recommender, segments, vectors
from clickrank.learning.store import ModelStore
from clickrank.operators.clicks import filter_clicks_by_day
from clickrank.storage import load_json, materialize, save_json

log = logging.getLogger(__name__)


def train_recommender(
    clicks: DataFrame, store: ModelStore, holdout_start: datetime
) -> DataFrame:
    """Train and save a recommender, and return recommendations for the training users."""
    train_clicks, holdout_clicks = _split_by_time(clicks, holdout_start)
    interactions = materialize(recommender.count_user_product_clicks(train_clicks))
    with store.new_version() as path:
        model = recommender.Recommender.train(interactions, path)
        popular_products = materialize(model.most_popular(interactions))
        recommendations = materialize(model.recommend(interactions, popular_products))
        _save_metrics(
            store.spark,
            path,
            recommender.evaluate_recommendations(
                recommendations, popular_products, holdout_clicks
            ),
        )
    return recommendations


def recommend_to_users(clicks: DataFrame, store: ModelStore, k: int = 10) -> DataFrame:
    """Apply the saved recommender to every user in ``clicks``, including cold-start users."""
    model = recommender.Recommender.load(store.spark, store.current())
    interactions = materialize(recommender.count_user_product_clicks(clicks))
    return model.recommend(interactions, model.most_popular(interactions, k), k)


def train_propensity(
    clicks: DataFrame, orders: DataFrame, store: ModelStore, holdout_start: datetime
) -> DataFrame:
    """Train and save a propensity model, and return predictions for the first holdout UTC day."""
    holdout_day = to_epoch_millis(holdout_start) // DAY_MS
    examples = materialize(propensity.build_daily_examples(clicks, orders))
    with store.new_version() as path:
        model = propensity.PropensityModel.train(
            examples.filter(col("day") < holdout_day), path
        )
        predictions = materialize(
            model.score(examples.filter(col("day") == holdout_day))
        )
        _save_metrics(store.spark, path, propensity.evaluate_propensity(predictions))
    return predictions.select(
        "user_id", "product_id", "click_count", "bought", "probability"
    )


def score_propensity(clicks: DataFrame, store: ModelStore, day: date) -> DataFrame:
    """Predict purchase probabilities for one UTC day's clicks with the saved propensity model."""
    model = propensity.PropensityModel.load(store.spark, store.current())
    predictions = model.score(
        materialize(propensity.build_daily_examples(filter_clicks_by_day(clicks, day)))
    )
    return predictions.select("user_id", "product_id", "click_count", "probability")


def forecast_clicks(
    clicks: DataFrame, store: ModelStore, holdout_start: datetime
) -> DataFrame:
    """Return one-hour-ahead forecasts for the 24 hours after the cutoff and save error metrics."""
    predictions = forecast.forecast_clicks(clicks, to_epoch_millis(holdout_start))
    with store.new_version() as path:
        _save_metrics(store.spark, path, forecast.evaluate_forecast(predictions))
    return predictions.drop("last_hour")


def train_segments(clicks: DataFrame, store: ModelStore) -> DataFrame:
    """Cluster users into segments, save the centroids and return each user's segment."""
    user_features = materialize(segments.category_shares(clicks))
    with store.new_version() as path:
        model = segments.Segments.train(user_features, path)
    return model.assign(user_features)


def assign_segments(clicks: DataFrame, store: ModelStore) -> DataFrame:
    """Assign every user in ``clicks`` to the nearest saved segment."""
    model = segments.Segments.load(store.spark, store.current())
    return model.assign(segments.category_shares(clicks))


def train_vectors(
    clicks: DataFrame, store: ModelStore, holdout_start: datetime
) -> DataFrame:
    """Train product embeddings on clicks before the cutoff; save and return the ``vectors`` table."""
    train_clicks, _ = _split_by_time(clicks, holdout_start)
    embeddings = vectors.compute_product_embeddings(train_clicks)
    with store.new_version() as path:
        embeddings.write.parquet(f"{path}/vectors")
    return store.spark.read.schema(embeddings.schema).parquet(f"{path}/vectors")


def load_model_metrics(store: ModelStore) -> dict:
    """Load the holdout metrics of the current recommender, propensity model or forecast."""
    return load_json(store.spark, f"{store.current()}/quality")


def _save_metrics(spark: SparkSession, path: str, metrics: NamedTuple) -> None:
    log.info("held-out quality: %s", metrics)
    save_json(spark, f"{path}/quality", metrics._asdict())


def _split_by_time(clicks: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("event_ts_ms") < to_epoch_millis(cutoff)
    return clicks.filter(is_before_cutoff), clicks.filter(~is_before_cutoff)
