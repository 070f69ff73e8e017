"""Saved models work without retraining, and holdout data does not leak into them."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, posexplode

from clickrank import schemas
from clickrank.functions.instants import DAY_MS, HOUR_MS, to_epoch_millis
from clickrank.jobs import learning
from clickrank.learning.store import ModelStore
from clickrank.learning.weights import FittedWeights, fit_weights
from clickrank.operators.personal import top_products_by_segment
from clickrank.plans.learning import HOLDOUT_START, segment_top_products
from clickrank.plans.shared_sql import score
from clickrank.sources.shop import ShopData
from tests.support import assert_same_rows, click, frame, rows, run_sql

CUTOFF_MS = to_epoch_millis(HOLDOUT_START)

SEGMENT_RANKINGS_SQL = f"""
WITH counted AS (
    SELECT segment, product_id, count(*) AS click_count, (
        SELECT coalesce(sum(quantity), 0) FROM raw_orders o JOIN members m USING (user_id)
        WHERE o.product_id = raw_clicks.product_id AND m.segment = members.segment
    ) AS total_orders
    FROM raw_clicks JOIN members USING (user_id)
    WHERE product_id IS NOT NULL GROUP BY segment, product_id
)
SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY {score()} DESC, product_id) AS n,
    product_id, click_count, total_orders, {score()}
FROM counted QUALIFY n <= 10"""


@pytest.fixture
def shop(spark, shops) -> ShopData:
    return ShopData(spark, shops["odd"])


@pytest.fixture
def models(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path))


def before(clicks_df, cutoff_ms: int):
    return clicks_df.filter(col("event_ts_ms") < cutoff_ms)


def test_failed_training_keeps_previous_model_version(models):
    with pytest.raises(FileNotFoundError):
        models.current()
    with models.new_version(), models.new_version() as latest_version:
        pass
    with pytest.raises(MemoryError), models.new_version():
        raise MemoryError
    assert models.current() == latest_version


def test_holdout_clicks_do_not_leak_into_recommendations(spark, data_root, models):
    clicks_df = ShopData(spark, str(data_root / "sf0.001")).clicks()
    recommendations = rows(learning.train_recommender(clicks_df, models, HOLDOUT_START))
    holdout_pairs = set(
        rows(clicks_df.filter(col("event_ts_ms") >= CUTOFF_MS), "user_id", "product_id")
    )
    hits = sum(
        (user_id, product_id) in holdout_pairs
        for user_id, _, product_id, _ in recommendations
    )
    assert learning.load_model_metrics(models)["model"] == hits > 0

    learning.train_recommender(before(clicks_df, CUTOFF_MS), models, HOLDOUT_START)
    assert_same_rows(
        rows(learning.recommend_to_users(before(clicks_df, CUTOFF_MS), models)),
        recommendations,
    )


def test_holdout_orders_do_not_leak_into_purchase_propensity(shop, models):
    expected_df = learning.train_propensity(
        shop.clicks(), shop.orders(), models, HOLDOUT_START
    )
    assert learning.load_model_metrics(models)["examples"] == expected_df.count() > 0

    training_orders_df = shop.orders().filter(col("order_ts") < HOLDOUT_START)
    learning.train_propensity(shop.clicks(), training_orders_df, models, HOLDOUT_START)
    scored_df = learning.score_propensity(shop.clicks(), models, HOLDOUT_START.date())
    assert_same_rows(rows(scored_df), rows(expected_df.drop("bought")))


def test_hourly_forecast_uses_only_earlier_hours(shop, models):
    def forecast_6pm(clicks_df) -> list[tuple]:
        forecast_df = learning.forecast_clicks(clicks_df, models, HOLDOUT_START)
        target_hour_df = forecast_df.filter(
            col("hour_start") == HOLDOUT_START + timedelta(hours=18)
        )
        return rows(target_hour_df, "product_id", "predicted_clicks")

    assert_same_rows(
        forecast_6pm(before(shop.clicks(), CUTOFF_MS + 18 * HOUR_MS)),
        forecast_6pm(shop.clicks()),
    )


def test_forecast_trains_on_earliest_day_regardless_of_age(spark, models):
    def make_hourly_clicks(product_id: int, start_ms: int, hours: int) -> list[dict]:
        return [
            click(product_id, start_ms + hour * HOUR_MS) for hour in range(hours)
        ] * 5

    def forecast_second_hour(history: list[dict]) -> float:
        clicks_df = frame(
            spark,
            schemas.CLICK,
            history + make_hourly_clicks(1, CUTOFF_MS - HOUR_MS, 1),
        )
        forecast_df = learning.forecast_clicks(clicks_df, models, HOLDOUT_START).filter(
            "product_id = 1"
        )
        return rows(forecast_df, "hour_start", "predicted_clicks")[0][1]

    sustained_clicks = make_hourly_clicks(2, DAY_MS, 24)
    burst_clicks = [
        row
        for hour in range(24)
        for row in make_hourly_clicks(2 + hour, DAY_MS + hour * HOUR_MS, 1)
    ]
    assert (
        forecast_second_hour(sustained_clicks) > 4
        and forecast_second_hour(burst_clicks) < 1
    )


def test_holdout_clicks_do_not_leak_into_embeddings(shop, models):
    def train_embeddings(clicks_df) -> list[tuple]:
        embeddings_df = learning.train_vectors(clicks_df, models, HOLDOUT_START)
        return rows(embeddings_df.select("product_id", posexplode("embedding")))

    assert_same_rows(
        train_embeddings(before(shop.clicks(), CUTOFF_MS)),
        train_embeddings(shop.clicks()),
    )


def test_saved_centroids_assign_new_and_known_users_consistently(shop, models):
    known_users_df = learning.train_segments(shop.clicks(), models)
    new_user_id = col("user_id") - 100
    new_users_df = learning.assign_segments(
        shop.clicks().withColumn("user_id", new_user_id), models
    )
    assert rows(new_users_df) == rows(known_users_df.withColumn("user_id", new_user_id))


def test_segment_ranking_counts_only_segment_members(spark, shop, shops, models):
    members_df = learning.train_segments(shop.clicks(), models)
    ranked_df = top_products_by_segment(shop.clicks(), shop.orders(), members_df)
    assert rows(ranked_df) == rows(
        run_sql(SEGMENT_RANKINGS_SQL, shop.folder, members=members_df.toArrow())
    )
    assert rows(segment_top_products(spark, shops["empty"])) == []


def test_fit_weights_recovers_exact_weights_unless_features_are_collinear(spark):
    def fit(*examples) -> FittedWeights:
        schema = "click_count bigint, total_orders bigint, next_units bigint"
        return fit_weights(spark.createDataFrame(examples, schema))

    assert fit((1, 0, 2), (1, 4, 0), (3, 2, 5)) == (3, 2.0, -0.5, 0.0)
    assert fit((1, 3, 2), (2, 6, 1)) == (2, None, None, None)
