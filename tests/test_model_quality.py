"""Each model covers every input and, given enough data, beats its baseline on the holdout day."""

import pyarrow.parquet as pq
import pytest

from clickrank.functions.instants import DAY_MS, HOUR_MS, to_epoch_millis
from clickrank.plans import learning
from clickrank.plans.shared_sql import floor_to, millis
from tests.support import query_single_row, run_sql, write_shop_tables

parametrize_shops = pytest.mark.parametrize("shop", ["large", "odd", "empty"])

CUTOFF_MS = to_epoch_millis(learning.HOLDOUT_START)
HOLDOUT_RANGE_SQL = f"BETWEEN {CUTOFF_MS} AND {CUTOFF_MS + DAY_MS - 1}"

USER_CLICKS_CTE = """
user_clicks AS (
    SELECT user_id, event_ts_ms, product_id FROM raw_clicks
    WHERE user_id IS NOT NULL AND event_ts_ms IS NOT NULL AND product_id IS NOT NULL
)"""

RECOMMENDATION_QUALITY_SQL = f"""
WITH {USER_CLICKS_CTE},
seen AS (SELECT DISTINCT user_id, product_id FROM user_clicks WHERE event_ts_ms < {CUTOFF_MS}),
later AS (SELECT DISTINCT user_id, product_id FROM user_clicks WHERE event_ts_ms >= {CUTOFF_MS}),
users AS (SELECT user_id, count(*) AS seen_count FROM seen GROUP BY user_id),
popular AS (
    SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
    FROM seen GROUP BY product_id
),
baseline AS (
    SELECT user_id, product_id
    FROM users JOIN popular ON place <= seen_count + 10 ANTI JOIN seen USING (user_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) <= 10
),
lists AS (
    SELECT user_id, count(DISTINCT product_id) AS length,
        list(rank_no ORDER BY affinity DESC, rank_no) = range(1, length + 1) AS in_order
    FROM result SEMI JOIN popular USING (product_id) ANTI JOIN seen USING (user_id, product_id)
    WHERE isfinite(affinity) GROUP BY user_id
)
SELECT (FROM result SELECT count(*)) - coalesce(sum(length), 0) AS unfit_products,
    count(*) FILTER (
        coalesce(length, 0) <> least(10, (FROM popular SELECT count(*)) - seen_count)
        OR seen_count IS NULL OR NOT in_order
    ) AS unfit_lists,
    (FROM users SEMI JOIN later USING (user_id) SELECT count(*)) AS returning_users,
    (FROM result JOIN later USING (user_id, product_id) SELECT count(*)) AS hits,
    (FROM baseline JOIN later USING (user_id, product_id) SELECT count(*)) AS baseline_hits
FROM users FULL JOIN lists USING (user_id)"""

PROPENSITY_QUALITY_SQL = f"""
WITH {USER_CLICKS_CTE},
examples AS (
    SELECT user_id, product_id, count(*) AS clicks, EXISTS (
        FROM raw_orders o WHERE o.user_id = c.user_id AND o.product_id = c.product_id
            AND quantity > 0 AND {millis("order_ts")} {HOLDOUT_RANGE_SQL}
    ) AS outcome
    FROM user_clicks c WHERE event_ts_ms {HOLDOUT_RANGE_SQL} GROUP BY user_id, product_id
),
placed AS (
    SELECT *, (rank() OVER upward + count(*) OVER upward) / 2 AS place
    FROM examples FULL JOIN result USING (user_id, product_id)
    WINDOW upward AS (ORDER BY probability)
)
SELECT count(*) FILTER (bought) AS buyers, count(*) FILTER (NOT bought) AS browsers,
    count(*) FILTER (
        (clicks = click_count AND outcome = bought AND probability BETWEEN 0 AND 1) IS NOT TRUE
    ) AS unfit,
    (avg(place) FILTER (bought) - (buyers + 1) / 2) / browsers AS area_under_roc,
    avg(probability - bought::INT) AS bias
FROM placed"""

FORECAST_QUALITY_SQL = f"""
WITH hourly AS (
    SELECT product_id, {floor_to("event_ts_ms", HOUR_MS)} AS hour_ms, count(*) AS clicks
    FROM raw_clicks WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT product_id, unnest(range({CUTOFF_MS - HOUR_MS}, {CUTOFF_MS + DAY_MS}, {HOUR_MS})) AS hour_ms
    FROM (SELECT DISTINCT product_id FROM hourly WHERE hour_ms < {CUTOFF_MS})
),
actual AS (
    SELECT product_id, hour_ms, coalesce(clicks, 0) AS this_hour,
        lag(coalesce(clicks, 0)) OVER (PARTITION BY product_id ORDER BY hour_ms) AS last_hour
    FROM grid LEFT JOIN hourly USING (product_id, hour_ms) QUALIFY hour_ms >= {CUTOFF_MS}
)
SELECT coalesce(sum(this_hour), 0) AS clicks,
    count(*) FILTER (
        (this_hour = actual_clicks AND predicted_clicks BETWEEN 0 AND 1e18) IS NOT TRUE
    ) AS unfit,
    avg((ln(1 + predicted_clicks) - ln(1 + this_hour)) ^ 2) AS error,
    least(avg(ln(1 + this_hour) ^ 2), avg((ln(1 + last_hour) - ln(1 + this_hour)) ^ 2)) AS baseline
FROM actual
FULL JOIN (SELECT *, {millis("hour_start")} AS hour_ms FROM result) USING (product_id, hour_ms)"""

_SHARES_SQL = ", ".join(
    f"avg(((product_id % 5 + 5) % 5 = {category})::INT)" for category in range(5)
)
_CENTROID_SQL = ", ".join(f"avg(shares[{category + 1}])" for category in range(5))

SEGMENT_QUALITY_SQL = f"""
WITH exact AS (
    SELECT user_id, [{_SHARES_SQL}] AS shares FROM raw_clicks
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY user_id
),
users AS (
    SELECT *, list_position(shares, list_max(shares)) AS favourite
    FROM exact FULL JOIN result USING (user_id)
),
segments AS (SELECT segment, [{_CENTROID_SQL}] AS centre FROM users GROUP BY segment),
favourites AS (SELECT favourite, [{_CENTROID_SQL}] AS usual FROM users GROUP BY favourite),
nearest AS (
    SELECT user_id, min(list_distance(shares, centre)) AS least FROM users, segments GROUP BY ALL
)
SELECT count(*) AS users,
    count(*) FILTER (
        (list_distance(shares, category_shares) < 1e-9 AND segment BETWEEN 0 AND 7) IS NOT TRUE
    ) AS unfit,
    count(DISTINCT (shares, segment)) - count(DISTINCT shares) AS split_twins,
    count(*) FILTER (list_distance(shares, centre) > least + 1e-9) AS misplaced,
    sum(list_distance(shares, centre) ^ 2) AS cost,
    sum(list_distance(shares, usual) ^ 2) AS baseline
FROM users
LEFT JOIN segments USING (segment) LEFT JOIN favourites USING (favourite)
LEFT JOIN nearest USING (user_id)"""

VECTOR_QUALITY_SQL = f"""
WITH {USER_CLICKS_CTE},
once AS (SELECT DISTINCT * FROM user_clicks),
trained AS (
    SELECT product_id, count(*) AS clicks FROM once WHERE event_ts_ms < {CUTOFF_MS} GROUP BY product_id
),
steps AS (
    SELECT lag(product_id) OVER in_order AS source, product_id AS target
    FROM once WHERE event_ts_ms >= {CUTOFF_MS}
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts_ms, product_id)
    QUALIFY source <> target AND event_ts_ms - lag(event_ts_ms) OVER in_order <= 1800000
),
axes AS (
    SELECT count(*) AS pairs, covar_pop(s.embedding[axis], t.embedding[axis]) AS beyond_chance
    FROM steps JOIN result s ON s.product_id = source JOIN result t ON t.product_id = target,
        range(1, 33) AS numbered (axis)
    GROUP BY axis
)
SELECT count(*) FILTER ((
        clicks = training_clicks AND len(embedding) = 32
        AND abs(list_dot_product(embedding, embedding) - 1) < 1e-6
    ) IS NOT TRUE) AS unfit,
    (FROM axes SELECT coalesce(max(pairs), 0)) AS pairs,
    (FROM axes SELECT sum(beyond_chance)) AS beyond_chance
FROM trained FULL JOIN result USING (product_id)"""


@parametrize_shops
def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, shops, shop
):
    recommendations_df = learning.learn_user_recommendations(spark, shops[shop])
    metrics = query_single_row(
        RECOMMENDATION_QUALITY_SQL, shops[shop], recommendations_df
    )
    assert (metrics.unfit_products, metrics.unfit_lists) == (0, 0)
    if shop == "large" or metrics.returning_users >= 300:
        assert metrics.hits > metrics.baseline_hits


@parametrize_shops
def test_purchase_propensity_meets_auc_and_calibration_thresholds(spark, shops, shop):
    scored_df = learning.learn_purchase_propensity(spark, shops[shop])
    metrics = query_single_row(PROPENSITY_QUALITY_SQL, shops[shop], scored_df)
    assert metrics.unfit == 0
    if shop == "large" or min(metrics.buyers, metrics.browsers) >= 200:
        assert metrics.area_under_roc >= 0.65
        assert abs(metrics.bias) <= 0.05


@parametrize_shops
def test_forecast_beats_zero_and_previous_hour_baselines(spark, shops, shop):
    forecast_df = learning.learn_click_forecast(spark, shops[shop])
    metrics = query_single_row(FORECAST_QUALITY_SQL, shops[shop], forecast_df)
    assert metrics.unfit == 0
    if shop == "large" or metrics.clicks >= 1_000:
        assert metrics.error <= 0.9 * metrics.baseline


@parametrize_shops
def test_segment_clustering_cost_beats_top_category_baseline(spark, shops, shop):
    metrics = query_single_row(
        SEGMENT_QUALITY_SQL,
        shops[shop],
        learning.learn_user_segments(spark, shops[shop]),
    )
    assert (metrics.unfit, metrics.split_twins) == (0, 0)
    if shop != "empty":
        assert metrics.misplaced <= 0.05 * metrics.users
        assert metrics.cost <= 0.9 * metrics.baseline


@parametrize_shops
def test_embeddings_of_consecutive_clicks_are_more_similar_than_random_pairs(
    spark, shops, shop
):
    embeddings_df = learning.learn_product_vectors(spark, shops[shop])
    metrics = query_single_row(VECTOR_QUALITY_SQL, shops[shop], embeddings_df)
    assert metrics.unfit == 0
    if shop == "large" or metrics.pairs >= 1_000:
        assert metrics.beyond_chance >= 0.1


def test_embedding_quality_is_robust_to_product_skew(spark, shops, tmp_path):
    skew_expr = "if(hash(event_id, event_ts_ms) % 3 = 0, 7, product_id) AS product_id"
    data_dir = write_shop_tables(tmp_path)
    skewed_clicks = run_sql(
        f"SELECT * REPLACE ({skew_expr}) FROM raw_clicks", shops["large"]
    )
    pq.write_table(skewed_clicks, tmp_path / "raw_clicks.parquet")
    metrics = query_single_row(
        VECTOR_QUALITY_SQL, data_dir, learning.learn_product_vectors(spark, data_dir)
    )
    assert metrics.unfit == 0 and metrics.beyond_chance >= 0.1
