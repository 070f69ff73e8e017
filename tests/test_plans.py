"""Every deterministic plan matches its reference SQL on realistic, edge-case and empty data."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from clickrank.operators.hot_keys import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from clickrank.plans import (
    affinity,
    affinity_sql,
    audience,
    audience_sql,
    history,
    history_sql,
    learning,
    learning_sql,
    rankings,
    rankings_sql,
    recommendations,
    recommendations_sql,
    streams,
    streams_sql,
    topics,
    topics_sql,
    warehouse,
    warehouse_sql,
)
from clickrank.session import preferring
from tests.support import W0, assert_same_rows, click, rows, run_sql, write_shop_tables

REFERENCE_SQL_BY_PLAN = {
    recommendations.refresh_recommendations: recommendations_sql.MART_FROM_COUNT_LOG,
    recommendations.clicks_to_recommendations: recommendations_sql.MART_FROM_CLICK_TOPIC,
    recommendations.stream_refresh_recommendations: recommendations_sql.MART_FROM_COUNT_STREAM,
    recommendations.reload_raw_orders: recommendations_sql.RELOADED_ORDERS,
    recommendations.order_file_report: recommendations_sql.ORDER_LINE_OUTCOMES,
    recommendations.publish_serving_keys: recommendations_sql.SERVING_KEYS,
    recommendations.rank_all_products: recommendations_sql.ALL_PRODUCT_RANKS,
    streams.stream_click_window_counts: streams_sql.CLOSED_WINDOW_COUNTS,
    streams.stream_guarded_window_counts: streams_sql.GUARDED_WINDOW_COUNTS,
    streams.stream_arrival_window_counts: streams_sql.ARRIVAL_WINDOW_COUNTS,
    streams.stream_late_click_drop: streams_sql.COUNTS_WITH_RESTART,
    streams.stream_ingest_clicks: streams_sql.INGESTED_CLICKS,
    streams.stream_order_file_totals: streams_sql.MERGED_ORDER_TOTALS,
    streams.stream_product_popularity: streams_sql.RUNNING_POPULARITY,
    streams.stream_window_rankings: streams_sql.CLOSED_WINDOW_RANKINGS,
    streams.stream_deduplicated_counts: streams_sql.DEDUPLICATED_COUNTS,
    streams.stream_sliding_counts: streams_sql.SLIDING_COUNTS,
    streams.stream_click_sessions: streams_sql.CLOSED_SESSIONS,
    streams.stream_click_order_matches: streams_sql.CLICK_ORDER_MATCHES,
    topics.publish_clicks: topics_sql.PUBLISHED_CLICKS,
    topics.decode_click_messages: topics_sql.DECODED_CLICKS,
    topics.decode_count_messages: topics_sql.DECODED_COUNTS,
    topics.latest_window_snapshot: topics_sql.LATEST_WINDOW_SNAPSHOT,
    topics.count_log_health: topics_sql.COUNT_LOG_HEALTH,
    topics.rollup_window_counts: topics_sql.ROLLED_UP_COUNTS,
    topics.late_click_audit: topics_sql.LATE_CLICKS,
    topics.compare_event_and_arrival_counts: topics_sql.CLOCK_DISAGREEMENTS,
    warehouse.ensure_warehouse_tables: warehouse_sql.WAREHOUSE_COLUMNS,
    warehouse.build_popular_products: warehouse_sql.POPULAR_PRODUCTS,
    warehouse.build_trailing_top_products: warehouse_sql.TRAILING_MART,
    warehouse.check_model_product_ids: warehouse_sql.NULL_PRODUCT_IDS,
    warehouse.top_products_latest_window: warehouse_sql.LATEST_WINDOW_MART,
    warehouse.order_totals: warehouse_sql.ORDER_TOTALS,
    warehouse.batch_window_counts: warehouse_sql.WINDOW_COUNTS,
    warehouse.enrich_clicks: warehouse_sql.ENRICHED_CLICKS,
    warehouse.deduplicate_clicks: warehouse_sql.DEDUPLICATED_CLICKS,
    warehouse.source_quality_report: warehouse_sql.SOURCE_QUALITY,
    history.archive_clicks_by_date: history_sql.ARCHIVE_COVERAGE,
    history.compact_count_log: history_sql.COMPACTED_COUNTS,
    history.repair_window_counts: history_sql.REPAIRED_COUNTS,
    history.backfill_window_rankings: history_sql.LOGGED_WINDOW_RANKINGS,
    history.product_daily_facts: history_sql.DAILY_FACTS,
    rankings.replay_scheduled_refreshes: rankings_sql.REPLAYED_REFRESHES,
    rankings.served_ranking_staleness: rankings_sql.REFRESH_STALENESS,
    rankings.point_in_time_rankings: rankings_sql.POINT_IN_TIME_RANKINGS,
    rankings.category_top_products: rankings_sql.CATEGORY_RANKINGS,
    rankings.score_weight_sweep: rankings_sql.WEIGHT_SWEEP,
    rankings.ranking_changes: rankings_sql.RANKING_CHANGES,
    rankings.top_ten_streaks: rankings_sql.TOP_TEN_STREAKS,
    rankings.ranking_backtest: rankings_sql.BACKTEST,
    rankings.trending_products: rankings_sql.TRENDING_PRODUCTS,
    rankings.decayed_popularity: rankings_sql.DECAYED_POPULARITY,
    audience.click_sessions: audience_sql.SESSIONS,
    audience.last_click_attribution: audience_sql.ATTRIBUTED_LINES,
    audience.product_conversion: audience_sql.CONVERSION,
    audience.category_traffic_totals: audience_sql.CATEGORY_TOTALS,
    audience.flood_filtered_counts: audience_sql.FLOOD_FILTERED_COUNTS,
    audience.unbought_top_products_per_user: audience_sql.UNBOUGHT_TOP_PRODUCTS,
    audience.publish_user_features: audience_sql.USER_PROFILES,
    audience.buyer_retention_cohorts: audience_sql.RETENTION_COHORTS,
    affinity.co_clicked_products: affinity_sql.CO_CLICKED_PRODUCTS,
    affinity.approx_similar_audiences: affinity_sql.SIMILAR_AUDIENCES,
    affinity.next_product_transitions: affinity_sql.TRANSITIONS,
    affinity.product_pagerank: affinity_sql.PAGERANK,
    affinity.product_groups: affinity_sql.PRODUCT_GROUPS,
    affinity.varied_top_products: affinity_sql.DIVERSIFIED_TOP_PRODUCTS,
    affinity.frequent_product_sets: affinity_sql.FREQUENT_PRODUCT_SETS,
    learning.learn_score_weights: learning_sql.SCORE_WEIGHTS,
}


def run(spark, plan, data_dir: str) -> pa.Table:
    return plan(spark, data_dir).toArrow()


def assert_matches_sql(actual: pa.Table, plan, data_dir: str) -> None:
    expected = run_sql(REFERENCE_SQL_BY_PLAN[plan], data_dir)
    if "updated_at" in actual.column_names:
        assert actual["updated_at"].null_count == 0
        assert len(actual["updated_at"].unique()) <= 1
        actual = actual.drop_columns("updated_at")
    assert actual.column_names == expected.column_names
    assert_same_rows(rows(actual), rows(expected))


@pytest.fixture(scope="module")
def results(request, spark, shops) -> dict[tuple, Future]:
    """Run the selected cases concurrently, since each leaves most cores idle on such small data."""
    selected_tests = [
        test for test in request.session.items if "results" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["plan"], test.callspec.params["shop"])
        for test in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (plan, shop): pool.submit(run, spark, plan, shops[shop])
            for plan, shop in cases
        }


@pytest.mark.parametrize("shop", ["sample", "odd", "empty"])
@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN)
def test_plan_matches_reference_sql(results, shops, plan, shop):
    actual = results[plan, shop].result()
    assert_matches_sql(actual, plan, shops[shop])
    assert len(actual) > 0 or shop == "empty"


@pytest.mark.parametrize(
    "plan",
    [
        audience.click_sessions,
        audience.last_click_attribution,
        audience.product_conversion,
        audience.flood_filtered_counts,
        audience.unbought_top_products_per_user,
        affinity.co_clicked_products,
        affinity.next_product_transitions,
        affinity.product_pagerank,
        affinity.product_groups,
        affinity.frequent_product_sets,
        streams.stream_click_order_matches,
    ],
)
def test_plan_matches_reference_sql_with_salted_keys_and_no_broadcast(
    spark, shops, plan
):
    skew_conf = {BROADCAST_BYTES_CONF: "-1", HOT_KEY_ROWS_CONF: "2"}
    with preferring(spark, skew_conf | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(run(spark, plan, shops["odd"]), plan, shops["odd"])


@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_sliding_counts,
        warehouse.top_products_latest_window,
        warehouse.enrich_clicks,
        history.archive_clicks_by_date,
        rankings.trending_products,
        audience.click_sessions,
        learning.learn_score_weights,
    ],
)
def test_plan_handles_event_timestamps_at_int64_limits(spark, tmp_path, plan):
    timestamps = [-(2**63), -(2**63) + 600_000, W0, 2**63 - 600_000, 2**63 - 1]
    data_dir = write_shop_tables(
        tmp_path, raw_clicks=[click(1, ts_ms, user_id=1) for ts_ms in timestamps] * 5
    )
    assert len(run(spark, plan, data_dir)) > 0
