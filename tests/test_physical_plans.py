"""Physical plan tests: scan pruning, limit pushdown, and no Python UDFs or cross joins."""

import re

import pytest

from clickrank.jobs import history
from clickrank.operators import clicks, count_log, ranking
from clickrank.operators.messages import decode_counts
from clickrank.plans import audience, rankings, topics, warehouse
from clickrank.plans.sandbox import RUN_TIME
from clickrank.sources.files import repartition_small_scan
from clickrank.sources.shop import ShopData
from tests.support import get_physical_plan


@pytest.fixture
def shop(spark, shops) -> ShopData:
    return ShopData(spark, shops["sample"])


def test_trailing_ranking_prunes_scans_and_avoids_global_sort(shop):
    counts_df = clicks.popular_products(shop.clicks(), RUN_TIME)
    physical_plan = get_physical_plan(ranking.top_products(counts_df, shop.orders()))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts_ms,1741305180000\)",
        physical_plan,
    )
    assert "ReadSchema: struct<product_id:bigint,event_ts_ms:bigint>" in physical_plan
    assert (
        "ReadSchema: struct<product_id:bigint,quantity:bigint,price:double>"
        in physical_plan
    )
    assert "TakeOrderedAndProject" in physical_plan


def test_window_counts_use_partial_aggregation_and_single_shuffle(shop):
    physical_plan = get_physical_plan(
        clicks.count_tumbling_window_clicks(shop.clicks())
    )
    assert physical_plan.count(") Exchange") == 1 and "partial_count" in physical_plan


def test_window_rankings_apply_limit_before_shuffle(shop):
    ranked_df = ranking.top_products_by(
        clicks.count_tumbling_window_clicks(shop.clicks()), shop.orders()
    )
    assert "row_number(), 10, Partial" in get_physical_plan(ranked_df)


def test_snapshot_pushes_down_arrival_time_filter(shop):
    snapshot_df = count_log.get_latest_window_snapshot(
        decode_counts(shop.count_topic().read())
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(arrival_ts",
        get_physical_plan(snapshot_df),
    )


def test_date_filter_uses_partition_pruning(spark, shop, tmp_path):
    archive = history.get_click_archive_table(spark, str(tmp_path))
    history.archive_clicks(shop.clicks(), archive)
    physical_plan = get_physical_plan(
        archive.read().filter(archive.is_on(RUN_TIME.date()))
    )
    assert re.search(r"PartitionFilters: .*click_date#\d+ = 2025-03-06", physical_plan)


def test_scan_with_one_partition_per_core_is_not_repartitioned(spark):
    df = spark.range(1_000, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df


@pytest.mark.parametrize(
    "plan",
    [
        topics.decode_click_messages,
        topics.rollup_window_counts,
        warehouse.enrich_clicks,
        warehouse.deduplicate_clicks,
        rankings.point_in_time_rankings,
        rankings.score_weight_sweep,
        rankings.ranking_backtest,
        audience.click_sessions,
        audience.unbought_top_products_per_user,
    ],
)
def test_plan_has_no_python_udf_single_partition_or_cross_join(spark, shop, plan):
    physical_plan = get_physical_plan(plan(spark, shop.folder))
    assert not re.search(
        "EvalPython|SinglePartition|CartesianProduct|NestedLoopJoin", physical_plan
    )
