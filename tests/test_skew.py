"""Tests that skew-handling operators match brute-force results and distribute the work."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from clickrank import schemas
from clickrank.operators import affinity, graph, hot_keys, ordering, overlap, personal
from clickrank.operators.itemsets import find_frequent_itemsets
from clickrank.operators.overlap import OverlapLimits
from clickrank.plans import affinity_sql
from clickrank.session import preferring
from clickrank.sources.shop import ShopData
from tests.support import (
    assert_same_rows,
    click,
    frame,
    order,
    get_physical_plan,
    rows,
    run_sql,
    write_shop_tables,
)

# Low enough that a 12-product basket counts as wide and the work spans several tiles and groups.
SMALL_LIMITS = OverlapLimits(pairs_per_row=1, tile_size=4, huddle_size=2)


def make_numeric_df(spark, columns: str, records):
    schema = dict.fromkeys(columns.split(), "bigint")
    return frame(spark, schema, [dict(zip(schema, record)) for record in records])


@pytest.fixture(scope="module")
def crawled(spark, tmp_path_factory) -> ShopData:
    """Build clicks and orders with many small baskets and a few covering most of the catalogue."""
    rng = random.Random(3)
    basket_sizes = [2] * 40 + [3] * 10 + [12] * 4 + [45, 55, 60]
    pairs = [
        (n, item)
        for n, size in enumerate(basket_sizes)
        for item in rng.sample(range(60), size)
    ]
    clicks = [click(item, 0, user_id=basket) for basket, item in pairs]
    orders = [order(item, order_id=basket) for basket, item in pairs]
    folder = write_shop_tables(
        tmp_path_factory.mktemp("crawled"), raw_clicks=clicks, raw_orders=orders
    )
    return ShopData(spark, folder)


@pytest.mark.parametrize("hot", [7, None])
def test_salted_join_spreads_hot_key_across_partitions(spark, hot):
    key = when(col("id") % 3 == 0, lit(hot)).otherwise(col("id")).alias("key")
    left_df = spark.range(300_000, numPartitions=32).select(key)
    lookup_df = spark.range(9).toDF("key")
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with preferring(spark, shuffle_conf):
        joined_df = hot_keys.salted_join(
            left_df, lookup_df.withColumn("value", lit(1)), "key", how="left"
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("value"))
            .collect()
        )
    assert sum(size for _, size, _ in partition_counts) == 300_000
    assert sum(matched for _, _, matched in partition_counts) == (100_006 if hot else 6)
    assert max(size for _, size, _ in partition_counts) < 2 * 300_000 / 8


def test_lookup_join_broadcasts_only_within_size_threshold(spark):
    def is_broadcast(row_count: int) -> bool:
        joined_df = hot_keys.lookup_join(spark.range(10), spark.range(row_count), "id")
        return "Broadcast" in get_physical_plan(joined_df)

    broadcast_conf = {
        hot_keys.BROADCAST_BYTES_CONF: "1600",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with preferring(spark, broadcast_conf):
        assert (is_broadcast(100), is_broadcast(101)) == (True, False)


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_sums_carry_across_range_buckets(spark, inclusive):
    rng = random.Random(1)
    records = [
        (key, position, rng.randrange(-5, 9))
        for key in (1, None)
        for position in range(-40, 40, 3)
    ]
    totals_df = ordering.add_running_aggregate(
        make_numeric_df(spark, "key at value", records),
        "total",
        F.sum,
        "value",
        keys=["key"],
        order=["at"],
        span=7,
        inclusive=inclusive,
    )

    def compute_expected_total(key, position):
        preceding_values = [
            value for k, t, value in records if k == key and t < position + inclusive
        ]
        return sum(preceding_values) if preceding_values else None

    assert_same_rows(
        rows(totals_df), [(*row, compute_expected_total(*row[:2])) for row in records]
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.add_global_row_number(
            spark.range(500), [(col("id") % 3).desc(), "id"]
        )
    sorted_ids = sorted(range(500), key=lambda row_id: (-(row_id % 3), row_id))
    assert len(numbered_df.inputFiles()) == 8
    assert rows(numbered_df, "rank_no", "id") == list(enumerate(sorted_ids, start=1))


def test_top_k_over_spans_matches_brute_force_at_each_position(spark):
    rng = random.Random(2)
    spans = [(n, *sorted([rng.randrange(40), rng.randrange(40)])) for n in range(60)]
    top_k_df = ordering.top_k_over_spans(
        make_numeric_df(spark, "id a b", spans), "at", "a", "b", ["id"], 3
    )
    expected = [
        (position, rank_no, span_id)
        for position in range(40)
        for rank_no, span_id in enumerate(
            [n for n, start, end in spans if start <= position <= end][:3], 1
        )
    ]
    assert rows(top_k_df, "at", "rank_no", "id") == expected


def test_top_k_unseen_reads_later_pages_when_most_products_are_seen(spark):
    seen = {
        1: set(),
        2: set(range(50)) - {4, 17, 49},
        3: set(range(50)),
        4: set(range(0, 99, 2)),
    }
    ranking_df = make_numeric_df(
        spark, "product_id rank_no", [(item, item + 1) for item in range(50)]
    )
    seen_df = make_numeric_df(
        spark, "user_id product_id", [(u, item) for u in seen for item in seen[u]] * 2
    )
    users_df = make_numeric_df(spark, "user_id", [(user,) for user in seen])
    recommendations_df = personal.top_k_unseen(
        users_df, ranking_df, seen_df, k=5, page_size=4
    )
    assert rows(recommendations_df, "user_id", "rank_no", "product_id") == [
        (user, rank_no, item)
        for user in seen
        for rank_no, item in enumerate(sorted(set(range(50)) - seen[user])[:5], start=1)
    ]


def test_long_chain_and_star_each_form_one_connected_component(spark):
    edges = [(node, node + 1) for node in range(-5, 294)] + [
        (1_000, n) for n in range(500, 700)
    ]
    components_df = graph.connected_components(
        make_numeric_df(spark, "a b", edges).repartition(8)
    )
    node_counts = Counter(rows(components_df, "component", "component_size"))
    assert node_counts == {(-5, 300): 300, (500, 201): 201}


def test_pagerank_matches_reference_for_odd_iteration_count(spark):
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (4, 1), (4, -5)]
    out_degree = Counter(source for source, _ in edges)
    ranks = dict.fromkeys([1, 2, 3, 4, -5], 1 / 5)
    for _ in range(3):
        dangling_share = (
            sum(value for node, value in ranks.items() if node not in out_degree) / 5
        )
        inflow = {
            n: sum(ranks[src] / out_degree[src] for src, dst in edges if dst == n)
            for n in ranks
        }
        ranks = {
            node: 0.15 / 5 + 0.85 * (dangling_share + inflow[node]) for node in ranks
        }
    assert_same_rows(
        rows(graph.pagerank(make_numeric_df(spark, "a b", edges), 3)), ranks.items()
    )


def test_co_clicked_products_match_sql_with_crawler_traffic(crawled):
    neighbours_df = affinity.find_co_clicked_products(
        crawled.clicks(), limits=SMALL_LIMITS
    )
    assert_same_rows(
        rows(neighbours_df),
        rows(run_sql(affinity_sql.CO_CLICKED_PRODUCTS, crawled.folder)),
    )


def test_similar_audiences_match_sql_with_crawler_traffic(crawled):
    pairs_df = affinity.similar_audiences(crawled.clicks(), limits=SMALL_LIMITS)
    assert_same_rows(
        rows(pairs_df), rows(run_sql(affinity_sql.SIMILAR_AUDIENCES, crawled.folder))
    )


def test_product_groups_match_sql_with_large_orders(crawled):
    groups_df = affinity.product_groups(crawled.orders(), limits=SMALL_LIMITS)
    assert rows(groups_df) == rows(run_sql(affinity_sql.PRODUCT_GROUPS, crawled.folder))


def test_product_groups_are_exact_for_sparse_edges_from_large_orders_only(spark):
    rng = random.Random(4)
    baskets_by_item = {
        item: set(rng.sample(range(12), rng.randint(3, 6))) for item in range(70)
    }
    group_by_item = {item: item for item in baskets_by_item}
    for (a, baskets_a), (b, baskets_b) in combinations(baskets_by_item.items(), 2):
        if 5 * len(baskets_a & baskets_b) >= 4 * max(len(baskets_a), len(baskets_b)):
            low, high = sorted((group_by_item[a], group_by_item[b]))
            group_by_item = {
                item: low if group_id == high else group_id
                for item, group_id in group_by_item.items()
            }
    order_lines = [
        order(item, order_id=n)
        for item, baskets in baskets_by_item.items()
        for n in baskets
    ]
    groups_df = affinity.product_groups(
        frame(spark, schemas.ORDER, order_lines), 0.8, limits=SMALL_LIMITS
    )
    assert rows(groups_df, "product_id", "group_id") == sorted(group_by_item.items())
    assert 20 < len(set(group_by_item.values())) < 60


def test_frequent_itemset_support_includes_large_orders(spark):
    baskets = [
        range(60),
        range(2, 70),
        [1, 2, 3, 4],
        [1, 2, 3],
        [4, 65],
        [4, 65],
        [80, 81],
    ]
    order_lines = [
        order(item, order_id=n) for n, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        frame(spark, schemas.ORDER, order_lines), 3, SMALL_LIMITS
    )
    candidates = {
        itemset
        for basket in baskets[2:]
        for n in (2, 3, 4)
        for itemset in combinations(basket, n)
    }
    support = [
        (itemset, sum(set(itemset) <= set(basket) for basket in baskets))
        for itemset in candidates
    ]
    expected = sorted(entry for entry in support if entry[1] >= 3)
    assert rows(itemsets_df, "product_ids", "basket_count") == expected


def test_two_full_catalogue_crawlers_do_not_cause_pair_explosion(spark):
    product_count = 50_000
    clicks_df = spark.range(2 * product_count).selectExpr(
        "id % 2 AS user_id", "id DIV 2 AS product_id"
    )
    neighbours_df = affinity.find_co_clicked_products(clicks_df, k=1)
    expected = [(0, 1)] + [(product, 0) for product in range(1, product_count)]
    assert rows(neighbours_df, "product_id", "neighbour_id") == expected


@pytest.mark.parametrize(
    "relate", [affinity.similar_audiences, affinity.product_groups]
)
def test_candidate_pairs_scale_near_linearly_with_thirty_distinct_crawlers(
    spark, monkeypatch, relate
):
    """Each crawler visits a random quarter of the catalogue; each product is in 20 other baskets."""
    pair_counts = Counter()
    generate_pairs = overlap._meetings

    def generate_and_count_pairs(*args):
        pairs_df = generate_pairs(*args)
        pair_counts[product_count] += pairs_df.count()
        return pairs_df

    monkeypatch.setattr(overlap, "_meetings", generate_and_count_pairs)
    for product_count in (2_000, 8_000):
        is_crawler = col("id") % 50 < 30
        basket_id = when(is_crawler, -1 - col("id") % 50).otherwise(col("id"))
        sampled_df = spark.range(50 * product_count).filter(
            ~is_crawler | (xxhash64("id") % 4 == 0)
        )
        projected_df = sampled_df.select(
            expr("id DIV 50"), basket_id, basket_id, lit(1)
        )
        events_df = projected_df.toDF("product_id", "user_id", "order_id", "quantity")
        # With this pair limit, crawler baskets count as wide in the smaller catalogue too.
        relate(events_df, limits=OverlapLimits(pairs_per_row=1)).collect()
    brute_force_pair_count = 30 * 2_000 * 1_999 / 2
    assert (
        pair_counts[8_000] <= 5 * max(pair_counts[2_000], 2_000)
        and pair_counts[8_000] < brute_force_pair_count / 50
    )
