"""Boundary-condition tests for reports, using small inputs and hand-computed expected results.

The malformed messages and CSV lines are synthetic.
"""

from datetime import date

import pytest

from clickrank.functions.instants import DAY_MS, HOUR_MS, to_epoch_millis
from clickrank.plans import (
    affinity,
    audience,
    rankings,
    recommendations,
    topics,
    warehouse,
)
from clickrank.plans.sandbox import RUN_TIME
from tests.support import (
    W0,
    W1,
    W2,
    W3,
    assert_same_rows,
    at,
    click,
    count,
    messages,
    order,
    rows,
    write_shop_tables,
)

HALF_HOUR, RUN = 1_800_000, 600_000
W4 = W3 + 300_000
MIDNIGHT_MS = W0 + 8 * HOUR_MS
SATURDAY = date(2024, 3, 9)
SUNDAY = date(2024, 3, 10)


@pytest.fixture
def report(spark, tmp_path):
    """Run a plan on the given tables and return its rows, optionally selecting columns."""

    def run_plan(plan, *columns: str, **tables) -> list[tuple]:
        return rows(plan(spark, write_shop_tables(tmp_path, **tables)), *columns)

    return run_plan


def make_timed_messages(*timed_payloads: tuple) -> list[dict]:
    """Build messages in offset order from ``(arrival_ms, payload)`` pairs."""
    return [
        messages([payload], offset, arrival_ms=arrival_ms)[0]
        for offset, (arrival_ms, payload) in enumerate(timed_payloads)
    ]


def test_log_health_distinguishes_duplicates_from_conflicts_and_counts_missing_windows(
    report,
):
    unaligned = count(1, W3, 1) | {"window_end_ms": W4 + 1}
    log = make_timed_messages(
        (W1 - 1, count(1, W0, 5)),
        (W1 + 7, count(1, W0, 5)),
        (W1, count(2, W0, 5)),
        (W1, count(2, W0, 6)),
        (W4, count(3, W0, None)),
        (W2, count(1, W1, 0)),
        (W4, unaligned),
    )
    assert report(topics.count_log_health, count_messages=log) == [
        (W1, 4, 2, 1, -1, 7, 0),
        (W2, 1, 1, 0, 0, 0, 0),
        (W4 + 1, 1, 1, 0, -1, -1, 2),
    ]


def test_window_ending_at_midnight_rolls_up_into_previous_day(report):
    last, first = MIDNIGHT_MS - 300_000, MIDNIGHT_MS
    log = messages(
        [count(1, last, 9), count(1, last, 4), count(1, W0, 0), count(1, first, 2)]
    )
    assert report(topics.rollup_window_counts, count_messages=log) == [
        ("day", at(MIDNIGHT_MS - DAY_MS), 1, 4, 2, 4),
        ("day", at(MIDNIGHT_MS), 1, 2, 1, 2),
        ("hour", at(W0), 1, 0, 1, 0),
        ("hour", at(MIDNIGHT_MS - HOUR_MS), 1, 4, 1, 4),
        ("hour", at(MIDNIGHT_MS), 1, 2, 1, 2),
    ]


def test_lateness_threshold_is_inclusive_and_applied_per_partition(report):
    event_times = [W1 - 1, W0, W1, W0, W1 + 4_999, W0, W1 + 5_000, W0]
    log = messages([click(None, W3), *(click(1, millis) for millis in event_times)])
    log += messages([click(1, W0)], 99, partition=1)
    actual = report(topics.late_click_audit, click_messages=log)
    assert actual[:3] == [(0, 0, 8, 3, 3 / 8), (0, 5, 8, 1, 1 / 8), (0, 60, 8, 0, 0.0)]
    assert actual[5] == (1, 0, 1, 0, 0.0) and len(actual) == 10


def test_event_and_arrival_time_counts_differ_only_across_window_boundaries(report):
    log = make_timed_messages(
        (W1 - 1, click(1, W0)), (W1, click(2, W1 - 1)), (W1, click(3, None))
    )
    assert report(topics.compare_event_and_arrival_counts, click_messages=log) == [
        (2, W0, 1, 0, -1),
        (2, W1, 0, 1, 1),
        (3, W1, 0, 1, 1),
    ]


def test_refresh_reads_messages_arriving_strictly_before_run_time(report):
    log = make_timed_messages(
        (W2 - 1, count(9, W0, 1)),
        (W2 - 1, count(1, W0, 1)),
        (W2, count(1, W0, 5)),
        (W2 + RUN, count(None, W1, 5)),
    )
    columns = "run_ts", "rank_no", "product_id", "click_count"
    assert report(
        rankings.replay_scheduled_refreshes, *columns, count_messages=log
    ) == [
        (at(W2), 1, 9, 1),
        (at(W2), 2, 1, 1),
        (at(W4), 1, 1, 5),
        (at(W4), 2, 9, 1),
    ]


def test_staleness_reports_every_run_and_detects_emptied_mart(report):
    log = make_timed_messages(
        (W0, "oops"),
        (W0 + RUN, {"product_id": 1, "click_count": 1}),
        (W0 + 2 * RUN, count(1, W0, 1)),
        (W0 + 4 * RUN, count(None, W1, 1)),
        (W0 + 5 * RUN, count(1, W3, 1)),
    )
    assert report(rankings.served_ranking_staleness, count_messages=log) == [
        (at(W0 + RUN), False, None, None, 0),
        (at(W0 + 2 * RUN), True, None, None, 0),
        (at(W0 + 3 * RUN), True, W1, 1_500_000, 0),
        (at(W0 + 4 * RUN), True, W1, 2_100_000, 0),
        (at(W0 + 5 * RUN), False, W2, None, 0),
        (at(W0 + 6 * RUN), True, W4, 2_400_000, 2),
    ]


def test_file_report_skips_header_only_if_valid_and_on_first_line(report):
    header = "product_id,quantity,price"
    files = {
        "a": [header, "1,1,1", " ", header, "1,1", "1,1,1e999"],
        "b": ["1,1,1", header],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    assert report(recommendations.order_file_report, order_csv_lines=lines) == [
        ("a", "accepted", 1, "1,1,1"),
        ("a", "repeated_header", 1, header),
        ("a", "unreadable_number", 1, "1,1,1e999"),
        ("a", "wrong_field_count", 1, "1,1"),
        ("b", "no_header", 2, "1,1,1"),
    ]


def test_point_in_time_rankings_exclude_orders_at_window_end(report):
    clicks = [click(product, millis) for product in (1, 2, 3) for millis in (W0, W1)]
    orders = [order(3, 1, order_ms=W1 - 1), order(2, 5, order_ms=W1), order(1, 99)]
    columns = "window_end_ms", "rank_no", "product_id", "total_orders"
    actual = report(
        rankings.point_in_time_rankings, *columns, raw_clicks=clicks, raw_orders=orders
    )
    assert actual[:3] == [(W1, 1, 3, 1), (W1, 2, 1, 0), (W1, 3, 2, 0)]
    assert actual[3:] == [(W2, 1, 2, 5), (W2, 2, 3, 1), (W2, 3, 1, 0)]


def test_category_rankings_ignore_case_and_whitespace_and_keep_daily_top_ten(report):
    clicks = [click(product, MIDNIGHT_MS - 1, category="toys") for product in range(11)]
    clicks += [click(10, W0, category=" TOYS ")]
    clicks += [click(1, MIDNIGHT_MS), click(1, MIDNIGHT_MS, category="")]
    columns = "click_date", "category", "rank_no", "product_id", "click_count"
    assert report(rankings.category_top_products, *columns, raw_clicks=clicks) == [
        (SATURDAY, "toys", 1, 10, 2),
        *((SATURDAY, "toys", product + 2, product, 1) for product in range(9)),
        (SUNDAY, "unknown", 1, 1, 2),
    ]


def test_weight_sweep_breaks_ties_by_lowest_product_id(report):
    clicks = [click(product, W0) for product in range(10)] * 2 + [click(10, W0)]
    actual = report(
        rankings.score_weight_sweep, raw_clicks=clicks, raw_orders=[order(10, 1)]
    )
    assert actual == [
        (t, 10, 9, 0, 10) if t < 5 else (t, 10, 10, 1, 10) for t in range(11)
    ]


def test_ranking_changes_compare_against_previous_non_empty_window(report):
    clicks = [click(product, W1 - 1) for product in (1, 2, 3, 4)]
    clicks += [click(product, W3) for product in (2, 2, 1, 3, 5)]
    assert report(rankings.ranking_changes, raw_clicks=clicks) == [
        *((W1, product, product, None, "entered") for product in (1, 2, 3, 4)),
        (W4, 1, 2, 1, "down"),
        (W4, 2, 1, 2, "up"),
        (W4, 3, 3, 3, "same"),
        (W4, 4, None, 4, "left"),
        (W4, 5, 4, None, "entered"),
    ]


def test_empty_window_ends_streak(report):
    clicks = [
        click(2, W1 - 1),
        click(1, W0),
        click(2, W1),
        click(2, W2 - 1),
        click(2, W3),
    ]
    assert report(rankings.top_ten_streaks, raw_clicks=clicks) == [
        (1, W0, W1, 1, 1, 1),
        (2, W0, W2, 2, 1, 3),
        (2, W3, W4, 1, 1, 1),
    ]


def test_backtest_uses_only_purchases_in_next_window(report):
    clicks = [click(1, W0), click(1, W0), click(2, W0)]
    orders = [order(2, 1, order_ms=millis) for millis in (W1 - 1, W1, W2)]
    orders += [order(3, 1, order_ms=W2 - 1), order(1, 0, order_ms=W1)]
    assert report(rankings.ranking_backtest, raw_clicks=clicks, raw_orders=orders) == [
        ("blend", SATURDAY, 2, 1, 0.5, 0.25),
        ("clicks", SATURDAY, 2, 1, 0.5, 0.25),
        ("orders", SATURDAY, 2, 1, 0.5, 0.5),
    ]


def test_trending_requires_at_least_five_clicks_and_three_times_trailing_hour_mean(
    report,
):
    clicks = [click(product, W0) for product in (1, 2, 3)] * 5 + [click(4, W0)] * 4
    clicks += [click(1, W0 - HOUR_MS)] * 20 + [
        click(2, W0 - 1),
        click(3, W0 - HOUR_MS - 1),
    ] * 21
    assert report(rankings.trending_products, raw_clicks=clicks) == [
        (1, W0 - HOUR_MS, 20, 0, None),
        (1, W0, 5, 20, 3.0),
        (2, W0 - 300_000, 21, 0, None),
        (3, W0 - HOUR_MS - 300_000, 21, 0, None),
        (3, W0, 5, 0, None),
    ]


def test_popularity_decays_by_half_life_and_clamps_future_timestamps(report):
    now = to_epoch_millis(RUN_TIME)
    clicks = [click(1, now - hours * HOUR_MS) for hours in (-9, 6, 12)]
    orders = [
        order(1, 8, order_ms=now - 14 * DAY_MS),
        order(1, -5, order_ms=now),
        order(1, 9),
    ]
    actual = report(rankings.decayed_popularity, raw_clicks=clicks, raw_orders=orders)
    assert_same_rows(actual, [(1, 1.75, 4.0, 2.425)])


def test_session_gap_and_conversion_window_include_exactly_thirty_minutes(report):
    second = W0 + HALF_HOUR
    third = W0 + 2 * HALF_HOUR + 1
    clicks = [
        click(1, W0, 1),
        click(None, second, 1),
        click(1, third, 1),
        click(1, W0, 2),
    ]
    orders = [
        order(5, user_id=1, order_ms=millis)
        for millis in (third - 1, third + HALF_HOUR + 1)
    ]
    orders += [order(5, user_id=2, order_ms=W0), order(5, 0, user_id=1, order_ms=third)]
    assert report(audience.click_sessions, raw_clicks=clicks, raw_orders=orders) == [
        (1, 1, W0, second, 2, 1, True),
        (1, 2, third, third, 1, 1, False),
        (2, 1, W0, W0, 1, 1, True),
    ]


def test_attribution_looks_back_exactly_one_day_and_breaks_ties_by_lowest_event_id(
    report,
):
    clicks = [click(1, W0 - DAY_MS, 1, "day"), click(2, W0 - DAY_MS - 1, 1, "older")]
    clicks += [click(2, W0 + 1, 1, "later"), click(4, W0, None, "guest")]
    clicks += [click(3, W0, 1, event_id) for event_id in ("a", None, "B")]
    orders = [order(product, user_id=1, order_ms=W0) for product in (1, 2, 3)]
    orders += [order(4, order_ms=W0)]
    columns = "product_id", "click_event_id", "lag_ms"
    actual = report(
        audience.last_click_attribution, *columns, raw_clicks=clicks, raw_orders=orders
    )
    assert actual == [(1, "day", DAY_MS), (2, None, None), (3, "B", 0), (4, None, None)]


def test_conversion_includes_zero_lag_and_interpolates_median(report):
    lags_ms = {1: 0, 2: 10, 3: 15, 4: 900, 5: -1}
    clicks = [click(1, millis, user) for user in lags_ms for millis in (W0, W1)] + [
        click(2, W0, 1)
    ]
    orders = [
        order(1, user_id=user, order_ms=W0 + lag_ms) for user, lag_ms in lags_ms.items()
    ]
    orders += [order(1, user_id=1, order_ms=W3), order(2, 0, user_id=1, order_ms=W1)]
    actual = report(audience.product_conversion, raw_clicks=clicks, raw_orders=orders)
    assert actual == [(1, 5, 4, 0.8, 12.5), (2, 1, 0, 0.0, None)]


def test_traffic_totals_count_distinct_users_at_each_grouping_level(report):
    clicks = [
        click(1, MIDNIGHT_MS - 1, 1, category="A"),
        click(2, MIDNIGHT_MS, 1, category="a "),
    ]
    clicks += [click(None, MIDNIGHT_MS), click(1, None, 2)]
    assert report(audience.category_traffic_totals, raw_clicks=clicks) == [
        (SATURDAY, "a", 1, 1, 1),
        (SATURDAY, None, 1, 1, 1),
        (SUNDAY, "a", 1, 1, 1),
        (SUNDAY, "unknown", 1, 0, 0),
        (SUNDAY, None, 2, 1, 1),
        (None, "a", 2, 1, 2),
        (None, "unknown", 1, 0, 0),
        (None, None, 3, 1, 2),
    ]


def test_flood_filter_flags_user_in_all_windows_after_twenty_clicks_in_one(report):
    clicks = [click(1, W1 - 1, user) for user in (1, 2, None)] * 19
    clicks += [click(1, W0, 1), click(1, W0), click(1, W1, 1), click(1, W1, 2)]
    actual = report(audience.flood_filtered_counts, raw_clicks=clicks)
    assert actual == [(1, W0, 59, 20, 39, 1), (1, W1, 2, 1, 1, 1)]


def test_transitions_allow_gap_of_exactly_thirty_minutes(report):
    click_path = [(1, W0), (1, W1), (2, W1 + HALF_HOUR), (3, W1 + 2 * HALF_HOUR + 1)]
    clicks = [click(product, millis, 1) for product, millis in click_path] * 2
    clicks += [click(3, W0, 2), click(1, W0, 2), click(1, W0), click(2, W0)]
    actual = report(affinity.next_product_transitions, raw_clicks=clicks)
    assert actual == [(1, 2, 1, 1, 0.5), (1, 3, 1, 1, 0.5)]


def test_diversification_collapses_products_at_two_shared_baskets_and_five_percent_overlap(
    report,
):
    baskets = [(1, 2), (3, 4)] * 2 + [(1,)] * 38 + [(3,)] * 39 + [(5, 6)]
    orders = [
        order(item, order_id=n) for n, basket in enumerate(baskets) for item in basket
    ]
    cutoff_ms = to_epoch_millis(RUN_TIME) - 300_000
    clicks = [click(product, cutoff_ms) for product in range(1, 8)] + [
        click(8, cutoff_ms - 1)
    ]
    columns = "rank_no", "product_id"
    actual = report(
        affinity.varied_top_products, *columns, raw_clicks=clicks, raw_orders=orders
    )
    assert actual == list(enumerate([3, 1, 4, 5, 6, 7], start=1))


def test_deduplication_keeps_earliest_record_and_sorts_nulls_last(report):
    clicks = [click(1, None, 1, "a"), click(2, W1, 1, "a"), click(3, W0, None, "a")]
    clicks += [click(4, W0, 9, "a"), click(5, W0, 1, "A"), click(6, W0), click(6, W0)]
    actual = report(
        warehouse.deduplicate_clicks, "product_id", "copies", raw_clicks=clicks
    )
    assert actual == [(4, 4), (5, 1), (6, 1), (6, 1)]


def test_quality_checks_compare_only_non_null_values(report):
    valid_click = click(-1, W0, 1, "", category="cat_4", event_ts=at(W0, 999))
    invalid_click = click(5, W0, None, None, category="CAT_0", event_ts=at(W0, -1))
    orders = [order(1, quantity, 1.0, 1, W0, 1) for quantity in (1, 0, None)]
    clicks = [valid_click, valid_click, invalid_click]
    actual = report(
        warehouse.source_quality_report, raw_clicks=clicks, raw_orders=orders
    )
    assert len(actual) == 18 and {checked for _, _, checked, _ in actual} == {3}
    assert [(check, failures) for _, check, _, failures in actual if failures] == [
        ("category_mismatch", 1),
        ("null_event_id", 1),
        ("null_user_id", 1),
        ("repeated_event_id", 1),
        ("repeated_row", 1),
        ("time_mismatch", 1),
        ("null_quantity", 1),
        ("quantity_not_positive", 1),
    ]


def test_window_at_int64_limits_nulls_only_the_overflowing_bound(report):
    last_start = (2**63 - 1) // 300_000 * 300_000
    clicks = [click(1, -(2**63)), click(1, 2**63 - 1)]
    actual = report(warehouse.batch_window_counts, raw_clicks=clicks)
    assert actual == [(1, last_start, None, 1), (1, None, -last_start, 1)]
