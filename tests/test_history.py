"""Tests that jobs on date-partitioned tables are idempotent and overwrite only affected data."""

from datetime import date

import pytest

from clickrank import schemas
from clickrank.functions.instants import DAY_MS
from clickrank.jobs import history
from clickrank.operators.sketches import estimate_reach
from tests.support import W0, W1, W2, click, count, frame, order, rows, send_messages

DAY = date(2024, 3, 9)
NEXT_DAY = date(2024, 3, 10)


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def clicks(spark, *records):
    return frame(spark, schemas.CLICK, records)


def test_rearchiving_overwrites_only_affected_date_partition(spark, path, tmp_path):
    archive = history.get_click_archive_table(spark, path)
    initial_clicks = clicks(spark, click(1, W0), click(2, W0 + DAY_MS), click(3, None))
    history.archive_clicks(initial_clicks, archive)
    history.archive_clicks(clicks(spark, click(4, W1), click(4, W1)), archive)
    expected = [(2, NEXT_DAY), (3, None), (4, DAY), (4, DAY)]
    assert rows(archive.read(), "product_id", "click_date") == expected
    assert len(list((tmp_path / "table").glob("click_date=*"))) == 3


def test_compaction_preserves_counts_expired_from_log(
    spark, path, count_log, click_topic
):
    counts = history.get_count_table(spark, path)
    send_messages(count_log, count(1, W0, 5), "oops", count(1, W0, 6), count(2, W0, 1))
    for _ in range(2):
        assert history.compact_count_log(count_log, counts) == 1
    columns = "product_id", "click_count", "versions", "conflicting"
    assert rows(counts.read(), *columns) == [(1, 6, 2, True), (2, 1, 1, False)]

    truncated_log = click_topic
    send_messages(truncated_log, count(2, W0, 3))
    history.compact_count_log(truncated_log, counts)
    assert rows(counts.read(), "product_id", "click_count") == [(1, 6), (2, 3)]


def test_repair_inserts_updates_and_deletes_within_target_day(spark, path, count_log):
    counts = history.get_count_table(spark, path)
    send_messages(
        count_log,
        count(1, W0, 1),
        count(2, W0, 9),
        count(3, W0, 9),
        count(4, W0 + DAY_MS, 9),
    )
    history.compact_count_log(count_log, counts)
    raw_clicks = clicks(
        spark, click(1, W0), click(2, W0), click(5, W1), click(4, W0 + DAY_MS)
    )
    history.repair_counts(raw_clicks, counts, DAY)
    expected = [
        (1, 1, "confirmed"),
        (2, 1, "updated"),
        (4, 9, "untouched"),
        (5, 1, "inserted"),
    ]
    assert rows(counts.read(), "product_id", "click_count", "outcome") == expected

    history.repair_counts(raw_clicks, counts, DAY)
    assert rows(counts.read(), "product_id", "click_count") == [
        row[:2] for row in expected
    ]
    history.repair_counts(clicks(spark), counts, DAY)
    assert rows(counts.read(), "product_id") == [(4,)]


def test_backfill_overwrites_entire_windows(spark, path, count_log, click_topic):
    rankings = history.get_ranking_history_table(spark, path)
    orders = frame(spark, schemas.ORDER, [])
    send_messages(count_log, count(1, W0, 1), count(2, W1, 1), count(3, W1, 2))
    history.backfill_rankings(count_log, orders, rankings)
    truncated_log = click_topic
    send_messages(truncated_log, count(4, W1, 1))
    history.backfill_rankings(truncated_log, orders, rankings)
    expected = [(W1, 1, 1), (W2, 1, 4)]
    assert rows(rankings.read(), "window_end_ms", "rank_no", "product_id") == expected


def test_incremental_daily_facts_match_full_rebuild(spark, path):
    facts = history.get_daily_facts_table(spark, path)
    raw_clicks = clicks(
        spark, click(1, W0, user_id=1), click(1, W0 + DAY_MS), click(2, W0 + DAY_MS)
    )
    raw_orders = frame(
        spark, schemas.ORDER, [order(1, 3, order_ms=W0), order(2, order_ms=None)]
    )
    for day in (NEXT_DAY, DAY):
        history.build_daily_facts(raw_clicks, raw_orders, facts, day)
    incremental_rows = rows(facts.read())
    history.build_daily_facts(raw_clicks, raw_orders, facts)
    assert rows(facts.read()) == incremental_rows
    assert rows(facts.read(), "product_id", "units_to_date") == [(1, 3), (1, 3), (2, 0)]


def test_merged_daily_sketches_count_distinct_users(spark, path):
    sketches = history.get_reach_sketch_table(spark, path)
    for day_ms, users in ((W0, (1, 2)), (W0 + DAY_MS, (2, 3, 3))):
        history.store_reach_sketches(
            clicks(spark, *[click(1, day_ms, u) for u in users]), sketches
        )
    expected = [(1, DAY, 2, 2), (1, NEXT_DAY, 3, 2), (1, None, 5, 3)]
    assert rows(estimate_reach(sketches.read())) == expected
