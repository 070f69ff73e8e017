"""Date-partitioned history tables: clicks, window counts, rankings and daily facts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, when

from clickrank import schemas
from clickrank.functions.instants import WINDOW_MS, utc_date, window_date
from clickrank.functions.scoring import sum_or_zero
from clickrank.operators.clicks import (
    filter_clicks_by_day,
    count_tumbling_window_clicks,
)
from clickrank.operators.count_log import (
    FIRST_SEEN_COLUMNS,
    current_counts,
    is_complete_with_window,
    get_latest_counts_by_key,
)
from clickrank.operators.messages import decode_counts
from clickrank.operators.ranking import TOP_TEN, RankingConfig, top_products_by
from clickrank.operators.sketches import build_daily_reach_sketches
from clickrank.operators.traffic import build_product_daily_facts
from clickrank.sinks.tables import DatePartitionedTable
from clickrank.sources.topics import Topic

log = logging.getLogger(__name__)


def get_click_archive_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the archive table of raw clicks, partitioned by UTC event date."""
    schema = {**schemas.CLICK, "click_date": "date"}
    return DatePartitionedTable(spark, path, schema, "click_date", "event_ts_ms")


def get_count_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of latest counts per product and window; ``outcome`` is the repair status."""
    audit_columns = {
        "versions": "bigint",
        "conflicting": "boolean",
        "outcome": "string",
    }
    schema = {**schemas.WINDOW_COUNT, **audit_columns, "window_date": "date"}
    return DatePartitionedTable(spark, path, schema, "window_date", "window_end_ms")


def get_ranking_history_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of top-ranked products per window."""
    schema = {**schemas.WINDOW_RANKING, "window_date": "date"}
    return DatePartitionedTable(spark, path, schema, "window_date", "window_end_ms")


def get_daily_facts_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the fact table of traffic and sales per product and date."""
    schema = {
        "product_id": "bigint",
        "fact_date": "date",
        "click_count": "bigint",
        "visitor_count": "bigint",
        "order_count": "bigint",
        "units": "bigint",
        "revenue": "double",
        "units_to_date": "bigint",
    }
    return DatePartitionedTable(spark, path, schema, "fact_date", "product_id")


def get_reach_sketch_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table of daily distinct-user sketches per product, mergeable across dates."""
    schema = {
        "product_id": "bigint",
        "click_date": "date",
        "click_count": "bigint",
        "users": "binary",
    }
    return DatePartitionedTable(spark, path, schema, "click_date", "product_id")


def archive_clicks(clicks: DataFrame, archive_table: DatePartitionedTable) -> None:
    """Overwrite the archive partitions for the dates present in ``clicks``.

    Clicks without an event time get a null date.
    """
    archive_table.replace_dates(
        clicks.withColumn("click_date", utc_date("event_ts_ms"))
    )


def build_daily_facts(
    clicks: DataFrame,
    orders: DataFrame,
    facts_table: DatePartitionedTable,
    day: date | None = None,
) -> None:
    """Overwrite the fact partitions for every date with clicks or orders, or only for ``day``.

    A single-day run uses only that day's clicks, but needs all earlier orders for ``units_to_date``.
    """
    daily_facts = build_product_daily_facts(filter_clicks_by_day(clicks, day), orders)
    if day is None:
        facts_table.replace_dates(daily_facts)
    else:
        facts_table.replace_date(day, daily_facts.filter(facts_table.is_on(day)))


def store_reach_sketches(clicks: DataFrame, sketch_table: DatePartitionedTable) -> None:
    """Overwrite the sketch partitions for the dates present in ``clicks``."""
    sketch_table.replace_dates(build_daily_reach_sketches(clicks))


def compact_count_log(count_log: Topic, count_table: DatePartitionedTable) -> int:
    """Upsert the latest count per product and window; return the number of skipped messages.

    Counts that have since expired from the log stay in the table.
    """
    key_columns = ["product_id", "window_end_ms"]
    # Group invalid messages under a null key, so one pass both counts them and compacts the log.
    messages = decode_counts(count_log.read()).withColumns(
        {name: when(is_complete_with_window(), col(name)) for name in key_columns}
    )
    has_null_key = col("product_id").isNull()
    observation = Observation()
    compacted = (
        get_latest_counts_by_key(messages, *key_columns)
        .observe(
            observation,
            sum_or_zero(when(has_null_key, col("versions"))).alias("skipped"),
        )
        .filter(~has_null_key)
        .withColumns(
            {"outcome": lit("untouched"), "window_date": window_date("window_end_ms")}
        )
    )
    count_table.replace_groups(compacted, key_columns)
    if skipped_count := observation.get["skipped"]:
        log.warning("skipped %d count messages", skipped_count)
    return skipped_count


def repair_counts(
    clicks: DataFrame,
    count_table: DatePartitionedTable,
    day: date,
    window_ms: int = WINDOW_MS,
) -> None:
    """Recompute one UTC day's counts from stored clicks and merge them into the count table.

    Rows are marked ``inserted``, ``updated`` or ``confirmed``. Existing rows for that day with no
    matching clicks are deleted. No other partition is read or written.
    """
    existing_counts = (
        count_table.read()
        .filter(count_table.is_on(day))
        .withColumnRenamed("click_count", "stored_count")
        .drop("window_start_ms", "outcome")
    )
    outcome = (
        when(col("stored_count").isNull(), "inserted")
        .when(col("stored_count") != col("click_count"), "updated")
        .otherwise("confirmed")
    )
    recomputed_counts = count_tumbling_window_clicks(
        filter_clicks_by_day(clicks, day), window_ms
    )
    merged = recomputed_counts.join(
        existing_counts, ["product_id", "window_end_ms"], "left"
    )
    audit_defaults = {"versions": 0, "conflicting": False}
    count_table.replace_date(
        day, merged.fillna(audit_defaults).withColumn("outcome", outcome)
    )


def backfill_rankings(
    count_log: Topic,
    orders: DataFrame,
    history_table: DatePartitionedTable,
    config: RankingConfig = TOP_TEN,
) -> None:
    """Rank every window in the count log and overwrite those windows in the history table."""
    counts = current_counts(decode_counts(count_log.read()))
    rankings = top_products_by(counts, orders, rule=config, ties=FIRST_SEEN_COLUMNS)
    rankings_with_date = rankings.withColumn(
        "window_date", window_date("window_end_ms")
    )
    history_table.replace_groups(rankings_with_date, ["window_end_ms"])
