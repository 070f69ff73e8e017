"""Plans that run the streaming jobs over stored tables until all available data is processed."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from clickrank import schemas
from clickrank.functions.instants import SECOND_MS
from clickrank.operators.messages import decode_counts
from clickrank.plans.sandbox import (
    create_stream_options,
    create_topic,
    create_warehouse,
)
from clickrank.sinks.tables import AppendTable
from clickrank.sources.shop import ShopData
from clickrank.sources.topics import Topic
from clickrank.storage import new_scratch_path
from clickrank.streaming import counters, ingest, journeys, rankings, totals, windows
from clickrank.streaming.clock import WATERMARK_DELAY_MS, MAX_TIMESTAMP_MS
from clickrank.streaming.runner import append_to_parquet, monitor_query

RESTART_TIME = datetime(2025, 3, 5, 18, 2, tzinfo=UTC)


def stream_click_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the click topic into five-minute event-time windows and return the count log.

    This stream feeds the refresh. The log has one row per product and closed window; the latest
    window is still open, so it is not emitted.
    """
    return _count_to_log(ShopData(spark, data_dir), counters.count_by_event_time)


def stream_guarded_window_counts(
    spark: SparkSession,
    data_dir: str,
    max_lead_ms: int = WATERMARK_DELAY_MS,
    restart_at: datetime = RESTART_TIME,
) -> DataFrame:
    """Count clicks by event time without letting device clock skew close windows early.

    A click whose event time is more than ``max_lead_ms`` after its arrival is counted at its
    arrival time. The topic is replayed in the same two batches as in ``stream_late_click_drop``, so
    comparing the results shows which clicks would be dropped without this guard.
    """
    return _count_with_restart(ShopData(spark, data_dir), restart_at, max_lead_ms)


def stream_arrival_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the click topic into five-minute arrival-time windows and return the count log.

    An export is a bounded input, so all of its windows are treated as closed.
    """
    shop = ShopData(spark, data_dir)
    return _count_to_log(shop, counters.count_by_arrival_time, now_ms=MAX_TIMESTAMP_MS)


def stream_late_click_drop(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_TIME
) -> DataFrame:
    """Replay the click topic, restarting the query at ``restart_at``, and return the count log.

    Open windows keep their state across the restart; late clicks for closed windows are dropped.
    """
    return _count_with_restart(ShopData(spark, data_dir), restart_at)


def stream_idle_window_flush(
    spark: SparkSession, data_dir: str, size_ms: int = SECOND_MS
) -> DataFrame:
    """Count clicks by processing time and wait for the windows to flush while the topic is idle.

    The windows are short because the plan has to wait for them to close.
    """
    shop = ShopData(spark, data_dir)
    count_topic = create_topic(spark)
    options = create_stream_options(spark, period_seconds=size_ms / SECOND_MS / 4)
    query = counters.count_by_wall_clock(
        shop.click_topic(), count_topic, options, size_ms
    )
    monitor_query(
        query, until=lambda: counters.has_flushed(query, size_ms), poll_seconds=0.1
    )
    return _read_logged_counts(count_topic)


def stream_ingest_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the click topic's new events into a copy of the click table, and return that table.

    An event is new if its ID is not already stored. Messages are deduplicated by event ID, keeping
    the earliest arrival. ``origin`` distinguishes inserted rows from existing ones.
    """
    shop = ShopData(spark, data_dir)
    clicks_table = create_warehouse(spark).clicks
    clicks_table.replace(shop.clicks().withColumn("origin", lit("stored")))
    quarantine = AppendTable(
        spark, new_scratch_path(spark, "quarantine"), ingest.QUARANTINE_SCHEMA
    )
    monitor_query(
        ingest.ingest_clicks(
            shop.click_topic(), clicks_table, quarantine, create_stream_options(spark)
        )
    )
    return clicks_table.read()


def stream_order_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize order totals from the raw orders, add each order file once and return the totals.

    Returns one row per product. Unlike a full reload, adding a file only requires reading that file.
    """
    shop = ShopData(spark, data_dir)
    table = totals.order_totals_table(spark, new_scratch_path(spark, "order-totals"))
    monitor_query(
        totals.track_order_totals(
            shop.order_files(), shop.orders(), table, create_stream_options(spark)
        )
    )
    return table.read()


def stream_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track and return each product's running click count and first and last click times.

    The aggregation is not windowed, so late clicks are always counted.
    """
    shop = ShopData(spark, data_dir)
    table = totals.popularity_table(spark, new_scratch_path(spark, "popularity"))
    monitor_query(
        totals.track_popularity(
            shop.click_stream(), table, create_stream_options(spark)
        )
    )
    return table.read()


def stream_window_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every window as it closes and return the ranking history.

    The ten-minute refresh only sees every other window; this stores a top ten for all of them.
    """
    shop = ShopData(spark, data_dir)
    history_table = AppendTable(
        spark, new_scratch_path(spark, "rankings"), schemas.WINDOW_RANKING
    )
    options = create_stream_options(spark)
    monitor_query(
        rankings.rank_closed_windows(
            shop.click_stream(), shop.orders, history_table, options
        )
    )
    return history_table.read()


def stream_deduplicated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts for closed windows, deduplicated by event ID.

    Producer retries would otherwise inflate popularity. Deduplication state is kept per product and
    window, and is evicted when the window closes.
    """
    return _count_to_table(ShopData(spark, data_dir), windows.deduplicated_counts)


def stream_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's click count and last click time per closed sliding window.

    Windows are five minutes long and slide every minute, so trailing popularity is at most a minute
    old and each click falls in five windows.
    """
    return _count_to_table(ShopData(spark, data_dir), windows.sliding_counts)


def stream_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize clicks and return the sessions closed by 30 minutes of inactivity.

    Returns one row per session with its start, end, click count and viewed products, available for
    follow-ups soon after the session ends.
    """
    shop = ShopData(spark, data_dir)
    path = new_scratch_path(spark, "sessions")
    monitor_query(
        journeys.write_sessions(shop.click_stream(), path, create_stream_options(spark))
    )
    return spark.read.schema(schemas.to_ddl(journeys.SESSION_SCHEMA)).parquet(path)


def stream_click_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match clicks to purchases in the following 30 minutes using a stream-stream join.

    Returns one row per click and order line with the same user and product, for monitoring
    conversion in real time.
    """
    shop = ShopData(spark, data_dir)
    path = new_scratch_path(spark, "matches")
    clicks_df = shop.click_stream()
    orders_df = shop.order_stream()
    monitor_query(
        journeys.write_matches(clicks_df, orders_df, path, create_stream_options(spark))
    )
    return spark.read.schema(schemas.to_ddl(journeys.MATCH_SCHEMA)).parquet(path)


def _count_to_log(
    shop: ShopData, start_query: Callable[..., StreamingQuery], **kwargs
) -> DataFrame:
    count_topic = create_topic(shop.spark)
    monitor_query(
        start_query(
            shop.click_topic(), count_topic, create_stream_options(shop.spark), **kwargs
        )
    )
    return _read_logged_counts(count_topic)


def _count_with_restart(
    shop: ShopData, restart_at: datetime, max_lead_ms: int | None = None
) -> DataFrame:
    click_topic = create_topic(shop.spark)
    count_topic = create_topic(shop.spark)
    options = create_stream_options(shop.spark)
    is_before_restart = col("arrival_ts") < restart_at
    for batch_filter in (is_before_restart, ~is_before_restart):
        click_topic.replay(shop.click_topic().read().filter(batch_filter))
        monitor_query(
            counters.count_by_event_time(
                click_topic, count_topic, options, max_lead_ms=max_lead_ms
            )
        )
    return _read_logged_counts(count_topic)


def _read_logged_counts(count_topic: Topic) -> DataFrame:
    return decode_counts(count_topic.read()).select(*schemas.WINDOW_COUNT)


def _count_to_table(
    shop: ShopData, count_clicks: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    counts_df = count_clicks(shop.click_stream())
    path = new_scratch_path(shop.spark, "counts")
    monitor_query(append_to_parquet(counts_df, path, create_stream_options(shop.spark)))
    return shop.spark.read.schema(counts_df.schema).parquet(path)
