"""Streaming commands that run until stopped or, with --once, until the backlog is processed."""

from clickrank import schemas
from clickrank.commands.deployment import (
    CLICKS_TOPIC_SETTINGS,
    COUNTS_TOPIC_SETTINGS,
    POLLING_SETTINGS,
    RANKING_SETTINGS,
    SALES_SETTINGS,
    WAREHOUSE_SETTINGS,
    WINDOW_SETTINGS,
    Deployment,
    command,
)
from clickrank.settings import SettingError
from clickrank.sinks.tables import AppendTable
from clickrank.sources.files import read_file_stream
from clickrank.storage import Folder
from clickrank.streaming import counters, ingest, journeys, rankings, totals, windows
from clickrank.streaming.runner import append_to_parquet, monitor_query

_REQUIRED_CLICK_COLUMNS = ("product_id", "event_ts_ms")


@command(
    *CLICKS_TOPIC_SETTINGS,
    *COUNTS_TOPIC_SETTINGS,
    *POLLING_SETTINGS,
    *WINDOW_SETTINGS,
    "max_lead_seconds",
)
def count_clicks(at: Deployment) -> None:
    """Write click counts per product and event-time window to the count log."""
    durations_ms = map(at.settings.millis, ("window", "allowance", "max_lead"))
    monitor_query(
        counters.count_by_event_time(
            at.clicks, at.count_log, at.stream(), *durations_ms
        )
    )


@command(
    *CLICKS_TOPIC_SETTINGS, *COUNTS_TOPIC_SETTINGS, *POLLING_SETTINGS, *WINDOW_SETTINGS
)
def count_arrivals(at: Deployment) -> None:
    """Write click counts windowed by broker arrival time to the count log."""
    durations_ms = map(at.settings.millis, ("window", "allowance"))
    monitor_query(
        counters.count_by_arrival_time(
            at.clicks, at.count_log, at.stream(), *durations_ms
        )
    )


@command(
    *CLICKS_TOPIC_SETTINGS, *COUNTS_TOPIC_SETTINGS, *POLLING_SETTINGS, "window_seconds"
)
def count_live(at: Deployment) -> None:
    """Write click counts windowed by processing time to the count log."""
    window_ms = at.settings.millis("window")
    monitor_query(
        counters.count_by_wall_clock(at.clicks, at.count_log, at.stream(), window_ms)
    )


@command(*CLICKS_TOPIC_SETTINGS, *POLLING_SETTINGS, *WINDOW_SETTINGS, "output")
def count_unique(at: Deployment) -> None:
    """Deduplicate click events and append their window counts to a table."""
    clicks = counters.read_valid_clicks(
        at.clicks, at.stream(), *_REQUIRED_CLICK_COLUMNS, optional=["event_id"]
    )
    durations_ms = map(at.settings.millis, ("window", "allowance"))
    monitor_query(
        append_to_parquet(
            windows.deduplicated_counts(clicks, *durations_ms), at.output, at.stream()
        )
    )


@command(
    *CLICKS_TOPIC_SETTINGS,
    *POLLING_SETTINGS,
    *WINDOW_SETTINGS,
    "slide_seconds",
    "output",
)
def count_sliding(at: Deployment) -> None:
    """Append sliding-window click counts to a table."""
    clicks = counters.read_valid_clicks(
        at.clicks, at.stream(), *_REQUIRED_CLICK_COLUMNS
    )
    durations_ms = map(at.settings.millis, ("window", "slide", "allowance"))
    monitor_query(
        append_to_parquet(
            windows.sliding_counts(clicks, *durations_ms), at.output, at.stream()
        )
    )


@command(*CLICKS_TOPIC_SETTINGS, *POLLING_SETTINGS, *WAREHOUSE_SETTINGS, "output")
def ingest_clicks(at: Deployment) -> None:
    """Ingest new click events into the raw table and quarantine invalid messages in --output."""
    quarantine = AppendTable(at.spark, at.output, ingest.QUARANTINE_SCHEMA)
    monitor_query(
        ingest.ingest_clicks(at.clicks, at.warehouse.clicks, quarantine, at.stream())
    )


@command(
    *CLICKS_TOPIC_SETTINGS,
    *POLLING_SETTINGS,
    *SALES_SETTINGS,
    "output",
    *RANKING_SETTINGS,
)
def rank_windows(at: Deployment) -> None:
    """Append each window's ranking to a history table as the window closes."""
    clicks = counters.read_valid_clicks(
        at.clicks, at.stream(), *_REQUIRED_CLICK_COLUMNS
    )
    table = AppendTable(at.spark, at.output, schemas.WINDOW_RANKING)
    monitor_query(
        rankings.rank_closed_windows(
            clicks, at.sales, table, at.stream(), at.settings.rule
        )
    )


@command(*CLICKS_TOPIC_SETTINGS, *POLLING_SETTINGS, "output")
def track_popularity(at: Deployment) -> None:
    """Maintain a table of running click totals per product."""
    clicks = counters.read_valid_clicks(
        at.clicks, at.stream(), *_REQUIRED_CLICK_COLUMNS
    )
    table = totals.popularity_table(at.spark, at.output)
    monitor_query(totals.track_popularity(clicks, table, at.stream()))


@command(
    "new_orders_csv",
    "orders_csv",
    "checkpoint",
    "strict",
    "once",
    "poll_seconds",
    *WAREHOUSE_SETTINGS,
    "output",
)
def track_orders(at: Deployment) -> None:
    """Maintain order totals from the raw orders table plus each file in --new-orders-csv."""
    new_orders_path = at.settings.required("new_orders_csv")
    loaded_orders_path = at.settings.orders_csv
    if loaded_orders_path and _paths_overlap(at, new_orders_path, loaded_orders_path):
        raise SettingError(
            "--new-orders-csv overlaps --orders-csv, whose orders would count twice"
        )
    table = totals.order_totals_table(at.spark, at.output)
    monitor_query(
        totals.track_order_totals(
            new_orders_path, at.warehouse.orders.read(), table, at.stream()
        )
    )


@command(*CLICKS_TOPIC_SETTINGS, *POLLING_SETTINGS, "output")
def track_sessions(at: Deployment) -> None:
    """Append each user session to a table after its inactivity timeout."""
    clicks = counters.read_valid_clicks(
        at.clicks, at.stream(), "user_id", "event_ts_ms", optional=["product_id"]
    )
    monitor_query(journeys.write_sessions(clicks, at.output, at.stream()))


@command(
    *CLICKS_TOPIC_SETTINGS,
    "order_feed",
    *POLLING_SETTINGS,
    "click_salts",
    "order_salts",
    "output",
)
def match_orders(at: Deployment) -> None:
    """Join the click and order streams and append the converted clicks to a table."""
    clicks = counters.read_valid_clicks(
        at.clicks,
        at.stream(),
        "user_id",
        *_REQUIRED_CLICK_COLUMNS,
        optional=["event_id"],
    )
    orders = read_file_stream(
        at.spark, at.settings.required("order_feed"), "parquet", schemas.ORDER
    )
    salt_factors = journeys.SaltFactors(
        at.settings.click_salts, at.settings.order_salts
    )
    monitor_query(
        journeys.write_matches(clicks, orders, at.output, at.stream(), salt_factors)
    )


def _paths_overlap(at: Deployment, *paths: str) -> bool:
    shorter_path, longer_path = sorted(
        (f"{Folder(at.spark, path).qualified()}/" for path in paths), key=len
    )
    return longer_path.startswith(shorter_path)
