"""Commands that refresh the data served to the web shop."""

import logging

from clickrank.commands.deployment import (
    CLICKS_TOPIC_SETTINGS,
    COUNTS_TOPIC_SETTINGS,
    RANKING_SETTINGS,
    SALES_SETTINGS,
    STREAM_SETTINGS,
    WAREHOUSE_SETTINGS,
    Deployment,
    command,
)
from clickrank.jobs import main_path
from clickrank.jobs.profiles import refresh_profiles
from clickrank.jobs.refresh import (
    refresh_recommendations,
    reload_orders,
    republish_serving_keys,
)
from clickrank.operators.ranking import get_latest_mart_rows
from clickrank.streaming import rankings
from clickrank.streaming.runner import monitor_query

log = logging.getLogger(__name__)


@command(
    *CLICKS_TOPIC_SETTINGS,
    *COUNTS_TOPIC_SETTINGS,
    *STREAM_SETTINGS,
    "window_seconds",
    "orders_csv",
    *WAREHOUSE_SETTINGS,
    "serving",
    *RANKING_SETTINGS
)
def recommend(at: Deployment) -> None:
    """Count the unprocessed clicks, then refresh the mart and the serving keys."""
    reports = main_path.run_recommendation_pipeline(
        at.clicks,
        at.count_log,
        at.order_files,
        at.warehouse,
        at.store,
        at.stream(once=True),
        at.settings.rule,
        at.settings.millis("window"),
    )
    log.info("%s %s", *reports)


@command(
    *COUNTS_TOPIC_SETTINGS,
    "orders_csv",
    *WAREHOUSE_SETTINGS,
    "serving",
    *RANKING_SETTINGS,
    "strict"
)
def refresh(at: Deployment) -> None:
    """Rank the count log's latest window, overwrite the mart and publish the serving keys."""
    report = refresh_recommendations(
        at.count_log,
        at.order_files,
        at.warehouse,
        at.store,
        at.settings.rule,
        strict=at.settings.strict,
    )
    log.info("%s", report)


@command(
    *COUNTS_TOPIC_SETTINGS,
    *STREAM_SETTINGS,
    "once",
    "refresh_seconds",
    *SALES_SETTINGS,
    "serving",
    *RANKING_SETTINGS
)
def keep_fresh(at: Deployment) -> None:
    """Stream the count log and periodically refresh the mart and the serving keys."""
    mart = at.warehouse.top_products
    options = at.stream(at.settings.refresh_seconds)
    monitor_query(
        rankings.start_recommendation_refresh(
            at.count_log, at.sales, mart, at.store, options, at.settings.rule
        )
    )


@command("orders_csv", *WAREHOUSE_SETTINGS, "strict")
def load_orders(at: Deployment) -> None:
    """Overwrite the raw orders table with the rows of the order files."""
    reload_orders(at.order_files, at.warehouse.orders, at.settings.strict)


@command(*COUNTS_TOPIC_SETTINGS, *SALES_SETTINGS, "serving", *RANKING_SETTINGS)
def publish_keys(at: Deployment) -> None:
    """Publish the serving keys from the count log and sales data without modifying any table."""
    republish_serving_keys(at.count_log, at.sales(), at.store, at.settings.rule)


@command(*WAREHOUSE_SETTINGS, "serving", "run_time")
def publish_profiles(at: Deployment) -> None:
    """Overwrite the user feature table, then publish one profile per user to the serving store."""
    store, warehouse = at.profile_store, at.warehouse
    clicks = warehouse.clicks.read()
    orders = at.orders_with("user_id", "order_ts", may_be_null=["order_id"])
    refresh_profiles(
        clicks, orders, warehouse.user_features, store, at.settings.run_time
    )


@command(*WAREHOUSE_SETTINGS, "top")
def show_mart(at: Deployment) -> None:
    """Print the latest rows of the mart."""
    limit = at.settings.top
    get_latest_mart_rows(at.warehouse.top_products.read(), limit).show(
        limit, truncate=False
    )
