"""Commands that build and repair tables from stored data."""

from clickrank.commands.deployment import (
    CLICKS_TOPIC_SETTINGS,
    COUNTS_TOPIC_SETTINGS,
    RANKING_SETTINGS,
    WAREHOUSE_SETTINGS,
    Deployment,
    command,
)
from clickrank.jobs import history
from clickrank.jobs import warehouse as models
from clickrank.operators.clicks import filter_clicks_by_day
from clickrank.operators.messages import encode_clicks
from clickrank.sources.shop import ShopData


@command(*WAREHOUSE_SETTINGS, "data")
def set_up(at: Deployment) -> None:
    """Create missing namespaces and tables; with --data, seed any empty raw tables."""
    if at.settings.data:
        shop = ShopData(at.spark, at.settings.data)
        models.ensure_tables(at.warehouse, shop.clicks(), shop.orders())
    else:
        models.ensure_tables(at.warehouse)


@command(*WAREHOUSE_SETTINGS, *CLICKS_TOPIC_SETTINGS)
def publish_clicks(at: Deployment) -> None:
    """Publish the raw click table to the click topic."""
    at.clicks.publish(encode_clicks(at.warehouse.clicks.read()))


@command(*WAREHOUSE_SETTINGS, "run_time", "window_seconds")
def build_popular(at: Deployment) -> None:
    """Rebuild the trailing-window popularity table."""
    models.build_popular_products(
        at.warehouse, at.settings.run_time, at.settings.millis("window")
    )


@command(*WAREHOUSE_SETTINGS, "run_time", "window_seconds", *RANKING_SETTINGS)
def build_top_products(at: Deployment) -> int:
    """Rebuild and validate the popularity table and the mart; exit with 1 if a check fails."""
    settings = at.settings
    failures = models.build_trailing_top_products(
        at.warehouse, settings.run_time, settings.millis("window"), settings.rule
    )
    return 1 if failures else 0


@command(*WAREHOUSE_SETTINGS, "window_seconds", *RANKING_SETTINGS)
def build_latest_window(at: Deployment) -> None:
    """Rebuild the mart from the latest window of the raw click table."""
    models.build_latest_window_mart(
        at.warehouse, at.settings.millis("window"), at.settings.rule
    )


@command(*WAREHOUSE_SETTINGS)
def check_models(at: Deployment) -> int:
    """Check the popularity table and the mart for null product ids; exit with 1 on failure."""
    return 1 if models.report_failed_models(at.warehouse) else 0


@command(*WAREHOUSE_SETTINGS, "output", "day")
def archive_clicks(at: Deployment) -> None:
    """Copy the raw click table, or one day of it, into a date-partitioned archive."""
    clicks = filter_clicks_by_day(at.warehouse.clicks.read(), at.settings.day)
    history.archive_clicks(clicks, history.get_click_archive_table(at.spark, at.output))


@command(*COUNTS_TOPIC_SETTINGS, "output")
def compact_counts(at: Deployment) -> None:
    """Upsert the count log's latest counts into the count table."""
    history.compact_count_log(
        at.count_log, history.get_count_table(at.spark, at.output)
    )


@command(*WAREHOUSE_SETTINGS, "output", "day", "window_seconds")
def repair_counts(at: Deployment) -> None:
    """Recompute one day of the count table from the raw click table."""
    count_table = history.get_count_table(at.spark, at.output)
    day = at.settings.required("day")
    history.repair_counts(
        at.warehouse.clicks.read(), count_table, day, at.settings.millis("window")
    )


@command(*COUNTS_TOPIC_SETTINGS, *WAREHOUSE_SETTINGS, "output", *RANKING_SETTINGS)
def backfill_rankings(at: Deployment) -> None:
    """Backfill the ranking history for every window in the count log."""
    table = history.get_ranking_history_table(at.spark, at.output)
    history.backfill_rankings(
        at.count_log, at.warehouse.orders.read(), table, at.settings.rule
    )


@command(*WAREHOUSE_SETTINGS, "output", "day")
def build_daily_facts(at: Deployment) -> None:
    """Rebuild the fact table of traffic and sales per product and date, or one day of it."""
    sources = at.warehouse.clicks.read(), at.orders_with(
        "order_ts", may_be_null=["order_id"]
    )
    history.build_daily_facts(
        *sources, history.get_daily_facts_table(at.spark, at.output), at.settings.day
    )


@command(*WAREHOUSE_SETTINGS, "output", "day")
def sketch_reach(at: Deployment) -> None:
    """Store a distinct-user sketch per product for every date, or for one day."""
    clicks = filter_clicks_by_day(at.warehouse.clicks.read(), at.settings.day)
    history.store_reach_sketches(
        clicks, history.get_reach_sketch_table(at.spark, at.output)
    )
