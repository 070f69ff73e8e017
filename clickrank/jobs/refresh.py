"""Scheduled refresh of the mart and serving store from the count log and order files."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from clickrank import schemas
from clickrank.errors import BadInputError
from clickrank.operators.count_log import (
    FIRST_SEEN_COLUMNS,
    get_latest_window_snapshot,
    summarize_log,
)
from clickrank.operators.messages import decode_counts
from clickrank.operators.ranking import (
    TOP_TEN,
    RankingConfig,
    to_mart_rows,
    top_products,
    with_text_bounds,
)
from clickrank.sinks.serving import ServingStore, publish_serving
from clickrank.sinks.warehouse import Table, Warehouse
from clickrank.sources.order_files import load_orders, read_lines
from clickrank.sources.topics import Topic
from clickrank.storage import materialized

log = logging.getLogger(__name__)


class RefreshReport(NamedTuple):
    """Counts of invalid input records dropped during a refresh."""

    skipped_messages: int
    rejected_lines: int


def refresh_recommendations(
    count_log: Topic,
    order_files: str,
    warehouse: Warehouse,
    store: ServingStore,
    rule: RankingConfig = TOP_TEN,
    ties: Sequence[str] = FIRST_SEEN_COLUMNS,
    strict: bool = False,
) -> RefreshReport:
    """Reload orders, rank the products in the count log's latest window and publish the result.

    If the log has no counts, orders are not reloaded, the mart is emptied and both serving keys are
    deleted. Each step fully overwrites its output, so a rerun recovers from a partial refresh.
    """
    messages = decode_counts(count_log.read())
    summary = summarize_log(messages)
    if summary.skipped_messages:
        if strict:
            raise BadInputError(
                f"{summary.skipped_messages} count messages are unusable"
            )
        log.warning("skipped %d count messages", summary.skipped_messages)

    rejected_count = (
        reload_orders(order_files, warehouse.orders, strict)
        if summary.has_counts
        else 0
    )
    warehouse.orders.ensure(schemas.EXPORTED_ORDER)
    counts = get_latest_window_snapshot(messages, summary)
    write_and_publish_ranking(
        top_products(counts, warehouse.orders.read(), rule, ties),
        warehouse.top_products,
        store,
    )
    return RefreshReport(summary.skipped_messages, rejected_count)


def reload_orders(order_files: str, orders: Table, strict: bool = False) -> int:
    """Overwrite the orders table from the CSV files and return the number of rejected lines."""
    rejected_count = load_orders(
        read_lines(orders.spark, order_files), orders.replace, strict
    )
    if rejected_count:
        log.warning("rejected %d order lines", rejected_count)
    return rejected_count


def republish_serving_keys(
    count_log: Topic,
    orders: DataFrame,
    store: ServingStore,
    rule: RankingConfig = TOP_TEN,
) -> None:
    """Publish the latest window's ranking without writing any table, e.g. after cache loss."""
    counts = get_latest_window_snapshot(decode_counts(count_log.read()))
    publish_serving(
        with_text_bounds(top_products(counts, orders, rule, FIRST_SEEN_COLUMNS)), store
    )


def write_and_publish_ranking(
    ranking: DataFrame, mart: Table, store: ServingStore
) -> None:
    """Overwrite the mart, then publish the serving keys.

    The ranking is materialized first, so both sinks get the same rows and a failed computation
    leaves the previous ranking in place.
    """
    with materialized(ranking) as materialized_ranking:
        mart.replace(to_mart_rows(materialized_ranking, schemas.MAIN_MART))
        publish_serving(with_text_bounds(materialized_ranking), store)
