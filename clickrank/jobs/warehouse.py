"""Batch jobs that build rankings from raw warehouse tables, without topics or streams."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clickrank import schemas
from clickrank.functions.instants import WINDOW_MS
from clickrank.operators.clicks import count_latest_window_clicks, popular_products
from clickrank.operators.quality import check_not_null
from clickrank.operators.ranking import (
    TOP_TEN,
    RankingConfig,
    to_mart_rows,
    top_products,
)
from clickrank.operators.rows import stack
from clickrank.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)


def ensure_tables(
    warehouse: Warehouse,
    clicks: DataFrame | None = None,
    orders: DataFrame | None = None,
) -> None:
    """Create any missing namespaces and typed tables, and seed empty raw tables."""
    warehouse.clicks.ensure(schemas.CLICK)
    warehouse.orders.ensure(schemas.ORDER)
    warehouse.top_products.ensure(schemas.TYPED_MART)
    for table, seed_df in ((warehouse.clicks, clicks), (warehouse.orders, orders)):
        if seed_df is not None and table.read().isEmpty():
            table.append(seed_df)


def build_popular_products(
    warehouse: Warehouse, as_of: datetime | None = None, lookback_ms: int = WINDOW_MS
) -> None:
    """Rebuild the popularity table from clicks in the lookback window before ``as_of``."""
    popularity = popular_products(warehouse.clicks.read(), as_of, lookback_ms)
    warehouse.popular_products.replace(popularity)


def build_trailing_top_products(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    lookback_ms: int = WINDOW_MS,
    rule: RankingConfig = TOP_TEN,
) -> list[str]:
    """Rebuild the popularity table and mart; return the names of tables that fail quality checks.

    Failing tables are kept so that the invalid rows can be inspected.
    """
    build_popular_products(warehouse, as_of, lookback_ms)
    ranking = top_products(
        warehouse.popular_products.read(), warehouse.orders.read(), rule
    )
    warehouse.top_products.replace(to_mart_rows(ranking, schemas.TRAILING_MART))
    return report_failed_models(warehouse)


def build_latest_window_mart(
    warehouse: Warehouse, window_ms: int = WINDOW_MS, rule: RankingConfig = TOP_TEN
) -> None:
    """Overwrite the mart with the latest stored window's ranking, using the typed schema."""
    counts = count_latest_window_clicks(warehouse.clicks.read(), window_ms)
    ranking = top_products(counts, warehouse.orders.read(), rule)
    warehouse.top_products.replace(to_mart_rows(ranking, schemas.TYPED_MART))


def check_models(warehouse: Warehouse) -> DataFrame:
    """Check both derived tables for null product ids and return one result row per table."""
    return stack(
        *[
            check_not_null(table.read(), ["product_id"]).select(
                lit(table.name).alias("model_name"), "*"
            )
            for table in (warehouse.popular_products, warehouse.top_products)
        ]
    )


def report_failed_models(warehouse: Warehouse) -> list[str]:
    """Log the failures of :func:`check_models` and return the names of the failing tables."""
    failed_checks = check_models(warehouse).filter("NOT passed").collect()
    for check in failed_checks:
        log.warning(
            "%s has %d rows without %s",
            check.model_name,
            check.failures,
            check.column_name,
        )
    return [check.model_name for check in failed_checks]
