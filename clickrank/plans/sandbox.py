"""Isolated scratch storage for plan output, kept until the Spark application ends."""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from clickrank import schemas
from clickrank.learning.store import ModelStore
from clickrank.sinks.profiles import FileProfileStore
from clickrank.sinks.serving import FileServingStore
from clickrank.sinks.warehouse import Warehouse
from clickrank.sources.shop import ShopData
from clickrank.sources.topics import FileTopic
from clickrank.storage import Folder, new_scratch_path
from clickrank.streaming.runner import StreamOptions

# Default as-of time for plans with a lookback.
RUN_TIME = datetime(2025, 3, 6, 23, 58, tzinfo=UTC)


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with unique namespaces."""
    base_name = f"{_namespace_prefix(spark)}{uuid.uuid4().hex[:12]}"
    return Warehouse(
        spark,
        f"{base_name}_raw",
        f"{base_name}_dwh",
        new_scratch_path(spark, "warehouse"),
    )


def drop_warehouses(spark: SparkSession) -> None:
    """Drop this application's :func:`create_warehouse` namespaces from a persistent catalog.

    Their tables are external, so the exported data files are not deleted.
    """
    for namespace in spark.catalog.listDatabases(f"{_namespace_prefix(spark)}*"):
        spark.sql(f"DROP NAMESPACE {namespace.name} CASCADE")


def create_warehouse_from_exports(shop: ShopData) -> Warehouse:
    """Create a warehouse whose raw tables read the shop's exports in place."""
    warehouse = create_warehouse(shop.spark)
    # Qualify the path, since the catalog resolves relative paths against its own directory.
    exports = ShopData(shop.spark, Folder(shop.spark, shop.folder).qualified())
    warehouse.clicks.ensure(schemas.CLICK, exports.path("raw_clicks"))
    warehouse.orders.ensure(schemas.ORDER, exports.path("raw_orders"))
    return warehouse


def create_topic(spark: SparkSession) -> FileTopic:
    """Create an empty file-backed topic."""
    topic = FileTopic(spark, new_scratch_path(spark, "topic"))
    topic.prepare()
    return topic


def create_serving_store(spark: SparkSession) -> FileServingStore:
    """Create an empty serving store."""
    return FileServingStore(spark, new_scratch_path(spark, "serving"))


def create_profile_store(spark: SparkSession) -> FileProfileStore:
    """Create an empty profile store."""
    return FileProfileStore(spark, new_scratch_path(spark, "serving"))


def create_model_store(spark: SparkSession) -> ModelStore:
    """Create an empty model store."""
    return ModelStore(spark, new_scratch_path(spark, "model"))


def create_stream_options(
    spark: SparkSession, period_seconds: float | None = None
) -> StreamOptions:
    """Create stream options with a new checkpoint location.

    Without ``period_seconds``, the query stops after processing all available data.
    """
    return StreamOptions(new_scratch_path(spark, "checkpoint"), period_seconds)


def _namespace_prefix(spark: SparkSession) -> str:
    return re.sub(r"\W", "_", f"plan_{spark.sparkContext.applicationId}_").lower()
