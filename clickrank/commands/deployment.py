"""Shared command infrastructure: configured sources and sinks, and groups of settings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickrank.errors import BadInputError
from clickrank.learning.store import ModelStore
from clickrank.operators.rows import filter_not_null
from clickrank.session import build_session
from clickrank.settings import Settings
from clickrank.sinks.profiles import FileProfileStore, ProfileStore, RedisProfileStore
from clickrank.sinks.serving import (
    FileServingStore,
    RedisStore,
    ServingStore,
    redis_client,
)
from clickrank.sinks.warehouse import Warehouse
from clickrank.sources.topics import FileTopic, KafkaTopic, Topic
from clickrank.storage import Folder
from clickrank.streaming.runner import StreamOptions
from clickrank.streaming.totals import order_totals_table

CLICKS_TOPIC_SETTINGS = ("kafka_servers", "kafka_options", "clicks_topic")
COUNTS_TOPIC_SETTINGS = ("kafka_servers", "kafka_options", "counts_topic")
STREAM_SETTINGS = ("checkpoint", "start", "strict")
POLLING_SETTINGS = (*STREAM_SETTINGS, "once", "poll_seconds")
WINDOW_SETTINGS = ("window_seconds", "allowance_seconds")
WAREHOUSE_SETTINGS = ("warehouse", "raw_namespace", "mart_namespace")
SALES_SETTINGS = (*WAREHOUSE_SETTINGS, "order_totals")
RANKING_SETTINGS = ("weight_clicks", "weight_orders", "top")

_REDIS_SCHEMES = ("redis://", "rediss://")


@dataclass(frozen=True)
class Deployment:
    """Provides the topics, tables and stores configured for a ``job``."""

    settings: Settings
    job: str

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"clickrank {self.job}")

    @property
    def clicks(self) -> Topic:
        return self._topic(self.settings.clicks_topic)

    @property
    def count_log(self) -> Topic:
        return self._topic(self.settings.counts_topic)

    @property
    def order_files(self) -> str:
        return self.settings.required("orders_csv")

    @property
    def output(self) -> str:
        return self.settings.required("output")

    @property
    def warehouse(self) -> Warehouse:
        settings = self.settings
        root = settings.warehouse and Folder(self.spark, settings.warehouse).qualified()
        return Warehouse(
            self.spark, settings.raw_namespace, settings.mart_namespace, root
        )

    @property
    def store(self) -> ServingStore:
        location = self.settings.required("serving")
        if location.startswith(_REDIS_SCHEMES):
            return RedisStore.from_url(location)
        return FileServingStore(self.spark, location)

    @property
    def profile_store(self) -> ProfileStore:
        location = self.settings.required("serving")
        if location.startswith(_REDIS_SCHEMES):
            return RedisProfileStore(partial(redis_client, location))
        return FileProfileStore(self.spark, location)

    @property
    def model(self) -> ModelStore:
        return ModelStore(self.spark, self.settings.required("model"))

    def sales(self) -> DataFrame:
        """Read current sales for ranking: the order totals if configured, else the raw orders."""
        if self.settings.order_totals:
            return order_totals_table(self.spark, self.settings.order_totals).read()
        return self.warehouse.orders.read()

    def orders_with(self, *columns: str, may_be_null: Sequence[str] = ()) -> DataFrame:
        """Read the raw orders and validate columns that the job needs but order files may omit.

        Unless the table is empty, at least one row must be non-null in all of ``columns``.
        Columns in ``may_be_null`` only have to exist.
        """
        orders = self.warehouse.orders.read()
        has_columns = {*columns, *may_be_null} <= set(orders.columns)
        if not has_columns or (
            filter_not_null(orders, *columns).isEmpty() and not orders.isEmpty()
        ):
            required_columns = " and ".join([*may_be_null, *columns])
            raise BadInputError(
                f"{self.job} needs orders with {required_columns}; load files that have them"
            )
        return orders

    def stream(
        self, period_seconds: int | None = None, once: bool = False
    ) -> StreamOptions:
        settings = self.settings
        trigger_seconds = (
            None if once or settings.once else period_seconds or settings.poll_seconds
        )
        checkpoint = f"{settings.required('checkpoint')}/{self.job}"
        return StreamOptions(
            checkpoint, trigger_seconds, settings.start, settings.strict
        )

    def emit(self, df: DataFrame) -> None:
        """Write Parquet to the new directory ``output``, or print the first rows if it is unset."""
        if self.settings.output:
            df.write.parquet(self.output)
        else:
            df.show(truncate=False)

    def _topic(self, name: str) -> Topic:
        settings = self.settings
        if settings.kafka_servers:
            return KafkaTopic(
                self.spark, settings.kafka_servers, name, settings.kafka_options or {}
            )
        return FileTopic(self.spark, name)


class Command(NamedTuple):
    """A command's function and the names of the settings that it reads."""

    run: Callable[[Deployment], int | None]
    settings: tuple[str, ...]


def command(*setting_names: str) -> Callable[[Callable], Command]:
    """Expose the decorated function as a CLI command, with dashes in place of underscores."""
    return lambda func: Command(func, tuple(dict.fromkeys(setting_names)))
