"""Message topics backed by Kafka or by a folder of Parquet files.

Both backends are read as ``log_partition, log_offset, arrival_ts, payload`` and written from a
``payload`` column, so every job runs unchanged on either.
"""

from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    timestamp_millis,
)

from clickrank import schemas
from clickrank.functions.instants import to_epoch_millis
from clickrank.sources.files import repartition_small_scan, read_file_stream
from clickrank.storage import BatchLog, Folder, load_or_initialize

EARLIEST = "earliest"
LATEST = "latest"


class Topic(Protocol):
    """An append-only log of text messages."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic without consuming them."""

    def read_stream(self, checkpoint: str, start: str | None = None) -> DataFrame:
        """Read messages as a stream.

        ``start`` is ``earliest``, ``latest`` or an ISO-8601 arrival time. A job that restarts
        with the same ``checkpoint`` resumes where it stopped.
        """

    def prepare(self) -> None:
        """Initialize the topic so it can be read before any message is published."""

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        """Append the ``payload`` column; raise if any message could not be written.

        Backends that support idempotent writes ignore repeated calls with the same ``token``.
        """


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet. Streams start at the earliest message by default.

    Each batch is committed atomically and exactly once as the next ``log_partition``, so log order
    matches write order. The arrival time is the commit time, however long the write took.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        # Separate scans let arrival time filters prune replayed row groups and published files.
        stored = self._scan()
        is_replayed = col("arrival_ts").isNotNull()
        published = stored.filter(~is_replayed).withColumn(
            "arrival_ts", _batch_commit_time()
        )
        return repartition_small_scan(
            stored.filter(is_replayed).unionByName(published), sized_like=stored
        )

    def read_stream(self, checkpoint: str, start: str | None = None) -> DataFrame:
        stored = read_file_stream(self.spark, self.path, "parquet", schemas.MESSAGE)
        messages = stored.withColumn(
            "arrival_ts", coalesce("arrival_ts", _batch_commit_time())
        )
        if start not in (None, EARLIEST):
            # Persist the start time so a restart does not skip messages received during downtime.
            since_ms = load_or_initialize(
                self.spark, f"{checkpoint}/start", lambda: _start_ms(start)
            )
            messages = messages.filter(
                col("arrival_ts") >= timestamp_millis(lit(since_ms))
            )
        return repartition_small_scan(messages, sized_like=self._scan())

    def prepare(self) -> None:
        Folder(self.spark, self.path).create()

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        batch_log = BatchLog(self.spark, self.path)
        records = messages.select(
            lit(batch_log.next_number()).cast("bigint").alias("log_partition"),
            monotonically_increasing_id().alias("log_offset"),
            lit(None).cast("timestamp").alias("arrival_ts"),
            "payload",
        )
        batch_log.add(records, token)

    def replay(self, messages: DataFrame) -> None:
        """Append another topic's messages, preserving their log positions and arrival times."""
        BatchLog(self.spark, self.path).add(messages.select(*schemas.MESSAGE))

    def _scan(self) -> DataFrame:
        reader = self.spark.read.schema(schemas.to_ddl(schemas.MESSAGE))
        return reader.parquet(self.path, recursiveFileLookup=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Streams start at the latest message by default.

    Requires the ``spark-sql-kafka`` package. Writes are at-least-once; messages with a ``key``
    column stay ordered per key. ``options`` are passed to the connector unchanged.
    """

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        options = {**self.reader_options(EARLIEST), "endingOffsets": LATEST}
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def read_stream(self, checkpoint: str, start: str | None = None) -> DataFrame:
        options = self.reader_options(start or LATEST)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def prepare(self) -> None:
        """No-op: Kafka topics are created by the broker or its administrators."""

    def publish(self, messages: DataFrame, token: str | None = None) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def reader_options(self, start: str) -> dict[str, str]:
        if start in (EARLIEST, LATEST):
            offset_options = {"startingOffsets": start}
        else:
            offset_options = {
                "startingTimestamp": str(_start_ms(start)),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        # Without this, a skewed Kafka partition would be read by a single task.
        split_options = {"maxRecordsPerPartition": "1000000"}
        return source_options | offset_options | split_options | self.options

    def writer_options(self) -> dict[str, str]:
        sink_options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return sink_options | {"kafka.acks": "all", "kafka.retries": "5"} | self.options


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the common message schema."""
    return records.select(
        col("partition").cast("bigint").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrival_ts"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the schema the Kafka sink expects."""
    key_columns = ["key"] if "key" in messages.columns else []
    return messages.select(*key_columns, col("payload").alias("value"))


def _batch_commit_time() -> Column:
    return BatchLog.time_of(col("_metadata.file_path"))


def _start_ms(start: str) -> int:
    return to_epoch_millis(
        datetime.now(UTC) if start == LATEST else datetime.fromisoformat(start)
    )
