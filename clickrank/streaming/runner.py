"""Start and monitor streaming queries, and report skipped messages and late data."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, count, count_if, format_string
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickrank.operators.messages import is_ok
from clickrank.session import local_shuffle_conf, preferring

log = logging.getLogger(__name__)

_INPUT_OBSERVATION = "intake"

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Merge clicks into partial sessions before the shuffle to reduce skew from crawlers.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``checkpoint`` is the checkpoint directory on shared storage. With ``period_seconds``, the query
    triggers at that interval until stopped; otherwise it processes the available data and exits.
    ``start`` is the starting position in the topic on the first run. ``strict`` fails the query on
    an invalid message or line instead of skipping it.

    An entire backlog is loaded into state before its windows close, so RocksDB is used unless the
    session configures a state store provider.
    """

    checkpoint: str
    period_seconds: float | None = None
    start: str | None = None
    strict: bool = False


@dataclass
class StreamReport:
    """Counts of the input read, skipped and dropped during one run.

    ``late_groups`` counts groups dropped by the watermark. Spark counts them after pre-aggregation,
    so it is a lower bound on the number of dropped clicks, and is 0 only if none were dropped.
    """

    messages: int = 0
    skipped_messages: int = 0
    late_groups: int = 0


def validate_messages(decoded: DataFrame, strict: bool) -> DataFrame:
    """Count total and invalid messages for the report; in strict mode, fail on an invalid one."""
    observed = decoded.observe(
        _INPUT_OBSERVATION,
        count("*").alias("messages"),
        count_if(~is_ok()).alias("skipped"),
    )
    return (
        observed.filter(assert_true(is_ok(), _format_error_message()).isNull())
        if strict
        else observed
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, token)`` for each micro-batch.

    A micro-batch retried after a failure has the same rows and the same idempotency token.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, options)


def append_to_parquet(
    stream: DataFrame, path: str, options: StreamOptions
) -> StreamingQuery:
    """Start a query that appends the stream to a Parquet directory with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").option("path", path)
    return _start_query(stream.sparkSession, writer, options)


def monitor_query(
    query: StreamingQuery,
    until: Callable[[], bool] = lambda: False,
    poll_seconds: float = 5,
) -> StreamReport:
    """Await termination, or stop the query once ``until()`` is true. Log skipped and late data."""
    report = StreamReport()
    last_batch_id = -1
    done = False
    try:
        while not done:
            done = query.awaitTermination(poll_seconds) or until()
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    last_batch_id = progress.batchId
                    _record(progress, report)
    finally:
        query.stop()
    log.info("%s", report)
    return report


def _record(progress, report: StreamReport) -> None:
    n_messages, n_skipped = progress.observedMetrics.get(_INPUT_OBSERVATION, (0, 0))
    n_late_groups = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    report.messages += n_messages
    report.skipped_messages += n_skipped
    report.late_groups += n_late_groups
    if n_skipped:
        log.warning(
            "batch %d skipped %d of %d messages",
            progress.batchId,
            n_skipped,
            n_messages,
        )
    if n_late_groups:
        log.warning(
            "batch %d dropped late data in %d groups", progress.batchId, n_late_groups
        )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, options: StreamOptions
) -> StreamingQuery:
    if options.period_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(options.period_seconds * 1000)} milliseconds"
        )
    with preferring(
        spark,
        _ROCKSDB_STATE_CONF | _LOCAL_SESSION_MERGE_CONF | local_shuffle_conf(spark),
    ):
        return writer.start(checkpointLocation=options.checkpoint)


def _format_error_message() -> Column:
    template = "unusable message (%s) in partition %d at offset %d"
    return format_string(template, "status", "log_partition", "log_offset")
