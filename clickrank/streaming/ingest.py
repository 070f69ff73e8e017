"""Streaming ingestion from the click topic into the warehouse click table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickrank import schemas
from clickrank.operators.hot_keys import lookup_join
from clickrank.operators.messages import LOG_POSITION, decode_clicks, is_ok
from clickrank.operators.rows import filter_not_null, stack
from clickrank.sinks.tables import AppendTable
from clickrank.sinks.warehouse import Table
from clickrank.sources.files import read_file_stream
from clickrank.sources.topics import Topic
from clickrank.storage import Folder, materialized
from clickrank.streaming.runner import StreamOptions, for_each_batch, validate_messages

NO_EVENT_ID = "no_event_id"

QUARANTINE_SCHEMA: schemas.Schema = {**schemas.MESSAGE, "reason": "string"}

_REQUIRED_FIELDS = ("event_id", "product_id", "event_ts_ms")


def ingest_clicks(
    topic: Topic, clicks: Table, quarantine: AppendTable, options: StreamOptions
) -> StreamingQuery:
    """Start a query that inserts new events into the table and quarantines invalid messages.

    Ingestion is insert-only and idempotent, so a redelivered message or batch adds nothing. If the
    table has an ``origin`` column, it is set to ``topic`` for inserted rows.

    The streaming state is an exact index of all event ids. Each table file is indexed once,
    regardless of its writer, so a batch only needs lookups for its own events. Ids are never
    evicted: after deleting rows from the table, start from a new checkpoint.
    """
    is_possible_retry = bool(
        Folder(clicks.spark, options.checkpoint).last_child("offsets/*")
    )

    def write_batch(batch_df: DataFrame, token: str) -> None:
        nonlocal is_possible_retry
        with materialized(batch_df) as rows:
            quarantine.append(filter_not_null(rows, "reason"), token)
            events = rows.filter("reason IS NULL")
            if is_possible_retry:
                events, is_possible_retry = (
                    _exclude_stored_events(events, clicks.read()),
                    False,
                )
            if not events.isEmpty():
                clicks.append(events.withColumn("origin", lit("topic")))

    clicks.ensure(schemas.CLICK)
    stored_ids = read_file_stream(
        clicks.spark, clicks.location(), "parquet", {"event_id": "string"}
    )
    messages = topic.read_stream(options.checkpoint, options.start)
    valid = validate_messages(
        _flag_missing_event_id(decode_clicks(messages)), options.strict
    ).filter(is_ok())
    invalid = _flag_missing_event_id(decode_clicks(messages, _REQUIRED_FIELDS)).filter(
        ~is_ok()
    )
    quarantined = invalid.withColumnRenamed("status", "reason").select(
        *QUARANTINE_SCHEMA
    )
    return for_each_batch(
        stack(deduplicate_new_events(valid, stored_ids), quarantined),
        write_batch,
        options,
        "update",
    )


def deduplicate_new_events(messages: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the earliest-arriving message of each new event.

    An event is new if it is not in ``stored_ids`` and was not seen in an earlier micro-batch. Both
    inputs are streams, and the query must run in update mode.
    """
    value_columns = [name for name in schemas.CLICK if name != "event_id"]
    incoming = messages.select(
        "event_id", struct("arrival_ts", *LOG_POSITION, *value_columns).alias("sent")
    )
    return (
        stack(incoming, filter_not_null(stored_ids, "event_id"))
        .withColumn("batch_ts", current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min("sent").alias("first"),
            bool_or(isnull("sent")).alias("is_stored"),
            (F.min("batch_ts") != F.max("batch_ts")).alias("was_seen"),
        )
        .filter("NOT is_stored AND NOT was_seen")
        .select("event_id", *[col("first")[name].alias(name) for name in value_columns])
    )


def _flag_missing_event_id(decoded: DataFrame) -> DataFrame:
    is_missing_id = is_ok() & (coalesce("event_id", lit("")) == "")
    return decoded.withColumn(
        "status", when(is_missing_id, NO_EVENT_ID).otherwise(col("status"))
    )


def _exclude_stored_events(events: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Drop events already inserted before a crash, scanning only the batch's event time range."""
    min_ts_ms, max_ts_ms = events.agg(
        F.min("event_ts_ms"), F.max("event_ts_ms")
    ).first()
    ids_in_range = stored_events.filter(
        col("event_ts_ms").between(min_ts_ms, max_ts_ms)
    ).select("event_id")
    inserted_ids = lookup_join(
        ids_in_range, events.select("event_id"), "event_id", how="left_semi"
    )
    return events.join(inserted_ids, "event_id", "left_anti")
