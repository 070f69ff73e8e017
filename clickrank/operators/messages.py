"""Decoding of JSON messages into typed rows, and encoding of rows as messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnull, struct, when

from clickrank import schemas
from clickrank.functions import payloads
from clickrank.functions.instants import format_iso_utc

INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
INCOMPLETE = "incomplete"
OK = "ok"

LOG_POSITION = ("log_partition", "log_offset")


def is_ok() -> Column:
    """Return whether a decoded message has all its required fields."""
    return col("status") == OK


def is_object() -> Column:
    """Return whether a decoded message was a JSON object, complete or not."""
    return col("status").isin(OK, INCOMPLETE)


def decode(
    messages: DataFrame, schema: schemas.Schema, required: Sequence[str]
) -> DataFrame:
    """Parse each message's payload, adding the schema's fields and a ``status`` column.

    The status is the first that applies: ``invalid_json``, ``not_object``, ``incomplete`` (a
    required field is null) or ``ok``. A missing or malformed field is set to null without
    affecting the other fields.
    """
    record = col("_record")
    fields = {
        name: payloads.get_typed_field("payload", record, name, schema[name])
        for name in schema
    }
    error_status = when(payloads.is_valid_json("payload"), NOT_OBJECT).otherwise(
        INVALID_JSON
    )
    status = when(record.isNull(), error_status)
    for name in required:
        status = status.when(isnull(name), INCOMPLETE)
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the payload.
    decoded = inline(array(struct(status.otherwise(OK).alias("status"), *schema)))
    return (
        messages.withColumn("_record", payloads.parse_fields("payload", schema))
        .withColumn("_record", payloads.get_parsed_struct(record))
        .withColumns(fields)
        .select(*messages.columns, decoded)
    )


def decode_clicks(
    messages: DataFrame,
    fields: Sequence[str] = tuple(schemas.CLICK),
    required: Sequence[str] = ("product_id", "event_ts_ms"),
) -> DataFrame:
    """Decode click messages. Pass only the ``fields`` a job needs to avoid parsing the rest."""
    return decode(messages, {name: schemas.CLICK[name] for name in fields}, required)


def decode_valid_clicks(
    messages: DataFrame, *required: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Decode only the given click fields and keep messages that have all the required ones."""
    return decode_clicks(messages, [*required, *optional], required).filter(is_ok())


def decode_counts(messages: DataFrame) -> DataFrame:
    """Decode count log messages. Window bounds are optional."""
    return decode(
        messages, schemas.WINDOW_COUNT, required=("product_id", "click_count")
    )


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """Encode stored clicks as unkeyed messages that round-trip to the same rows."""
    formatted_clicks = clicks.withColumn("event_ts", format_iso_utc("event_ts"))
    return formatted_clicks.select(
        payloads.encode_json(struct(*schemas.CLICK)).alias("payload")
    )


def encode_counts(counts: DataFrame) -> DataFrame:
    """Encode window counts as messages, keyed by product to keep its updates in order."""
    return counts.select(
        col("product_id").cast("string").alias("key"),
        payloads.encode_json(struct(*schemas.WINDOW_COUNT)).alias("payload"),
    )
