"""Watermark and heartbeat helpers for streaming queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, least, lit, timestamp_millis

from clickrank.functions.instants import SECOND_MS

# A window closes once the maximum observed event time is this far past its end.
WATERMARK_DELAY_MS = 5 * SECOND_MS

WATERMARK_COLUMN = "clock"

# Far beyond any real time, and small enough for Spark's microsecond arithmetic even when doubled.
MAX_TIMESTAMP_MS = 4 * 10**15


def with_watermark(
    stream: DataFrame,
    timestamp_ms: Column | str,
    allowance_ms: int = WATERMARK_DELAY_MS,
    lead_ms: int = 0,
) -> DataFrame:
    """Add the ``clock`` timestamp column and set a watermark on it, delayed by ``allowance_ms``.

    A new stream drops rows at or before the epoch as late, and fails on timestamp overflow. The
    column is clamped to that range, while results use the original times. To preserve intervals
    between times before 1970, shift the column forward by ``lead_ms``.
    """
    clamped_ms = least(greatest(timestamp_ms, lit(1 - lead_ms)), lit(MAX_TIMESTAMP_MS))
    timestamped = stream.withColumn(
        WATERMARK_COLUMN, timestamp_millis(clamped_ms + lead_ms)
    )
    return timestamped.withWatermark(WATERMARK_COLUMN, format_duration(allowance_ms))


def format_duration(millis: int) -> str:
    """Format milliseconds as a duration string for windows and watermarks."""
    return f"{millis} milliseconds"


def heartbeat_stream(stream: DataFrame) -> DataFrame:
    """Return a stream with one row per micro-batch, to union with a stream that must not idle."""
    reader = stream.sparkSession.readStream.format("rate-micro-batch")
    return reader.load(rowsPerBatch=1, numPartitions=1)
