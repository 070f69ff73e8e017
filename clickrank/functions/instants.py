"""Helpers for epoch milliseconds, window bounds and ISO-8601 timestamps.

Nothing here depends on the session time zone. Values that overflow the target type become null,
because device clocks are unreliable and one out-of-range click must not fail a job.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    lpad,
    nullifzero,
    pmod,
    regexp_extract,
    replace,
    timestamp_add,
    timestamp_micros,
    try_add,
    try_multiply,
    try_subtract,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Default window size for click counts.
WINDOW_MS = 5 * MINUTE_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO-8601 patterns: the format Spark casts directly, plus the basic and reduced-precision formats.
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_COMMON_TIMESTAMP_PATTERN = (
    rf"^[+-]?\d{{4,6}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?{_TIMEZONE_PATTERN}\z"
)
_TIME_PATTERN = r"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
_ISO_TIMESTAMP_PATTERN = (
    rf"^(\d{{4}})-?(\d\d)-?(\d\d)(?:[T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN}?)?\z"
)


def to_epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, rounding up. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return -((_EPOCH - aware_dt) // timedelta(milliseconds=1))


def day_start_millis(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return to_epoch_millis(datetime.combine(day, time(), UTC))


def lookback_cutoff(as_of: datetime | None, lookback_ms: int = WINDOW_MS) -> int:
    """Return the first epoch millisecond of the lookback ending at ``as_of`` (default: now)."""
    return to_epoch_millis(as_of or datetime.now(UTC)) - lookback_ms


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Floor-divide by a positive integer, with exact results over the full 64-bit range."""
    value = col(value) if isinstance(value, str) else value
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def window_floor(millis: Column | str, size_ms: int = WINDOW_MS) -> Column:
    """Return the inclusive start of the epoch-aligned window containing ``millis``."""
    return try_subtract(millis, pmod(millis, lit(size_ms)))


def window_end(millis: Column | str, size_ms: int = WINDOW_MS) -> Column:
    """Return the exclusive end of the epoch-aligned window containing ``millis``."""
    return try_add(millis, size_ms - pmod(millis, lit(size_ms)))


def millis_to_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return timestamp_micros(try_multiply(millis, lit(1_000).cast("bigint")))


def timestamp_to_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return unix_millis(timestamp)


def utc_date(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))


def window_date(end_millis: Column | str) -> Column:
    """Return the UTC date of a window's last millisecond."""
    return utc_date(try_subtract(end_millis, lit(1)))


def format_iso_utc(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2025-01-31T08:05:00+00:00``, adding microseconds if nonzero."""
    micros = unix_micros(timestamp)
    fraction = pmod(micros, lit(1_000_000))
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    fraction_suffix = concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    return concat(
        replace(utc_ntz.cast("string"), lit(" "), lit("T")),
        when(fraction > 0, fraction_suffix).otherwise(""),
        lit("+00:00"),
    )


def iso_bound(millis: Column | str) -> Column:
    """Format a window bound as ISO-8601 UTC. Producers write 0 for "unknown", which gives null."""
    return format_iso_utc(millis_to_timestamp(nullifzero(millis)))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset; return null if invalid."""
    defaults = ("", "", "", "00", "00", "00", "0", "Z")
    groups = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, index + 1)
        for index in range(len(defaults))
    )
    parts = (
        when(part == "", default).otherwise(part)
        for part, default in zip(groups, defaults)
    )
    return (
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(
            text.rlike(_ISO_TIMESTAMP_PATTERN),
            format_string("%s-%s-%sT%s:%s:%s.%s%s", *parts),
        )
        .try_cast("timestamp")
    )
