"""Tests that time arithmetic matches Python's, including pre-epoch and in a non-UTC session."""

from datetime import date, datetime

from clickrank.functions import instants
from tests.support import W0, W1, at, frame, rows

# The last timestamp falls in the daylight saving time gap of the session time zone.
TIMESTAMPS_MS = [-86_400_001, -300_000, -1, 0, 1, W0, W1 - 1, W1, 1_710_037_800_000]


def evaluate(spark, timestamps_ms, *functions) -> list[tuple]:
    df = frame(spark, {"ms": "bigint"}, [{"ms": millis} for millis in timestamps_ms])
    columns = [function("ms").alias(function.__name__) for function in functions]
    return [row[1:] for row in rows(df.select("ms", *columns))]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    expected = [
        (ms // 300_000 * 300_000, (ms // 300_000 + 1) * 300_000) for ms in TIMESTAMPS_MS
    ]
    assert (
        evaluate(spark, TIMESTAMPS_MS, instants.window_floor, instants.window_end)
        == expected
    )


def test_dates_are_computed_in_utc(spark):
    expected = [(at(ms).date(), at(ms - 1).date()) for ms in TIMESTAMPS_MS]
    assert (
        evaluate(spark, TIMESTAMPS_MS, instants.utc_date, instants.window_date)
        == expected
    )


def test_bounds_format_as_iso_strings_and_zero_as_null(spark):
    expected = [(at(ms).isoformat() if ms else None,) for ms in [*TIMESTAMPS_MS, None]]
    assert evaluate(spark, [*TIMESTAMPS_MS, None], instants.iso_bound) == expected


def test_out_of_range_timestamps_return_null(spark):
    functions = instants.millis_to_timestamp, instants.utc_date, instants.iso_bound
    assert (
        evaluate(spark, [-(2**63), 2**63 - 1], *functions) == [(None, None, None)] * 2
    )


def test_lookback_cutoff_rounds_up_to_whole_millisecond():
    assert instants.lookback_cutoff(at(W1)) == W0
    assert instants.lookback_cutoff(at(W1, micros=1)) == W0 + 1
    assert instants.to_epoch_millis(datetime(2024, 3, 9, 16)) == W0
    assert instants.day_start_millis(date(1970, 1, 2)) == instants.DAY_MS
