"""Test helpers for building small input datasets and comparing results."""

import io
import json
import math
import uuid
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clickrank import schemas
from clickrank.sources.topics import FileTopic

# Start times of four consecutive windows, beginning at 2024-03-09T16:00:00Z.
W0, W1, W2, W3 = (1_710_000_000_000 + 300_000 * index for index in range(4))

TABLE_SCHEMAS = {
    "raw_clicks": schemas.CLICK,
    "raw_orders": schemas.ORDER,
    "click_messages": schemas.MESSAGE,
    "count_messages": schemas.MESSAGE,
    "order_csv_lines": schemas.FILE_LINE,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(millis: int, micros: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=millis, microseconds=micros
    )


def click(product_id, event_ts_ms, user_id=None, event_id=None, **extra_fields) -> dict:
    ids = {"event_id": event_id, "user_id": user_id, "product_id": product_id}
    return {**ids, "event_ts_ms": event_ts_ms, **extra_fields}


def order(
    product_id, quantity=1, price=1.0, user_id=None, order_ms=None, order_id=None
) -> dict:
    order_ts = None if order_ms is None else at(order_ms)
    return dict(
        zip(schemas.ORDER, (order_id, user_id, product_id, quantity, price, order_ts))
    )


def count(product_id, window_start_ms, click_count) -> dict:
    values = product_id, window_start_ms, window_start_ms + 300_000, click_count
    return dict(zip(schemas.WINDOW_COUNT, values))


def messages(
    payloads: Iterable, first_offset=0, partition=0, arrival_ms=W0
) -> list[dict]:
    """Build messages at consecutive offsets. Dicts become JSON; text and ``None`` are unchanged."""
    return [
        {
            "log_partition": partition,
            "log_offset": offset,
            "arrival_ts": at(arrival_ms),
            "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_arrow_table(layout: schemas.Schema, records: Iterable[dict]) -> pa.Table:
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in layout.items()])
    return pa.Table.from_pylist(list(records), schema)


def frame(
    spark: SparkSession, layout: schemas.Schema, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(layout, records))


def deliver(
    directory: Path | str, layout: schemas.Schema, records: Iterable[dict]
) -> None:
    """Write a Parquet file atomically, so a running stream never reads a partial file."""
    name = f"{uuid.uuid4().hex}.parquet"
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(layout, records), Path(directory, f".{name}"))
    Path(directory, f".{name}").rename(Path(directory, name))


def send_messages(topic: FileTopic, *payloads, **metadata) -> None:
    """Build records with :func:`messages` and append them to a topic."""
    deliver(topic.path, schemas.MESSAGE, messages(payloads, **metadata))


def write_csv(directory: Path, name: str, *lines: str) -> str:
    """Write a CSV file to an order export directory and return the directory path."""
    directory.mkdir(exist_ok=True)
    (directory / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(directory)


def write_shop_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a shop's five source tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over a shop's tables and any extra tables, registered by keyword name."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def query_single_row(sql: str, data_dir: str, df: DataFrame) -> SimpleNamespace:
    """Query ``df`` as the ``result`` table and return the only row, with columns as attributes."""
    (row,) = run_sql(sql, data_dir, result=df.toArrow()).to_pylist()
    return SimpleNamespace(**row)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as a sorted list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, tolerating float error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


def _sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.9g}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, value) for value in rounded]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
