"""Data quality checks for ranking inputs and outputs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from clickrank.functions.categories import category_name
from clickrank.functions.instants import timestamp_to_millis
from clickrank.functions.scoring import sum_or_zero
from clickrank.operators.rows import stack


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report ``column_name, checked_rows, failures, passed`` per column, even for empty input."""
    failure_counts = {name: count_if(col(name).isNull()) for name in columns}
    report = _aggregate_checks(df, "column_name", F.count("*"), failure_counts)
    return report.withColumn("passed", col("failures") == 0)


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: name, position, data type, and total and non-null row counts."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(dtype).alias("data_type"),
            F.count("*").alias("table_rows"),
            F.count(name).alias("filled_rows"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def build_source_quality_report(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Report nulls, duplicates and inconsistencies, with one row per raw table and check."""
    click_rules = {
        "time_mismatch": timestamp_to_millis("event_ts") != col("event_ts_ms"),
        "category_mismatch": col("category") != category_name("product_id"),
    }
    order_rules = {"quantity_not_positive": col("quantity") <= 0}
    duplicate_id_check = {
        "repeated_event_id": F.count("event_id") - count_distinct("event_id")
    }
    reports = [
        ("raw_clicks", _run_row_checks(clicks, click_rules)),
        (
            "raw_clicks",
            _aggregate_checks(clicks, "check_name", F.count("*"), duplicate_id_check),
        ),
        ("raw_orders", _run_row_checks(orders, order_rules)),
    ]
    return stack(
        *[report.select(lit(name).alias("table_name"), "*") for name, report in reports]
    )


def _run_row_checks(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count rule violations, nulls per column and duplicate rows."""
    row_count = col("count")
    violations = {f"null_{name}": col(name).isNull() for name in df.columns} | dict(
        rules
    )
    failure_counts = {
        name: sum_or_zero(when(condition, row_count))
        for name, condition in violations.items()
    }
    failure_counts["repeated_row"] = sum_or_zero(row_count - 1)
    return _aggregate_checks(
        df.groupBy(*df.columns).count(),
        "check_name",
        sum_or_zero(row_count),
        failure_counts,
    )


def _aggregate_checks(
    df: DataFrame,
    label_col: str,
    checked_count: Column,
    failure_counts: Mapping[str, Column],
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per check."""
    by_name = create_map(
        *[part for name, count in failure_counts.items() for part in (lit(name), count)]
    )
    return (
        df.agg(checked_count.alias("checked_rows"), by_name.alias("by_name"))
        .select("checked_rows", explode("by_name").alias(label_col, "failures"))
        .select(label_col, "checked_rows", "failures")
    )
