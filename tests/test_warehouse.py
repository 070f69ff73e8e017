"""Tests for warehouse tables and the rankings built from them."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from clickrank import schemas
from clickrank.jobs import warehouse as jobs
from tests.support import W0, W1, W2, W3, at, click, frame, order, rows

CLICKS = [
    click(1, W1 - 1),
    click(1, W1),
    click(1, W2),
    click(2, W3),
    click(None, W1 + 5),
]
CLICKS += [click(3, None)]
ORDERS = [
    order(1, 2, 10.0),
    order(1, 7, 20.0),
    order(2, 2, 5.5),
    order(None, 40),
    order(9, 50),
]


@pytest.fixture
def loaded(spark, warehouse):
    source_dfs = frame(spark, schemas.CLICK, CLICKS), frame(
        spark, schemas.ORDER, ORDERS
    )
    jobs.ensure_tables(warehouse, *source_dfs)
    return warehouse


def test_trailing_ranking_includes_future_clicks_and_null_product(loaded):
    assert jobs.build_trailing_top_products(loaded, at(W2)) == [
        "popular_products",
        "top_products",
    ]
    expected_popular = [(1, 2, at(W2)), (2, 1, at(W3)), (None, 1, at(W1 + 5))]
    assert rows(loaded.popular_products.read()) == expected_popular
    assert rows(loaded.top_products.read(), *schemas.SCORED_PRODUCT) == [
        (1, 2, 9, 160.0, 4.1),
        (2, 1, 2, 11.0, 1.2999999999999998),
        (None, 1, 0, 0.0, 0.7),
    ]


def test_trailing_window_without_clicks_empties_both_tables(loaded):
    jobs.build_trailing_top_products(loaded, at(W2))
    assert jobs.build_trailing_top_products(loaded) == []
    assert (
        rows(loaded.popular_products.read()) == rows(loaded.top_products.read()) == []
    )
    assert loaded.top_products.read().dtypes == list(schemas.TRAILING_MART.items())


def test_ensure_tables_preserves_existing_tables_and_rows(spark, loaded):
    jobs.build_latest_window_mart(loaded)
    jobs.ensure_tables(loaded, frame(spark, schemas.CLICK, [click(5, W0)]))
    assert loaded.clicks.read().count() == len(CLICKS)
    assert rows(loaded.top_products.read(), "product_id", "window_start") == [
        (2, at(W3))
    ]


def test_table_dropped_from_catalog_is_recovered_on_read(spark, loaded):
    spark.sql(f"DROP TABLE {loaded.orders.identifier}")
    assert loaded.orders.read().dtypes == list(schemas.ORDER.items())
    assert loaded.orders.read().count() == len(ORDERS)


@pytest.mark.parametrize("has_root", [True, False])
def test_failed_replace_keeps_previous_rows_readable_by_table_name(
    spark, warehouse, has_root
):
    table = (warehouse if has_root else replace(warehouse, root=None)).orders
    table.ensure({"id": "bigint"})
    table.append(spark.range(2))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    for previous_rows, select_expr in (
        ([(0,), (1,)], "id + 5 AS id"),
        ([(5,), (6,)], "string(id) AS name"),
    ):
        with pytest.raises(PySparkException):
            table.replace(failing_df)
        assert rows(spark.table(table.identifier)) == previous_rows
        table.replace(table.read().selectExpr(select_expr))
    assert rows(spark.table(table.identifier), "name") == [("5",), ("6",)]


def test_read_returns_latest_version_when_catalog_location_is_stale(spark, loaded):
    previous_location = loaded.orders.location()
    loaded.orders.replace(frame(spark, schemas.ORDER, [order(5)]))
    spark.sql(
        f"ALTER TABLE {loaded.orders.identifier} SET LOCATION '{previous_location}'"
    )
    assert rows(loaded.orders.read(), "product_id") == [(5,)]
