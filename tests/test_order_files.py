"""Tests for loading order CSV exports. The malformed lines are synthetic."""

import gzip

import pytest

from clickrank import schemas
from clickrank.errors import BadInputError
from clickrank.jobs.refresh import reload_orders
from clickrank.plans.recommendations import order_file_report
from clickrank.session import preferring
from clickrank.sources.order_files import export_orders
from clickrank.sources.shop import ShopData
from tests.support import W0, assert_same_rows, at, frame, order, rows, write_csv

HEADER = "product_id,quantity,price"


def test_each_file_is_parsed_with_its_own_header(tmp_path, warehouse):
    write_csv(tmp_path, "a.csv", HEADER, "1,2,3.5", "", '" 4 ", -1 ,""', "1,2,3.5")
    write_csv(tmp_path, "b.csv", 'price,note,"product_id",quantity', '9.5,"a, b",7,8')
    (tmp_path / "c.csv").write_bytes(
        b"\xef\xbb\xbfquantity,price,product_id\r\n1,2,3\r\n"
    )
    (tmp_path / "d.csv.gz").write_bytes(
        gzip.compress(b"price,quantity,product_id\n10,20,30\n")
    )
    assert reload_orders(str(tmp_path), warehouse.orders, strict=True) == 0
    expected = [
        (1, 2, 3.5),
        (1, 2, 3.5),
        (4, -1, None),
        (7, 8, 9.5),
        (3, 1, 2.0),
        (30, 20, 10.0),
    ]
    assert_same_rows(rows(warehouse.orders.read(), *schemas.EXPORTED_ORDER), expected)


def test_malformed_lines_are_counted_and_dropped(tmp_path, warehouse):
    malformed_lines = [
        HEADER,
        "1,2",
        "1,2,3,4",
        "1,n/a,3",
        "1.5,2,3",
        "1,2,NaN",
        f"{2**63},1,1",
    ]
    malformed_lines += ["1,2,1e999", "1,2,-1e999"]
    write_csv(tmp_path, "a.csv", HEADER, "1,2,3", *malformed_lines)
    write_csv(tmp_path, "headless.csv", "1,2,3", HEADER, "4,5,6")
    assert reload_orders(str(tmp_path), warehouse.orders) == len(malformed_lines) + 3
    assert rows(warehouse.orders.read()) == [(1, 2, 3.0)]


def test_reload_overwrites_table_unless_strict_validation_fails(tmp_path, warehouse):
    reload_orders(write_csv(tmp_path, "a.csv", HEADER, "1,1,1"), warehouse.orders)
    orders_dir = write_csv(tmp_path, "a.csv", HEADER, "2,2,2", "oops")
    with pytest.raises(BadInputError, match="1 order lines"):
        reload_orders(orders_dir, warehouse.orders, strict=True)
    assert rows(warehouse.orders.read()) == [(1, 1, 1.0)]
    reload_orders(f"{orders_dir}/a.csv", warehouse.orders)
    assert rows(warehouse.orders.read()) == [(2, 2, 2.0)]


def test_header_applies_to_every_partition_of_large_file(spark, tmp_path, warehouse):
    lines = [f"0.5,{product_id},1" for product_id in range(2_000)]
    orders_dir = write_csv(tmp_path, "long.csv", "price,product_id,quantity", *lines)
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert reload_orders(orders_dir, warehouse.orders) == 0
    assert len(warehouse.orders.read().inputFiles()) > 4
    assert rows(warehouse.orders.read()) == [
        (product_id, 1, 0.5) for product_id in range(2_000)
    ]


def test_reload_preserves_extra_header_columns(tmp_path, warehouse):
    header = f"order_ts,{HEADER},user_id,gift note.,PRICE,"
    write_csv(
        tmp_path,
        "a.csv",
        header,
        "20240309T1600Z,1,1,1,8,Hi,x,x",
        "soon,2,1,1,n/a,,x,x",
    )
    write_csv(tmp_path, "b.csv", HEADER, "3,1,1")
    assert reload_orders(str(tmp_path), warehouse.orders) == 0
    orders_df = warehouse.orders.read()
    assert orders_df.columns == [
        "user_id",
        *schemas.EXPORTED_ORDER,
        "order_ts",
        "gift note.",
    ]
    expected = [(1, 8, at(W0), "Hi"), (2, None, None, None), (3, None, None, None)]
    assert (
        rows(orders_df, "product_id", "user_id", "order_ts", "gift note.") == expected
    )


def test_orders_round_trip_through_export_and_reload(spark, tmp_path, warehouse):
    edge_case_order = order(2**63 - 1, -1, 0.1 + 0.2, user_id=1, order_id=2) | {
        "order_ts": at(-W0, 1)
    }
    orders_df = frame(
        spark,
        schemas.ORDER,
        [edge_case_order, order(1, 0, 1e-300), order(None, None, None)] * 2,
    )
    export_orders(orders_df, str(tmp_path / "export"))
    assert reload_orders(str(tmp_path), warehouse.orders) == 0
    assert rows(warehouse.orders.read()) == rows(orders_df)


@pytest.mark.parametrize("shop", ["sample", "odd"])
def test_report_rejected_line_count_matches_reload(spark, shops, warehouse, shop):
    report_df = order_file_report(spark, shops[shop]).filter("outcome != 'accepted'")
    rejected_count = reload_orders(
        ShopData(spark, shops[shop]).order_files(), warehouse.orders
    )
    assert (
        sum(line_count for (line_count,) in rows(report_df, "line_count"))
        == rejected_count
        > 0
    )
