"""Row packing respects the size limit and loses no rows or join matches at pack boundaries."""

from pyspark.sql import functions as F

from clickrank.streaming.packs import PACK_ROWS, pack_rows, join_packed_rows
from tests.support import rows


def test_hot_key_splits_into_bounded_packs_without_changing_join_result(spark):
    def make_skewed_df(num_rows: int, value_col: str):
        tag_expr = "array(-2147483648, 0, 2147483647)[int(id % 3)] AS tag"
        return spark.range(num_rows).selectExpr(
            "int(id % 10 = 0) AS key", tag_expr, f"id AS {value_col}"
        )

    large_df = make_skewed_df(3 * PACK_ROWS, "a")
    small_df = make_skewed_df(7, "b")
    packed_df = pack_rows(large_df, ["key"], "left")
    pack_sizes = [size for (size,) in packed_df.select(F.size("left.a")).collect()]
    assert max(pack_sizes) == PACK_ROWS and sum(pack_sizes) == 3 * PACK_ROWS
    joined_df = join_packed_rows(
        packed_df.join(pack_rows(small_df, ["key"], "right"), "key"), "left", "right"
    )
    expected = rows(large_df.join(small_df, ["key", "tag"]), "a", "b")
    assert rows(joined_df.select("left.a", "right.b")) == expected
