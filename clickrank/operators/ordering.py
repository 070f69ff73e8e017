"""Order-dependent operators that stay parallel under key skew."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from clickrank.functions.instants import DAY_MS, floor_div
from clickrank.operators.hot_keys import HotKeys
from clickrank.storage import materialize

SortOrder = Sequence[Column | str]


def top_k(rows: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank_no``. Tasks emit only their local top k."""
    top_rows = rows.orderBy(*order).limit(k).coalesce(1).sortWithinPartitions(*order)
    # A window function would also work, but logs a single-partition warning on every refresh.
    return top_rows.withColumn(
        "rank_no", (monotonically_increasing_id() + 1).cast("int")
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank_no``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per
    group, regardless of group size.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank_no).filter(col("rank_no") <= k)


def top_k_over_spans(
    rows: DataFrame,
    position_col: str,
    start_col: str,
    end_col: str,
    order: SortOrder,
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows at each position with a 1-based ``rank_no``.

    A row is a candidate from ``start_col`` to ``end_col`` inclusive; both must be non-negative.
    To avoid exploding every row to every position, each span is decomposed into aligned
    power-of-two blocks, at most two per length. Only the top rows of each block are exploded into
    ``position_col``.
    """
    length = col("_length")
    max_level = F.length(F.bin(col(end_col) - col(start_col) + 1)) - 1
    low = floor_div(col(start_col) + length - 1, length)
    high = floor_div(col(end_col) + 1, length)
    boundary_blocks = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    blocks = (
        rows.withColumn("_level", explode(sequence(lit(0), max_level)))
        .withColumn("_length", expr("shiftleft(1L, _level)"))
        .filter(low < high)
        .withColumn("_block", explode(boundary_blocks))
        .filter(col("_block").isNotNull())
    )
    block_start = col("_block") * length
    candidates = (
        top_k_per_group(blocks, ["_length", "_block"], order, k)
        .withColumn(
            position_col, explode(sequence(block_start, block_start + length - 1))
        )
        .drop("_level", "_length", "_block", "rank_no")
    )
    return top_k_per_group(candidates, [position_col], order, k)


def add_global_row_number(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add a global 1-based ``rank_no`` over a total order, without a single-partition sort.

    Range partitions are sorted and numbered independently. Only the row count and first row ID of
    each partition are collected to the driver.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    start_ranks = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        index: start - first_row
        for (index, first_row, _), start in zip(partition_stats, start_ranks)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    rank_no = col("_row") + expr(f"array({offsets_sql})")[col("_range")]
    return partitioned.withColumn("rank_no", rank_no).drop("_range", "_row")


def add_running_aggregate(
    rows: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column | str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    span: int,
    inclusive: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``output_col``: the sum, min or max of ``value`` over preceding rows with the same keys.

    A plain window would sort all rows of a key in one task. Instead, the first ``order`` column,
    an integer, is bucketed into slices of width ``span``. Each slice is processed independently,
    preceded by a carry-in row holding the aggregate of earlier slices. If ``hot`` is given, only
    hot keys are sliced. ``rows`` is read twice.
    """
    should_slice = lit(True) if hot is None else hot.is_hot()
    sliced = rows.withColumns(
        {
            "_slice": when(should_slice, floor_div(order[0], span)),
            "_value": col(value) if isinstance(value, str) else value,
        }
    )
    preceding_slices = _cumulative_frame(
        Window.partitionBy(*keys).orderBy("_slice"), inclusive=False
    )
    carry_in_rows = (
        sliced.filter(should_slice)
        .groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(preceding_slices))
        .filter(col("_value").isNotNull())
    )
    slice_window = _cumulative_frame(
        Window.partitionBy(*keys, "_slice").orderBy(*order), inclusive
    )
    return (
        sliced.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(slice_window))
        .filter(col(order[0]).isNotNull())
        .drop("_slice", "_value")
    )


def with_previous_row(rows: DataFrame, millis_col: str, *columns: str) -> DataFrame:
    """Add the preceding row's timestamp and columns as ``previous``. Timestamps must be unique."""
    row = struct(millis_col, *columns)
    return add_running_aggregate(
        materialize(rows),
        "previous",
        F.max,
        row,
        keys=[],
        order=[millis_col],
        span=DAY_MS,
    )


def _cumulative_frame(window: WindowSpec, inclusive: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
