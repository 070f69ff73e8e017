"""Column expressions for the popularity score and its input metrics."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull


class ScoreWeights(NamedTuple):
    """Score weights per click and per unit sold. They need not sum to 1."""

    clicks: float | Column = 0.7
    orders: float | Column = 0.3


DEFAULT_WEIGHTS = ScoreWeights()


def weighted_score(
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    clicks_col: str = "click_count",
    units_col: str = "total_orders",
) -> Column:
    """Compute the score as an unrounded double, so 3.4 and 3.3999999999999995 do not tie."""
    return lit(weights.clicks).cast("double") * col(clicks_col) + lit(
        weights.orders
    ).cast("double") * col(units_col)


def line_revenue() -> Column:
    """Return an order line's revenue, or null if its quantity or price is null."""
    return col("quantity") * col("price")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return zeroifnull(F.sum(column))
