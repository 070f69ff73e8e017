"""Fit the ranking score's click and order weights to the sales that followed each window."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from clickrank.functions.instants import HOUR_MS, WINDOW_MS, floor_div
from clickrank.functions.scoring import sum_or_zero
from clickrank.operators.ranking_history import compute_window_activity


class FittedWeights(NamedTuple):
    """A least-squares fit. Without a unique solution, all fields but the count are ``None``."""

    example_count: int
    click_weight: float | None = None
    order_weight: float | None = None
    rmse: float | None = None


def build_sales_examples(
    clicks: DataFrame, orders: DataFrame, horizon_ms: int = HOUR_MS
) -> DataFrame:
    """Return clicks, cumulative units and the ``next_units`` label per product-window with clicks."""
    product_window = Window.partitionBy("product_id").orderBy(
        floor_div("window_end_ms", WINDOW_MS)
    )
    horizon_window = product_window.rangeBetween(1, horizon_ms // WINDOW_MS)
    return (
        compute_window_activity(clicks, orders)
        .withColumn("next_units", zeroifnull(F.sum("units").over(horizon_window)))
        .filter("click_count > 0")
    )


def fit_weights(examples: DataFrame) -> FittedWeights:
    """Fit ``next_units`` by least squares, with no intercept, regularization or sign constraint.

    The normal equations are aggregated as integers in a single pass. Solving them exactly
    distinguishes a singular system from an ill-conditioned one, which floating point cannot do.
    """
    c, u, y = (
        col(name).cast("decimal(18,0)")
        for name in ("click_count", "total_orders", "next_units")
    )
    moments = [sum_or_zero(term) for term in (c * c, c * u, u * u, c * y, u * y, y * y)]
    count, cc, cu, uu, cy, uy, yy = map(
        int, examples.agg(F.count("*"), *moments).first()
    )
    determinant = cc * uu - cu * cu
    if determinant == 0:
        return FittedWeights(count)
    click_weight = Fraction(cy * uu - uy * cu, determinant)
    order_weight = Fraction(uy * cc - cy * cu, determinant)
    squared_error = yy - click_weight * cy - order_weight * uy
    rmse = math.sqrt(squared_error / count)
    return FittedWeights(count, float(click_weight), float(order_weight), rmse)
