"""Scoring and ranking of clicked products by clicks and sales."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    current_timestamp,
    desc,
    lit,
    zeroifnull,
)

from clickrank import schemas
from clickrank.functions.instants import iso_bound, millis_to_timestamp
from clickrank.functions.scoring import DEFAULT_WEIGHTS, ScoreWeights, weighted_score
from clickrank.operators.ordering import add_global_row_number, top_k, top_k_per_group
from clickrank.operators.orders import order_totals

BY_PRODUCT = ("product_id",)


@dataclass(frozen=True)
class RankingConfig:
    """Ranking settings: the score weights and the number of products to return."""

    weights: ScoreWeights = DEFAULT_WEIGHTS
    k: int = 10


TOP_TEN = RankingConfig()


def score_sort_order(ties: Sequence[str] = BY_PRODUCT) -> list[Column]:
    """Return sort keys: score descending, then the ``ties`` columns ascending with nulls last."""
    return [desc("score"), *[asc_nulls_last(name) for name in ties]]


def with_sales(counts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each product's all-time ``total_orders`` and ``revenue``, or 0 if it has no sales.

    Both sides are aggregated before the join, so best sellers do not cause skew. ``orders`` may be
    either order lines or a pre-aggregated table with those two totals per product.
    """
    sales_cols = ["total_orders", "revenue"]
    totals = orders if set(sales_cols) <= set(orders.columns) else order_totals(orders)
    joined = counts.join(totals.select("product_id", *sales_cols), "product_id", "left")
    return joined.withColumns({name: zeroifnull(name) for name in sales_cols})


def score_products(
    counts: DataFrame, orders: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add sales and ``score`` to click counts. Products without clicks are not included."""
    return with_sales(counts, orders).withColumn("score", weighted_score(weights))


def top_products(
    counts: DataFrame,
    orders: DataFrame,
    rule: RankingConfig = TOP_TEN,
    ties: Sequence[str] = BY_PRODUCT,
) -> DataFrame:
    """Return the top products for one set of click counts, with ``rank_no``."""
    return top_k(
        score_products(counts, orders, rule.weights), score_sort_order(ties), rule.k
    )


def top_products_by(
    counts: DataFrame,
    orders: DataFrame,
    keys: Sequence[str] = ("window_end_ms",),
    rule: RankingConfig = TOP_TEN,
    ties: Sequence[str] = BY_PRODUCT,
) -> DataFrame:
    """Return :func:`top_products` for each group of counts, grouping by window by default."""
    scored = score_products(counts, orders, rule.weights)
    return top_k_per_group(scored, keys, score_sort_order(ties), rule.k)


def diversified_top_products(
    counts: DataFrame,
    orders: DataFrame,
    groups: DataFrame,
    rule: RankingConfig = TOP_TEN,
) -> DataFrame:
    """Return :func:`top_products`, keeping only the highest-scoring product per ``group_id``.

    A group's ID is the ID of one of its products; an ungrouped product forms its own group.
    """
    grouped = (
        score_products(counts, orders, rule.weights)
        .join(groups.select("product_id", "group_id"), "product_id", "left")
        .withColumn("group_id", coalesce("group_id", "product_id"))
    )
    top_per_group = top_k_per_group(grouped, ["group_id"], score_sort_order(), 1).drop(
        "rank_no"
    )
    return top_k(top_per_group, score_sort_order(), rule.k)


def rank_all(
    counts: DataFrame,
    orders: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    ties: Sequence[str] = BY_PRODUCT,
) -> DataFrame:
    """Assign a ``rank_no`` to every product in ``counts``, for sorted, paginated listings."""
    return add_global_row_number(
        score_products(counts, orders, weights), score_sort_order(ties)
    )


def with_text_bounds(ranking: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end`` as UTC strings for display in the shop."""
    return ranking.withColumns(
        {name: iso_bound(f"{name}_ms") for name in ("window_start", "window_end")}
    )


def to_mart_rows(
    ranking: DataFrame, schema: schemas.Schema, now: datetime | None = None
) -> DataFrame:
    """Project a ranking onto a mart schema, with the same ``updated_at`` on every row."""
    converters = {"string": iso_bound, "timestamp": millis_to_timestamp}
    bounds = {
        name: converters[schema[name]](f"{name}_ms")
        for name in ("window_start", "window_end")
        if name in schema
    }
    updated_at = lit(now) if now else current_timestamp()
    return ranking.withColumns({**bounds, "updated_at": updated_at}).select(*schema)


def get_latest_mart_rows(mart: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently written mart rows, highest score first within a refresh."""
    return mart.orderBy(desc("updated_at"), *score_sort_order()).limit(n)
