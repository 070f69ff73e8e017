"""DuckDB reference query for the only :mod:`clickrank.plans.learning` plan with an exact result."""

from clickrank.plans.shared_sql import KNOWN_SALES

SCORE_WEIGHTS = f"""
WITH {KNOWN_SALES},
examples AS (
    SELECT click_count AS c, total_orders AS u, coalesce(sum(quantity), 0) AS y
    FROM known_sales k
    LEFT JOIN lines l ON l.product_id = k.product_id
        AND order_ms >= window_end_ms AND order_ms < window_end_ms + 3600000
    GROUP BY k.product_id, window_end_ms, c, u
),
fitted AS (
    SELECT count(*) AS example_count,
        nullif(sum(c * c) * sum(u * u) - sum(c * u) * sum(c * u), 0) AS determinant,
        (sum(c * y) * sum(u * u) - sum(u * y) * sum(c * u)) / determinant AS click_weight,
        (sum(u * y) * sum(c * c) - sum(c * y) * sum(c * u)) / determinant AS order_weight
    FROM examples
)
SELECT example_count, click_weight, order_weight,
    (SELECT sqrt(avg(pow(y - click_weight * c - order_weight * u, 2))) FROM examples) AS rmse
FROM fitted"""
