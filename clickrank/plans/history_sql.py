"""DuckDB reference queries for the plans in :mod:`clickrank.plans.history`."""

from clickrank.plans.shared_sql import (
    CURRENT_COUNTS,
    ORDER_LINES,
    ranked,
    utc_date,
    window_counts,
)

ARCHIVE_COVERAGE = f"""
SELECT {utc_date("event_ts_ms")} AS click_date, count(*) AS row_count,
    count(DISTINCT event_id) AS event_count, min(event_ts_ms) AS first_ms,
    max(event_ts_ms) AS last_ms
FROM raw_clicks GROUP BY click_date"""

COMPACTED_COUNTS = f"""
WITH {CURRENT_COUNTS}
SELECT product_id, window_start_ms, window_end_ms, click_count, versions, conflicting
FROM current_counts"""

REPAIRED_COUNTS = f"""
WITH {CURRENT_COUNTS},{window_counts()}
SELECT product_id, window_end_ms, recount.click_count, CASE
    WHEN logged.click_count IS NULL THEN 'inserted'
    WHEN logged.click_count <> recount.click_count THEN 'updated'
    ELSE 'confirmed'
END AS outcome
FROM window_counts recount LEFT JOIN current_counts logged USING (product_id, window_end_ms)
WHERE {utc_date("window_end_ms - 1")} = DATE '2025-03-05'
UNION ALL
SELECT product_id, window_end_ms, click_count, 'untouched'
FROM current_counts WHERE {utc_date("window_end_ms - 1")} <> DATE '2025-03-05'"""

LOGGED_WINDOW_RANKINGS = f"""
WITH {CURRENT_COUNTS},{ranked("current_counts", by="window_end_ms", ties="first_place")}
SELECT window_end_ms, rank_no, product_id, click_count, total_orders, revenue, score
FROM ranked WHERE rank_no <= 10"""

DAILY_FACTS = f"""
WITH {window_counts()},{ORDER_LINES},
visits AS (
    SELECT product_id, {utc_date("event_ts_ms")} AS fact_date, count(*) AS clicked,
        count(DISTINCT user_id) AS visitors
    FROM clicks GROUP BY ALL
),
sales AS (
    SELECT product_id, {utc_date("order_ms")} AS fact_date, count(DISTINCT order_id) AS ordered,
        sum(quantity) AS sold, sum(quantity * price) AS earned
    FROM lines WHERE product_id IS NOT NULL AND order_ms IS NOT NULL GROUP BY ALL
)
SELECT product_id, fact_date, coalesce(clicked, 0) AS click_count,
    coalesce(visitors, 0) AS visitor_count, coalesce(ordered, 0) AS order_count,
    coalesce(sold, 0)::BIGINT AS units, coalesce(earned, 0) AS revenue,
    sum(coalesce(sold, 0)) OVER (PARTITION BY product_id ORDER BY fact_date)::BIGINT
        AS units_to_date
FROM visits FULL JOIN sales USING (product_id, fact_date)"""
