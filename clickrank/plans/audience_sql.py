"""DuckDB reference queries for the plans in :mod:`clickrank.plans.audience`."""

from clickrank.plans.shared_sql import (
    CLEAN_CATEGORY,
    ORDER_LINES,
    SESSION_CLICKS,
    ranked,
    utc_date,
    window_counts,
)

SESSIONS = f"""
WITH {SESSION_CLICKS},{ORDER_LINES},
visits AS (
    SELECT user_id, session_no, min(event_ts_ms) AS start_ms, max(event_ts_ms) AS end_ms,
        count(*) AS click_count, count(DISTINCT product_id) AS product_count
    FROM session_clicks GROUP BY user_id, session_no
)
SELECT *, EXISTS (
    SELECT 1 FROM lines
    WHERE lines.user_id = visits.user_id AND quantity > 0
        AND order_ms BETWEEN start_ms AND end_ms + 1800000
) AS has_order
FROM visits"""

ATTRIBUTED_LINES = f"""
WITH {ORDER_LINES},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM lines)
SELECT order_id, o.user_id, o.product_id, quantity, price,
    make_timestamp(epoch_us(order_ts)) AS order_ts, event_id AS click_event_id,
    event_ts_ms AS click_ts_ms, order_ms - event_ts_ms AS lag_ms
FROM numbered o
LEFT JOIN raw_clicks c ON c.user_id = o.user_id AND c.product_id = o.product_id
    AND event_ts_ms BETWEEN order_ms - 86400000 AND order_ms
QUALIFY row_number() OVER (PARTITION BY line ORDER BY event_ts_ms DESC, event_id NULLS LAST) = 1"""

CONVERSION = f"""
WITH {ORDER_LINES},
first_clicks AS (
    SELECT user_id, product_id, min(event_ts_ms) AS click_ms FROM raw_clicks
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts_ms IS NOT NULL
    GROUP BY user_id, product_id
),
waits AS (
    SELECT c.product_id, min(order_ms - click_ms) AS wait_ms
    FROM first_clicks c
    LEFT JOIN lines l ON l.user_id = c.user_id AND l.product_id = c.product_id
        AND quantity > 0 AND order_ms >= click_ms
    GROUP BY c.user_id, c.product_id
)
SELECT product_id, count(*) AS clickers, count(wait_ms) AS buyers,
    buyers / clickers AS conversion_rate, median(wait_ms::DOUBLE) AS median_wait_ms
FROM waits GROUP BY product_id"""

CATEGORY_TOTALS = f"""
SELECT click_date, category, count(*) AS click_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT product_id) AS product_count
FROM (
    SELECT {utc_date("event_ts_ms")} AS click_date, {CLEAN_CATEGORY} AS category,
        user_id, product_id
    FROM raw_clicks WHERE event_ts_ms IS NOT NULL
)
GROUP BY CUBE (click_date, category) HAVING count(*) > 0"""

FLOOD_FILTERED_COUNTS = f"""
WITH {window_counts()},
marked AS (
    SELECT *, user_id IS NOT NULL AND user_id IN (
        SELECT user_id FROM clicks WHERE user_id IS NOT NULL
        GROUP BY user_id, window_start_ms HAVING count(*) >= 20
    ) AS suspect
    FROM clicks
)
SELECT product_id, window_start_ms, count(*) AS click_count,
    count(*) FILTER (suspect) AS flood_clicks, count(*) FILTER (NOT suspect) AS clean_clicks,
    count(DISTINCT user_id) FILTER (NOT suspect) AS clean_users
FROM marked GROUP BY product_id, window_start_ms"""

UNBOUGHT_TOP_PRODUCTS = f"""
WITH candidates AS (
    SELECT product_id, count(*) AS click_count FROM raw_clicks
    WHERE product_id IS NOT NULL AND event_ts_ms >= epoch_ms(TIMESTAMP '2025-03-06 23:53:00')
    GROUP BY product_id
),{ranked("candidates")},
unbought AS (
    SELECT user_id, product_id, score, rank_no AS place
    FROM (SELECT DISTINCT user_id FROM raw_clicks WHERE user_id IS NOT NULL) u, ranked r
    WHERE NOT EXISTS (
        SELECT 1 FROM raw_orders o
        WHERE o.user_id = u.user_id AND o.product_id = r.product_id AND quantity > 0
    )
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank_no,
    product_id, score
FROM unbought QUALIFY rank_no <= 10"""

USER_PROFILES = """
WITH clicks AS (
    SELECT * FROM raw_clicks
    WHERE user_id IS NOT NULL AND event_ts_ms < epoch_ms(TIMESTAMP '2025-03-06 23:58:00')
),
browsing AS (
    SELECT user_id, sum(clicks) AS click_count, max(click_ms) AS last_click_ms,
        list(product_id ORDER BY click_ms DESC, product_id) FILTER (product_id IS NOT NULL) AS seen
    FROM (
        SELECT user_id, product_id, count(*) AS clicks, max(event_ts_ms) AS click_ms
        FROM clicks GROUP BY ALL
    )
    GROUP BY user_id
),
buying AS (
    SELECT user_id, count(DISTINCT order_id) FILTER (quantity > 0) AS order_count,
        max(epoch_us(order_ts)) FILTER (quantity > 0) AS order_us,
        sum(quantity) AS units, sum(quantity * price) AS revenue
    FROM raw_orders
    WHERE user_id IS NOT NULL AND epoch_us(order_ts) < epoch_us(TIMESTAMP '2025-03-06 23:58:00')
    GROUP BY user_id
)
SELECT user_id, coalesce(click_count, 0)::BIGINT AS click_count, last_click_ms,
    coalesce(seen[:10], []) AS recent_products, coalesce(order_count, 0) AS order_count,
    order_us // 1000 - (order_us % 1000 < 0)::INT AS last_order_ms,
    coalesce(units, 0)::BIGINT AS units, coalesce(revenue, 0) AS revenue
FROM browsing FULL JOIN buying USING (user_id)"""

RETENTION_COHORTS = """
WITH purchases AS (
    SELECT user_id, date_trunc('week', make_timestamp(epoch_us(order_ts)))::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week, quantity * price AS earned
    FROM raw_orders WHERE user_id IS NOT NULL AND order_ts IS NOT NULL AND quantity > 0
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM purchases GROUP BY ALL),
weeks AS (
    SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS week_no,
        count(DISTINCT user_id) AS active_buyers, coalesce(sum(earned), 0) AS revenue
    FROM purchases GROUP BY ALL
)
SELECT cohort_week, week_no, cohort_size, active_buyers, active_buyers / cohort_size AS retention,
    revenue,
    sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_no) / cohort_size AS revenue_per_buyer
FROM weeks JOIN cohorts USING (cohort_week)"""
