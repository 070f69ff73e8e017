"""DuckDB reference queries for the plans in :mod:`clickrank.plans.warehouse`.

Mart queries omit ``updated_at`` because it depends on when the job runs.
"""

from clickrank.plans.shared_sql import (
    utc_timestamp,
    iso_text,
    millis,
    ranked,
    window_counts,
)

_CATALOGUE_CATEGORY = "'cat_' || ((product_id % 5 + 5) % 5)"

_POPULAR = f"""
popular AS (
    SELECT product_id, count(*) AS click_count, {utc_timestamp("max(event_ts_ms)")} AS last_click_ts
    FROM raw_clicks WHERE event_ts_ms >= epoch_ms(TIMESTAMP '2025-03-06 23:53:00')
    GROUP BY product_id
)"""

WAREHOUSE_COLUMNS = """
WITH described AS (
    SELECT 'raw.clicks' AS table_name, count(*) AS table_rows,
        ['event_id', 'user_id', 'product_id', 'category', 'event_ts_ms', 'event_ts'] AS names,
        ['string', 'bigint', 'bigint', 'string', 'bigint', 'timestamp'] AS types,
        [count(event_id), count(user_id), count(product_id), count(category), count(event_ts_ms),
            count(event_ts)] AS filled
    FROM raw_clicks
    UNION ALL
    SELECT 'raw.orders', count(*),
        ['order_id', 'user_id', 'product_id', 'quantity', 'price', 'order_ts'],
        ['bigint', 'bigint', 'bigint', 'bigint', 'double', 'timestamp'],
        [count(order_id), count(user_id), count(product_id), count(quantity), count(price),
            count(order_ts)]
    FROM raw_orders
    UNION ALL
    SELECT 'dwh.top_products', 0,
        ['product_id', 'window_start', 'window_end', 'click_count', 'total_orders', 'revenue',
            'score', 'updated_at'],
        ['bigint', 'timestamp', 'timestamp', 'bigint', 'bigint', 'double', 'double', 'timestamp'],
        [0, 0, 0, 0, 0, 0, 0, 0]
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no,
    unnest(types) AS data_type, table_rows, unnest(filled) AS filled_rows
FROM described"""

POPULAR_PRODUCTS = f"""
WITH {_POPULAR}
SELECT * FROM popular"""

TRAILING_MART = f"""
WITH {_POPULAR},{ranked("popular")}
SELECT product_id, click_count, total_orders, revenue, score FROM ranked WHERE rank_no <= 10"""

NULL_PRODUCT_IDS = f"""
WITH {_POPULAR},{ranked("popular")}
SELECT model_name, 'product_id' AS column_name, checked_rows, failures, failures = 0 AS passed
FROM (
    SELECT 'popular_products' AS model_name, count(*) AS checked_rows,
        count(*) - count(product_id) AS failures
    FROM popular
    UNION ALL
    SELECT 'top_products', count(*), count(*) - count(product_id) FROM ranked WHERE rank_no <= 10
)"""

LATEST_WINDOW_MART = f"""
WITH {window_counts()},
latest AS (
    SELECT * FROM window_counts QUALIFY window_end_ms = max(window_end_ms) OVER ()
),{ranked("latest")}
SELECT product_id, {utc_timestamp("window_start_ms")} AS window_start,
    {utc_timestamp("window_end_ms")} AS window_end, click_count, total_orders, revenue, score
FROM ranked WHERE rank_no <= 10"""

ORDER_TOTALS = """
SELECT product_id, sum(quantity)::BIGINT AS total_orders, sum(quantity * price) AS revenue
FROM raw_orders GROUP BY product_id"""

WINDOW_COUNTS = f"""
WITH {window_counts()}
SELECT * FROM window_counts"""

ENRICHED_CLICKS = f"""
SELECT event_id, user_id, product_id, {_CATALOGUE_CATEGORY} AS category, at_ms AS event_ts_ms,
    {iso_text("at_ms * 1000")} AS event_ts
FROM (SELECT *, coalesce(event_ts_ms, {millis("event_ts")}) AS at_ms FROM raw_clicks)"""

DEDUPLICATED_CLICKS = """
SELECT event_id, user_id, product_id, category, event_ts_ms,
    make_timestamp(epoch_us(event_ts)) AS event_ts,
    CASE WHEN event_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY event_id) END AS copies
FROM raw_clicks c
QUALIFY event_id IS NULL OR row_number() OVER (
    PARTITION BY event_id ORDER BY event_ts_ms, c.event_ts, user_id, product_id, category
) = 1"""

SOURCE_QUALITY = f"""
WITH click_checks AS (
    SELECT 'raw_clicks' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(*)) AS "null_\\0",
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_clicks)) AS repeated_row,
        count(event_id) - count(DISTINCT event_id) AS repeated_event_id,
        count(*) FILTER ({millis("event_ts")} <> event_ts_ms) AS time_mismatch,
        count(*) FILTER (category <> {_CATALOGUE_CATEGORY}) AS category_mismatch
    FROM raw_clicks
),
order_checks AS (
    SELECT 'raw_orders' AS table_name, count(*) AS checked_rows,
        count(*) - count(COLUMNS(*)) AS "null_\\0",
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS repeated_row,
        count(*) FILTER (quantity <= 0) AS quantity_not_positive
    FROM raw_orders
)
SELECT table_name, check_name, checked_rows, failures FROM (
    UNPIVOT (FROM click_checks UNION ALL BY NAME FROM order_checks)
    ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME check_name VALUE failures
)"""
