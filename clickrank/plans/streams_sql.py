"""DuckDB reference queries for the plans in :mod:`clickrank.plans.streams`."""

from clickrank.plans.shared_sql import (
    CLICK_LOG,
    EXPORTED_ORDERS,
    IS_CLOSED,
    SESSION_CLICKS,
    floor_to,
    utc_timestamp,
    millis,
    ranked,
    window_counts,
    window_start,
)

CLOSED_WINDOW_COUNTS = f"""
WITH {CLICK_LOG},{window_counts("click_log")}
SELECT * FROM window_counts WHERE {IS_CLOSED}"""

_RESTART_QUERY = f"""
delivered AS (
    SELECT *, epoch_us(arrival_ts) < epoch_us(TIMESTAMP '2025-03-05 18:02:00') AS came_first
    FROM clicks
),
at_the_stop AS (SELECT max(event_ts_ms) AS newest FROM delivered WHERE came_first)
SELECT product_id, window_start_ms, window_end_ms, count(*) AS click_count
FROM delivered, at_the_stop
WHERE {IS_CLOSED} AND (came_first OR newest IS NULL OR window_end_ms + 5000 > newest)
GROUP BY ALL"""

GUARDED_WINDOW_COUNTS = f"""
WITH {CLICK_LOG},
believed AS (
    SELECT product_id, arrival_ts,
        if(event_ts_ms > arrival_ms + 5000, arrival_ms, event_ts_ms) AS event_ts_ms
    FROM (SELECT *, {millis("arrival_ts")} AS arrival_ms FROM click_log)
),{window_counts("believed")},{_RESTART_QUERY}"""

ARRIVAL_WINDOW_COUNTS = f"""
WITH {CLICK_LOG}
SELECT product_id, window_start_ms, window_start_ms + 300000 AS window_end_ms,
    count(*) AS click_count
FROM (SELECT product_id, {window_start(millis("arrival_ts"))} AS window_start_ms FROM click_log)
WHERE product_id IS NOT NULL GROUP BY product_id, window_start_ms"""

COUNTS_WITH_RESTART = f"""
WITH {CLICK_LOG},{window_counts("click_log")},{_RESTART_QUERY}"""

INGESTED_CLICKS = f"""
WITH {CLICK_LOG}
SELECT event_id, user_id, product_id, category, event_ts_ms,
    make_timestamp(epoch_us(event_ts)) AS event_ts, 'stored' AS origin
FROM raw_clicks
UNION ALL
SELECT event_id, user_id, product_id, category, event_ts_ms, event_ts, 'topic'
FROM click_log ANTI JOIN raw_clicks USING (event_id)
WHERE status = 'ok' AND event_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY arrival_ts, log_partition, log_offset
) = 1"""

MERGED_ORDER_TOTALS = f"""
WITH {EXPORTED_ORDERS}
SELECT product_id, count(*) AS order_lines, coalesce(sum(quantity), 0)::BIGINT AS total_orders,
    coalesce(sum(quantity * price), 0) AS revenue
FROM (SELECT product_id, quantity, price FROM raw_orders UNION ALL SELECT * FROM exported_orders)
WHERE product_id IS NOT NULL GROUP BY product_id"""

RUNNING_POPULARITY = f"""
WITH {window_counts()}
SELECT product_id, count(*) AS click_count, {utc_timestamp("min(event_ts_ms)")} AS first_click_ts,
    {utc_timestamp("max(event_ts_ms)")} AS last_click_ts
FROM clicks GROUP BY product_id"""

CLOSED_WINDOW_RANKINGS = f"""
WITH {window_counts()},{ranked("window_counts", by="window_end_ms")}
SELECT window_end_ms, rank_no, product_id, click_count, total_orders, revenue, score
FROM ranked WHERE rank_no <= 10 AND {IS_CLOSED}"""

DEDUPLICATED_COUNTS = f"""
WITH {window_counts()}
SELECT product_id, window_start_ms, window_end_ms,
    count(DISTINCT event_id) + count(*) FILTER (event_id IS NULL) AS click_count
FROM clicks WHERE {IS_CLOSED} GROUP BY ALL"""

SLIDING_COUNTS = f"""
WITH {window_counts()},
slid AS (
    SELECT product_id, event_ts_ms,
        {floor_to("event_ts_ms", 60_000)} - 60000 * minutes_back AS window_start_ms,
        {floor_to("event_ts_ms", 60_000)} - 60000 * minutes_back + 300000 AS window_end_ms
    FROM clicks, range(5) AS back (minutes_back)
)
SELECT product_id, window_start_ms, window_end_ms, count(*) AS click_count,
    {utc_timestamp("max(event_ts_ms)")} AS last_click_ts
FROM slid WHERE {IS_CLOSED} GROUP BY ALL"""

CLOSED_SESSIONS = f"""
WITH {SESSION_CLICKS}
SELECT user_id, min(event_ts_ms) AS start_ms, max(event_ts_ms) AS end_ms, count(*) AS click_count,
    coalesce(list_sort(list(DISTINCT product_id) FILTER (product_id IS NOT NULL)), [])
        AS product_ids
FROM session_clicks GROUP BY user_id, session_no
HAVING end_ms + 1805000 <= (SELECT max(event_ts_ms) FROM session_clicks)"""

CLICK_ORDER_MATCHES = """
SELECT user_id, product_id, event_id, event_ts_ms, order_id,
    make_timestamp(epoch_us(order_ts)) AS order_ts, quantity
FROM raw_clicks JOIN raw_orders o USING (user_id, product_id)
WHERE quantity > 0 AND epoch_us(o.order_ts) - event_ts_ms * 1000 BETWEEN 0 AND 1800000000"""
