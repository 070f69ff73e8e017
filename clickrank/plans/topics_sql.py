"""DuckDB reference queries for the plans in :mod:`clickrank.plans.topics`."""

from clickrank.plans.shared_sql import (
    CLICK_LOG,
    COUNT_LOG,
    CURRENT_COUNTS,
    SNAPSHOT,
    floor_to,
    utc_timestamp,
    iso_text,
    millis,
    window_start,
)

PUBLISHED_CLICKS = f"""
SELECT *, to_json(message)::VARCHAR AS payload
FROM (
    SELECT event_id, user_id, product_id, category, event_ts_ms,
        {iso_text("epoch_us(event_ts)")} AS event_ts
    FROM raw_clicks
) message"""

DECODED_CLICKS = f"""
WITH {CLICK_LOG}
SELECT log_partition, log_offset, status, event_id, user_id, product_id, category, event_ts_ms,
    event_ts
FROM click_log"""

DECODED_COUNTS = f"""
WITH {COUNT_LOG}
SELECT log_partition, log_offset, status, product_id, window_start_ms, window_end_ms, click_count
FROM count_log"""

LATEST_WINDOW_SNAPSHOT = f"""
WITH {SNAPSHOT}
SELECT * EXCLUDE (first_place) FROM snapshot"""

COUNT_LOG_HEALTH = f"""
WITH {CURRENT_COUNTS},
windows AS (
    SELECT window_end_ms, sum(versions)::BIGINT AS message_count, count(*) AS product_count,
        count(*) FILTER (conflicting) AS conflicting_products,
        min(first_arrival_ms) - window_end_ms AS first_delay_ms,
        max(last_arrival_ms) - window_end_ms AS last_delay_ms,
        lag(window_end_ms) OVER (ORDER BY window_end_ms) AS previous_end
    FROM current_counts GROUP BY window_end_ms
)
SELECT * EXCLUDE (previous_end), coalesce(
    ({window_start("window_end_ms - 1")} - {window_start("previous_end")}) // 300000, 0
) AS missing_before
FROM windows"""

ROLLED_UP_COUNTS = f"""
WITH {CURRENT_COUNTS},
periods AS (
    SELECT *, 'hour' AS grain, {floor_to("window_end_ms - 1", 3_600_000)} AS start_ms
    FROM current_counts
    UNION ALL
    SELECT *, 'day', {floor_to("window_end_ms - 1", 86_400_000)} FROM current_counts
)
SELECT grain, {utc_timestamp("start_ms")} AS period_start, product_id,
    sum(click_count)::BIGINT AS click_count, count(*) AS window_count,
    max(click_count) AS peak_count
FROM periods GROUP BY grain, start_ms, product_id"""

LATE_CLICKS = f"""
WITH {CLICK_LOG},
in_log_order AS (
    SELECT log_partition, {window_start("event_ts_ms")} + 300000 AS window_end_ms,
        max(event_ts_ms) OVER (
            PARTITION BY log_partition ORDER BY log_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest_before
    FROM click_log WHERE status = 'ok'
)
SELECT log_partition, allowance_seconds, count(*) AS click_count,
    count(*) FILTER (newest_before >= window_end_ms + 1000 * allowance_seconds) AS late_clicks,
    late_clicks / click_count AS late_share
FROM (SELECT *, unnest([0, 5, 60, 300, 3600]) AS allowance_seconds FROM in_log_order)
GROUP BY log_partition, allowance_seconds"""

CLOCK_DISAGREEMENTS = f"""
WITH {CLICK_LOG},
by_event AS (
    SELECT product_id, {window_start("event_ts_ms")} AS window_start_ms, count(*) AS clicks
    FROM click_log WHERE status = 'ok' GROUP BY ALL
),
by_arrival AS (
    SELECT product_id, {window_start(millis("arrival_ts"))} AS window_start_ms, count(*) AS clicks
    FROM click_log WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, window_start_ms, coalesce(e.clicks, 0) AS event_count,
    coalesce(a.clicks, 0) AS arrival_count, arrival_count - event_count AS difference
FROM by_event e FULL JOIN by_arrival a USING (product_id, window_start_ms)
WHERE difference <> 0"""
