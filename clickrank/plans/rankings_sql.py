"""DuckDB reference queries for the plans in :mod:`clickrank.plans.rankings`."""

from clickrank.plans.shared_sql import (
    CLEAN_CATEGORY,
    COUNT_LOG,
    KNOWN_SALES,
    ORDER_LINES,
    floor_to,
    utc_timestamp,
    millis,
    ranked,
    score,
    utc_date,
    window_counts,
    window_start,
)

_TOP_TENS = f"""{window_counts()},{ranked("window_counts", by="window_end_ms")},
top_tens AS (SELECT * FROM ranked WHERE rank_no <= 10)"""

_LATEST_PER_RUN = f"""{COUNT_LOG},
arrivals AS (
    SELECT *, {floor_to(millis("arrival_ts"), 600_000)} + 600000 AS first_run_ms FROM count_log
),
runs AS (
    SELECT unnest(generate_series(min(first_run_ms), max(first_run_ms), 600000)) AS run_ms
    FROM arrivals
),
latest AS (
    SELECT run_ms, max(coalesce(window_end_ms, 0)) AS latest_end
    FROM runs JOIN arrivals ON first_run_ms <= run_ms AND status IN ('ok', 'incomplete')
    GROUP BY run_ms
)"""

REFRESH_STALENESS = f"""
WITH {_LATEST_PER_RUN},
outcomes AS (
    SELECT run_ms, nullif(latest_end, 0) AS known_end, EXISTS (
        FROM arrivals
        WHERE status = 'ok' AND first_run_ms <= run_ms AND coalesce(window_end_ms, 0) = latest_end
    ) AS served
    FROM runs LEFT JOIN latest USING (run_ms)
),
numbered AS (
    SELECT *, if(served, {window_start("known_end")} // 300000, NULL) AS window_no FROM outcomes
)
SELECT {utc_timestamp("run_ms")} AS run_ts, served, known_end AS window_end_ms,
    if(served, run_ms - known_end, NULL) AS age_ms,
    greatest(window_no - lag(window_no IGNORE NULLS) OVER (ORDER BY run_ms) - 1, 0)
        AS skipped_windows
FROM numbered"""

REPLAYED_REFRESHES = f"""
WITH {_LATEST_PER_RUN},
seen AS (
    SELECT run_ms, latest_end, product_id, arg_max(click_count, place) AS click_count,
        min(place) AS first_place
    FROM latest JOIN arrivals ON coalesce(window_end_ms, 0) = latest_end AND first_run_ms <= run_ms
    WHERE status = 'ok' GROUP BY run_ms, latest_end, product_id
),{ranked("seen", by="run_ms", ties="first_place")}
SELECT {utc_timestamp("run_ms")} AS run_ts, rank_no, latest_end AS window_end_ms, product_id,
    click_count, total_orders, score
FROM ranked WHERE rank_no <= 10"""

POINT_IN_TIME_RANKINGS = f"""
WITH {KNOWN_SALES}
SELECT window_end_ms,
    row_number() OVER (PARTITION BY window_end_ms ORDER BY score DESC, product_id)::INT AS rank_no,
    product_id, click_count, total_orders, score
FROM (SELECT *, {score()} AS score FROM known_sales)
QUALIFY rank_no <= 10"""

CATEGORY_RANKINGS = f"""
WITH {window_counts()},
daily AS (
    SELECT {utc_date("event_ts_ms")} AS click_date, {CLEAN_CATEGORY} AS page, product_id,
        count(*) AS click_count
    FROM clicks GROUP BY ALL
),{ranked("daily", by="click_date, page")}
SELECT click_date, page AS category, rank_no, product_id, click_count, total_orders, score
FROM ranked WHERE rank_no <= 10"""

WEIGHT_SWEEP = f"""
WITH {_TOP_TENS},
swept AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenths, window_end_ms
        ORDER BY (tenths / 10::DOUBLE) * click_count + ((10 - tenths) / 10::DOUBLE) * total_orders
            DESC, product_id
    ) AS place
    FROM (SELECT *, unnest(range(11))::INT AS tenths FROM with_sales)
    QUALIFY place <= 10
)
SELECT tenths AS click_tenths, count(*) AS slots, count(rank_no) AS shared_slots,
    count(*) FILTER (place = 1 AND rank_no = 1) AS same_leader_windows,
    count(DISTINCT product_id) AS distinct_products
FROM swept LEFT JOIN top_tens USING (window_end_ms, product_id)
GROUP BY tenths"""

RANKING_CHANGES = f"""
WITH {_TOP_TENS},
successors AS (
    SELECT window_end_ms, lead(window_end_ms) OVER (ORDER BY window_end_ms) AS next_end
    FROM top_tens GROUP BY window_end_ms
),
previous AS (
    SELECT next_end AS window_end_ms, product_id, rank_no AS previous_rank_no
    FROM top_tens JOIN successors USING (window_end_ms) WHERE next_end IS NOT NULL
)
SELECT window_end_ms, product_id, rank_no, previous_rank_no, CASE
    WHEN previous_rank_no IS NULL THEN 'entered'
    WHEN rank_no IS NULL THEN 'left'
    WHEN rank_no < previous_rank_no THEN 'up'
    WHEN rank_no > previous_rank_no THEN 'down'
    ELSE 'same'
END AS movement
FROM top_tens FULL JOIN previous USING (window_end_ms, product_id)"""

TOP_TEN_STREAKS = f"""
WITH {_TOP_TENS},
marked AS (
    SELECT *, window_start_ms IS DISTINCT FROM
        lag(window_end_ms) OVER (PARTITION BY product_id ORDER BY window_end_ms) AS opens
    FROM top_tens
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY product_id ORDER BY window_end_ms) AS streak
    FROM marked
)
SELECT product_id, min(window_start_ms) AS start_ms, max(window_end_ms) AS end_ms,
    count(*) AS window_count, min(rank_no) AS best_rank, sum(click_count)::BIGINT AS click_count
FROM numbered GROUP BY product_id, streak"""

BACKTEST = f"""
WITH {KNOWN_SALES},
strategies (strategy, a, b) AS (VALUES ('blend', 0.7, 0.3), ('clicks', 1, 0), ('orders', 0, 1)),
served AS (
    SELECT strategy, window_end_ms, product_id, row_number() OVER (
        PARTITION BY strategy, window_end_ms
        ORDER BY a::DOUBLE * click_count + b::DOUBLE * total_orders DESC, product_id
    ) AS place
    FROM known_sales, strategies QUALIFY place <= 10
),
tested AS (
    SELECT strategy, window_end_ms, product_id, {utc_date("order_ms")} AS order_date
    FROM lines
    JOIN (SELECT DISTINCT strategy, window_end_ms FROM served)
        ON window_end_ms = {window_start("order_ms")}
    WHERE quantity > 0 AND product_id IS NOT NULL
)
SELECT strategy, order_date, count(*) AS tested_lines, count(place) AS hit_lines,
    hit_lines / tested_lines AS hit_rate, avg(coalesce(1 / place, 0)) AS mean_reciprocal_rank
FROM tested LEFT JOIN served USING (strategy, window_end_ms, product_id)
GROUP BY strategy, order_date"""

TRENDING_PRODUCTS = f"""
WITH {window_counts()}
SELECT now.product_id, now.window_start_ms, now.click_count,
    coalesce(sum(earlier.click_count), 0)::BIGINT AS previous_hour_clicks,
    12 * now.click_count / nullif(previous_hour_clicks, 0) AS lift
FROM window_counts now
LEFT JOIN window_counts earlier ON earlier.product_id = now.product_id
    AND now.window_start_ms - earlier.window_start_ms BETWEEN 300000 AND 3600000
WHERE now.click_count >= 5
GROUP BY now.product_id, now.window_start_ms, now.click_count
HAVING 4 * now.click_count >= previous_hour_clicks"""

DECAYED_POPULARITY = f"""
WITH {window_counts()},{ORDER_LINES},
run AS (SELECT epoch_ms(TIMESTAMP '2025-03-06 23:58:00') AS run_ms),
clicked AS (
    SELECT product_id, sum(pow(0.5, greatest(run_ms - event_ts_ms, 0) / 21600000)) AS decayed_clicks
    FROM clicks, run GROUP BY product_id
),
sold AS (
    SELECT product_id,
        sum(quantity * pow(0.5, greatest(run_ms - order_ms, 0) / 1209600000)) AS units
    FROM lines, run WHERE quantity > 0 AND order_ms IS NOT NULL GROUP BY product_id
)
SELECT product_id, decayed_clicks, coalesce(units, 0) AS decayed_units,
    {score("decayed_clicks", "decayed_units")} AS score
FROM clicked LEFT JOIN sold USING (product_id)"""
