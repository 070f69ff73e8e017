"""DuckDB reference queries for the plans in :mod:`clickrank.plans.recommendations`.

Mart queries omit ``updated_at`` because it depends on when the plan runs.
"""

from clickrank.plans.shared_sql import (
    CLICK_LOG,
    EXPORTED_ORDERS,
    IS_CLOSED,
    SNAPSHOT,
    iso_text,
    ranked,
    window_counts,
)

_ITEM_COLUMNS = f"""click_count, total_orders, revenue, score,
    {iso_text("nullif(window_start_ms, 0) * 1000")} AS window_start,
    {iso_text("nullif(window_end_ms, 0) * 1000")} AS window_end"""

MART_FROM_COUNT_LOG = f"""
WITH {SNAPSHOT},{EXPORTED_ORDERS},{ranked("snapshot", ties="first_place", orders="exported_orders")}
SELECT product_id, {_ITEM_COLUMNS} FROM ranked WHERE rank_no <= 10"""

MART_FROM_CLICK_TOPIC = f"""
WITH {CLICK_LOG},{window_counts("click_log")},{EXPORTED_ORDERS},
last_closed AS (
    SELECT * FROM window_counts WHERE {IS_CLOSED}
    QUALIFY window_end_ms = max(window_end_ms) OVER ()
),{ranked("last_closed", orders="exported_orders")}
SELECT product_id, {_ITEM_COLUMNS} FROM ranked WHERE rank_no <= 10"""

MART_FROM_COUNT_STREAM = f"""
WITH {SNAPSHOT},{ranked("snapshot", ties="first_place")}
SELECT product_id, {_ITEM_COLUMNS} FROM ranked WHERE rank_no <= 10"""

RELOADED_ORDERS = f"""
WITH {EXPORTED_ORDERS}
SELECT * FROM exported_orders"""

ORDER_LINE_OUTCOMES = f"""
WITH {EXPORTED_ORDERS}
SELECT file_name, CASE
        WHEN has_header IS NOT TRUE THEN 'no_header'
        WHEN line_text = first_line THEN 'repeated_header'
        WHEN NOT fits_header THEN 'wrong_field_count'
        WHEN NOT is_readable THEN 'unreadable_number'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS line_count, min(line_text) AS example_line
FROM typed_lines WHERE trim(line_text, ' ') <> '' AND NOT (line_no = 1 AND has_header)
GROUP BY ALL"""

SERVING_KEYS = f"""
WITH {SNAPSHOT},{ranked("snapshot", ties="first_place")}
SELECT 'top_products' AS store_key, product_id, product_id::VARCHAR AS hash_field,
    NULL::INT AS list_position, NULL::INT AS ttl_seconds, {_ITEM_COLUMNS}
FROM ranked WHERE rank_no <= 10
UNION ALL
SELECT 'top_products_list', product_id, NULL, rank_no, 600, {_ITEM_COLUMNS}
FROM ranked WHERE rank_no <= 10"""

ALL_PRODUCT_RANKS = f"""
WITH {SNAPSHOT},{ranked("snapshot", ties="first_place")}
SELECT product_id, rank_no::BIGINT AS rank_no, click_count, total_orders, revenue, score
FROM ranked"""
