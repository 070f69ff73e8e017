"""Shared DuckDB CTEs and expressions used to build the plans' reference queries.

The SQL favors being easy to verify over performance. It reads the five source tables by name.
"""


def _json_integer(field: str) -> str:
    text_expr = f"(doc ->> '$.{field}')"
    return f"""CASE
            WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+') THEN TRY_CAST({text_expr} AS BIGINT)
            WHEN json_type(doc, '$.{field}') = 'DOUBLE'
                THEN TRY_CAST(trunc(TRY_CAST({text_expr} AS DOUBLE)) AS BIGINT)
        END AS {field}"""


def _json_string(field: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN doc ->> '$.{field}' END"


def _decode_status(*required_fields: str) -> str:
    return f"""CASE
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN {" OR ".join(f"{field} IS NULL" for field in required_fields)} THEN 'incomplete'
            ELSE 'ok'
        END AS status"""


def floor_to(value: str, step: int) -> str:
    """Return SQL that rounds ``value`` down to a multiple of ``step``."""
    return f"(({value}) - (({value}) % {step} + {step}) % {step})"


def window_start(epoch_ms: str) -> str:
    """Return SQL for the start of the five-minute window containing ``epoch_ms``."""
    return floor_to(epoch_ms, 300_000)


def millis(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


def utc_timestamp(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC timestamp."""
    return f"make_timestamp(CAST({epoch_ms} AS BIGINT) * 1000)"


def utc_date(epoch_ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a UTC date."""
    return f"CAST({utc_timestamp(epoch_ms)} AS DATE)"


def iso_text(epoch_us: str) -> str:
    """Return SQL that formats epoch microseconds as ISO-8601, omitting zero fractional seconds."""
    text_expr = f"strftime(make_timestamp({epoch_us}), '%Y-%m-%dT%H:%M:%S.%f')"
    return f"replace({text_expr}, '.000000', '') || '+00:00'"


def score(clicks_col: str = "click_count", units_col: str = "total_orders") -> str:
    """Return SQL for the default weighted score, in double precision."""
    return f"0.7::DOUBLE * {clicks_col} + 0.3::DOUBLE * {units_col}"


def ranked(
    counts: str, by: str = "", ties: str = "product_id", orders: str = "raw_orders"
) -> str:
    """Build the ``ranked`` CTE: counts joined to sales, with a score and per-group ``rank_no``."""
    partition_clause = f"PARTITION BY {by}" if by else ""
    return f"""
with_sales AS (
    SELECT c.*, coalesce(o.units, 0)::BIGINT AS total_orders, coalesce(o.earned, 0) AS revenue
    FROM {counts} c
    LEFT JOIN (
        SELECT product_id, sum(quantity) AS units, sum(quantity * price) AS earned
        FROM {orders} GROUP BY product_id
    ) o USING (product_id)
),
ranked AS (
    SELECT *, row_number() OVER ({partition_clause} ORDER BY score DESC, {ties} NULLS LAST)::INT AS rank_no
    FROM (SELECT *, {score()} AS score FROM with_sales)
)"""


CLEAN_CATEGORY = "coalesce(nullif(lower(trim(category, ' ')), ''), 'unknown')"

CLICK_LOG = f"""
click_fields AS (
    SELECT log_partition, log_offset, arrival_ts, doc,
        {_json_string("event_id")} AS event_id,
        {_json_integer("user_id")},
        {_json_integer("product_id")},
        {_json_string("category")} AS category,
        {_json_integer("event_ts_ms")},
        make_timestamp(epoch_us(TRY_CAST({_json_string("event_ts")} AS TIMESTAMPTZ))) AS event_ts
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM click_messages)
),
click_log AS (SELECT *, {_decode_status("product_id", "event_ts_ms")} FROM click_fields)"""

COUNT_LOG = f"""
count_fields AS (
    SELECT log_partition, log_offset, arrival_ts, doc,
        row_number() OVER (ORDER BY log_partition, log_offset) AS place,
        {_json_integer("product_id")},
        {_json_integer("window_start_ms")},
        {_json_integer("window_end_ms")},
        {_json_integer("click_count")}
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM count_messages)
),
count_log AS (SELECT *, {_decode_status("product_id", "click_count")} FROM count_fields)"""

SNAPSHOT = f"""{COUNT_LOG},
latest AS (
    SELECT * FROM count_log
    WHERE status IN ('ok', 'incomplete')
    QUALIFY coalesce(window_end_ms, 0) = max(coalesce(window_end_ms, 0)) OVER ()
),
snapshot AS (
    SELECT product_id,
        (SELECT window_start_ms FROM latest ORDER BY place LIMIT 1) AS window_start_ms,
        coalesce(max(window_end_ms), 0) AS window_end_ms,
        arg_max(click_count, place) AS click_count,
        arg_min(log_partition, place) AS first_partition,
        arg_min(log_offset, place) AS first_offset,
        min(place) AS first_place
    FROM latest WHERE status = 'ok' GROUP BY product_id
)"""

CURRENT_COUNTS = f"""{COUNT_LOG},
current_counts AS (
    SELECT product_id,
        last(window_start_ms ORDER BY place) AS window_start_ms,
        window_end_ms,
        last(click_count ORDER BY place) AS click_count,
        count(*) AS versions,
        count(DISTINCT click_count) > 1 AS conflicting,
        min(place) AS first_place,
        min({millis("arrival_ts")}) AS first_arrival_ms,
        max({millis("arrival_ts")}) AS last_arrival_ms
    FROM count_log
    WHERE status = 'ok' AND window_end_ms IS NOT NULL
    GROUP BY product_id, window_end_ms
)"""


def window_counts(source: str = "raw_clicks") -> str:
    """Build the ``clicks`` CTE, which adds window bounds, and the ``window_counts`` CTE."""
    return f"""
clicks AS (
    SELECT *, {window_start("event_ts_ms")} AS window_start_ms,
        window_start_ms + 300000 AS window_end_ms
    FROM {source} WHERE product_id IS NOT NULL AND event_ts_ms IS NOT NULL
),
window_counts AS (
    SELECT product_id, window_start_ms, window_end_ms, count(*) AS click_count
    FROM clicks GROUP BY ALL
)"""


IS_CLOSED = "window_end_ms + 5000 <= (SELECT max(event_ts_ms) FROM clicks)"

ORDER_LINES = f"""
lines AS (SELECT *, {millis("order_ts")} AS order_ms FROM raw_orders)"""

KNOWN_SALES = f"""{window_counts()},{ORDER_LINES},
known_sales AS (
    SELECT c.*, coalesce(sum(l.quantity), 0)::BIGINT AS total_orders
    FROM window_counts c
    LEFT JOIN lines l ON l.product_id = c.product_id AND l.order_ms < c.window_end_ms
    GROUP BY ALL
)"""

EXPORTED_ORDERS = r"""
split_lines AS (
    SELECT *, [
        trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' ')
        FOR field IN regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,])*),', 1)
    ] AS fields
    FROM order_csv_lines
),
bound_lines AS (
    SELECT l.file_name, l.line_no, l.line_text, h.line_text AS first_line,
        list_has_all(h.fields, ['product_id', 'quantity', 'price']) AS has_header,
        len(l.fields) = len(h.fields) AS fits_header,
        l.fields[list_position(h.fields, 'product_id')] AS product,
        l.fields[list_position(h.fields, 'quantity')] AS units,
        l.fields[list_position(h.fields, 'price')] AS cost
    FROM split_lines l
    LEFT JOIN (SELECT DISTINCT * FROM split_lines WHERE line_no = 1) h USING (file_name)
),
typed_lines AS (
    SELECT *, TRY_CAST(product AS BIGINT) AS product_id, TRY_CAST(units AS BIGINT) AS quantity,
        TRY_CAST(cost AS DOUBLE) AS price,
        (product = '' OR regexp_full_match(product, '[+-]?\d+') AND product_id IS NOT NULL)
            AND (units = '' OR regexp_full_match(units, '[+-]?\d+') AND quantity IS NOT NULL)
            AND (cost = '' OR regexp_full_match(cost, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            AND isinf(price) IS NOT TRUE AS is_readable
    FROM bound_lines
),
exported_orders AS (
    SELECT product_id, quantity, price FROM typed_lines WHERE fits_header AND is_readable
)"""

SESSION_CLICKS = """
session_clicks AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts_ms)::INT AS session_no
    FROM (
        SELECT *, CASE
            WHEN event_ts_ms - lag(event_ts_ms) OVER (PARTITION BY user_id ORDER BY event_ts_ms)
                <= 1800000 THEN 0 ELSE 1 END AS opens
        FROM raw_clicks WHERE user_id IS NOT NULL AND event_ts_ms IS NOT NULL
    )
)"""
