"""DuckDB reference queries for the plans in :mod:`clickrank.plans.affinity`."""

from clickrank.plans.shared_sql import ranked
from clickrank.plans.warehouse_sql import POPULAR_PRODUCTS

_STEPS = """
steps AS (
    SELECT user_id, lag(product_id) OVER in_order AS from_product_id, product_id AS to_product_id
    FROM (
        SELECT DISTINCT user_id, event_ts_ms, product_id FROM raw_clicks
        WHERE user_id IS NOT NULL AND event_ts_ms IS NOT NULL AND product_id IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts_ms, product_id)
    QUALIFY from_product_id <> to_product_id
        AND event_ts_ms - lag(event_ts_ms) OVER in_order <= 1800000
)"""


def _overlap_ctes(basket_col: str, source: str) -> str:
    return f"""
members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (
        SELECT DISTINCT {basket_col} AS basket, product_id FROM {source}
        WHERE {basket_col} IS NOT NULL AND product_id IS NOT NULL
    )
),
pairs AS (
    SELECT a.product_id AS a, b.product_id AS b, a.size AS a_size, b.size AS b_size,
        count(*) AS shared
    FROM members a JOIN members b ON a.basket = b.basket AND a.product_id <> b.product_id
    GROUP BY ALL HAVING shared >= 2
)"""


_AUDIENCES = _overlap_ctes("user_id", "raw_clicks")
_BASKETS = _overlap_ctes("order_id", "(SELECT * FROM raw_orders WHERE quantity > 0)")

CO_CLICKED_PRODUCTS = f"""
WITH {_AUDIENCES}
SELECT a AS product_id,
    row_number() OVER (PARTITION BY a ORDER BY shared * shared / b_size DESC, b)::INT AS rank_no,
    b AS neighbour_id, shared AS shared_users, shared / sqrt(a_size * b_size) AS similarity
FROM pairs QUALIFY rank_no <= 10"""

SIMILAR_AUDIENCES = f"""
WITH {_AUDIENCES}
SELECT a AS product_a, b AS product_b, shared AS shared_users,
    shared / (a_size + b_size - shared) AS jaccard
FROM pairs WHERE a < b AND 10 * shared >= 3 * (a_size + b_size - shared)"""

TRANSITIONS = f"""
WITH {_STEPS}
SELECT from_product_id, to_product_id, count(*) AS step_count,
    count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_product_id) AS probability
FROM steps GROUP BY from_product_id, to_product_id"""

PAGERANK = f"""
WITH RECURSIVE links AS MATERIALIZED ({TRANSITIONS}),
products AS MATERIALIZED (
    SELECT product_id, count(*) OVER () AS total
    FROM (SELECT from_product_id AS product_id FROM links UNION SELECT to_product_id FROM links)
),
iterations AS (
    SELECT 0 AS iteration, product_id, 1 / total AS pagerank FROM products
    UNION ALL (
        WITH flows AS (
            SELECT iteration, to_product_id, sum(pagerank * coalesce(probability, 1)) AS amount
            FROM iterations LEFT JOIN links ON from_product_id = product_id
            WHERE iteration < 20 GROUP BY iteration, to_product_id
        ),
        unlinked AS (
            SELECT iteration, coalesce(sum(amount) FILTER (to_product_id IS NULL), 0) AS spread
            FROM flows GROUP BY iteration
        )
        SELECT unlinked.iteration + 1, product_id,
            0.15::DOUBLE / total + 0.85::DOUBLE * (coalesce(amount, 0) + spread / total)
        FROM unlinked, products LEFT JOIN flows ON to_product_id = product_id
    )
)
SELECT product_id, pagerank FROM iterations WHERE iteration = 20"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {_BASKETS},
links AS MATERIALIZED (SELECT a, b FROM pairs WHERE 20 * shared >= greatest(a_size, b_size)),
reachable AS (
    SELECT product_id, product_id AS origin FROM members
    UNION
    SELECT b, origin FROM reachable JOIN links ON a = product_id WHERE origin < b
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable GROUP BY product_id"""

DIVERSIFIED_TOP_PRODUCTS = f"""
WITH grouped AS (
    SELECT product_id, click_count, coalesce(group_id, product_id) AS group_id
    FROM ({POPULAR_PRODUCTS}) LEFT JOIN ({PRODUCT_GROUPS}) USING (product_id)
    WHERE product_id IS NOT NULL
),{ranked("grouped", by="group_id")}
SELECT row_number() OVER (ORDER BY score DESC, product_id)::INT AS rank_no, group_id, product_id,
    click_count, total_orders, revenue, score
FROM (SELECT * EXCLUDE (rank_no) FROM ranked WHERE rank_no = 1) QUALIFY rank_no <= 10"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKETS},
total AS MATERIALIZED (SELECT count(DISTINCT basket) AS all_baskets FROM members),
frequent AS (
    SELECT [product_id] AS product_ids, list(basket) AS baskets, count(*) / all_baskets AS by_chance
    FROM members, total GROUP BY product_id, all_baskets HAVING count(*) >= 3
    UNION ALL
    SELECT list_append(product_ids, product_id), list(basket), by_chance * size / all_baskets
    FROM (SELECT product_ids, by_chance, unnest(baskets) AS basket FROM frequent)
    JOIN members USING (basket), total
    WHERE product_id > product_ids[-1]
    GROUP BY product_ids, by_chance, product_id, size, all_baskets HAVING count(*) >= 3
)
SELECT product_ids, len(product_ids)::INT AS set_size, len(baskets) AS basket_count,
    basket_count / all_baskets AS support, support / by_chance AS lift
FROM frequent, total WHERE set_size >= 2"""
