"""Record layouts shared by sources, jobs and sinks, as ordered ``column -> SQL type`` mappings."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MESSAGE: Schema = {
    "log_partition": "bigint",
    "log_offset": "bigint",
    "arrival_ts": "timestamp",
    "payload": "string",
}

CLICK: Schema = {
    "event_id": "string",
    "user_id": "bigint",
    "product_id": "bigint",
    "category": "string",
    "event_ts_ms": "bigint",
    "event_ts": "timestamp",
}

WINDOW_COUNT: Schema = {
    "product_id": "bigint",
    "window_start_ms": "bigint",
    "window_end_ms": "bigint",
    "click_count": "bigint",
}

ORDER: Schema = {
    "order_id": "bigint",
    "user_id": "bigint",
    "product_id": "bigint",
    "quantity": "bigint",
    "price": "double",
    "order_ts": "timestamp",
}

EXPORTED_ORDER: Schema = {
    "product_id": "bigint",
    "quantity": "bigint",
    "price": "double",
}

FILE_LINE: Schema = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

MEASURES: Schema = {
    "click_count": "bigint",
    "total_orders": "bigint",
    "revenue": "double",
    "score": "double",
}

SCORED_PRODUCT: Schema = {"product_id": "bigint", **MEASURES}

WINDOW_RANKING: Schema = {"window_end_ms": "bigint", "rank_no": "int", **SCORED_PRODUCT}

# What the web shop reads for one product; the window bounds are ISO-8601 text.
RANKED_ITEM: Schema = {
    **SCORED_PRODUCT,
    "window_start": "string",
    "window_end": "string",
}

# The three layouts of the top-products mart: text bounds, timestamp bounds and no bounds.
MAIN_MART: Schema = {**RANKED_ITEM, "updated_at": "timestamp"}
TYPED_MART: Schema = {
    "product_id": "bigint",
    "window_start": "timestamp",
    "window_end": "timestamp",
    **MEASURES,
    "updated_at": "timestamp",
}
TRAILING_MART: Schema = {**SCORED_PRODUCT, "updated_at": "timestamp"}

USER_FEATURES: Schema = {
    "user_id": "bigint",
    "click_count": "bigint",
    "last_click_ms": "bigint",
    "recent_products": "array<bigint>",
    "order_count": "bigint",
    "last_order_ms": "bigint",
    "units": "bigint",
    "revenue": "double",
}


def to_ddl(layout: Schema) -> str:
    """The layout as the column list that readers and ``CREATE TABLE`` accept."""
    return ", ".join(f"{name} {kind}" for name, kind in layout.items())
