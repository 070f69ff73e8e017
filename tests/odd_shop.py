"""Generate a small synthetic e-commerce dataset of edge cases and malformed records.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values are common.
"""

import json
import random

from tests.support import at

NOW_MS = 1_741_305_480_000
MINUTE, DAY = 60_000, 86_400_000
MIDNIGHT_MS = NOW_MS - NOW_MS % DAY

_PRODUCTS = [0, 0, 0, 0, -7, None, 2**40, 2**63 - 1, -(2**63), *range(1, 15)]
_USERS = [1, 1, 1, 1, 1, None, 0, -3, 2**62, *range(2, 9)]
_CATEGORIES = [
    "cat_0",
    "CAT_0",
    " cat_1 ",
    "",
    "  ",
    None,
    "Раздел_2",
    "unknown",
    'a"b\\c',
    "\tx",
]
_BASE_TIMESTAMPS_MS = [
    -DAY,
    0,
    MIDNIGHT_MS - 2 * DAY,
    MIDNIGHT_MS - DAY,
    MIDNIGHT_MS - 6 * 60 * MINUTE,
    MIDNIGHT_MS,
]
_BASE_TIMESTAMPS_MS += [
    NOW_MS - 33 * MINUTE,
    NOW_MS - 8 * MINUTE,
    NOW_MS - 5 * MINUTE,
    NOW_MS - 3 * MINUTE,
]
_TIME_OFFSETS_MS = [0, 0, 1, -1, 250, 4_999, 5_000]
_TIME_OFFSETS_MS += [-5 * MINUTE, -30 * MINUTE, -30 * MINUTE - 1, -60 * MINUTE]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    "[1, 2]",
    "[]",
    "{}",
    '{"product_id": 3',
    "oops",
]
_MALFORMED_PAYLOADS += [
    '{"product_id": 1, "click_count": 1, "event_ts_ms": 5} trailing',
    "{'product_id': 1}",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    clicks = [_random_click(rng) for _ in range(900)]
    orders = [_order(rng) for _ in range(300)]
    return {
        "raw_clicks": clicks + clicks[:40] + [clicks[0]] * 30 + [{}, {}],
        "raw_orders": orders + orders[:20] + [{}],
        "click_messages": _build_message_log(
            rng, [_random_click_message(rng) for _ in range(700)]
        ),
        "count_messages": _build_message_log(
            rng, [_random_count_message(rng) for _ in range(700)]
        ),
        "order_csv_lines": _random_csv_lines(rng),
    }


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.05 else value


def _random_timestamp(rng: random.Random) -> int:
    return rng.choice(_BASE_TIMESTAMPS_MS) + rng.choice(_TIME_OFFSETS_MS)


def _random_click(rng: random.Random) -> dict:
    event_ts_ms = _random_timestamp(rng)
    event_id = rng.choice(["e", "E", "e ", "é", "😀"]) + str(rng.randrange(200))
    return {
        "event_id": _maybe_null(rng, rng.choice([event_id] * 20 + [""])),
        "user_id": rng.choice(_USERS),
        "product_id": rng.choice(_PRODUCTS),
        "category": rng.choice(_CATEGORIES),
        "event_ts_ms": _maybe_null(rng, event_ts_ms),
        "event_ts": _maybe_null(
            rng, at(event_ts_ms, rng.choice([0, 0, 999, 1_000, -1]))
        ),
    }


def _order(rng: random.Random) -> dict:
    return {
        "order_id": _maybe_null(rng, rng.choice([1, 2, *[rng.randrange(40)] * 6])),
        "user_id": rng.choice(_USERS),
        "product_id": rng.choice([*_PRODUCTS[:-3], 99]),
        "quantity": rng.choice([1, 1, 1, 1, 2, 7, 0, -1, -7, None]),
        "price": rng.choice([0.0, 0.1, 19.99, 1e7, None]),
        "order_ts": _maybe_null(
            rng, at(_random_timestamp(rng), rng.choice([0, 0, 1, 999, -1]))
        ),
    }


def _to_noisy_json(rng: random.Random, record: dict) -> str:
    """Serialise the record to JSON, randomly dropping fields and recasting or corrupting integers."""
    fields = [(name, value) for name, value in record.items() if rng.random() > 0.04]
    rng.shuffle(fields)
    payload = (
        {"context": {"product_id": 5}, "PRODUCT_ID": 6} if rng.random() < 0.1 else {}
    )
    for name, value in fields:
        if isinstance(value, int) and abs(value) < 2**50 and rng.random() < 0.15:
            variants = [
                str(value),
                value + 0.75,
                float(value),
                f"ref-{value}",
                f"{value}.5",
            ]
            value = rng.choice([*variants, True, [value], 2**64])
        payload[name] = value
    return json.dumps(payload, ensure_ascii=rng.random() < 0.5)


def _random_click_message(rng: random.Random) -> tuple[int, str]:
    record = _random_click(rng)
    if record["event_ts"]:
        record["event_ts"] = rng.choice(
            [record["event_ts"].isoformat()] * 9 + ["soon", 17]
        )
    arrival_ms = record["event_ts_ms"] or _random_timestamp(rng)
    return arrival_ms + rng.choice([0, 40, 40, 6_000, -900, DAY]), _to_noisy_json(
        rng, record
    )


def _random_count_message(rng: random.Random) -> tuple[int, str]:
    scheduled_ms = rng.choice(
        [MIDNIGHT_MS - DAY, MIDNIGHT_MS, MIDNIGHT_MS + 5 * MINUTE, NOW_MS - 3 * MINUTE]
    )
    end_ms = rng.choice(
        [scheduled_ms] * 12
        + [scheduled_ms - 1, scheduled_ms - 20 * MINUTE, 0, -5 * MINUTE]
    )
    record = {
        "product_id": rng.choice(_PRODUCTS),
        "window_start_ms": rng.choice([end_ms - 5 * MINUTE, end_ms - 250, 0, None]),
        "window_end_ms": _maybe_null(rng, end_ms),
        "click_count": _maybe_null(rng, rng.choice([0, 1, 1, 4, 10])),
    }
    delay_ms = rng.choice([0, 5_000, 5 * MINUTE, 10 * MINUTE, 45 * MINUTE, -MINUTE])
    return scheduled_ms + delay_ms, _to_noisy_json(rng, record)


def _build_message_log(
    rng: random.Random, messages: list[tuple[int, str]]
) -> list[dict]:
    all_messages = (
        messages
        + messages[:30]
        + [(NOW_MS + 2 * 60 * MINUTE, payload) for payload in _MALFORMED_PAYLOADS]
    )
    all_messages.sort(key=lambda message: message[0] + rng.randrange(-MINUTE, MINUTE))
    offsets = {0: 0, 1: 3_000_000_000, 7: 99_990}
    log = []
    for arrival_ms, payload in all_messages:
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += rng.choice([1, 1, 1, 2, 150_000])
        position = {"log_partition": partition, "log_offset": offsets[partition]}
        arrival_ts = at(arrival_ms, rng.choice([0, -1]))
        log.append({**position, "arrival_ts": arrival_ts, "payload": payload})
    rng.shuffle(log)
    return log


def _random_csv_lines(rng: random.Random) -> list[dict]:
    headers = {
        "plain.csv": "product_id,quantity,price",
        "2025/03 ü=1%.csv": '"price", product_id ," quantity "',
        "_with a note.csv": "quantity,note,price,product_id",
        "": "price,quantity,product_id",
        "long" * 100: "price,product_id,quantity",
        "headless.csv": "1,2,3",
        "priceless.csv": "product_id,quantity,cost",
    }
    lines = []
    for file_name, header in headers.items():
        columns = [name.strip(' "') for name in header.split(",")]
        malformed_lines = [
            "",
            "  ",
            header,
            "product_id,quantity,price",
            "1,2",
            "1,2,3,4,5",
            ",,",
            '"1,2",3',
        ]
        texts = [
            ",".join(_random_csv_field(rng, name) for name in columns)
            for _ in range(60)
        ] + malformed_lines
        rng.shuffle(texts)
        for line_no, text in enumerate([header, *texts], start=1):
            lines.append(
                {"file_name": file_name, "line_no": line_no, "line_text": text}
            )
    lines.append(
        {
            "file_name": "late.csv",
            "line_no": 2,
            "line_text": "product_id,quantity,price",
        }
    )
    lines.append({"file_name": "late.csv", "line_no": 3, "line_text": "1,1,1"})
    lines.append(
        {"file_name": "plain.csv", "line_no": 5_000_000, "line_text": "3,2,1.5"}
    )
    lines.append(
        {"file_name": "plain.csv", "line_no": 900, "line_text": "3,2,1\n4,5,6"}
    )
    rng.shuffle(lines)
    return lines


def _random_csv_field(rng: random.Random, column: str) -> str:
    if column == "note":
        return rng.choice(["", "fragile", '"gift, wrapped"', '"says ""hi"", twice"'])
    typical_values = {
        "product_id": _PRODUCTS,
        "price": [3, 19.99, ".5", "4.", -2.25, 0],
    }
    edge_cases = ["n/a", 1.5, 2**64, "NaN", "1d", "+4"]
    value = rng.choice(
        typical_values.get(column, [1, 7, -2]) if rng.random() < 0.9 else edge_cases
    )
    template = rng.choice(["{}", "{}", " {} ", '"{}"', '" {} "'])
    return template.format("" if value is None else value)
