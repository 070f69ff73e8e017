"""Job settings, resolved from CLI flags, then environment variables, then defaults.

Empty values are treated as unset, so templates can safely pass through undefined variables.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields
from datetime import UTC, date, datetime
from typing import Any

from clickrank.functions.instants import SECOND_MS, WINDOW_MS
from clickrank.functions.scoring import DEFAULT_WEIGHTS, ScoreWeights
from clickrank.operators.ranking import TOP_TEN, RankingConfig
from clickrank.sources.topics import EARLIEST, LATEST
from clickrank.streaming.clock import WATERMARK_DELAY_MS
from clickrank.streaming.journeys import SaltFactors


class SettingError(ValueError):
    """Raised when a setting is missing or invalid."""


def _setting_field(
    env_var: str, parse: Callable[[str], Any], default: Any, help_text: str
) -> Any:
    metadata = {"variable": env_var, "parse": parse, "meaning": help_text}
    return field(default=default, metadata=metadata)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_positive_int(text: str) -> int:
    if int(text) <= 0:
        raise ValueError("it must be above 0")
    return int(text)


def _parse_non_negative_int(text: str) -> int:
    if int(text) < 0:
        raise ValueError("it must be 0 or more")
    return int(text)


def _parse_start_position(text: str) -> str:
    return text if text in (EARLIEST, LATEST) else _parse_timestamp(text).isoformat()


def _parse_options(text: str) -> dict[str, str]:
    if not isinstance(options := json.loads(text), dict):
        raise ValueError("it must be a JSON object")
    return {name: str(value) for name, value in options.items()}


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false", "1", "0"):
        raise ValueError("it must be true or false")
    return text.lower() in ("true", "1")


@dataclass(frozen=True)
class Settings:
    """Settings for all jobs. Each job reads only those it needs."""

    kafka_servers: str | None = _setting_field(
        "KAFKA_BOOTSTRAP_SERVERS",
        str,
        None,
        "Kafka brokers; without them, topics are folders",
    )
    kafka_options: dict[str, str] | None = _setting_field(
        "KAFKA_OPTIONS",
        _parse_options,
        None,
        'connector options, as in {"kafka.group.id": "counter"}',
    )
    clicks_topic: str = _setting_field(
        "KAFKA_TOPIC_CLICKS", str, "clicks", "topic of click messages"
    )
    counts_topic: str = _setting_field(
        "KAFKA_TOPIC_AGG", str, "aggregated_clicks", "topic of window counts"
    )
    checkpoint: str | None = _setting_field(
        "CLICKRANK_CHECKPOINT",
        str,
        None,
        "shared folder for progress, a subfolder per command",
    )
    start: str | None = _setting_field(
        "CLICKRANK_START",
        _parse_start_position,
        None,
        "a first run begins: earliest, latest or ISO time",
    )
    once: bool = _setting_field(
        "CLICKRANK_ONCE", _parse_bool, False, "take what is waiting, then end"
    )
    poll_seconds: int = _setting_field(
        "CLICKRANK_POLL_SECONDS", _parse_positive_int, 5, "time between polls"
    )
    refresh_seconds: int = _setting_field(
        "CLICKRANK_REFRESH_SECONDS", _parse_positive_int, 600, "time between refreshes"
    )
    window_seconds: int = _setting_field(
        "CLICKRANK_WINDOW_SECONDS",
        _parse_positive_int,
        WINDOW_MS // SECOND_MS,
        "window length or lookback",
    )
    slide_seconds: int = _setting_field(
        "CLICKRANK_SLIDE_SECONDS",
        _parse_positive_int,
        60,
        "time between the starts of sliding windows",
    )
    allowance_seconds: int = _setting_field(
        "CLICKRANK_ALLOWANCE_SECONDS",
        _parse_non_negative_int,
        WATERMARK_DELAY_MS // SECOND_MS,
        "how long a window waits for stragglers",
    )
    max_lead_seconds: int | None = _setting_field(
        "CLICKRANK_MAX_LEAD_SECONDS",
        _parse_non_negative_int,
        None,
        "clicks dated further beyond their arrival count on arrival",
    )
    click_salts: int = _setting_field(
        "CLICKRANK_CLICK_SALTS",
        _parse_positive_int,
        SaltFactors().clicks,
        "shares of a user's clicks on a product",
    )
    order_salts: int = _setting_field(
        "CLICKRANK_ORDER_SALTS",
        _parse_positive_int,
        SaltFactors().orders,
        "shares of a user's orders of a product",
    )
    strict: bool = _setting_field(
        "CLICKRANK_STRICT", _parse_bool, False, "fail on bad messages and lines"
    )

    orders_csv: str | None = _setting_field(
        "ORDERS_CSV_PATH", str, None, "order CSV file or folder"
    )
    new_orders_csv: str | None = _setting_field(
        "CLICKRANK_NEW_ORDERS_CSV",
        str,
        None,
        "folder of order files that the raw table lacks",
    )
    order_feed: str | None = _setting_field(
        "CLICKRANK_ORDER_FEED",
        str,
        None,
        "folder where order lines arrive as Parquet files",
    )
    order_totals: str | None = _setting_field(
        "CLICKRANK_ORDER_TOTALS",
        str,
        None,
        "table of track-orders, to spare summing raw orders",
    )
    warehouse: str | None = _setting_field(
        "CLICKRANK_WAREHOUSE",
        str,
        None,
        "folder for table files; by default the catalog's",
    )
    raw_namespace: str = _setting_field(
        "CLICKRANK_RAW_NAMESPACE", str, "raw", "namespace of raw tables"
    )
    mart_namespace: str = _setting_field(
        "CLICKRANK_MART_NAMESPACE", str, "dwh", "namespace of results"
    )
    serving: str | None = _setting_field(
        "CLICKRANK_SERVING", str, None, "Redis URL, or a folder, for the serving keys"
    )

    weight_clicks: float = _setting_field(
        "WEIGHT_CLICKS", float, DEFAULT_WEIGHTS.clicks, "score of one click"
    )
    weight_orders: float = _setting_field(
        "WEIGHT_ORDERS", float, DEFAULT_WEIGHTS.orders, "score of one unit sold"
    )
    top: int = _setting_field(
        "CLICKRANK_TOP", _parse_positive_int, TOP_TEN.k, "length of the ranking"
    )
    run_time: datetime | None = _setting_field(
        "CLICKRANK_RUN_TIME", _parse_timestamp, None, "ISO time that counts as now"
    )
    day: date | None = _setting_field(
        "CLICKRANK_DAY", date.fromisoformat, None, "a day in UTC"
    )

    data: str | None = _setting_field(
        "CLICKRANK_DATA", str, None, "folder of exported shop tables"
    )
    output: str | None = _setting_field(
        "CLICKRANK_OUTPUT", str, None, "folder that the job writes to"
    )
    model: str | None = _setting_field(
        "CLICKRANK_MODEL", str, None, "folder of one model's versions"
    )
    min_baskets: int | None = _setting_field(
        "CLICKRANK_MIN_BASKETS",
        _parse_positive_int,
        None,
        "orders in which a frequent set must occur",
    )
    plan: str | None = _setting_field(
        "CLICKRANK_PLAN", str, None, "name of the plan to run"
    )

    @classmethod
    def read(
        cls, overrides: Mapping[str, str | None], env: Mapping[str, str]
    ) -> "Settings":
        """Parse settings from string overrides keyed by field name, falling back to ``env``."""
        values = {}
        for setting in fields(cls):
            if text := overrides.get(setting.name) or env.get(
                setting.metadata["variable"]
            ):
                try:
                    values[setting.name] = setting.metadata["parse"](text)
                except ValueError as error:
                    raise SettingError(
                        f"{to_cli_flag(setting.name)} {text}: {error}"
                    ) from error
        return cls(**values)

    def required(self, name: str) -> Any:
        """Return a required setting, raising ``SettingError`` if it is unset."""
        if (value := getattr(self, name)) is None:
            raise SettingError(f"this command needs {to_cli_flag(name)}")
        return value

    @property
    def rule(self) -> RankingConfig:
        return RankingConfig(
            ScoreWeights(self.weight_clicks, self.weight_orders), self.top
        )

    def millis(self, name: str) -> int | None:
        """Return the ``<name>_seconds`` setting in milliseconds, the unit that jobs expect."""
        seconds = getattr(self, f"{name}_seconds")
        return None if seconds is None else seconds * SECOND_MS


def to_cli_flag(name: str) -> str:
    """Convert a setting name to its CLI flag."""
    return "--" + name.replace("_", "-")
