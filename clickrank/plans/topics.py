"""Plans for publishing to, decoding and monitoring the click and count topics."""

from pyspark.sql import DataFrame, SparkSession

from clickrank import schemas
from clickrank.operators import count_log, lateness, trends
from clickrank.operators.messages import (
    LOG_POSITION,
    decode,
    decode_clicks,
    decode_counts,
    encode_clicks,
)
from clickrank.plans.sandbox import create_topic
from clickrank.sources.files import repartition_small_scan
from clickrank.sources.shop import ShopData


def publish_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored clicks as JSON messages and return each payload with its decoded fields.

    Use this to replay clicks into the streams after an outage or for a test run. Every row is
    published, including duplicate and incomplete ones.
    """
    topic = create_topic(spark)
    topic.publish(
        encode_clicks(repartition_small_scan(ShopData(spark, data_dir).clicks()))
    )
    payload_schema = {**schemas.CLICK, "event_ts": "string"}
    return decode(topic.read(), payload_schema, required=()).select(
        *payload_schema, "payload"
    )


def decode_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each click message into a typed row with its log position and validation status.

    The status is ``ok``, ``incomplete`` (missing product ID or event time), ``not_object`` or
    ``invalid_json``.
    """
    decoded_df = decode_clicks(ShopData(spark, data_dir).click_topic().read())
    return decoded_df.select(*LOG_POSITION, "status", *schemas.CLICK)


def decode_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each count message into a typed row with its log position and validation status.

    An ``ok`` status requires a product ID and a click count. Numbers may be quoted or fractional.
    """
    return _read_count_log(spark, data_dir).select(
        *LOG_POSITION, "status", *schemas.WINDOW_COUNT
    )


def latest_window_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current click count in the latest window of the count log.

    These are the counts that a refresh ranks, along with the log position used as a tiebreaker.
    """
    return count_log.get_latest_window_snapshot(_read_count_log(spark, data_dir))


def count_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, delayed and duplicate windows in the count log.

    Returns one row per logged window. A gap or delay means that a stale ranking was served;
    conflicting counts suggest that two aggregators may be running.
    """
    return count_log.compute_window_health(_read_count_log(spark, data_dir))


def rollup_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the count log's current counts into hourly and daily totals per product.

    Superseded counts are dropped first, so replayed messages are not double-counted.
    """
    return trends.rollup_counts(
        count_log.current_counts(_read_count_log(spark, data_dir))
    )


def late_click_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clicks that each partition would drop as late under several watermark delays.

    This shows the trade-off: a longer delay drops fewer clicks but adds latency to every ranking.
    """
    return lateness.audit_late_clicks(ShopData(spark, data_dir).click_topic().read())


def compare_event_and_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products and windows whose event-time and arrival-time counts differ.

    This shows the impact of switching from one aggregator to the other.
    """
    return lateness.compare_clocks(ShopData(spark, data_dir).click_topic().read())


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the delay between a click's event time and arrival time.

    The median measures topic freshness, and the tail indicates the watermark delay needed.
    """
    return lateness.compute_delay_quantiles(
        ShopData(spark, data_dir).click_topic().read()
    )


def _read_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_counts(ShopData(spark, data_dir).count_topic().read())
