"""Spark session setup for the CLI."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "clickrank") -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from spark-submit."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    _set_missing_conf(spark, _DEFAULT_CONF | local_shuffle_conf(spark))
    return spark


def local_shuffle_conf(spark: SparkSession) -> dict[str, str]:
    """Return config for one shuffle partition per core in local mode, or an empty dict otherwise.

    Spark's default of 200 partitions only adds overhead on a single machine.
    """
    sc = spark.sparkContext
    shuffle_conf = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    return shuffle_conf if sc.master.startswith("local") else {}


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings that are not already set on the session."""
    applied_keys = _set_missing_conf(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _set_missing_conf(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
