"""Tests for file-backed topics and Kafka connector options and records. The broker name is fake."""

from pyspark.sql.functions import lit

from clickrank import schemas
from clickrank.sources import topics
from tests.support import W0, at, rows


def test_file_topic_preserves_publish_order_and_ignores_duplicate_token(
    spark, count_log
):
    for text, token in (("b", "first"), ("c", "first"), ("a", None)):
        count_log.publish(spark.range(2).select(lit(text).alias("payload")), token)
    messages = rows(count_log.read(), "log_partition", "log_offset", "payload")
    assert [payload for _, _, payload in messages] == ["b", "b", "a", "a"]
    assert len({message[:2] for message in messages}) == 4


def test_kafka_options_set_starting_position_and_require_all_acks(spark):
    topic = topics.KafkaTopic(spark, "broker:9092", "clicks", {"kafka.retries": "9"})
    assert topic.reader_options(topics.LATEST).items() >= {
        ("kafka.bootstrap.servers", "broker:9092"),
        ("subscribe", "clicks"),
        ("startingOffsets", "latest"),
    }
    assert topic.reader_options(at(W0).isoformat())["startingTimestamp"] == str(W0)
    assert topic.writer_options().items() >= {
        ("kafka.acks", "all"),
        ("kafka.retries", "9"),
    }


def test_kafka_records_map_to_messages_and_back(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = spark.createDataFrame(
        [(2, 7, at(W0), "é".encode()), (2, 8, at(W0), None)], schema
    )
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.dtypes == list(schemas.MESSAGE.items())
    assert rows(messages_df) == [(2, 7, at(W0), "é"), (2, 8, at(W0), None)]
    assert topics.to_kafka_records(messages_df).columns == ["value"]
    keyed_df = messages_df.withColumn("key", lit("1"))
    assert topics.to_kafka_records(keyed_df).columns == ["key", "value"]
