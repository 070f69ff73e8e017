"""DataFrame helpers shared by the other operators."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(reduce(and_, (col(name).isNotNull() for name in columns)))


def named(column: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots are not parsed."""
    return col("`" + column.replace("`", "``") + "`")


def stack(*frames: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count, ahead of a step that fans out rows.

    AQE would otherwise coalesce the partitions based on their small size before the fan-out.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
