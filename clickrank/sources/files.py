"""Helpers for streaming file sources and repartitioning small scans."""

import re

from pyspark.sql import DataFrame, SparkSession

from clickrank import schemas
from clickrank.storage import Folder


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: schemas.Schema | None = None,
) -> DataFrame:
    """Stream a single file, or recursively stream a directory as new files arrive."""
    if Folder(spark, path).is_file():
        # The streaming file source requires a directory or glob, so turn the file name into a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return spark.readStream.load(
        path,
        format=file_format,
        schema=schemas.to_ddl(schema) if schema else None,
        recursiveFileLookup=True,
        # By default a file copied in with a modification time over a week old would be ignored.
        maxFileAge="36500d",
    )


def repartition_small_scan(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Scans with enough partitions are not shuffled. A streaming DataFrame does not expose its
    partition count, so pass a batch read of the same files as ``sized_like``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    return df.repartition(parallelism) if 0 < 2 * num_partitions <= parallelism else df
