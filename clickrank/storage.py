"""Shared storage: scratch space, intermediate tables and atomic writes.

Paths are resolved through the Hadoop FileSystem API, so they can use any store Spark can read.
"""

import json
import tempfile
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, regexp_extract, timestamp_millis

_BATCH_NUMBER_DIGITS = 10
_BATCH_GLOB = "[0-9]" * _BATCH_NUMBER_DIGITS + "-*"


class Folder:
    """A folder on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def children(self, pattern: str) -> list[str]:
        """List the child names matching a glob pattern, in alphabetical order."""
        statuses = self._files.globStatus(self._child(pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def last_child(self, pattern: str) -> str | None:
        """Return the alphabetically last child name matching a glob pattern, if any."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def new_child(self, prefix: str) -> str:
        """Generate a unique child name. Only names generated here can be renamed or discarded."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def rename(self, name: str, new_name: str) -> None:
        self._own.remove(name)
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
        self._own.add(new_name)

    def discard(self, name: str) -> None:
        self._own.remove(name)
        self._files.delete(self._child(name), True)

    def new_temporary_child(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the Spark application exits."""
        name = self.new_child(prefix)
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return name

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='clickrank-')}"


# Keyed by application rather than by session, since every micro-batch has its own session.
_scratch_folders: dict[tuple[str, str], Folder] = {}
_materialized_names: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_folder(spark: SparkSession) -> Folder:
    shared_path = get_shared_folder(spark)
    key = spark.sparkContext.applicationId, shared_path
    if key not in _scratch_folders:
        parent = Folder(spark, shared_path)
        name = parent.new_temporary_child("clickrank")
        _scratch_folders[key] = Folder(spark, f"{parent.path}/{name}")
    return _scratch_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, cleaned up when the Spark application exits."""
    scratch = _get_scratch_folder(spark)
    return f"{scratch.path}/{scratch.new_child(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss and truncates the lineage. It also gives Spark
    accurate size statistics, so later joins broadcast the result only if it really is small.
    """
    scratch = _get_scratch_folder(rows.sparkSession)
    name = scratch.new_child("rows")
    try:
        rows.write.parquet(f"{scratch.path}/{name}")
    except Exception:
        scratch.discard(name)
        raise
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{scratch.path}/{name}"
    )
    _materialized_names[materialized_df] = name
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    return rows in _materialized_names


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results. They must not be read afterwards."""
    for df in dfs:
        _get_scratch_folder(df.sparkSession).discard(_materialized_names.pop(df))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect aggregate metrics over all rows in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and release it on exit, so long-running jobs do not leak storage."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def save_json(spark: SparkSession, path: str, value: Any) -> None:
    """Save a small value, such as model coefficients, as JSON in a folder with no saved value."""
    json_df = spark.range(1, numPartitions=1).select(lit(json.dumps(value)))
    json_df.write.mode("append").text(path)


def load_json(spark: SparkSession, path: str) -> Any:
    """Load a value written by :func:`save_json`."""
    return json.loads(spark.read.text(path).first().value)


def load_or_initialize(
    spark: SparkSession, path: str, initializer: Callable[[], Any]
) -> Any:
    """Load a small value, or compute and save it on first run, so it is stable across restarts."""
    if Folder(spark, path).last_child("part-*"):
        return load_json(spark, path)
    value = initializer()
    save_json(spark, path, value)
    return value


class BatchLog:
    """A single-writer log of batches, committed atomically as numbered Parquet subfolders.

    Each batch is written to a staging folder that Spark's readers ignore and then renamed to
    ``<number>-<epoch milliseconds>-<token>``. The idempotency token lets a retried writer detect
    that its batch is already committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def holds(self, token: str) -> bool:
        return self.folder.last_child(f"{_BATCH_GLOB}-{token}") is not None

    def names(self) -> list[str]:
        return self.folder.children(_BATCH_GLOB)

    def latest(self) -> str | None:
        return self.folder.last_child(_BATCH_GLOB)

    def next_number(self) -> int:
        latest = self.latest()
        return self.number_of(latest) + 1 if latest else 0

    @staticmethod
    def number_of(name: str) -> int:
        return int(name[:_BATCH_NUMBER_DIGITS])

    @staticmethod
    def time_of(file_path: Column) -> Column:
        """Extract the batch commit time from a file path; null if the file is not in a batch."""
        millis = regexp_extract(
            file_path, rf"/\d{{{_BATCH_NUMBER_DIGITS}}}-(\d+)-[^/]*/[^/]*$", 1
        )
        return timestamp_millis(millis.try_cast("bigint"))

    def add(
        self, rows: DataFrame, token: str | None = None, *, keep_empty: bool = False
    ) -> str | None:
        """Commit the rows as a new batch and return its subfolder name, or None if skipped.

        If the token is already committed, nothing is written but the rows are still evaluated: a
        stateful stream commits its state only once its output has been consumed.
        """
        if token and self.holds(token):
            rows.write.format("noop").mode("append").save()
            return None
        staging = self.folder.new_child("_staging")
        write_metrics = Observation()
        observed_df = rows.observe(write_metrics, count("*").alias("rows"))
        try:
            observed_df.write.parquet(f"{self.folder.path}/{staging}")
        except Exception:
            self.folder.discard(staging)
            raise
        if not (keep_empty or write_metrics.get["rows"]):
            self.folder.discard(staging)
            return None
        batch_number = f"{self.next_number():0{_BATCH_NUMBER_DIGITS}d}"
        name = f"{batch_number}-{time.time_ns() // 10**6}-{token or uuid.uuid4().hex}"
        self.folder.rename(staging, name)
        return name


class VersionLog(BatchLog):
    """A log of versioned snapshots in which only the latest is current.

    A writer deletes the old versions it wrote, but retains the last few because readers may still
    be using them.
    """

    def __init__(self, spark: SparkSession, path: str, kept: int = 3):
        super().__init__(spark, path)
        self._spark = spark
        self._kept = kept
        self._written: deque[str] = deque()

    def current_path(self) -> str | None:
        latest = self.latest()
        return latest and f"{self.folder.path}/{latest}"

    def read(self, schema: str) -> DataFrame:
        """Read the current version, or return an empty DataFrame if there is none yet."""
        if path := self.current_path():
            return self._spark.read.schema(schema).parquet(path)
        return self._spark.createDataFrame([], schema).limit(0)

    def supersede(self, rows: DataFrame, token: str | None = None) -> None:
        """Commit ``rows`` as the current version, even if it is empty."""
        self._written.append(self.add(rows, token, keep_empty=True))
        if len(self._written) > self._kept:
            self.folder.discard(self._written.popleft())
