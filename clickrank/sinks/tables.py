"""Path-based Parquet tables with idempotent writes."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickrank import schemas
from clickrank.storage import BatchLog, Folder, VersionLog, materialized


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by date, so jobs read and write only the partitions they need.

    Files are sorted by ``sort_column``, which lets filters on it skip row groups.
    """

    spark: SparkSession
    path: str
    layout: schemas.Schema
    date_column: str
    sort_column: str

    def read(self) -> DataFrame:
        """Read all partitions (empty before the first write)."""
        Folder(self.spark, self.path).create()
        df = self.spark.read.schema(schemas.to_ddl(self.layout)).parquet(self.path)
        return df.select(*self.layout)

    def is_on(self, day: date) -> Column:
        """Return a predicate that matches ``day`` and allows partition pruning."""
        return col(self.date_column) == _date_literal(day)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""
        # Rebalancing splits large partitions across tasks and keeps each small one in one file.
        (
            df.select(*self.layout)
            .hint("rebalance", self.date_column)
            .sortWithinPartitions(self.date_column, self.sort_column)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=self.date_column)
        )

    def replace_date(self, day: date, df: DataFrame) -> None:
        """Overwrite one date partition. ``df`` may be empty or derived from that partition."""
        partition_df = df.select(
            *[name for name in self.layout if name != self.date_column]
        )
        with materialized(partition_df) as materialized_df:
            if materialized_df.isEmpty():
                materialized_df.write.parquet(
                    f"{self.path}/{self.date_column}={day}", mode="overwrite"
                )
            else:
                self.replace_dates(
                    materialized_df.withColumn(self.date_column, _date_literal(day))
                )

    def replace_groups(self, df: DataFrame, key_columns: list[str]) -> None:
        """Upsert whole groups by ``key_columns``, keeping other rows in the affected partitions."""
        if Folder(self.spark, self.path).last_child(f"{self.date_column}=*") is None:
            self.replace_dates(df)
            return
        with materialized(df.select(*self.layout)) as updates_df:
            dates_df = updates_df.select(
                col(self.date_column).alias("new_date")
            ).distinct()
            unchanged_df = (
                self.read()
                .join(
                    dates_df,
                    col(self.date_column).eqNullSafe(col("new_date")),
                    "left_semi",
                )
                .join(
                    updates_df.select(*key_columns).distinct(), key_columns, "left_anti"
                )
            )
            self.replace_dates(unchanged_df.unionByName(updates_df))


@dataclass(frozen=True)
class AppendTable:
    """An append-only table that commits each batch atomically and exactly once."""

    spark: SparkSession
    path: str
    layout: schemas.Schema

    def read(self) -> DataFrame:
        Folder(self.spark, self.path).create()
        reader = self.spark.read.schema(schemas.to_ddl(self.layout))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def append(self, df: DataFrame, token: str) -> None:
        """Append ``df`` unless a batch with this idempotency token is already committed."""
        BatchLog(self.spark, self.path).add(df.select(*self.layout), token)


class VersionedTable:
    """A copy-on-write table that stores each update as a new version.

    Readers never see a partial update, and an update retried after a crash is applied only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        kept_versions: int = 3,
    ):
        self.spark = spark
        self.layout = schema
        self._versions = VersionLog(spark, path, kept_versions)

    def read(self) -> DataFrame:
        """Read the current version (empty before the first update)."""
        current_path = self._versions.current_path()
        return _read_folders(
            self.spark, self.layout, [current_path] if current_path else []
        )

    def update(self, transform: Callable[[DataFrame], DataFrame], token: str) -> None:
        """Apply ``transform`` and write a new version, unless ``token`` is already committed."""
        if not self._versions.holds(token):
            self._versions.supersede(transform(self.read()).select(*self.layout), token)


class TotalsTable:
    """A merge-on-read table of totals by key, where upsert cost scales with the changed keys.

    ``merge`` aggregates to one row per key and must be associative and commutative. Each upsert
    writes only its own aggregated rows as a new part, and parts are merged on read. Once there are
    ``most_parts`` parts, the next upsert compacts the newest ones. Compaction is size-tiered: it
    extends to an older part only when the newer parts combined are at least as large.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        merge: Callable[[DataFrame], DataFrame],
        most_parts: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.layout = schema
        self._merge = merge
        self._most_parts = most_parts
        self._parts = BatchLog(spark, path)
        self._written: set[str] = set()

    def exists(self) -> bool:
        return self._parts.latest() is not None

    def holds(self, token: str) -> bool:
        """Return whether the upsert with this idempotency token has been committed."""
        return self._parts.holds(token)

    def read(self) -> DataFrame:
        """Return one row per key (empty before the first upsert)."""
        return self._merged(self._current_parts())

    def upsert(self, updates_df: DataFrame, token: str) -> None:
        """Merge ``updates_df`` into the table, unless ``token`` is already committed."""
        if self.holds(token):
            return
        # Compact before writing so a retried writer can still find the latest token.
        if len(active_parts := self._current_parts()) >= self._most_parts:
            self._compact(active_parts)
        merged_df = self._merge(updates_df).select(*self.layout)
        self._written.add(self._parts.add(merged_df, token, keep_empty=True))

    def _current_parts(self) -> list[str]:
        """List active parts, newest first. A compacted part's name records its first batch."""
        active_parts, min_covered_batch = [], float("inf")
        for name in reversed(self._parts.names()):
            if BatchLog.number_of(name) < min_covered_batch:
                active_parts.append(name)
                min_covered_batch = _first_batch_number(name)
        return active_parts

    def _compact(self, active_parts: list[str]) -> None:
        sizes = [
            Folder(self.spark, f"{self.path}/{name}").size() for name in active_parts
        ]
        candidate_counts = (
            i + 1 for i, size in enumerate(sizes) if size <= sum(sizes[:i])
        )
        parts_to_compact = active_parts[: max(candidate_counts, default=2)]
        # Parts replaced by the previous compaction were retained until now for in-flight readers.
        for name in self._written.difference(active_parts):
            self._parts.folder.discard(name)
        self._written.intersection_update(active_parts)
        token = f"{uuid.uuid4().hex}_since_{_first_batch_number(parts_to_compact[-1])}"
        self._written.add(
            self._parts.add(self._merged(parts_to_compact), token, keep_empty=True)
        )

    def _merged(self, parts: list[str]) -> DataFrame:
        df = _read_folders(
            self.spark, self.layout, [f"{self.path}/{name}" for name in parts]
        )
        return self._merge(df).select(*self.layout) if len(parts) > 1 else df


def _first_batch_number(part: str) -> int:
    match = re.search(r"_since_(\d+)$", part)
    return int(match[1]) if match else BatchLog.number_of(part)


def _read_folders(
    spark: SparkSession, schema: schemas.Schema, paths: list[str]
) -> DataFrame:
    if paths:
        return spark.read.schema(schemas.to_ddl(schema)).parquet(*paths)
    null_columns = [
        lit(None).cast(data_type).alias(name) for name, data_type in schema.items()
    ]
    return spark.range(0).select(*null_columns).limit(0)


def _date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")
