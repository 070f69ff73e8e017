"""Warehouse catalog tables, with a raw namespace for inputs and a mart namespace for results."""

from dataclasses import dataclass
from functools import cached_property
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from clickrank import schemas
from clickrank.storage import Folder, VersionLog


@dataclass(frozen=True)
class Table:
    """A Parquet table in the session catalog, stored under ``root`` or the namespace location.

    Each overwrite creates a new version in the namespace's ``<name>.versions`` directory. Tables
    are external, so catalog changes never delete data files.
    """

    spark: SparkSession
    namespace: str
    name: str
    root: str | None = None

    @property
    def identifier(self) -> str:
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(self.name)}"

    @cached_property
    def path(self) -> str:
        """The table location before any overwrite. Without ``root``, the namespace must exist."""
        if self.root:
            return f"{self.root}/{self.namespace}/{self.name}"
        namespace = self.spark.catalog.getDatabase(_quote_identifier(self.namespace))
        return f"{unquote(namespace.locationUri)}/{self.name}"

    def ensure(self, schema: schemas.Schema, path: str | None = None) -> None:
        """Create the table and its namespace if they do not exist.

        Pass ``path`` to register the table over existing Parquet data at another location.
        """
        self.ensure_namespace()
        if self._is_known():
            return
        if not path:
            Folder(self.spark, self.path).create()
        self._declare(schemas.to_ddl(schema), path or self.path)

    def ensure_namespace(self) -> None:
        location = _location(self.root and f"{self.root}/{self.namespace}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)} {location}"
        )

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up writes from other sessions or jobs."""
        if self._is_known():
            self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table with the data and schema of ``df``, even if it is empty.

        The catalog is updated only after the write completes. The previous version stays readable
        during the write and after a failure, so ``df`` may be derived from this table.
        """
        self.ensure_namespace()
        self._versions.supersede(df)
        self._point_at(self._versions.current_path(), df.dtypes)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and dropping any not in the table schema."""
        df.select(*self.read().columns).write.insertInto(self.identifier)

    def location(self) -> str:
        """Return the table location registered in the catalog."""
        metadata_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.identifier}"
        ).collect()
        return {row.col_name: row.data_type for row in metadata_rows}["Location"]

    @cached_property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}.versions")

    def _is_known(self) -> bool:
        """Sync the catalog entry with storage and return whether the table exists.

        A catalog without a metastore loses its tables when the application exits and does not see
        overwrites made by other applications.
        """
        catalog = self.spark.catalog
        if not (self.root or catalog.databaseExists(_quote_identifier(self.namespace))):
            return False
        is_registered = catalog.tableExists(self.identifier)
        data_path = self._versions.current_path()
        if is_registered and (
            not data_path or basename(self.location()) == basename(data_path)
        ):
            return True
        if not data_path and Folder(self.spark, self.path).last_child("*.parquet"):
            data_path = self.path
        if data_path:
            self.ensure_namespace()
            self._point_at(data_path, self.spark.read.parquet(data_path).dtypes)
        return bool(data_path)

    def _point_at(self, path: str, dtypes: list[tuple[str, str]]) -> None:
        if self.spark.catalog.tableExists(self.identifier):
            if self.spark.table(self.identifier).dtypes == dtypes:
                self.spark.sql(f"ALTER TABLE {self.identifier} SET {_location(path)}")
                return
            self.spark.sql(f"DROP TABLE {self.identifier}")
        self._declare(
            ", ".join(
                f"{_quote_identifier(name)} {data_type}" for name, data_type in dtypes
            ),
            path,
        )

    def _declare(self, schema_ddl: str, path: str) -> None:
        table_ddl = f"{self.identifier} ({schema_ddl}) USING parquet {_location(path)}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_ddl}")


@dataclass(frozen=True)
class Warehouse:
    """The shop's warehouse tables, stored under ``root/namespace/table`` if ``root`` is set."""

    spark: SparkSession
    raw: str = "raw"
    mart: str = "dwh"
    root: str | None = None

    @property
    def clicks(self) -> Table:
        return Table(self.spark, self.raw, "clicks", self.root)

    @property
    def orders(self) -> Table:
        return Table(self.spark, self.raw, "orders", self.root)

    @property
    def popular_products(self) -> Table:
        return Table(self.spark, self.mart, "popular_products", self.root)

    @property
    def top_products(self) -> Table:
        return Table(self.spark, self.mart, "top_products", self.root)

    @property
    def user_features(self) -> Table:
        return Table(self.spark, self.mart, "user_features", self.root)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _location(path: str | None) -> str:
    if not path:
        return ""
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
