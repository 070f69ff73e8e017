"""Readers for a shop's five raw input tables, exported to a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickrank import schemas
from clickrank.sources.files import read_file_stream
from clickrank.sources.order_files import unpack_files
from clickrank.sources.topics import FileTopic
from clickrank.storage import new_scratch_path


@dataclass(frozen=True)
class ShopData:
    """A folder containing a ``<table>.parquet`` file or subfolder for each of five tables.

    ``raw_clicks`` and ``raw_orders`` are the warehouse tables, ``click_messages`` and
    ``count_messages`` are the topics, and ``order_csv_lines`` has one row per order export line.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def clicks(self) -> DataFrame:
        return self._read("raw_clicks", schemas.CLICK)

    def orders(self) -> DataFrame:
        return self._read("raw_orders", schemas.ORDER)

    def click_stream(self) -> DataFrame:
        return read_file_stream(
            self.spark, self.path("raw_clicks"), "parquet", schemas.CLICK
        )

    def order_stream(self) -> DataFrame:
        return read_file_stream(
            self.spark, self.path("raw_orders"), "parquet", schemas.ORDER
        )

    def click_topic(self) -> FileTopic:
        return FileTopic(self.spark, self.path("click_messages"))

    def count_topic(self) -> FileTopic:
        return FileTopic(self.spark, self.path("count_messages"))

    def order_lines(self) -> DataFrame:
        return self._read("order_csv_lines", schemas.FILE_LINE)

    def order_files(self) -> str:
        """Unpack the order exports into scratch space and return the folder of CSV files."""
        folder = new_scratch_path(self.spark, "order-files")
        unpack_files(self.order_lines(), folder)
        return folder

    def _read(self, table: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self.path(table))
