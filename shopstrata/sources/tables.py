"""Sources whose tables and schemas are discovered at runtime."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from shopstrata.sinks.files import Folder


class TableSource(Protocol):
    def table_names(self) -> list[str]:
        """List the tables currently available in the source."""

    def read(self, table: str) -> DataFrame:
        """Read a full table, preserving its column names, order and types."""


@dataclass(frozen=True)
class ParquetTables:
    """A folder that stores each table as `<table>.parquet`, such as a database dump."""

    folder: Folder

    def table_names(self) -> list[str]:
        parquet_names = [
            name for name in self.folder.names() if name.endswith(".parquet")
        ]
        return [name.removesuffix(".parquet") for name in parquet_names]

    def read(self, table: str) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / f"{table}.parquet").path)
