"""An append-only streaming sink that also serves as a source for downstream streams."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shopstrata.schemas import conform_to_schema, struct_of
from shopstrata.sinks.files import Folder


@dataclass(frozen=True)
class BatchLog:
    """A log that commits each micro-batch atomically to its own immutable folder."""

    folder: Folder
    columns: str
    partition_by: tuple[str, ...] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        batch_folder = self._batches / f"batch_id={batch_id}"
        if not batch_folder.exists():
            staging_folder = self.folder / "drafts" / uuid.uuid4().hex
            conform_to_schema(df, self.columns).write.partitionBy(
                *self.partition_by
            ).parquet(staging_folder.path)
            staging_folder.rename_to(batch_folder)

    def read(self) -> DataFrame:
        df = self.folder.spark.read.schema(self._schema).parquet(
            self._batches.made().path
        )
        return conform_to_schema(df, self.columns)

    def read_stream(self) -> DataFrame:
        df = self.folder.spark.readStream.schema(self._schema).parquet(
            self._batches.made().path
        )
        return df.drop("batch_id")

    @property
    def _batches(self) -> Folder:
        return self.folder / "batches"

    @property
    def _schema(self) -> StructType:
        """The schema with partition columns last, as a stream started with no files expects."""
        fields = struct_of(f"{self.columns}, batch_id bigint")
        return StructType(
            sorted(fields, key=lambda field: field.name in self.partition_by)
        )
