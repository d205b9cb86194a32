"""Hive-style partitioned tables with partition-level overwrites."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from datetime import date
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegralType

from shopstrata.schemas import conform_to_schema, create_empty_df, struct_of
from shopstrata.session import default_settings
from shopstrata.sinks.files import Folder

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Listing two months of daily partitions on the driver is faster than launching a listing job.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "64"}


def parse_partition_value(folder_name: str, schema_ddl: str) -> Any:
    """Parse the typed partition value from a folder name such as 'dt=2026-06-19'."""
    column, _, raw_value = folder_name.partition("=")
    if raw_value == NULL_PARTITION:
        return None
    data_type = struct_of(schema_ddl)[column].dataType
    if isinstance(data_type, DateType):
        return date.fromisoformat(raw_value)
    return int(raw_value) if isinstance(data_type, IntegralType) else unquote(raw_value)


def read_partitions(
    base: Folder, paths: list[str], schema_ddl: str, file_format: str
) -> DataFrame:
    """Read the given `column=value` folders under `base` without listing any others."""
    if not paths:
        return create_empty_df(base.spark, schema_ddl)
    with default_settings(base.spark, LISTING_SETTINGS):
        return base.spark.read.load(paths, file_format, schema_ddl, basePath=base.path)


class Partition(NamedTuple):
    folder: Folder
    values: dict[str, Any]


@dataclass(frozen=True)
class PartitionedTable:
    """Compressed columnar files in `column=value` folders, readable by any tool.

    Methods take partition filters as keyword arguments (`scope`): `dt=days` selects the partitions
    whose dt is `in days`.
    """

    folder: Folder
    columns: str
    partition_by: tuple[str, ...] = ("dt",)
    file_format: str = "parquet"

    def partitions(self, **scope: Container) -> list[Partition]:
        """List the existing partitions that match `scope`, pruning all other folders."""
        return self._descend(self.partition_by, scope)

    def read(self, **scope: Container) -> DataFrame:
        """Read the partitions that match `scope`. A table that was never written reads as empty."""
        depth = max(
            (self.partition_by.index(column) + 1 for column in scope), default=1
        )
        paths = [
            part.folder.path for part in self._descend(self.partition_by[:depth], scope)
        ]
        return read_partitions(self.folder, paths, self.columns, self.file_format)

    def overwrite(self, df: DataFrame, **scope: Container) -> None:
        """Overwrite the partitions present in `df` and truncate any others that match `scope`.

        Spark's dynamic overwrite skips partitions that receive no rows, so a rerun with no output
        would leave stale rows. These partitions are detected by their unchanged file listings.
        """
        existing_partitions = self.partitions(**scope) if scope else []
        old_files = {part.folder: part.folder.names() for part in existing_partitions}
        writer = conform_to_schema(df, self.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(
            self.folder.path, self.file_format, "overwrite", list(self.partition_by)
        )
        for folder, names in old_files.items():
            if folder.names() == names:
                empty_df = create_empty_df(folder.spark, self.columns).drop(
                    *self.partition_by
                )
                empty_df.write.save(folder.path, self.file_format, "overwrite")

    def _descend(
        self, partition_cols: tuple[str, ...], scope: dict[str, Container]
    ) -> list[Partition]:
        matches = [Partition(self.folder, {})]
        for column in partition_cols:
            children = (
                Partition(
                    folder / name,
                    {**values, column: parse_partition_value(name, self.columns)},
                )
                for folder, values in matches
                for name in folder.names()
            )
            allowed = scope.get(column)
            matches = [
                part
                for part in children
                if allowed is None or part.values[column] in allowed
            ]
        return matches
