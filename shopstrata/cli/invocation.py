"""Resolve parsed CLI arguments into the warehouse, archive, topics and databases."""

import argparse
import json
from collections.abc import Collection
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame

from shopstrata.days import Days
from shopstrata.plans.layout import raw_tables
from shopstrata.sinks.files import Folder
from shopstrata.sources import kafka
from shopstrata.sources.archive import Archive
from shopstrata.sources.database import Database
from shopstrata.sources.tables import ParquetTables, TableSource
from shopstrata.warehouse import Warehouse

ALL_TABLES = "all"


@dataclass(frozen=True)
class Invocation:
    """Context for a single CLI invocation; `root` is the warehouse root directory."""

    options: argparse.Namespace
    root: Folder

    @property
    def days(self) -> Days:
        return Days.only(self.options.day)

    @property
    def span(self) -> Days:
        return Days(self.options.first, self.options.last)

    @property
    def archive(self) -> Archive:
        if self.options.archive is None:
            raise SystemExit("this command needs --archive")
        return Archive(self.folder(self.options.archive))

    @property
    def warehouse(self) -> Warehouse:
        archive = self.archive if self.options.archive else None
        raw = raw_tables(self.root, archive, self.options.archived_through)
        return Warehouse(self.root, raw, file_format=self.options.format)

    @property
    def databases(self) -> list[Database]:
        """One database per shard. Credentials come from a file to stay out of the process list."""
        properties_path = self.options.jdbc_properties
        properties = (
            json.loads(Path(properties_path).read_text(encoding="utf-8"))
            if properties_path
            else {}
        )
        return [
            Database(self.root.spark, url, properties)
            for url in self.options.jdbc_url or ()
        ]

    @property
    def sources(self) -> list[TableSource]:
        dump_path = self.options.dump
        return [ParquetTables(self.folder(dump_path))] if dump_path else self.databases

    def chosen(self, tables: Collection[str]) -> Collection[str]:
        return tables if self.options.table == ALL_TABLES else [self.options.table]

    def folder(self, path: str) -> Folder:
        return Folder(self.root.spark, path)

    def topic_stream(self, topic: str) -> DataFrame:
        """Stream the topic from Kafka if servers are configured, otherwise from the archive."""
        servers = self.options.kafka
        batch_limit = self.options.batch_limit
        if servers is None:
            return replace(self.archive, files_per_batch=batch_limit).topic_stream(
                topic
            )
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
        )
        return kafka.topic_stream(self.root.spark, servers, topic, **rate_limit_options)
