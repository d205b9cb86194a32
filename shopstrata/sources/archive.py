"""Reader for the shop's raw data, archived as a folder of Parquet tables shared between feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, Days
from shopstrata.sinks.files import Folder
from shopstrata.sources import feeds

# Snapshot feeds that share a table and are distinguished by its feed column.
SNAPSHOT_TABLE_BY_FEED = {
    "activity_info": "promotions",
    "activity_rule": "promotions",
    "base_category1": "base_lists",
    "base_category2": "base_lists",
    "base_category3": "base_lists",
    "base_dic": "base_lists",
    "base_province": "base_lists",
    "base_trademark": "base_lists",
    "coupon_info": "promotions",
    "promotion_pos": "base_lists",
    "promotion_refer": "base_lists",
    "sku_attr_value": "sku_attrs",
    "sku_sale_attr_value": "sku_attrs",
}

HOLIDAY_COLUMNS = "holiday_date date, holiday_name string"
RULE_COLUMNS = """
    sink_table string, sink_kind string, source_table string, source_type string,
    sink_columns string
"""
RULE_CHANGE_COLUMNS = f"seq bigint, op string, ts bigint, dt date, {RULE_COLUMNS}"


@dataclass(frozen=True)
class Archive:
    """Batch and streaming reader for `<table>.parquet` files or folders.

    A stream reads all available files in one micro-batch unless `files_per_batch` limits it.
    """

    folder: Folder
    files_per_batch: int | None = None

    def log(self, days: Days = ALL_DAYS) -> DataFrame:
        return self._read("app_log", feeds.LOG_COLUMNS).filter(days.covers("dt"))

    def changes(self, feed: str, days: Days = ALL_DAYS) -> DataFrame:
        changes_df = self._read("db_changes", feeds.change_columns([feed]))
        return changes_df.filter((F.col("feed") == feed) & days.covers("dt"))

    def all_changes(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the messages of all CDC feeds in a single scan."""
        return self._read("db_changes", feeds.change_columns()).filter(
            days.covers("dt")
        )

    def snapshot(self, feed: str, days: Days = ALL_DAYS) -> DataFrame:
        schema_ddl = f"dt date, {feeds.snapshot_columns(feed)}"
        if feed not in SNAPSHOT_TABLE_BY_FEED:
            return self._read(feed, schema_ddl).filter(days.covers("dt"))
        df = self._read(SNAPSHOT_TABLE_BY_FEED[feed], f"{schema_ddl}, feed string")
        return df.filter((F.col("feed") == feed) & days.covers("dt")).drop("feed")

    def lines(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the unparsed lines of all feeds."""
        return self._read("landing_lines", feeds.LINE_COLUMNS).filter(days.covers("dt"))

    def holidays(self) -> DataFrame:
        return self._read("holidays", HOLIDAY_COLUMNS)

    def route_rules(self) -> DataFrame:
        return self._read("route_config", RULE_COLUMNS)

    def route_changes(self) -> DataFrame:
        """Read routing rule inserts, updates and deletes, each effective from its ts."""
        return self._read("route_changes", RULE_CHANGE_COLUMNS)

    def log_stream(self) -> DataFrame:
        return self._stream("app_log", feeds.LOG_COLUMNS)

    def change_stream(self) -> DataFrame:
        """Stream the typed messages of all CDC feeds."""
        return self._stream("db_changes", feeds.change_columns())

    def topic_stream(self, topic: str) -> DataFrame:
        """Stream the unparsed lines of one topic."""
        return self._stream("landing_lines", feeds.LINE_COLUMNS).filter(
            F.col("feed") == topic
        )

    def _read(self, table: str, schema_ddl: str) -> DataFrame:
        location = self.folder / f"{table}.parquet"
        return self.folder.spark.read.schema(schema_ddl).parquet(location.path)

    def _stream(self, table: str, schema_ddl: str) -> DataFrame:
        location = self.folder / f"{table}.parquet"
        if location.is_file():
            # The file stream source requires a directory or glob, so wrap a single file in a glob.
            location = self.folder / f"{{{table}.parquet}}"
        reader = self.folder.spark.readStream.schema(schema_ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(location.path)
