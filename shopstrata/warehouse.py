"""The warehouse: raw sources, a storage location and the tables materialised there."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shopstrata.days import ALL_DAYS, Days
from shopstrata.schemas import conform_to_schema, format_date_columns
from shopstrata.session import (
    BATCH_SETTINGS,
    MULTI_DAY_SETTINGS,
    default_settings,
    run_in_parallel,
)
from shopstrata.sinks.files import Folder
from shopstrata.sources.raw import RawTables
from shopstrata.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Builds and reads tables.

    Every table is materialised by default. If `stored` is set, tables not listed in it act as
    views: reading one computes it from its inputs, and building it is a no-op.
    """

    folder: Folder
    raw: RawTables
    stored: Collection[Table] | None = None
    file_format: str = "parquet"

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def stores(self, table: Table) -> bool:
        return self.stored is None or table in self.stored

    def read(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read a table for the given dates, with typed dates and internal columns."""
        return (
            table.load(self, days) if self.stores(table) else table.compute(self, days)
        )

    def published(self, table: Table, days: Days = ALL_DAYS) -> DataFrame:
        """Read a table's published columns, with dates formatted as strings."""
        return format_date_columns(
            conform_to_schema(self.read(table, days), table.columns)
        )

    def build(self, tables: Iterable[Table], days: Days) -> None:
        """Build tables in parallel for the given dates. They must not depend on each other."""
        self._build(dict.fromkeys(tables, days), lambda _: self)

    def build_only(self, *stages: Mapping[Table, Days]) -> None:
        """Build the given tables and date ranges without materialising intermediate tables.

        Each table reads tables of earlier stages from storage and computes other inputs on the fly.
        """
        built_tables: list[Table] = []
        for days_by_table in stages:
            self._build(
                days_by_table,
                lambda table: replace(self, stored=[*built_tables, table]),
            )
            built_tables.extend(filter(self.stores, days_by_table))

    def _build(
        self,
        days_by_table: Mapping[Table, Days],
        get_warehouse: Callable[[Table], Warehouse],
    ) -> None:
        def build_table(table: Table) -> None:
            start_time = time.monotonic()
            table.build(get_warehouse(table), days_by_table[table])
            elapsed = time.monotonic() - start_time
            logger.info(
                "built %s for %s in %.1f s", table.name, days_by_table[table], elapsed
            )

        is_daily = all(days.is_single for days in days_by_table.values())
        settings = BATCH_SETTINGS if is_daily else BATCH_SETTINGS | MULTI_DAY_SETTINGS
        with default_settings(self.spark, settings):
            run_in_parallel(self.spark, build_table, filter(self.stores, days_by_table))
