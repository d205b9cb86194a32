"""Warehouse table types and the decorators that declare them.

A table has a name, a schema and a function that computes its rows for a date range. The table
type determines how those rows are written so that reruns are idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import TYPE_CHECKING, Any, NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, ONE_DAY, OPEN_END_DATE, Days
from shopstrata.operators.picks import get_latest_by_key
from shopstrata.schemas import conform_to_schema, create_empty_df
from shopstrata.sinks.partitioned import PartitionedTable
from shopstrata.sinks.versioned import Version, VersionedTable

if TYPE_CHECKING:
    from shopstrata.warehouse import Warehouse


@dataclass(frozen=True)
class Table(ABC):
    """Base class for warehouse tables.

    `columns` is the published schema; `internal` columns are stored only for downstream jobs.
    """

    define: Callable[..., DataFrame]
    name: str
    columns: str
    internal: str = ""
    day_column: str = "dt"

    @classmethod
    def declare(
        cls, name: str, columns: str, **options: Any
    ) -> Callable[[Callable], Self]:
        """Return a decorator that creates a table of this type from its defining function."""
        return lambda func: cls(func, name, columns, **options)

    @property
    def stored_columns(self) -> str:
        return f"{self.columns}, {self.internal}" if self.internal else self.columns

    @abstractmethod
    def compute(self, warehouse: Warehouse, days: Days) -> DataFrame:
        """Compute the rows whose `day_column` is within `days` from the table's inputs."""

    @abstractmethod
    def load(self, warehouse: Warehouse, days: Days) -> DataFrame:
        """Read the stored rows whose `day_column` is within `days`."""

    @abstractmethod
    def build(self, warehouse: Warehouse, days: Days) -> None:
        """Process the given business dates and write the results."""


@dataclass(frozen=True)
class DayTable(Table):
    """A table with one fully overwritten partition per business date.

    The defining function takes `(warehouse, days)`. A `row_by_row` transformation of raw data
    preserves the source's clustering by date, so it is written without a shuffle. The optional
    `key` uniquely identifies a row within a partition.
    """

    row_by_row: bool = False
    key: tuple[str, ...] = ()

    def compute(self, warehouse: Warehouse, days: Days) -> DataFrame:
        return conform_to_schema(self.define(warehouse, days), self.stored_columns)

    def load(self, warehouse: Warehouse, days: Days) -> DataFrame:
        return self._files(warehouse).read(dt=days)

    def build(self, warehouse: Warehouse, days: Days) -> None:
        df = self.compute(warehouse, days)
        clustered_df = df if self.row_by_row else _rebalance_by_day(df, days, "dt")
        self._files(warehouse).overwrite(clustered_df, dt=days)

    def stored_days(self, warehouse: Warehouse) -> set[date]:
        if not warehouse.stores(self):
            return set()
        return {values["dt"] for _, values in self._files(warehouse).partitions()}

    def _files(self, warehouse: Warehouse) -> PartitionedTable:
        folder = warehouse.folder / self.name
        return PartitionedTable(
            folder, self.stored_columns, ("dt",), warehouse.file_format
        )


@dataclass(frozen=True)
class CorrectableTable(DayTable):
    """A daily table with merge-on-read corrections by key, which avoid rewriting partitions.

    Corrections are stored in a separate table, partitioned by business date and by the landing
    date that triggered them.
    """

    def load(self, warehouse: Warehouse, days: Days) -> DataFrame:
        base_df = super().load(warehouse, days)
        corrections = self._corrections(warehouse)
        if not corrections.partitions(dt=days):
            return base_df
        merge_keys = [*self.key, "dt"]
        latest_df = get_latest_by_key(
            corrections.read(dt=days), merge_keys, ["landed_on"]
        ).drop("landed_on")
        return base_df.join(latest_df, merge_keys, "left_anti").unionByName(latest_df)

    def build(self, warehouse: Warehouse, days: Days) -> None:
        super().build(warehouse, days)
        corrections = self._corrections(warehouse)
        if corrections.partitions(dt=days):
            corrections.overwrite(
                create_empty_df(warehouse.spark, corrections.columns), dt=days
            )

    def correct(self, warehouse: Warehouse, df: DataFrame, landing_days: Days) -> None:
        """Write corrections that override stored rows with the same key and date.

        Rerunning the same landing dates overwrites their corrections.
        """
        corrections_df = df.withColumn("landed_on", F.lit(landing_days.last)).hint(
            "rebalance", "dt"
        )
        self._corrections(warehouse).overwrite(corrections_df, landed_on=landing_days)

    def _corrections(self, warehouse: Warehouse) -> PartitionedTable:
        folder = warehouse.folder / f"{self.name}_corrections"
        schema = f"{self.stored_columns}, landed_on date"
        return PartitionedTable(
            folder, schema, ("dt", "landed_on"), warehouse.file_format
        )


@dataclass(frozen=True)
class EventTable(Table):
    """A fact table partitioned by event date, then by landing date.

    The defining function takes `(warehouse, days)`. Late-arriving rows are added to their event
    date without overwriting existing rows, and rerunning a landing date overwrites only its own
    subpartitions.
    """

    internal: str = "landed_on date"
    day_column: str = "date_id"

    def compute(self, warehouse: Warehouse, days: Days) -> DataFrame:
        df = conform_to_schema(self.define(warehouse, ALL_DAYS), self.stored_columns)
        return df.filter(days.covers("date_id"))

    def load(self, warehouse: Warehouse, days: Days) -> DataFrame:
        return self._files(warehouse).read(date_id=days)

    def build(self, warehouse: Warehouse, days: Days) -> None:
        df = _rebalance_by_day(self.define(warehouse, days), days, "date_id")
        self._files(warehouse).overwrite(df, landed_on=days)

    def days_touched(self, warehouse: Warehouse, landing_days: Days) -> set[date]:
        """Return the event dates that received rows during `landing_days`."""
        partitions = self._files(warehouse).partitions(landed_on=landing_days)
        return {values["date_id"] for _, values in partitions} - {None}

    def landed_late(self, warehouse: Warehouse, landing_days: Days) -> DataFrame:
        """Read rows that landed during `landing_days` with an event date before that range."""
        earlier_days = Days(last=landing_days.first - ONE_DAY)
        return self._files(warehouse).read(date_id=earlier_days, landed_on=landing_days)

    def _files(self, warehouse: Warehouse) -> PartitionedTable:
        folder = warehouse.folder / self.name
        partition_columns = ("date_id", "landed_on")
        return PartitionedTable(
            folder, self.stored_columns, partition_columns, warehouse.file_format
        )


class PreviousState(NamedTuple):
    """A stateful table's open and closed rows prior to the dates being merged."""

    open: DataFrame
    closed: DataFrame


@dataclass(frozen=True)
class StatefulTable(Table):
    """A table whose open rows are carried forward each day until they are closed.

    The defining function takes `(warehouse, days, previous_state)` and returns the rows closed
    during `days` plus all rows still open. Closed rows are append-only; open rows are overwritten
    in the same commit.
    """

    searched_by: tuple[str, ...] = ()

    def compute(self, warehouse: Warehouse, days: Days) -> DataFrame:
        empty_df = create_empty_df(warehouse.spark, self.stored_columns)
        df = self.define(warehouse, ALL_DAYS, PreviousState(empty_df, empty_df))
        return conform_to_schema(df, self.stored_columns).filter(
            days.covers(self.day_column)
        )

    def load(self, warehouse: Warehouse, days: Days) -> DataFrame:
        return self.versions(warehouse).read(days)

    def build(self, warehouse: Warehouse, days: Days) -> None:
        """Merge changes into the last version that precedes `days`.

        The merge runs through the end of `days` or the latest date already merged, whichever is
        later. The first run therefore loads all history, missed dates are backfilled, and a rerun
        replays from its start date instead of double-counting.
        """
        versions = self.versions(warehouse)
        base = head = versions.head()
        while base.number and _get_last_merged_day(base) >= (days.first or date.min):
            base = versions.version(base.parent)
        start_day = _get_last_merged_day(base) + ONE_DAY if base.number else None
        end_day = max(days.last or date.max, _get_last_merged_day(head))
        previous_state = PreviousState(
            open=versions.read({OPEN_END_DATE}, base),
            closed=versions.read(Days(last=OPEN_END_DATE - ONE_DAY), base),
        )
        df = self.define(warehouse, Days(start_day, end_day), previous_state)
        versions.commit(
            df, base=base, replacing={OPEN_END_DATE}, note={"through": str(end_day)}
        )

    def search(self, warehouse: Warehouse, column: str, days: Days) -> DataFrame:
        """Filter on a `searched_by` date column, pruning directories that cannot match."""
        if not warehouse.stores(self):
            return self.compute(warehouse, ALL_DAYS).filter(days.covers(column))
        return self.versions(warehouse).search({column: [days.bounds()]})

    def versions(self, warehouse: Warehouse) -> VersionedTable:
        layout = self.day_column, warehouse.file_format, self.searched_by
        return VersionedTable(
            warehouse.folder / self.name, self.stored_columns, *layout
        )


def _get_last_merged_day(version: Version) -> date:
    return date.fromisoformat(version.note["through"]) if version.number else date.min


def _rebalance_by_day(df: DataFrame, days: Days, column: str) -> DataFrame:
    """Rebalance multi-day writes to avoid one file per task per day; large days are still split."""
    return df if days.is_single else df.hint("rebalance", column)
