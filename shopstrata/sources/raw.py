"""The typed raw data that dimensions and facts are built from."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from shopstrata.days import ALL_DAYS, ONE_DAY, Days


class RawTables(Protocol):
    """Reads raw rows by ingestion date (dt), using the schemas in `shopstrata.sources.feeds`."""

    def log(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read behaviour-log messages, including duplicates."""

    def changes(self, feed: str, days: Days = ALL_DAYS) -> DataFrame:
        """Read a feed's CDC messages, including duplicates."""

    def snapshot(self, feed: str, days: Days = ALL_DAYS) -> DataFrame:
        """Read a feed's daily snapshots. IDs are unique per day, except in base_region."""


@dataclass(frozen=True)
class CutoverTables:
    """Reads dates through `last_old_day` from the old source and later dates from the new one.

    This lets a warehouse reuse existing historical data without copying it.
    """

    old: RawTables
    new: RawTables
    last_old_day: date

    def log(self, days: Days = ALL_DAYS) -> DataFrame:
        return self._splice(days, lambda source, subrange: source.log(subrange))

    def changes(self, feed: str, days: Days = ALL_DAYS) -> DataFrame:
        return self._splice(
            days, lambda source, subrange: source.changes(feed, subrange)
        )

    def snapshot(self, feed: str, days: Days = ALL_DAYS) -> DataFrame:
        return self._splice(
            days, lambda source, subrange: source.snapshot(feed, subrange)
        )

    def _splice(
        self, days: Days, read: Callable[[RawTables, Days], DataFrame]
    ) -> DataFrame:
        if days.last is not None and days.last <= self.last_old_day:
            return read(self.old, days)
        if days.first is not None and days.first > self.last_old_day:
            return read(self.new, days)
        old_df = read(self.old, Days(days.first, self.last_old_day))
        return old_df.unionByName(
            read(self.new, Days(self.last_old_day + ONE_DAY, days.last))
        )
