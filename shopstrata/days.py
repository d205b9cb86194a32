"""Business date ranges. Every job processes a range; a daily run uses a single-day range."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ONE_DAY = timedelta(days=1)

# Sentinel partition date for rows with no end date yet: current profiles and unfinished orders.
OPEN_END_DATE = date(9999, 12, 31)


def yesterday() -> date:
    """Return the last complete UTC day, the default run date for jobs."""
    return datetime.now(UTC).date() - ONE_DAY


@dataclass(frozen=True)
class Days:
    """An inclusive date range. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.is_bounded and self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    def __str__(self) -> str:
        if self.is_single:
            return str(self.first)
        return f"{self.first or 'the beginning'} to {self.last or 'the end'}"

    @classmethod
    def only(cls, day: date) -> Days:
        return cls(day, day)

    @classmethod
    def stretches(cls, days: Iterable[date]) -> list[Days]:
        """Merge the dates into the fewest contiguous ranges, in chronological order."""
        ranges: list[Days] = []
        for day in sorted(set(days)):
            if ranges and ranges[-1].last + ONE_DAY == day:
                ranges[-1] = cls(ranges[-1].first, day)
            else:
                ranges.append(cls.only(day))
        return ranges

    @property
    def is_bounded(self) -> bool:
        return self.first is not None and self.last is not None

    @property
    def is_single(self) -> bool:
        return self.is_bounded and self.first == self.last

    def __contains__(self, day: date | None) -> bool:
        """Return whether the date is in range. None matches only the fully unbounded range."""
        if day is None:
            return self == ALL_DAYS
        return (self.first or date.min) <= day <= (self.last or date.max)

    def __iter__(self) -> Iterator[date]:
        first, last = self.bounds()
        return (
            first + timedelta(days=offset) for offset in range((last - first).days + 1)
        )

    def bounds(self) -> tuple[date, date]:
        """Return both bounds, or raise if unbounded: generating daily rows needs a finite range."""
        if not self.is_bounded:
            raise ValueError(f"a first and a last day are needed, got {self}")
        return self.first, self.last

    def reaching_back(self, lookback_days: int) -> Days:
        """Return this range with its start moved back by `lookback_days`."""
        return Days(
            self.first and self.first - timedelta(days=lookback_days), self.last
        )

    def covers(self, column: str) -> Column:
        """Return a range filter on a date column that supports predicate pushdown."""
        condition = F.lit(True)
        if self.first is not None:
            condition &= F.col(column) >= self.first
        if self.last is not None:
            condition &= F.col(column) <= self.last
        return condition

    def frame(self, spark: SparkSession, column: str = "dt") -> DataFrame:
        """Return a DataFrame with one row per date in the range."""
        first, last = self.bounds()
        offsets = spark.range(0, (last - first).days + 1, numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(first), F.col("id").cast("int")).alias(column)
        )


ALL_DAYS = Days()


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct dt values. The result grows with the date span, not the row count."""
    return {row.dt for row in df.select("dt").distinct().collect()}
