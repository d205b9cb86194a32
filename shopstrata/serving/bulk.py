"""Atomic bulk loads that use a label as the idempotency key."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.schemas import conform_to_schema, create_empty_df
from shopstrata.sinks.files import Folder
from shopstrata.sinks.ledger import Ledger

logger = logging.getLogger(__name__)

LOADED = "loaded"
DUPLICATE = "duplicate"
CANCELLED = "cancelled"


def day_label(table_name: str, day: date) -> str:
    return f"{table_name}_{day:%Y%m%d}"


@dataclass(frozen=True)
class LoadResult:
    """The result of a load attempt; `stored_count` is the current row count for the label."""

    label: str
    status: str
    line_count: int
    bad_count: int
    stored_count: int


@dataclass(frozen=True)
class LabelledTable:
    """A serving table populated by labelled bulk loads.

    A load becomes visible only when its label is committed to the ledger, which happens last. A
    partial load is therefore never read, and a retry with the same label overwrites it.
    """

    folder: Folder
    columns: str
    tolerance: Fraction = Fraction(1, 10)

    def submit(self, label: str, df: DataFrame) -> LoadResult:
        """Load valid rows, unless too many are `malformed` or the label is already committed."""
        if previous_result := self._ledger.get(label):
            return replace(LoadResult(**previous_result), status=DUPLICATE)
        line_count, bad_count = df.agg(F.count("*"), F.count_if("malformed")).first()
        if bad_count > self.tolerance * line_count:
            logger.warning(
                "%s cancelled: %d of %d lines are bad", label, bad_count, line_count
            )
            return LoadResult(label, CANCELLED, line_count, bad_count, 0)
        valid_df = conform_to_schema(df.filter("NOT malformed"), self.columns)
        valid_df.write.parquet(self._load_path(label), mode="overwrite")
        stored_df = self.folder.spark.read.schema(self.columns).parquet(
            self._load_path(label)
        )
        result = LoadResult(label, LOADED, line_count, bad_count, stored_df.count())
        self._ledger.record(label, asdict(result))
        return result

    def read(self) -> DataFrame:
        """Read the rows of all committed loads."""
        paths = [self._load_path(label) for label in self._ledger.names()]
        if not paths:
            return create_empty_df(self.folder.spark, self.columns)
        return self.folder.spark.read.schema(self.columns).parquet(*paths)

    def _load_path(self, label: str) -> str:
        return (self.folder / "loads" / label).path

    @property
    def _ledger(self) -> Ledger:
        return Ledger(self.folder / "labels")
