"""Warehouse layer definitions. Each layer is a job that builds one or all of its tables."""

from __future__ import annotations

from dataclasses import dataclass

from shopstrata import dimensions, facts, reports, summaries
from shopstrata.days import Days
from shopstrata.tables import Table
from shopstrata.warehouse import Warehouse


@dataclass(frozen=True)
class Layer:
    """A group of tables built in sequential waves, with each wave's tables built concurrently.

    Tables in `optional` are only built when requested by name.
    """

    name: str
    waves: tuple[tuple[Table, ...], ...]
    optional: tuple[Table, ...] = ()

    @property
    def tables(self) -> tuple[Table, ...]:
        return tuple(table for wave in self.waves for table in wave)

    @property
    def by_name(self) -> dict[str, Table]:
        return {table.name: table for table in (*self.tables, *self.optional)}

    def build(
        self, warehouse: Warehouse, days: Days, table_name: str | None = None
    ) -> None:
        waves = self.waves if table_name is None else [[self.by_name[table_name]]]
        for wave in waves:
            warehouse.build(wave, days)


DIMENSIONS = Layer("dimensions", (dimensions.DIMENSIONS,))
FACTS = Layer("facts", facts.FACT_STAGES, facts.OPTIONAL_FACTS)
DAILY_SUMMARIES = Layer(
    "daily-summaries", (summaries.DAILY_SUMMARIES,), summaries.SKETCHES
)
ROLLING_SUMMARIES = Layer("rolling-summaries", (summaries.ROLLING_SUMMARIES,))
TO_DATE_SUMMARIES = Layer("to-date-summaries", (summaries.TO_DATE_SUMMARIES,))
REPORTS = Layer("reports", (reports.REPORTS,))

LAYERS = (
    DIMENSIONS,
    FACTS,
    DAILY_SUMMARIES,
    ROLLING_SUMMARIES,
    TO_DATE_SUMMARIES,
    REPORTS,
)
ALL_TABLES = tuple(table for layer in LAYERS for table in layer.by_name.values())
