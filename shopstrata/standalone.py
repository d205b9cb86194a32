"""Helpers for running a single job on a data folder and writing its output to scratch space.

Each package's `queries` module builds on these helpers. Its functions take a session and a data
folder, run the job through the same code path as a scheduled run, and return the stored output.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, ONE_DAY, Days
from shopstrata.operators.unions import union_by_name
from shopstrata.session import scratch_folder
from shopstrata.sinks.files import Folder
from shopstrata.sources.archive import Archive
from shopstrata.tables import StatefulTable, Table
from shopstrata.warehouse import Warehouse

# Default dates for standalone queries.
HISTORY = Days(date(2026, 5, 16), date(2026, 6, 20))
REPORT_DAY = date(2026, 6, 19)
NEXT_DAY = HISTORY.last + ONE_DAY


def open_archive(spark: SparkSession, data_dir: str) -> Archive:
    return Archive(Folder(spark, data_dir))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, stored: Collection[Table] | None = ()
) -> Warehouse:
    """Create an empty warehouse over the data folder. Tables not in `stored` are views."""
    return Warehouse(scratch_folder(spark), open_archive(spark, data_dir), stored)


def build_single_table(
    spark: SparkSession, data_dir: str, table: Table, days: Days = ALL_DAYS
) -> DataFrame:
    """Materialize one table for the given days directly from raw data and read it back."""
    warehouse = create_scratch_warehouse(spark, data_dir, [table])
    warehouse.build([table], days)
    return warehouse.published(table, days)


def build_and_union_tables(
    spark: SparkSession, data_dir: str, tables: Mapping[str, Table], label_col: str
) -> DataFrame:
    """Materialize the tables for all days and union them, with each table's key in `label_col`."""
    warehouse = create_scratch_warehouse(spark, data_dir, tables.values())
    warehouse.build(tables.values(), ALL_DAYS)
    return union_by_name(
        warehouse.published(table).select(F.lit(key).alias(label_col), "*")
        for key, table in tables.items()
    )


def build_stateful_table(
    spark: SparkSession, data_dir: str, table: StatefulTable, day: date
) -> DataFrame:
    """Build a stateful table as of the day before `day`, merge in the rest and read it back."""
    warehouse = create_scratch_warehouse(spark, data_dir, [table])
    warehouse.build([table], Days(last=day - ONE_DAY))
    warehouse.build([table], Days(first=day))
    return warehouse.published(table)
