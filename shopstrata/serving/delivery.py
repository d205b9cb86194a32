"""Export tables to downstream consumers as tab-separated files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.reports import REPORTS
from shopstrata.schemas import conform_to_schema
from shopstrata.serving.bulk import LabelledTable, LoadResult, day_label
from shopstrata.session import run_in_parallel
from shopstrata.sinks.delimited import (
    to_delimited_lines,
    read_delimited,
    read_delimited_strict,
    write_delimited,
)
from shopstrata.sinks.files import Folder
from shopstrata.sinks.keyed import KeyedTable
from shopstrata.tables import Table
from shopstrata.warehouse import Warehouse


def write_report_files(warehouse: Warehouse, day: date) -> None:
    """Write each report's rows for `day` as TSV, overwriting any previous output."""

    def write_report(report: Table) -> None:
        lines_df = to_delimited_lines(warehouse.published(report, Days.only(day)))
        lines_df.write.mode("overwrite").text(
            _get_report_folder(warehouse, report, day).path
        )

    run_in_parallel(warehouse.spark, write_report, REPORTS)


def load_report_files(warehouse: Warehouse, day: date) -> list[LoadResult]:
    """Load the day's report files into their serving tables. A failure does not stop other loads.

    Serving tables accept only single-line values, so a row is marked malformed if any value
    contains a tab or line break.
    """

    def load_report(report: Table) -> LoadResult:
        df = read_delimited(_get_report_folder(warehouse, report, day), report.columns)
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        is_malformed = F.col("malformed") | F.concat_ws("", *string_cols).rlike(
            r"[\t\r\n]"
        )
        label = day_label(report.name, day)
        return get_serving_table(warehouse, report).submit(
            label, df.withColumn("malformed", is_malformed)
        )

    return run_in_parallel(warehouse.spark, load_report, REPORTS)


def get_serving_table(warehouse: Warehouse, report: Table) -> LabelledTable:
    """Return the serving table for a report."""
    return LabelledTable(warehouse.folder / "serving" / report.name, report.columns)


def export_by_key(df: DataFrame, export_folder: Folder, target: KeyedTable) -> None:
    """Write `df` as TSV and upsert the files into the target. Keys in `df` must be unique."""
    write_delimited(conform_to_schema(df, target.table.columns), export_folder)
    target.upsert(read_delimited_strict(export_folder, target.table.columns))


def _get_report_folder(warehouse: Warehouse, report: Table, day: date) -> Folder:
    return warehouse.folder / "outbox" / report.name / f"dt={day}"
