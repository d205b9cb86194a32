"""The calendar dimension, generated once for years ahead rather than daily."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.schemas import conform_to_schema
from shopstrata.sinks.delimited import read_delimited, write_delimited
from shopstrata.sinks.files import Folder
from shopstrata.warehouse import Warehouse

CALENDAR_TABLE = "dim_date"
CALENDAR_COLUMNS = """
    date_id string, week_id string, week_day string, day string, month string, quarter string,
    year string, is_workday string, holiday_id string
"""


def with_calendar_columns(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add calendar attributes derived from date_id. Weeks and weekdays follow ISO 8601."""
    holidays_by_date = holidays.groupBy(F.col("holiday_date").alias("date_id")).agg(
        F.min("holiday_name").alias("holiday_id")
    )
    is_workday = (F.weekday("date_id") < 5) & F.col("holiday_id").isNull()
    return df.join(holidays_by_date, "date_id", "left").withColumns(
        {
            "week_id": F.weekofyear("date_id"),
            "week_day": F.weekday("date_id") + 1,
            "day": F.dayofmonth("date_id"),
            "month": F.month("date_id"),
            "quarter": F.quarter("date_id"),
            "year": F.year("date_id"),
            "is_workday": is_workday.cast("int"),
        }
    )


def write_calendar_file(holidays: DataFrame, days: Days, folder: Folder) -> None:
    """Write the calendar for the date range as TSV, which can be edited by hand before loading."""
    dates = days.frame(holidays.sparkSession, "date_id")
    write_delimited(
        conform_to_schema(with_calendar_columns(dates, holidays), CALENDAR_COLUMNS),
        folder,
    )


def load_calendar(warehouse: Warehouse, folder: Folder) -> None:
    """Overwrite the calendar table from the file, or raise if any line is malformed."""
    dates = read_delimited(folder, CALENDAR_COLUMNS)
    if not dates.filter("malformed").isEmpty():
        raise ValueError(f"the calendar in {folder.path} has malformed lines")
    table_dir = warehouse.folder / CALENDAR_TABLE
    dates.drop("malformed").write.save(
        table_dir.path, warehouse.file_format, "overwrite"
    )


def read_calendar(warehouse: Warehouse) -> DataFrame:
    table_dir = warehouse.folder / CALENDAR_TABLE
    return warehouse.spark.read.load(
        table_dir.path, warehouse.file_format, CALENDAR_COLUMNS
    )
