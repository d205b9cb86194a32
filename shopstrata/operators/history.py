"""Operators for type 2 slowly changing dimensions (SCD2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.days import OPEN_END_DATE


def with_end_dates(versions: DataFrame, key: str) -> DataFrame:
    """Set end_date to the day before the key's next start_date, leaving the latest version open.

    The input has one row per key and start_date, so a window holds at most one row per day.
    """
    next_start = F.lead("start_date").over(
        Window.partitionBy(key).orderBy("start_date")
    )
    return versions.withColumn(
        "end_date", F.coalesce(F.date_sub(next_start, 1), F.lit(OPEN_END_DATE))
    )


def merge_versions(open_versions: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Apply `updates` and return the newly closed versions along with all open versions."""
    return with_end_dates(
        open_versions.select(*updates.columns).unionByName(updates), key
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, *columns: str
) -> DataFrame:
    """Left join `columns` from the version whose id matches `key`, as of each row's `date_col`."""
    history = versions.select(
        F.col("id").alias("version_of"), "start_date", "end_date", *columns
    )
    join_condition = (F.col(key) == F.col("version_of")) & F.col(date_col).between(
        F.col("start_date"), F.col("end_date")
    )
    return df.join(history, join_condition, "left").drop(
        "version_of", "start_date", "end_date"
    )
