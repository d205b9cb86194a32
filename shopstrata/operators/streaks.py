"""Detect streaks of consecutive days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_streak_ends(active_days: DataFrame, key: str, length: int) -> DataFrame:
    """Return the key and dt of each row that completes a streak of `length` consecutive days.

    The input has one row per key and dt, so a window holds at most one row per day.
    """
    streak_start = F.lag("dt", length - 1).over(Window.partitionBy(key).orderBy("dt"))
    spans = active_days.select(key, "dt", F.datediff("dt", streak_start).alias("span"))
    return spans.filter(F.col("span") == length - 1).drop("span")
