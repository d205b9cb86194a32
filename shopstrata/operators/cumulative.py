"""Cumulative (to-date) aggregations."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.days import Days

Aggregators = Mapping[str, Callable[[str], Column]]


def compute_running_totals(
    df: DataFrame, days: Days, key: str, aggregators: Aggregators
) -> DataFrame:
    """Return end-of-day running totals per key for each day in range, from the key's first row on.

    `aggregators` maps each column to an aggregate function, such as `F.sum` or `F.min`. These can
    re-aggregate their own output, so an earlier day's totals are valid input and the same code
    handles both incremental daily loads and full backfills. Rows with null keys are dropped.
    """
    first_day, last_day = days.bounds()
    daily = (
        df.filter(F.col(key).isNotNull() & (F.col("dt") <= last_day))
        .groupBy(key, F.greatest("dt", F.lit(first_day)).alias("dt"))
        .agg(*(agg_fn(column).alias(column) for column, agg_fn in aggregators.items()))
    )
    if days.is_single:
        return daily
    window = Window.partitionBy(key).orderBy("dt")
    totals = daily.select(
        key,
        *(
            agg_fn(column).over(window).alias(column)
            for column, agg_fn in aggregators.items()
        ),
        F.col("dt").alias("since"),
        F.coalesce(F.date_sub(F.lead("dt").over(window), 1), F.lit(last_day)).alias(
            "until"
        ),
    )
    filled = totals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.datediff("until", "since")))
    )
    return filled.select(key, F.date_add("since", "age").alias("dt"), *aggregators)
