"""Deduplicate to one row per key.

Spark pushes the row_number limit into each task before the shuffle. Each task therefore emits at
most one row per key, and a heavily skewed key costs no more than any other. Null keys are grouped
together. Sorting is fastest with the highest-cardinality key first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_earliest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` ascending with nulls last."""
    return _get_first_by_key(
        df, keys, [F.asc_nulls_last(column) for column in order_by]
    )


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` descending with nulls last."""
    return _get_first_by_key(
        df, keys, [F.desc_nulls_last(column) for column in order_by]
    )


def _get_first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("place_in_key", row_number)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )
