"""Summarise a column's values as a few ranges, used for data skipping when scanning stored rows."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.times import (
    SECONDS_PER_HOUR,
    floor_to_multiple,
    nullify_invalid_epoch_seconds,
)

MOST_SPANS = 16

# Inclusive (min, max) bounds.
ValueRange = tuple[Any, Any]


def get_time_ranges(df: DataFrame, before: int, after: int) -> list[ValueRange]:
    """Return up to `MOST_SPANS` ranges covering every ts, padded by `before`/`after` seconds."""
    hour = floor_to_multiple(
        nullify_invalid_epoch_seconds(F.col("ts")), SECONDS_PER_HOUR
    )
    # Only one row per hour is collected, so the valid date range bounds the result size.
    buckets = sorted(
        row[1:] for row in df.groupBy(hour).agg(F.min("ts"), F.max("ts")).collect()
    )
    gap_order = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    splits = sorted({0, *gap_order[: MOST_SPANS - 1], len(buckets)})
    ranges = [
        (buckets[a][0], max(end for _, end in buckets[a:b]))
        for a, b in pairwise(splits)
    ]
    return [
        (max(low - before, -(2**63)), min(high + after, 2**63 - 1))
        for low, high in ranges
    ]


def get_min_max_range(df: DataFrame, column: str) -> list[ValueRange]:
    """Return `[(min, max)]` for the column, or an empty list if it has no non-null values."""
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    return [] if min_value is None else [(min_value, max_value)]


def in_ranges(column: str, ranges: Sequence[ValueRange]) -> Column:
    """Build a filter that matches any of the ranges and supports predicate pushdown."""
    return reduce(
        or_, (F.col(column).between(*bounds) for bounds in ranges), F.lit(False)
    )
