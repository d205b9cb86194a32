"""Ordered row numbering per group, including groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.session import materialize

ROWS_PER_WINDOW = 250_000


def number_steps(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    rows_per_window: int = ROWS_PER_WINDOW,
) -> DataFrame:
    """Add `step` (1-based row number within the group) and `next_value` (the next row's `value`).

    Small groups use a single window. Groups above `rows_per_window`, such as a crawler's session,
    are range-partitioned into slices of about that size. The result is exact in both cases, and
    null keys are grouped together.
    """
    keyed = rows.withColumn("group", F.struct(*keys))
    hot_key_counts = (
        rows.groupBy(*keys).count().filter(F.col("count") > rows_per_window)
    )
    hot_keys = materialize(
        hot_key_counts.select(F.struct(*keys).alias("group"), "count")
    )
    skewed_row_count = hot_keys.agg(F.sum("count")).first()[0]
    if skewed_row_count is None:
        return _number_in_windows(rows, keys, order, value)

    regular = _number_in_windows(
        keyed.join(hot_keys, "group", "left_anti"), keys, order, value
    )
    num_slices = skewed_row_count // rows_per_window + 1
    skewed = _number_in_slices(
        keyed.join(hot_keys, "group", "left_semi"), order, value, num_slices
    )
    return regular.unionByName(skewed.select(*regular.columns)).drop("group")


def _number_in_windows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    step = F.row_number().over(window).cast("bigint")
    return rows.withColumns({"step": step, "next_value": F.lead(value).over(window)})


def _number_in_slices(
    rows: DataFrame, order: Sequence[str], value: str, num_slices: int
) -> DataFrame:
    """Number rows per slice, then add slice offsets and fill `next_value` at slice boundaries."""
    # A unique ID lets identical rows be split across slices. IDs and range boundaries can change
    # if a task is rerun, so materialize both before anything depends on them.
    order = [*order, "serial"]
    with_ids = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
    partitioned = with_ids.repartitionByRange(num_slices, "group", *order)
    sliced = materialize(partitioned.withColumn("slice", F.spark_partition_id()))

    slice_stats = sliced.groupBy("group", "slice").agg(
        F.count("*").alias("size"), F.min_by(value, F.struct(*order)).alias("opening")
    )
    window = Window.partitionBy("group").orderBy("slice")
    slice_boundaries = slice_stats.withColumns(
        {
            "rows_before": F.sum("size").over(window) - F.col("size"),
            "next_opening": F.lead("opening").over(window),
        }
    )
    is_last_in_slice = F.col("step") == F.col("size")
    return (
        _number_in_windows(sliced, ["group", "slice"], order, value)
        .join(slice_boundaries, ["group", "slice"])
        .withColumns(
            {
                "step": F.col("step") + F.col("rows_before"),
                "next_value": F.when(is_last_in_slice, F.col("next_opening")).otherwise(
                    F.col("next_value")
                ),
            }
        )
    )
