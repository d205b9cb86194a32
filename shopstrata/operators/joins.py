"""Joins that tolerate key skew on either side.

Spark splits skewed partitions on both sides of an inner join, but only on the left of a left join.
The right side is therefore padded with a null row per missing key and inner joined. Its duplicate
rows, such as a message resent millions of times, are aggregated into counts before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.unions import union_by_name

# Maximum copies per chunk when replicating a row. Chunks are distributed across tasks.
ROWS_PER_PART = 100_000

JoinSide = tuple[DataFrame, list[str]]


def left_join_all(
    rows: DataFrame, right_sides: Sequence[JoinSide], rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Left join each right side on its keys, which must exist in `rows`. Null keys never match."""
    joined = rows.withColumn("copies", F.lit(1))
    for right_df, keys in right_sides:
        key_aliases = {key: f"offered_{key}" for key in keys}
        right_counts = _count_side_rows(rows, right_df, keys).withColumnsRenamed(
            key_aliases
        )
        joined = (
            joined.join(
                right_counts,
                F.expr(" AND ".join(map(" <=> ".join, key_aliases.items()))),
            )
            .withColumn("copies", F.expr("copies * greatest(offered_copies, 1)"))
            .drop("offered_copies", *key_aliases.values())
        )
    return _replicate_rows(joined, rows_per_part)


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys_df` on all its columns. Null keys never match."""
    # Spark won't split a skewed join that reuses an aggregation's shuffle, so use a separate key.
    join_key = F.struct(*keys_df.columns)
    distinct_keys = keys_df.dropna().distinct().select(join_key.alias("sought"))
    return rows.join(distinct_keys, join_key == F.col("sought"), "left_semi")


def _count_side_rows(
    rows: DataFrame, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Count each distinct row of `right_df`, adding a null row for each unmatched key in `rows`."""
    flagged = right_df.dropna(subset=keys).withColumn("present", F.lit(True))
    counts = (
        union_by_name([flagged, rows.select(*keys)])
        .groupingSets([right_df.columns, keys], *right_df.columns)
        .agg(
            F.count("present").alias("offered_copies"),
            (F.grouping_id() > 0).alias("whole_key"),
        )
    )
    return counts.filter("whole_key = (offered_copies = 0)").drop("whole_key")


def _replicate_rows(rows: DataFrame, rows_per_part: int) -> DataFrame:
    """Replicate each row `copies` times, in chunks distributed across all partitions."""
    chunk_offsets = F.expr(f"sequence(0, copies - 1, {rows_per_part})")
    copy_indices = F.expr(
        f"sequence(1, least(copies - copies_before, {rows_per_part}))"
    )
    # Set the partition count explicitly, or AQE would coalesce partitions that still look small.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("copies_before", F.explode(chunk_offsets))
        .repartition(num_partitions)
        .withColumn("copy", F.explode(copy_indices))
        .drop("copies", "copies_before", "copy")
    )
