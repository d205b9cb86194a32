"""Shared helpers for document operators: reading, filtering by id and size-limited sampling."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.session import default_settings, materialize

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Number of 64-bit rows in the id filter bitmap, regardless of how many ids it holds.
BITMAP_ROWS = 2**20

# Without this, shuffle files stay on disk until the JVM garbage-collects the plan that wrote them.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in shared scratch storage and clean up its shuffle files immediately."""
    with default_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def select_clean_texts(docs_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, replacing null text and invalid UTF-8."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs_df.select(
        F.col("doc_id").cast("bigint"), text.alias("text"), *extra_cols
    )


def filter_by_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, using null-safe equality."""
    ids_df, bitmap_df = _build_id_filter(ids)
    candidates_df = docs_df.join(
        bitmap_df, _bit_is_set(docs_df, bitmap_df), "left_semi"
    )
    return candidates_df.join(
        ids_df, docs_df["doc_id"].eqNullSafe(ids_df["doc_id"]), "left_semi"
    )


def exclude_ids(docs_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids` (the complement of `filter_by_ids`)."""
    ids_df, bitmap_df = _build_id_filter(ids)
    candidates_df = docs_df.join(
        bitmap_df, _bit_is_set(docs_df, bitmap_df), "left_semi"
    )
    false_positives_df = candidates_df.join(
        ids_df, docs_df["doc_id"].eqNullSafe(ids_df["doc_id"]), "left_anti"
    )
    return docs_df.join(bitmap_df, _bit_is_set(docs_df, bitmap_df), "left_anti").union(
        false_positives_df
    )


def _build_id_filter(ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ids and a broadcast bitmap of their hashes.

    Prefiltering with the bitmap avoids shuffling documents that cannot match in the join.
    """
    ids_df = stored(ids.select("doc_id").distinct())
    row, bit = _bitmap_position(F.col("doc_id"))
    return ids_df, F.broadcast(
        ids_df.groupBy(row.alias("row")).agg(F.bit_or(bit).alias("bits"))
    )


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    id_hash = F.xxhash64(doc_id.cast("bigint"))
    shift = F.shiftrightunsigned(id_hash, 58).cast("int")
    return F.pmod(id_hash, BITMAP_ROWS), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), shift
    )


def _bit_is_set(docs_df: DataFrame, bitmap_df: DataFrame) -> Column:
    row, bit = _bitmap_position(docs_df["doc_id"])
    return (bitmap_df["row"] == row) & (bitmap_df["bits"].bitwiseAND(bit) != 0)


def hash_to_uniform(*keys: str | Column) -> Column:
    """Hash the keys to a uniform value between 0 and 1 that is deterministic across retries."""
    return F.xxhash64(*keys) / 2.0**64 + 0.5


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows by key hash, prefiltering to reduce each task's output."""
    fraction = (limit + 6 * math.sqrt(limit)) / max(df.count(), 1)
    return (
        df.filter(hash_to_uniform(key) <= fraction)
        .orderBy(hash_to_uniform(key))
        .limit(limit)
    )


def select_most_frequent(df: DataFrame, count: str, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest counts, using a histogram to avoid a sort."""
    level = F.floor(F.log2(count) * 16)
    histogram_df = df.groupBy(level.alias("level")).agg(F.count("*").alias("rows"))
    remaining = limit
    # Safe to collect: 64-bit counts produce at most 1,024 buckets.
    for bucket in sorted(histogram_df.collect(), reverse=True):
        remaining -= bucket.rows
        if remaining < 0:
            return df.filter(level > bucket.level)
    return df
