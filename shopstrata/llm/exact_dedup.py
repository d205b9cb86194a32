"""Exact deduplication that avoids shuffling heavily duplicated texts.

Misra-Gries summaries find the heavy-hitter digests. Their groups are counted exactly and broadcast,
so their duplicates are resolved map-side. All other digests are shuffled as usual.

Texts are duplicates if they are identical after collapsing each run of whitespace to one space.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.corpus import WHITESPACE_CHARS, stored
from shopstrata.operators.picks import get_earliest_by_key

MAX_COUNTERS = 1024

# Each initial summary covers ROWS_PER_SUMMARY consecutive rows. These are merged into
# MERGED_SUMMARIES intermediate summaries, and then into one.
ROWS_PER_SUMMARY = 2**16
MERGED_SUMMARIES = 512


def find_exact_duplicates(
    docs_df: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Each duplicate group keeps its smallest id, with nulls ordered last. Repeated rows each count
    towards the group size and get the same `kept` flag. At most `counters` groups are broadcast.
    """
    digests_df = _compute_digests(docs_df)
    heavy_hitters_df = F.broadcast(aggregate_heavy_hitter_groups(digests_df, counters))
    remaining_df = digests_df.join(heavy_hitters_df, "text_sha256", "left_anti")
    shuffled_df = remaining_df.join(
        _find_duplicate_groups(remaining_df), "text_sha256", "left"
    )
    return shuffled_df.union(
        digests_df.join(heavy_hitters_df, "text_sha256")
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs_df: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return one full row per distinct text, with the id that `find_exact_duplicates` keeps."""
    heavy_hitters_df = F.broadcast(
        aggregate_heavy_hitter_groups(_compute_digests(docs_df), counters)
    )
    df = docs_df.select(F.struct("*").alias("document"), "doc_id", _text_digest())
    is_duplicate = (df["text_sha256"] == heavy_hitters_df["text_sha256"]) & ~df[
        "doc_id"
    ].eqNullSafe(heavy_hitters_df["keep_id"])
    remaining_df = df.join(heavy_hitters_df, is_duplicate, "left_anti")
    return get_earliest_by_key(remaining_df, ["text_sha256"], ["doc_id"]).select(
        "document.*"
    )


def aggregate_heavy_hitter_groups(digests_df: DataFrame, counters: int) -> DataFrame:
    """Compute the exact `keep_id` and `group_size` of each heavy hitter's duplicate group."""
    heavy_hitters_df = F.broadcast(
        find_heavy_hitters(digests_df, "text_sha256", counters)
    )
    return _find_duplicate_groups(
        digests_df.join(heavy_hitters_df, "text_sha256", "left_semi")
    )


def find_heavy_hitters(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return at most `counters` values, including all found in over 1 / (counters + 1) of the rows.

    Summaries are merged as in Agarwal et al., "Mergeable summaries" (PODS 2012).
    """
    summary_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(ROWS_PER_SUMMARY)
    )
    summaries_df = _merge_summaries(
        df.select(column, summary_id.alias("summary"), F.lit(1).alias("count")),
        column,
        counters,
    )
    for num_summaries in (MERGED_SUMMARIES, 1):
        regrouped_df = summaries_df.withColumn(
            "summary", F.pmod(F.xxhash64("summary"), num_summaries)
        )
        summaries_df = _merge_summaries(regrouped_df, column, counters)
    return stored(summaries_df.select(column))


def _merge_summaries(counts_df: DataFrame, column: str, counters: int) -> DataFrame:
    """Sum counts per summary and value, subtract the (counters + 1)-th largest, keep those > 0."""
    totals_df = counts_df.groupBy("summary", column).agg(F.sum("count").alias("count"))
    summary_window = (
        Window.partitionBy("summary")
        .orderBy(F.desc("count"))
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    decrement = F.coalesce(
        F.nth_value("count", counters + 1).over(summary_window), F.lit(0)
    )
    return totals_df.withColumn("count", F.col("count") - decrement).filter("count > 0")


def _text_digest() -> Column:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # The pattern skips single spaces to avoid a needless replacement between most words.
    normalised_text = F.regexp_replace(
        text, rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    )
    return F.sha2(normalised_text, 256).alias("text_sha256")


def _compute_digests(docs_df: DataFrame) -> DataFrame:
    return stored(docs_df.select("doc_id", _text_digest()))


def _find_duplicate_groups(digests_df: DataFrame) -> DataFrame:
    """Return groups with more than one row, materialized so Spark can split or skip the join."""
    groups_df = digests_df.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return stored(groups_df.filter("group_size > 1"))
