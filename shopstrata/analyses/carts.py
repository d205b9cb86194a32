"""Reconcile the cart CDC feed with the cart snapshots to detect late and missing messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, OPEN_END_DATE, Days, collect_distinct_days
from shopstrata.sources.raw import RawTables

COMPARED_FIELDS = ("user_id", "sku_id", "sku_num", "is_ordered")


def find_cart_mismatches(raw: RawTables, days: Days = ALL_DAYS) -> DataFrame:
    """Return cart rows where a daily snapshot differs from the changes ingested up to that day."""
    snapshots = raw.snapshot("cart_info", days)
    snapshot_state = snapshots.select(
        "dt", "id", F.struct(*COMPARED_FIELDS).alias("copied")
    )
    snapshot_days = sorted(map(str, collect_distinct_days(snapshots)))
    replayed_state = _replay_changes(
        raw.changes("cart_info", Days(last=days.last)), snapshot_days
    )
    mismatch_type = (
        F.when(F.isnull("replayed"), "only_in_snapshot")
        .when(F.isnull("copied"), "only_in_changes")
        .otherwise("differs")
    )
    return (
        snapshot_state.join(replayed_state, ["id", "dt"], "full")
        .filter("NOT copied <=> replayed")
        .select(
            "dt",
            "id",
            mismatch_type.alias("problem"),
            F.col("copied.sku_num").alias("snapshot_sku_num"),
            F.col("replayed.sku_num").alias("replayed_sku_num"),
        )
    )


def _replay_changes(changes: DataFrame, snapshot_days: list[str]) -> DataFrame:
    """Reconstruct the cart rows as of each snapshot day, as dt, id and a `replayed` struct."""
    fields = F.struct(*(f"data.{field}" for field in COMPARED_FIELDS)).alias("fields")
    latest_daily_changes = (
        changes.filter("data.id IS NOT NULL")
        .groupBy(F.col("data.id").alias("id"), "dt")
        .agg(F.max(F.struct("ts", "seq", "type", fields)).alias("change"))
    )
    # One row per id and ingestion date. A late-arriving change may be older than the current state.
    cart_window = Window.partitionBy("id").orderBy("dt")
    states = latest_daily_changes.select(
        "id",
        F.max("change").over(cart_window).alias("state"),
        F.col("dt").alias("since"),
        F.coalesce(F.lead("dt").over(cart_window), F.lit(OPEN_END_DATE)).alias(
            "superseded"
        ),
    )
    effective_days = F.filter(
        F.lit(snapshot_days).cast("array<date>"),
        lambda day: (day >= F.col("since")) & (day < F.col("superseded")),
    )
    return states.filter("state.type != 'delete'").select(
        F.explode(effective_days).alias("dt"),
        "id",
        F.col("state.fields").alias("replayed"),
    )
