"""Visitor analyses: referrals, click-through rates, unique visitors and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, Days
from shopstrata.dimensions import promotion_channels, promotion_positions
from shopstrata.facts.traffic import displays, page_views
from shopstrata.functions.numbers import rounded_ratio, sum_or_zero
from shopstrata.operators.components import connected_components
from shopstrata.operators.lookups import lookup
from shopstrata.operators.periods import explode_periods, explode_report_days
from shopstrata.operators.unions import union_by_name
from shopstrata.session import materialize
from shopstrata.summaries.rolling import read_recent
from shopstrata.summaries.sketches import visitor_sketches
from shopstrata.warehouse import Warehouse


def aggregate_position_clicks(warehouse: Warehouse, days: Days = ALL_DAYS) -> DataFrame:
    """Aggregate daily impressions, clicks and click-through rate (%) per promotion position.

    Impressions are counted directly from the log to avoid storing one row per impression.
    """
    impressions = (
        displays.compute(warehouse, days)
        .filter("pos_id IS NOT NULL")
        .groupBy("dt", "pos_id")
        .agg(F.count("*").alias("display_count"))
    )
    clicks = (
        warehouse.read(page_views, days)
        .filter("from_pos_id IS NOT NULL")
        .groupBy("dt", F.col("from_pos_id").alias("pos_id"))
        .agg(
            F.count("*").alias("click_count"),
            F.count_distinct("mid_id").alias("click_visitor_count"),
        )
    )
    count_cols = ("display_count", "click_count", "click_visitor_count")
    label_cols = ("pos_location", "promotion_type")
    joined = impressions.join(clicks, ["dt", "pos_id"], "full").fillna(
        0, subset=list(count_cols)
    )
    click_rate = rounded_ratio(F.col("click_count"), F.col("display_count"), per=100)
    enriched = lookup(
        joined, warehouse.read(promotion_positions, days), "pos_id", *label_cols
    )
    return enriched.select(
        "dt", "pos_id", *label_cols, *count_cols, click_rate.alias("click_rate")
    )


def aggregate_referral_sessions(
    warehouse: Warehouse, days: Days = ALL_DAYS
) -> DataFrame:
    """Count daily sessions per referral channel, and how many reached a product or register page.

    Uses first-touch attribution: a session and all its views are credited to its first channel of
    the day. Views with a null session id are treated as one session, as in the summary tables.
    """
    goals = {
        "product_session_count": "good_detail",
        "register_session_count": "register",
    }
    referral = F.when(
        F.isnotnull("refer_id"), F.struct(F.isnull("ts"), "ts", "seq", "refer_id")
    )
    channel_stats = (
        warehouse.read(page_views, days)
        .groupBy("session_id", "dt")
        .agg(
            F.min(referral)["refer_id"].alias("refer_id"),
            F.count("*").alias("views"),
            *(
                F.bool_or(F.col("page_id") == page).alias(goal)
                for goal, page in goals.items()
            ),
        )
        .filter("refer_id IS NOT NULL")
        .groupBy("dt", "refer_id")
        .agg(
            F.count("*").alias("session_count"),
            F.sum("views").alias("view_count"),
            *(F.count_if(goal).alias(goal) for goal in goals),
        )
    )
    enriched = lookup(
        channel_stats,
        warehouse.read(promotion_channels, days),
        "refer_id",
        "refer_name",
    )
    return enriched.select(
        "dt", "refer_id", "refer_name", "session_count", "view_count", *goals
    )


def estimate_unique_visitors(warehouse: Warehouse, days: Days) -> DataFrame:
    """Sum views and estimate distinct devices per channel and period from the HLL sketch table."""
    recent_sketches = explode_report_days(
        read_recent(warehouse, visitor_sketches, days), days
    )
    return (
        explode_periods(recent_sketches)
        .filter("age < recent_days")
        .groupBy(
            "dt", F.col("recent_days").cast("bigint").alias("recent_days"), "channel"
        )
        .agg(
            F.sum("view_count").alias("view_count"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("uv_estimate"),
        )
    )


def resolve_device_identities(warehouse: Warehouse, days: Days = ALL_DAYS) -> DataFrame:
    """Map each device to its connected component of devices and accounts linked by logins.

    Each account is represented by its smallest device id, with one edge from each of its other
    devices. The graph therefore has only device nodes and at most one edge per device-account pair.
    """
    messages = warehouse.raw.log(days).selectExpr(
        "common.mid AS mid_id", "common.uid AS user_id"
    )
    device_users = materialize(messages.filter("mid_id IS NOT NULL").distinct())
    logins = device_users.filter("user_id IS NOT NULL")
    accounts = materialize(
        logins.groupBy("user_id").agg(F.min("mid_id").alias("anchor"))
    )
    edges = logins.join(accounts, "user_id").selectExpr(
        "mid_id AS left", "anchor AS right"
    )
    components = connected_components(edges).withColumnRenamed("node", "mid_id")

    anchor_devices = accounts.selectExpr("anchor AS mid_id", "1 AS accounts")
    devices = materialize(
        union_by_name([device_users.select("mid_id"), anchor_devices])
        .groupBy("mid_id")
        .agg(sum_or_zero("accounts").alias("accounts"))
        .join(components, "mid_id", "left")
        .withColumn("component", F.coalesce("component", "mid_id"))
    )
    component_stats = devices.groupBy("component").agg(
        F.min("mid_id").alias("visitor_id"),
        F.count("*").alias("device_count"),
        F.sum("accounts").alias("user_count"),
    )
    return devices.join(materialize(component_stats), "component").drop(
        "component", "accounts"
    )
