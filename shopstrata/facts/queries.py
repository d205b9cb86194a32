"""Standalone queries that build each fact table from a data directory, for all ingestion dates."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.facts import after_sale, interactions, orders, traffic
from shopstrata.standalone import (
    HISTORY,
    build_single_table,
    build_and_union_tables,
    build_stateful_table,
)


def dwd_cart_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build add-to-cart facts by event date."""
    return build_single_table(spark, data_dir, interactions.cart_adds)


def dwd_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order line facts with buyer, province, activity and coupon."""
    return build_single_table(spark, data_dir, orders.order_lines)


def dwd_pay_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build payment facts by joining successful payments to their same-day order lines."""
    return build_single_table(spark, data_dir, orders.paid_lines)


def dwd_trade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order accumulating snapshot, merging the last day into the stored open orders."""
    return build_stateful_table(spark, data_dir, orders.order_flow, HISTORY.last)


def dwd_cart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day cart snapshots."""
    return build_single_table(spark, data_dir, interactions.cart_snapshots)


def dwd_coupon_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build coupon usage facts."""
    return build_single_table(spark, data_dir, interactions.coupon_uses)


def dwd_favor_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build add-to-favourites facts."""
    return build_single_table(spark, data_dir, interactions.favor_adds)


def dwd_after_sale_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union reviews, refund requests and refund payments; `fact` identifies the source."""
    tables = {
        "comment": after_sale.comments,
        "refund_request": after_sale.refund_requests,
        "refund_paid": after_sale.refund_payments,
    }
    return build_and_union_tables(spark, data_dir, tables, "fact")


def dwd_user_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build registration facts with channel, province and device from register page views."""
    return build_single_table(spark, data_dir, traffic.registrations)


def dwd_user_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build login facts from the first signed-in page view per session and day."""
    return build_single_table(spark, data_dir, traffic.logins)


def dwd_page_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page view facts by flattening the behaviour log."""
    return build_single_table(spark, data_dir, traffic.page_views)


def dwd_log_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user action in the log."""
    return build_single_table(spark, data_dir, traffic.actions)


def dwd_log_displays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product impression in the log."""
    return build_single_table(spark, data_dir, traffic.displays)


def dwd_starts_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union app starts and client errors; `fact` identifies the source."""
    tables = {"start": traffic.app_starts, "error": traffic.client_errors}
    return build_and_union_tables(spark, data_dir, tables, "fact")
