"""Standalone queries that each build one summary table from a data directory.

Daily summaries cover all dates; rolling and to-date summaries cover a single report date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopstrata.days import ONE_DAY, Days
from shopstrata.standalone import (
    REPORT_DAY,
    build_single_table,
    create_scratch_warehouse,
)
from shopstrata.summaries import daily, rolling, to_date
from shopstrata.tables import Table


def dws_user_sku_order_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order line totals by user and SKU, with category and brand."""
    return build_single_table(spark, data_dir, daily.user_sku_orders)


def dws_user_order_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order totals by user."""
    return build_single_table(spark, data_dir, daily.user_orders)


def dws_user_cart_add_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily add-to-cart totals by user."""
    return build_single_table(spark, data_dir, daily.user_cart_adds)


def dws_user_payment_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily successful payment totals by user."""
    return build_single_table(spark, data_dir, daily.user_payments)


def dws_province_order_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order totals by province."""
    return build_single_table(spark, data_dir, daily.province_orders)


def dws_user_coupon_used_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily coupon usage counts by user and coupon."""
    return build_single_table(spark, data_dir, daily.user_coupon_uses)


def dws_sku_favor_add_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of new favourites by SKU."""
    return build_single_table(spark, data_dir, daily.sku_favor_adds)


def dws_session_page_view_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily dwell time and page views by session."""
    return build_single_table(spark, data_dir, daily.sessions)


def dws_visitor_page_view_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page views by device and page."""
    return build_single_table(spark, data_dir, daily.visitor_pages)


def dws_user_sku_order_nd(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return rolling 7- and 30-day order totals by user and SKU."""
    return build_single_table(
        spark, data_dir, rolling.recent_user_sku_orders, Days.only(day)
    )


def dws_province_order_nd(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return rolling 7- and 30-day order totals by province."""
    return build_single_table(
        spark, data_dir, rolling.recent_province_orders, Days.only(day)
    )


def dws_user_order_td(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return lifetime order totals by user, built incrementally from the previous day."""
    return _build_incremental_day(spark, data_dir, to_date.user_order_totals, day)


def dws_user_login_td(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return lifetime login totals by user, built incrementally from the previous day."""
    return _build_incremental_day(spark, data_dir, to_date.user_login_totals, day)


def _build_incremental_day(
    spark: SparkSession, data_dir: str, table: Table, day: date
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, [table])
    warehouse.build([table], Days.only(day - ONE_DAY))
    warehouse.build([table], Days.only(day))
    return warehouse.published(table, Days.only(day))
