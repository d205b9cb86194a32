"""Standalone entry points that build each report from a data directory for any date range."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.days import Days
from shopstrata.operators.periods import LONGEST_PERIOD
from shopstrata.reports import audience, trade, visits
from shopstrata.standalone import (
    HISTORY,
    REPORT_DAY,
    build_single_table,
    create_scratch_warehouse,
)
from shopstrata.summaries.daily import province_orders, user_sku_orders
from shopstrata.tables import Table

ONE_REPORT_DAY = Days.only(REPORT_DAY)


def ads_traffic_stats_by_channel(
    spark: SparkSession, data_dir: str, days: Days = ONE_REPORT_DAY
) -> DataFrame:
    """Return visitors, sessions, duration and bounce rate per channel over 1, 7 and 30 days."""
    return build_single_table(spark, data_dir, visits.traffic_by_channel, days)


def ads_page_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page transition counts by session step."""
    return build_single_table(spark, data_dir, visits.page_paths)


def ads_user_change(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Return daily counts of churned and reactivated users."""
    return build_single_table(spark, data_dir, audience.lost_and_returned_users, days)


def ads_user_retention(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Return retention for the new-user cohorts of the previous seven days."""
    return build_single_table(spark, data_dir, audience.retention, days)


def ads_user_stats(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Return new and active user counts over 1, 7 and 30 days."""
    return build_single_table(spark, data_dir, audience.new_and_active_users, days)


def ads_user_action(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Return the conversion funnel from home page to payment."""
    return build_single_table(spark, data_dir, audience.funnel, days)


def ads_new_order_user_stats(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Return first-time buyer counts over 1, 7 and 30 days."""
    return build_single_table(spark, data_dir, audience.first_time_buyers, days)


def ads_order_continuously_user_count(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Return the number of users who ordered on three consecutive days in a seven-day window."""
    return build_single_table(spark, data_dir, audience.three_day_buyers, days)


def ads_order_to_pay_interval_avg(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Return the average time from order to payment in seconds."""
    return build_single_table(spark, data_dir, trade.time_to_pay, days)


def ads_order_by_province(
    spark: SparkSession, data_dir: str, days: Days = ONE_REPORT_DAY
) -> DataFrame:
    """Return order count and total amount per province over 1, 7 and 30 days."""
    return _build_period_report(
        spark, data_dir, province_orders, trade.orders_by_province, days
    )


def ads_coupon_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily redemption and user counts per coupon."""
    return build_single_table(spark, data_dir, trade.coupon_usage)


def _build_period_report(
    spark: SparkSession, data_dir: str, summary: Table, report: Table, days: Days
) -> DataFrame:
    """Materialize the daily summary for the longest lookback window, then build the report."""
    warehouse = create_scratch_warehouse(spark, data_dir, [summary, report])
    warehouse.build_only(
        {summary: days.reaching_back(LONGEST_PERIOD - 1)}, {report: days}
    )
    return warehouse.published(report, days)
