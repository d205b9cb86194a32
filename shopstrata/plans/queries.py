"""Entry points that build full layers or pipelines from a data directory and return metrics."""

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopstrata.days import ALL_DAYS, ONE_DAY, OPEN_END_DATE, Days
from shopstrata.dimensions import coupons, provinces, skus, user_history
from shopstrata.facts.interactions import cart_adds, coupon_uses, favor_adds
from shopstrata.facts.orders import order_flow, order_lines, paid_lines
from shopstrata.facts.traffic import page_views
from shopstrata.operators.unions import union_by_name
from shopstrata.plans import layers
from shopstrata.plans.inventory import count_state_rows, compute_control_totals
from shopstrata.plans.runs import ReportsCancelled, backfill, run_day
from shopstrata.plans.shortcuts import store_report_inputs, bootstrap_from_history
from shopstrata.standalone import (
    HISTORY,
    NEXT_DAY,
    REPORT_DAY,
    open_archive,
    create_scratch_warehouse,
)
from shopstrata.summaries.daily import province_orders, user_sku_orders
from shopstrata.summaries.to_date import user_login_totals


def build_dimension_layer(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build the day's dimensions and count snapshot rows and open and newly closed SCD2 rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, layers.DIMENSIONS.tables)
    warehouse.build([user_history], Days(last=day - ONE_DAY))
    layers.DIMENSIONS.build(warehouse, Days.only(day))
    snapshot_tables = [
        table for table in layers.DIMENSIONS.tables if table is not user_history
    ]
    count_dfs = [
        compute_control_totals(warehouse, snapshot_tables, Days.only(day)),
        compute_control_totals(warehouse, [user_history], Days.only(OPEN_END_DATE)),
        compute_control_totals(warehouse, [user_history], Days.only(day - ONE_DAY)),
    ]
    return union_by_name(count_dfs).drop("control_total")


def build_fact_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten fact tables for all landing days and return their control totals."""
    warehouse = create_scratch_warehouse(spark, data_dir, layers.FACTS.tables)
    layers.FACTS.build(warehouse, ALL_DAYS)
    return compute_control_totals(warehouse, layers.FACTS.tables)


def build_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine daily summaries for all days from stored inputs and return control totals."""
    inputs = (
        order_lines,
        cart_adds,
        page_views,
        skus,
        coupon_uses,
        favor_adds,
        provinces,
        coupons,
    )
    summaries = layers.DAILY_SUMMARIES.tables
    warehouse = create_scratch_warehouse(
        spark, data_dir, (*inputs, paid_lines, *summaries)
    )
    warehouse.build(inputs, ALL_DAYS)
    warehouse.build([paid_lines], ALL_DAYS)
    layers.DAILY_SUMMARIES.build(warehouse, ALL_DAYS)
    return compute_control_totals(warehouse, summaries)


def build_rolling_summaries(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build the day's 7- and 30-day summaries from stored daily ones and return control totals."""
    inputs = (user_sku_orders, province_orders)
    summaries = layers.ROLLING_SUMMARIES.tables
    warehouse = create_scratch_warehouse(spark, data_dir, (*inputs, *summaries))
    warehouse.build(inputs, ALL_DAYS)
    layers.ROLLING_SUMMARIES.build(warehouse, Days.only(day))
    return compute_control_totals(warehouse, summaries, Days.only(day))


def build_to_date_summaries(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Build both to-date tables and return their control totals.

    Earlier days are built in one batch, then the last day is merged incrementally.
    """
    warehouse = create_scratch_warehouse(
        spark, data_dir, layers.TO_DATE_SUMMARIES.tables
    )
    if not days.is_single:
        layers.TO_DATE_SUMMARIES.build(warehouse, Days(days.first, days.last - ONE_DAY))
    layers.TO_DATE_SUMMARIES.build(warehouse, Days.only(days.last))
    return compute_control_totals(warehouse, layers.TO_DATE_SUMMARIES.tables, days)


def build_reports(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build the reports for the previous day and `day`, rerun `day` and return control totals."""
    days = Days.only(day).reaching_back(1)
    warehouse = create_scratch_warehouse(spark, data_dir, stored=None)
    store_report_inputs(warehouse, days)
    for report_day in (*days, day):
        layers.REPORTS.build(warehouse, Days.only(report_day))
    return compute_control_totals(warehouse, layers.REPORTS.tables, days)


def warehouse_backfill(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Backfill an empty warehouse and return the state tables' row counts after each day."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, (user_history, order_flow, user_login_totals)
    )
    backfill(warehouse, days)
    return count_state_rows(warehouse, days)
