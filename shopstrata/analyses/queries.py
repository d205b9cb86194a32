"""Standalone entry points that run each analysis on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopstrata.analyses import carts, chains, churn, health, orders, payments, visitors
from shopstrata.days import ALL_DAYS, Days
from shopstrata.operators.periods import LONGEST_PERIOD
from shopstrata.schemas import format_date_columns
from shopstrata.session import materialize
from shopstrata.standalone import HISTORY, open_archive, create_scratch_warehouse
from shopstrata.streaming.catalog import create_job
from shopstrata.streaming.jobs import running_together
from shopstrata.streaming.trade_windows import ProvinceOrderWindows
from shopstrata.summaries.daily import province_orders
from shopstrata.summaries.sketches import visitor_sketches

CHURN_CUTOFF = date(2026, 6, 13)


def pay_detail_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily payments matched to order lines with lookbacks of 0, 1 and 2 days."""
    return format_date_columns(
        payments.count_payment_matches_by_lookback(
            create_scratch_warehouse(spark, data_dir)
        )
    )


def approx_pay_interval_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time to pay per payment type."""
    return payments.compute_time_to_pay_percentiles(
        create_scratch_warehouse(spark, data_dir)
    )


def reconcile_live_with_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily orders per province between the streaming output and the batch summary."""
    archive = open_archive(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, [province_orders])
    streaming_job = create_job(
        ProvinceOrderWindows, warehouse.folder, archive, HISTORY.last
    )
    with running_together() as queries:
        queries.append(streaming_job.start(archive.change_stream()))
        warehouse.build([province_orders], ALL_DAYS)
    comparison = chains.compare_province_orders(
        streaming_job.read(), warehouse.read(province_orders)
    )
    return format_date_columns(comparison)


def orders_by_user_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily orders by the buyer's level and gender as of the order date."""
    return format_date_columns(
        orders.aggregate_orders_by_profile(create_scratch_warehouse(spark, data_dir))
    )


def orders_by_calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly orders, split into workdays and non-workdays."""
    holidays = open_archive(spark, data_dir).holidays()
    return format_date_columns(
        orders.aggregate_orders_by_week(
            create_scratch_warehouse(spark, data_dir), holidays
        )
    )


def activity_discount_stats(
    spark: SparkSession, data_dir: str, snapshot_date: date = HISTORY.last
) -> DataFrame:
    """Aggregate discounts per activity rule."""
    return orders.aggregate_activity_discounts(
        create_scratch_warehouse(spark, data_dir), snapshot_date
    )


def after_sale_stats_by_brand(
    spark: SparkSession, data_dir: str, snapshot_date: date = HISTORY.last
) -> DataFrame:
    """Aggregate sales, refunds and reviews by brand."""
    return orders.aggregate_after_sale_by_brand(
        create_scratch_warehouse(spark, data_dir), snapshot_date
    )


def promotion_position_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily impressions and clicks per promotion position."""
    return format_date_columns(
        visitors.aggregate_position_clicks(create_scratch_warehouse(spark, data_dir))
    )


def sessions_by_promotion_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions per referral channel, and how many reached each goal page."""
    return format_date_columns(
        visitors.aggregate_referral_sessions(create_scratch_warehouse(spark, data_dir))
    )


def approx_visitors_by_channel(
    spark: SparkSession, data_dir: str, days: Days = HISTORY
) -> DataFrame:
    """Estimate unique visitors per channel over 1, 7 and 30 days from stored daily HLL sketches."""
    warehouse = create_scratch_warehouse(spark, data_dir, [visitor_sketches])
    warehouse.build([visitor_sketches], days.reaching_back(LONGEST_PERIOD - 1))
    return format_date_columns(visitors.estimate_unique_visitors(warehouse, days))


def link_visitor_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each device to its connected component of devices and accounts linked by logins."""
    return visitors.resolve_device_identities(create_scratch_warehouse(spark, data_dir))


def reconcile_cart_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart rows that differ between the replayed CDC feed and a daily snapshot."""
    return format_date_columns(
        carts.find_cart_mismatches(open_archive(spark, data_dir))
    )


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's messages and duplicates by arrival delay in days."""
    archive = open_archive(spark, data_dir)
    return format_date_columns(
        health.compute_arrival_delays(archive.log(), archive.all_changes())
    )


def app_health_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily launches, load time and client errors per app version."""
    return format_date_columns(
        health.aggregate_health_by_version(open_archive(spark, data_dir))
    )


def predict_user_churn(
    spark: SparkSession, data_dir: str, cutoff: date = CHURN_CUTOFF
) -> DataFrame:
    """Train a model and predict each user's churn probability for the week after the cutoff."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    activity = materialize(churn.aggregate_daily_activity(warehouse, cutoff))
    model_folder = warehouse.folder / "churn_model"
    churn.train_churn_model(activity, cutoff, model_folder)
    return churn.score_churn(activity, cutoff, model_folder)
