"""Reports on payments, provinces and coupons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.dimensions.places import PROVINCE_LABELS
from shopstrata.facts.orders import order_flow
from shopstrata.functions.numbers import truncated_ratio
from shopstrata.functions.times import seconds_between
from shopstrata.operators.periods import unpivot_periods, fill_missing_days
from shopstrata.summaries.daily import province_orders, user_coupon_uses
from shopstrata.summaries.rolling import recent_province_orders
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse


@DayTable.declare(
    "ads_order_to_pay_interval_avg", "dt date, order_to_pay_interval_avg bigint"
)
def time_to_pay(warehouse: Warehouse, days: Days) -> DataFrame:
    """Compute average order-to-payment seconds per payment date; null on days with no payments."""
    intervals_df = order_flow.search(warehouse, "payment_date_id", days).select(
        "payment_date_id", seconds_between("order_time", "payment_time").alias("wait")
    )
    averages_df = intervals_df.groupBy(F.col("payment_date_id").alias("dt")).agg(
        truncated_ratio(F.sum("wait"), F.count("wait")).alias(
            "order_to_pay_interval_avg"
        )
    )
    return fill_missing_days(averages_df, days)


@DayTable.declare(
    "ads_order_by_province",
    """dt date, recent_days bigint, province_id string, province_name string, area_code string,
    iso_code string, iso_code_3166_2 string, order_count bigint,
    order_total_amount decimal(16,2)""",
    key=(
        "recent_days",
        "province_id",
        "province_name",
        "area_code",
        "iso_code",
        "iso_code_3166_2",
    ),
)
def orders_by_province(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return order count and total amount per province and period."""
    daily_df = warehouse.read(province_orders, days)
    rolling_df = warehouse.read(recent_province_orders, days)
    keys = ["province_id", *PROVINCE_LABELS]
    measures = ["order_count", "order_total_amount"]
    metrics_df = unpivot_periods(daily_df, rolling_df, keys, measures)
    return metrics_df.withColumnRenamed("iso_3166_2", "iso_code_3166_2")


@DayTable.declare(
    "ads_coupon_stats",
    "dt date, coupon_id string, coupon_name string, used_count bigint, used_user_count bigint",
    key=("coupon_id",),
)
def coupon_usage(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count daily redemptions and users per coupon."""
    return (
        warehouse.read(user_coupon_uses, days)
        .groupBy("dt", "coupon_id", "coupon_name")
        .agg(
            F.sum("used_count_1d").alias("used_count"),
            F.count("*").alias("used_user_count"),
        )
    )
