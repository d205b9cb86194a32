"""Daily summaries. Facts are aggregated before dimension lookups to reduce the rows joined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.dimensions.places import (
    PROVINCE_LABEL_COLUMNS,
    PROVINCE_LABELS,
    provinces,
)
from shopstrata.dimensions.products import SKU_LABEL_COLUMNS, SKU_LABELS, get_sku_labels
from shopstrata.dimensions.promotions import coupons
from shopstrata.facts.interactions import cart_adds, coupon_uses, favor_adds
from shopstrata.facts.orders import read_lines_by_order_date, paid_lines
from shopstrata.facts.traffic import page_views
from shopstrata.operators.lookups import lookup
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse

# Maps each amount metric in the order summaries to the order line column it sums.
ORDER_AMOUNTS = {
    "order_original_amount": "split_original_amount",
    "activity_reduce_amount": "split_activity_amount",
    "coupon_reduce_amount": "split_coupon_amount",
    "order_total_amount": "split_total_amount",
}

_DEVICE = ("mid_id", "brand", "model", "operate_system")
_DEVICE_COLUMNS = ", ".join(f"{column} string" for column in _DEVICE)


def order_amount_columns(period: str) -> str:
    return ", ".join(f"{amount}_{period} decimal(16,2)" for amount in ORDER_AMOUNTS)


@DayTable.declare(
    "dws_user_sku_order_1d",
    f"""dt date, user_id string, sku_id string, {SKU_LABEL_COLUMNS}, order_count_1d bigint,
    order_num_1d bigint, {order_amount_columns("1d")}""",
)
def user_sku_orders(warehouse: Warehouse, days: Days) -> DataFrame:
    """Aggregate orders by user and SKU. Here order_count_1d counts order lines, not orders.

    A SKU missing from that day's dimension snapshot keeps its row, with a null sku_id.
    """
    totals_df = (
        read_lines_by_order_date(warehouse, days)
        .groupBy("dt", "user_id", F.col("sku_id").alias("ordered_sku"))
        .agg(
            F.count("*").alias("order_count_1d"),
            F.sum("sku_num").alias("order_num_1d"),
            *_sum_order_amounts(),
        )
    )
    return lookup(
        totals_df,
        get_sku_labels(warehouse, days),
        "ordered_sku",
        *SKU_LABELS,
        sku_id="id",
    )


@DayTable.declare(
    "dws_user_order_1d",
    f"""dt date, user_id string, order_count_1d bigint, order_num_1d bigint,
    {order_amount_columns("1d")}""",
)
def user_orders(warehouse: Warehouse, days: Days) -> DataFrame:
    """Aggregate distinct orders, units and amounts by user."""
    return (
        read_lines_by_order_date(warehouse, days)
        .groupBy("dt", "user_id")
        .agg(
            F.count_distinct("order_id").alias("order_count_1d"),
            F.sum("sku_num").alias("order_num_1d"),
            *_sum_order_amounts(),
        )
    )


@DayTable.declare(
    "dws_province_order_1d",
    f"""dt date, province_id string, {PROVINCE_LABEL_COLUMNS}, order_count_1d bigint,
    {order_amount_columns("1d")}""",
)
def province_orders(warehouse: Warehouse, days: Days) -> DataFrame:
    """Aggregate distinct orders and amounts by province."""
    totals_df = (
        read_lines_by_order_date(warehouse, days)
        .groupBy("dt", "province_id")
        .agg(
            F.count_distinct("order_id").alias("order_count_1d"), *_sum_order_amounts()
        )
    )
    return lookup(
        totals_df, warehouse.read(provinces, days), "province_id", *PROVINCE_LABELS
    )


@DayTable.declare(
    "dws_user_cart_add_1d",
    "dt date, user_id string, cart_add_count_1d bigint, cart_add_num_1d bigint",
)
def user_cart_adds(warehouse: Warehouse, days: Days) -> DataFrame:
    """Aggregate add-to-cart events and units by user."""
    return aggregate_cart_adds(warehouse.read(cart_adds, days))


def aggregate_cart_adds(cart_adds_df: DataFrame) -> DataFrame:
    """Count the given add-to-cart events and sum their units by day and user."""
    return (
        cart_adds_df.filter("date_id IS NOT NULL")
        .groupBy(F.col("date_id").alias("dt"), "user_id")
        .agg(
            F.count("*").alias("cart_add_count_1d"),
            F.sum("sku_num").alias("cart_add_num_1d"),
        )
    )


@DayTable.declare(
    "dws_user_payment_1d",
    """dt date, user_id string, payment_count_1d bigint, payment_num_1d bigint,
    payment_amount_1d decimal(16,2)""",
)
def user_payments(warehouse: Warehouse, days: Days) -> DataFrame:
    """Aggregate paid orders, units and amounts by user.

    Payments without order lines are grouped under a null user_id.
    """
    return (
        warehouse.read(paid_lines, days)
        .filter("date_id IS NOT NULL")
        .groupBy(F.col("date_id").alias("dt"), "user_id")
        .agg(
            F.count_distinct("order_id").alias("payment_count_1d"),
            F.sum("sku_num").alias("payment_num_1d"),
            F.sum("split_payment_amount").alias("payment_amount_1d"),
        )
    )


@DayTable.declare(
    "dws_user_coupon_used_1d",
    """dt date, user_id string, coupon_id string, coupon_name string, coupon_type_code string,
    coupon_type_name string, benefit_rule string, used_count_1d bigint""",
)
def user_coupon_uses(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count coupon uses by user and coupon, and join the coupon attributes."""
    counts_df = (
        warehouse.read(coupon_uses, days)
        .groupBy("dt", "user_id", "coupon_id")
        .agg(F.count("*").alias("used_count_1d"))
    )
    coupon_columns = (
        "coupon_name",
        "coupon_type_code",
        "coupon_type_name",
        "benefit_rule",
    )
    return lookup(
        counts_df, warehouse.read(coupons, days), "coupon_id", *coupon_columns
    )


@DayTable.declare(
    "dws_sku_favor_add_1d",
    f"dt date, sku_id string, {SKU_LABEL_COLUMNS}, favor_add_count_1d bigint",
)
def sku_favor_adds(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count new favourites by SKU."""
    counts_df = (
        warehouse.read(favor_adds, days)
        .groupBy("dt", "sku_id")
        .agg(F.count("*").alias("favor_add_count_1d"))
    )
    return lookup(counts_df, get_sku_labels(warehouse, days), "sku_id", *SKU_LABELS)


@DayTable.declare(
    "dws_session_page_view_1d",
    f"""dt date, session_id string, {_DEVICE_COLUMNS}, version_code string, channel string,
    during_time_1d bigint, page_count_1d bigint""",
)
def sessions(warehouse: Warehouse, days: Days) -> DataFrame:
    """Aggregate dwell time (ms) and page views by session, device, app version and channel."""
    return (
        warehouse.read(page_views, days)
        .groupBy("dt", "session_id", *_DEVICE, "version_code", "channel")
        .agg(
            F.sum("during_time").alias("during_time_1d"),
            F.count("*").alias("page_count_1d"),
        )
    )


@DayTable.declare(
    "dws_visitor_page_view_1d",
    f"dt date, {_DEVICE_COLUMNS}, page_id string, during_time_1d bigint, view_count_1d bigint",
)
def visitor_pages(warehouse: Warehouse, days: Days) -> DataFrame:
    """Aggregate dwell time (ms) and page views by device and page."""
    return (
        warehouse.read(page_views, days)
        .groupBy("dt", *_DEVICE, "page_id")
        .agg(
            F.sum("during_time").alias("during_time_1d"),
            F.count("*").alias("view_count_1d"),
        )
    )


def _sum_order_amounts() -> list[Column]:
    return [
        F.sum(column).alias(f"{amount}_1d") for amount, column in ORDER_AMOUNTS.items()
    ]
