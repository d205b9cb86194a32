"""Cart, favourite and coupon usage facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.functions.times import extract_date
from shopstrata.sources import events
from shopstrata.tables import DayTable, EventTable
from shopstrata.warehouse import Warehouse


@EventTable.declare(
    "dwd_cart_add",
    "id string, user_id string, sku_id string, date_id date, create_time string, sku_num bigint",
)
def cart_adds(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build add-to-cart facts from inserts. Quantity increases on existing rows are excluded."""
    cart_inserts = events.CART_ADDED.read(warehouse.raw, days)
    return cart_inserts.withColumns(
        {"date_id": extract_date("create_time"), "landed_on": F.col("dt")}
    )


@DayTable.declare(
    "dwd_cart_snapshot",
    "dt date, id string, user_id string, sku_id string, sku_name string, sku_num bigint",
    row_by_row=True,
)
def cart_snapshots(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build end-of-day snapshots of cart items that have not been ordered."""
    return warehouse.raw.snapshot("cart_info", days).filter("is_ordered = '0'")


@DayTable.declare(
    "dwd_coupon_used",
    """dt date, id string, coupon_id string, user_id string, order_id string, date_id date,
    payment_time string""",
    row_by_row=True,
)
def coupon_uses(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return updates to a coupon's used_time by ingestion date, including updates to null."""
    usage_events = events.COUPON_USED.read(warehouse.raw, days)
    return usage_events.withColumns(
        {"date_id": extract_date("used_time"), "payment_time": F.col("used_time")}
    )


@DayTable.declare(
    "dwd_favor_add",
    "dt date, id string, user_id string, sku_id string, date_id date, create_time string",
    row_by_row=True,
)
def favor_adds(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return new favourites by ingestion date, including those cancelled later."""
    return events.FAVOR_ADDED.read(warehouse.raw, days).withColumn(
        "date_id", extract_date("create_time")
    )
