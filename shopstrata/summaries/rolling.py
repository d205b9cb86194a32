"""Rolling 7- and 30-day totals, computed from the daily summaries.

Rows are grouped by their dimension attributes as of each day, so renaming a product or province
within the window produces two output rows.
"""

from pyspark.sql import DataFrame

from shopstrata.days import Days
from shopstrata.dimensions.places import PROVINCE_LABEL_COLUMNS, PROVINCE_LABELS
from shopstrata.dimensions.products import SKU_LABEL_COLUMNS, SKU_LABELS
from shopstrata.operators.periods import LONGEST_PERIOD, compute_rolling_totals
from shopstrata.summaries.daily import (
    ORDER_AMOUNTS,
    order_amount_columns,
    province_orders,
    user_sku_orders,
)
from shopstrata.tables import DayTable, Table
from shopstrata.warehouse import Warehouse


def read_recent(warehouse: Warehouse, table: Table, days: Days) -> DataFrame:
    """Read a daily summary with enough lookback to cover each report date's longest window."""
    return warehouse.read(table, days.reaching_back(LONGEST_PERIOD - 1))


@DayTable.declare(
    "dws_user_sku_order_nd",
    f"""dt date, user_id string, sku_id string, {SKU_LABEL_COLUMNS},
    order_count_7d bigint, order_num_7d bigint, {order_amount_columns("7d")},
    order_count_30d bigint, order_num_30d bigint, {order_amount_columns("30d")}""",
)
def recent_user_sku_orders(warehouse: Warehouse, days: Days) -> DataFrame:
    """Compute rolling order line counts, units and amounts by user and SKU."""
    return compute_rolling_totals(
        read_recent(warehouse, user_sku_orders, days),
        days,
        keys=["user_id", "sku_id", *SKU_LABELS],
        measures=["order_count", "order_num", *ORDER_AMOUNTS],
    )


@DayTable.declare(
    "dws_province_order_nd",
    f"""dt date, province_id string, {PROVINCE_LABEL_COLUMNS},
    order_count_7d bigint, {order_amount_columns("7d")},
    order_count_30d bigint, {order_amount_columns("30d")}""",
)
def recent_province_orders(warehouse: Warehouse, days: Days) -> DataFrame:
    """Compute rolling order counts and amounts by province."""
    return compute_rolling_totals(
        read_recent(warehouse, province_orders, days),
        days,
        keys=["province_id", *PROVINCE_LABELS],
        measures=["order_count", *ORDER_AMOUNTS],
    )
