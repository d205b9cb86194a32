"""Order line facts, payment facts and the accumulating snapshot of the order lifecycle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.days import OPEN_END_DATE, Days
from shopstrata.functions.numbers import MONEY_TYPE
from shopstrata.functions.times import extract_date
from shopstrata.operators.joins import left_join_all
from shopstrata.operators.lookups import decode
from shopstrata.operators.milestones import first_landed_event, build_event_timelines
from shopstrata.operators.unions import union_by_name
from shopstrata.sources import codes, events
from shopstrata.sources.raw import RawTables
from shopstrata.tables import PreviousState, StatefulTable, EventTable
from shopstrata.warehouse import Warehouse

_LINE_ID_COLUMNS = """id string, order_id string, user_id string, sku_id string, province_id string,
    activity_id string, activity_rule_id string, coupon_id string"""
_LINE_AMOUNT_COLUMNS = """sku_num bigint, split_original_amount decimal(16,2),
    split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2)"""

# Maps order flow columns to their source fields in the order insert record.
_ORDER_DETAILS = {
    "user_id": "user_id",
    "province_id": "province_id",
    "order_time": "create_time",
    "order_original_amount": "original_total_amount",
    "order_activity_amount": "activity_reduce_amount",
    "order_coupon_amount": "coupon_reduce_amount",
    "order_total_amount": "total_amount",
}


def line_amounts() -> dict[str, Column]:
    """Return expressions for a line's gross amount and two discounts; null discounts become 0."""
    return {
        "split_original_amount": (F.col("sku_num") * F.col("order_price")).try_cast(
            MONEY_TYPE
        ),
        "split_activity_amount": F.coalesce("split_activity_amount", F.lit(0)),
        "split_coupon_amount": F.coalesce("split_coupon_amount", F.lit(0)),
    }


@EventTable.declare(
    "dwd_order_detail",
    f"""{_LINE_ID_COLUMNS}, date_id date, create_time string, {_LINE_AMOUNT_COLUMNS},
    split_total_amount decimal(16,2)""",
)
def order_lines(warehouse: Warehouse, days: Days) -> DataFrame:
    """Join order lines to the orders, activity links and coupon links ingested on the same date.

    Inputs are not deduplicated: a duplicate on any side of a join duplicates the line.
    """
    raw = warehouse.raw
    lines = events.LINE_ORDERED.read(raw, days).withColumns(line_amounts())
    orders = events.ORDER_PLACED.read(raw, days).selectExpr(
        "dt", "id AS order_id", "user_id", "province_id"
    )
    activity_links = events.ACTIVITY_APPLIED.read(raw, days).selectExpr(
        "dt", "order_detail_id AS id", "activity_id", "activity_rule_id"
    )
    coupon_links = events.COUPON_APPLIED.read(raw, days).selectExpr(
        "dt", "order_detail_id AS id", "coupon_id"
    )
    join_specs = [
        (orders, ["order_id", "dt"]),
        (activity_links, ["id", "dt"]),
        (coupon_links, ["id", "dt"]),
    ]
    return left_join_all(lines, join_specs).withColumns(
        {"date_id": extract_date("create_time"), "landed_on": F.col("dt")}
    )


def read_lines_by_order_date(warehouse: Warehouse, days: Days) -> DataFrame:
    """Read lines ordered in the date range, including late arrivals, with dt as the order date."""
    lines = warehouse.read(order_lines, days).filter("date_id IS NOT NULL")
    return lines.withColumn("dt", F.col("date_id"))


@EventTable.declare(
    "dwd_pay_detail",
    f"""{_LINE_ID_COLUMNS}, payment_type_code string, payment_type_name string, date_id date,
    callback_time string, {_LINE_AMOUNT_COLUMNS}, split_payment_amount decimal(16,2)""",
)
def paid_lines(warehouse: Warehouse, days: Days) -> DataFrame:
    """Join each successful payment to the order lines created and ingested on its ingestion date.

    An unmatched payment, such as one made after midnight, yields one row with null line columns.
    """
    payments = events.PAID.read(warehouse.raw, days).selectExpr(
        "dt",
        "order_id AS pays_for",
        "payment_type AS payment_type_code",
        "callback_time",
    )
    code_lookup = warehouse.raw.snapshot("base_dic", days)
    payments = decode(
        payments,
        code_lookup,
        codes.PAYMENT_TYPES,
        "payment_type_code",
        "payment_type_name",
    )
    lines = warehouse.read(order_lines, days).filter("landed_on = date_id")
    keyed_lines = lines.withColumns(
        {"pays_for": F.col("order_id"), "dt": F.col("date_id")}
    )
    return left_join_all(payments, [(keyed_lines, ["pays_for", "dt"])]).withColumns(
        {
            "date_id": extract_date("callback_time"),
            "landed_on": F.col("dt"),
            "split_payment_amount": F.col("split_total_amount"),
        }
    )


@StatefulTable.declare(
    "dwd_trade_flow",
    """order_id string, user_id string, province_id string, order_date_id date, order_time string,
    payment_date_id date, payment_time string, finish_date_id date, finish_time string,
    order_original_amount decimal(16,2), order_activity_amount decimal(16,2),
    order_coupon_amount decimal(16,2), order_total_amount decimal(16,2),
    payment_amount decimal(16,2), dt date""",
    internal="placed_on date, paid_on date, finished_on date",
    searched_by=("payment_date_id",),
)
def order_flow(
    warehouse: Warehouse, days: Days, previous_state: PreviousState
) -> DataFrame:
    """Build a row per order with its first payment and completion, partitioned by completion date.

    A milestone counts only if it is ingested while the order is open, so daily and multi-day merges
    produce the same rows. The internal columns hold the milestones' ingestion dates.
    """
    existing = _extract_existing_milestones(previous_state.open)
    incoming = _read_new_milestones(warehouse.raw, days)
    orders = build_event_timelines(
        {name: union_by_name([incoming[name], existing[name]]) for name in incoming},
        "order_id",
    )
    placed_on = F.col("placed.dt")
    finished_on = F.col("finished.dt")
    order_milestones = (
        # A redelivered insert must not reopen a completed order.
        orders.join(
            _select_ids_in_range(previous_state.closed, incoming["placed"]),
            "order_id",
            "left_anti",
        )
        .withColumn("placed", F.array_min("placed"))
        .filter("placed IS NOT NULL")
        .withColumn("finished", first_landed_event("finished", placed_on))
        .withColumn("paid", first_landed_event("paid", placed_on, finished_on))
    )
    return order_milestones.select(
        "order_id",
        *(f"placed.{column}" for column in _ORDER_DETAILS),
        "paid.payment_time",
        "paid.payment_amount",
        "finished.finish_time",
        *(F.col(f"{name}.dt").alias(f"{name}_on") for name in incoming),
        extract_date("placed.order_time").alias("order_date_id"),
        extract_date("paid.payment_time").alias("payment_date_id"),
        extract_date("finished.finish_time").alias("finish_date_id"),
        F.coalesce(extract_date("finished.finish_time"), F.lit(OPEN_END_DATE)).alias(
            "dt"
        ),
    )


def _select_ids_in_range(orders: DataFrame, incoming_orders: DataFrame) -> DataFrame:
    """Select the ids in `orders` between the minimum and maximum id in `incoming_orders`.

    Ids mostly increase over time, so file statistics let the scan skip much of a long history. A
    redelivered old id, or a rollover to more digits, widens the range for that day.
    """
    min_id, max_id = (
        incoming_orders.select(agg_fn("order_id")).scalar() for agg_fn in (F.min, F.max)
    )
    return orders.filter(F.col("order_id").between(min_id, max_id)).select("order_id")


def _read_new_milestones(raw: RawTables, days: Days) -> dict[str, DataFrame]:
    ordering_columns = ("dt", "ts", "seq")
    select_exprs = [f"{field} AS {column}" for column, field in _ORDER_DETAILS.items()]
    payments = events.PAID.read(raw, days).filter("callback_time IS NOT NULL")
    completions = events.STATUS_LOGGED.read(raw, days).filter(
        (F.col("order_status") == codes.ORDER_FINISHED)
        & F.col("create_time").isNotNull()
    )
    orders = events.ORDER_PLACED.read(raw, days)
    return {
        "placed": orders.selectExpr("id AS order_id", *ordering_columns, *select_exprs),
        "paid": payments.selectExpr(
            "order_id",
            *ordering_columns,
            "callback_time AS payment_time",
            "total_amount AS payment_amount",
        ),
        "finished": completions.selectExpr(
            "order_id", *ordering_columns, "create_time AS finish_time"
        ),
    }


def _extract_existing_milestones(orders: DataFrame) -> dict[str, DataFrame]:
    """Reconstruct milestone events from stored order rows."""
    columns_by_milestone = {
        "placed": list(_ORDER_DETAILS),
        "paid": ["payment_time", "payment_amount"],
        "finished": ["finish_time"],
    }
    return {
        name: orders.selectExpr("order_id", f"{name}_on AS dt", *columns).filter(
            "dt IS NOT NULL"
        )
        for name, columns in columns_by_milestone.items()
    }
