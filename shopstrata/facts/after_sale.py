"""Review and refund facts. The three tables share a schema, so they can be unioned."""

from pyspark.sql import DataFrame

from shopstrata.days import Days
from shopstrata.operators.lookups import decode
from shopstrata.sources import codes, events
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse

AFTER_SALE_COLUMNS = """
    dt date, id string, user_id string, order_id string, sku_id string, event_time string,
    code string, code_name string, units bigint, amount decimal(16,2)
"""


@DayTable.declare("dwd_comment", AFTER_SALE_COLUMNS)
def comments(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build review facts; `code` holds the rating."""
    select_exprs = ["user_id", "appraise AS code", "NULL AS units", "NULL AS amount"]
    return _read_decoded_events(
        warehouse, days, events.COMMENTED, select_exprs, codes.APPRAISALS
    )


@DayTable.declare("dwd_refund_request", AFTER_SALE_COLUMNS)
def refund_requests(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build refund request facts; `code` holds the refund reason."""
    select_exprs = [
        "user_id",
        "refund_reason_type AS code",
        "refund_num AS units",
        "refund_amount AS amount",
    ]
    return _read_decoded_events(
        warehouse, days, events.REFUND_REQUESTED, select_exprs, codes.REFUND_REASONS
    )


@DayTable.declare("dwd_refund_paid", AFTER_SALE_COLUMNS)
def refund_payments(warehouse: Warehouse, days: Days) -> DataFrame:
    """Build refund payment facts; `code` holds the payment type."""
    select_exprs = [
        "NULL AS user_id",
        "payment_type AS code",
        "NULL AS units",
        "total_amount AS amount",
    ]
    return _read_decoded_events(
        warehouse, days, events.REFUNDED, select_exprs, codes.PAYMENT_TYPES
    )


def _read_decoded_events(
    warehouse: Warehouse,
    days: Days,
    event: events.Event,
    select_exprs: list[str],
    code_group: str,
) -> DataFrame:
    df = event.read(warehouse.raw, days).selectExpr(
        "dt",
        "id",
        "order_id",
        "sku_id",
        f"{event.time_field} AS event_time",
        *select_exprs,
    )
    return decode(
        df, warehouse.raw.snapshot("base_dic", days), code_group, "code", "code_name"
    )
