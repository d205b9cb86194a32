"""Match counts and time-to-pay percentiles that supplement the payment fact and mean time to pay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, Days
from shopstrata.facts.orders import read_lines_by_order_date
from shopstrata.functions.numbers import MONEY_TYPE, sum_or_zero
from shopstrata.functions.times import seconds_between
from shopstrata.operators.picks import get_earliest_by_key
from shopstrata.sources import events
from shopstrata.warehouse import Warehouse

PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def count_payment_matches_by_lookback(
    warehouse: Warehouse, days: Days = ALL_DAYS, lookbacks: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Count payments and their order line matches per ingestion date and lookback in days.

    Both sides are pre-aggregated by order and day, then counts are multiplied to avoid join fan-out.
    """
    payments = (
        events.PAID.read(warehouse.raw, days)
        .groupBy("dt", F.col("order_id").alias("pays_for"))
        .agg(F.count("*").alias("events"))
    )
    order_lines = (
        read_lines_by_order_date(warehouse, days.reaching_back(max(lookbacks)))
        .groupBy("order_id", "date_id", "landed_on")
        .agg(F.count("*").alias("lines"), F.sum("split_total_amount").alias("amount"))
    )
    age_days = F.datediff("dt", "date_id")
    join_condition = F.expr(
        "pays_for = order_id AND landed_on <= dt"
    ) & age_days.between(0, max(lookbacks))
    in_lookback = age_days <= F.col("lookback_days")
    return (
        payments.join(order_lines, join_condition, "left")
        .withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
        .groupBy("dt", "lookback_days", "pays_for", "events")
        .agg(
            *(
                sum_or_zero(F.when(in_lookback, F.col(c))).alias(c)
                for c in ("lines", "amount")
            )
        )
        .groupBy("dt", "lookback_days")
        .agg(
            F.expr("sum(events) AS event_count"),
            F.expr("sum(IF(lines = 0, events, 0)) AS unmatched_count"),
            F.expr("sum(events * lines) AS line_count"),
            F.expr(f"CAST(sum(events * amount) AS {MONEY_TYPE}) AS payment_amount"),
        )
    )


def compute_time_to_pay_percentiles(warehouse: Warehouse) -> DataFrame:
    """Compute approximate percentiles of seconds from order to first payment, per payment type."""

    def get_first_event_per_order(event: events.Event, *fields: str) -> DataFrame:
        df = event.read(warehouse.raw).selectExpr("dt", "ts", "seq", *fields)
        return get_earliest_by_key(
            df.filter("order_id IS NOT NULL"), ["order_id"], ["dt", "ts", "seq"]
        )

    orders = get_first_event_per_order(
        events.ORDER_PLACED, "id AS order_id", "create_time"
    )
    payments = get_first_event_per_order(
        events.PAID, "order_id", "payment_type", "callback_time"
    )
    time_to_pay = orders.join(payments, "order_id").select(
        "payment_type", seconds_between("create_time", "callback_time").alias("wait")
    )
    percentiles = F.percentile_approx(
        "wait", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        time_to_pay.filter("wait IS NOT NULL")
        .groupBy("payment_type")
        .agg(
            F.count("*").alias("order_count"),
            *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )
