"""Order metrics by buyer profile, calendar week and promotional activity, plus after-sales metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, Days
from shopstrata.dimensions import activities, user_history
from shopstrata.dimensions.calendar import with_calendar_columns
from shopstrata.dimensions.products import BRAND_LABELS, get_sku_labels
from shopstrata.facts.orders import read_lines_by_order_date
from shopstrata.functions.numbers import MONEY_TYPE, rounded_ratio, sum_or_zero
from shopstrata.operators.history import join_as_of
from shopstrata.operators.lookups import lookup
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import conform_to_schema
from shopstrata.sources import codes, events
from shopstrata.warehouse import Warehouse


def aggregate_orders_by_profile(
    warehouse: Warehouse, days: Days = ALL_DAYS
) -> DataFrame:
    """Aggregate daily orders by the buyer's level and gender as of the order date."""
    order_lines = read_lines_by_order_date(warehouse, days)
    user_versions = warehouse.read(user_history, Days(first=days.first))
    enriched = join_as_of(
        order_lines, user_versions, "user_id", "dt", "user_level", "gender"
    )
    return enriched.groupBy("dt", "user_level", "gender").agg(*_order_metrics())


def aggregate_orders_by_week(
    warehouse: Warehouse, holidays: DataFrame, days: Days = ALL_DAYS
) -> DataFrame:
    """Aggregate weekly orders, split into workdays and non-workdays."""
    return (
        with_calendar_columns(read_lines_by_order_date(warehouse, days), holidays)
        .groupBy(
            F.trunc("dt", "week").alias("week_start"),
            F.col("week_id").cast("string").alias("week_id"),
            F.col("is_workday").cast("string").alias("is_workday"),
        )
        .agg(_count_distinct_weekdays().alias("day_count"), *_order_metrics())
    )


def aggregate_activity_discounts(
    warehouse: Warehouse, snapshot_date: date, days: Days = ALL_DAYS
) -> DataFrame:
    """Aggregate orders, discount amount and discount rate (% of full price) per activity rule."""
    totals = (
        read_lines_by_order_date(warehouse, days)
        .filter("activity_rule_id IS NOT NULL")
        .groupBy("activity_rule_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero("split_original_amount").alias("original_amount"),
            sum_or_zero("split_activity_amount").alias("discount_amount"),
        )
        .withColumn("discount_rate", _percentage("discount_amount", "original_amount"))
    )
    rules = warehouse.read(activities, Days.only(snapshot_date))
    return conform_to_schema(
        totals.join(
            rules.select("activity_rule_id", "activity_name"),
            "activity_rule_id",
            "left",
        ),
        f"""activity_rule_id string, activity_name string, order_count bigint,
        original_amount {MONEY_TYPE}, discount_amount {MONEY_TYPE}, discount_rate {MONEY_TYPE}""",
    )


def aggregate_after_sale_by_brand(
    warehouse: Warehouse, snapshot_date: date, days: Days = ALL_DAYS
) -> DataFrame:
    """Aggregate sales, refund requests and reviews by brand, with refund and positive review rates."""
    metrics_by_event = {
        events.LINE_ORDERED: {"line_count": "1", "order_amount": "split_total_amount"},
        events.REFUND_REQUESTED: {
            "refund_count": "1",
            "refund_amount": "refund_amount",
        },
        events.COMMENTED: {
            "comment_count": "1",
            "good_count": f"int(appraise = '{codes.GOOD_APPRAISAL}')",
        },
    }
    events_df = union_by_name(
        event.read(warehouse.raw, days).selectExpr(
            "sku_id", *(f"{expr} AS {name}" for name, expr in metrics.items())
        )
        for event, metrics in metrics_by_event.items()
    )
    sums = [
        sum_or_zero(name).alias(name)
        for metrics in metrics_by_event.values()
        for name in metrics
    ]
    brands = get_sku_labels(warehouse, Days.only(snapshot_date)).drop("dt")
    sku_totals = lookup(
        events_df.groupBy("sku_id").agg(*sums), brands, "sku_id", *BRAND_LABELS
    )
    rates = {
        "refund_rate": _percentage("refund_count", "line_count"),
        "good_rate": _percentage("good_count", "comment_count"),
    }
    return conform_to_schema(
        sku_totals.groupBy(*BRAND_LABELS).agg(*sums).withColumns(rates),
        f"""tm_id string, tm_name string, line_count bigint, order_amount {MONEY_TYPE},
        refund_count bigint, refund_amount {MONEY_TYPE}, comment_count bigint, good_count bigint,
        refund_rate {MONEY_TYPE}, good_rate {MONEY_TYPE}""",
    )


def _order_metrics() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("user_id").alias("buyer_count"),
        F.sum("split_total_amount").cast(MONEY_TYPE).alias("order_total_amount"),
    ]


def _count_distinct_weekdays() -> Column:
    """Count distinct weekdays with a bitmask, avoiding the row expansion of another count_distinct."""
    return F.expr("bigint(bit_count(bit_or(shiftleft(1, weekday(dt)))))")


def _percentage(numerator: str, denominator: str) -> Column:
    return rounded_ratio(F.col(numerator), F.col(denominator), per=100)
