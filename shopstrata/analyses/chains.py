"""Reconcile the streaming pipeline with the daily batch warehouse.

Differences are expected: streaming deduplicates messages and uses their commit time, while the
batch jobs count duplicates and use the timestamp on the order line.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.numbers import sum_or_zero
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import conform_to_schema

COLUMNS = """
    dt date, province_id string, status string, live_order_count bigint, daily_order_count bigint,
    count_gap bigint, live_amount decimal(16,2), daily_amount decimal(16,2),
    amount_gap decimal(16,2)
"""


def compare_province_orders(
    stream_windows: DataFrame, daily_summary: DataFrame
) -> DataFrame:
    """Compare order counts and amounts by day and province. Gaps are batch minus streaming."""
    keys = ("dt", "province_id")
    streaming_df = stream_windows.selectExpr(
        *keys, "order_count AS live_order_count", "order_amount AS live_amount"
    )
    batch_df = daily_summary.selectExpr(
        *keys,
        "order_count_1d AS daily_order_count",
        "order_total_amount_1d AS daily_amount"
    )
    combined = union_by_name([streaming_df, batch_df])
    unmatched_status = F.expr("""CASE WHEN count(daily_order_count) = 0 THEN 'only_live'
        WHEN count(live_order_count) = 0 THEN 'only_daily' END""")
    sums = [sum_or_zero(name).alias(name) for name in combined.drop(*keys).columns]
    comparison = (
        combined.groupBy(*keys)
        .agg(unmatched_status.alias("lacking"), *sums)
        .selectExpr(
            "*",
            "daily_order_count - live_order_count AS count_gap",
            "daily_amount - live_amount AS amount_gap",
            "coalesce(lacking, IF(count_gap = 0 AND amount_gap = 0, 'equal', 'differs')) AS status",
        )
    )
    return conform_to_schema(comparison, COLUMNS)
