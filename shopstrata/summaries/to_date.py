"""Daily snapshots of each user's lifetime totals."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import ONE_DAY, Days
from shopstrata.facts.orders import order_lines
from shopstrata.facts.traffic import logins
from shopstrata.operators.cumulative import compute_running_totals
from shopstrata.summaries.daily import user_orders
from shopstrata.tables import CorrectableTable, DayTable
from shopstrata.warehouse import Warehouse

# Maps each lifetime order metric to the daily metric it accumulates.
_ORDER_TOTALS = {
    "order_count_td": "order_count_1d",
    "order_num_td": "order_num_1d",
    "original_amount_td": "order_original_amount_1d",
    "activity_reduce_amount_td": "activity_reduce_amount_1d",
    "coupon_reduce_amount_td": "coupon_reduce_amount_1d",
    "total_amount_td": "order_total_amount_1d",
}
_ORDER_AGG_FUNCTIONS = {
    "order_date_first": F.min,
    "order_date_last": F.max,
    **dict.fromkeys(_ORDER_TOTALS, F.sum),
}


@CorrectableTable.declare(
    "dws_user_order_td",
    """dt date, user_id string, order_date_first date, order_date_last date, order_count_td bigint,
    order_num_td bigint, original_amount_td decimal(16,2), activity_reduce_amount_td decimal(16,2),
    coupon_reduce_amount_td decimal(16,2), total_amount_td decimal(16,2)""",
    key=("user_id",),
)
def user_order_totals(warehouse: Warehouse, days: Days) -> DataFrame:
    """Compute each user's first and last order dates and cumulative orders, units and amounts."""
    return compute_running_totals(
        _read_order_contributions(warehouse, days),
        days,
        "user_id",
        _ORDER_AGG_FUNCTIONS,
    )


def correct_order_totals(warehouse: Warehouse, landing_days: Days) -> None:
    """Correct earlier snapshots, only for users with late-arriving order lines."""
    start_day = min(
        order_lines.days_touched(warehouse, landing_days), default=landing_days.first
    )
    stale_days = [
        day
        for day in user_order_totals.stored_days(warehouse)
        if start_day <= day < landing_days.first
    ]
    if not stale_days:
        return
    days = Days(min(stale_days), max(stale_days))
    late_lines_df = order_lines.landed_late(warehouse, landing_days)
    affected_users_df = late_lines_df.groupBy("user_id").agg(
        F.min("date_id").alias("stale_since")
    )
    contributions_df = _read_order_contributions(warehouse, days).join(
        affected_users_df, "user_id", "left_semi"
    )
    totals_df = compute_running_totals(
        contributions_df, days, "user_id", _ORDER_AGG_FUNCTIONS
    ).join(affected_users_df, "user_id")
    corrections_df = totals_df.filter(
        F.col("dt").isin(stale_days) & (F.col("dt") >= F.col("stale_since"))
    )
    user_order_totals.correct(warehouse, corrections_df, landing_days)


def _read_order_contributions(warehouse: Warehouse, days: Days) -> DataFrame:
    def read_orders(date_range: Days) -> DataFrame:
        metric_exprs = [
            f"coalesce({daily_column}, 0) AS {total_column}"
            for total_column, daily_column in _ORDER_TOTALS.items()
        ]
        return warehouse.read(user_orders, date_range).selectExpr(
            "dt",
            "user_id",
            "dt AS order_date_first",
            "dt AS order_date_last",
            *metric_exprs,
        )

    return _read_contributions(warehouse, user_order_totals, days, read_orders)


@DayTable.declare(
    "dws_user_login_td",
    "dt date, user_id string, login_date_last date, login_date_first date, login_count_td bigint",
)
def user_login_totals(warehouse: Warehouse, days: Days) -> DataFrame:
    """Compute each user's first and last login dates and cumulative login count."""

    def read_logins(date_range: Days) -> DataFrame:
        metric_exprs = [
            "dt AS login_date_last",
            "dt AS login_date_first",
            "1 AS login_count_td",
        ]
        return warehouse.read(logins, date_range).selectExpr(
            "dt", "user_id", *metric_exprs
        )

    agg_functions = {
        "login_date_last": F.max,
        "login_date_first": F.min,
        "login_count_td": F.sum,
    }
    contributions_df = _read_contributions(
        warehouse, user_login_totals, days, read_logins
    )
    return compute_running_totals(contributions_df, days, "user_id", agg_functions)


def _read_contributions(
    warehouse: Warehouse,
    table: DayTable,
    days: Days,
    read_activity: Callable[[Days], DataFrame],
) -> DataFrame:
    """Union the latest snapshot before `days` with the activity since that snapshot.

    Falls back to the full activity history if there is no earlier snapshot.
    """
    start_day, end_day = days.bounds()
    snapshot_day = max(
        (day for day in table.stored_days(warehouse) if day < start_day), default=None
    )
    if snapshot_day is None:
        return read_activity(Days(last=end_day))
    incremental_df = read_activity(Days(snapshot_day + ONE_DAY, end_day))
    return warehouse.read(table, Days.only(snapshot_day)).unionByName(incremental_df)
