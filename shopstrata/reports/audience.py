"""User reports. Login metrics read only the to-date totals, never the full login history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.functions.numbers import rounded_ratio
from shopstrata.operators.periods import (
    fill_missing_days,
    explode_periods,
    explode_report_days,
)
from shopstrata.operators.streaks import find_streak_ends
from shopstrata.operators.unions import union_by_name
from shopstrata.summaries.daily import (
    user_cart_adds,
    user_orders,
    user_payments,
    visitor_pages,
)
from shopstrata.summaries.to_date import user_login_totals, user_order_totals
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse

# A user is considered churned after this many full days without a login.
CHURN_DAYS = 7
RETENTION_DAYS = 7
STREAK_DAYS = 3
STREAK_PERIOD = 7


@DayTable.declare(
    "ads_user_change", "dt date, user_churn_count bigint, user_back_count bigint"
)
def lost_and_returned_users(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count newly churned and reactivated users per day.

    Reactivated users are those churned as of yesterday minus those still churned today. Subtracting
    the counts avoids joining two daily snapshots of all users.
    """
    days_inactive = F.datediff("dt", "login_date_last")
    counts_df = (
        warehouse.read(user_login_totals, days.reaching_back(1))
        .groupBy("dt")
        .agg(
            F.count_if(days_inactive == CHURN_DAYS).alias("newly_lost"),
            F.count_if(days_inactive > CHURN_DAYS).alias("still_lost"),
        )
    )
    deltas_df = counts_df.selectExpr(
        """stack(2, dt, newly_lost, -still_lost, date_add(dt, 1), 0L, newly_lost + still_lost)
        AS (dt, lost, back)"""
    )
    changes_df = deltas_df.groupBy("dt").agg(
        F.sum("lost").alias("user_churn_count"), F.sum("back").alias("user_back_count")
    )
    return fill_missing_days(changes_df, days, "user_churn_count", "user_back_count")


@DayTable.declare(
    "ads_user_retention",
    """dt date, create_date date, retention_day int, retention_count bigint, new_user_count bigint,
    retention_rate decimal(16,2)""",
    key=("create_date",),
)
def retention(warehouse: Warehouse, days: Days) -> DataFrame:
    """Compute the retention percentage for each new-user cohort of the previous seven days."""
    return (
        warehouse.read(user_login_totals, days)
        .withColumn("retention_day", F.datediff("dt", "login_date_first"))
        .filter(F.col("retention_day").between(1, RETENTION_DAYS))
        .groupBy("dt", F.col("login_date_first").alias("create_date"), "retention_day")
        .agg(
            F.expr("count_if(login_date_last = dt)").alias("retention_count"),
            F.count("*").alias("new_user_count"),
        )
        .withColumn(
            "retention_rate",
            rounded_ratio(F.col("retention_count"), F.col("new_user_count"), per=100),
        )
    )


@DayTable.declare(
    "ads_user_stats",
    "dt date, recent_days bigint, new_user_count bigint, active_user_count bigint",
    key=("recent_days",),
)
def new_and_active_users(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count active users (any login) and new users (first login) in each period."""
    return (
        explode_periods(warehouse.read(user_login_totals, days))
        .filter("datediff(dt, login_date_last) < recent_days")
        .groupBy("dt", "recent_days")
        .agg(
            F.expr(
                "count_if(datediff(dt, login_date_first) < recent_days) AS new_user_count"
            ),
            F.count("*").alias("active_user_count"),
        )
    )


@DayTable.declare(
    "ads_user_action",
    """dt date, home_count bigint, good_detail_count bigint, cart_count bigint, order_count bigint,
    payment_count bigint""",
)
def funnel(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count devices on the home and product pages, and users who added to cart, ordered and paid.

    Both page counts are null on days with no views of either page, which suggests a missing log.
    """
    pages = ("home", "good_detail")
    visitors_df = (
        warehouse.read(visitor_pages, days)
        .filter(F.col("page_id").isin(*pages))
        .selectExpr(
            "dt", *(f"int(page_id = '{page}') AS {page}_count" for page in pages)
        )
    )
    user_stages = {
        "cart_count": user_cart_adds,
        "order_count": user_orders,
        "payment_count": user_payments,
    }
    user_stage_dfs = [
        warehouse.read(summary, days).select("dt", F.lit(1).alias(stage))
        for stage, summary in user_stages.items()
    ]
    flags_df = union_by_name([visitors_df, *user_stage_dfs])
    counts_df = flags_df.groupBy("dt").agg(
        *(F.sum(col).alias(col) for col in flags_df.columns[1:])
    )
    return fill_missing_days(counts_df, days, *user_stages)


@DayTable.declare(
    "ads_new_order_user_stats",
    "dt date, recent_days bigint, new_order_user_count bigint",
    key=("recent_days",),
)
def first_time_buyers(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count users who placed their first order within each period."""
    return (
        explode_periods(warehouse.read(user_order_totals, days))
        .filter("datediff(dt, order_date_first) < recent_days")
        .groupBy("dt", "recent_days")
        .agg(F.count("*").alias("new_order_user_count"))
    )


@DayTable.declare(
    "ads_order_continuously_user_count",
    "dt date, recent_days bigint, order_continuously_user_count bigint",
)
def three_day_buyers(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count users who ordered on three consecutive days within the last seven days."""
    orders_df = warehouse.read(user_orders, days.reaching_back(STREAK_PERIOD - 1))
    streaks_df = find_streak_ends(
        orders_df.filter("user_id IS NOT NULL"), "user_id", STREAK_DAYS
    )
    report_days_per_streak = STREAK_PERIOD - STREAK_DAYS + 1
    counts_df = (
        explode_report_days(streaks_df, days, report_days_per_streak)
        .groupBy("dt")
        .agg(F.count_distinct("user_id").alias("order_continuously_user_count"))
    )
    filled_df = fill_missing_days(counts_df, days, "order_continuously_user_count")
    return filled_df.withColumn("recent_days", F.lit(STREAK_PERIOD))
