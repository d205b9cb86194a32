"""Reconciliation metrics for validating a run or comparing two warehouses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, OPEN_END_DATE, Days
from shopstrata.dimensions.users import user_history
from shopstrata.facts.orders import order_flow
from shopstrata.functions.numbers import sum_numeric_columns
from shopstrata.operators.cumulative import compute_running_totals
from shopstrata.operators.periods import fill_missing_days
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import conform_to_schema, format_date_columns, struct_of
from shopstrata.summaries.to_date import user_login_totals
from shopstrata.tables import Table
from shopstrata.warehouse import Warehouse

CONTROL_COLUMNS = (
    "table_name string, dt string, row_count bigint, control_total decimal(28,2)"
)


def compute_control_totals(
    warehouse: Warehouse, tables: Sequence[Table], days: Days = ALL_DAYS
) -> DataFrame:
    """Return the row count and the sum of all published numeric columns per table and stored day.

    For a bounded date range, days without rows are included with zero totals.
    """
    dfs = [_control_terms(warehouse, table, days) for table in tables]
    if days.is_bounded:
        table_names = F.explode(F.lit([table.name for table in tables]))
        zeros = days.frame(warehouse.spark).selectExpr(
            "dt", "0 AS row_count", "0 AS control_total"
        )
        dfs.append(zeros.withColumn("table_name", table_names))
    totals = (
        union_by_name(dfs)
        .groupBy("table_name", "dt")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("control_total").alias("control_total"),
        )
    )
    return conform_to_schema(totals, CONTROL_COLUMNS)


def count_state_rows(warehouse: Warehouse, days: Days) -> DataFrame:
    """Return end-of-day row counts for the user history, order flow and login totals tables."""
    versions = warehouse.read(user_history)
    orders = warehouse.read(order_flow)
    closed = versions.filter(F.col("end_date") < OPEN_END_DATE)
    deltas = union_by_name(
        [
            versions.selectExpr("start_date AS dt", "1 AS open_users"),
            closed.selectExpr(
                "end_date + 1 AS dt", "-1 AS open_users", "1 AS closed_versions"
            ),
            orders.selectExpr("placed_on AS dt", "1 AS open_orders"),
            orders.selectExpr(
                "finished_on AS dt", "-1 AS open_orders", "1 AS finished_orders"
            ),
        ]
    )
    count_cols = ("open_users", "closed_versions", "open_orders", "finished_orders")
    running_totals = compute_running_totals(
        deltas.withColumn("scope", F.lit("all")),
        days,
        "scope",
        dict.fromkeys(count_cols, F.sum),
    )
    logins = warehouse.read(user_login_totals, days)
    login_users = logins.groupBy("dt").agg(F.count("*").alias("login_users"))
    counts = running_totals.select("dt", *count_cols).join(login_users, "dt", "full")
    return format_date_columns(
        fill_missing_days(counts, days, *count_cols, "login_users")
    )


def _control_terms(warehouse: Warehouse, table: Table, days: Days) -> DataFrame:
    return warehouse.read(table, days).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.day_column).alias("dt"),
        F.lit(1).alias("row_count"),
        sum_numeric_columns(struct_of(table.columns)).alias("control_total"),
    )
