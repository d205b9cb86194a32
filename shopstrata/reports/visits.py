"""Reports on traffic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.facts.traffic import page_views
from shopstrata.functions.numbers import rounded_ratio, truncated_ratio
from shopstrata.operators.periods import explode_periods, explode_report_days
from shopstrata.operators.sequences import number_steps
from shopstrata.summaries.daily import sessions
from shopstrata.summaries.rolling import read_recent
from shopstrata.tables import DayTable
from shopstrata.warehouse import Warehouse


@DayTable.declare(
    "ads_traffic_stats_by_channel",
    """dt date, recent_days bigint, channel string, uv_count bigint, avg_duration_sec bigint,
    avg_page_count bigint, sv_count bigint, bounce_rate decimal(16,2)""",
    key=("recent_days", "channel"),
)
def traffic_by_channel(warehouse: Warehouse, days: Days) -> DataFrame:
    """Compute unique visitors, sessions, average session length and bounce rate per channel."""
    sessions_df = explode_report_days(read_recent(warehouse, sessions, days), days)
    session_count = F.count("*")
    total_duration_ms = F.sum(F.col("during_time_1d").cast("decimal(20,0)"))
    return (
        explode_periods(sessions_df)
        .filter("age < recent_days")
        .groupBy("dt", "recent_days", "channel")
        .agg(
            F.count_distinct("mid_id").alias("uv_count"),
            truncated_ratio(total_duration_ms, F.count("during_time_1d") * 1000).alias(
                "avg_duration_sec"
            ),
            truncated_ratio(F.sum("page_count_1d"), session_count).alias(
                "avg_page_count"
            ),
            session_count.alias("sv_count"),
            rounded_ratio(F.expr("count_if(page_count_1d = 1)"), session_count).alias(
                "bounce_rate"
            ),
        )
    )


@DayTable.declare(
    "ads_page_path",
    "dt date, source string, target string, path_count bigint",
    key=("source", "target"),
)
def page_paths(warehouse: Warehouse, days: Days) -> DataFrame:
    """Count page transitions at each session step.

    Step numbers keep the path graph acyclic. The target of a session's last transition is 'null'.
    """
    views_df = warehouse.read(page_views, days).select(
        "dt", "session_id", F.isnull("ts").alias("untimed"), "ts", "seq", "page_id"
    )
    steps_df = number_steps(
        views_df, ["session_id", "dt"], ["untimed", "ts", "seq"], "page_id"
    )
    source = _step_label(F.col("step"), "page_id")
    target = F.coalesce(_step_label(F.col("step") + 1, "next_value"), F.lit("null"))
    return steps_df.groupBy("dt", source.alias("source"), target.alias("target")).agg(
        F.count("*").alias("path_count")
    )


def _step_label(step: Column, page: str) -> Column:
    return F.concat(F.lit("step-"), step.cast("string"), F.lit(":"), page)
