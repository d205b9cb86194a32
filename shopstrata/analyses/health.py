"""Feed latency and app health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.days import ALL_DAYS, Days
from shopstrata.facts.traffic import with_common_fields
from shopstrata.functions.numbers import rounded_ratio, truncated_ratio
from shopstrata.functions.times import seconds_from_millis, utc_day
from shopstrata.sources.raw import RawTables


def compute_arrival_delays(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Count distinct messages and duplicates by ingestion date, feed and delay in days.

    Shows how long streams must retain state and how far back late data can change daily summaries.
    `days_late` is negative if the source clock runs ahead and null if the message has no timestamp.
    """
    log_messages = log.select(
        "dt",
        "seq",
        F.lit("app_log").alias("feed"),
        seconds_from_millis(F.col("ts")).alias("ts"),
    )
    distinct_count = F.count_distinct("seq")
    return (
        log_messages.unionByName(changes.select(*log_messages.columns))
        .groupBy(
            "dt", "feed", F.datediff("dt", utc_day(F.col("ts"))).alias("days_late")
        )
        .agg(
            distinct_count.alias("message_count"),
            (F.count("*") - distinct_count).alias("repeat_count"),
        )
    )


def aggregate_health_by_version(raw: RawTables, days: Days = ALL_DAYS) -> DataFrame:
    """Aggregate launches, average load time, errors and device error rate by day and app version."""
    device_metrics = {
        "start_count": F.count("start"),
        "timed_starts": F.count("start.loading_time"),
        "loading_ms": F.sum("start.loading_time"),
        "error_count": F.count("err"),
    }
    device_count = F.count("mid_id")
    error_device_count = F.expr("count_if(mid_id IS NOT NULL AND error_count > 0)")
    return (
        with_common_fields(raw.log(days))
        .groupBy("dt", "version_code", "mid_id")
        .agg(*(expr.alias(name) for name, expr in device_metrics.items()))
        .groupBy("dt", "version_code")
        .agg(
            device_count.alias("device_count"),
            F.sum("start_count").alias("start_count"),
            truncated_ratio(F.sum("loading_ms"), F.sum("timed_starts")).alias(
                "avg_loading_ms"
            ),
            F.sum("error_count").alias("error_count"),
            rounded_ratio(error_device_count, device_count, per=100).alias(
                "error_device_rate"
            ),
        )
    )
