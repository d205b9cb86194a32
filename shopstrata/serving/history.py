"""Report history tables with atomic updates, so consumers never see a partial rerun."""

from enum import StrEnum

from pyspark.sql import DataFrame

from shopstrata.days import collect_distinct_days
from shopstrata.schemas import conform_to_schema
from shopstrata.sinks.versioned import VersionedTable


class MergeMode(StrEnum):
    """REPLACE_DAY overwrites the day's partition; DISTINCT_UNION keeps every reported version."""

    REPLACE_DAY = "replace_day"
    DISTINCT_UNION = "distinct_union"


def merge_report(
    history_table: VersionedTable, report_df: DataFrame, mode: MergeMode
) -> None:
    """Merge a report into a history table partitioned by dt, rewriting only affected partitions.

    `report_df` is evaluated twice, so it should come from a materialized table.
    """
    days = collect_distinct_days(report_df)
    merged_df = conform_to_schema(report_df, history_table.columns)
    if mode is MergeMode.DISTINCT_UNION:
        merged_df = merged_df.unionByName(history_table.read(days)).distinct()
    history_table.commit(merged_df, replacing=days)
