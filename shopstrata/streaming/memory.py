"""Two-tier streaming state: recent days in the state store and full history in a persisted table.

An event-time watermark bounds the state, but drops late rows and lets one bad timestamp make all
other rows late. Instead, processing time is split into buckets (the `term` column) for each dt. The
first bucket starts just before that date and covers typical delays. A row's state is keyed by the
bucket in which it is processed, and the watermark is set on the bucket, so no row falls behind it.

A bucket's state is evicted after the bucket ends. A row that arrives in a different bucket from the
rest of its dt is checked against the persisted table. On-time rows require no reads from it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shopstrata.functions.times import SECONDS_PER_DAY, utc_day
from shopstrata.sinks.files import Folder
from shopstrata.sinks.partitioned import PartitionedTable, read_partitions

# Existing checkpoints depend on this value.
STATE_BUCKET_DAYS = 5


def batch_time() -> Column:
    """Return the current timestamp: in a stream, the micro-batch start time, stable across replays."""
    return F.current_timestamp()


@dataclass(frozen=True)
class StateTable:
    """Streaming state partitioned by date (`dt`, never null) and bucket start time (`term`)."""

    folder: Folder

    def grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        """Group the stream by keys, dt and term, adding each row's batch timestamp as `noted_at`."""
        today = utc_day(F.unix_seconds(batch_time()))
        first_day = F.unix_date(today) - F.pmod(
            F.datediff(today, "dt") + 1, STATE_BUCKET_DAYS
        )
        bucket_start = F.timestamp_seconds(first_day.cast("bigint") * SECONDS_PER_DAY)
        bucketed = df.withColumns({"term": bucket_start, "noted_at": batch_time()})
        return bucketed.withWatermark("term", f"{STATE_BUCKET_DAYS + 1} days").groupBy(
            *keys, "dt", "term"
        )

    def keep(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows to the table for lookup from later buckets."""
        state = _cast_term_to_date(df).withColumn("batch_id", F.lit(batch_id))
        table = PartitionedTable(
            self.folder, _get_schema_ddl(state), ("dt", "term", "batch_id")
        )
        table.overwrite(state.hint("rebalance", "dt"))

    def recall(self, df: DataFrame) -> DataFrame:
        """Read rows stored in other buckets for the dates in `df`, with its columns except `term`."""
        state = _cast_term_to_date(df)
        # Collects only one row per day.
        bucket_by_day = dict(state.select("dt", "term").distinct().collect())
        table = PartitionedTable(self.folder, _get_schema_ddl(state), ("dt", "term"))
        paths = [
            folder.path
            for folder, values in table.partitions(dt=bucket_by_day)
            if values["term"] != bucket_by_day[values["dt"]]
        ]
        stored = read_partitions(self.folder, paths, table.columns, table.file_format)
        return stored.select(*df.drop("term").columns)


def _cast_term_to_date(df: DataFrame) -> DataFrame:
    return df.filter("term IS NOT NULL").withColumn(
        "term", utc_day(F.unix_seconds("term"))
    )


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
