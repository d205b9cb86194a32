"""Tumbling windows with sums and exact distinct counts, served from a date-partitioned table."""

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import NumericType

from shopstrata.functions.numbers import sum_or_zero
from shopstrata.functions.times import (
    SECONDS_PER_HOUR,
    floor_to_multiple,
    utc_day,
    utc_text,
    nullify_invalid_epoch_seconds,
)
from shopstrata.schemas import conform_to_schema, struct_of
from shopstrata.sinks.batches import BatchLog
from shopstrata.sinks.keyed import KeyedTable
from shopstrata.sinks.versioned import VersionedTable
from shopstrata.streaming.jobs import StreamJob


@dataclass(frozen=True)
class WindowJob(StreamJob):
    """Maintains one row per window and `keys`, incrementing its metrics with each micro-batch.

    Late and future-dated rows are never dropped; rows with invalid timestamps are quarantined. Set
    `distinct_source` when the source, such as the fact layer, is already deduplicated.
    """

    stored_by_day = True
    seconds: ClassVar[int] = SECONDS_PER_HOUR
    keys: ClassVar[tuple[str, ...]] = ()

    distinct_source: bool = field(default=False, kw_only=True)

    @abstractmethod
    def marks(self, source: DataFrame) -> DataFrame:
        """Convert source messages to marker rows for aggregation, using `window_marks`."""

    def label(self, totals: DataFrame) -> DataFrame:
        """Add dimension attributes to changed rows. Runs last to keep them out of the state."""
        return totals

    def start(self, source: DataFrame) -> StreamingQuery:
        markers, passthrough = self.marks(source), None
        if self.distinct_source:
            markers, passthrough = markers.filter("mark != 'message'"), markers.filter(
                "mark = 'message'"
            )
        dedup_keys = ["value", "mark", "window", *self.keys]
        return self.launch_distinct(markers, dedup_keys, self.publish, passthrough)

    def publish(self, markers: DataFrame, batch_id: int) -> None:
        invalid_ts_rows = markers.filter("window IS NULL AND mark = 'message'")
        if invalid_ts_rows.count():
            self._quarantine.append(
                invalid_ts_rows.withColumnRenamed("value", "seq"), batch_id
            )
        totals = (
            markers.dropna(subset="window")
            .groupBy("window", *self.keys)
            .agg(*self.totals())
        )
        window_columns = {
            "dt": utc_day(F.col("window")),
            "window_start": utc_text(F.col("window")),
        }
        self.store(totals.withColumns(window_columns), batch_id)

    def totals(self) -> list[Column]:
        return [sum_or_zero(name).alias(name) for name in self.table.summed]

    def store(self, totals: DataFrame, batch_id: int) -> None:
        self.table.upsert(self.label(totals), batch_id)

    def read(self) -> DataFrame:
        return conform_to_schema(self.table.read(), self.columns)

    def quarantined(self) -> DataFrame:
        """Return the seq, ingestion date and ts of messages without a valid timestamp."""
        return self._quarantine.read()

    @property
    def table(self) -> KeyedTable:
        versioned_table = VersionedTable(self.folder / "output", self.columns, "dt")
        metrics = (
            f.name
            for f in struct_of(self.columns)
            if isinstance(f.dataType, NumericType)
        )
        return KeyedTable(
            versioned_table, ("dt", "window_start", *self.keys), summed=tuple(metrics)
        )

    def window_marks(
        self,
        messages: DataFrame,
        epoch_seconds: Column,
        sums: Mapping[str, Column],
        distinct: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return marker rows with dt, `window`, the keys, and increments for `sums` and `distinct`.

        Structured Streaming does not support distinct aggregations, so each message is exploded
        into one marker for itself and one per non-null `distinct` value. Markers are later
        deduplicated within their window. State is partitioned by marker, which avoids skew from hot
        windows or keys.
        """
        values = {"message": F.col("seq").cast("string"), **(distinct or {})}
        markers = [
            F.struct(F.lit(k).alias("mark"), v.alias("value"))
            for k, v in values.items()
        ]
        window = floor_to_multiple(
            nullify_invalid_epoch_seconds(epoch_seconds), self.seconds
        )
        marker_type = F.col("mark")
        exploded = messages.select("*", F.inline(F.array(markers))).filter(
            "value IS NOT NULL"
        )
        return exploded.select(
            F.coalesce(utc_day(epoch_seconds), "dt").alias("dt"),
            window.alias("window"),
            *("mark", "value", *self.keys),
            F.when(marker_type == "message", F.col("ts")).alias("ts"),
            *(
                F.when(marker_type == "message", expr).alias(name)
                for name, expr in sums.items()
            ),
            *(F.when(marker_type == name, 1).alias(name) for name in distinct or {}),
        )

    @property
    def _quarantine(self) -> BatchLog:
        return BatchLog(self.folder / "quarantine", "seq bigint, dt date, ts bigint")
