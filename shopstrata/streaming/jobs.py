"""Base classes and helpers for streaming jobs: storage, checkpoints, triggers and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass, replace
from functools import partial
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstrata.operators.unions import union_by_name
from shopstrata.session import (
    BATCH_SETTINGS,
    MULTI_DAY_SETTINGS,
    default_settings,
    run_in_parallel,
    is_local_mode,
)
from shopstrata.sinks.batches import BatchLog
from shopstrata.sinks.files import Folder
from shopstrata.streaming.memory import StateTable, batch_time

# Keep state on disk instead of on the heap, checkpoint only each batch's changes, skip the lookup
# per state write that row counting needs, and defer state eviction until a batch has data.
STREAM_SETTINGS = {
    **BATCH_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

ADAPTIVE_EXECUTION = "spark.sql.adaptive.enabled"

# Parquet row group size for staged batches: the writer's buffer size and the smallest read split.
STAGED_GROUP_BYTES = 16 * 2**20

# Callback for a micro-batch and its ID. Must be idempotent, as a restart can replay a batch.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming query that resumes from its checkpoint without losing or duplicating rows.

    If `every` is a trigger interval such as '30 seconds', the job runs until stopped; otherwise it
    processes the available data and exits. All jobs handle arbitrarily late rows.
    """

    name: ClassVar[str]
    columns: ClassVar[str]
    stored_by_day: ClassVar[bool] = False

    root: Folder
    _: KW_ONLY
    every: str | None = None

    @property
    def folder(self) -> Folder:
        return self.root / self.name

    @property
    def memory(self) -> StateTable:
        return StateTable(self.folder / "memory")

    @abstractmethod
    def start(self, source: DataFrame) -> StreamingQuery:
        """Start consuming the source stream."""

    def catch_up(self, source: DataFrame) -> Self:
        """Process all data currently available in the source, then stop."""
        with running_together() as queries:
            queries.append(replace(self, every=None).start(source))
        return self

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        spark = self.root.spark
        settings = dict(STREAM_SETTINGS)
        if self.stored_by_day:
            settings |= MULTI_DAY_SETTINGS
        if is_local_mode(spark):
            # Each partition opens its own state stores, so more than one per core only adds overhead.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            return writer.trigger(**trigger).start()

    def launch_batches(self, rows: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a query that calls `handler` with each micro-batch's new or updated rows."""

        def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution for stateful streams, including inside
            # foreachBatch, but the handler's joins and writes need it to split skewed keys.
            conf = batch_df.sparkSession.conf
            previous_value = conf.get(ADAPTIVE_EXECUTION)
            conf.set(ADAPTIVE_EXECUTION, "true")
            try:
                handler(batch_df, batch_id)
            finally:
                conf.set(ADAPTIVE_EXECUTION, previous_value)

        return self.launch(
            rows.writeStream.outputMode("update").foreachBatch(process_with_aqe)
        )

    def launch_distinct(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        handler: BatchHandler,
        passing: DataFrame | None = None,
    ) -> StreamingQuery:
        """Call `handler` with each distinct row once, plus every `passing` row with a null `term`.

        Rows with the same dt and keys must be exact duplicates. Duplicates are combined map-side to
        avoid skew from hot keys. `passing` rows are not shuffled, and caching them in their input
        tasks would take many times their file size, so batches that include them are staged to disk.
        """
        key_columns = ["dt", *keys]
        grouped = self.memory.grouped(rows, *rows.drop("dt").columns)
        first_seen = grouped.agg(F.min("noted_at").alias("noted_at"))
        deduplicated = first_seen.filter(F.col("noted_at") == batch_time()).drop(
            "noted_at"
        )
        materialize = (
            cached
            if passing is None
            else partial(staged, folder=self.folder / "staging")
        )

        def process_new_rows(input_df: DataFrame, batch_id: int) -> None:
            with materialize(input_df) as batch_df:
                batch_keys = batch_df.select(*key_columns, "term")
                stored_keys = self.memory.recall(batch_keys).select(
                    F.struct(*key_columns).alias("known")
                )
                is_duplicate = F.isnotnull("term") & (
                    F.struct(*key_columns) == F.col("known")
                )
                new_rows = batch_df.join(stored_keys, is_duplicate, "left_anti")
                tasks = [
                    partial(handler, new_rows),
                    partial(self.memory.keep, batch_keys),
                ]
                run_in_parallel(
                    batch_df.sparkSession, lambda task: task(batch_id), tasks
                )

        stream = (
            deduplicated if passing is None else union_by_name([deduplicated, passing])
        )
        return self.launch_batches(stream, process_new_rows)


@dataclass(frozen=True)
class AppendOnlyJob(StreamJob):
    """A job that appends each batch atomically to an output that downstream jobs can stream."""

    partition_by: ClassVar[tuple[str, ...]] = ()

    @property
    def output(self) -> BatchLog:
        return BatchLog(self.folder / "output", self.columns, self.partition_by)

    def read(self) -> DataFrame:
        return self.output.read()


@contextmanager
def running_together() -> Iterator[list[StreamingQuery]]:
    """Yield a list for started queries and await them on exit. If one fails, stop them all."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
        await_all(queries)
    finally:
        for query in queries:
            query.stop()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising any failure as soon as it is detected."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across writes and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame, folder: Folder) -> Iterator[DataFrame]:
    """Like `cached`, but stage to Parquet so tasks read bounded splits and only the data they need."""
    with folder.workspace() as workspace:
        path = (workspace / "rows").path
        rows.write.option("parquet.block.size", STAGED_GROUP_BYTES).parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
