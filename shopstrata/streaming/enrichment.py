"""Enrich streaming rows from product dimensions that are updated by another stream.

Each row gets its product's labels as of the row's event time. The two streams run independently, so
a row can arrive before a dimension change that affects it. It is written with the available labels
and upserted again once the change arrives. The final labels are therefore independent of arrival
order and batch size.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.operators.joins import semi_join
from shopstrata.operators.picks import get_latest_by_key
from shopstrata.operators.unions import union_by_name
from shopstrata.schemas import conform_to_schema
from shopstrata.sinks.keyed import KeyedTable
from shopstrata.sinks.versioned import VersionedTable
from shopstrata.sources import events
from shopstrata.streaming.jobs import StreamJob, cached
from shopstrata.streaming.routing import DimensionSync

LINE_COLUMNS = """
    seq bigint, dt date, ts bigint, id string, order_id string, sku_id string, sku_num bigint,
    split_total_amount decimal(16,2)
"""

# Product dimensions and the schema of the label columns each one provides.
PRODUCT_LABELS = {
    "dim_sku": "sku_name string, spu_id string, tm_id string, category3_id string",
    "dim_spu": "spu_name string",
}

EARLIEST, LATEST = -(2**63), 2**63 - 1


class CachedHistory:
    """A dimension's version history, cached on the executors per folder so each is read once."""

    def __init__(self, table: VersionedTable, label_schema: str) -> None:
        self._table, self._fields = table, label_schema
        self._pieces: dict[str, DataFrame] = {}

    def current(self) -> tuple[DataFrame, int]:
        """Return all committed versions and the ID of the last batch that added any."""
        head = self._table.head()
        self.release(keeping=head.folders)
        for folder in head.folders - self._pieces.keys():
            self._pieces[folder] = self._versions([folder]).persist()
        return union_by_name(
            self._pieces.values() or [self._versions([])]
        ), head.note.get("batch_id", -1)

    def release(self, keeping: list[str] | None = None) -> None:
        for folder in self._pieces.keys() - set(keeping or ()):
            self._pieces.pop(folder).unpersist()

    def _versions(self, folders: list[str]) -> DataFrame:
        """Read versions, backdating bootstrap inserts to EARLIEST and nulling labels on deletes."""
        valid_from = F.when(F.col("type") == "bootstrap-insert", EARLIEST).otherwise(
            F.col("ts")
        )
        labels = F.when(F.col("type") != "delete", F.from_json("payload", self._fields))
        return self._table.read_folders(folders).select(
            F.col("row_id").alias("version_of"),
            *("ts", "seq", "batch_id"),
            valid_from.alias("valid_from"),
            labels.alias("labels"),
        )


class ProductVersions(NamedTuple):
    """SKU and SPU version histories, with the last batch ID included in each."""

    skus: DataFrame
    spus: DataFrame
    batches: list[int]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the product labels for each row's sku_id as of its ts."""
        return _join_as_of(_join_as_of(df, self.skus, "sku_id"), self.spus, "spu_id")

    def outdated(
        self, table: VersionedTable, applied_batch_ids: list[int]
    ) -> DataFrame:
        """Return stored rows that may be affected by versions added after `applied_batch_ids`."""
        skus = self.skus.filter(F.col("batch_id") > applied_batch_ids[0])
        spus = self.spus.filter(F.col("batch_id") > applied_batch_ids[1])
        min_ts = (
            union_by_name(df.select("valid_from") for df in (skus, spus))
            .groupBy()
            .min()
            .first()[0]
        )
        changed_spu_ids = spus.select(F.col("version_of").alias("family"))
        child_skus = self.skus.join(
            changed_spu_ids, F.col("labels.spu_id") == F.col("family"), "left_semi"
        )
        affected_sku_ids = skus.union(child_skus).select(
            F.col("version_of").alias("sku_id")
        )
        stored = table.search({"ts": [] if min_ts is None else [(min_ts, LATEST)]})
        return semi_join(stored, affected_sku_ids)


class ProductHistoryCache(AbstractContextManager):
    """Product dimension histories shared between jobs, cached until the context exits."""

    def __init__(self, dimensions: DimensionSync) -> None:
        self._caches = [
            CachedHistory(dimensions.history(name).table, label_schema)
            for name, label_schema in PRODUCT_LABELS.items()
        ]
        self._refreshing = Lock()

    def __exit__(self, *_: object) -> None:
        for cache in self._caches:
            cache.release()

    def update(
        self,
        table: KeyedTable,
        relabel: Callable[[DataFrame, ProductVersions], DataFrame],
    ) -> ProductVersions:
        """Refresh stale labels in a table with ts in `spanned_by`; return the versions applied."""
        with self._refreshing:
            (skus, sku_batch_id), (spus, spu_batch_id) = (
                cache.current() for cache in self._caches
            )
        versions = ProductVersions(skus, spus, [sku_batch_id, spu_batch_id])
        applied_batch_ids = table.table.head().note.get("products", [-1, -1])
        if applied_batch_ids != versions.batches:
            corrected = relabel(
                versions.outdated(table.table, applied_batch_ids), versions
            )
            table.upsert(corrected, products=versions.batches)
        return versions


def _join_as_of(df: DataFrame, versions: DataFrame, join_key: str) -> DataFrame:
    matching_versions = semi_join(
        versions, df.select(F.col(join_key).alias("version_of"))
    )
    version_window = Window.partitionBy("version_of").orderBy("valid_from")
    intervals = get_latest_by_key(
        matching_versions, ["version_of", "valid_from"], ["ts", "seq"]
    ).select(
        "version_of",
        "labels",
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
    )
    join_condition = F.expr(
        f"version_of = {join_key} AND valid_from <= ts AND (ts < valid_to) IS NOT FALSE"
    )
    return df.join(intervals, join_condition, "left").select(*df.columns, "labels.*")


@dataclass(frozen=True)
class LiveEnrichment(StreamJob):
    """Enriches order lines from typed change messages with product labels as of order time."""

    name = "live_enrichment"
    columns = ", ".join([LINE_COLUMNS, *PRODUCT_LABELS.values()])

    products: ProductHistoryCache

    def start(self, source: DataFrame) -> StreamingQuery:
        lines = source.filter(events.LINE_ORDERED.occurs()).select(
            "seq", "dt", "ts", "data.*"
        )
        return self.launch_batches(conform_to_schema(lines, LINE_COLUMNS), self._add)

    def read(self) -> DataFrame:
        return conform_to_schema(self._output.read(), self.columns)

    def update_labels(self) -> ProductVersions:
        """Apply late-arriving product changes to stored lines. Runs at the start of every batch."""
        return self.products.update(
            self._output,
            lambda lines, versions: versions.label(
                conform_to_schema(lines, LINE_COLUMNS).distinct()
            ),
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as lines:
            self._output.upsert(self.update_labels().label(lines), batch_id)

    @property
    def _output(self) -> KeyedTable:
        table = VersionedTable(
            self.folder / "output", self.columns, "dt", spanned_by=("ts",)
        )
        return KeyedTable(table, ("seq",))
