"""Tables that support upserts by primary key."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.picks import get_latest_by_key
from shopstrata.sinks.versioned import WRITE_COLUMN, Version, VersionedTable


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append rows and reads deduplicate them by key.

    This keeps the cost of a micro-batch independent of the table's size. When a partition has more
    than `most_pieces` writes, the newest are compacted into one. An older write is included only
    once the newer ones total at least half its size. The latest row per key is chosen by
    `newest_by`, with ties going to the last write. A key must stay in the same partition.

    Columns in `summed` are accumulated per key instead of overwritten.
    """

    table: VersionedTable
    keys: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    summed: tuple[str, ...] = ()
    most_pieces: int = 16

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, **progress: object
    ) -> None:
        """Atomically upsert rows with unique keys. Replaying a committed `batch_id` is a no-op.

        The writer's `progress` is merged into the table's `note` metadata in the same commit.
        """
        if batch_id is not None:
            if self.table.has_batch(batch_id):
                return
            progress["batch_id"] = batch_id
        self._fold(self.table.commit(df, note=self.table.head().note | progress))

    def read(
        self, partitions: Container | None = None, version: Version | None = None
    ) -> DataFrame:
        """Return one row per key. Partitions that consist of a single write need no shuffle."""
        single_write, multi_write = [], []
        for value, folders in self.table.pieces(version or self.table.head()).items():
            if partitions is None or value in partitions:
                (multi_write if len(folders) > 1 else single_write).extend(folders)
        df = self.table.read_folders(single_write).drop(WRITE_COLUMN)
        return df.unionByName(self._merged(multi_write)) if multi_write else df

    def _merged(self, folders: list[str]) -> DataFrame:
        df = self.table.read_folders(folders)
        order_cols = [*self.newest_by, WRITE_COLUMN]
        if not self.summed:
            return get_latest_by_key(df, self.keys, order_cols).drop(WRITE_COLUMN)
        overwrite_cols = df.drop(*self.keys, *self.summed, WRITE_COLUMN).columns
        return df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.summed),
            *(
                F.max_by(name, F.struct(*order_cols)).alias(name)
                for name in overwrite_cols
            ),
        )

    def _fold(self, version: Version) -> None:
        to_compact = []
        for folders in self.table.pieces(version).values():
            if len(folders) > self.most_pieces:
                sizes = list(map(self.table.size, folders))
                start = len(folders) - 2
                while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                    start -= 1
                to_compact += folders[start:]
        if to_compact:
            self.table.commit(
                self._merged(to_compact), dropping=to_compact, note=version.note
            )
