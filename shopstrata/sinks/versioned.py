"""Versioned tables with atomic commits, for jobs that read and rewrite the same table.

Each write goes to a new folder and becomes visible only when a ledger entry lists it among the
table's folders. Nothing is modified in place, so a job that fails midway leaves the previous
version readable. Only one writer per table is supported at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Container, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import count
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.spans import ValueRange, in_ranges
from shopstrata.schemas import conform_to_schema
from shopstrata.sinks.files import Folder
from shopstrata.sinks.ledger import Ledger
from shopstrata.sinks.partitioned import parse_partition_value, read_partitions

# Identifies the write that produced a row; later writes sort after earlier ones.
WRITE_COLUMN = "write_id"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 is the empty table before any commit."""

    number: int = 0
    parent: int = 0
    folders: list[str] = field(default_factory=list)
    note: dict[str, Any] = field(default_factory=dict)
    spans: dict[str, dict[str, ValueRange]] = field(default_factory=dict)

    def may_hold(self, folder: str, column: str, ranges: Sequence[ValueRange]) -> bool:
        """Return whether the folder's min/max stats for `column` overlap `ranges` or are absent."""
        if column not in self.spans.get(folder, {}):
            return True
        col_min, col_max = self.spans[folder][column]
        json_ranges = [tuple(map(_to_json_value, bounds)) for bounds in ranges]
        return col_min is not None and any(
            lo <= col_max and col_min <= hi for lo, hi in json_ranges
        )


@dataclass(frozen=True)
class VersionedTable:
    """A table of columnar files with atomic commits, optionally partitioned by one column.

    Each commit records min/max statistics of the `spanned_by` columns for every new folder, which
    `search` uses for data skipping.
    """

    folder: Folder
    columns: str
    partition_by: str | None = None
    file_format: str = "parquet"
    spanned_by: tuple[str, ...] = ()

    def head(self) -> Version:
        """Return the latest committed version.

        Version numbers are contiguous, so an exponential search finds it without listing every
        commit of a long-running stream.
        """

        def is_missing(number: int) -> bool:
            return _format_version(number) not in self._ledger

        bound = next(2**power for power in count() if is_missing(2**power))
        return self.version(
            bisect_left(range(bound), True, bound // 2 + 1, key=is_missing) - 1
        )

    def version(self, number: int) -> Version:
        return (
            Version(**self._ledger.get(_format_version(number)))
            if number
            else Version()
        )

    def pieces(self, version: Version) -> dict[Any, list[str]]:
        """Group the version's folders by partition value, or under None if unpartitioned."""
        by_partition = defaultdict(list)
        for folder in version.folders:
            name = folder.partition("/")[2]
            by_partition[
                parse_partition_value(name, self.columns) if name else None
            ].append(folder)
        return dict(by_partition)

    def read(
        self, partitions: Container | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) at the given version (default: latest)."""
        by_partition = self.pieces(version or self.head())
        selected = [
            value for value in by_partition if partitions is None or value in partitions
        ]
        folders = [folder for value in selected for folder in by_partition[value]]
        return self.read_folders(folders).drop(WRITE_COLUMN)

    def search(self, filters: Mapping[str, Sequence[ValueRange]]) -> DataFrame:
        """Return the rows where every column in `filters` falls within one of its ranges."""
        head = self.head()
        folders = [
            f
            for f in head.folders
            if all(head.may_hold(f, *item) for item in filters.items())
        ]
        df = self.read_folders(folders).drop(WRITE_COLUMN)
        for column, ranges in filters.items() if folders else ():
            df = df.filter(in_ranges(column, ranges))
        return df

    def size(self, folder: str) -> int:
        return (self.folder / "data" / folder).size()

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given data folders, including each row's write ID."""
        data_dir = self.folder / "data"
        schema_ddl = f"{self.columns}, {WRITE_COLUMN} string"
        paths = [(data_dir / folder).path for folder in folders]
        return read_partitions(data_dir, paths, schema_ddl, self.file_format)

    def commit(
        self,
        df: DataFrame,
        *,
        replacing: Container = (),
        dropping: Container[str] = (),
        base: Version | None = None,
        note: dict[str, Any] | None = None,
    ) -> Version:
        """Commit a new version that appends `df` to `base` (default: the latest version).

        The base's partitions in `replacing` and folders in `dropping` are not carried over.
        """
        head = self.head()
        base = base or head
        retained = [
            folder
            for value, folders in self.pieces(base).items()
            if value not in replacing
            for folder in folders
            if folder not in dropping
        ]
        number = head.number + 1
        added = self._write(df, number)
        stats = {
            folder: base.spans[folder] for folder in retained if folder in base.spans
        }
        version = Version(
            number,
            base.number,
            retained + added,
            note or {},
            stats | self._spans(added),
        )
        self._ledger.record(_format_version(number), asdict(version))
        return version

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this `batch_id` or a later one was committed, indicating a replay."""
        return self.head().note.get("batch_id", -1) >= batch_id

    def unused_folders(self, versions_kept: int) -> list[str]:
        """List paths unreferenced by the last `versions_kept` versions, to archive or delete."""
        head, data_dir = self.head(), self.folder / "data"
        retained = map(
            self.version,
            range(max(head.number - versions_kept, 0) + 1, head.number + 1),
        )
        referenced = {folder for version in retained for folder in version.folders}
        # Skip writes newer than the latest version, as they may be about to be committed.
        writes = [
            name for name in data_dir.names() if name < _write_prefix(head.number + 1)
        ]
        candidates = [folder for name in writes for folder in self._folders_of(name)]
        return [
            (data_dir / folder).path
            for folder in candidates
            if folder not in referenced
        ]

    def _write(self, df: DataFrame, number: int) -> list[str]:
        write_dir = _write_prefix(number) + uuid.uuid4().hex[:12]
        target = self.folder / "data" / write_dir
        partition_cols = [self.partition_by] if self.partition_by else []
        output_df = conform_to_schema(df, self.columns).hint(
            "rebalance", *partition_cols
        )
        if self.spanned_by:
            # Sorting lets range queries skip most pages in the folders that cannot be pruned.
            output_df = output_df.sortWithinPartitions(
                *partition_cols, self.spanned_by[0]
            )
        output_df.write.save(target.path, self.file_format, partitionBy=partition_cols)
        return self._folders_of(write_dir)

    def _spans(self, folders: list[str]) -> dict[str, dict[str, ValueRange]]:
        """Compute min/max statistics for the folders of a single write (one per partition)."""
        if not (self.spanned_by and folders):
            return {}
        min_max_exprs = [
            F.array(F.min(column), F.max(column)) for column in self.spanned_by
        ]
        grouped = self.read_folders(folders).groupBy(self.partition_by or F.lit(None))
        by_partition = self.pieces(Version(folders=folders))
        stats = {
            folder: dict.fromkeys(self.spanned_by, (None, None)) for folder in folders
        }
        for value, *ranges in grouped.agg(*min_max_exprs).collect():
            json_ranges = (tuple(map(_to_json_value, bounds)) for bounds in ranges)
            stats[by_partition[value][0]] = dict(
                zip(self.spanned_by, json_ranges, strict=True)
            )
        return stats

    def _folders_of(self, write_dir: str) -> list[str]:
        """Return a write's partition folders, or its own folder if it is unpartitioned."""
        names = (self.folder / "data" / write_dir).names()
        return (
            [f"{write_dir}/{name}" for name in names]
            if all("=" in n for n in names)
            else [write_dir]
        )

    @property
    def _ledger(self) -> Ledger:
        return Ledger(self.folder / "versions")


def find_unused_folders(
    root: Folder, versions_kept: int, max_depth: int = 3
) -> list[str]:
    """List the unused folders of all versioned tables up to `max_depth` levels below `root`."""
    if (root / "versions").exists():
        return VersionedTable(root, columns="").unused_folders(versions_kept)
    children = (
        [root / name for name in root.names()]
        if max_depth and not root.is_file()
        else []
    )
    unused = (
        find_unused_folders(child, versions_kept, max_depth - 1) for child in children
    )
    return [path for paths in unused for path in paths]


def _to_json_value(value: Any) -> Any:
    """Convert a value to a JSON-serializable form that preserves sort order."""
    return value.isoformat() if isinstance(value, date) else value


def _format_version(number: int) -> str:
    return f"{number:010d}"


def _write_prefix(number: int) -> str:
    return f"{WRITE_COLUMN}={_format_version(number)}-"
