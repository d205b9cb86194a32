"""Helpers for running NumPy code over a DataFrame in size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shopstrata.schemas import struct_of
from shopstrata.session import scratch_folder

# Intermediate arrays take tens of times as much memory as the slice itself.
SLICE_BYTES = 2 * 2**20

BatchFunction = Callable[[pa.RecordBatch], Iterable[Sequence]]
PartitionFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]


def map_batches(
    df: DataFrame, func: BatchFunction, schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply `func` to each batch slice. It must yield tuples with one array per output column.

    Excluding its last row, a slice holds at most `slice_bytes` of string and binary data,
    including eight bytes of overhead per row.
    """
    return map_partitions(
        df,
        lambda batches: chain.from_iterable(map(func, batches)),
        schema_ddl,
        slice_bytes,
    )


def map_partitions(
    df: DataFrame,
    func: PartitionFunction,
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_batches`, but call `func` once per partition with an iterator over its slices."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(struct_of(schema_ddl))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in func(
            chunk for batch in batches for chunk in _slice_batch(batch, slice_bytes)
        ):
            yield pa.record_batch(list(arrays), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)


def map_groups(
    df: DataFrame,
    keys: str | list[str],
    func: Callable[[pa.RecordBatch], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each group. It must return one array per output column.

    Groups are loaded into memory in full, so their size must be bounded.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(struct_of(schema_ddl))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(pa.concat_batches(group.to_batches()))), schema=arrow_schema
        )

    return df.groupBy(keys).applyInArrow(process_group, schema_ddl)


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(batch.num_rows, 8)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // slice_bytes
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, counts)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is much faster than the hashing in `np.unique`."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive that spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = scratch_folder(spark)
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.create_file(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / archive_name).path)
