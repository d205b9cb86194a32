"""Test helpers for comparing DataFrames to expected rows or DuckDB and running cases in parallel."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shopstrata.crosscheck import build_standalone_sql
from shopstrata.schemas import struct_of
from shopstrata.sources import feeds

MAX_CONCURRENT_CASES = 5


def june(day: int) -> date:
    return date(2026, 6, day)


def frame(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from the rows without starting a Python worker."""
    records = [dict(zip(struct_of(schema).names, row, strict=True)) for row in rows]
    return spark.createDataFrame(to_arrow_table(schema, records), struct_of(schema))


def to_arrow_table(schema: str, records: Iterable[dict]) -> pa.Table:
    """Convert records to an Arrow table with the given schema. Missing fields become null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(struct_of(schema)))


class InMemoryRawTables:
    """Raw tables that hold only the given messages and snapshot rows, in the order given."""

    def __init__(self, spark, rows):
        self._spark = spark
        self._rows = [
            {"seq": offset, "ts": offset, **row} for offset, row in enumerate(rows)
        ]

    def log(self, days):
        return self._frame(feeds.LOG_COLUMNS, days, lambda row: "common" in row)

    def changes(self, feed, days):
        return self._frame(
            feeds.change_columns([feed]), days, lambda row: row.get("feed") == feed
        )

    def snapshot(self, feed, days):
        schema = f"dt date, {feeds.snapshot_columns(feed)}"
        return self._frame(schema, days, lambda row: row.get("listed_in") == feed)

    def _frame(self, schema, days, predicate):
        table = to_arrow_table(schema, filter(predicate, self._rows))
        return self._spark.createDataFrame(table).where(days.covers("dt"))


def read_records(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order."""
    assert Counter(map(_to_hashable, df.collect())) == Counter(
        map(_to_hashable, expected)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows, including duplicates. Match columns by name."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected.select(actual.column_names))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}\nmissing: {missing[:3]}"


def brute_force_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Compute the connected components of a graph by brute force."""
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def connect_duckdb(
    data_dir: str | Path, report_days: Iterable[date] = ()
) -> duckdb.DuckDBPyConnection:
    """Open DuckDB with a view per table in `data_dir`. `report_days` overrides the SQL's dates."""
    connection = duckdb.connect(config={"threads": "2"})
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    if days := ", ".join(f"DATE '{day}'" for day in report_days):
        connection.execute(f"SET VARIABLE report_days = [{days}]")
    return connection


def run_reference_sql(
    name: str, data_dir: str | Path, report_days: Iterable[date] = ()
) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    return (
        connect_duckdb(data_dir, report_days)
        .sql(build_standalone_sql(name))
        .to_arrow_table()
    )


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, test_func: Callable, run_case: Callable[..., Any]
) -> Iterator[dict[tuple, Future]]:
    """Submit `run_case` for each selected test case and yield futures keyed by case parameters.

    Cases spend most of their time waiting on Spark, so running them concurrently saves minutes.
    """
    selected = [item for item in request.session.items if item.function is test_func]
    cases = [tuple(item.callspec.params.values()) for item in selected]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    try:
        yield {case: pool.submit(run_case, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def _count_rows(table: pa.Table) -> Counter:
    records = table.to_pylist()
    for record in records:
        # JSON formatting and key order are unspecified, so compare the parsed fields.
        if "payload" in record:
            record["payload"] = sorted(json.loads(record["payload"]).items())
    return Counter(map(_to_hashable, records))


def _to_hashable(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.items()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
