"""Tests that sinks stay consistent across reruns, redelivered batches and partial writes."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopstrata.days import Days
from shopstrata.serving.bulk import LabelledTable
from shopstrata.serving.history import MergeMode, merge_report
from shopstrata.session import scratch_folder
from shopstrata.sinks.delimited import (
    read_delimited,
    read_delimited_strict,
    write_delimited,
)
from shopstrata.sinks.keyed import KeyedTable
from shopstrata.sinks.ledger import Ledger
from shopstrata.sinks.partitioned import PartitionedTable
from shopstrata.sinks.versioned import VersionedTable
from tests.support import assert_rows, frame, june

COLUMNS = "key string, n bigint, dt date"


def make_rows(spark, *rows):
    return frame(spark, COLUMNS, *((key, n, day and june(day)) for key, n, day in rows))


def with_write_failure(df):
    """Add an expression that raises an error when the DataFrame is written."""
    return df.withColumn("n", F.coalesce(F.raise_error("lost"), "n"))


def test_overwrite_clears_partitions_in_range_without_new_rows(spark, folder):
    table = PartitionedTable(folder, COLUMNS)
    assert_rows(table.read())
    table.overwrite(
        make_rows(spark, ("a", 1, 1), ("b", 1, 2), ("c", 1, 3), ("d", 1, None))
    )
    table.overwrite(make_rows(spark, ("b", 2, 2)), dt=Days(june(2), june(3)))
    assert_rows(table.read().select("key", "n"), ("a", 1), ("b", 2), ("d", 1))
    assert_rows(table.read(dt=Days(last=june(1))).select("key"), ("a",))


def test_failed_commit_leaves_previous_version_readable(spark, folder):
    table = VersionedTable(folder, COLUMNS, "dt")
    first_version = table.commit(make_rows(spark, ("a", 1, 1), ("b", 1, 2)))
    with pytest.raises(Exception, match="lost"):
        table.commit(with_write_failure(table.read()), replacing={june(1), june(2)})
    assert table.head() == first_version

    table.commit(table.read({june(2)}).withColumn("n", F.lit(2)), replacing={june(2)})
    assert_rows(table.read().select("key", "n"), ("a", 1), ("b", 2))
    assert_rows(
        table.read(version=first_version).select("key", "n"), ("a", 1), ("b", 1)
    )
    assert table.unused_folders(versions_kept=2) == []
    assert table.unused_folders(versions_kept=1) == [
        f"{folder.path}/data/{first_version.folders[1]}"
    ]


def test_head_returns_latest_version_for_any_history_length(folder):
    table = VersionedTable(folder, COLUMNS)
    ledger = Ledger(folder / "versions")
    for version_number in range(1, 19):
        assert table.head().number == version_number - 1
        ledger.record(f"{version_number:010d}", {"number": version_number})


def test_ledger_entry_cannot_be_overwritten(folder):
    Ledger(folder).record("label", {"writer": 1})
    with pytest.raises(FileExistsError):
        Ledger(folder).record("label", {"writer": 2})
    assert Ledger(folder).get("label") == {"writer": 1}


@pytest.mark.parametrize(("summed", "total"), [((), 3), (("n",), 1 + 2 + 3)])
def test_keyed_table_skips_redelivered_batches_and_compacts_files(
    spark, folder, summed, total
):
    versioned_table = VersionedTable(folder, COLUMNS, "dt")
    table = KeyedTable(versioned_table, ("dt", "key"), summed=summed, most_pieces=2)
    for batch_id in (1, 2, 2, 3, 3):
        table.upsert(
            make_rows(spark, (None, batch_id, 1), ("own day", 0, 1 + batch_id)),
            batch_id,
        )
    assert_rows(table.read().select("key", "n"), (None, total), *[("own day", 0)] * 3)
    assert len(versioned_table.pieces(versioned_table.head())[june(1)]) == 1


@pytest.mark.parametrize(
    ("mode", "kept"), [("replace_day", []), ("distinct_union", [(None, 1)])]
)
def test_merge_report_is_idempotent(spark, folder, mode, kept):
    history = VersionedTable(folder, COLUMNS, "dt")
    merge_report(history, make_rows(spark, ("a", 1, 1), (None, 1, 2)), MergeMode(mode))
    for _ in range(2):
        merge_report(history, make_rows(spark, (None, 2, 2)), MergeMode(mode))
    assert_rows(history.read().select("key", "n"), ("a", 1), (None, 2), *kept)


def test_delimited_files_round_trip_and_flag_malformed_lines(spark, folder):
    df = make_rows(
        spark, *((key, None, 1) for key in (None, "", "\\N", "a\tb\r\n", "\\n"))
    )
    write_delimited(df, folder / "files")
    assert_rows(read_delimited_strict(folder / "files", COLUMNS), *df.collect())

    (Path(folder.path) / "files" / "by-hand.txt").write_text(
        "short\t1\nword\tone\t\\N\n"
    )
    malformed_df = read_delimited(folder / "files", COLUMNS).filter("malformed")
    assert_rows(malformed_df.select("key"), ("short",), ("word",))
    with pytest.raises(Exception, match="malformed line"):
        read_delimited_strict(folder / "files", COLUMNS).collect()


def test_label_is_consumed_only_by_successful_load(spark, folder):
    def make_batch(malformed_count):
        df = make_rows(spark, *(("a", n, 1) for n in range(10)))
        return df.withColumn("malformed", F.col("n") < malformed_count)

    table = LabelledTable(folder, COLUMNS)
    assert table.submit("day", make_batch(malformed_count=2)).status == "cancelled"
    with pytest.raises(Exception, match="lost"):
        table.submit("day", with_write_failure(make_batch(malformed_count=0)))
    assert_rows(table.read())

    assert table.submit("day", make_batch(malformed_count=1)).status == "loaded"
    assert (
        LabelledTable(folder, COLUMNS)
        .submit("day", make_batch(malformed_count=0))
        .status
        == "duplicate"
    )
    assert table.read().count() == 9


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    path = scratch_folder(spark).path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir.rstrip("/") + "/")
