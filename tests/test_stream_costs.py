"""Tests that micro-batch cost scales with batch size rather than with accumulated history."""

import pytest
from pyspark.sql import functions as F

from shopstrata.operators import spans
from shopstrata.sinks.versioned import VersionedTable, find_unused_folders
from shopstrata.sources.archive import RULE_COLUMNS
from shopstrata.streaming.enrichment import CachedHistory
from shopstrata.streaming.lateness import LatenessClassifier
from shopstrata.streaming.memory import StateTable
from shopstrata.streaming.orders import OrderLineAssembly
from shopstrata.streaming.payments import PaymentMatching
from shopstrata.streaming.routing import DimensionSync
from tests.inbox import (
    DIMENSION_RULES,
    make_insert_message,
    make_payment_message,
    epoch_seconds_at,
)
from tests.support import assert_rows, frame, june

BATCHES, ORDERS_PER_BATCH = 10, 5


def make_order_batch(batch_id):
    """Yield new orders and payments for the previous batch. Batches are 100 seconds apart."""
    ts = epoch_seconds_at(1) + 100 * batch_id
    for order_id in range(
        1000 + batch_id * ORDERS_PER_BATCH, 1000 + (batch_id + 1) * ORDERS_PER_BATCH
    ):
        yield make_insert_message("order_info", ts, id=str(order_id))
        yield make_insert_message(
            "order_detail", ts, id=str(order_id), order_id=str(order_id)
        )
        yield make_payment_message(ts, order_id=str(order_id - ORDERS_PER_BATCH))


@pytest.mark.parametrize(
    ("kind", "rows_read", "rows_made"),
    [
        (OrderLineAssembly, 10, 50),
        (PaymentMatching, 5, 45),
        (LatenessClassifier, 0, 150),
    ],
)
def test_rows_scanned_stay_bounded_across_same_day_batches(
    spark, folder, inbox, monkeypatch, kind, rows_read, rows_made
):
    def spy_on(cls, method_name):
        def spy(*args):
            lookup_dfs.append(original_method(*args))
            return lookup_dfs[-1]

        original_method = getattr(cls, method_name)
        monkeypatch.setattr(cls, method_name, spy)

    lookup_dfs = []
    spy_on(VersionedTable, "search")
    spy_on(StateTable, "recall")
    dictionary_df = frame(spark, "id string, name string, parent_id string")
    job = kind(folder, dictionary_df) if kind is PaymentMatching else kind(folder)
    for batch_id in range(BATCHES):
        job.catch_up(inbox.send_changes(*make_order_batch(batch_id)))

    rows_scanned = [
        spark.read.parquet(*files).count()
        for df in lookup_dfs
        if (files := df.inputFiles())
    ]
    assert len(lookup_dfs) >= BATCHES
    assert max(rows_scanned, default=0) == rows_read
    assert job.read().count() == rows_made


def test_lateness_classifier_deduplicates_payloads_without_caching_input(
    spark, folder, inbox, monkeypatch
):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def spy(job, batch_df, batch_id):
        observed.append(
            (
                batch_df.filter("data IS NOT NULL").count(),
                get_cached_rdd_ids() - cached_before,
            )
        )
        original_method(job, batch_df, batch_id)

    observed = []
    cached_before = get_cached_rdd_ids()
    original_method = LatenessClassifier._sort_out
    monkeypatch.setattr(LatenessClassifier, "_sort_out", spy)
    duplicates = [make_insert_message("order_info", 1, id="7") | {"seq": 1}] * 50
    job = LatenessClassifier(folder).catch_up(inbox.send_changes(*duplicates))

    assert observed == [(1, set())]
    assert (job.folder / "staging").names() == []
    assert_rows(job.read().select("data.id"), ("7",))
    assert_rows(job.account(), (june(1), "order_info", 1, 49, 0))


def test_small_batches_do_not_rewrite_or_reload_large_dimension(spark, folder):
    def make_changes(batch_id, row_count):
        return spark.range(row_count, numPartitions=1).selectExpr(
            *("'dim_sku' sink_table", "'update' type", "'id' field_names", "id row_id"),
            *(f"{batch_id} batch_id", f"{batch_id} ts", f"id * 100 + {batch_id} seq"),
            f"to_json(named_struct('name', md5(string(id + {batch_id})))) payload",
        )

    sync = DimensionSync(folder, lambda: frame(spark, RULE_COLUMNS, *DIMENSION_RULES))
    history = sync.history("dim_sku")
    cache = CachedHistory(history.table, "name string")
    history.upsert(make_changes(0, 50_000), 0)
    cache.current()
    [(base_folder, cached_base)] = cache._pieces.items()
    for batch_id in range(1, 41):
        history.upsert(make_changes(batch_id, 2), batch_id)
        versions_df, latest_batch_id = cache.current()
        assert history.table.head().folders[0] == base_folder
        assert cache._pieces[base_folder] is cached_base

    assert (latest_batch_id, versions_df.filter(F.col("batch_id") > 0).count()) == (
        40,
        80,
    )
    assert len(history.table.head().folders) <= history.most_pieces
    assert len(find_unused_folders(folder, versions_kept=1)) == 32
    cache.release()


def test_time_ranges_split_at_largest_gaps_and_cover_all_timestamps(spark, monkeypatch):
    monkeypatch.setattr(spans, "MOST_SPANS", 3)
    timestamps_df = frame(spark, "ts bigint", *zip([0, 10, 4000, 90_000, 2**63 - 1]))
    assert spans.get_time_ranges(timestamps_df, 1, 2) == [
        (-1, 4002),
        (89_999, 90_002),
        (2**63 - 2, 2**63 - 1),
    ]
    assert spans.get_time_ranges(timestamps_df.limit(0), 1, 2) == []
