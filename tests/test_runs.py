"""Test that incremental builds and runs resumed after a failure produce the same tables."""

import re
from dataclasses import replace

import pyarrow.compute as pc
import pytest
from shopstrata.days import ALL_DAYS, OPEN_END_DATE, Days
from shopstrata.dimensions import user_history
from shopstrata.facts.interactions import cart_adds
from shopstrata.facts.orders import order_flow, order_lines
from shopstrata.facts.traffic import logins
from shopstrata.plans import layers, runs
from shopstrata.plans.views import register_views
from shopstrata.reports import trade
from shopstrata.serving.delivery import get_serving_table
from shopstrata.sinks.files import Folder
from shopstrata.sources.archive import Archive
from shopstrata.summaries.daily import user_orders
from shopstrata.summaries.to_date import (
    correct_order_totals,
    user_login_totals,
    user_order_totals,
)
from shopstrata.warehouse import Warehouse
from tests.inbox import make_insert_message, make_payment_message
from tests.made_up_shop import LOADED_DAYS
from tests.support import (
    InMemoryRawTables,
    assert_rows,
    assert_same_rows,
    june,
    run_reference_sql,
)

LAST_DAY = LOADED_DAYS[-1]
PROMOTION_DIMENSIONS = {"dim_promotion_pos", "dim_promotion_refer"}
CHECKED_TABLES = [
    table
    for layer in layers.LAYERS
    for table in layer.tables
    if table.name not in PROMOTION_DIMENSIONS
]


@pytest.fixture(scope="module")
def grown(spark, shop_dir, tmp_path_factory):
    """Return an ORC warehouse after a backfill and two daily runs for the last day."""
    root = Folder(spark, str(tmp_path_factory.mktemp("grown")))
    warehouse = Warehouse(root, Archive(Folder(spark, shop_dir)), file_format="orc")
    runs.backfill(warehouse, Days(LOADED_DAYS[0], june(19)), days_per_run=31)
    # Some names in the test data contain tabs, so tables build but some report loads are cancelled.
    runs.run_steps(warehouse, Days.only(LAST_DAY), runs.BUILD_STEPS)
    for _ in range(2):
        with pytest.raises(runs.ReportsCancelled):
            runs.run_day(warehouse, LAST_DAY)
    return warehouse


def test_rerun_does_not_duplicate_serving_rows(grown):
    report = layers.REPORTS.by_name["ads_user_change"]
    assert_rows(get_serving_table(grown, report).read().select("dt"), (LAST_DAY,))


def test_stored_tables_can_be_queried_with_sql(grown, spark):
    register_views(grown)
    row_count = spark.sql("SELECT count(*) FROM ads_user_change").first()[0]
    assert row_count == len(list(Days(LOADED_DAYS[0], LAST_DAY)))


@pytest.mark.parametrize(
    "table", [user_history, order_flow], ids=lambda table: table.name
)
def test_stateful_table_handles_skipped_days_and_reruns(folder, shop_dir, table):
    warehouse = Warehouse(folder, Archive(Folder(folder.spark, shop_dir)))
    for day in (june(12), june(18), june(19), june(20), june(19)):
        warehouse.build([table], Days.only(day))
    assert_same_rows(
        warehouse.published(table).toArrow(), run_reference_sql(table.name, shop_dir)
    )


def test_totals_preserve_bootstrapped_history_across_date_gap(folder, shop_dir):
    warehouse = Warehouse(folder, Archive(Folder(folder.spark, shop_dir)))
    warehouse.build_only({user_login_totals: Days.only(june(13))})
    for table in (logins, user_login_totals):
        warehouse.build([table], Days.only(june(17)))
    totals_df = warehouse.published(user_login_totals, Days.only(june(17)))
    assert_same_rows(
        totals_df.toArrow(),
        run_reference_sql("dws_user_login_td", shop_dir, [june(17)]),
    )


def test_backfill_resumes_without_reprocessing_finished_days(
    folder, shop_dir, monkeypatch
):
    warehouse = Warehouse(
        folder, Archive(Folder(folder.spark, shop_dir)), [user_login_totals]
    )
    start_dates = []

    def fail_once(_, days):
        start_dates.append(days.first)
        if start_dates == [june(17), june(19)]:
            raise ConnectionError

    monkeypatch.setattr(runs, "BUILD_STEPS", (*runs.BUILD_STEPS, ("stop", fail_once)))
    with pytest.raises(ConnectionError):
        runs.backfill(warehouse, Days(june(17), june(20)), days_per_run=2)
    assert runs.finished_days(warehouse) == {june(17), june(18)}

    runs.backfill(warehouse, Days(june(17), june(20)), days_per_run=2)
    assert start_dates == [june(17), june(19), june(19)]
    expected = run_reference_sql(
        "dws_user_login_td", shop_dir, Days(june(17), june(20))
    )
    assert_same_rows(warehouse.published(user_login_totals).toArrow(), expected)


def test_run_stops_on_failure_and_resumes_from_failed_step(folder):
    warehouse = Warehouse(folder, raw=None)
    executed_steps = []
    failures = [ConnectionError]

    def make_step(name):
        def run(*_):
            executed_steps.append(name)
            if name == "b" and failures:
                raise failures.pop()

        return name, run

    steps = [make_step(name) for name in "abc"]
    with pytest.raises(ConnectionError):
        runs.run_steps(warehouse, Days.only(june(1)), steps)
    runs.run_steps(warehouse, Days.only(june(1)), steps)
    runs.run_steps(warehouse, Days.only(june(1)), steps)
    assert "".join(executed_steps) == "ab" + "bc" + "abc"


def make_raw_inserts(spark, *changes):
    """Build raw tables containing only the given (landing date, feed, data) inserts."""
    messages = (
        dict(zip(("dt", "feed", "data"), change, strict=True)) for change in changes
    )
    return InMemoryRawTables(
        spark, [{"type": "insert", **message} for message in messages]
    )


def test_open_partition_stays_empty_after_last_order_completes(folder):
    completion = {
        "order_id": "1",
        "order_status": "1004",
        "create_time": "2026-06-02 10:00:00",
    }
    raw = make_raw_inserts(
        folder.spark,
        (june(1), "order_info", {"id": "1"}),
        (june(2), "order_status_log", completion),
        (june(3), "order_info", {"id": "1"}),
    )
    warehouse = Warehouse(folder, raw)
    for day, partition_date in ((1, OPEN_END_DATE), (2, june(2)), (3, june(2))):
        warehouse.build([order_flow], Days.only(june(day)))
        assert_rows(
            warehouse.read(order_flow).select("order_id", "dt"), ("1", partition_date)
        )


def test_landing_date_rerun_replaces_only_its_rows_in_earlier_partitions(folder):
    on_time, late = (
        (june(day), "cart_info", {"id": str(day), "create_time": "2026-06-01 10:00:00"})
        for day in (1, 2)
    )
    warehouse = Warehouse(folder, make_raw_inserts(folder.spark, on_time, late))
    for day in (1, 2, 2):
        warehouse.build([cart_adds], Days.only(june(day)))
    assert_rows(
        warehouse.read(cart_adds, Days.only(june(1))).select("id"), ("1",), ("2",)
    )

    corrected_warehouse = replace(
        warehouse, raw=make_raw_inserts(folder.spark, on_time)
    )
    corrected_warehouse.build([cart_adds], Days.only(june(2)))
    assert_rows(corrected_warehouse.read(cart_adds).select("id"), ("1",))


def test_late_order_lines_correct_only_affected_users_without_rewriting_files(folder):
    def make_order(landing_day, user, order_date):
        line = {
            "order_id": f"{user}{landing_day}",
            "create_time": f"{order_date} 10:00:00",
            "sku_num": 1,
        }
        header = {"id": line["order_id"], "user_id": user}
        return (june(landing_day), "order_info", header), (
            june(landing_day),
            "order_detail",
            line,
        )

    orders = (
        *make_order(1, "a", june(1)),
        *make_order(1, "b", june(1)),
        *make_order(3, "a", "2020-01-01"),
    )
    warehouse = Warehouse(
        folder, make_raw_inserts(folder.spark, *orders, *make_order(3, "c", june(2)))
    )
    for table in (order_lines, user_orders, user_order_totals):
        warehouse.build([table], Days(june(1), june(2)))
    original_files = warehouse.read(user_order_totals).inputFiles()

    warehouse.build([order_lines], Days.only(june(3)))
    runs.restate_earlier_days(warehouse, Days.only(june(3)))
    correct_order_totals(warehouse, Days.only(june(3)))
    warehouse.build([user_order_totals], Days.only(june(3)))
    totals_df = warehouse.read(user_order_totals)
    assert set(original_files) <= set(totals_df.inputFiles())
    expected = {"a": {1: 2, 2: 2, 3: 2}, "b": {1: 1, 2: 1, 3: 1}, "c": {2: 1, 3: 1}}
    assert_rows(
        totals_df.select("user_id", "dt", "order_count_td"),
        *(
            (user, june(day), n)
            for user, counts in expected.items()
            for day, n in counts.items()
        ),
    )
    corrections_df = folder.spark.read.parquet(
        f"{folder.path}/dws_user_order_td_corrections"
    )
    assert_rows(corrections_df.select("user_id"), ("a",), ("a",), ("c",))


def test_time_to_pay_scans_only_partitions_with_payments_on_report_date(folder):
    def make_completed_order(day):
        row = {
            "id": str(day),
            "order_id": str(day),
            "create_time": f"{june(day)} 10:00:00",
        }
        messages = (
            make_insert_message("order_info", 0, **row),
            make_payment_message(0, **row, callback_time=f"{june(day)} 10:00:0{day}"),
            make_insert_message("order_status_log", 0, **row, order_status="1004"),
        )
        return [message | {"dt": june(day)} for message in messages]

    raw = InMemoryRawTables(
        folder.spark, [row for day in (1, 2, 3) for row in make_completed_order(day)]
    )
    warehouse = Warehouse(folder, raw)
    warehouse.build([order_flow], ALL_DAYS)
    report_df = trade.time_to_pay.compute(warehouse, Days.only(june(2)))
    assert_rows(report_df, (june(2), 2))
    assert [file.split("/")[-2] for file in report_df.inputFiles()] == [f"dt={june(2)}"]
