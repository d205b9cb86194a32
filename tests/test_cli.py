"""End-to-end CLI tests, from source tables to a built warehouse layer."""

import re
import shlex
import uuid

import pytest

from shopstrata import cli
from shopstrata.days import yesterday
from shopstrata.dimensions import provinces
from shopstrata.dimensions.calendar import read_calendar
from shopstrata.plans import runs
from shopstrata.serving.bulk import CANCELLED, LoadResult
from shopstrata.streaming.trade_windows import ProvinceOrderWindows
from shopstrata.warehouse import Warehouse
from tests.support import assert_rows, assert_same_rows, frame, run_reference_sql


@pytest.fixture
def run(spark, folder, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(["--warehouse", folder.path, *shlex.split(command)])


@pytest.mark.parametrize(
    "command", ["extract", "load-logs", "facts", "reports", "run-day"]
)
def test_jobs_default_to_yesterday(command):
    assert (
        cli.build_parser().parse_args(["--warehouse", "w", command]).day == yesterday()
    )


def test_rejects_table_from_another_layer(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["--warehouse", "w", "facts", "--table", "dim_sku"]
        )
    assert "invalid choice" in capsys.readouterr().err


def test_cancelled_report_fails_run_and_leaves_day_unfinished(run, folder, monkeypatch):
    load_results = [LoadResult("unfit", CANCELLED, 1, 1, 0)]
    warehouse = Warehouse(folder, raw=None)
    monkeypatch.setattr(runs, "DAILY_STEPS", runs.DAILY_STEPS[-1:])
    monkeypatch.setattr(runs, "load_report_files", lambda *_: load_results)
    with pytest.raises(SystemExit, match="unfit"):
        run("run-day")
    assert not runs.finished_days(warehouse)

    load_results.clear()
    run("run-day")
    assert runs.finished_days(warehouse) == {yesterday()}


def test_calendar_covers_requested_date_range(run, folder, shop_dir):
    run(
        f"--archive {shop_dir} draft-calendar 2026-06-18 2026-06-20 {folder.path}/draft"
    )
    run(f"load-calendar {folder.path}/draft")
    calendar_df = read_calendar(Warehouse(folder, raw=None)).select(
        "day", "is_workday", "holiday_id"
    )
    assert_rows(calendar_df, ("18", "1", None), ("19", "0", "a"), ("20", "0", None))


def test_query_writes_result_and_fails_if_output_exists(run, folder, shop_dir):
    command = f"--archive {shop_dir} query mask_user_contacts {folder.path}/result"
    run(command)
    with pytest.raises(Exception, match="already exists"):
        run(command)
    result_df = folder.spark.read.parquet(f"{folder.path}/result")
    assert_same_rows(
        result_df.toArrow(), run_reference_sql("mask_user_contacts", shop_dir)
    )


def test_check_day_count_matches_sql_join_of_stored_and_raw_tables(
    run, folder, shop_dir, capsys
):
    run(f"--archive {shop_dir} facts --table dwd_cart_snapshot --day 2026-06-19")
    run("check-day --day 2026-06-19")
    count_match = re.search(
        r"dwd_cart_snapshot *\|2026-06-19\|(\d+)", capsys.readouterr().out
    )

    statement = (
        "SELECT id FROM dwd_cart_snapshot JOIN ods_cart_info_full USING (dt, id)"
    )
    run(f"--archive {shop_dir} sql '{statement}' {folder.path}/answer")
    assert (
        folder.spark.read.parquet(f"{folder.path}/answer").count()
        == int(count_match[1])
        > 0
    )


def test_reports_missing_archive_option(run):
    with pytest.raises(SystemExit, match="--archive"):
        run("receive")
