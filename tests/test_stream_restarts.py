"""Test that arrival order, batch sizes, restarts and replays do not change streaming results."""

from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopstrata.streaming import queries
from tests.support import assert_same_rows, side_by_side, run_reference_sql

STREAMED_TABLES = ("app_log", "db_changes", "landing_lines")
DELIVERY_COUNT = 3

JOBS = """realtime_warehouse_run stream_order_detail stream_pay_detail stream_log_split
    stream_change_routing stream_dim_upsert stream_fact_split stream_late_and_repeated_rows
    stream_traffic_windows stream_page_visitor_windows stream_user_return_windows
    stream_keyword_windows stream_user_trade_windows stream_province_order_windows
    stream_sku_order_windows stream_live_dimension_lookup""".split()


@pytest.fixture(scope="module")
def outcomes(request, spark, shop_dir, tmp_path_factory):
    # Cache one scratch folder per session so rerunning a query restarts it from its checkpoint.
    cached_scratch_folder = cache(queries.scratch_folder)
    input_root = tmp_path_factory.mktemp("inboxes")

    def run_with_restarts(job):
        session = spark.newSession()
        input_dir = input_root / job
        for delivery_index in range(DELIVERY_COUNT):
            deliver_messages(
                Path(shop_dir), input_dir, delivery_index, in_day_order="late" in job
            )
            if delivery_index == DELIVERY_COUNT - 1:
                remove_last_commits(Path(cached_scratch_folder(session).path))
            result_df = getattr(queries, job)(session, str(input_dir))
        return result_df.toArrow(), run_reference_sql(job, shop_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(queries, "scratch_folder", cached_scratch_folder)
        with side_by_side(
            request, test_result_equals_the_sql_over_all_rows, run_with_restarts
        ) as futures:
            yield futures


@pytest.mark.parametrize("job", JOBS)
def test_result_equals_the_sql_over_all_rows(outcomes, job):
    assert_same_rows(*outcomes[job,].result())


def deliver_messages(
    source_dir: Path, input_dir: Path, delivery_index: int, in_day_order: bool
) -> None:
    """Write the next batch of shuffled messages to the input directory; duplicates may span batches."""
    if delivery_index == 0:
        input_dir.mkdir()
        for table_path in source_dir.iterdir():
            if table_path.stem in STREAMED_TABLES:
                (input_dir / table_path.name).mkdir()
            else:
                (input_dir / table_path.name).symlink_to(table_path)
    for table_name in STREAMED_TABLES:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        table, batch_size = (
            table.sort_by("dt") if in_day_order else table
        ), table.num_rows // DELIVERY_COUNT + 1
        batch = table.slice(delivery_index * batch_size, batch_size)
        pq.write_table(
            batch, input_dir / f"{table_name}.parquet" / f"{delivery_index}.parquet"
        )


def remove_last_commits(scratch_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    commit_dirs = list(scratch_dir.glob("*/checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(commit_file.name) for commit_file in commit_dir.glob("[0-9]*")
        )
        for commit_file in commit_dir.glob(f"*{last_batch_id}*"):
            commit_file.unlink()
