"""Test that results are unchanged when skew handling splits hot keys into very small buckets."""

from functools import partial

import pytest

from shopstrata.facts import orders, traffic
from shopstrata.operators import joins, sequences
from shopstrata.reports import visits
from shopstrata.standalone import create_scratch_warehouse
from tests.support import assert_same_rows, run_reference_sql

TABLES = (
    orders.order_lines,
    orders.paid_lines,
    traffic.registrations,
    visits.page_paths,
)


@pytest.fixture(autouse=True)
def every_repeat_is_hot(monkeypatch):
    for module in (orders, traffic):
        monkeypatch.setattr(
            module, "left_join_all", partial(joins.left_join_all, rows_per_part=1)
        )
    monkeypatch.setattr(
        visits, "number_steps", partial(sequences.number_steps, rows_per_window=9)
    )


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_table_matches_reference_sql(spark, shop_dir, table):
    result_df = create_scratch_warehouse(spark, shop_dir).published(table)
    assert_same_rows(result_df.toArrow(), run_reference_sql(table.name, shop_dir))
