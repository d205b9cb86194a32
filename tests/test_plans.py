"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest

from shopstrata.days import Days
from shopstrata.facts.orders import order_lines
from shopstrata.facts.traffic import logins, page_views
from shopstrata.plans import layers
from shopstrata.sinks.files import Folder
from shopstrata.sources.archive import Archive
from shopstrata.summaries.daily import sessions, user_cart_adds
from shopstrata.warehouse import Warehouse
from tests.support import june

ONE_DAY = Days.only(june(19))

# Operators that cross join, run outside the JVM, use a single partition or broadcast a table.
FORBIDDEN_PLAN_PATTERN = (
    "CartesianProduct|NestedLoop|Python|SinglePartition|BroadcastExchange"
)


@pytest.fixture
def plan_of(spark, shop_dir, tmp_path, capsys):
    """Return a function that gets a table's single-day plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    warehouse = Warehouse(
        Folder(session, str(tmp_path)), Archive(Folder(session, shop_dir)), stored=()
    )

    def explain(table, mode="formatted"):
        warehouse.read(table, ONE_DAY).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("table", layers.ALL_TABLES, ids=lambda table: table.name)
def test_plan_has_no_forbidden_operators(plan_of, table):
    assert not re.search(FORBIDDEN_PLAN_PATTERN, plan_of(table))


def test_page_views_need_no_shuffle(plan_of):
    assert "Exchange" not in plan_of(page_views)


def test_summary_pushes_down_date_filter_and_prunes_nested_columns(plan_of):
    plan = plan_of(sessions)
    assert "GreaterThanOrEqual(dt,2026-06-19)" in plan
    assert "page:struct<during_time:string>" in plan
    assert "displays" not in plan


def test_change_feed_filters_are_pushed_down(plan_of):
    assert "EqualTo(feed,cart_info), EqualTo(type,insert)" in plan_of(user_cart_adds)


def test_both_link_table_joins_share_one_order_lines_shuffle(plan_of):
    # Two shuffles for order lines, two for each of the three joined tables, one to spread duplicates.
    assert plan_of(order_lines, "simple").count("Exchange") == 9


def test_order_lines_use_only_inner_joins_for_two_sided_skew_splitting(plan_of):
    assert re.findall(r"Join type: (\w+)", plan_of(order_lines)) == ["Inner"] * 3
