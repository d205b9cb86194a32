"""Test analyses with no SQL equivalent against brute force, exact results or holdout data."""

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shopstrata.analyses import queries
from shopstrata.analyses.payments import PERCENTILES
from tests.support import (
    assert_rows,
    brute_force_components,
    read_records,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(params=["shop_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_visitor_counts_are_within_tolerance(spark, data_dir):
    exact_by_key = {
        (row["dt"], row["recent_days"], row["channel"]): row
        for row in run_reference_sql("exact_visitors_by_channel", data_dir).to_pylist()
    }
    estimates = queries.approx_visitors_by_channel(spark, data_dir).collect()
    assert len(estimates) == len(exact_by_key)
    for *key, view_count, estimate in estimates:
        expected = exact_by_key[tuple(key)]
        assert view_count == expected["view_count"]
        assert abs(estimate - expected["visitor_count"]) <= max(
            2, 0.05 * expected["visitor_count"]
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    intervals_by_type = defaultdict(list)
    for row in (
        run_reference_sql("seconds_to_pay", data_dir).sort_by("wait").to_pylist()
    ):
        intervals_by_type[row["payment_type"]].append(row["wait"])
    results = queries.approx_pay_interval_percentiles(spark, data_dir).collect()
    assert {row.payment_type: row.order_count for row in results} == {
        payment_type: len(values) for payment_type, values in intervals_by_type.items()
    }
    for row in results:
        values = intervals_by_type[row.payment_type]
        for name, quantile in PERCENTILES.items():
            assert row[name] in values
            assert bisect_left(values, row[name]) / len(values) <= quantile + 0.005
            assert bisect_right(values, row[name]) / len(values) >= quantile - 0.005


@pytest.mark.parametrize("data", ["shop_dir", "sample_dir"])
def test_linked_devices_match_brute_force_components(spark, request, data):
    data_dir = request.getfixturevalue(data)
    edges = set()
    for message in read_records(data_dir, "app_log"):
        common = message["common"] or {}
        device, user = ("device", common.get("mid")), ("user", common.get("uid"))
        if device[1] is not None:
            edges.add((device, device if user[1] is None else user))
    expected = []
    for component in brute_force_components(edges):
        devices = [node_id for node_type, node_id in component if node_type == "device"]
        counts = (len(devices), len(component) - len(devices))
        expected += [(device, min(devices), *counts) for device in devices]
    assert_rows(queries.link_visitor_identities(spark, data_dir), *expected)


def test_churn_scores_meet_minimum_auc_on_holdout_week(spark, large_dir):
    outcomes = {
        row["user_id"]: row
        for row in run_reference_sql("churn_outcomes", large_dir).to_pylist()
    }
    scores = {True: [], False: []}
    for user_id, *features, probability in queries.predict_user_churn(
        spark, large_dir
    ).collect():
        expected = outcomes.pop(user_id)
        assert features == [expected["active_days"], expected["days_since_active"]]
        assert 0 <= probability <= 1
        scores[expected["stayed_away"]].append(probability)
    assert not outcomes

    negatives = sorted(scores[False])
    u_statistic = (
        sum(
            bisect_left(negatives, p) + bisect_right(negatives, p) for p in scores[True]
        )
        / 2
    )
    assert u_statistic / (len(negatives) * len(scores[True])) >= 0.68


def test_churn_scores_ignore_data_after_cutoff(spark, shop_dir, tmp_path):
    for filename in ("app_log.parquet", "db_changes.parquet"):
        table = pq.read_table(Path(shop_dir) / filename)
        pq.write_table(
            table.filter(pc.field("dt") <= queries.CHURN_CUTOFF), tmp_path / filename
        )
    scores = queries.predict_user_churn(spark, shop_dir).collect()
    assert scores
    assert_rows(queries.predict_user_churn(spark, str(tmp_path)), *scores)
