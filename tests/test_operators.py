"""Test reusable operators against brute-force results on data with nulls, ties and key skew."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from shopstrata.days import OPEN_END_DATE, Days
from shopstrata.operators.components import connected_components
from shopstrata.operators.cumulative import compute_running_totals
from shopstrata.operators.history import join_as_of, merge_versions
from shopstrata.operators.joins import left_join_all
from shopstrata.operators.lookups import lookup
from shopstrata.operators.periods import compute_rolling_totals
from shopstrata.operators.picks import get_earliest_by_key, get_latest_by_key
from shopstrata.operators.sequences import number_steps
from shopstrata.operators.streaks import find_streak_ends
from tests.support import assert_rows, frame, brute_force_components, june


@pytest.mark.parametrize("rows_per_window", [7, 1000], ids=["sliced", "whole"])
def test_step_numbering_is_independent_of_window_size(spark, rows_per_window):
    rng = Random(1)
    keys = ["hot"] * 60 + [None] * 15 + list("aabbbc")
    rows = [(key, time, rng.choice(["x", "y", None])) for time, key in enumerate(keys)]
    rows += [rows[5]] * 20
    pages_by_key = defaultdict(list)
    for key, _, page in sorted(rows, key=lambda row: row[1]):
        pages_by_key[key].append(page)

    views_df = frame(
        spark, "key string, time int, page string", *rng.sample(rows, len(rows))
    )
    steps_df = number_steps(views_df, ["key"], ["time"], "page", rows_per_window)
    assert_rows(
        steps_df.select("key", "step", "page", "next_value"),
        *(
            (key, step, *transition)
            for key, pages in pages_by_key.items()
            for step, transition in enumerate(
                zip(pages, [*pages[1:], None], strict=True), start=1
            )
        ),
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = Random(2)
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(150)]
    star = [("hub", f"s{n}") for n in range(100)]
    random_edges = [(str(rng.randrange(90)), str(rng.randrange(90))) for _ in range(60)]
    edges = [
        *chain,
        *star,
        *random_edges,
        *random_edges[:5],
        ("loop", "loop"),
        (None, "hub"),
    ]

    components = defaultdict(set)
    for row in connected_components(
        frame(spark, "left string, right string", *edges)
    ).collect():
        components[row.component].add(row.node)
    valid_edges = [edge for edge in edges if None not in edge and edge[0] != edge[1]]
    assert set(map(frozenset, components.values())) == brute_force_components(
        valid_edges
    )


@pytest.mark.parametrize("rows_per_part", [7, 1000])
def test_left_join_all_preserves_duplicate_matches(spark, rows_per_part):
    keys = ["hot", "hot", "cold", "alone", None]
    a_rows = [*[("hot", 1)] * 21, *[("hot", None)] * 8, ("cold", 2), *[(None, 3)] * 9]
    b_rows = [("hot", 4), ("hot", 4), ("alone", 5)]

    def get_matches(key, right_rows):
        return [
            n for right_key, n in right_rows if key is not None and right_key == key
        ] or [None]

    right_dfs = [
        frame(spark, "key string, a int", *a_rows),
        frame(spark, "key string, b int", *b_rows),
    ]
    left_df = frame(spark, "key string", *zip(keys))
    assert_rows(
        left_join_all(
            left_df, [(right_df, ["key"]) for right_df in right_dfs], rows_per_part
        ),
        *(
            (key, a, b)
            for key in keys
            for a in get_matches(key, a_rows)
            for b in get_matches(key, b_rows)
        ),
    )


def test_left_join_all_distributes_hot_key_across_partitions(spark):
    duplicates_df = spark.range(20_000).selectExpr("0L AS id", "'same' AS detail")
    joined_df = left_join_all(
        spark.range(3), [(duplicates_df, ["id"])], rows_per_part=1000
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 20_002
    assert max(sizes) < 12_000


def test_earliest_and_latest_group_null_keys_and_sort_nulls_last(spark):
    rows = [(1, 2), (1, None), (1, 3), (None, 4), (None, 5), (2, None)]
    df = frame(spark, "key int, n int", *rows)
    assert_rows(get_earliest_by_key(df, ["key"], ["n"]), (1, 2), (None, 4), (2, None))
    assert_rows(get_latest_by_key(df, ["key"], ["n"]), (1, 3), (None, 5), (2, None))


def test_lookup_joins_on_date_and_never_matches_null_keys(spark):
    names = [(june(1), "1", "old"), (june(2), "1", "new"), (june(1), None, "nameless")]
    df = frame(
        spark, "dt date, key string", (june(1), "1"), (june(3), "1"), (june(1), None)
    )
    enriched_df = lookup(
        df, frame(spark, "dt date, id string, name string", *names), "key", "name"
    )
    assert_rows(
        enriched_df, (june(1), "1", "old"), (june(3), "1", None), (june(1), None, None)
    )


def test_scd2_versions_end_day_before_next_and_support_as_of_join(spark):
    schema = "id string, level int, start_date date"
    existing_df = frame(spark, schema, ("a", 1, june(2)), ("b", 1, june(1)))
    updates_df = frame(spark, schema, ("a", 2, june(5)), ("a", None, june(6)))
    versions_df = merge_versions(existing_df, updates_df, "id")
    assert_rows(
        versions_df,
        ("a", 1, june(2), june(4)),
        ("a", 2, june(5), june(5)),
        ("a", None, june(6), OPEN_END_DATE),
        ("b", 1, june(1), OPEN_END_DATE),
    )

    expected = [
        ("a", june(d), level)
        for d, level in {1: None, 2: 1, 4: 1, 5: 2, 9: None}.items()
    ]
    expected += [("b", june(9), 1), ("b", june(9), 1), (None, june(9), None)]
    df = frame(spark, "user string, dt date", *(row[:2] for row in expected))
    assert_rows(
        join_as_of(df, versions_df, "user", "dt", "level").select(
            "user", "dt", "level"
        ),
        *expected,
    )


def test_running_totals_forward_fill_inactive_days_and_ignore_future_rows(spark):
    amounts = [
        ("a", june(1), 1),
        ("a", june(4), 2),
        ("b", june(4), 5),
        ("a", june(9), 100),
    ]
    df = frame(spark, "key string, dt date, n int", *amounts, (None, june(3), 7))
    totals_df = compute_running_totals(df, Days(june(3), june(5)), "key", {"n": F.sum})
    expected = [("a", 3, 1), ("a", 4, 3), ("a", 5, 3), ("b", 4, 5), ("b", 5, 5)]
    assert_rows(totals_df, *((key, june(day), total) for key, day, total in expected))


def test_rolling_totals_use_inclusive_window_bounds(spark):
    daily_df = frame(
        spark, "dt date, key int, n_1d int", *((june(d), 1, 2**d) for d in range(1, 9))
    )
    totals_df = compute_rolling_totals(
        daily_df, Days(june(5), june(6)), ["key"], ["n"], periods=(1, 3)
    )
    assert_rows(
        totals_df, (june(5), 1, 32, 32 + 16 + 8), (june(6), 1, 64, 64 + 32 + 16)
    )


def test_streaks_require_consecutive_days(spark):
    df = frame(
        spark, "key int, dt date", *((1, june(day)) for day in (1, 2, 4, 5, 6, 7, 9))
    )
    assert_rows(find_streak_ends(df, "key", 3), (1, june(6)), (1, june(7)))
