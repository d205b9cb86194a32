"""Test top-k inner product search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstrata.llm import annuli, search
from shopstrata.llm.annuli import HIGHEST, LOWEST, Shard
from shopstrata.llm.search import PivotIndex, quantize
from tests.support import assert_rows, frame

COLUMNS = "vec_id bigint, vector array<bigint>"


def generate_vectors():
    rng = np.random.default_rng(3)
    centres = rng.integers(-60, 60, (6, 5))
    yield from (
        centres[n % 6] * (1 + n % 2) + rng.integers(-4, 5, 5) for n in range(500)
    )
    yield from [centres[0]] * 250


VALID_ROWS = [
    *enumerate(vector.tolist() for vector in generate_vectors()),
    (-10, []),
    (-20, [9, -9]),
]
INVALID_ROWS = [(None, [1]), (-30, None), (-40, [1, None])]
LARGE_VALUE_ROWS = [
    (0, [2**62, 2**62]),
    (1, [2**40 + 1, 1]),
    (10, [2**20 + 1, 0]),
    (20, [-(2**63), 0]),
]


def brute_force_top_k(rows, k):
    for query_id, query in dict(rows).items():
        if query_id % 10 == 0:
            products = [
                (n, sum(map(int.__mul__, query, x))) for n, x in rows if n != query_id
            ]
            clamped = [(n, min(max(score, LOWEST), HIGHEST)) for n, score in products]
            top_k = sorted(clamped, key=lambda hit: (-hit[1], hit[0]))[:k]
            yield from ((query_id, rank, *hit) for rank, hit in enumerate(top_k, 1))


@pytest.mark.parametrize(
    "rows", [VALID_ROWS, LARGE_VALUE_ROWS * 2, []], ids=["clustered", "huge", "empty"]
)
def test_top_k_matches_brute_force(spark, rows):
    vectors_df = frame(spark, COLUMNS, *rows, *INVALID_ROWS).withColumn(
        "pivot", F.lit("extra")
    )
    index = PivotIndex.build(vectors_df, bytes_per_shard=1000)
    assert_rows(
        index.search(vectors_df.filter("vec_id % 10 = 0"), 7),
        *brute_force_top_k(rows, 7),
    )


def test_neither_queries_nor_shards_are_broadcast(spark, capsys):
    vectors_df = frame(spark, COLUMNS, *VALID_ROWS)
    hits_df = PivotIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 10 = 0"), 7
    )
    assert sorted(map(tuple, hits_df.collect())) == sorted(
        brute_force_top_k(VALID_ROWS, 7)
    )
    hits_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_multi_task_search_handles_query_norms_larger_than_indexed_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "QUERIES_PER_TASK", 30)
    vectors_df = frame(spark, COLUMNS, *VALID_ROWS)
    scaled_queries_df = vectors_df.filter("vec_id % 10 = 0").withColumn(
        "vector", F.transform("vector", lambda x: x * 100_001)
    )
    expected = [
        (*hit, score * 100_001) for *hit, score in brute_force_top_k(VALID_ROWS, 7)
    ]
    assert_rows(
        PivotIndex.build(vectors_df, bytes_per_shard=1000).search(scaled_queries_df, 7),
        *expected,
    )


@pytest.mark.parametrize("component", [2895, 4097, 2**26 - 1, 2**27 + 1])
def test_inner_products_are_exact_near_float_precision_limits(component):
    vectors = np.array([[component], [-component]])
    assert annuli.inner_products(vectors[:1], vectors).tolist() == [
        [component**2, -(component**2)]
    ]


def test_search_prunes_annuli_that_cannot_improve_top_k(monkeypatch):
    def spy_inner_products(queries, vectors):
        scanned_counts.append(len(vectors))
        return original_inner_products(queries, vectors)

    angles = np.linspace(0, math.pi, 5000)
    arc = np.round(10_000 * np.stack([np.cos(angles), np.sin(angles)], axis=1)).astype(
        np.int64
    )
    scanned_counts = []
    original_inner_products = annuli.inner_products
    monkeypatch.setattr(annuli, "inner_products", spy_inner_products)
    shard = Shard(arc[0].astype(float), np.arange(5000), arc)
    hits = shard.search(np.array([-1]), arc[2000:2001], np.array([LOWEST]), 5)
    assert hits.ids.tolist() == np.argsort(-arc @ arc[2000], kind="stable")[:5].tolist()
    assert sum(scanned_counts) < 1000


def test_quantize_floors_components_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.99, -0.01], [math.nan], [-math.inf], [0.5, None], None]
    df = frame(spark, "embedding array<float>", *zip(embeddings))
    assert_rows(
        df.select(quantize(F.col("embedding"), 64)), ([63, -1],), *[(None,)] * 4
    )
