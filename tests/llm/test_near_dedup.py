"""Test near-duplicate detection against a brute-force pairwise comparison."""

import re
import string
from itertools import combinations
from random import Random

import numpy as np
import pytest

from shopstrata.llm import near_dedup
from shopstrata.llm.minhash import HASH_TYPE, Similarity
from shopstrata.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_rows, brute_force_components

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def generate_texts():
    rng = Random(2)
    base_words = generate_text("base", 100).split()
    # Variants with similarities on both sides of the threshold, and a chain of overlapping texts.
    for _ in range(90):
        edits = set(rng.sample(range(100), rng.randint(0, 7)))
        yield " ".join(
            f"x{rng.random()}" if n in edits else word
            for n, word in enumerate(base_words)
        )
    yield from (
        make_numbered_words(start, start + 60) for start in range(1000, 1150, 5)
    )
    yield from (
        f"{generate_text('passage', 50)} {generate_text(n, 12)}" for n in range(30)
    )
    # Pairs whose bigram Jaccard similarity is exactly at the threshold and just below it.
    yield from (
        make_numbered_words(0, 9),
        make_numbered_words(0, 11),
        make_numbered_words(100, 180),
        make_numbered_words(100, 201),
    )
    yield from (
        "ONE\n",
        "one two",
        "É",
        "é",
        "no no no",
        "no " * 20,
        generate_text("no id"),
    )


ROWS = [*EDGE_CASE_ROWS, *enumerate(generate_texts())]


def brute_force_clusters(width):
    shingles = {}
    for doc_id, text, *_ in ROWS:
        words = re.findall("[^ \t-\r]+", (text or "").translate(LOWER))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (left, right)
        for left, right in combinations(shingles.keys() - {None}, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 100 * overlap >= 80 * (len(shingles[left]) + len(shingles[right]) - overlap)
    ]
    cluster_ids = {
        node: min(component)
        for component in brute_force_components(edges)
        for node in component
    }
    return [
        (n, len(shingles[n]), cluster_ids.get(n, n), cluster_ids.get(n, n) == n)
        for n, *_ in ROWS
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_clusters_match_brute_force(spark, width):
    assert_rows(
        find_near_duplicates(make_documents(spark, *ROWS), Similarity(width)),
        *brute_force_clusters(width),
    )


def test_small_blocks_without_centre_pass_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CENTRES_TRIED_FIRST", 0)
    monkeypatch.setattr(near_dedup, "DOCUMENTS_PER_BLOCK", 8)
    assert_rows(
        find_near_duplicates(make_documents(spark, *ROWS), Similarity(2)),
        *brute_force_clusters(2),
    )


def test_posterior_matches_beta_tail_probability():
    similarities = np.linspace(0, 1, 200_001)
    density = similarities**27 * (1 - similarities) ** 13
    tail = density[similarities >= 0.8].sum() / density.sum()
    assert Similarity().posterior(27, 40) == pytest.approx(tail, rel=1e-3)


@pytest.mark.parametrize(("shift", "surviving"), [(10, 300), (35, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shift, surviving):
    similarity = Similarity(1)
    starts = np.arange(300) * 1000
    texts = [
        make_numbered_words(start, start + 90).encode()
        for start in (*starts, *(starts + shift))
    ]
    signatures = np.array(
        [np.frombuffer(similarity.sketch(text)[2], HASH_TYPE) for text in texts]
    )
    pairs = np.arange(600).reshape(2, 300)
    assert (
        len(similarity.survivors(signatures, np.full(600, 90), *pairs)[0]) == surviving
    )
