"""Top-k maximum inner product search over one pivot's vectors, sorted by distance to the pivot."""

from typing import NamedTuple

import numpy as np

VECTORS_PER_ANNULUS = 256

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max


class Annuli(NamedTuple):
    """The pivot, inner and outer radius, and maximum vector norm of each annulus."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each (query, annulus) pair.

        By the triangle inequality, any vector x in the annulus is at least `min_dist` from the
        query q, and 2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2. A second bound follows from
        dot(q, x) = dot(q, p) + dot(q, x - p), where p is the pivot.
        """
        queries = queries.astype(np.float64)
        query_norms = compute_norms(queries)[:, None]
        distances = compute_distances(queries, self.pivots)
        min_dist = np.maximum(
            np.maximum(self.inner - distances, distances - self.outer), 0
        )
        triangle_bound = (query_norms**2 + self.longest**2 - min_dist**2) / 2
        radius_bound = queries @ self.pivots.T + query_norms * self.outer
        tolerance = (
            1e-6 * (query_norms + self.longest + compute_norms(self.pivots)) ** 2
        )
        upper_bounds = np.minimum(
            np.minimum(triangle_bound, radius_bound), query_norms * self.longest
        )
        return np.maximum(upper_bounds + tolerance, LOWEST)


class Hits(NamedTuple):
    """Search results as parallel arrays of query indices, vector ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def compute_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64), axis=1)


def compute_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_dists = (
        compute_norms(vectors)[:, None] ** 2
        + compute_norms(pivots) ** 2
        - 2 * (vectors @ pivots.T)
    )
    return np.sqrt(np.maximum(squared_dists, 0))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products clipped to the int64 range, using floats where lossless."""
    max_product = compute_norms(queries).max() * compute_norms(vectors).max()
    if max_product < 2**23:
        return (queries.astype(np.float32) @ vectors.astype(np.float32).T).astype(
            np.int32
        )
    if max_product < 2**52:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    exact_products = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact_products, LOWEST, HIGHEST).astype(np.int64)


class Shard:
    """One pivot's vectors, sorted by distance to the pivot and partitioned into annuli."""

    def __init__(self, pivot: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        distances = compute_norms(vectors - pivot)
        starts = np.arange(0, len(ids), VECTORS_PER_ANNULUS)
        self._annuli = Annuli(
            pivot[None],
            np.minimum.reduceat(distances, starts),
            np.maximum.reduceat(distances, starts),
            np.maximum.reduceat(compute_norms(vectors), starts),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> Hits:
        """Return each query's top k hits that meet its score threshold, excluding self-matches.

        Annuli are scanned in descending order of mean upper bound. After each one, the thresholds
        rise to the current k-th best score. The search stops when no remaining upper bound meets
        its query's threshold.
        """
        upper_bounds = self._annuli.ceilings(queries)
        thresholds = thresholds.copy()
        order = np.argsort(-upper_bounds.mean(axis=0))
        remaining_bounds = np.maximum.accumulate(upper_bounds[:, order[::-1]], axis=1)[
            :, ::-1
        ]
        hits = Hits(*np.zeros((3, 0), np.int64))
        for annulus, remaining_bound in zip(order, remaining_bounds.T, strict=True):
            if (remaining_bound < thresholds).all():
                break
            active = np.flatnonzero(upper_bounds[:, annulus] >= thresholds)
            if not len(active):
                continue
            span = slice(
                annulus * VECTORS_PER_ANNULUS, (annulus + 1) * VECTORS_PER_ANNULUS
            )
            ids = self._ids[span]
            scores = inner_products(queries[active], self._vectors[span])
            meets_threshold = scores.max(axis=1) >= thresholds[active]
            active = active[meets_threshold]
            scores = scores[meets_threshold]
            is_hit = (scores >= thresholds[active, None]) & (
                query_ids[active, None] != ids
            )
            rows, columns = np.nonzero(is_hit)
            hits, ranks = _select_top_k(
                [hits, Hits(active[rows], ids[columns], scores[is_hit])], k
            )
            thresholds[hits.queries[ranks == k - 1]] = hits.scores[ranks == k - 1]
        return hits


class QueryBlock:
    """A batch of queries searched across shards, raising score thresholds as hits accumulate."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self.ids = ids
        self._vectors = vectors
        self._floors = thresholds.copy()
        self._k = k
        self._found = [Hits(*np.zeros((3, 0), np.int64))]
        self._unranked = 0

    def visit(self, shard: Shard, active: np.ndarray) -> None:
        """Search the shard with the queries whose indices are in `active`."""
        if not len(active):
            return
        hits = shard.search(
            self.ids[active], self._vectors[active], self._floors[active], self._k
        )
        self._found.append(hits._replace(queries=active[hits.queries]))
        self._unranked += len(hits.ids)
        if self._unranked >= self._k * len(self.ids):
            self.best()

    def best(self) -> Hits:
        """Return each query's current top k hits and discard the rest."""
        hits, ranks = _select_top_k(self._found, self._k)
        is_kth = ranks == self._k - 1
        self._floors[hits.queries[is_kth]] = hits.scores[is_kth]
        self._found, self._unranked = [hits], 0
        return hits


def _select_top_k(candidates: list[Hits], k: int) -> tuple[Hits, np.ndarray]:
    """Return each query's top k hits and their ranks, by descending score then ascending id."""
    hits = np.concatenate(candidates, axis=1)
    hits = hits[:, np.lexsort([hits[1], ~hits[2], hits[0]])]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0])
    return Hits(*hits[:, ranks < k]), ranks[ranks < k]
