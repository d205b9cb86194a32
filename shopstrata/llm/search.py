"""Exact top-k inner product search using an index of distances to pivots.

Based on Jagadish et al., "iDistance" (TODS 2005). Each vector is keyed by its nearest pivot and its
distance to that pivot. A query first searches one shard of its own pivot (its home shard), whose
k-th score is a lower bound for the result. It then searches only the pivots, and the annuli within
them, that could reach that bound. The choice of pivots affects pruning but never the results.

When pruning is ineffective, every query is compared with every shard. Queries are therefore not
replicated per shard: each task keeps a few query blocks in memory and streams part of the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.annuli import (
    LOWEST,
    Annuli,
    QueryBlock,
    Shard,
    compute_distances,
    compute_norms,
)
from shopstrata.llm.batches import (
    get_bytes_and_offsets,
    map_batches,
    map_groups,
    map_partitions,
)
from shopstrata.llm.corpus import bounded_sample, stored

# Maximum number of pivots, and maximum number of vectors sampled to fit them.
MAX_PIVOTS = 1024
SAMPLED_VECTORS = 8192
KMEANS_ITERATIONS = 8

# Target shard size. A larger cluster, such as one skewed by duplicate vectors, gets several shards.
BYTES_PER_SHARD = 4 * 2**20

# Approximate number of queries that a task keeps in memory, along with their top hits.
QUERIES_PER_TASK = 8192

_ROWS_PER_BATCH = 1024
_SHARD_KEYS = ["pivot", "shard"]
_BLOCK_COLUMNS = (
    "block bigint, pivots array<bigint>, queries binary, homes binary, floors binary"
)


def quantize(embedding: Column, scale: float) -> Column:
    """Return floor(scale * x) per component, or null if any component is null, infinite or NaN."""
    values = embedding.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


@dataclass(frozen=True)
class PivotIndex:
    """Vector index stored as sorted records in `shards`, with fixed-size metadata per pivot."""

    shards: DataFrame
    record: np.dtype
    cells: Broadcast[Annuli]
    shard_counts: list[int]

    @classmethod
    def build(
        cls, vectors: DataFrame, bytes_per_shard: int = BYTES_PER_SHARD
    ) -> PivotIndex:
        """Build an index from rows of `vec_id` and `vector`, an array of integers.

        Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
        Duplicate rows are separate candidates.
        """
        valid_df = stored(_filter_valid_vectors(vectors))
        count, size, component_dtype = _profile_vectors(valid_df)
        record_dtype = _record_dtype(component_dtype, size or 1)
        sample = bounded_sample(valid_df, "vec_id", SAMPLED_VECTORS).toArrow()["vector"]
        max_pivots = min(MAX_PIVOTS, math.ceil(math.sqrt(count) / 4))
        pivots = _fit_pivots(
            _to_padded_matrix(sample.combine_chunks(), size or 1), max_pivots
        )

        sc = vectors.sparkSession.sparkContext
        assigned_df = stored(
            _assign_pivots(valid_df, sc.broadcast(pivots), record_dtype)
        )
        pivot_stats = np.zeros((4, len(pivots)))
        agg_exprs = F.count("*"), F.min("distance"), F.max("distance"), F.max("length")
        for pivot, *stats in assigned_df.groupBy("pivot").agg(*agg_exprs).collect():
            pivot_stats[:, pivot] = stats
        shard_counts = [
            math.ceil(n * record_dtype.itemsize / bytes_per_shard)
            for n in pivot_stats[0]
        ]

        def serialize_shard(shard: pa.RecordBatch) -> tuple:
            records, _ = get_bytes_and_offsets(shard.sort_by("distance")["record"])
            return shard["pivot"][:1], shard["shard"][:1], [records.tobytes()]

        schema = "pivot bigint, shard bigint, records binary"
        shards = map_groups(
            _with_shard(assigned_df, shard_counts), _SHARD_KEYS, serialize_shard, schema
        )
        cells_bc = sc.broadcast(Annuli(pivots, *pivot_stats[1:]))
        return cls(stored(shards), record_dtype, cells_bc, shard_counts)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return `query_id`, `rank`, `vec_id` and `score` for each query's top k inner products.

        Queries have the same schema as the indexed rows and never match their own id. Ties are
        broken by the smaller id. For duplicate query ids, the minimum vector is used. Scores are
        limited to the 64-bit range.
        """
        unique_queries = stored(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        count, _, component_dtype = _profile_vectors(unique_queries)
        record_dtype = _record_dtype(component_dtype, self.record["vector"].shape[0])
        search_shards = partial(
            self._visit, record=record_dtype, k=k, parts=count // QUERIES_PER_TASK + 1
        )
        pivots_bc = queries.sparkSession.sparkContext.broadcast(self.cells.value.pivots)
        assigned_df = stored(
            _with_shard(
                _assign_pivots(unique_queries, pivots_bc, record_dtype),
                self.shard_counts,
            )
        )

        home_hits = stored(
            search_shards(assigned_df.withColumn("floor", F.lit(LOWEST)), home=True)
        )
        lower_bounds = home_hits.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        with_bounds = assigned_df.join(lower_bounds.hint("merge"), "vec_id", "left")
        lower_bound = F.coalesce("floor", F.lit(LOWEST))
        other_hits = search_shards(
            with_bounds.withColumn("floor", lower_bound), home=False
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        ranked = home_hits.union(other_hits).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked.filter(F.col("rank") <= k)

    def _visit(
        self, queries: DataFrame, record: np.dtype, k: int, parts: int, home: bool
    ) -> DataFrame:
        """Search the home shards if `home`, else all other unpruned shards, per query block."""
        cells_bc, index_dtype = self.cells, self.record

        def build_block(batch: pa.RecordBatch) -> Iterator[tuple]:
            records = get_bytes_and_offsets(batch["record"])[0].view(record)
            pivots, shards, lower_bounds = map(
                np.asarray, batch.select([*_SHARD_KEYS, "floor"])
            )
            is_candidate = (
                cells_bc.value.ceilings(records["vector"]) >= lower_bounds[:, None]
            )
            target_pivots = (
                np.unique(pivots) if home else np.flatnonzero(is_candidate.any(axis=0))
            )
            payload = records, np.column_stack([pivots, shards]), lower_bounds
            yield batch["vec_id"][:1], [target_pivots], *(
                [array.tobytes()] for array in payload
            )

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            blocks: dict[int, QueryBlock] = {}
            rows = (row for batch in batches for row in batch.to_pylist())
            for (pivot, shard_id, shard_bytes), shard_rows in groupby(
                rows, itemgetter(*_SHARD_KEYS, "records")
            ):
                records = np.frombuffer(shard_bytes, index_dtype)
                shard = Shard(
                    cells_bc.value.pivots[pivot], records["id"], records["vector"]
                )
                for row in shard_rows:
                    if row["block"] not in blocks:
                        query_records = np.frombuffer(row["queries"], record)
                        lower_bounds = np.frombuffer(row["floors"], np.int64)
                        blocks[row["block"]] = QueryBlock(
                            query_records["id"],
                            query_records["vector"],
                            lower_bounds,
                            k,
                        )
                    home_shards = np.frombuffer(row["homes"], np.int64).reshape(-1, 2)
                    is_home_shard = (home_shards == (pivot, shard_id)).all(axis=1)
                    blocks[row["block"]].visit(
                        shard, np.flatnonzero(is_home_shard == home)
                    )
            for block in blocks.values():
                hits = block.best()
                yield block.ids[hits.queries], hits.ids, hits.scores

        sort_keys = [*_SHARD_KEYS, "distance", "vec_id"]
        sorted_queries = queries.repartitionByRange(
            parts, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        query_blocks = map_batches(
            sorted_queries,
            build_block,
            _BLOCK_COLUMNS,
            _ROWS_PER_BATCH * record.itemsize,
        )
        # The Cartesian join pairs partitions from both sides and buffers only the right one.
        partitioned_blocks = query_blocks.repartition(parts).hint(
            "shuffle_replicate_nl"
        )
        pairs = self.shards.join(
            partitioned_blocks, F.array_contains("pivots", F.col("pivot"))
        )
        return map_partitions(
            pairs, search_partition, "query_id bigint, vec_id bigint, score bigint"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _profile_vectors(df: DataFrame) -> tuple[int, int | None, np.dtype]:
    """Return the vector count, maximum dimension and smallest signed dtype for all components."""
    min_max = F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    count, size, low, high = df.agg(
        F.count("*"), F.max(F.size("vector")), *min_max
    ).first()
    return count, size, np.min_scalar_type(min(low or 0, ~(high or 0), -1))


def _record_dtype(component_dtype: np.dtype, size: int) -> np.dtype:
    return np.dtype([("id", np.int64), ("vector", component_dtype, (size,))])


def _batch_slices(num_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, num_rows, _ROWS_PER_BATCH)
    ]


def _to_padded_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to `size` components."""
    sizes = np.asarray(vectors.value_lengths())
    matrix = np.zeros((len(vectors), sizes.max(initial=size)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten()
    return matrix[:, :size]


def _find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    batches = (vectors[batch_slice] for batch_slice in _batch_slices(len(vectors)))
    return np.concatenate(
        [compute_distances(batch, pivots).argmin(axis=1) for batch in batches]
    )


def _fit_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Fit up to `max_pivots` k-means centroids. The sample must already be in random order."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:max_pivots].astype(np.float64)
    for _ in range(KMEANS_ITERATIONS):
        pivot_ids = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[pivot_ids == pivot].mean(axis=0) for pivot in np.unique(pivot_ids)]
        )
    return pivots


def _assign_pivots(
    df: DataFrame, pivots_bc: Broadcast[np.ndarray], record: np.dtype
) -> DataFrame:
    def assign_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        vectors = _to_padded_matrix(batch["vector"], pivots_bc.value.shape[1])
        pivot_ids = _find_nearest_pivots(vectors, pivots_bc.value)
        records = np.empty(len(vectors), record)
        records["id"], records["vector"] = batch["vec_id"], vectors
        distances = compute_norms(vectors - pivots_bc.value[pivot_ids])
        yield batch["vec_id"], pivot_ids, distances, compute_norms(vectors), [
            row.tobytes() for row in records
        ]

    schema = (
        "vec_id bigint, pivot bigint, distance double, length double, record binary"
    )
    return map_batches(df, assign_batch, schema)


def _with_shard(df: DataFrame, shard_counts: list[int]) -> DataFrame:
    num_shards = F.lit(np.maximum(shard_counts, 1))[F.col("pivot")]
    return df.withColumn("shard", F.pmod(F.xxhash64("vec_id"), num_shards))
