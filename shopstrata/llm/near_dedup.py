"""Near-duplicate detection using MinHash LSH, Bayesian pruning and exact verification.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Bucket together representatives whose signatures match in a band.
3. Compare each one with the most central member of its buckets. This connects most of a
   near-duplicate cluster, however large, with work linear in its size.
4. Split buckets that still span multiple components into tiles of bounded size. The tiles compare
   all remaining cross-component pairs, so no candidate is missed.

Each comparison prunes by signature, then verifies the remaining pairs on their full shingle sets.
Text is shuffled only for documents that share a bucket, and a tile's pairs are never exploded into
rows. Group aggregates are materialized before being joined back, since Spark can only split a
skewed group in that case.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm.batches import get_bytes_and_offsets, map_batches, map_groups
from shopstrata.llm.corpus import filter_by_ids, stored, select_clean_texts, exclude_ids
from shopstrata.llm.minhash import HASH_TYPE, NUM_HASHES, Similarity
from shopstrata.operators.components import connected_components
from shopstrata.operators.picks import get_earliest_by_key

# Number of bucket centres each document is verified against first, ranked by hash matches.
CENTRES_TRIED_FIRST = 2

# Target size of a block (one side of a tile). Each document counts as at least 1/256 of a block.
SHINGLES_PER_BLOCK = 2**19
DOCUMENTS_PER_BLOCK = 256

FIVE_WORD_SHINGLES = Similarity()

EDGE_COLUMNS = "left bigint, right bigint"


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = FIVE_WORD_SHINGLES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Each component is labelled with its minimum id, and that document is kept. Rows with no words
    or a null id are never linked and are kept. Rows with the same id are treated as one document
    and get the same result.
    """
    texts = select_clean_texts(docs).withColumn("text", F.col("text").cast("binary"))
    sketches = stored(_compute_sketches(texts, similarity))
    valid_sketches = sketches.dropna(subset=["doc_id", "fingerprint"])
    representatives = stored(
        get_earliest_by_key(valid_sketches, ["fingerprint"], ["doc_id"]).drop(
            "fingerprint"
        )
    )
    members = stored(_find_candidate_buckets(representatives, similarity))
    signatures = stored(filter_by_ids(representatives, members))
    texts = stored(filter_by_ids(texts, members).distinct())

    first_pass = stored(
        connected_components(
            _link_to_bucket_centres(members, signatures, texts, similarity)
        )
    )
    labelled_members = _remap_components(
        members.withColumn("component", F.col("doc_id")), first_pass
    )
    second_pass = connected_components(
        _link_components(labelled_members, signatures, texts, similarity)
    )

    duplicate_sets = (
        valid_sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("stand_in"), F.max("doc_id").alias("last"))
        .filter("stand_in < last")
    )
    representative_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("stand_in", "doc_id")
    )
    joined = sketches.join(stored(duplicate_sets), "fingerprint", "left")
    labelled = _remap_components(
        joined.withColumn("component", representative_id),
        _label_components_by_min_id(first_pass, second_pass),
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = FIVE_WORD_SHINGLES
) -> DataFrame:
    """Return the full rows of the documents that `find_near_duplicates` marks as kept."""
    return exclude_ids(
        docs, find_near_duplicates(docs, similarity).filter(~F.col("kept"))
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        yield batch["doc_id"], *zip(
            *map(similarity.sketch, batch["text"].to_pylist()), strict=True
        )

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, signature binary"
    return map_batches(texts, sketch_batch, schema)


def _find_candidate_buckets(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per document and LSH bucket, with its size, excluding singleton buckets."""
    band_bytes = similarity.band_width * HASH_TYPE.itemsize
    bucket_keys = [
        F.xxhash64(F.lit(start), F.substring("signature", start + 1, band_bytes))
        for start in range(0, NUM_HASHES * HASH_TYPE.itemsize, band_bytes)
    ]
    bands = F.posexplode(F.array(bucket_keys)).alias("band", "bucket")
    banded = sketches.select("doc_id", "n_shingles", bands)
    bucket_sizes = banded.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return banded.join(stored(bucket_sizes.filter("bucket_size > 1")), "bucket")


def _link_to_bucket_centres(
    members: DataFrame, signatures: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified edges between documents and their bucket centres.

    A bucket's centre is the member whose buckets have the largest total size.
    """
    centrality = F.sum("bucket_size").over(Window.partitionBy("doc_id"))
    centres = (
        members.withColumn("reach", centrality)
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "doc_id"))["doc_id"].alias("left"))
    )
    pairs = members.join(stored(centres), "bucket").select(
        "left", F.col("doc_id").alias("right")
    )

    def screen_pairs(batch: pa.RecordBatch) -> Iterator[tuple]:
        sizes = np.concatenate([batch["left_n_shingles"], batch["right_n_shingles"]])
        signature_matrix = np.vstack(
            [
                _to_signature_matrix(batch["left_signature"]),
                _to_signature_matrix(batch["right_signature"]),
            ]
        )
        rows = np.arange(batch.num_rows)
        rows, _, matches = similarity.survivors(
            signature_matrix, sizes, rows, rows + batch.num_rows
        )
        yield batch["left"].take(rows), batch["right"].take(rows), matches

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[tuple]:
        get_shingles = lru_cache(4)(similarity.shingles)
        text_pairs = zip(
            batch["left_text"].to_pylist(), batch["right_text"].to_pylist(), strict=True
        )
        edges = batch.filter(
            [similarity.holds(get_shingles(a), get_shingles(b)) for a, b in text_pairs]
        )
        yield edges["left"], edges["right"]

    candidates = _join_pair_details(
        pairs.filter("left != right").distinct(), signatures
    )
    screened = map_batches(candidates, screen_pairs, f"{EDGE_COLUMNS}, matches bigint")
    rank = F.row_number().over(
        Window.partitionBy("right").orderBy(F.desc("matches"), "left")
    )
    top_candidates = screened.withColumn("place", rank).filter(
        F.col("place") <= CENTRES_TRIED_FIRST
    )
    return stored(
        map_batches(
            _join_pair_details(top_candidates, texts), verify_pairs, EDGE_COLUMNS
        )
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        column_names = [
            side if name == "doc_id" else f"{side}_{name}" for name in details.columns
        ]
        pairs = pairs.join(details.toDF(*column_names), side)
    return pairs


def _link_components(
    members: DataFrame, signatures: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough edges to connect all components that have a similar pair in any bucket."""
    tiles = _assign_tiles(members).join(signatures, "doc_id")
    candidates = map_groups(
        tiles,
        "tile",
        lambda tile: _screen_candidates(tile, similarity),
        "tile bigint, doc_id bigint, component bigint, partners array<bigint>",
    )
    with_texts = candidates.join(texts, "doc_id")
    return stored(
        map_groups(
            with_texts,
            "tile",
            lambda tile: _verify_candidates(tile, similarity),
            EDGE_COLUMNS,
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Return one row per member and tile, where a tile is a pair of a bucket's blocks to compare.

    Members outside the bucket's largest component go in the first blocks, and every tile uses one
    of those blocks as its rows, so the largest component is never compared with itself.
    """
    load = F.greatest("n_shingles", F.lit(SHINGLES_PER_BLOCK // DOCUMENTS_PER_BLOCK))
    component_loads = members.groupBy("bucket", "component").agg(
        F.sum(load).alias("load")
    )
    largest = F.max(F.struct("load", "component"))
    buckets = component_loads.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        F.ceil(largest["load"] / SHINGLES_PER_BLOCK).alias("inner_blocks"),
        F.ceil((F.sum("load") - largest["load"]) / SHINGLES_PER_BLOCK).alias(
            "outer_blocks"
        ),
    )
    num_inner = F.col("inner_blocks")
    num_outer = F.col("outer_blocks")
    block = F.col("block")
    in_largest = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    assigned_block = F.when(
        in_largest, num_outer + F.pmod(doc_hash, num_inner)
    ).otherwise(F.pmod(doc_hash, num_outer))
    num_paired_blocks = F.when(in_largest, num_outer).otherwise(num_outer + num_inner)
    return (
        members.join(stored(buckets.filter(num_outer > 0)), "bucket")
        .withColumn("block", assigned_block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)))
        .select(
            F.xxhash64(
                "bucket", F.least(block, "other"), F.greatest(block, "other")
            ).alias("tile"),
            "band",
            "doc_id",
            "component",
            (block <= F.col("other")).alias("in_rows"),
            (block >= F.col("other")).alias("in_columns"),
        )
    )


def _screen_candidates(tile: pa.RecordBatch, similarity: Similarity) -> tuple:
    """Return the documents in the tile's unpruned pairs, with candidates ranked by hash matches."""
    ids, components, sizes = map(
        np.asarray, tile.select(["doc_id", "component", "n_shingles"])
    )
    in_rows, in_columns = map(np.asarray, tile.select(["in_rows", "in_columns"]))
    rows = np.flatnonzero(in_rows)
    columns = np.flatnonzero(in_columns)
    # Comparing a block with itself yields each pair twice, so keep only one ordering.
    comparator = np.less if (in_rows & in_columns).any() else np.not_equal
    left, right = np.nonzero(comparator.outer(components[rows], components[columns]))
    signatures = _to_signature_matrix(tile["signature"])
    left, right, matches = similarity.survivors(
        signatures, sizes, rows[left], columns[right]
    )

    # A pair that shares several buckets is verified only in its first matching band.
    first_band = similarity.first_shared_band(signatures[left], signatures[right])
    is_first_band = first_band == tile["band"][0].as_py()
    pairs = np.flatnonzero(is_first_band)[
        np.argsort(-matches[is_first_band], kind="stable")
    ]
    candidates_by_row = defaultdict(list)
    for row, candidate_id in zip(
        left[pairs].tolist(), ids[right[pairs]].tolist(), strict=True
    ):
        candidates_by_row[row].append(candidate_id)
    paired_rows = np.union1d(left[pairs], right[pairs])
    candidate_ids = [candidates_by_row[row] for row in paired_rows.tolist()]
    return (
        tile["tile"].take(paired_rows),
        ids[paired_rows],
        components[paired_rows],
        candidate_ids,
    )


def _verify_candidates(tile: pa.RecordBatch, similarity: Similarity) -> tuple:
    """Return verified edges between components, using union-find to skip already connected pairs."""
    rows_by_id = {row["doc_id"]: row for row in tile.to_pylist()}
    get_shingles = cache(lambda doc_id: similarity.shingles(rows_by_id[doc_id]["text"]))
    parents: dict[int, int] = {}

    def find_root(doc_id: int) -> int:
        component = rows_by_id[doc_id]["component"]
        while component in parents:
            component = parents[component]
        return component

    for doc_id, row in rows_by_id.items():
        for candidate_id in row["partners"]:
            low, high = sorted((find_root(doc_id), find_root(candidate_id)))
            if low != high and similarity.holds(
                get_shingles(doc_id), get_shingles(candidate_id)
            ):
                parents[high] = low
    return list(parents), list(parents.values())


def _to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(signatures)[0].view(HASH_TYPE).reshape(-1, NUM_HASHES)


def _remap_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the component it was merged into, if any."""
    mapping = components.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    joined = df.join(mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _label_components_by_min_id(first: DataFrame, second: DataFrame) -> DataFrame:
    """Label each linked node with the minimum id in its component after both merge passes."""
    second = stored(second)
    new_nodes = second.join(first, "node", "left_anti")
    nodes = _remap_components(first, second).unionByName(new_nodes)
    labels = stored(nodes.groupBy("component").agg(F.min("node").alias("name")))
    return nodes.join(labels, "component").select(
        "node", F.col("name").alias("component")
    )
