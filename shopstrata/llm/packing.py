"""Bin-pack documents into fixed-capacity sequences, splitting only those that exceed the capacity.

Texts are tokenized map-side, and only their piece lengths are shuffled into random shards of
bounded size. Each shard first builds the sequences that one, two or three pieces fill exactly, then
packs the remaining pieces by best fit.
"""

import math
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.batches import map_batches, ship_package
from shopstrata.llm.corpus import select_clean_texts
from shopstrata.llm.tokenizer import Encoder
from shopstrata.session import materialize

CAPACITY = 2048

# Larger shards allow more exact fits, and each leaves one sequence partly empty regardless of size.
PIECES_PER_SHARD = 8192

PIECE_COLUMNS = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    eos_id: int = 0,
    keep_ids: bool = False,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece.

    The columns are `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`.
    Set `keep_ids` to add the `ids` column required by `assemble_sequences`.

    Each document is encoded as its token ids followed by `eos_id`, so null or empty text yields one
    token. Documents longer than `capacity` are split into pieces of that length plus a remainder.
    Every row is packed, including duplicates.
    """
    split_docs = _split_into_pieces(docs, tokenizer_path, capacity, eos_id, keep_ids)
    # A unique id spreads even duplicate rows across shards. Materialize it first to keep it stable.
    pieces = materialize(
        split_docs.withColumn("serial", F.monotonically_increasing_id())
    )
    num_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("serial", "ascending")])
        sequence_ids, offsets = _compute_positions(
            pack_lengths(shard["length"].to_numpy(), capacity)
        )
        packed = shard.append_column(
            "sequence_id", [shard["shard"].to_numpy() << 32 | sequence_ids]
        )
        return packed.append_column("offset", [offsets]).drop_columns(
            ["serial", "shard"]
        )

    ship_package(docs.sparkSession)
    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("serial"), num_shards))
        .groupBy("shard")
        .applyInArrow(
            pack_shard,
            f"{split_docs.schema.toDDL()}, sequence_id bigint, offset bigint",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its concatenated `ids`, as little-endian 32-bit integers.

    The pieces must have been packed with `keep_ids=True`.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(concatenated.alias("ids"))


def _split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int, keep_ids: bool
) -> DataFrame:
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder.load(tokenizer_path))

    def tokenize_and_split(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids, offsets = encoder.value.text_ids(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        rows = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_indices = (
            np.arange(len(rows)) - (np.cumsum(piece_counts) - piece_counts)[rows]
        )
        pieces = np.split(ids, (offsets[rows] + piece_indices * capacity)[1:])
        columns = [batch["doc_id"].take(rows), piece_indices, piece_indices * capacity]
        columns += [list(map(len, pieces)), list(map(zlib.crc32, pieces))]
        yield (*columns, [piece.tobytes() for piece in pieces]) if keep_ids else columns

    return map_batches(
        select_clean_texts(docs),
        tokenize_and_split,
        PIECE_COLUMNS + (", ids binary" if keep_ids else ""),
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Group the lengths into bins that each sum to at most `capacity`."""
    sum_index = _SubsetSumIndex(capacity)
    for length in lengths.tolist():
        sum_index.add(length)
    packed, residuals = [], []
    for longest in range(capacity, 0, -1):
        while sum_index.has(longest):
            sum_index.remove(longest)
            fill_length = sum_index.greatest_sum(up_to=capacity - longest)
            # A piece longer than half the capacity needs a new sequence anyway, so pack it now.
            if longest + fill_length == capacity or 2 * longest > capacity:
                packed.append([longest, *sum_index.take_sum(fill_length)])
            else:
                residuals.append(longest)
    return packed + _pack_best_fit(residuals, capacity)


class _SubsetSumIndex:
    """Counts the subsets of zero to three available pieces that add up to each total length."""

    def __init__(self, capacity: int):
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1

    def has(self, length: int) -> bool:
        return self._ways[1, length] > 0

    def add(self, length: int) -> None:
        for count in (3, 2, 1):
            self._ways[count, length:] += self._ways[count - 1, :-length]

    def remove(self, length: int) -> None:
        for count in (1, 2, 3):
            self._ways[count, length:] -= self._ways[count - 1, :-length]

    def greatest_sum(self, up_to: int) -> int:
        return int(np.flatnonzero(self._ways[:, : up_to + 1].any(axis=0))[-1])

    def take_sum(self, total: int) -> list[int]:
        """Remove and return the fewest pieces that sum to `total`, which must be in the index."""
        return self._take(total, np.flatnonzero(self._ways[:, total])[0])

    def _take(self, total: int, count: int) -> list[int]:
        if count == 0:
            return []
        is_feasible = np.logical_and(
            self._ways[1, : total + 1], self._ways[count - 1, total::-1]
        )
        lengths = np.flatnonzero(is_feasible)
        # Prefer the most balanced pair, saving short pieces to fill the final gaps.
        for length in map(
            int, lengths[2 * lengths >= total] if count == 2 else lengths[::-1]
        ):
            self.remove(length)
            # Backtrack if every subset for the remainder needed the piece just removed.
            if self._ways[count - 1, total - length]:
                break
            self.add(length)
        return [length, *self._take(total - length, count - 1)]


def _pack_best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Assign each length, in input order, to the fullest sequence that has room for it."""
    sequences: list[list[int]] = []
    gaps: list[tuple[int, int]] = []
    for length in lengths:
        gap_index = bisect_left(gaps, (length, 0))
        if gap_index == len(gaps):
            gap, sequence_id = capacity, len(sequences)
            sequences.append([])
        else:
            gap, sequence_id = gaps.pop(gap_index)
        sequences[sequence_id].append(length)
        insort(gaps, (gap - length, sequence_id))
    return sequences


def _compute_positions(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece, ordered by ascending length."""
    lengths = np.concatenate(sequences)
    sequence_ids = np.repeat(np.arange(len(sequences)), list(map(len, sequences)))
    starts = np.cumsum(lengths) - lengths
    offsets = starts - starts[np.searchsorted(sequence_ids, sequence_ids)]
    length_order = np.argsort(lengths, kind="stable")
    return sequence_ids[length_order], offsets[length_order]
