"""Map-side token counting that never shuffles pre-tokens.

A first pass over all texts finds the frequent pre-tokens, whose token counts are broadcast in a
hash table. Lookup misses are encoded through the worker's cache. The table is only an optimization:
the counts are exact regardless of its contents.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopstrata.llm.batches import get_bytes_and_offsets, map_batches, map_partitions
from shopstrata.llm.corpus import stored, select_clean_texts
from shopstrata.llm.tokenizer import Encoder, pre_tokenize

# Maximum pre-tokens tracked per summary, and number of intermediate summaries in the tree merge.
MAX_COUNTERS = 2**17
MERGED_SUMMARIES = 512

# The hash table has 2 ** SLOT_BITS slots of 17 bytes, for pre-tokens of up to KEY_BYTES bytes.
SLOT_BITS = 18
KEY_BYTES = 15

# Odd multipliers for multiply-shift hashing, one pair for each of a key's candidate slots.
_HASH_MULTIPLIERS = np.array(
    [
        [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9],
        [0x94D049BB133111EB, 0xD6E8FEB86659FD93],
    ],
    np.uint64,
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

_COUNT_COLUMNS = "part string, count bigint"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for every row, including duplicates.

    No special tokens are added; any already in the text get the tokenizer's default handling.
    Null and empty texts have zero bytes and tokens. At most `counters` pre-tokens are broadcast.
    """
    texts = select_clean_texts(docs)
    encoder = Encoder.load(tokenizer_path)
    table = None
    if encoder.by_pre_tokens:
        frequent = find_frequent_pre_tokens(texts, counters)
        table = TokenCountTable(frequent, _compute_encoded_lengths(frequent, encoder))
    table_and_encoder_bc = docs.sparkSession.sparkContext.broadcast((table, encoder))

    def count_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        token_counts = _count_tokens_per_text(
            batch["text"], *table_and_encoder_bc.value
        )
        yield batch["doc_id"], pc.binary_length(batch["text"]), token_counts

    return map_batches(
        texts, count_batch, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def find_frequent_pre_tokens(texts: DataFrame, counters: int) -> pa.Array:
    """Return up to `counters` repeated pre-tokens that fit in a slot, most frequent first.

    Each task builds a Misra-Gries summary of its texts. The stored summaries are then tree-merged,
    so any pre-token with a relative frequency well above 1 / `counters` is retained.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens, counts = pc.value_counts(pre_tokenize(batch["text"])[0]).flatten()
        fits_slot = pc.less_equal(pc.binary_length(pre_tokens), KEY_BYTES)
        return pa.record_batch({"part": pre_tokens, "count": counts}).filter(fits_slot)

    summaries = map_partitions(
        texts,
        lambda batches: _merge_summaries(map(count_batch, batches), counters),
        _COUNT_COLUMNS,
    )
    for num_partitions in (MERGED_SUMMARIES, 1):
        coalesced = stored(summaries).coalesce(num_partitions)
        summaries = map_partitions(
            coalesced,
            lambda batches: _merge_summaries(batches, counters),
            _COUNT_COLUMNS,
        )
    summary = summaries.filter("count > 1").toArrow()
    return summary.sort_by([("count", "descending")])["part"].combine_chunks()


class TokenCountTable:
    """Hash table of token counts by pre-token. Slots store the full key to rule out false hits."""

    def __init__(self, parts: pa.Array, lengths: np.ndarray):
        """Build the table. Each key has two candidate slots; earlier keys win on collision."""
        self._low, self._high = np.zeros((2, 2**SLOT_BITS), np.uint64)
        self._lengths = np.zeros(2**SLOT_BITS, np.uint8)
        low, high, pending = _pack_keys(parts)
        pending = pending[lengths[pending] <= np.iinfo(np.uint8).max]
        for multipliers in _HASH_MULTIPLIERS:
            slots = _hash_to_slots(low[pending], high[pending], multipliers)
            slots, first_idx = np.unique(slots, return_index=True)
            is_empty = self._high[slots] == 0
            slots = slots[is_empty]
            inserted = pending[first_idx[is_empty]]
            self._low[slots], self._high[slots] = low[inserted], high[inserted]
            self._lengths[slots] = lengths[inserted]
            pending = np.delete(pending, first_idx[is_empty])

    def look_up(self, parts: pa.Array) -> np.ndarray:
        """Return the token count for each pre-token, or -1 if it is not in the table."""
        lengths = np.full(len(parts), -1)
        low, high, pending = _pack_keys(parts)
        for multipliers in _HASH_MULTIPLIERS:
            keys = low[pending], high[pending]
            slots = _hash_to_slots(*keys, multipliers)
            is_hit = (self._low[slots] == keys[0]) & (self._high[slots] == keys[1])
            lengths[pending[is_hit]] = self._lengths[slots[is_hit]]
            pending = pending[~is_hit]
        return lengths


def _pack_keys(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack each pre-token's bytes and length into two uint64s; also return the indices that fit."""
    data, offsets = get_bytes_and_offsets(parts)
    starts, sizes = offsets[:-1], np.diff(offsets)
    padded = np.pad(data, (0, 16))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    low = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = (
        uint64_view[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        | sizes.astype(np.uint64) << 56
    )
    return low, high, np.flatnonzero(sizes <= KEY_BYTES)


def _hash_to_slots(
    low: np.ndarray, high: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    return ((low * multipliers[0] + high * multipliers[1]) >> (64 - SLOT_BITS)).astype(
        np.intp
    )


def _merge_summaries(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[list[pa.Array]]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > 4 * counters:
            buffer = _merged(buffer, counters)
    if buffer:
        yield from (batch.columns for batch in _merged(buffer, counters))


def _merged(batches: list[pa.RecordBatch], counters: int) -> list[pa.RecordBatch]:
    """Sum counts per pre-token and prune by subtracting the largest outside the top `counters`."""
    totals = (
        pa.Table.from_batches(batches)
        .group_by("part", False)
        .aggregate([("count", "sum")])
    )
    sums = totals["count_sum"].to_numpy()
    residuals = sums - (np.sort(sums)[-counters - 1] if len(sums) > counters else 0)
    return (
        pa.table({"part": totals["part"], "count": residuals})
        .filter(residuals > 0)
        .to_batches()
    )


def _compute_encoded_lengths(parts: pa.Array, encoder: Encoder) -> np.ndarray:
    return pc.binary_length(encoder.pre_token_ids(parts)).to_numpy() // 4


def _count_tokens_per_text(
    texts: pa.Array, table: TokenCountTable | None, encoder: Encoder
) -> np.ndarray:
    if table is None:
        return np.diff(encoder.text_ids(texts)[1])
    pre_tokens, text_offsets = pre_tokenize(texts)
    lengths = table.look_up(pre_tokens)
    misses = np.flatnonzero(lengths < 0)
    lengths[misses] = _compute_encoded_lengths(pre_tokens.take(misses), encoder)
    return np.diff(np.cumulative_sum(lengths, include_initial=True)[text_offsets])
