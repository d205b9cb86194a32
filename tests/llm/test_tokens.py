"""Test token counts and sequence packing against the tokenizer libraries run on full texts."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopstrata.llm.packing import pack_documents, pack_lengths, assemble_sequences
from shopstrata.llm.queries import TOKENIZER
from shopstrata.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    find_frequent_pre_tokens,
)
from shopstrata.llm.tokenizer import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((n, generate_text(n, 1 + 7 * n).capitalize() + ".") for n in range(60)),
]
EDGE_CASE_FRAGMENTS = [*"aAJΣİ1.,!?' \n\x1c\x85 ̸́̌<", "'s", "'LL", "<|endoftext|>"]


@cache
def library(name):
    if name.endswith(".model"):
        return cache(
            SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return cache(lambda text: tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load(resolve_tokenizer_path(TOKENIZER))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_pre_token_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_pre_tokens
    token_ids, offsets = encoder.text_ids(pa.array(texts))
    assert list(map(list, np.split(token_ids, offsets[1:-1]))) == list(
        map(library(TOKENIZER), texts)
    )


@pytest.mark.parametrize(
    "name", [TOKENIZER, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = [(doc_id, text or "") for doc_id, text, *_ in ROWS]
    assert_rows(
        count_tokens(
            make_documents(spark, *ROWS), resolve_tokenizer_path(name), counters=100
        ),
        *(
            (doc_id, len(text.encode()), len(library(name)(text)))
            for doc_id, text in texts
        ),
    )


def test_finds_frequent_pre_tokens_regardless_of_position(spark):
    rare_word_rows = [(n, " ".join(f"w{n}x{i}" for i in range(500))) for n in range(30)]
    rows = [
        *((n, f"{text} {'all ' * 100}") for n, text in rare_word_rows),
        (30, rare_word_rows[0][1] + " end" * 6000),
    ]
    pre_tokens = find_frequent_pre_tokens(make_documents(spark, *rows), counters=10)
    assert pre_tokens.to_pylist() == ["end", "all"]


def test_token_count_lookup_requires_exact_match():
    table = TokenCountTable(
        pa.array(["a", "fifteen-letters", "sixteen--letters"]), np.array([1, 2, 3])
    )
    lookup_keys = [
        "a",
        "a\x00",
        "fifteen-letters",
        "fifteen-letterz",
        "sixteen--letters",
    ]
    assert table.look_up(pa.array(lookup_keys)).tolist() == [1, -1, 2, -1, -1]


def test_packed_sequences_unpack_to_original_documents(spark):
    docs_df = make_documents(spark, *ROWS)
    capacity = 512
    path = resolve_tokenizer_path(TOKENIZER)
    packed_df = pack_documents(
        docs_df, path, capacity, keep_ids=True, pieces_per_shard=300
    )
    sequences = dict(assemble_sequences(packed_df).collect())
    actual = Counter()
    pieces_by_sequence = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        token_ids = bytes(
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        )
        assert crc32(token_ids) == row.ids_crc32
        actual[row.doc_id, row.piece, row.start, token_ids] += 1
        pieces_by_sequence[row.sequence_id].append(row)

    expected = Counter()
    for doc_id, text, *_ in ROWS:
        token_ids = np.array([*library(TOKENIZER)(text or ""), 0], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            expected[
                doc_id, piece, start, token_ids[start : start + capacity].tobytes()
            ] += 1
    assert actual == expected
    for pieces in pieces_by_sequence.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert offsets == [row.offset for row in pieces]
        assert total <= capacity


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30)))
def test_every_length_is_packed_once_and_no_sequence_overflows(lengths):
    sequences = pack_lengths(np.array(lengths), 30)
    assert sorted(length for sequence in sequences for length in sequence) == sorted(
        lengths
    )
    assert all(sum(sequence) <= 30 for sequence in sequences)


def test_exact_fit_packing_uses_fewer_sequences_than_best_fit():
    assert pack_lengths(np.array([4, 4, 3, 3, 3, 3]), 10) == [[4, 3, 3], [4, 3, 3]]
    assert pack_lengths(np.array([5, 5, 4, 4, 4, 4, 4, 4]), 17) == [[5, 4, 4, 4]] * 2


def test_packing_is_near_optimal_for_typical_lengths():
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 4000).astype(int) % 2048 + 1
    assert len(pack_lengths(lengths, 2048)) <= math.ceil(lengths.sum() / 2048) + 1


def test_empty_input_returns_no_counts(spark):
    assert_rows(count_tokens(make_documents(spark), resolve_tokenizer_path(TOKENIZER)))
