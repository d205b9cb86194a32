"""Encode text with a pretrained tokenizer, caching token IDs per pre-token where possible.

If a tokenizer ignores whitespace and case, and never merges a letter with the punctuation after it,
a text's IDs are the concatenated IDs of its pre-tokens. All other tokenizers encode whole texts.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from shopstrata.llm.batches import get_bytes_and_offsets

# Approximate size in bytes at which a worker's cache is cleared.
CACHE_BYTES = 256 * 2**20

# Python memory overhead per cache entry, excluding its characters and token IDs.
_ENTRY_BYTES = 130
_MISSES_PER_BATCH = 128

# Detects tokenizers whose whitespace, case or punctuation handling makes pre-tokenization unsafe.
_PROBE_TEXT = "It's  One, 2.5;\tAnd?! I'M\r\n\nA. Éa,b: \x0b\x0c(Ab). etc.) http://Ab.cd US$ naïve!"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_WHITESPACE = _build_byte_mask(b" \t\n\x0b\x0c\r")
_IS_PUNCTUATION = _build_byte_mask(b".,;:!?")
_IS_UPPERCASE = _build_byte_mask(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IS_LETTER = _IS_UPPERCASE | _build_byte_mask(b"abcdefghijklmnopqrstuvwxyz")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens, with ASCII initials lowercased, and per-text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    non_whitespace = ~_IS_WHITESPACE.take(data)
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:] = ~non_whitespace
    punct_indices = np.flatnonzero(_IS_PUNCTUATION.take(data))
    is_start[punct_indices[_IS_LETTER[data[punct_indices - 1]]]] = True
    is_start[offsets] = True
    is_start = is_start[:-1] & non_whitespace

    chars = np.append(data[non_whitespace], np.uint8(0))
    starts = np.flatnonzero(is_start[non_whitespace])
    # Preserve uppercase before a combining mark, since the lowercase form may compose differently.
    initials = starts[_IS_UPPERCASE[chars[starts]] & (chars[starts + 1] < 128)]
    chars[initials] += ord("a") - ord("A")
    buffers = [
        None,
        pa.py_buffer(np.append(starts, len(chars) - 1)),
        pa.py_buffer(chars),
    ]
    pre_tokens = pa.Array.from_buffers(pa.large_string(), len(starts), buffers)
    return pre_tokens, np.searchsorted(np.flatnonzero(is_start), offsets)


class Encoder:
    """Broadcastable wrapper for a `tokenizers` .json or `sentencepiece` .model file.

    Special tokens, truncation and padding are disabled. Each worker keeps its own cache.
    """

    def __init__(self, content: bytes, suffix: str):
        if suffix not in (".json", ".model"):
            raise ValueError(
                f"a tokenizer file ends in .json or .model, not in '{suffix}'"
            )
        self._content, self._suffix = content, suffix
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    @classmethod
    def load(cls, path: str) -> Encoder:
        return cls(Path(path).read_bytes(), Path(path).suffix)

    def __reduce__(self) -> tuple:
        return Encoder, (self._content, self._suffix)

    @cached_property
    def by_pre_tokens(self) -> bool:
        """Whether a probe text encodes to the same IDs with and without `pre_tokenize`."""
        if self._suffix != ".json":
            return False
        added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added, *map(str.title, added)])
        pre_tokens, _ = pre_tokenize(pa.array([probe]))
        return b"".join(
            self._encode_apart(pre_tokens.to_pylist())
        ) == self._encode_whole(probe)

    def text_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        if self.by_pre_tokens:
            pre_tokens, text_offsets = pre_tokenize(texts)
            data, offsets = get_bytes_and_offsets(self.pre_token_ids(pre_tokens))
            offsets = offsets[text_offsets]
        else:
            encoded = [self._encode_whole(text) for text in texts.to_pylist()]
            data, offsets = get_bytes_and_offsets(pa.array(encoded, pa.large_binary()))
        return data.view("<u4"), offsets // 4

    def pre_token_ids(self, parts: pa.Array) -> pa.Array:
        """Return each pre-token's IDs as little-endian uint32 bytes, encoding only cache misses."""
        dict_array = parts.dictionary_encode()
        unique_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._cache.get, unique_words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        if self._cached_bytes > CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        for indices in batched(cache_misses, _MISSES_PER_BATCH):
            words = unique_words.take(indices).tolist()
            for index, word, ids in zip(
                indices, words, self._encode_apart(words), strict=True
            ):
                encoded[index] = self._cache[word] = ids
                self._cached_bytes += _ENTRY_BYTES + 2 * len(word) + len(ids)
        return pa.array(encoded, pa.large_binary()).take(dict_array.indices)

    @cached_property
    def _library(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if self._suffix == ".model":
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_whole(self, text: str) -> bytes:
        if self._suffix == ".model":
            return np.array(self._library.encode(text), "<u4").tobytes()
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()

    def _encode_apart(self, parts: Sequence[str]) -> list[bytes]:
        """Encode all pre-tokens in one call, which is twice as fast, and split IDs by offset."""
        joined = " ".join(parts)
        if not unicodedata.is_normalized("NFC", joined):
            # Offsets are only approximate when normalisation composes or reorders characters.
            return list(map(self._encode_whole, parts))
        encoding = self._library.encode(joined, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
        byte_offsets = (
            np.searchsorted([start for start, _ in encoding.offsets], starts) * 4
        )
        return [ids[start:end] for start, end in pairwise(byte_offsets.tolist())]
