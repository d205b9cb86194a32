"""Shingle sets, MinHash signatures, and sequential Bayesian comparison of signatures.

The comparison follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast
similarity search" (VLDB 2012): hashes are compared in batches, and a pair is pruned as soon as its
posterior probability of meeting the similarity threshold is too low.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from shopstrata.llm.batches import sorted_distinct

NUM_HASHES = 240
HASHES_PER_BATCH = 40

# Signatures store 16 bits per MinHash value. Collisions can only let extra pairs survive pruning.
HASH_TYPE = np.dtype("<u2")

_SHINGLES_PER_BATCH = 1024
_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [[xxhash.xxh32_intdigest(b"", n) | 1] for n in range(NUM_HASHES)], np.uint32
)


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: a Jaccard similarity of at least `percent` over word shingles.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle
    uses all its words as a single shingle. `miss_probability` bounds both the probability that a
    pair at the threshold shares no band and the posterior probability that a pruned pair is similar.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-5

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        shifted = [
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        ]
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def holds(self, left: set[bytes], right: set[bytes]) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the shingle set's size, fingerprint and signature, or (0, None, None) if empty."""
        hashes = self._shingle_hashes(text)
        if not len(hashes):
            return 0, None, None
        hashes32 = (hashes >> 32).astype(np.uint32) | 1
        min_hashes = np.full(NUM_HASHES, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            permuted = _PERMUTATIONS * hashes32[start : start + _SHINGLES_PER_BATCH]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes),
            (min_hashes >> 1).astype(HASH_TYPE).tobytes(),
        )

    def _shingle_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for shift in range(1, min(self.shingle_words, len(word_hashes))):
            mixed = hashes[:-1] * _WORD_HASH_MULTIPLIER + word_hashes[shift:]
            hashes = (mixed ^ mixed >> 29) * _WORD_HASH_MULTIPLIER
        return sorted_distinct(hashes)

    @cached_property
    def band_width(self) -> int:
        """Largest band width with a false negative rate at the threshold within `miss_probability`."""
        widths = [
            width for width in range(1, NUM_HASHES + 1) if NUM_HASHES % width == 0
        ]
        miss_rates = {
            w: (1 - (self.percent / 100) ** w) ** (NUM_HASHES // w) for w in widths
        }
        return max(
            (w for w in widths if miss_rates[w] <= self.miss_probability), default=1
        )

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return the probability that a pair is similar given its matches, under a uniform prior."""
        t, n = self.percent / 100, num_compared + 1
        return sum(
            math.comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(matches + 1)
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches needed to avoid pruning, keyed by the number of hashes compared so far."""
        hash_counts = range(HASHES_PER_BATCH, NUM_HASHES + 1, HASHES_PER_BATCH)
        min_posterior = self.miss_probability / len(hash_counts)
        return {
            n: next((m for m in range(n) if self.posterior(m, n) >= min_posterior), n)
            for n in hash_counts
        }

    def survivors(
        self,
        signatures: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune candidate pairs and return the remaining row indices and hash match counts."""
        smaller, larger = np.sort([sizes[left], sizes[right]], axis=0)
        is_candidate = 100 * smaller >= self.percent * larger
        matches = np.zeros(len(left), np.int64)
        for num_compared, min_matches in self.least_matches.items():
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            batch = signatures[:, num_compared - HASHES_PER_BATCH : num_compared]
            matches += (batch[left] == batch[right]).sum(axis=1)
            is_candidate = matches >= min_matches
        return left[is_candidate], right[is_candidate], matches[is_candidate]

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each signature pair's first matching band, assuming there is one."""
        bands = (left == right).reshape(
            len(left), NUM_HASHES // self.band_width, self.band_width
        )
        return bands.all(axis=2).argmax(axis=1)
