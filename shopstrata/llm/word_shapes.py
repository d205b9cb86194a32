"""Tokenize text and extract word-shape features from each token and its neighbours.

A token is an alphanumeric run or a single symbol. Its coarse shape encodes its character classes
(or the symbol itself) and whether whitespace precedes it. Its fine shape also includes its length.
"""

from functools import cache
from typing import NamedTuple

import numpy as np

from shopstrata.llm.batches import code_points

FEATURE_BITS = 16

# Each template lists the relative token offsets whose fine or coarse shapes form one feature.
FINE_TEMPLATES = ((0,), (-1,), (1,), (-2, 0), (0, 2))
COARSE_TEMPLATES = ((0,), (-1, 0, 1), (0, 1, 2, 3), (-3, -2, -1, 0))

# Long lines are decoded in chunks, split every SOFT_CUT tokens if between two lowercase words, and
# always every HARD_CUT tokens. Features and spans can still cross chunk boundaries.
SOFT_CUT, HARD_CUT = 64, 2048

_BLANK = 0
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_OTHER_SIGN = 8
_SPACED = 128
_MAX_SHAPE_LENGTH = 24
_CONTEXT_RADIUS = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Tokens(NamedTuple):
    """Per-token start and end offsets, line numbers, features and sequence-start flags."""

    starts: np.ndarray
    ends: np.ndarray
    lines: np.ndarray
    features: np.ndarray
    opens: np.ndarray


def tokenize(text: str) -> Tokens:
    """Tokenize every line of `text`. Features never cross line boundaries."""
    codepoints = code_points(f"\n{text}\n")
    char_classes = _build_character_class_table().take(codepoints, mode="clip")
    in_word = (char_classes != _BLANK) & (char_classes < _OTHER_SIGN)
    is_boundary = ~(in_word[:-1] & in_word[1:])
    starts = np.flatnonzero(is_boundary & (char_classes[1:] != _BLANK))
    ends = np.flatnonzero(is_boundary & (char_classes[:-1] != _BLANK))

    lines = np.cumsum(codepoints == ord("\n"), dtype=np.int32)[starts]
    space_flags = (char_classes[starts] == _BLANK) * np.uint8(_SPACED)
    coarse_shapes = np.bitwise_or.reduceat(char_classes, starts + 1) | space_flags
    fine_shapes = coarse_shapes + (np.minimum(ends - starts, _MAX_SHAPE_LENGTH) << 8)
    # Pad between lines so that a context window never includes tokens from another line.
    positions = np.arange(len(starts)) + _CONTEXT_RADIUS * np.cumsum(
        np.diff(lines, prepend=0) > 0
    )
    features = [
        *_hash_features(fine_shapes, positions, FINE_TEMPLATES, salt=1),
        *_hash_features(
            coarse_shapes, positions, COARSE_TEMPLATES, salt=1 + len(FINE_TEMPLATES)
        ),
    ]
    return Tokens(
        starts,
        ends,
        lines,
        np.stack(features),
        _mark_sequence_starts(lines, coarse_shapes),
    )


def _hash_features(
    shapes: np.ndarray, positions: np.ndarray, templates: tuple, salt: int
) -> list[np.ndarray]:
    padded_shapes = np.zeros(positions.max(initial=0) + _CONTEXT_RADIUS + 1, np.uint32)
    padded_shapes[positions] = shapes
    features = []
    for template_id, offsets in enumerate(templates, salt):
        hashes = np.full(len(padded_shapes), template_id << 16, np.uint32)
        for offset in offsets:
            hashes += np.roll(padded_shapes, -offset)
            hashes *= _HASH_MULTIPLIER
        features.append(hashes.take(positions) >> (32 - FEATURE_BITS))
    return features


def _mark_sequence_starts(lines: np.ndarray, coarse_shapes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.diff(lines, prepend=0))
    line_pos = np.arange(len(lines)) - np.repeat(
        starts, np.diff(starts, append=len(lines))
    )
    is_lower = coarse_shapes == _SPACED | _SMALL
    return (line_pos % HARD_CUT == 0) | (line_pos % SOFT_CUT == 0) & is_lower & np.roll(
        is_lower, 1
    )


@cache
def _build_character_class_table() -> np.ndarray:
    """Map each BMP code point to a character class. ASCII symbols map to their own code point."""

    def classify_char(char: str) -> int:
        if char.isalnum():
            return _DIGIT if char.isdigit() else _CAPITAL if char.isupper() else _SMALL
        if char.isspace():
            return _BLANK
        return ord(char) if "!" <= char <= "~" else _OTHER_SIGN

    return np.array([classify_char(chr(code)) for code in range(2**16)], np.uint8)
