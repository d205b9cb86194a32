"""Regex detection of PII in standard formats, in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# Characters allowed in the local part of an email address, and the pattern for its @domain.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Patterns for the other PII kinds. An IP match can only start at the first digit of a run.
_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}


class Span(NamedTuple):
    """A PII match with code point offsets `start` (inclusive) and `end` (exclusive)."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    spans = list(_find_emails(text))
    for kind, pattern in _PATTERNS.items():
        matches = pattern.finditer(text)
        spans += [
            Span(kind, *match.span())
            for match in matches
            if has_valid_digits(kind, match[0])
        ]
    return spans


def has_valid_digits(kind: str, value: str) -> bool:
    """Return whether the digits in `value` are valid for the given PII kind."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "ip" and ":" not in value:
        octets = [octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", value)]
        return len(octets) == 4 and all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
    return True


def luhn_sum(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by anchoring on the @, since trying every start is quadratic in a long word."""
    last_match_end = after_last_at = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(last_match_end, after_last_at)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        after_last_at = domain.start() + 1
        if start < domain.start():
            last_match_end = domain.end()
            yield Span("email", start, last_match_end)
