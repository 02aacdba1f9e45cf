"""Regex patterns for standard PII formats, and validation rules that apply to any format."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

PII_KINDS = ("email", "ip", "card", "phone")

PREFILTER_PATTERN = "[0-9@]"
"""Every standard PII format contains at least one of these characters."""

# A match counts only if its capture group matched. Otherwise the email and IP patterns consume the
# whole failed run, so the search does not retry from each character and take quadratic time.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_NUMBER_PATTERN = re.compile("[0-9]+")


class Span(NamedTuple):
    """A PII span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str, checksums: bool = True) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, ordered by kind and then by start.

    A match that fails :func:`is_plausible` is dropped, and no shorter one is tried in its place.
    """
    for kind, required_char in zip(PII_KINDS, ("@", ".", "", "+")):
        if required_char in text:
            for match in _PATTERNS[kind].finditer(text):
                if match.lastindex and is_plausible(kind, match[0], checksums):
                    yield Span(kind, *match.span())


def find_pattern_spans_batch(
    texts: pa.Array, checksums: bool = True
) -> list[list[Span]]:
    """Apply :func:`find_pattern_spans` to a batch, skipping texts that fail the prefilter."""
    candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        list(find_pattern_spans(text.as_py(), checksums)) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def is_plausible(kind: str, value: str, checksums: bool = True) -> bool:
    """Return whether ``value`` passes validation for its PII kind.

    Emails need a literal or obfuscated at sign, IP addresses four octets up to 255, card numbers
    16 to 19 digits and phone numbers 8 to 15. With ``checksums``, cards must pass the Luhn check.
    """
    if kind == "email":
        return "@" in value or "[at]" in value.lower() or "(at)" in value.lower()
    numbers = _NUMBER_PATTERN.findall(value)
    if kind == "ip":
        return len(numbers) == 4 and all(
            int(n.lstrip("0")[:4] or 0) <= 255 for n in numbers
        )
    digits = "".join(numbers)
    if kind == "card":
        return 16 <= len(digits) <= 19 and (not checksums or _passes_luhn(digits))
    return 8 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
