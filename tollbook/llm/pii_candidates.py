"""Strict PII matching, candidate span generation, and feature extraction for the PII classifier.

Every pattern here runs in linear time on any input.
"""

from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")

# Matches every text that contains a candidate. Uses only syntax that Arrow's regex engine also supports.
PREFILTER_PATTERN = r"[0-9@]|:[a-fA-F]*:|(?i:[\[(]at[\])]| dot )"

# Strict formats. The lookbehinds only avoid retrying inside a run of characters that has just failed to match.
_STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Loose formats, each guarded by a much cheaper prefilter that matches whenever the full pattern does.
_LOCAL_PART = r"(?i)(?<![\w.%+-])[\w.%+-]++"
_DOT = r"(?:\.| ?[\[(](?:dot|\.)[\])] ?| dot )"
_LOOSE_PATTERNS = [
    (kind, regex.compile(prefilter), regex.compile(pattern))
    for kind, prefilter, pattern in (
        (
            "email",
            r"[@\[(]",
            rf"{_LOCAL_PART}(?: ?@ ?| ?[\[(]at[\])] ?)[\w-]++(?:{_DOT}[\w-]++)++",
        ),
        ("email", r"(?i) dot ", rf"{_LOCAL_PART} at [\w-]++(?: dot [\w-]++)++"),
        (
            "ip",
            r"[0-9][.\[]",
            r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
        ),
        ("ip", r":", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?!\w)"),
    )
]
_DIGIT_RUN = regex.compile(r"[+(]?[0-9]++(?:[ .()/-]{1,2}[0-9]++)*+")
_DIGIT_GROUP = regex.compile(r"[+(]?([0-9]+)")
# Valid digit counts for each kind, and the maximum number of digit groups used in practice.
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16)}
_MAX_DIGIT_GROUPS = 6

# Context keywords that precede each kind of PII, and those that precede or follow a non-PII number.
_CUES = {
    "email": regex.compile(r"(?i)mail|contact|write|reach|courriel|correo"),
    "ip": regex.compile(r"(?i)\bip|host|server|client|address|login"),
    "card": regex.compile(r"(?i)card|visa|amex|credit|debit|karte|carte|tarjeta"),
    "phone": regex.compile(r"(?i)phone|\bt[eé]l|call|mobil|\bcell|\bfax|\bdial"),
}
_NON_PII_CUE = regex.compile(
    r"(?i)order|invoice|isbn|serial|version|\bref\b|\bid\b|total|tracking|section|pages"
)
_UNIT = regex.compile(r"(?i) ?(?:km|kg|bytes|ms|eur|usd|people|views)\b")
_YEAR = r"(?:19|20)\d\d"
_DATE = regex.compile(
    rf"{_YEAR}[-./]\d\d?[-./]\d\d?\b|\b\d\d?[-./]\d\d?[-./]{_YEAR}\b|^{_YEAR}-{_YEAR}$"
)
_CONTEXT_CHARS = 20

N_FEATURES = 24


class Span(NamedTuple):
    """A half-open code point range ``[start, end)`` labelled with a PII kind."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    weighted = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def find_strict_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost non-overlapping matches that pass validation. These always count as PII."""
    return [
        Span(kind, *match.span())
        for kind, pattern in _STRICT_PATTERNS.items()
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]


def generate_candidate_spans(text: str) -> Iterator[Span]:
    """Yield PII candidates: possibly obfuscated addresses, and consecutive digit groups with a valid digit count."""
    for kind, prefilter, pattern in _LOOSE_PATTERNS:
        if prefilter.search(text):
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))
    for run in _DIGIT_RUN.finditer(text):
        groups = [
            (group.start(), group.end(), len(group[1]))
            for group in _DIGIT_GROUP.finditer(text, *run.span())
        ]
        for first, (start, _, _) in enumerate(groups):
            n_digits = 0
            for _, end, size in groups[first : first + _MAX_DIGIT_GROUPS]:
                n_digits += size
                yield from (
                    Span(kind, start, end)
                    for kind, counts in _DIGIT_COUNTS.items()
                    if n_digits in counts
                )


def describe(text: str, span: Span) -> list[float]:
    """Extract ``N_FEATURES`` numeric features from the span's format and surrounding context."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(0, start - _CONTEXT_CHARS) : start]
    after = text[end : end + _CONTEXT_CHARS]
    groups = _DIGIT_GROUP.findall(value) or [""]
    digits = "".join(groups)
    sizes = [len(group) for group in groups]
    separators = set(value) & set(" ./-")
    return [
        KINDS.index(kind),
        len(digits),
        len(groups),
        sizes[0],
        sizes[-1],
        max(sizes),
        min(sizes[1:], default=0),
        int(digits[:1] or -1),
        sum(
            1 << bit for bit, separator in enumerate(" -./") if separator in separators
        ),
        value.startswith("+"),
        value.count("(") - 2 * abs(value.count("(") - value.count(")")),
        7 if "::" in value else value.count(":"),
        "@" in value,
        value[-2:].isalpha(),
        kind == "card" and passes_luhn(digits),
        kind == "ip" and all(_is_octet(group) for group in groups),
        bool(_DATE.search(value)),
        _attachment_score(before[::-1], separators),
        _attachment_score(after, separators),
        before[-1:] in ("+", "("),
        before[-1:] in ("#", "$", "€", "£"),
        bool(_CUES[kind].search(before)),
        bool(_NON_PII_CUE.search(before)),
        bool(_UNIT.match(after)),
    ]


def _attachment_score(context: str, separators: set[str]) -> int:
    """Score how tightly a span joins ``context`` (read outward from the span), from 0 (separate) to 4 (same word)."""
    adjacent_char = context[:1]
    next_char = context[1:3].lstrip(" ()")[:1]
    if adjacent_char.isalnum():
        return 4
    if not next_char.isdigit() or adjacent_char not in " ./-()":
        return 0
    return 3 if adjacent_char != " " else 1 + (separators == {" "})


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    groups = _DIGIT_GROUP.findall(value)
    if kind == "ip":
        return all(map(_is_octet, groups))
    digits = "".join(groups)
    return (
        14 <= len(digits) <= 19 and passes_luhn(digits)
        if kind == "card"
        else 10 <= len(digits) <= 15
    )
