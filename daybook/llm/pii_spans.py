"""PII span detection: certain (rule-based) matches, candidate spans and candidate features."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from daybook.llm.batches import sizes_to_offsets


class Span(NamedTuple):
    """A kind of PII and its offsets in a text, in code points with an exclusive end."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether a number passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


def _digits(value: str) -> str:
    return "".join(filter(str.isdecimal, value))


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    return 14 <= len(digits := _digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(_digits(value)) <= 15


# Patterns that are PII regardless of context, each paired with a validator for its matches. The
# lookbehinds skip start positions that cannot match, which keeps the search linear.
_CERTAIN_PATTERNS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}

_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | @ )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
STREET_WORDS = (
    "Street",
    "St",
    "Road",
    "Rd",
    "Avenue",
    "Ave",
    "Lane",
    "Drive",
    "Boulevard",
)

# Access key prefixes of well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

# High-recall patterns. Their matches can overlap, and in ordinary text most are false positives.
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern, regex.ASCII))
    for kind, pattern in [
        ("mailbox", rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++"),
        (
            "telephone",
            r"(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ .-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}\b",
        ),
        ("ssn", r"\b\d{3}[ -]?\d{2}[ -]?\d{4}\b"),
        ("account", r"\b\d(?:[ -]?\d){7,18}\b"),
        ("iban", r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?\b"),
        ("ipv6", r"(?<![\w:])[\da-fA-F]{1,4}(?:::?[\da-fA-F]{1,4}){2,7}(?![\w:])"),
        ("birthdate", r"\b(?:\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d\d-\d\d)\b"),
        (
            "address",
            rf"\b\d{{1,5}}(?: [A-Z][a-z]++){{1,3}} (?:{'|'.join(STREET_WORDS)})\b",
        ),
        ("secret", r"""(?<=[=:] ?["'])[^\x00-\x20"']{6,}+(?=["'])"""),
        ("secret", r"""(?<=[=:] ?["']?)(?!//)[\w+/][\w+/.@#$%&*!-]{4,}[\w+/]=*+"""),
        ("secret", rf"\b(?:{'|'.join(KEY_PREFIXES)})[\w-]{{12,}}+"),
        (
            "secret",
            r"(?<![\w+/-])(?=[a-z_+/-]*+[A-Z\d])[\w+/-]{16,}+(?:\.[\w-]{16,}+)*+",
        ),
    ]
]

CERTAIN_KINDS = tuple(_CERTAIN_PATTERNS)
CANDIDATE_KINDS = tuple(dict.fromkeys(kind for kind, _ in _CANDIDATE_PATTERNS))

_DETECTORS = [
    *[
        (kind, pattern, is_valid)
        for kind, (pattern, is_valid) in _CERTAIN_PATTERNS.items()
    ],
    *[(kind, pattern, bool) for kind, pattern in _CANDIDATE_PATTERNS],
]

# Syntax in these patterns that Arrow's regex engine does not support: lookarounds, the \G anchor
# and possessive quantifiers. Escapes and character classes are matched only to skip over them.
_STRICT_SYNTAX = regex.compile(
    r"\(\?(?:[=!]|<!)[^()]*\)|\\G|\(\?<=(?P<kept>[^()]*)\)|(?P<kept>[*+?}])\+"
    r"|(?P<kept>\\.|\[(?:\\.|[^]\\])*\])"
)

# Cue words that precede each kind of candidate, and cue words that precede non-PII lookalikes.
CUES = {
    "mailbox": ("email", "e-mail", "mail", "contact", "write to"),
    "telephone": (
        "phone",
        "telephone",
        "tel",
        "mobile",
        "call",
        "fax",
        "telefon",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "account": ("account", "card", "konto", "compte", "cuenta", "passport"),
    "iban": ("iban", "account", "bank"),
    "ipv6": ("ip", "ipv6", "address", "client", "host"),
    "birthdate": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "address": ("lives", "address", "deliver", "home"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
    ),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "sku",
        "serial",
        "ticket",
        "total",
        "page",
        "version",
        "build",
    ),
    *(
        "commit",
        "checksum",
        "sha",
        "id",
        "published",
        "updated",
        "time",
        "name",
        "type",
        "note",
    ),
)

# Words that often precede "at" and a domain name but are not the local part of an email address.
MAILBOX_STOPWORDS = (
    *(
        "available",
        "found",
        "her",
        "here",
        "him",
        "it",
        "look",
        "looked",
        "looking",
        "me",
    ),
    *("more", "online", "them", "us", "work", "works"),
)

_CONTEXT_CHARS = 32


def _compile_last_cue_pattern(words: Iterable[str]) -> regex.Pattern:
    return regex.compile(rf"(?ri)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")


_LAST_CUE = {kind: _compile_last_cue_pattern(words) for kind, words in CUES.items()}
_LAST_NON_PII_CUE = _compile_last_cue_pattern(NON_PII_CUES)
_GROUP = regex.compile(r"[^\W_]+")
_PLAIN_WORDS = regex.compile(r"(?:[./_-]*+[A-Za-z][a-z]{0,30}+(?![A-Za-z]))++[./]?")


def scan_spans(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text, and all certain and candidate spans of each text with a match.

    No pattern matches across a line break. Arrow first prefilters all lines with a relaxed version
    of each pattern, which is much faster, and the exact pattern then runs on the matching lines.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    row_offsets = line_lists.offsets.to_numpy()
    line_starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    relaxed_patterns = [
        _STRICT_SYNTAX.sub(r"\g<kept>", pattern.pattern) for _, pattern, _ in _DETECTORS
    ]
    prefiltered_indices = np.flatnonzero(
        pc.match_substring_regex(lines, "|".join(relaxed_patterns))
    )
    lines = lines.take(prefiltered_indices)
    searches_by_row = defaultdict(list)
    for detector, pattern in zip(_DETECTORS, relaxed_patterns):
        matched_indices = prefiltered_indices[
            np.flatnonzero(pc.match_substring_regex(lines, pattern))
        ]
        for line, row in zip(
            matched_indices, np.searchsorted(row_offsets, matched_indices, "right") - 1
        ):
            start, next_start = (
                line_starts[line : line + 2] - line_starts[row_offsets[row]]
            ).tolist()
            searches_by_row[int(row)].append((*detector, start, next_start - 1))

    for row, searches in searches_by_row.items():
        text = texts[row].as_py()
        spans = [
            Span(kind, *match.span())
            for kind, pattern, is_valid, start, end in searches
            for match in pattern.finditer(text, start, end)
            if is_valid(match[0])
        ]
        if spans:
            yield row, text, list(dict.fromkeys(spans))


def is_plain(value: str) -> bool:
    """Return whether a candidate has only plain words, such as ``string`` or ``docs/a.html``."""
    return bool(_PLAIN_WORDS.fullmatch(value)) and not value.startswith(KEY_PREFIXES)


def span_features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + 2]
    groups = _GROUP.findall(value) or [""]
    digits = _digits(value)
    char_freqs = [count / len(value) for count in Counter(value).values()]

    def distance_to_cue(cue_pattern: regex.Pattern) -> int:
        return (
            len(before) - cue.end()
            if (cue := cue_pattern.search(before))
            else 2 * _CONTEXT_CHARS
        )

    features = [
        *[span.kind == kind for kind in CANDIDATE_KINDS],
        len(value),
        len(digits),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        *[value.count(separator) for separator in (" ", "-", ".", "/", ":", "::")],
        any(bracket in value for bracket in "([{"),
        len(groups),
        len(groups[0]),
        len(groups[len(groups) // 2]),
        len(groups[-1]),
        is_plain(value),
        value.split(" ")[0].isalpha(),
        value.split(" ")[0].lower() in MAILBOX_STOPWORDS,
        "dot" in map(str.lower, groups),
        value.startswith("0"),
        value.startswith(KEY_PREFIXES),
        not value.lower().strip("0123456789abcdef"),
        span.kind == "account" and passes_luhn(digits),
        span.kind == "iban" and iban_remainder("".join(groups)) == 1,
        distance_to_cue(_LAST_CUE[span.kind]),
        distance_to_cue(_LAST_NON_PII_CUE),
        before.rstrip("\"' ").endswith(("=", ":")),
        any(map(str.isdecimal, before[-2:])),
        any(map(str.isdecimal, after)),
    ]
    return [float(feature) for feature in features]
