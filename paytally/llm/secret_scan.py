"""Detect secrets in text using three known patterns and sliding-window Shannon entropy over candidate strings.

The scan is a single pass with no shuffle. A vectorized regex prefilter skips texts that cannot match either method.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paytally.llm.documents import doc_id, valid_utf8_text
from paytally.llm.tasks import Columns, map_batches

_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
# Maps each known kind to a pattern whose full match is the finding, and the minimum length of its first group.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?ai)(?:{_KEYWORD_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
_KNOWN_SECRET_PREFILTER = f"(?i:{_KEYWORD_PATTERN})|AKIA|[0-9a-f]{{24}}"
_WORDLIKE_PATTERN = re.compile("[A-Z]?[a-z]{3,}")
_WORDLIKE_RATIO_THRESHOLD = 0.75


class SecretSpan(NamedTuple):
    """A finding as a half-open range of code points. For entropy findings, `entropy` is the maximum over its windows."""

    kind: str
    start: int
    end: int
    entropy: float | None = None


@dataclass(frozen=True)
class CharacterClass:
    """Entropy thresholds for runs of `characters`. Any `window` of them reaching `min_bits` per character is flagged.

    `short_windows` holds additional (length, threshold) pairs. Entropy alone cannot distinguish a key from an
    identifier at these lengths, so short windows must also be mixed-case and not consist mostly of words.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    short_windows: tuple[tuple[int, float], ...] = ()

    @property
    def thresholds(self) -> dict[int, float]:
        """The minimum entropy, in bits per character, for each window length."""
        return {**dict(self.short_windows), self.window: self.min_bits}

    @property
    def candidate(self) -> str:
        """The regex matching runs at least as long as the shortest window."""
        return f"[{self.characters}]{{{min(self.thresholds)},}}"


# Each threshold is below the entropy of nearly all random windows of its class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.0),
    CharacterClass("entropy_base32", "A-Z0-9", 20, 3.4),
    CharacterClass(
        "entropy_base64", "A-Za-z0-9+/_-", 24, 4.05, short_windows=((16, 3.3),)
    ),
)
# Known false positives: candidates that look random but are not secrets.
ALLOWLIST_PATTERNS = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",
    r"^([0-9]+|[A-Z]+)$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z0-9])|(?<![A-Za-z])[a-z]?[0-9]{1,8}+(?![A-Za-z0-9])|[/_-])++$",
)


@dataclass(frozen=True)
class SecretScanner:
    """A scanner with entropy thresholds and an allowlist of exact `allowed_values` and regex `allowed_patterns`.

    The default allowlist covers UUIDs, integrity hashes, placeholders, alphabets, all-digit and all-uppercase strings,
    and paths or identifiers made of words. It suppresses only entropy findings, never known-pattern matches.
    """

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed_patterns: tuple[str, ...] = ALLOWLIST_PATTERNS
    allowed_values: frozenset[str] = frozenset()

    def spans(self, text: str) -> list[SecretSpan]:
        """Return all findings sorted by start. On ties, known patterns precede classes, each in declaration order."""
        pattern_spans = [
            SecretSpan(kind, *match.span())
            for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        ]
        entropy_spans = [
            span
            for character_class in self.classes
            for match in re.finditer(character_class.candidate, text)
            if not self._allows(match[0])
            for span in _find_high_entropy_spans(
                match[0], match.start(), character_class
            )
        ]
        return sorted(pattern_spans + entropy_spans, key=lambda span: span.start)

    def _allows(self, candidate: str) -> bool:
        return candidate in self.allowed_values or any(
            re.search(pattern, candidate) for pattern in self.allowed_patterns
        )


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return each row's `doc_id` and the secret `spans` in its text. Texts are never truncated.

    Spans of the same kind never overlap, but spans of different kinds may. Returns one row per input row, including
    duplicate rows and null ids, so empty input gives empty output. A null or empty text has no spans. Other columns
    are ignored.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long, entropy: double>>"
    return map_batches(
        docs.select(doc_id(), valid_utf8_text()), partial(_scan, scanner), schema
    )


def iter_window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield each sliding window's entropy in bits per character. Each step updates only two counts and their terms."""
    terms = [count * math.log2(count or 1) for count in range(window_size + 1)]
    counts = Counter(candidate[:window_size])
    total = sum(terms[count] for count in counts.values())
    yield (terms[window_size] - total) / window_size
    for outgoing, incoming in zip(candidate, candidate[window_size:]):
        for character, delta in ((outgoing, -1), (incoming, 1)):
            total += terms[counts[character] + delta] - terms[counts[character]]
            counts[character] += delta
        yield (terms[window_size] - total) / window_size


def _find_high_entropy_spans(
    candidate: str, offset: int, character_class: CharacterClass
) -> list[SecretSpan]:
    """Return the windows that meet the entropy threshold for their length, merging overlapping and adjacent ones."""
    windows = [
        SecretSpan(character_class.kind, offset + start, offset + start + size, entropy)
        for size, min_bits in character_class.thresholds.items()
        if size <= len(candidate)
        for start, entropy in enumerate(iter_window_entropies(candidate, size))
        if entropy >= min_bits
        and (
            size == character_class.window
            or _is_random_mixed_case(candidate, start, start + size)
        )
    ]
    spans: list[SecretSpan] = []
    for span in sorted(windows):
        if spans and span.start <= spans[-1].end:
            previous = spans.pop()
            span = SecretSpan(
                span.kind,
                previous.start,
                max(span.end, previous.end),
                max(span.entropy, previous.entropy),
            )
        spans.append(span)
    return spans


def _is_random_mixed_case(candidate: str, start: int, end: int) -> bool:
    """Return whether a window is mixed-case and not mostly words, including words that cross its boundaries."""
    window, margin = candidate[start:end], end - start
    if not re.search("[a-z][0-9]*[A-Z]", window) or not re.search(
        "[A-Z][0-9]*[a-z]", window
    ):
        return False
    words = _WORDLIKE_PATTERN.finditer(candidate, max(start - margin, 0), end + margin)
    word_chars = sum(
        max(min(word.end(), end) - max(word.start(), start), 0) for word in words
    )
    return word_chars < _WORDLIKE_RATIO_THRESHOLD * sum(map(str.isalnum, window))


def _scan(scanner: SecretScanner, batch: pa.RecordBatch) -> Columns:
    prefilter_pattern = "|".join(
        [
            _KNOWN_SECRET_PREFILTER,
            *(character_class.candidate for character_class in scanner.classes),
        ]
    )
    flags = pc.match_substring_regex(batch["text"], prefilter_pattern).to_pylist()
    return batch["doc_id"], [
        scanner.spans(text.as_py()) if flag else []
        for text, flag in zip(batch["text"], flags)
    ]
