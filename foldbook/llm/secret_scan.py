"""Detection and redaction of credentials in text.

Matches of three strict patterns are always reported. Much looser patterns produce candidates, which a character-level
CNN classifies in context to filter out false positives. See ``secret_training`` for fitting a scanner.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.llm.char_cnn import LEFT, RIGHT, CharCnn, Snippet
from foldbook.llm.frames import map_values, clean_text_column
from foldbook.llm.learning import sigmoid

PATTERN_KINDS = ("assign", "access", "hex")
CANDIDATE_KINDS = ("token", "value")
PLACEHOLDER = "[SECRET]"

# Strict patterns: a value assigned to a key like "password" (in lowercased text), a cloud access key id, and long hex.
_ASSIGNMENT_PATTERN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(rb"[0-9a-f]{24,}")

# Candidates: a long run of key characters that is not a plain word, or any value after ":", "=" or an auth keyword.
_KEY_CHARACTERS = (string.ascii_letters + string.digits + "+/_.-").encode()
_KEY_MASK = bytes(ord("k" if byte in _KEY_CHARACTERS else " ") for byte in range(256))
_LONG_RUN_PATTERN = re.compile(b"k" * 16 + b"k*")
_MIXED_CHARS_PATTERN = re.compile(rb"[0-9][A-Za-z]|[A-Za-z][0-9]|[a-z][A-Z]")
_VALUE_PATTERN = re.compile(
    rb"""(?:[:=]|bearer |basic |password is ) *["']?([^\s"'@,;:=/][^\s"'@,;:]{5,})"""
)


class Span(NamedTuple):
    """A text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int

    def snippet(self, data: bytes) -> Snippet:
        """Return the network input for this span: its bytes with left and right context."""
        before = data[max(self.start - LEFT, 0) : self.start]
        after = data[self.end : self.end + RIGHT]
        return Snippet(before, data[self.start : self.end], after)


def as_ascii(text: str) -> bytes:
    """Encode as ASCII, replacing other characters with "?" so that byte offsets match code point offsets."""
    return text.encode("ascii", "replace")


def find_spans(data: bytes) -> list[Span]:
    """Return all strict matches and candidates, sorted by start and then kind. Spans of one kind do not overlap."""
    lowered = data.lower()
    spans = []
    if any(
        marker in lowered
        for marker in (b":", b"=", b"bearer ", b"basic ", b"password is ")
    ):
        assignments = (
            match
            for match in _ASSIGNMENT_PATTERN.finditer(lowered)
            if len(match[1]) >= _MIN_ASSIGNED_LENGTH
        )
        spans += [Span("assign", *match.span(1)) for match in assignments]
        spans += [
            Span("value", *match.span(1)) for match in _VALUE_PATTERN.finditer(lowered)
        ]
    # Access keys and hex strings only occur within long runs, so their patterns can skip the rest of the text.
    for run in _LONG_RUN_PATTERN.finditer(data.translate(_KEY_MASK)):
        start, end = run.span()
        spans += [
            Span("access", *match.span())
            for match in _ACCESS_KEY_PATTERN.finditer(data, start, end)
        ]
        spans += [
            Span("hex", *match.span())
            for match in _HEX_PATTERN.finditer(data, start, end)
        ]
        if _MIXED_CHARS_PATTERN.search(data, start, end):
            spans.append(
                Span("token", start, start + len(data[start:end].rstrip(b".")))
            )
    return sorted(
        spans,
        key=lambda span: (
            span.start,
            (*PATTERN_KINDS, *CANDIDATE_KINDS).index(span.kind),
        ),
    )


def _find_name_starts(data: bytes) -> dict[Span, int]:
    """Map the span of each assigned value to the start offset of its key name."""
    return {
        Span("assign", *match.span(1)): match.start()
        for match in _ASSIGNMENT_PATTERN.finditer(data.lower())
    }


@dataclass(frozen=True)
class SecretScanner:
    """A character-level CNN with Platt scaling parameters and a probability threshold per candidate kind."""

    network: CharCnn
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the calibrated probability that each snippet contains a secret."""
        return sigmoid(self.slope * self.network.logits(snippets) + self.intercept)

    def findings(self, text: str) -> list[tuple[str, int, int, float, int]]:
        """Return findings with the fields of ``scan_secrets``, omitting candidates fully covered by other findings."""
        data = as_ascii(text)
        spans = find_spans(data)
        if not spans:
            return []
        probs = dict(
            zip(
                spans,
                self.probabilities([span.snippet(data) for span in spans]).tolist(),
            )
        )
        accepted = set()
        covered = np.zeros(len(data), bool)
        for span in sorted(
            spans,
            key=lambda span: (span.kind in CANDIDATE_KINDS, span.start - span.end),
        ):
            span_mask = covered[span.start : span.end]
            if span.kind in PATTERN_KINDS or (
                probs[span] >= self.thresholds[span.kind] and not span_mask.all()
            ):
                accepted.add(span)
                span_mask[:] = True
        name_starts = (
            _find_name_starts(data)
            if any(span.kind == "assign" for span in accepted)
            else {}
        )
        return [
            (*span, probs[span], name_starts.get(span, span.start))
            for span in spans
            if span in accepted
        ]

    def redact(self, text: str, placeholder: str) -> str:
        """Replace each contiguous range covered by findings with a single placeholder."""
        parts, last_end = [], 0
        for _, start, end, *_ in self.findings(text):
            if start > last_end or not parts:
                parts += [text[last_end:start], placeholder]
            last_end = max(last_end, end)
        return "".join([*parts, text[last_end:]])


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``findings``, an array of ``kind``, ``start``, ``end``, ``probability`` and ``match_start``.

    Findings are sorted by start and then kind. ``start`` and ``end`` delimit the secret itself. For an assignment,
    ``match_start`` is the offset of the key name, such as "password"; for other kinds it equals ``start``.

    Texts are not truncated, and a null or empty text produces an empty array. There is no shuffle, so duplicate rows
    get identical results and empty input produces empty output.
    """
    schema = "array<struct<kind: string, start: int, end: int, probability: double, match_start: int>>"
    return docs.withColumn(
        "findings", map_values(scanner.findings, schema, clean_text_column(text_col))
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    placeholder: str = PLACEHOLDER,
    text_col: str = "text",
) -> DataFrame:
    """Redact the findings of ``scan_secrets`` from the text column, preserving all rows, columns and nulls."""
    valid_text = F.make_valid_utf8(text_col)
    redacted = map_values(
        lambda text: text and scanner.redact(text, placeholder), "string", valid_text
    )
    return docs.withColumn(text_col, redacted)
