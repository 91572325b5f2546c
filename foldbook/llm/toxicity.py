"""Lexicon-based toxicity scoring with fuzzy matching and context weighting."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, compress, count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldbook.llm.frames import (
    map_values,
    worker_singleton,
    clean_text_column,
    with_struct_fields,
)
from foldbook.llm.learning import sigmoid
from foldbook.llm.lexicon import LexiconAutomaton, Match, Term

WORD_PATTERN = re.compile(r"(\w+(?:[*@$!]\w+)*)")

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

# Matches text between quotation marks on one line, or a line that starts with ">".
_QUOTATION_PATTERN = re.compile(
    r"""["“„«][^"“”„«»\n]{1,400}["“”»]|(?<!\w)['‘][^'‘’\n]{1,400}['’](?!\w)|^[ \t]*>.*""",
    re.MULTILINE,
)
# Cues for reported speech or discussion of a word, and for direct address, in English, French, German and Spanish.
REPORTING_WORDS = frozenset("""
    called calling quoted said says shouted slur term word wrote
    dit insulte mot terme traité
    begriff nannte sagte schimpfwort wort
    dijo insulto llamó palabra término
    """.split())
SECOND_PERSON_WORDS = frozenset(
    "u ur you your yourself toi tu vous bist dich dir eres tú usted".split()
)

CONTEXT_WORDS = 4
_IF_QUOTED = 0.2
_IF_REPORTED = 0.4
_IF_ADDRESSED = 2.0

# Coefficients of an untrained model: the intercept, then one per feature in ``ToxicityScanner.evidence`` order.
PRIOR_COEFFICIENTS = (-4.0, 3.0, 2.5, 1.2, 1.0)

_HIT_SCHEMA = "struct<start: int, end: int, word: string, term: string, edits: int, weight: double, context: double>"


class Hit(NamedTuple):
    """A lexicon match. The ``context`` multiplier is below 1 for a mention and above 1 for direct address."""

    start: int
    end: int
    word: str
    term: str
    edits: int
    weight: float
    context: float


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of words that must not match as misspellings, and logistic regression coefficients.

    ``ToxicityModel(terms)`` works without training; ``toxicity_training`` learns all three from labelled data.
    """

    terms: Sequence[Term]
    ordinary_words: frozenset[str] = frozenset()
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS


def plain_spelling(word: str) -> str:
    """Lowercase a word and replace leetspeak characters with letters. All-digit words are left unchanged."""
    return (
        word.lower()
        if word.isalpha() or word.isdigit()
        else word.lower().translate(_LEETSPEAK_TABLE)
    )


class ToxicityScanner:
    """Applies a model within one process, using a lexicon automaton and an LRU cache of word lookups."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._automaton = LexiconAutomaton(model.terms)
        self._match = lru_cache(2**18)(self._look_up)

    def _look_up(self, word: str) -> Match | None:
        normalised = plain_spelling(word)
        return (
            None
            if normalised in self._model.ordinary_words
            else self._automaton.match(normalised)
        )

    def hits(self, text: str) -> tuple[list[Hit], int]:
        """Return all hits in a text and its word count. Spans are measured in code points."""
        parts = WORD_PATTERN.split(text)
        words = parts[1::2]
        matches = list(map(self._match, words))
        match_indices = list(compress(count(), matches))
        if not match_indices:
            return [], len(words)
        end_offsets = list(accumulate(map(len, parts)))
        quotation_bounds = [
            bound
            for quotation in _QUOTATION_PATTERN.finditer(text)
            for bound in quotation.span()
        ]
        hits = []
        for index in match_indices:
            (term, edits), start, end = (
                matches[index],
                end_offsets[2 * index],
                end_offsets[2 * index + 1],
            )
            context = _context_score(
                words, index, quoted=bisect_right(quotation_bounds, start) % 2 == 1
            )
            hits.append(
                Hit(
                    start,
                    end,
                    plain_spelling(words[index]),
                    term.text,
                    edits,
                    term.weight,
                    context,
                )
            )
        return hits, len(words)

    @staticmethod
    def evidence(hits: Sequence[Hit], word_count: int) -> np.ndarray:
        """Build the feature vector: 1, then log-scaled exact and fuzzy hit weights, in total and per 100 words."""
        totals = np.zeros(2)
        for hit in hits:
            totals[min(hit.edits, 1)] += hit.weight * hit.context
        return np.concatenate(
            [[1.0], np.log1p(totals), np.log1p(100 * totals / max(word_count, 1))]
        )

    def score(self, text: str) -> tuple[float, list[tuple]]:
        """Return the probability that a text is toxic, along with its hits."""
        hits, word_count = self.hits(text)
        return float(
            sigmoid(self.evidence(hits, word_count) @ self._model.coefficients)
        ), list(map(tuple, hits))


def _context_score(words: list[str], index: int, quoted: bool) -> float:
    window = {
        word.lower()
        for word in words[max(index - CONTEXT_WORDS, 0) : index + CONTEXT_WORDS + 1]
    }
    reported = not window.isdisjoint(REPORTING_WORDS)
    if quoted or reported:
        return _IF_QUOTED**quoted * _IF_REPORTED**reported
    return 1.0 if window.isdisjoint(SECOND_PERSON_WORDS) else _IF_ADDRESSED


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the contributing ``hits``, computed only from each row's full text.

    Null or empty text has no hits and scores the same as any text without hits. There is no shuffle: duplicate rows
    get identical results, and empty input gives empty output. Existing ``score`` and ``hits`` columns are replaced.
    """
    get_scanner = worker_singleton(docs.sparkSession, lambda: ToxicityScanner(model))
    schema = f"score double, hits array<{_HIT_SCHEMA}>"
    return with_struct_fields(
        docs,
        map_values(
            lambda text: get_scanner().score(text), schema, clean_text_column(text_col)
        ),
    )
