"""Fuzzy lexicon lookup using a Levenshtein automaton intersected with the lexicon's trie.

Each DFA state is the set of trie nodes reachable from the input so far, together with their edit distances. States
are built lazily and cache their transitions, so once the cache is warm, matching costs one dictionary lookup per
character regardless of lexicon size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

_MAX_STATES = 50_000


class Term(NamedTuple):
    """A lowercase lexicon entry. If ``stem`` is set, it also matches as a word prefix."""

    text: str
    weight: float = 1.0
    stem: bool = False

    @property
    def allowed_edits(self) -> int:
        """Maximum edit distance: 0 for up to four characters, 1 for up to eight, otherwise 2.

        Short terms allow no edits because a single edit usually produces a different word.
        """
        return (len(self.text) > 4) + (len(self.text) > 8)


class Match(NamedTuple):
    """A matched term and its edit distance from the input word."""

    term: Term
    edits: int


@dataclass(eq=False)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: Term | None = None
    allowed_edits: int = 0


class _NfaState(NamedTuple):
    node: _TrieNode
    edits: int
    # The character required next to complete a pending transposition, if any.
    owes: str = ""


@dataclass(eq=False)
class _DfaState:
    positions: frozenset[_NfaState]
    passed_stem: Term | None
    match: Match | None
    following: dict[str, _DfaState] = field(default_factory=dict)


class LexiconAutomaton:
    """Finds the closest term to a word, allowing insertions, deletions, substitutions and adjacent transpositions."""

    def __init__(self, terms: Iterable[Term]):
        self._root = _TrieNode()
        for term in sorted(terms, key=lambda term: (term.stem, term.weight)):
            path = [self._root]
            for char in term.text:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.allowed_edits = max(node.allowed_edits, term.allowed_edits)
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the match with the fewest edits, if any. Ties are broken by highest weight, then by term text."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._advance(state, char)
            if not state.positions:
                break
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[tuple, _DfaState] = {}
        self._start = self._state([_NfaState(self._root, 0)], None)

    def _advance(self, state: _DfaState, char: str) -> _DfaState:
        next_positions = [
            successor
            for position in state.positions
            for successor in _advance_position(position, char)
        ]
        state.following[char] = self._state(next_positions, state.passed_stem)
        return state.following[char]

    def _state(
        self, next_positions: list[_NfaState], matched_stem: Term | None
    ) -> _DfaState:
        positions = _with_deletions(next_positions)
        matches = [
            Match(node.term, edits)
            for node, edits, pending_char in positions
            if node.term and not pending_char and edits <= node.term.allowed_edits
        ]
        matched_stem = next(
            (term for term, edits in matches if term.stem and not edits), matched_stem
        )
        if matched_stem:
            matches.append(Match(matched_stem, 0))
        best_match = min(
            matches,
            key=lambda match: (match.edits, -match.term.weight, match.term.text),
            default=None,
        )
        return self._states.setdefault(
            (positions, matched_stem), _DfaState(positions, matched_stem, best_match)
        )


def _advance_position(position: _NfaState, char: str) -> Iterator[_NfaState]:
    node, edits, pending_char = position
    if pending_char:
        if char == pending_char:
            yield _NfaState(node, edits)
        return
    if char in node.children:
        yield _NfaState(node.children[char], edits)
    if edits < node.allowed_edits:
        yield _NfaState(node, edits + 1)
        for expected_char, child in node.children.items():
            yield _NfaState(child, edits + 1)
            if char in child.children:
                yield _NfaState(child.children[char], edits + 1, expected_char)


def _with_deletions(stack: list[_NfaState]) -> frozenset[_NfaState]:
    """Compute the epsilon closure over deletions, keeping the fewest edits per node within its subtree's edit limit."""
    min_edits: dict[tuple[_TrieNode, str], int] = {}
    while stack:
        node, edits, pending_char = stack.pop()
        if edits < min_edits.get((node, pending_char), node.allowed_edits + 1):
            min_edits[node, pending_char] = edits
            if not pending_char:
                stack.extend(
                    _NfaState(child, edits + 1) for child in node.children.values()
                )
    return frozenset(
        _NfaState(node, edits, pending_char)
        for (node, pending_char), edits in min_edits.items()
    )
