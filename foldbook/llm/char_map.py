"""SentencePiece text normalization that tracks the source offset of each output byte."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from foldbook.llm.arrays import concat_ranges

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


class CharacterMap:
    """A model's precompiled character map: a double-array trie over source bytes whose leaves point to replacements."""

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        # Unpack the bit fields of each double-array unit.
        self._labels = units & 0x800000FF
        self._has_leaf = (units & 0x100) > 0
        self._children = np.arange(len(units)) ^ (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply longest-match rules. Return the UTF-8 output and each segment's source offset and output length."""
        starts = np.flatnonzero((source & 0xC0) != 0x80)
        lengths = np.diff(starts, append=len(source))
        if not len(self._labels):
            return source, starts, lengths

        match_ends, replacement_offsets = self._longest_matches(source, starts)
        is_segment_start = np.ones(len(starts), bool)
        next_char_indices = np.searchsorted(starts, match_ends)
        for char_index in np.flatnonzero(match_ends > starts + lengths).tolist():
            if is_segment_start[char_index]:
                is_segment_start[char_index + 1 : next_char_indices[char_index]] = False
        starts = starts[is_segment_start]
        lengths = lengths[is_segment_start]
        has_match = match_ends[is_segment_start] > 0
        replacement_offsets = replacement_offsets[is_segment_start][has_match]
        copy_from = starts.copy()
        lengths[has_match] = (
            self._terminators[np.searchsorted(self._terminators, replacement_offsets)]
            - replacement_offsets
        )
        copy_from[has_match] = len(source) + replacement_offsets
        return (
            np.concatenate([source, self._replacements])[
                concat_ranges(copy_from, copy_from + lengths)
            ],
            starts,
            lengths,
        )

    def _longest_matches(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all ``starts`` at once. Return each longest match's end (0 if none) and leaf value."""
        ends, leaf_values = np.zeros((2, len(starts)), np.int64)
        active_indices = np.arange(len(starts))
        offsets = starts
        nodes = np.zeros(len(starts), np.int64)
        while len(active_indices):
            nodes = self._children[nodes] ^ source[offsets]
            has_transition = self._labels[nodes] == source[offsets]
            is_match = has_transition & self._has_leaf[nodes]
            ends[active_indices[is_match]] = offsets[is_match] + 1
            leaf_values[active_indices[is_match]] = self._values[
                self._children[nodes[is_match]]
            ]
            can_advance = has_transition & (offsets + 1 < len(source))
            active_indices = active_indices[can_advance]
            offsets = offsets[can_advance] + 1
            nodes = nodes[can_advance]
        return ends, leaf_values


@dataclass(frozen=True)
class Normalizer:
    """Applies the character map, then the model's whitespace rules. Spaces are replaced with U+2581."""

    character_map: CharacterMap
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized bytes and their source offsets: one per byte, plus the end offset."""
        mapped, starts, lengths = self.character_map.apply(
            np.frombuffer(source, np.uint8)
        )
        source_offsets = np.repeat(starts, lengths)
        first_offset = 0
        if self.remove_extra_spaces and len(mapped):
            maps_to_space = (lengths == 1) & (mapped[np.cumsum(lengths) - 1] == _SPACE)
            first_offset = starts[maps_to_space.argmin()]
            keep_mask = ~_find_extra_spaces(mapped, source_offsets)
            mapped = mapped[keep_mask]
            source_offsets = source_offsets[keep_mask]
        if self.add_dummy_prefix and source:
            mapped = np.concatenate([np.uint8([_SPACE]), mapped])
            source_offsets = np.concatenate([[first_offset], source_offsets])

        text = mapped.tobytes().replace(b" ", SPACE_MARK)
        alignment = np.append(
            np.repeat(source_offsets, np.where(mapped == _SPACE, len(SPACE_MARK), 1)),
            len(source),
        )
        end = len(text)
        while self.remove_extra_spaces and text.endswith(SPACE_MARK, 0, end):
            end -= len(SPACE_MARK)
        return text[:end], alignment[: end + 1]


def _find_extra_spaces(mapped: np.ndarray, source_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of leading spaces and spaces that extend a run started by a different source character."""
    is_space = mapped == _SPACE
    positions = np.arange(len(mapped))
    run_starts = np.maximum.accumulate(np.where(is_space, 0, positions + 1))
    return is_space & (
        (run_starts == 0)
        | (source_offsets != source_offsets[np.minimum(run_starts, positions)])
    )
