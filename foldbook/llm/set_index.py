"""Exact set similarity join over the bounded subset of sets assigned to one task.

Uses index-level skipping (pruning posting lists) and answer-level skipping (reusing results for very similar sets)
from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

from foldbook.llm.arrays import concat_ranges, sorted_distinct
from foldbook.llm.shingles import JaccardThreshold


class BlockIndex:
    """Inverted index over non-empty sets, with each set's elements ordered by ascending frequency.

    Each posting list is split into blocks by set size, and each block is sorted by the element's position in the set.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        self._bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self._span = int(self.sizes.max()) + 1
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        frequency_ranks = np.argsort(np.argsort(counts, kind="stable"))
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        self._elements = np.sort(set_ids * len(counts) + frequency_ranks[codes]) % len(
            counts
        )
        self._marks = np.zeros(len(counts), bool)

        positions = np.arange(len(set_ids)) - self._bounds[set_ids]
        block_keys = self._elements * self._span + self.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        is_block_start = np.diff(block_keys[order], prepend=-1) > 0
        self._list_bounds = np.concatenate([[0], np.cumsum(np.sort(counts))])
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_keys = block_keys[order[self._block_starts]]
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._span + positions[
            order
        ]
        self._entry_owners = set_ids[order]

    def elements(self, number: int) -> np.ndarray:
        """Return the elements of set ``number``, encoded as frequency ranks (rarest first)."""
        return self._elements[self._bounds[number] : self._bounds[number + 1]]

    def search(
        self, number: int, threshold: JaccardThreshold
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and overlaps of all sets similar to set ``number``, including itself."""
        candidates = self.candidates(number, threshold)
        sizes = self.sizes[candidates]
        self._marks[self.elements(number)] = True
        is_shared = self._marks[
            self._elements[
                concat_ranges(self._bounds[candidates], self._bounds[candidates + 1])
            ]
        ]
        self._marks[self.elements(number)] = False
        overlaps = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return self.keep_similar(number, candidates, overlaps, threshold)

    def candidates(self, number: int, threshold: JaccardThreshold) -> np.ndarray:
        """Return the IDs of sets that pass the prefix, length and position filters for set ``number``.

        Blocks outside the valid size range are never read. All sets in a block require the same overlap, so once
        an entry's position leaves too few elements to reach it, the rest of the block is skipped.
        """
        size = int(self.sizes[number])
        prefix_keys = (
            self.elements(number)[: threshold.prefix_length(size)] * self._span
        )
        max_sizes = np.minimum(
            threshold.largest_partner(size, size - np.arange(len(prefix_keys))),
            self._span - 1,
        )
        blocks = concat_ranges(
            np.searchsorted(
                self._block_keys, prefix_keys + threshold.smallest_partner(size)
            ),
            np.searchsorted(self._block_keys, prefix_keys + max_sizes, "right"),
        )
        block_sizes = self._block_keys[blocks] % self._span
        last_positions = block_sizes - threshold.needed_overlap(size, block_sizes)
        ends = np.searchsorted(
            self._entry_keys, blocks * self._span + last_positions, "right"
        )
        return sorted_distinct(
            self._entry_owners[concat_ranges(self._block_starts[blocks], ends)]
        )

    def overlap_changes(self, base_id: int, target_id: int) -> np.ndarray:
        """Return each set's overlap delta from ``base_id`` to ``target_id``, using only their differing elements."""

        def count_difference_overlaps(left_id: int, right_id: int) -> np.ndarray:
            elements = np.setdiff1d(
                self.elements(left_id), self.elements(right_id), assume_unique=True
            )
            entries = concat_ranges(
                self._list_bounds[elements], self._list_bounds[elements + 1]
            )
            return np.bincount(self._entry_owners[entries], minlength=len(self.sizes))

        return count_difference_overlaps(
            target_id, base_id
        ) - count_difference_overlaps(base_id, target_id)

    def keep_similar(
        self,
        number: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        threshold: JaccardThreshold,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter ``candidates`` and their ``overlaps`` to those that meet the threshold for set ``number``."""
        is_similar = overlaps >= threshold.needed_overlap(
            self.sizes[number], self.sizes[candidates]
        )
        return candidates[is_similar], overlaps[is_similar]


def find_similar_sets(
    sets: Sequence[np.ndarray], threshold: JaccardThreshold
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(set_id, match_ids, overlaps)`` for every set, in no particular order. Self-matches are included."""
    index = BlockIndex(sets)
    reuse_radius = min(1 - float(threshold), float(threshold) / 2)
    processed = np.zeros(len(sets), bool)
    for leader in range(len(sets)):
        if processed[leader]:
            continue
        processed[leader] = True
        match_ids, overlaps = index.search(leader, threshold)
        yield leader, match_ids, overlaps

        distances = 1 - overlaps / (
            index.sizes[leader] + index.sizes[match_ids] - overlaps
        )
        is_follower = (distances <= reuse_radius) & ~processed[match_ids]
        if is_follower.any():
            processed[match_ids[is_follower]] = True
            yield from _derive_follower_matches(
                index,
                leader,
                match_ids[is_follower],
                distances[is_follower].max(),
                threshold,
            )


def _derive_follower_matches(
    index: BlockIndex,
    leader: int,
    followers: np.ndarray,
    max_distance: float,
    threshold: JaccardThreshold,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Derive matches for sets within ``max_distance`` of a leader, without a search or full comparison per follower.

    Jaccard distance satisfies the triangle inequality, so any set that matches a follower also matches the leader
    once the threshold is relaxed by ``max_distance``.
    """
    scale = 10**7
    relaxed_threshold = JaccardThreshold(
        max(1, math.floor((float(threshold) - max_distance) * scale) - 1), scale
    )
    candidates, overlaps = index.search(leader, relaxed_threshold)
    for follower in followers.tolist():
        follower_overlaps = (
            overlaps + index.overlap_changes(leader, follower)[candidates]
        )
        yield follower, *index.keep_similar(
            follower, candidates, follower_overlaps, threshold
        )
