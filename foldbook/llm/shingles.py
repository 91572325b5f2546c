"""Word shingling and Jaccard threshold arithmetic."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from foldbook.llm.arrays import sorted_distinct

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_BITS = 5


def shingle_set(text: str, shingle_size: int) -> np.ndarray:
    """Return the distinct shingles of ``shingle_size`` words as sorted 64-bit codes.

    A text with fewer words produces one shingle, and a text with no words produces none. Only A-Z are lowercased,
    and words are split on ASCII whitespace. The high bits of a code decrease with shingle length, so long shingles,
    which texts rarely share by chance, sort first. The remaining bits are a hash.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    num_shingles = max(len(words) - shingle_size, 0) + 1
    shingle_hashes = np.zeros(num_shingles, np.uint64)
    shingle_lengths = np.zeros(num_shingles, np.int64)
    for offset in range(min(shingle_size, len(words))):
        shingle_hashes = (
            shingle_hashes ^ word_hashes[offset : offset + num_shingles]
        ) * _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> 32
        shingle_lengths += word_lengths[offset : offset + num_shingles]
    length_prefixes = (
        2 ** (_LENGTH_BITS - 1)
        - 1
        - np.minimum(shingle_lengths // 2, 2**_LENGTH_BITS - 1)
    )
    return sorted_distinct(
        length_prefixes << (64 - _LENGTH_BITS)
        | (shingle_hashes >> _LENGTH_BITS).view(np.int64)
    )


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, stored as an exact fraction. Size arguments may be scalars or arrays."""

    numerator: int
    denominator: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Create a threshold from a decimal such as 0.85."""
        fraction = Fraction(similarity).limit_denominator(10**6)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"a similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(fraction.numerator, fraction.denominator)

    def __float__(self) -> float:
        return self.numerator / self.denominator

    def smallest_partner(self, size):
        """Return the minimum size of a set that can match one of ``size``. This is also their minimum overlap."""
        return -(-size * self.numerator // self.denominator)

    def largest_partner(self, size, overlap):
        """Return the maximum size of a set that matches one of ``size`` with exactly this overlap."""
        return overlap * (self.numerator + self.denominator) // self.numerator - size

    def needed_overlap(self, size, other_size):
        """Return the minimum overlap for two sets of these sizes to meet the threshold."""
        return -(
            -(size + other_size) * self.numerator // (self.numerator + self.denominator)
        )

    def prefix_length(self, size, num_shared=1):
        """Return the prefix length covering the first ``num_shared`` elements an ordered set shares with any match."""
        return size - self.smallest_partner(size) + num_shared
