"""Tokenizer path resolution and a token ID cache that avoids re-encoding repeated words."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np

_CACHE_BYTES = 2**26
_ENTRY_OVERHEAD_BYTES = 130


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))


class WordCache(dict):
    """Memory-bounded cache of token IDs, keyed by word.

    When full, it evicts the newest entries down to half capacity. Frequent words tend to appear early and stay cached.
    """

    def __init__(
        self,
        encode_word: Callable[[str | bytes], list[int]],
        capacity_bytes: int = _CACHE_BYTES,
    ):
        super().__init__()
        self._encode_word = encode_word
        self._capacity = capacity_bytes
        self._used = 0

    def __missing__(self, word: str | bytes) -> bytes:
        if self._used > self._capacity:
            while self._used > self._capacity // 2:
                self._used -= sum(map(len, self.popitem())) + _ENTRY_OVERHEAD_BYTES
        ids = self[word] = array("i", self._encode_word(word)).tobytes()
        self._used += len(word) + len(ids) + _ENTRY_OVERHEAD_BYTES
        return ids

    def encode(self, words: Iterable[str | bytes]) -> np.ndarray:
        """Return the concatenated token IDs of ``words``."""
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)
