"""Encode text as token IDs with a model from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foldbook.llm.frames import worker_singleton
from foldbook.llm.word_cache import WordCache

# Standard split pattern for tokenizers with end-of-word markers: a contraction, letters, one digit, or other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Plain words contain only visible Latin-1, which is already normalised and handled the same by all Unicode libraries.
_NOT_PLAIN = "[^!-~¡-ÿ]"
_PLAIN_PATTERN = _WORD_PATTERN.replace(r"\p{L}", "A-Za-zªµºÀ-ÖØ-öø-ÿ").replace(
    r"\p{N}", "0-9²³¹¼-¾"
)
_SEPARATOR, _SEPARATOR_ID = "\n", -1
_PART_OR_SEPARATOR = re.compile(f"{_SEPARATOR}|{_PLAIN_PATTERN}")

# Byte-level models map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_GLYPHS = [
    256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]


class TextEncoder:
    """Encodes full texts as token IDs, with truncation and padding disabled and no special tokens added.

    If the tokenizer splits on word boundaries, words encode independently, so each distinct word is encoded only once.
    Plain words are pre-tokenized here and passed directly to the model, because the library's full pipeline spends
    most of its time tracking offsets.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _has_word_boundaries(config)
        self._unusual = "|".join(
            [
                _NOT_PLAIN,
                *(re.escape(token["content"]) for token in config["added_tokens"]),
            ]
        )
        self._merge, self._words = self._tokenizer.model.tokenize, WordCache(
            self._word_ids
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token IDs for one text."""
        return (
            self._words.encode(text.encode().split())
            if self._by_word
            else np.int32(self._library_ids(text))
        )

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode a batch of non-null texts. When encoding by word, only distinct words are processed in Python."""
        if not self._by_word:
            return list(map(self.encode, texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets,
            self._packed_ids(dict_array.dictionary).take(dict_array.indices),
        )
        return [
            np.frombuffer(ids, np.int32)
            for ids in pc.binary_join(ids_by_text, b"").to_pylist()
        ]

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(words, self._unusual)
        plain_words = pc.if_else(needs_fallback, "", words).to_numpy(
            zero_copy_only=False
        )
        ids = self._words.encode(
            _PART_OR_SEPARATOR.findall(_SEPARATOR.join([*plain_words, ""]).lower())
        )
        word_ends = np.flatnonzero(ids == _SEPARATOR_ID)
        offsets = np.int32(
            ids.itemsize * np.concatenate([[0], word_ends - np.arange(len(word_ends))])
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[ids != _SEPARATOR_ID])]
        fallback_ids = pa.array(
            [
                self._words[word.encode()]
                for word in words.filter(needs_fallback).to_pylist()
            ],
            pa.binary(),
        )
        return pc.replace_with_mask(
            pa.Array.from_buffers(pa.binary(), len(words), buffers),
            needs_fallback,
            fallback_ids,
        )

    def _word_ids(self, word: str | bytes) -> list[int]:
        """Encode a piece of a plain word (``str``) directly, or a whole word (``bytes``) with the full pipeline."""
        if isinstance(word, bytes):
            return self._library_ids(word.decode())
        if word == _SEPARATOR:
            return [_SEPARATOR_ID]
        byte_level_word = (
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(_BYTE_GLYPHS)
        )
        return [token.id for token in self._merge(byte_level_word)]

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _has_word_boundaries(config: dict) -> bool:
    """Return whether preprocessing is just NFC, lowercasing, splitting on ``_WORD_PATTERN`` and byte-level mapping."""
    match config["normalizer"], config["pre_tokenizer"]:
        case (
            {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        ) if (
            pattern == _WORD_PATTERN
        ):
            added_tokens = config["added_tokens"]
            return not any(
                token["normalized"] or re.search(r"\s", token["content"])
                for token in added_tokens
            )
    return False


def shared_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Return a getter for the per-worker encoder. The file is read on the driver, so executors don't need it."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    return worker_singleton(spark, lambda: TextEncoder(tokenizer_json))
