"""SentencePiece encoding that tracks each piece's byte offsets in the original text.

This module normalises the text and records the alignment. The library then only segments the normalised text,
and the piece lengths are mapped back to original offsets through the alignment.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from foldbook.llm.arrays import to_numpy_rows
from foldbook.llm.char_map import SPACE_MARK, CharacterMap, Normalizer
from foldbook.llm.frames import (
    map_slices,
    map_values,
    worker_singleton,
    clean_text_column,
    with_struct_fields,
)
from foldbook.llm.word_cache import WordCache

# Field numbers in the model protobuf: the two specs, followed by the fields of each.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5

# A normalizer spec with an empty map and both whitespace rules disabled. Appending it overrides a model's own spec.
_NO_NORMALISATION = bytes(
    [
        _NORMALIZER_SPEC << 3 | 2,
        6,
        _CHARACTER_MAP << 3 | 2,
        0,
        _ADD_DUMMY_PREFIX << 3,
        0,
        _REMOVE_EXTRA_SPACES << 3,
        0,
    ]
)

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"

_ENCODED_SCHEMA = "ids array<int>, begins array<int>, ends array<int>"


class PieceCodec:
    """Encoder and decoder for a SentencePiece model. Token ids and decoded text match the library's output."""

    def __init__(self, model: bytes):
        self._library = SentencePieceProcessor(model_proto=model)
        self._segmenter = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        self._normalizer = _read_normalizer(model)
        self._words = WordCache(self._segmenter.encode)
        self._unknown = self._library.unk_id()
        pieces = self._library.id_to_piece(list(range(self._library.vocab_size())))
        self._piece_bytes = np.array(
            [
                1 if self._library.is_byte(piece_id) else len(piece.encode())
                for piece_id, piece in enumerate(pieces)
            ]
        )
        self._pieces_span_words = any(re.search("[^▁]▁", piece) for piece in pieces)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and each piece's begin and end offsets in the text's UTF-8 bytes."""
        normalised, alignment = self._normalizer.normalize(text.encode())
        ids = self._words.encode(
            [normalised] if self._pieces_span_words else _split_words(normalised)
        )
        lengths = self._piece_bytes[ids]
        unknown_indices = np.flatnonzero(ids == self._unknown)
        if len(unknown_indices):
            pieces = self._segmenter.encode(normalised.decode(), out_type=str)
            lengths[unknown_indices] = [
                len(pieces[i].encode()) for i in unknown_indices
            ]
        offsets = alignment[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
        return ids, offsets[:-1], offsets[1:]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, treating out-of-vocabulary ids as the unknown piece."""
        in_vocab = (ids >= 0) & (ids < len(self._piece_bytes))
        return (
            self._library.decode(
                np.where(in_vocab, ids, self._unknown).astype(np.int32)
            )
            if len(ids)
            else ""
        )


def encode(docs: DataFrame, model_path: str, *, text_col: str = "text") -> DataFrame:
    """Add the token ``ids`` of each full text, with their UTF-8 byte offsets in ``begins`` and ``ends``.

    No BOS or EOS id is added. When a character is encoded as byte pieces, the last spans the character and the others
    are empty. A null or empty text produces three empty arrays. Rows are encoded independently with no shuffle, so
    duplicate rows get identical results and empty input produces empty output. Existing output columns are overwritten.
    """
    get_codec = _shared_codec(docs.sparkSession, model_path)
    return with_struct_fields(
        docs,
        map_values(
            lambda text: get_codec().encode(text),
            _ENCODED_SCHEMA,
            clean_text_column(text_col),
        ),
    )


def decode(df: DataFrame, model_path: str, *, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded``. Null arrays are treated as empty, null or out-of-range ids as the unknown piece."""
    get_codec = _shared_codec(df.sparkSession, model_path)
    decoded = map_slices(
        lambda batch: [get_codec().decode(ids) for ids in to_numpy_rows(batch)],
        "string",
        F.col(ids_col),
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, model_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one Python worker per task. Chaining the calls would need two."""
    get_codec = _shared_codec(docs.sparkSession, model_path)

    def encode_and_decode(text: str) -> tuple:
        ids, begins, ends = get_codec().encode(text)
        return ids, begins, ends, get_codec().decode(ids)

    return with_struct_fields(
        docs,
        map_values(
            encode_and_decode,
            f"{_ENCODED_SCHEMA}, decoded string",
            clean_text_column(text_col),
        ),
    )


def _shared_codec(spark: SparkSession, model_path: str) -> Callable[[], PieceCodec]:
    model = Path(model_path).read_bytes()
    return worker_singleton(spark, lambda: PieceCodec(model))


def _split_words(normalised: bytes) -> list[bytes]:
    """Split before each run of space marks, assuming that no piece crosses these boundaries."""
    return (
        normalised.replace(SPACE_MARK, _WORD_SEPARATOR + SPACE_MARK)
        .replace(SPACE_MARK + _WORD_SEPARATOR, SPACE_MARK)
        .split(_WORD_SEPARATOR)
    )


def _read_normalizer(model: bytes) -> Normalizer:
    specs = {_TRAINER_SPEC: {}, _NORMALIZER_SPEC: {}}
    for field_number, value in _iter_protobuf_fields(model):
        if field_number in specs:
            specs[field_number].update(_iter_protobuf_fields(value))
    spec = specs[_NORMALIZER_SPEC]
    if specs[_TRAINER_SPEC].get(_SPACE_AS_SUFFIX) or not spec.get(_ESCAPE_SPACES, True):
        raise ValueError(
            "only models that mark a space with U+2581 at the start of a piece are supported"
        )
    return Normalizer(
        CharacterMap(spec.get(_CHARACTER_MAP, b"")),
        add_dummy_prefix=bool(spec.get(_ADD_DUMMY_PREFIX, True)),
        remove_extra_spaces=bool(spec.get(_REMOVE_EXTRA_SPACES, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as ints, other wire types as bytes."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
