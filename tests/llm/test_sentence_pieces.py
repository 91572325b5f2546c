import hashlib
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from foldbook.llm import jobs, sentence_pieces
from foldbook.llm.sentence_pieces import PieceCodec
from foldbook.llm.word_cache import WordCache, resolve_tokenizer_path
from tests.helpers import assert_same_rows, make_df, read_pandas
from tests.llm.corpora import EDGE_CASE_ROWS

EDGE_CASE_TEXT = st.text("ab  \t\n\r\x00▁é́̈eAﬁ①㍿ｶﾞ´　​ﷺ한각𝔘�")


def model_path() -> str:
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    length_varint = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)] + [
        len(payload) >> 21
    ]
    return bytes([field_number << 3 | 2, *length_varint]) + payload


@cache
def variant(
    rules: str | None, squeeze: bool
) -> tuple[PieceCodec, SentencePieceProcessor]:
    """Build a codec and a reference processor with the model's normalizer settings overridden.

    `rules` selects a precompiled SentencePiece character map, and `squeeze` enables removal of extra whitespace.
    """
    spec = (
        SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        if rules
        else b""
    )
    model = Path(model_path()).read_bytes() + encode_protobuf_field(
        3, spec + bytes([3 << 3, 1, 4 << 3, squeeze, 5 << 3, 1])
    )
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize(
    "rules, squeeze",
    [(None, False), (None, True), ("nmt_nfkc", True), ("nfkc_cf", False)],
)
@settings(deadline=None, max_examples=300)
@given(text=EDGE_CASE_TEXT | st.text())
def test_ids_spans_and_decoded_text_match_sentencepiece(rules, squeeze, text):
    codec, reference = variant(rules, squeeze)
    ids, begins, ends = codec.encode(text)
    expected = reference.encode_as_offset_mapping(text)
    assert ids.tolist() == expected["ids"]
    byte_spans = [
        tuple(len(text[:offset].encode()) for offset in span)
        for span in expected["offsets"]
    ]
    assert list(zip(begins.tolist(), ends.tolist())) == byte_spans
    assert codec.decode(ids) == reference.decode(expected["ids"])


def test_edge_case_rows_round_trip_with_full_span_coverage(odd_docs):
    rows = sentence_pieces.decode(
        sentence_pieces.encode(odd_docs, model_path()), model_path()
    ).collect()
    reference = SentencePieceProcessor(model_file=model_path())
    for row, (_, text) in zip(rows, EDGE_CASE_ROWS, strict=True):
        source = (text or "").encode()
        assert row.ids == reference.encode(text or "")
        assert (
            b"".join(source[begin:end] for begin, end in zip(row.begins, row.ends))
            == source
        )
        assert row.decoded == (text or "").replace("▁", " ")


def test_decode_handles_null_arrays_and_invalid_ids(spark):
    df = make_df(
        spark,
        "ids array<int>",
        (None,),
        ([],),
        ([1, 264, 2],),
        ([264, None, -1, 10**6],),
    )
    decoded = [
        row.decoded for row in sentence_pieces.decode(df, model_path()).collect()
    ]
    assert decoded == ["", "", "a", "a" + " ⁇ " * 3]


def test_empty_input_returns_no_rows(no_docs):
    assert sentence_pieces.round_trip(no_docs, model_path()).collect() == []


def test_full_word_cache_retains_earliest_entries_and_encodes_correctly():
    cache = WordCache(lambda word: [int(word)], capacity_bytes=2000)
    assert cache.encode(b"%d" % number for number in range(500)).tolist() == list(
        range(500)
    )
    assert b"0" in cache and len(cache) < 20


def test_job_matches_sentencepiece(spark, small_dir):
    reference = SentencePieceProcessor(model_file=model_path())
    expected = []
    for doc in read_pandas(small_dir, "documents").itertuples():
        ids = reference.encode(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), reference.decode(ids))
        ]
        expected.append((doc.doc_id, len(ids), *digests, len(doc.text.encode())))
    assert_same_rows(jobs.sentence_piece_round_trip(spark, small_dir), expected)
