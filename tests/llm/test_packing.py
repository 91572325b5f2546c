import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foldbook.llm import jobs
from foldbook.llm.packing import assemble_sequences, best_fit, split_into_pieces, pack
from foldbook.llm.token_ids import TextEncoder
from foldbook.llm.word_cache import resolve_tokenizer_path
from tests.helpers import assert_same_rows, make_df, read_pandas
from tests.llm.corpora import EDGE_CASE_ROWS

EDGE_CASE_TEXT = st.text("aΣ'sS1.²É \t\n\x0b\x1c\x85\xa0\u0301İ")


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def validate_and_count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_selects_tightest_fitting_bin(case):
    capacity, sizes = case
    free_space = []
    for size, (bin_index, offset) in zip(sizes, best_fit(sizes, capacity), strict=True):
        if max(free_space, default=0) < size:
            free_space.append(capacity)
        assert (
            free_space[bin_index]
            == min(space for space in free_space if space >= size)
            == capacity - offset
        )
        free_space[bin_index] -= size


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_for_word_and_byte_level_tokenizers(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TextEncoder(tokenizer.to_str())

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=255)) | st.text(),
            min_size=1,
        )
    )
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist()
            for ids in encoder.encode_all(pa.array(["skipped", *texts])[1:])
        ] == expected
        assert encoder.encode(texts[0]).tolist() == expected[0]

    assert_ids_match()


def test_split_pack_and_assemble_preserve_tokens_on_edge_cases(
    odd_docs, word_tokenizer
):
    packed_df = pack(
        split_into_pieces(odd_docs, word_tokenizer, capacity=512, end_id=1),
        capacity=512,
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        list(expected_pieces(EDGE_CASE_ROWS, word_tokenizer, 512)),
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(rows, 512) == len(sequences)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_sharding_overhead_is_about_one_sequence_per_shard(spark, as_if_huge):
    rng = random.Random(0)
    lengths = [min(int(rng.expovariate(1 / 25)) + 1, 100) for _ in range(2000)] + [
        7
    ] * 1000
    pieces_df = make_df(
        spark,
        "length int, offset string, size string",
        *[(length, "old", "x") for length in lengths]
    )
    rows = pack(pieces_df, capacity=100, shard_pieces=1000).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert validate_and_count_sequences(rows, 100) <= math.ceil(sum(lengths) / 100) + 3


def test_pack_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(make_df(spark, "length int", (0,), (None,), (10,), (11,)), capacity=10)


def test_empty_input_returns_no_rows(no_docs):
    assert jobs.packed_pieces(no_docs).collect() == []


def test_job_preserves_all_tokens_and_packs_near_optimally(
    spark, small_dir, word_tokenizer
):
    rows = jobs.packing_plan(spark, small_dir).collect()
    docs = read_pandas(small_dir, "documents")
    pieces = expected_pieces(zip(docs.doc_id, docs.text), word_tokenizer, 4096)
    assert_same_rows(
        [row[:5] for row in rows],
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces],
    )
    assert (
        validate_and_count_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )
