import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldbook.llm import jobs, jobs_sql
from foldbook.llm.jaccard_join import JaccardJoin
from foldbook.llm.set_index import BlockIndex, find_similar_sets
from foldbook.llm.shingles import JaccardThreshold
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.sql import run_sql


def shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size, 0) + 1)
        if tokens
    )


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right) or 1)


def brute_force_components(rows, shingle_size, threshold):
    sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(sets, 2):
        if None not in (left_id, right_id) and jaccard(left_set, right_set) >= Fraction(
            str(threshold)
        ):
            low, high = sorted([component[left_id], component[right_id]])
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingle_set), component[doc_id]) for doc_id, shingle_set in sets
    ]


def make_near_duplicate_rows():
    """Build rows with near-duplicates, edit chains, exact duplicates and a shared footer.

    A third of the rows are edits of one text, with similarities close to the threshold.
    """
    texts = [
        apply_random_edits(generate_text(0, 120), seed % 4, seed) for seed in range(60)
    ]
    chain = [generate_text(1, 100)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], 1, seed))
    texts += chain + [generate_text(2, length) for length in range(1, 50)]
    texts += [
        f"{generate_text(seed, seed % 9)} {generate_text(3, 40)}"
        for seed in range(10, 50)
    ] + [generate_text(0, 120).upper()] * 5
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-20))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.frozensets(st.integers(0, 24), max_size=7), min_size=1, max_size=25),
    st.integers(0, 20),
    st.sampled_from(["0.2", "0.5", "0.8", "0.85", "1"]),
)
def test_find_similar_sets_matches_brute_force(changes, base_size, threshold):
    sets = [
        frozenset(range(base_size)) ^ change or frozenset([0]) for change in changes
    ]
    results = find_similar_sets(
        [np.array(sorted(elements)) for elements in sets],
        JaccardThreshold.of(float(threshold)),
    )
    actual = [
        (left_index, *match)
        for left_index, *columns in results
        for match in zip(*columns)
    ]
    assert sorted(actual) == [
        (left_index, right_index, len(left & right))
        for left_index, left in enumerate(sets)
        for right_index, right in enumerate(sets)
        if jaccard(left, right) >= Fraction(threshold)
    ]


def test_near_identical_sets_reuse_search_results(monkeypatch):
    searched, original_search = [], BlockIndex.search
    monkeypatch.setattr(
        BlockIndex,
        "search",
        lambda *args: searched.append(args[1]) or original_search(*args),
    )
    sets = [np.delete(np.arange(100), i) for i in range(50)]
    assert all(
        len(matches) == 50
        for _, matches, _ in find_similar_sets(sets, JaccardThreshold.of(0.85))
    )
    assert set(searched) == {0}


def test_positional_filter_prunes_candidates():
    common = np.arange(90)
    sets = [np.concatenate([common, 1000 * i + np.arange(10)]) for i in (1, 1, 2, 3)]
    assert BlockIndex(sets).candidates(0, JaccardThreshold.of(0.85)).tolist() == [0, 1]


def test_components_match_brute_force_when_buckets_are_split(spark):
    rows = make_near_duplicate_rows()
    components_df = JaccardJoin(4, 0.85, block_sets=6).components(
        make_documents(spark, rows)
    )
    assert_same_rows(components_df, brute_force_components(rows, 4, 0.85))


def test_pairs_returns_all_edges_between_distinct_sets(spark):
    rows = make_near_duplicate_rows()
    edges_df, members_df = JaccardJoin(block_sets=10).pairs(make_documents(spark, rows))
    canonical_ids = {shingles(text, 5): doc_id for doc_id, text in reversed(rows)}
    assert_same_rows(
        members_df,
        [(doc_id, canonical_ids[shingles(text, 5)]) for doc_id, text in rows],
    )
    similar_pairs = [
        pair
        for pair in combinations(canonical_ids, 2)
        if jaccard(*pair) >= Fraction(4, 5)
    ]
    assert_same_rows(
        edges_df,
        [
            (*sorted(map(canonical_ids.get, pair)), float(jaccard(*pair)))
            for pair in similar_pairs
        ],
    )


def test_components_match_brute_force_on_edge_cases(odd_docs):
    assert_same_rows(
        JaccardJoin().components(odd_docs),
        brute_force_components(EDGE_CASE_ROWS, 5, 0.8),
    )


def test_empty_input_returns_no_rows(no_docs):
    assert JaccardJoin().components(no_docs).collect() == []


def test_rejects_invalid_parameters():
    for parameters in ({"similarity": 0}, {"similarity": 85}, {"words": 0}):
        with pytest.raises(ValueError):
            JaccardJoin(**parameters)


def test_job_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        jobs.near_duplicate_components(spark, data_dir),
        run_sql(data_dir, jobs_sql.NEAR_DUPLICATE_COMPONENTS),
    )
