import random
import zlib
from functools import cache

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldbook.llm import jobs
from foldbook.llm.lexicon import LexiconAutomaton, Term
from foldbook.llm.toxicity import ToxicityScanner, ToxicityModel, score_toxicity
from foldbook.llm.toxicity_training import fit_toxicity_model
from tests.helpers import make_df, read_pandas
from tests.llm.corpora import EDGE_CASE_ROWS, apply_random_edits, generate_text

# The insults and sentences in this file are synthetic test data.
MODEL = ToxicityModel(
    [Term("blockhead"), Term("nitwit"), Term("dolt"), Term("buffoon", stem=True)]
)


@cache
def distance(first: str, second: str) -> int:
    if not first or not second:
        return len(first + second)
    costs = [
        distance(first[1:], second) + 1,
        distance(first, second[1:]) + 1,
        distance(first[1:], second[1:]) + (first[0] != second[0]),
    ]
    if len(first) > 1 and first[:2] == second[1::-1]:
        costs.append(distance(first[2:], second[2:]) + 1)
    return min(costs)


@settings(deadline=None, max_examples=200)
@given(
    st.sets(st.text("ab", min_size=1, max_size=11), max_size=12),
    st.lists(st.text("aabbc", max_size=12)),
)
def test_automaton_matches_brute_force(texts, words):
    terms = [Term(text) for text in texts]
    automaton = LexiconAutomaton(terms)
    for word in [*words, *(text[1::-1] + text[3:] for text in texts)]:
        candidates = [
            (edits, term.text)
            for term in terms
            if (edits := distance(word, term.text)) <= term.allowed_edits
        ]
        match = automaton.match(word)
        assert (match and (match.edits, match.term.text)) == min(
            candidates, default=None
        )


@pytest.mark.parametrize(
    "word",
    ["NITWIT", "n1tw1t", "nitwti", "n*twit", "blokhed", "d0lt", "buffoonery", "bufoon"],
)
def test_detects_obfuscated_abuse(word):
    score, [(start, end, *_)] = ToxicityScanner(MODEL).score(f"Éh, you {word}!")
    assert score > 0.7 and (start, end) == (8, 8 + len(word))


def test_quotation_scores_far_below_abuse():
    targeted, untargeted, *mentions, clean = (
        ToxicityScanner(MODEL).score(text)[0]
        for text in (
            "You are such a nitwit, go away",
            "What a nitwit",
            'She wrote that "you nitwit" is rude',
            "> you nitwit\nPlease do not talk like that",
            "The word nitwit is old",
            "A bolt and a colt",
        )
    )
    assert (
        targeted > 0.7
        and untargeted > 0.7
        and clean < min(mentions)
        and max(mentions) < 0.5
    )


def test_edge_case_rows_score_as_clean_text(odd_docs, no_docs):
    rows = score_toxicity(odd_docs, MODEL).collect()
    assert [(round(row.score, 2), row.hits) for row in rows] == [(0.02, [])] * len(
        EDGE_CASE_ROWS
    )
    assert score_toxicity(no_docs, MODEL).collect() == []


def test_training_learns_terms_stems_and_exceptions_without_overfitting_near_duplicates(
    spark,
):
    rng = random.Random(0)
    toxic = [
        f"{generate_text(seed, 30)} zorkish zorkish {generate_text(-seed, 9)}"
        for seed in range(1, 150)
    ]
    toxic += [
        f"{generate_text(seed, 30)} quux{''.join(rng.choices('rstuv', k=4))}"
        for seed in range(200, 260)
    ]
    toxic += [
        apply_random_edits(generate_text(999, 40), 1, seed) + " zorkish"
        for seed in range(12)
    ]
    clean = [
        apply_random_edits(generate_text(seed, 40), 1, seed)
        + " yorkish" * (seed % 9 == 0)
        for seed in range(300, 900)
    ]
    rows = (
        [(text, 1) for text in toxic]
        + [(text, 0) for text in clean]
        + [(None, 0), ("unlabelled", None)]
    )
    model = fit_toxicity_model(make_df(spark, "text string, toxic int", *rows))
    assert [(term.text, term.stem) for term in model.terms] == [
        ("quux", True),
        ("zorkish", False),
    ]
    assert model.ordinary_words == {"yorkish"}
    scores = [
        ToxicityScanner(model).score(text)[0]
        for text in ("a quuxer", "you zorrkish zrokish", "a yorkish lad")
    ]
    assert min(scores[:2]) > 0.7 > scores[2]


def test_benign_words_sharing_prefix_with_toxic_term_are_not_flagged(spark):
    toxic = [
        f"{generate_text(seed, 30)} zorkish {generate_text(-seed, 9)}"
        + " zorro" * (seed % 50 == 0)
        for seed in range(1, 200)
    ]
    clean = [
        generate_text(seed, 40) + " zorro" * (seed % 50 == 0)
        for seed in range(300, 900)
    ]
    rows = [(text, 1) for text in toxic] + [(text, 0) for text in clean]
    scanner = ToxicityScanner(
        fit_toxicity_model(make_df(spark, "text string, toxic int", *rows))
    )
    assert (
        scanner.hits("zorro met zorba")[0] == []
        and scanner.score("so zorkish")[0] > 0.7
    )


def test_training_without_labels_falls_back_to_known_terms(spark):
    model = fit_toxicity_model(
        make_df(spark, "text string, toxic int"), known_terms=MODEL.terms
    )
    assert ToxicityScanner(model).score("you nitwit") == ToxicityScanner(MODEL).score(
        "you nitwit"
    )


def test_job_is_accurate_when_held_out_labels_are_flipped(spark, data_dir, tmp_path):
    labels = read_pandas(data_dir, "labels")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(toxic=labels.toxic.where(~is_held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    read_pandas(data_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    rows = pd.merge(
        jobs.toxicity_scores(spark, str(tmp_path)).toPandas(), labels[is_held_out]
    )
    assert rows.held_out.all()
    assert (
        rows.predicted[rows.toxic == 1].mean() >= 0.7
        and rows.predicted[rows.toxic == 0].mean() <= 0.03
    )
