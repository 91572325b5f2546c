import random
import re
from collections import Counter

import pytest

from foldbook.llm import jobs
from foldbook.llm.quality_rules import Rule, apply_rules, drop_rejected
from tests.helpers import final_plan, read_pandas
from tests.llm.corpora import EDGE_CASE_ROWS, documents_from_texts, generate_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_cases(odd_docs):
    rows = apply_rules(odd_docs).collect()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        brute_force(text) for _, text in EDGE_CASE_ROWS
    ]
    assert [row.doc_id for row in rows if row.kept] == [6, 7, 8, 8, None, 9]
    assert (
        {row["_results"] for row in rows} == {row["a.b"] for row in rows} == {"theirs"}
    )


def test_counts_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "ab\n", "c\t", "\n"], k=length))
        for length in range(120)
    ]
    rows = (
        apply_rules(documents_from_texts(spark, texts)).select(*COUNT_COLUMNS).collect()
    )
    assert list(map(tuple, rows)) == list(map(brute_force, texts))


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_text(seed, 10) for seed in range(12)]
    failing_text_by_rule = {
        "too_short": generate_text(0, 49),
        "repetitive": " ".join([generate_text(0, 30)] * 2),
        "odd_word_length": generate_text(0) + " " + "z" * 2000,
        "many_symbols": generate_text(0) + " #########",
        "few_stop_words": " ".join(f"word{number}" for number in range(60)),
        "repeated_lines": generate_text(0) + "\nhome\nshop\nhome\nhome\nshop\nshop",
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "trailing_off": "\n".join(f"{line}..." for line in lines),
    }
    rows = apply_rules(
        documents_from_texts(
            spark, [*failing_text_by_rule.values(), generate_text(0, 50)]
        )
    ).collect()
    assert [row.failed_rules for row in rows] == [
        [name] for name in failing_text_by_rule
    ] + [[]]


def test_supports_custom_rules(odd_docs):
    filtered_df = drop_rejected(odd_docs, [Rule("one_word", "words", 1, 1)])
    assert filtered_df.columns == odd_docs.columns
    assert [row.doc_id for row in filtered_df.collect()] == [4, 10]
    assert drop_rejected(odd_docs, []).count() == len(EDGE_CASE_ROWS)
    with pytest.raises(ValueError, match="sentences"):
        Rule("unknown", "sentences")


def test_empty_input_returns_no_rows(no_docs):
    assert apply_rules(no_docs).collect() == []


def test_report_runs_without_python_udfs_or_shuffles(spark, small_dir):
    report_df = jobs.quality_rule_report(spark, small_dir)
    assert not re.search("Python|Exchange|Generate", final_plan(report_df))
    rows = report_df.toPandas()
    assert (
        rows.base_failed
        == ((rows.n_words < 50) | (100 * rows.n_repeat_words > 50 * rows.n_words))
    ).all()
    labeled_rows = rows[~rows.base_failed].merge(read_pandas(small_dir, "labels"))
    assert (labeled_rows.kept == (labeled_rows.quality == 1)).all()
