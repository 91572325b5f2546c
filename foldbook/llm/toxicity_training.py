"""Train a toxicity model's lexicon, allowlist and coefficients from document-level labels."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldbook.llm.arrays import to_numpy_rows
from foldbook.llm.frames import map_values, worker_singleton, clean_text_column
from foldbook.llm.learning import fit_logistic
from foldbook.llm.lexicon import Term
from foldbook.llm.sampling import bounded_sample
from foldbook.llm.toxicity import (
    PRIOR_COEFFICIENTS,
    WORD_PATTERN,
    ToxicityScanner,
    ToxicityModel,
    plain_spelling,
)
from foldbook.sources.workspace import materialize

_SHORTEST_TERM = 3
_LONGEST_STEM = 9
_LONGEST_TERM = 40
# Term selection thresholds: toxic-to-clean frequency ratio, log-likelihood ratio, and toxic document count.
_MIN_LIFT = 8.0
_MIN_STRENGTH = 10.0
_MIN_DOCUMENTS = 2
# A toxic document supports a word only if the word's strength is at least this fraction of the document's maximum.
_EXPLAINING_SHARE = 0.1


def fit_toxicity_model(
    docs: DataFrame,
    *,
    known_terms: Sequence[Term] = (),
    max_rows: int = 8_000,
    max_terms: int = 20_000,
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit on a sample of at most ``max_rows`` distinct labelled texts, reweighted to the original class distribution.

    Any label other than 0 or false is toxic, and unlabelled rows are dropped. The lexicon is ``known_terms`` plus
    the words and stems overrepresented in toxic texts. ``max_terms`` caps both the learned terms and the allowlist.
    If either class is missing, no terms are learned.
    """
    labelled_df = docs.select(
        clean_text_column(text_col).alias("text"),
        F.col(label_col).cast("boolean").alias("label"),
    )
    sample_df = bounded_sample(labelled_df, max_rows)
    terms = (*known_terms, *_learn_terms(sample_df, max_terms))
    if not terms:
        return ToxicityModel(terms)
    base_model = ToxicityModel(terms, _learn_allowlist(sample_df, terms, max_terms))
    return ToxicityModel(
        terms, base_model.ordinary_words, _fit_coefficients(sample_df, base_model)
    )


def _extract_word_contexts(text: str) -> list[tuple[str, int]]:
    """Return each distinct word with a hash of the two words adjacent to its last occurrence.

    Words are deduplicated so that repetition within a single text cannot create a term.
    """
    words = list(map(plain_spelling, WORD_PATTERN.findall(text)))
    neighbours = dict(zip(words, zip(["", *words], [*words[1:], ""])))
    return [
        (word, zlib.crc32(" ".join(pair).encode()))
        for word, pair in neighbours.items()
        if _SHORTEST_TERM <= len(word) <= _LONGEST_TERM
    ]


def _deduplicate_word_contexts(sample_df: DataFrame) -> DataFrame:
    """Keep one row per label, word and context, so near-duplicate texts don't make their rare words look toxic."""
    contexts = map_values(
        _extract_word_contexts,
        "array<struct<word: string, neighbours: bigint>>",
        F.col("text"),
    )
    return (
        sample_df.select("draw", "label", contexts.alias("uses"))
        .select("draw", "label", F.inline("uses"))
        .groupBy("label", "word", "neighbours")
        .agg(F.min("draw").alias("draw"))
        .drop("neighbours")
    )


def _explode_candidate_terms(words_df: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per candidate ``term``: the word itself, and each prefix as a stem."""
    lengths_expr = f"sequence({_SHORTEST_TERM}, least(length(word), {_LONGEST_STEM}))"
    stems_expr = f"transform({lengths_expr}, n -> named_struct('term', left(word, n), 'stem', true))"
    return words_df.selectExpr(
        "*",
        f"inline(array_append({stems_expr}, named_struct('term', word, 'stem', false)))",
    )


def _learn_terms(sample_df: DataFrame, max_terms: int) -> list[Term]:
    words_df = materialize(_deduplicate_word_contexts(sample_df), "labelled-words")
    label_counts = dict(words_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return []
    overrepresented_df = _find_overrepresented_terms(
        words_df, label_counts[True] / sum(label_counts.values())
    )
    candidates_df = overrepresented_df.orderBy(
        F.desc("strength"), "term", "stem"
    ).limit(max_terms)

    # Drop words that correlate with toxicity by chance: their texts also contain a much stronger, genuine term.
    matches_df = (
        _explode_candidate_terms(words_df.filter("label"))
        .join(F.broadcast(candidates_df), ["term", "stem"])
        .repartition("draw")
    )
    rank = F.struct(
        "strength", F.length("term").alias("letters"), (~F.col("stem")).alias("whole")
    )
    ranked_df = matches_df.withColumns(
        {
            "rank": rank,
            "best": F.max(rank).over(Window.partitionBy("draw", "word")),
            "strongest": F.max("strength").over(Window.partitionBy("draw")),
        }
    )
    strong_matches_df = ranked_df.filter(
        f"best.strength >= {_EXPLAINING_SHARE} * strongest AND (rank = best OR NOT stem)"
    )
    support_df = strong_matches_df.groupBy("term", "stem", "strength").agg(
        F.count_distinct("draw").alias("documents")
    )
    return sorted(
        Term(row.term, row.strength / (row.strength + _MIN_STRENGTH), row.stem)
        for row in support_df.filter(f"documents >= {_MIN_DOCUMENTS}").collect()
    )


def _find_overrepresented_terms(
    words_df: DataFrame, toxic_fraction: float
) -> DataFrame:
    """Return terms overrepresented in toxic texts relative to ``toxic_fraction``, with their log-likelihood ratios.

    A stem must meet the lift threshold even after excluding its most common next letter in toxic texts. Otherwise
    "pat" would inherit the strength of "pathetic" and flag "pattern" as a false positive.
    """
    toxic, clean = F.col("toxic"), F.col("clean")

    def partial_llr(observed: Column, class_fraction: float) -> Column:
        return F.coalesce(
            observed * F.ln(observed / ((toxic + clean) * class_fraction)), F.lit(0.0)
        )

    def meets_min_lift(toxic_count: Column, clean_count: Column) -> Column:
        return toxic_count / toxic_fraction >= _MIN_LIFT * (clean_count + 0.5) / (
            1 - toxic_fraction
        )

    word_counts_df = words_df.groupBy("word").agg(
        F.expr("count_if(label) AS toxic"), F.expr("count_if(NOT label) AS clean")
    )
    extended_prefix = F.expr(
        f"IF(length(term) < {_LONGEST_STEM}, left(word, length(term) + 1), word)"
    )
    sum_exprs = (F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
    return (
        _explode_candidate_terms(word_counts_df)
        .groupBy("term", "stem", extended_prefix)
        .agg(*sum_exprs)
        .groupBy("term", "stem")
        .agg(*sum_exprs, F.max(F.struct(toxic, clean)).alias("main"))
        .filter(meets_min_lift(toxic, clean))
        .filter(
            ~F.col("stem")
            | meets_min_lift(toxic - F.col("main.toxic"), clean - F.col("main.clean"))
        )
        .select(
            "term",
            "stem",
            (
                partial_llr(toxic, toxic_fraction)
                + partial_llr(clean, 1 - toxic_fraction)
            ).alias("strength"),
        )
        .filter(F.col("strength") >= _MIN_STRENGTH)
    )


def _learn_allowlist(
    sample_df: DataFrame, terms: Sequence[Term], max_words: int
) -> frozenset[str]:
    """Return the words in clean texts that fuzzy-match a term, such as "closer" for "loser"."""
    get_scanner = worker_singleton(
        sample_df.sparkSession, lambda: ToxicityScanner(ToxicityModel(terms))
    )

    def find_fuzzy_matches(text: str) -> list[str]:
        hits, _ = get_scanner().hits(text)
        return list({hit.word for hit in hits if hit.edits and hit.context >= 1})

    matches_df = sample_df.filter("NOT label").select(
        map_values(find_fuzzy_matches, "array<string>", F.col("text")).alias("words")
    )
    word_counts_df = (
        matches_df.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    return frozenset(
        row.word
        for row in word_counts_df.orderBy(F.desc("count"), "word").take(max_words)
    )


def _fit_coefficients(sample_df: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    get_scanner = worker_singleton(
        sample_df.sparkSession, lambda: ToxicityScanner(model)
    )
    features = map_values(
        lambda text: ToxicityScanner.evidence(*get_scanner().hits(text)),
        "array<double>",
        F.col("text"),
    )
    table = (
        sample_df.select("draw", "label", "weight", features.alias("evidence"))
        .toArrow()
        .sort_by("draw")
    )
    feature_matrix = np.reshape(
        to_numpy_rows(table["evidence"]), (-1, len(PRIOR_COEFFICIENTS))
    )
    return tuple(
        fit_logistic(
            feature_matrix,
            table["label"].to_numpy(),
            table["weight"].to_numpy(),
            PRIOR_COEFFICIENTS,
        )
    )
