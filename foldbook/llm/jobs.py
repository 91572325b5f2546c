"""Prebuilt jobs that read the ``documents`` and ``labels`` tables from a directory and report on each document.

``documents`` has doc_id, text and lang. ``labels`` has doc_id, quality and toxic (0 or 1) for a subset of documents.
Reports contain digests instead of texts and token ids, so results are cheap to compare across runs or systems.
Jobs that train a model use two thirds of the documents and flag the rest as ``held_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldbook.llm import packing, sentence_pieces
from foldbook.llm.exact_dedup import mark_duplicates
from foldbook.llm.jaccard_join import JaccardJoin
from foldbook.llm.language_id import fit_language_model, identify_language
from foldbook.llm.quality_model import fit_ordinal_model, score_quality
from foldbook.llm.quality_rules import BASE_RULES, apply_rules
from foldbook.llm.secret_examples import generate_synthetic_findings
from foldbook.llm.secret_scan import CANDIDATE_KINDS, PATTERN_KINDS, scan_secrets
from foldbook.llm.secret_training import fit_scanner
from foldbook.llm.toxicity import score_toxicity
from foldbook.llm.toxicity_training import fit_toxicity_model
from foldbook.llm.word_cache import resolve_tokenizer_path
from foldbook.operators.relational import join_skew_aware
from foldbook.sources.tables import table_path
from foldbook.sources.workspace import materialize

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts used by the quality rules, whether either base rule failed, and the result of all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_rules(_texts(spark, data_dir)).select(
        "doc_id", *count_cols, base_failed, "kept", "failed_rules"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the finding count per pattern, a digest of those findings, and all ``spans`` as kind:start:end.

    ``spans`` also includes the neural network's findings. A pattern's span covers the full match, so for an
    assignment it includes both the name and the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        rank = F.array_position(
            F.lit([*PATTERN_KINDS, *CANDIDATE_KINDS]), finding["kind"]
        )
        span = F.concat_ws(":", finding["kind"], finding["match_start"], finding["end"])
        return F.struct(
            finding["match_start"].alias("start"),
            rank.alias("rank"),
            span.alias("span"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    docs = _texts(spark, data_dir)
    return scan_secrets(docs, fit_scanner(generate_synthetic_findings(docs))).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, words: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Report each document's shingle set size and the smallest id in its connected component of near-duplicates."""
    return JaccardJoin(words, similarity).components(_texts(spark, data_dir))


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, reporting the token count, digests of both outputs, and the bytes spanned."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    spanned_bytes = F.coalesce(
        F.try_element_at("ends", F.lit(-1)) - F.get("begins", 0), F.lit(0)
    ).cast("long")
    return sentence_pieces.round_trip(_texts(spark, data_dir), model_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        spanned_bytes.alias("spanned_bytes"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each text with a model trained on the ``lang`` column."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~_is_holdout()))
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score", "family_pred"
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces of token ids and pack them into sequences of ``SEQUENCE_TOKENS`` tokens."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.split_into_pieces(
        docs, tokenizer_path, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")), capacity=SEQUENCE_TOKENS
    )


def packing_plan(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece in the training sequences, with a checksum of its token ids."""
    return packed_pieces(_texts(spark, data_dir), tokenizer_dir).drop("ids")


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Predict the probability that each text is toxic with a model trained on ``labels.toxic``."""
    docs = _texts(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity_model(_get_training_rows(docs, data_dir))
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted,
        F.size("hits").alias("n_hits"),
    )


def quality_grades(
    spark: SparkSession, data_dir: str, *, min_grade: int = 1
) -> DataFrame:
    """Predict each text's expected grade and whether it is more likely than not to reach ``min_grade``.

    Labels map to three grades: 0 for low quality, 1 for high quality but toxic, 2 for high quality and non-toxic.
    """
    docs = _texts(spark, data_dir)
    grade = F.expr(
        "CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN IF(toxic = 1, 1, 2) END"
    )
    model = fit_ordinal_model(
        _get_training_rows(docs, data_dir).withColumn("grade", grade)
    )
    scored = score_quality(docs, model, min_grade=min_grade)
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, the largest id with identical text, the duplicate group size, and the text digest."""
    docs = _texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256)
    )
    return mark_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _get_training_rows(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the labelled documents outside the holdout set. Conflicting labels resolve to the worst value."""
    labels = docs.sparkSession.read.parquet(table_path(data_dir, "labels")).filter(
        ~_is_holdout()
    )
    resolved_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return join_skew_aware(
        docs, materialize(resolved_labels, "labels"), "doc_id", spread_by=["doc_id"]
    )
