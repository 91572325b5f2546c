"""Pipeline from raw documents to packed training sequences: filter, exact and near dedup, redact secrets, pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Every stage except the
last preserves the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldbook.llm.exact_dedup import drop_duplicates
from foldbook.llm.jaccard_join import JaccardJoin
from foldbook.llm.jobs import packed_pieces, read_documents
from foldbook.llm.quality_rules import drop_rejected
from foldbook.llm.secret_examples import generate_synthetic_findings
from foldbook.llm.secret_scan import redact_secrets
from foldbook.llm.secret_training import fit_scanner
from foldbook.sources.workspace import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_rejected(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the smallest id. Null text is treated as empty."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard 0.8) and all texts with no words."""
    return JaccardJoin(words=5, similarity=0.8).drop_near_copies(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` accordingly. Keeps all rows, including null texts."""
    scanner = fit_scanner(generate_synthetic_findings(docs))
    if "n_chars" not in docs.columns:
        return redact_secrets(docs, scanner)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length), scanner
    )
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
