"""Format conversations as training text with a loss mask, attachment references and token counts."""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.llm.chat_template import (
    ChatTemplate,
    ChatRenderer,
    Text,
    escape,
    parse_parts,
)
from foldbook.llm.frames import map_slices, clean_text_column, with_struct_fields
from foldbook.llm.token_ids import TextEncoder, shared_encoder
from foldbook.operators.ordered import SUM, add_running_aggregates
from foldbook.operators.relational import join_skew_aware
from foldbook.sources.workspace import materialize

PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

_FORMATTED_SCHEMA = """
    text string, n_turns bigint, n_tokens bigint, loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<kind: string, uri: string, position: bigint, first_token: bigint, n_tokens: bigint>>
"""
_DEFAULT_TEMPLATE = ChatTemplate()


def text_parts(text_col: str) -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return F.array(
        F.struct(F.lit("text").alias("type"), clean_text_column(text_col).alias("text"))
    )


def format_chats(
    messages: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = _DEFAULT_TEMPLATE,
    *,
    chunk_bytes: int = 2**22,
) -> DataFrame:
    """Group ``messages`` into conversations and render them with a chat template.

    Expects ``conv_id``, ``turn``, ``role`` and ``parts`` (with a subset of the ``PARTS_SCHEMA`` fields).

    Returns ``conv_id``, ``chunk``, ``text``, ``n_turns``, ``n_tokens`` (1 per control token and the expanded size per
    placeholder), ``loss_spans`` as code point offsets, and ``attachments`` in placeholder order.
    Each conversation produces one row with chunk 0, unless it exceeds ``chunk_bytes``. In that case it is flagged
    ``is_long`` and split at turn boundaries into rows whose texts, concatenated in ``chunk`` order, form the full
    conversation. A turn is never split.

    Turns are sorted by turn number (nulls last), then role, then parts. Every row is a turn, including duplicates.
    Null roles and parts are treated as empty, and rows with a null ``conv_id`` form a single conversation.
    Other columns are ignored. Empty input produces empty output.
    """
    get_encoder = shared_encoder(messages.sparkSession, tokenizer_path)
    message = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        clean_text_column("role").alias("role"),
        "parts",
    )
    chunks_df = (
        _with_chunks(messages.select("conv_id", message.alias("message")), chunk_bytes)
        .groupBy("conv_id", "chunk", "is_long")
        .agg(F.sort_array(F.collect_list(F.struct("message", "copies"))).alias("runs"))
    )
    formatted = map_slices(
        lambda batch: _format_chunks(batch, template, get_encoder()),
        _FORMATTED_SCHEMA,
        F.col("runs"),
    )
    return with_struct_fields(chunks_df, formatted).drop("runs")


def _format_chunks(
    chunks: pa.Array, template: ChatTemplate, encoder: TextEncoder
) -> list[tuple]:
    """Format a batch of chunks, tokenizing their texts together so each distinct word is encoded only once."""

    def expand_runs(runs: list[dict]) -> list[tuple]:
        turns = []
        for run in runs:
            turns += [
                (
                    run["message"]["role"],
                    list(parse_parts(run["message"]["parts"] or ())),
                )
            ] * run["copies"]
        return turns

    conversations = list(map(expand_runs, chunks.to_pylist()))
    all_parts = (
        part for turns in conversations for _, parts in turns for part in parts
    )
    texts = list({escape(part.text) for part in all_parts if isinstance(part, Text)})
    token_counts = dict(
        zip(texts, map(len, encoder.encode_all(pa.array(texts, pa.string()))))
    )

    @cache
    def count_tokens(text: str) -> int:
        return token_counts[text] if text in token_counts else len(encoder.encode(text))

    def render_turns(turns: list[tuple]) -> tuple:
        renderer = ChatRenderer(template, count_tokens)
        for role, parts in turns:
            renderer.add_turn(role, parts)
        return (
            renderer.text,
            renderer.turns,
            renderer.tokens,
            renderer.loss_spans,
            renderer.attachments,
        )

    return list(map(render_turns, conversations))


def _with_chunks(messages: DataFrame, chunk_bytes: int) -> DataFrame:
    """Add ``chunk``, ``is_long`` and a ``copies`` repeat count to messages. Only long conversations are shuffled."""
    sized_df = messages.withColumns(
        {"key": F.xxhash64("conv_id"), "bytes": F.octet_length(F.to_json("message"))}
    )
    totals_df = sized_df.groupBy("key").agg(
        F.sum("bytes").alias("total"), F.count("*").alias("count")
    )
    oversized_df = materialize(
        totals_df.filter(F.col("total") > chunk_bytes), "long-conversations"
    )
    single_chunk_exprs = (
        "conv_id",
        "0L AS chunk",
        "false AS is_long",
        "message",
        "1L AS copies",
    )
    if oversized_df.isEmpty():
        return messages.selectExpr(*single_chunk_exprs)

    joined_df = join_skew_aware(
        sized_df, oversized_df.drop("count"), "key", "left", sizes=oversized_df
    )
    runs_df = materialize(
        joined_df.filter("total IS NOT NULL")
        .groupBy("conv_id", "message", "bytes")
        .count()
        .withColumn("per_run", F.expr(f"greatest(1, {chunk_bytes} div bytes)"))
        .withColumn("first", F.expr("explode(sequence(0L, count - 1, per_run))"))
        .withColumn("copies", F.expr("least(per_run, count - first)"))
        .selectExpr("conv_id", "message", "first", "copies", "bytes * copies AS bytes"),
        "long-turns",
    )
    cumulative_df = add_running_aggregates(
        runs_df, ["conv_id"], F.struct("message", "first"), {"bytes": SUM}
    )
    chunk_expr = f"coalesce(bytes_before, 0) div {chunk_bytes} AS chunk"
    chunked_df = cumulative_df.selectExpr(
        "conv_id", chunk_expr, "true AS is_long", "message", "copies"
    )
    return (
        joined_df.filter("total IS NULL")
        .selectExpr(*single_chunk_exprs)
        .unionByName(chunked_df)
    )
