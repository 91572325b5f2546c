"""Exact deduplication using only built-in functions: group by a 128-bit hash, then compare bytes within each group.

Texts of any length are compared byte for byte, with null treated as empty. Every grouping uses map-side partial
aggregation, so a text with millions of duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldbook.llm.frames import nest_columns, unnest_columns
from foldbook.operators.relational import join_skew_aware
from foldbook.sources.workspace import materialize

type Keep = Literal["smallest", "largest"]


def md5_bytes(content: Column) -> Column:
    """Compute the default content hash. It need not be collision-resistant because the bytes are also compared."""
    return F.unhex(F.md5(content))


def mark_duplicates(
    docs: DataFrame,
    *,
    keep: Keep = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Add ``keep_id`` (the id retained for the row's duplicate group), ``group_size`` and ``kept`` to every row.

    Only texts with a repeated hash are grouped. A null id is retained only if its group has no non-null id. Rows with
    the same id and text all count toward the size and share a ``kept`` value; ``drop_duplicates`` keeps only one.
    Empty input produces empty output. Input columns with the same name as an output column are overwritten.
    """
    agg_func = {"smallest": F.min, "largest": F.max}[keep]
    hashed_df = _with_content_hash(docs, id_col, text_col, content_hash)
    dup_hashes_df = materialize(
        hashed_df.groupBy("hash").count().filter("count > 1"), "repeated-hashes"
    )
    candidates_df = join_skew_aware(
        hashed_df.drop("row"),
        dup_hashes_df.select("hash"),
        "hash",
        sizes=dup_hashes_df,
        spread_by=["id"],
    )

    has_collision = F.count("*").over(Window.partitionBy("hash")) > 1
    groups_df = materialize(
        candidates_df.groupBy("hash", "content")
        .agg(agg_func("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(
            "hash",
            "keep_id",
            "group_size",
            F.when(has_collision, F.col("content")).alias("colliding_content"),
        ),
        "copy-groups",
    )

    joined_df = join_skew_aware(
        hashed_df, groups_df, "hash", "left", sizes=dup_hashes_df, spread_by=["id"]
    )
    # Without collisions the hash uniquely identifies the group, so the content can be pruned from this join.
    if not groups_df.filter("colliding_content IS NOT NULL").isEmpty():
        joined_df = joined_df.filter(
            "colliding_content IS NULL OR colliding_content = content"
        )
    keep_id = F.coalesce("keep_id", "id")
    group_size = F.coalesce("group_size", F.lit(1))
    return unnest_columns(
        joined_df,
        keep_id=keep_id,
        group_size=group_size,
        kept=keep_id.eqNullSafe(F.col("id")),
    )


def drop_duplicates(
    docs: DataFrame,
    *,
    keep: Keep = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Keep one unmodified row per duplicate group (see ``mark_duplicates``), using a single pass and shuffle.

    Ties on both id and text are broken arbitrarily.
    """
    agg_func, nulls_last = {
        "smallest": (F.min_by, F.isnull("id")),
        "largest": (F.max_by, F.isnotnull("id")),
    }[keep]
    text = F.col("row")[text_col]
    # The text is already in the grouping key, so the row only needs to record whether it was null.
    row_without_text = F.col("row").withField(text_col, F.substring(text, 1, 0))
    deduplicated_df = (
        _with_content_hash(docs, id_col, text_col, content_hash)
        .groupBy("hash", "content")
        .agg(agg_func(row_without_text, F.struct(nulls_last, "id")).alias("row"))
    )
    return unnest_columns(
        deduplicated_df,
        **{text_col: F.when(text.isNotNull(), F.col("content").cast("string"))},
    )


def _with_content_hash(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    content_hash: Callable[[Column], Column],
) -> DataFrame:
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return nest_columns(
        docs, id=F.col(id_col), content=content, hash=content_hash(content)
    )
