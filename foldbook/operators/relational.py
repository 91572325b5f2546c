"""Generic relational operators: deduplication by key, skew-aware joins and row replication."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook import settings
from foldbook.sources.workspace import materialize

_log = logging.getLogger(__name__)

_COPIES_PER_RANGE = 4096
_MAX_IN_LIST_SIZE = 1000
_SALT_BUCKETS_PER_TASK = 8


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key, preserving nulls in other columns.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before
    the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    fixed_width_types = {"boolean", "int", "bigint", "double", "date", "timestamp"}
    if len(order_by) == 1 and all(
        dtype in fixed_width_types for name, dtype in df.dtypes if name in value_cols
    ):
        # Fixed-width types allow hash aggregation; other types fall back to sort aggregation.
        return df.groupBy(*keys).agg(
            *[F.max_by(name, order_by[0]).alias(name) for name in value_cols]
        )
    latest = F.max_by(
        F.struct(*value_cols), F.struct(*order_by) if len(order_by) > 1 else order_by[0]
    )
    return df.groupBy(*keys).agg(latest.alias("_newest")).select(*keys, "_newest.*")


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, blocking predicate pushdown on the given columns.

    Spark pushes a filter below a projection by inlining the projected expression at every reference in
    the filter. This repeats expensive work such as parsing or inference; a generator prevents it.
    """
    other_cols = [f"`{name}`" for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns))))


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` before a join to the keys in ``keys_df``, a DataFrame containing only the join column.

    A small key set becomes an IN filter pushed down to the scan. With too many keys, ``df`` is returned as is.
    """
    [key] = keys_df.columns
    values = [value for (value,) in keys_df.distinct().take(_MAX_IN_LIST_SIZE + 1)]
    if len(values) > _MAX_IN_LIST_SIZE:
        return df
    in_filter = F.col(key).isin([value for value in values if value is not None])
    return df.filter(in_filter | F.isnull(key) if None in values else in_filter)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Check whether the measured size is within the broadcast limit. ``materialize`` expensive inputs first."""
    size_bytes = (
        lookup_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    )
    can_broadcast = size_bytes <= settings.max_broadcast_bytes(lookup_df.sparkSession)
    if not can_broadcast:
        _log.info(
            "a lookup of %s measures %d bytes, so it is shuffled rather than broadcast",
            lookup_df.columns,
            size_bytes,
        )
    return can_broadcast


def join_skew_aware(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join a large, possibly skewed fact table to a lookup table with few rows per key.

    Broadcasts a small lookup table to avoid shuffling the fact table. Otherwise falls back to ``join_salted``.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), key, how)
    return join_salted(fact_df, lookup_df, key, how, sizes=sizes, spread_by=spread_by)


def join_lookup(
    fact_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``join_skew_aware``, but materialize the result for reuse if the join requires a shuffle."""
    if fits_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), key, how)
    return materialize(join_salted(fact_df, lookup_df, key, how), "joined")


def join_salted(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting hot keys in ``fact_df`` and replicating their lookup rows.

    Pass ``sizes``, the precomputed ``count`` of each repeated key, to avoid an extra scan. ``spread_by`` lists the
    columns hashed for the salt, which should distinguish rows within a key; it defaults to all columns.
    """
    if sizes is None:
        sizes = materialize(fact_df.groupBy(key).count(), "key-sizes")
    rows_per_task = settings.target_rows_per_task(
        fact_df.sparkSession, sizes.selectExpr("sum(count)").first()[0] or 0
    )
    bucket_size = max(1, rows_per_task // _SALT_BUCKETS_PER_TASK)
    # At most _SALT_BUCKETS_PER_TASK keys per shuffle partition can exceed the bucket size, which bounds `hot_keys`.
    hot_keys = F.broadcast(
        sizes.filter(f"count > {bucket_size}").selectExpr(
            key, f"ceil(count / {bucket_size}) AS _salts"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Include the partition ID in the hash so that identical rows are also spread across buckets.
    row_hash = F.xxhash64(F.spark_partition_id(), *(spread_by or fact_df.columns))
    salted = fact_df.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(row_hash, num_salts)
    )
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row ``num_copies`` times, with a zero-based copy index in ``index_col``.

    The indices are split into ranges and repartitioned before being exploded, so a row with a very
    large count causes neither an oversized array nor a straggler task.
    """
    ranges = (
        df.withColumn("_last", num_copies - 1)
        .filter("_last >= 0")
        .withColumn(
            "_first", F.expr(f"explode(sequence(0L, _last, {_COPIES_PER_RANGE}L))")
        )
    )
    repartitioned = ranges.repartition(
        settings.shuffle_partitions(df.sparkSession), *ranges.columns
    )
    indices = F.expr(
        f"explode(sequence(_first, least(_last, _first + {_COPIES_PER_RANGE - 1})))"
    )
    return repartitioned.withColumn(index_col, indices).drop("_first", "_last")
