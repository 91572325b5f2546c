"""Running sum, min, max and last-value aggregates over groups of any size.

A plain window sends a whole group to one task. This module range-partitions large groups into blocks
instead. Each block is scanned as its own window partition and merged with the aggregate of the
preceding blocks, so the result matches that of a plain window.

A value is a block boundary if its hash is a multiple of the target block size. Boundaries therefore
follow the data distribution however narrow it is, are not skewed by duplicate values, and are
deterministic across task retries. The block size grows with the table, so the number of boundaries
depends only on the number of shuffle partitions. That bounds all data collected or broadcast here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from foldbook import settings
from foldbook.operators.relational import join_null_safe
from foldbook.sources.tables import create_local_df

BLOCKS_PER_TASK = 32

# Any group may contain a boundary by chance. Groups with fewer than this many fit in one task and are not split.
_MIN_BOUNDARIES_PER_GROUP = BLOCKS_PER_TASK // 2


class Reducer(NamedTuple):
    """SQL templates to aggregate a ``value`` and to merge two partial aggregates, where null means no rows."""

    aggregate_sql: str
    merge_sql: str

    def aggregate(self, value_col: str) -> Column:
        """Build the aggregate expression for a column."""
        return F.expr(self.aggregate_sql.format(value=value_col))

    def merge(self, earlier_col: str, later_col: str) -> Column:
        """Merge the partial aggregates of two adjacent row ranges."""
        return F.expr(self.merge_sql.format(earlier=earlier_col, later=later_col))


SUM = Reducer("sum({value})", "coalesce({earlier} + {later}, {earlier}, {later})")
MIN = Reducer("min({value})", "least({earlier}, {later})")
MAX = Reducer("max({value})", "greatest({earlier}, {later})")
LAST = Reducer(
    "max_by({value}, IF({value} IS NULL, NULL, _order))", "coalesce({later}, {earlier})"
)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    reducers: Mapping[str, Reducer],
    *,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates of the columns in ``reducers``. ``order_by`` must be unique within each group.

    Each column ``c`` produces ``c_before`` over the preceding rows (null on the first row), ``c_so_far``
    including the current row, and ``c_total`` over the group. Unused outputs are never computed.

    Computing block boundaries scans the keys and the sort column once. If ``df`` is the result of a
    shuffle, pass the pre-shuffle input as ``source`` to avoid repeating it. The blocks and their
    summaries reuse that shuffle as long as every value column used from it is in ``reducers``.
    """
    with_order = df.withColumn("_order", order_by)
    boundaries = _compute_block_boundaries(
        with_order if source is None else source.withColumn("_order", order_by), keys
    )
    scanned = (
        _scan_blocks(with_order, keys, reducers, boundaries)
        if boundaries
        else _scan(with_order, keys, reducers)
    )
    cumulative_cols = {
        f"{name}_so_far": reducer.merge(f"{name}_before", name)
        for name, reducer in reducers.items()
    }
    return scanned.withColumns(cumulative_cols).drop("_order")


def _group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. Collisions are harmless: colliding groups just share block boundaries."""
    return F.xxhash64(F.lit(0), *keys)


def _compute_block_boundaries(df: DataFrame, keys: Sequence[str]) -> list[Row]:
    """Collect the sorted block boundaries (``_cuts``) of each large ``_group``.

    In total there are about ``BLOCKS_PER_TASK`` boundaries per shuffle partition.
    """
    row_count = df.count()
    rows_per_task = settings.target_rows_per_task(df.sparkSession, row_count)
    if row_count <= rows_per_task:
        return []
    rows_per_block = max(1, rows_per_task // BLOCKS_PER_TASK)
    return (
        df.filter(
            F.isnotnull("_order") & (F.xxhash64(*keys, "_order") % rows_per_block == 0)
        )
        .groupBy(_group_hash(keys).alias("_group"))
        .agg(F.sort_array(F.collect_set("_order")).alias("_cuts"))
        .filter(F.array_size("_cuts") >= _MIN_BOUNDARIES_PER_GROUP)
        .collect()
    )


def _with_block(
    df: DataFrame, keys: Sequence[str], boundaries: list[Row], *, keep_uncut: bool
) -> DataFrame:
    """Add ``_block``: the number of group boundaries at or below the row's ``_order``, null in unsplit groups.

    Never filter on ``_block``. Spark would push the predicate through the binary search, doubling the
    expression size at each step.
    """
    schema = f"_group bigint, _cuts array<{dict(df.dtypes)['_order']}>, _block int"
    boundaries_df = create_local_df(
        df.sparkSession, [{**row.asDict(), "_block": 0} for row in boundaries], schema
    )
    joined = df.join(
        F.broadcast(boundaries_df),
        _group_hash(keys) == F.col("_group"),
        "left" if keep_uncut else "inner",
    )
    # Unroll the binary search so that it stays within whole-stage codegen.
    for bit in reversed(
        range(max(len(row["_cuts"]) for row in boundaries).bit_length())
    ):
        step_sql = (
            f"_block + IF(get(_cuts, _block + {2**bit - 1}) <= _order, {2**bit}, 0)"
        )
        joined = joined.withColumn("_block", F.expr(step_sql))
    return joined.drop("_group", "_cuts")


def _scan(
    df: DataFrame, keys: Sequence[str], reducers: Mapping[str, Reducer]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_order")
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": reducer.aggregate(name).over(frame)
            for name, reducer in reducers.items()
            for suffix, frame in frames.items()
        }
    )


def _scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    reducers: Mapping[str, Reducer],
    boundaries: list[Row],
) -> DataFrame:
    block_keys = [*keys, "_block"]
    summaries = (
        _with_block(df, keys, boundaries, keep_uncut=False)
        .groupBy(*block_keys)
        .agg(
            *[reducer.aggregate(name).alias(name) for name, reducer in reducers.items()]
        )
        .withColumn("_order", F.col("_block"))
    )
    renames = {
        f"{name}_{suffix}": f"_{name}_{suffix}"
        for name in reducers
        for suffix in ("before", "total")
    }
    cross_block_aggs = (
        _scan(summaries, keys, reducers)
        .withColumnsRenamed(renames)
        .drop("_order", *reducers)
    )

    merged_cols = {}
    for name, reducer in reducers.items():
        merged_cols[f"{name}_before"] = reducer.merge(
            f"_{name}_before", f"{name}_before"
        )
        merged_cols[f"{name}_total"] = F.coalesce(f"_{name}_total", f"{name}_total")
    within_block_aggs = _scan(
        _with_block(df, keys, boundaries, keep_uncut=True), block_keys, reducers
    )
    joined = join_null_safe(
        within_block_aggs, F.broadcast(cross_block_aggs), block_keys, "left"
    )
    return joined.withColumns(merged_cols).drop("_block", *renames.values())
