"""Best-fit packing of documents into training sequences. Only documents longer than a sequence are split.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldbook.llm.frames import (
    nest_columns,
    map_slices,
    clean_text_column,
    unnest_columns,
)
from foldbook.llm.token_ids import shared_encoder
from foldbook.operators.relational import join_skew_aware
from foldbook.sources.workspace import materialize


class BinCapacityTree:
    """A segment tree indexed by remaining capacity. Each node stores the maximum over the bins in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._bins_by_room = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with its remaining capacity."""
        self._bins_by_room[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` and return its id and remaining capacity, or None if no bin fits."""
        if self._tree[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins_by_room[remaining].pop()
        if not self._bins_by_room[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def best_fit(sizes: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each size, in O(log capacity) time per item."""
    bins, num_bins = BinCapacityTree(capacity), 0
    for size in sizes:
        bin_id, remaining = bins.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        if remaining > size:
            bins.put(bin_id, remaining - size)
        yield bin_id, capacity - remaining


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns the id column, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian uint32).
    A null or empty text produces one piece containing only the end id. Every row is treated as a document, even if
    its id is null or duplicated. Other columns are dropped, and empty input produces empty output.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_path)
    end_bytes = end_id.to_bytes(4, "little")
    stride = 4 * capacity

    def tokenize_and_split(texts: pa.Array) -> list[list[bytes]]:
        encoded_docs = (
            ids.astype("<u4").tobytes() + end_bytes
            for ids in get_encoder().encode_all(texts)
        )
        return [
            [ids[start : start + stride] for start in range(0, len(ids), stride)]
            for ids in encoded_docs
        ]

    pieces = docs.select(
        F.col(id_col).alias("id"),
        map_slices(
            tokenize_and_split, "array<binary>", clean_text_column(text_col)
        ).alias("cuts"),
    )
    return pieces.select("id", F.posexplode("cuts").alias("piece", "ids")).select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr("octet_length(ids) div 4 AS length"),
        "ids",
    )


def pack(
    pieces: DataFrame,
    *,
    capacity: int,
    shard_pieces: int = 100_000,
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, using best-fit decreasing.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, each packed by one task. Shards therefore have
    the same length distribution, and each wastes about one sequence more than global packing would. Only the lengths
    are shuffled to the shards. Length ties are broken by input order, and duplicate rows are packed like any others.
    Raises ValueError if a length is null or outside 1 to ``capacity``. Existing output columns are overwritten.
    """
    # Materialize to make the row ids stable, so a retried task packs the same shard in the same order.
    indexed_df = materialize(
        nest_columns(
            pieces,
            number=F.monotonically_increasing_id(),
            size=F.col(length_col).cast("long"),
        ),
        "pieces",
    )
    total_count, valid_count = indexed_df.select(
        F.count("*"), F.count_if(F.col("size").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have a {length_col} that is not between 1 and {capacity}"
        )
    num_shards = max(1, math.ceil(total_count / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by([("size", "descending"), ("number", "ascending")])
        bins, offsets = zip(*best_fit(ordered["size"].to_pylist(), capacity))
        return pa.table(
            {
                "number": ordered["number"],
                "shard": ordered["shard"],
                "bin": bins,
                "offset": offsets,
            }
        )

    sharded_df = indexed_df.select(
        "number", "size", F.pmod(F.xxhash64("number"), F.lit(num_shards)).alias("shard")
    )
    assignments_df = sharded_df.groupBy("shard").applyInArrow(
        pack_shard, "number bigint, shard bigint, bin bigint, offset bigint"
    )
    joined_df = join_skew_aware(
        indexed_df,
        materialize(assignments_df, "places"),
        "number",
        spread_by=["number"],
    )
    return unnest_columns(
        joined_df,
        sequence_id=F.col("bin") * num_shards + F.col("shard"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``ids`` and the piece ``lengths`` for an attention mask."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )
