"""Exact Jaccard self-join of documents on their word shingles.

1. Prefix filtering: all sets use one global order, frequent shingles last, so similar sets have overlapping prefixes.
2. Identical sets are deduplicated to one representative per equivalence class.
3. Each shingle shared by two or more prefixes maps to a *bucket*, keyed by the smallest id whose prefix contains it.
   Near-duplicates share hundreds of shingles but only a few buckets, so a candidate set is shuffled about once, and
   most sets are never shuffled.
4. Buckets are partitioned into *tiles* of bounded size, which ``set_index`` joins with block and answer skipping.

Nothing is sampled or capped. The only approximation is that shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldbook.llm.arrays import to_numpy_rows
from foldbook.llm.components import connected_components
from foldbook.llm.frames import (
    nest_columns,
    map_values,
    iter_slices,
    clean_text_column,
    unnest_columns,
    with_struct_fields,
)
from foldbook.llm.set_index import find_similar_sets
from foldbook.llm.shingles import JaccardThreshold, shingle_set
from foldbook.operators.relational import join_skew_aware, join_salted
from foldbook.sources.workspace import materialize

# Number of hashed counters for estimating shingle frequency. They affect only shingle ordering, never the result.
_NUM_COUNTERS = 2**20
_SHINGLES_PER_BATCH = 2**22
_MIN_COMMON_FREQUENCY = 3

_SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, prefix array<bigint>, must_share int"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``similarity``.

    A text with fewer words yields a single shingle. A null or blank text yields an empty set. Empty sets and rows
    with a null id never match. Ids are integers; rows that share an id are treated as one document with the matches
    of all its texts. Texts are not truncated, other columns are ignored, and empty input produces empty output.

    A block contains about ``block_sets`` sets or ``block_shingles`` shingles, and a task joins at most two blocks at
    a time. Both settings bound task memory and do not affect the result.
    """

    words: int = 5
    similarity: float = 0.8
    id_col: str = "doc_id"
    text_col: str = "text"
    block_sets: int = 512
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        JaccardThreshold.of(self.similarity)
        if min(self.words, self.block_sets, self.block_shingles) < 1:
            raise ValueError("words, block_sets and block_shingles must be positive")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each input row's id, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        sketches, roots = self._roots(docs)
        return join_skew_aware(
            sketches.select("node", "n_shingles"), roots, "node", "left"
        ).select(
            F.col("node").alias(self.id_col),
            "n_shingles",
            F.coalesce("other", "node").alias("component_id"),
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the rows with the smallest id in each connected component unchanged."""
        _, roots = self._roots(docs)
        nested_docs = nest_columns(docs, node=F.col(self.id_col).cast("long"))
        return unnest_columns(
            join_skew_aware(
                nested_docs, roots, "node", "left", spread_by=["node"]
            ).filter("other IS NULL")
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of equivalence classes (groups of identical sets), and the class memberships.

        Pairs are (``left_id`` < ``right_id``, ``similarity``), using each class's smallest id. Memberships are
        (id, ``class_id``), one per input row. The pair count is quadratic in the size of a cluster of similar
        documents, so prefer ``components`` unless individual pairs are needed.
        """
        sketches = self._sketches(docs)
        sketches_with_class = _with_equivalence_class(sketches)
        members = self._bucket_members(sketches_with_class)
        tiles = _build_block_pairs(members.withColumn("settled", F.lit(False)))
        schema = "left_id bigint, right_id bigint, similarity double"
        similar_pairs = self._join_tiles(
            self._sets(docs, members), tiles, _find_tile_pairs, schema
        ).distinct()
        return similar_pairs, sketches_with_class.select(
            F.col("node").alias(self.id_col), "class_id"
        )

    def _roots(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the sketches of all rows, and an edge from each matched node to the smallest node in its component.

        Multi-block buckets are first joined within random, overlapping blocks, which takes linear time and connects
        large clusters of near-duplicates. Only sets left outside the bucket's largest component are then compared
        with all others, since an edge within a component cannot change the result.
        """
        sketches = self._sketches(docs)
        sketches_with_class = _with_equivalence_class(sketches)
        members = self._bucket_members(sketches_with_class)
        shingle_sets = self._sets(docs, members)

        def merge_components(known_edges: DataFrame, tiles: DataFrame) -> DataFrame:
            new_edges = self._join_tiles(
                shingle_sets, tiles, _find_tile_star_edges, "node bigint, other bigint"
            )
            return connected_components(known_edges.unionByName(new_edges))

        roots = merge_components(
            sketches_with_class.selectExpr("node", "class_id AS other"),
            _overlapping_blocks(members),
        )
        multi_block_members = members.filter("blocks > 1")
        if not multi_block_members.isEmpty():
            roots = merge_components(
                roots,
                _build_block_pairs(_with_settled_flag(multi_block_members, roots)),
            )
        return sketches, roots

    def _texts(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.col(self.id_col).cast("long").alias("node"),
            clean_text_column(self.text_col).alias("text"),
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        texts = self._texts(docs)
        shingle_size = self.words
        threshold = JaccardThreshold.of(self.similarity)
        log_frequencies = _estimate_shingle_frequencies(texts, shingle_size)
        sketch = map_values(
            lambda text: _build_sketch(
                shingle_set(text, shingle_size), log_frequencies, threshold
            ),
            _SKETCH_SCHEMA,
            texts.text,
        )
        return materialize(
            with_struct_fields(texts, sketch).drop("text"), "set-sketches"
        )

    def _bucket_members(self, sketches_with_class: DataFrame) -> DataFrame:
        """Return ``bucket``, ``node``, ``load`` (fraction of a block the set fills) and ``blocks`` (per bucket)."""
        postings = sketches_with_class.filter("node = class_id").select(
            F.explode("prefix").alias("shingle"), "node", "n_shingles", "must_share"
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("node").alias("bucket"), F.count("*").alias("count")
        )
        shared_shingles = materialize(
            shingle_stats.filter("count > 1"), "shared-shingles"
        )
        load = F.greatest(
            F.col("n_shingles") / self.block_shingles, F.lit(1 / self.block_sets)
        )
        overlap_counts = (
            join_salted(
                postings,
                shared_shingles.drop("count"),
                "shingle",
                sizes=shared_shingles,
            )
            .groupBy("node", "n_shingles", "must_share", "bucket")
            .count()
        )
        members = _select_candidate_buckets(overlap_counts).select(
            "bucket", "node", F.least(load, F.lit(1.0)).alias("load")
        )
        members = materialize(members, "bucket-members")
        buckets = members.groupBy("bucket").agg(
            F.count("*").alias("count"), F.ceil(F.sum("load")).alias("blocks")
        )
        buckets = materialize(buckets.filter("count > 1"), "buckets")
        return join_skew_aware(members, buckets.drop("count"), "bucket", sizes=buckets)

    def _sets(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Recompute the full shingle sets of bucket members, which is cheaper than persisting every set."""
        shingle_size = self.words
        texts = join_skew_aware(
            self._texts(docs),
            members.select("node").distinct(),
            "node",
            spread_by=["node"],
        )
        shingles = map_values(
            lambda text: shingle_set(text, shingle_size), "array<bigint>", F.col("text")
        )
        return materialize(
            texts.distinct().select("node", shingles.alias("elements")), "shingle-sets"
        )

    def _join_tiles(
        self,
        shingle_sets: DataFrame,
        tiles: DataFrame,
        join_func: Callable[[pa.Table, JaccardThreshold], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = JaccardThreshold.of(self.similarity)
        tiled_sets = join_skew_aware(shingle_sets, tiles, "node", spread_by=["node"])
        return tiled_sets.groupBy("bucket", "tile").applyInArrow(
            lambda tile: join_func(tile, threshold), schema
        )


def _estimate_shingle_frequencies(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Estimate log2 document frequency per hashed counter. Tasks report only shingles frequent within a batch."""

    def count_frequent_shingles(shingle_arrays: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(shingle_arrays), return_counts=True)
        is_frequent = counts >= _MIN_COMMON_FREQUENCY
        return pa.record_batch(
            {
                "counter": (shingles[is_frequent] % _NUM_COUNTERS).astype(np.int32),
                "sets": counts[is_frequent],
            }
        )

    def count_partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for values in (
            values for batch in batches for values in iter_slices(batch["text"])
        ):
            buffer.append(
                np.concatenate(
                    [shingle_set(text, shingle_size) for text in values.to_pylist()]
                )
            )
            num_buffered += len(buffer[-1])
            if num_buffered >= _SHINGLES_PER_BATCH:
                yield count_frequent_shingles(buffer)
                buffer, num_buffered = [], 0
        if buffer:
            yield count_frequent_shingles(buffer)

    partial_counts = texts.select("text").mapInArrow(
        count_partition_shingles, "counter int, sets bigint"
    )
    log_counts = (
        partial_counts.groupBy("counter")
        .agg(F.log2(F.sum("sets")).cast("tinyint").alias("level"))
        .toArrow()
    )
    log_frequencies = np.zeros(_NUM_COUNTERS, np.int8)
    log_frequencies[log_counts["counter"].to_numpy()] = log_counts["level"].to_numpy()
    return log_frequencies


def _build_sketch(
    shingles: np.ndarray, log_frequencies: np.ndarray, threshold: JaccardThreshold
) -> tuple:
    """Return a set's size, digest and prefix, and the minimum overlap between its prefix and any similar set's.

    The prefix is a quarter longer than needed to guarantee one shared shingle. The required overlap therefore grows
    with set size, so a quoted sentence or a footer does not make a document a candidate.
    """

    def min_prefix_overlap(size: int) -> int:
        min_overlap = threshold.smallest_partner(size)
        return min(1 + (size - min_overlap) // 4, min_overlap)

    size = len(shingles)
    order = np.argsort(log_frequencies[shingles % _NUM_COUNTERS], kind="stable")
    prefix = shingles[order[: threshold.prefix_length(size, min_prefix_overlap(size))]]
    return (
        size,
        xxhash.xxh3_128_digest(shingles.tobytes()),
        prefix,
        min_prefix_overlap(threshold.smallest_partner(size)),
    )


def _with_equivalence_class(sketches: DataFrame) -> DataFrame:
    """Add ``class_id``: the smallest node with an identical non-empty set, defaulting to the node itself."""
    classes = sketches.groupBy("digest").agg(
        F.min("node").alias("first"), F.count("*").alias("count")
    )
    duplicates = materialize(classes.filter("count > 1"), "equal-sets")
    joined = join_skew_aware(
        sketches,
        duplicates.drop("count"),
        "digest",
        "left",
        sizes=duplicates,
        spread_by=["node"],
    )
    return joined.withColumn(
        "class_id", F.expr("IF(n_shingles > 0 AND first < node, first, node)")
    )


def _select_candidate_buckets(overlap_counts: DataFrame) -> DataFrame:
    """Select the buckets each set must be joined in, given the ``count`` of its shared prefix shingles per bucket.

    Sets that share fewer than ``must_share`` shingles are dropped. The rest skip their lowest-count buckets while the
    cumulative count stays below half that number, so two similar sets still have a shingle in common. This prunes
    the many buckets where a long text shares a shingle with unrelated documents by chance.
    """
    set_window = Window.partitionBy("node", "n_shingles")
    cumulative_window = set_window.orderBy("count", F.desc("bucket"))
    with_totals = overlap_counts.withColumns(
        {
            "total": F.sum("count").over(set_window),
            "so_far": F.sum("count").over(cumulative_window),
        }
    )
    return with_totals.filter("total >= must_share AND 2 * so_far >= must_share")


def _assign_block(num_blocks_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", "bucket", F.lit(seed)), F.col(num_blocks_col))


def _overlapping_blocks(members: DataFrame) -> DataFrame:
    """Assign members to tiles, one per block. Multi-block buckets are hash-partitioned twice with different seeds."""
    block_ids = F.array(
        _assign_block("blocks", 1), F.col("blocks") + _assign_block("blocks", 2)
    )
    tiles = F.when(F.col("blocks") > 1, block_ids).otherwise(F.array(F.lit(0)))
    return members.select("bucket", F.explode(tiles).alias("tile"), "node")


def _with_settled_flag(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``settled``: whether a member belongs to the component with the most members in its bucket."""
    with_roots = join_skew_aware(members, roots, "node", "left").withColumn(
        "root", F.coalesce("other", "node")
    )
    component_sizes = with_roots.groupBy("bucket", "root").count()
    largest_components = materialize(
        component_sizes.groupBy("bucket").agg(
            F.expr("max_by(root, (count, root)) AS main")
        ),
        "main-components",
    )
    return join_skew_aware(with_roots, largest_components, "bucket").withColumn(
        "settled", F.expr("root = main")
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Assign members to tiles so that every pair in a bucket shares a tile, unless both are ``settled``."""
    block_counts = members.groupBy("bucket").agg(
        F.expr("ceil(sum(IF(settled, 0, load))) AS open_blocks"),
        F.expr("ceil(sum(IF(settled, load, 0))) AS settled_blocks"),
    )
    with_counts = join_skew_aware(
        members,
        materialize(block_counts.filter("open_blocks > 0"), "block-counts"),
        "bucket",
    )
    block = F.when(
        F.col("settled"), F.col("open_blocks") + _assign_block("settled_blocks")
    ).otherwise(_assign_block("open_blocks"))
    paired_block = F.expr(
        "explode(sequence(0L, open_blocks + IF(settled, 0, settled_blocks) - 1))"
    )
    tile = F.expr(
        "least(block, partner) * (open_blocks + settled_blocks) + greatest(block, partner) AS tile"
    )
    return (
        with_counts.withColumn("block", block)
        .withColumn("partner", paired_block)
        .select("bucket", tile, "node")
    )


def _find_tile_star_edges(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Reduce a tile's matches to star edges, from each set to the first set in its tile-local component."""
    nodes = tile["node"].to_numpy()
    labels = np.arange(len(tile))
    for _, matches, _ in find_similar_sets(to_numpy_rows(tile["elements"]), threshold):
        match_labels = labels[matches]
        if match_labels.min() < match_labels.max():
            labels[np.isin(labels, match_labels)] = match_labels.min()
    is_non_root = nodes != nodes[labels]
    return pa.table({"node": nodes[is_non_root], "other": nodes[labels][is_non_root]})


def _find_tile_pairs(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    nodes = tile["node"].to_numpy()
    shingle_sets = to_numpy_rows(tile["elements"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    pairs = []
    for idx, matches, overlaps in find_similar_sets(shingle_sets, threshold):
        has_larger_id = nodes[matches] > nodes[idx]
        similarities = overlaps / (sizes[idx] + sizes[matches] - overlaps)
        pairs.append(
            (
                np.full(has_larger_id.sum(), nodes[idx]),
                nodes[matches[has_larger_id]],
                similarities[has_larger_id],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*pairs)],
        ["left_id", "right_id", "similarity"],
    )
