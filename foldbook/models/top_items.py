"""Exact top-k items per user, computed from latent factors by blocked matrix multiplication.

Users and items are partitioned into tiles of bounded size. A task multiplies the factors of one tile and keeps
each user's top k items, so the user-item cross join is never materialised and nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from foldbook import settings

# Approximate number of users and items scored by one task. Scores are computed in batches.
USERS_PER_TILE = 8_000
ITEMS_PER_TILE = 50_000
_SCORES_PER_SLAB = 2**18


def top_items(
    users: DataFrame, items: DataFrame, k: int, *, user_count: int, item_count: int
) -> DataFrame:
    """Return the top ``k`` items not in ``seen`` as ``(model, user_id, prediction)``, breaking ties by lowest id.

    ``users`` has columns ``model``, ``user_id``, ``features`` and ``seen``, and ``items`` has ``model``,
    ``item_id`` and ``features``. ``user_count`` and ``item_count`` are per model and may be estimates.
    """
    num_tiles = {
        "user": math.ceil(user_count / USERS_PER_TILE),
        "item": math.ceil(item_count / ITEMS_PER_TILE),
    }
    tile_key = ["model", "user_tile", "item_tile"]
    # Tiles are small but compute-heavy, so use more partitions than the data size alone would warrant.
    num_partitions = 4 * settings.shuffle_partitions(users.sparkSession)

    def group_by_tile(df: DataFrame, entity: str, other_entity: str) -> GroupedData:
        tiled_df = df.withColumn(
            f"{entity}_tile",
            F.expr(f"int(pmod(xxhash64({entity}_id), {num_tiles[entity]}))"),
        )
        replicated_df = replicate_to_tiles(
            tiled_df, f"{entity}_id", f"{other_entity}_tile", num_tiles[other_entity]
        )
        return replicated_df.repartition(num_partitions, *tile_key).groupBy(*tile_key)

    candidates_df = (
        group_by_tile(users, "user", "item")
        .cogroup(group_by_tile(items, "item", "user"))
        .applyInArrow(
            _make_tile_ranker(k),
            "model int, user_id bigint, item_id bigint, score float",
        )
    )
    ranked_items_sql = (
        "sort_array(collect_list(struct(-score AS loss, item_id))).item_id"
    )
    return candidates_df.groupBy("model", "user_id").agg(
        F.expr(f"slice({ranked_items_sql}, 1, {k}) AS prediction")
    )


def replicate_to_tiles(
    df: DataFrame, id_col: str, tile_col: str, num_tiles: int
) -> DataFrame:
    """Replicate each row once per tile. Repartition first, since a small catalogue fits in a single input split."""
    partitioned_df = (
        df.repartition(settings.shuffle_partitions(df.sparkSession), id_col)
        if num_tiles > 1
        else df
    )
    return partitioned_df.withColumn(
        tile_col, F.expr(f"explode(sequence(0, {num_tiles - 1}))")
    )


def _make_tile_ranker(k: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Return the per-tile top-``k`` function as a closure that executors can run without this package installed."""

    def to_factor_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(table.num_rows, -1)
        )

    def mask_seen_items(
        scores: np.ndarray, seen: pa.ListArray, item_ids: np.ndarray
    ) -> None:
        seen_ids = seen.flatten().to_numpy()
        user_indices = seen.value_parent_indices().to_numpy()
        item_indices = np.searchsorted(item_ids, seen_ids) % len(item_ids)
        in_tile = item_ids[item_indices] == seen_ids
        scores[user_indices[in_tile], item_indices[in_tile]] = -np.inf

    def rank_tile(key: tuple, users: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by("item_id")
        item_ids = items["item_id"].to_numpy()
        tile_k = min(k, items.num_rows)
        top_ids = np.empty((users.num_rows, tile_k), np.int64)
        top_scores = np.empty((users.num_rows, tile_k), np.float32)
        if top_ids.size:
            item_factors = to_factor_matrix(items).T
            batch_size = max(1, _SCORES_PER_SLAB // items.num_rows)
            for start in range(0, users.num_rows, batch_size):
                batch = users.slice(start, batch_size)
                scores = to_factor_matrix(batch) @ item_factors
                rows = np.arange(batch.num_rows)
                mask_seen_items(scores, batch["seen"].combine_chunks(), item_ids)
                for rank in range(tile_k):
                    best = scores.argmax(axis=1)
                    top_ids[start + rows, rank], top_scores[start + rows, rank] = (
                        item_ids[best],
                        scores[rows, best],
                    )
                    scores[rows, best] = -np.inf
        columns = {
            "model": np.full(top_ids.size, key[0].as_py(), np.int32),
            "user_id": users["user_id"].to_numpy().astype(np.int64).repeat(tile_k),
            "item_id": top_ids.ravel(),
            "score": top_scores.ravel(),
        }
        return pa.table(columns).filter(columns["score"] > -np.inf)

    return rank_tile
