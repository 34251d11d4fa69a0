"""Approximate nearest neighbour search by cosine similarity, using fixed-size blocks.

Similar vectors have a similar rank order among their largest coordinates (Yagnik et al., "The Power of Comparative
Reasoning", 2011). Vectors are sorted by that rank order several times, with random coordinate weights, and each
sort is split into blocks that are searched exhaustively. Unlike hash buckets, blocks stay bounded in size however
many vectors are similar, so the cost is linear in the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from tillhouse.operators.frames import aggregate, top_n_per_group
from tillhouse.operators.ranking import with_running_totals

NUM_SORTS = 4
BLOCK_SIZE = 512
LEADING_COORDINATES = 8


def _make_block_search(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build the per-block search function. Closures are pickled by value, so executors do not need this package."""

    def compute_cosine_similarities(vectors: pa.ListArray) -> np.ndarray:
        entries = vectors.flatten()
        row_indices = vectors.value_parent_indices().to_numpy()
        values = entries.field("value").to_numpy().astype(float)
        values /= np.sqrt(np.bincount(row_indices, values**2))[row_indices]
        # Only shared coordinates contribute to a dot product. Drop the rest so one long vector cannot widen the matrix.
        _, col_indices, counts = np.unique(
            entries.field("coordinate").to_numpy(),
            return_inverse=True,
            return_counts=True,
        )
        is_shared = counts[col_indices] > 1
        shared_cols, col_indices = np.unique(
            col_indices[is_shared], return_inverse=True
        )
        matrix = np.zeros((len(vectors), len(shared_cols)))
        matrix[row_indices[is_shared], col_indices] = values[is_shared]
        return np.clip(matrix @ matrix.T, -1, 1)

    def build_top_k_mask(
        similarities: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        top_k_mask = np.zeros_like(candidate_mask)
        if candidate_mask.any():
            effective_k = min(k, len(similarities) - 1)
            top_indices = np.argpartition(
                np.where(candidate_mask, -similarities, np.inf), effective_k, axis=1
            )[:, :effective_k]
            np.put_along_axis(top_k_mask, top_indices, True, axis=1)
        return top_k_mask & candidate_mask

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        similarities = compute_cosine_similarities(block["vector"].combine_chunks())
        kinds = block["kind"].to_numpy()
        same_kind = kinds[:, None] == kinds
        off_diagonal = ~np.eye(len(block), dtype=bool)
        query_indices, neighbour_indices = np.nonzero(
            build_top_k_mask(similarities, same_kind & off_diagonal)
            | build_top_k_mask(similarities, ~same_kind)
        )
        return pa.table(
            {
                "id": block["id"].take(query_indices),
                "neighbour": block["id"].take(neighbour_indices),
                "same_kind": same_kind[query_indices, neighbour_indices],
                "similarity": similarities[query_indices, neighbour_indices],
            }
        )

    return search_block


def _assign_blocks(
    vectors: DataFrame, num_sorts: int, block_size: int, has_kinds: bool
) -> DataFrame:
    """Replicate each vector once per `sort` and assign it a `block` within that sort.

    If `has_kinds` is set, negative sort numbers also sort each kind separately (partitioned by `shelf`), so a kind
    smaller than twice the block size is searched exhaustively. Sort 0 is random, to compare vectors across kinds.
    """
    random_weight = "pow(4, pmod(xxhash64(sort, entry.coordinate), 1000) / 1000)"
    sorted_entries = f"sort_array(transform(vector, entry -> struct(-entry.value * {random_weight}, entry.coordinate)))"
    encoded = vectors.selectExpr(
        "*", f"explode(sequence({-num_sorts if has_kinds else 1}, {num_sorts})) AS sort"
    ).selectExpr(
        "*",
        "IF(sort < 0, kind, 0) AS shelf",
        f"slice({sorted_entries}.coordinate, 1, IF(sort = 0, 0, {LEADING_COORDINATES})) AS code",
        "xxhash64(sort, id) AS lot",
    )
    ranked = with_running_totals(
        encoded, [asc("code"), asc("lot"), asc("id")], {"place": "1"}, ["sort", "shelf"]
    )
    # Merge the remainder into the last full block to avoid an undersized block.
    last_block = f"greatest(place_overall div {block_size} - 1, 0)"
    block_expr = f"least((place - 1) div {block_size}, {last_block}) AS block"
    return ranked.selectExpr(*vectors.columns, "sort", "shelf", block_expr)


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    kind_col: str | None = None,
    num_sorts: int = NUM_SORTS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find `k` approximate nearest neighbours per `id`, as `neighbour`, exact cosine `similarity` and 1-based `rank`.

    `vectors` must have a unique `id` and a non-zero sparse `vector`: an array of integer `coordinate` and `value`.
    If `kind_col` is set, each vector gets `k` neighbours of the same kind (flagged by `same_kind`) and `k` of other
    kinds. Increase `num_sorts` or `block_size` to improve recall.
    """
    if block_size <= k:
        raise ValueError(
            f"Blocks of {block_size} are too small to give {k} neighbours."
        )
    labelled_vectors = vectors.selectExpr(
        "id", "vector", f"xxhash64({kind_col or 0}) AS kind"
    )
    blocks = _assign_blocks(
        labelled_vectors, num_sorts, block_size, has_kinds=kind_col is not None
    )
    id_type = vectors.schema["id"].dataType.simpleString()
    candidates = blocks.groupBy("sort", "shelf", "block").applyInArrow(
        _make_block_search(k),
        f"id {id_type}, neighbour {id_type}, same_kind BOOLEAN, similarity DOUBLE",
    )
    deduplicated = aggregate(
        candidates.repartition("id"),
        ["id", "same_kind", "neighbour"],
        similarity="max(similarity)",
    )
    return top_n_per_group(
        deduplicated,
        ["id", "same_kind"],
        [desc("similarity"), asc("neighbour")],
        k,
        "rank",
    )
