"""Item co-occurrence within baskets, computed as a tiled sparse matrix product.

A self-join on line items is quadratic in basket size and processes each basket in a single task. Instead, each
basket is first reduced to its distinct items and their weights. Baskets that are still large are hash-partitioned
by item into chunks, and each pair of chunks forms a tile that can be multiplied independently. No group holds more
than two chunks, and products are partially aggregated before the shuffle. Nothing is capped or sampled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tillhouse.operators.frames import aggregate
from tillhouse.storage.scratch import materialize

CHUNK_SIZE = 512
PAIRS_PER_TASK = 100_000


def _plan_chunks(
    entries: DataFrame, basket_cols: Sequence[str], chunk_size: int
) -> tuple[DataFrame, int]:
    """Return materialized chunk counts for baskets larger than `chunk_size`, and the partition count for all pairs."""
    observation = Observation()
    large_baskets = materialize(
        aggregate(entries, basket_cols, width="count(*)", new="count_if(is_new)")
        .observe(observation, expr("coalesce(sum((new + 1D) * width), 0) AS pairs"))
        .filter(f"width > {chunk_size}")
        .selectExpr(
            *basket_cols,
            f"ceil(new / {chunk_size}) AS new_chunks",
            f"ceil((width - new) / {chunk_size}) AS old_chunks",
        )
    )
    max_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use at least two partitions. With one, Spark would skip later shuffles and run downstream steps in a single task.
    return large_baskets, max(
        2, min(max_partitions, int(observation.get["pairs"]) // PAIRS_PER_TASK)
    )


def _build_tiles(
    entries: DataFrame, basket_cols: Sequence[str], chunk_size: int
) -> DataFrame:
    """Build one row per tile, collecting the `entry` values of its two chunks into `lefts` and `rights`.

    A diagonal tile pairs a chunk with itself, so its `rights` is empty. In large baskets, entries that are not
    `is_new` go into separate chunks, which are never paired with each other.
    """
    large_baskets, num_partitions = _plan_chunks(entries, basket_cols, chunk_size)
    item_hash = "xxhash64(entry.item)"
    chunk_id_expr = f"IF(is_new OR old_chunks = 0, pmod({item_hash}, new_chunks), new_chunks + pmod({item_hash}, old_chunks))"
    tile_entries = (
        entries.join(large_baskets, list(basket_cols), "left")
        .fillna({"new_chunks": 1, "old_chunks": 0})
        .filter("new_chunks > 0")
        .selectExpr(
            *basket_cols,
            "entry",
            f"{chunk_id_expr} AS own_chunk",
            "explode(sequence(0L, new_chunks + IF(is_new, old_chunks, 0) - 1)) AS other_chunk",
        )
        .selectExpr(
            "*",
            "least(own_chunk, other_chunk) AS low",
            "greatest(own_chunk, other_chunk) AS high",
        )
    )
    tile_keys = [*basket_cols, "low", "high"]
    # Repartition explicitly: tiles are small but CPU-intensive, so size-based coalescing would put too many in one task.
    return aggregate(
        tile_entries.repartition(num_partitions, *tile_keys),
        tile_keys,
        lefts="collect_list(IF(own_chunk = low, entry, NULL))",
        rights="collect_list(IF(own_chunk > low, entry, NULL))",
    )


def compute_pair_weights(
    items: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    *,
    weight: str = "1",
    counted_weight: str | None = None,
    size: str | None = None,
    max_size_ratio: float = 1,
    chunk_size: int = CHUNK_SIZE,
    **basket_measures: str,
) -> DataFrame:
    """Return each co-occurring pair `item_a < item_b` with its `weight`: the product of item weights, summed over baskets.

    `items` must have one row per basket and item, with no nulls. It is read twice, so materialize it first.
    For incremental updates, `counted_weight` is the part of an item's weight that was already counted; the result
    is then the delta for each pair. If `size` is set, pairs whose size ratio exceeds `max_size_ratio` are filtered
    out within the tile, before the shuffle. `basket_measures` are additional aggregates over the basket columns
    and `product`, the basket's contribution to the pair weight.
    """
    entry_fields = f"{item_col} AS item, CAST({weight} AS BIGINT) AS weight"
    product_expr = "a.weight * b.weight"
    if counted_weight:
        entry_fields += f", CAST({counted_weight} AS BIGINT) AS counted"
        product_expr += " - a.counted * b.counted"
    pair_filter = "true"
    if size:
        entry_fields += f", {size} AS size"
        pair_filter = (
            f"greatest(a.size, b.size) <= {max_size_ratio} * least(a.size, b.size)"
        )
    entries = items.selectExpr(
        *basket_cols,
        f"struct({entry_fields}) AS entry",
        f"{weight} <> {counted_weight or 0} AS is_new",
    )
    weight_products = (
        _build_tiles(entries, basket_cols, chunk_size)
        .selectExpr("*", "posexplode(lefts) AS (place, a)")
        .selectExpr(
            *basket_cols,
            "a",
            "explode(IF(low = high, slice(lefts, 1, place), rights)) AS b",
        )
        .filter(pair_filter)
        .selectExpr(
            *basket_cols,
            "least(a.item, b.item) AS item_a",
            "greatest(a.item, b.item) AS item_b",
            f"{product_expr} AS product",
        )
        .filter("product <> 0")
    )
    return aggregate(
        weight_products, ["item_a", "item_b"], weight="sum(product)", **basket_measures
    )


def symmetric_pairs_expr(left_col: str, right_col: str) -> str:
    """Build a SQL generator expression that emits the two columns in both original and swapped order."""
    return f"inline(array(struct({left_col}, {right_col}), struct({right_col} AS {left_col}, {left_col} AS {right_col})))"


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with `left_col` and `right_col` swapped."""
    return pairs.selectExpr(
        symmetric_pairs_expr(left_col, right_col),
        *(name for name in pairs.columns if name not in (left_col, right_col)),
    )
