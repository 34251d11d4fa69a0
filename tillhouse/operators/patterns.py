"""Frequent itemset and sequential pattern mining using map-side counting.

Infrequent items are pruned first. With a minimum support fraction s, at most (mean basket size) / s items remain,
regardless of data volume, which bounds the size of the largest pruned basket. Each task then counts the patterns
in its own baskets, and only the counts are shuffled. By contrast, MLlib's tree-based miners load all baskets
containing a popular item into the memory of a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.operators.frames import aggregate
from tillhouse.storage.scratch import materialize


def _find_frequent_items(df: DataFrame, min_count: int) -> DataFrame:
    """Return each `item` with at least `min_count` rows, its `count`, and a `code` that is lower for more frequent items."""
    item_counts = aggregate(df, ["item"], count="count(*)").filter(
        f"count >= {min_count}"
    )
    return materialize(
        item_counts.orderBy(desc("count")).selectExpr(
            "*", "monotonically_increasing_id() AS code"
        )
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset by each candidate in `options`, keeping only more frequent candidates to avoid duplicate sets."""
    return (
        occurrences.selectExpr("*", "posexplode(options) AS (place, code)")
        .filter("place > 0")
        .selectExpr(
            "array_append(codes, code) AS codes",
            "slice(options, 1, place) AS options",
            "baskets",
        )
    )


def _find_frequent_extensions(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Find each itemset's frequent single-item extensions and collect their `code` and `count` into `additions`."""
    candidates = occurrences.selectExpr("codes", "baskets", "explode(options) AS code")
    extension_counts = aggregate(
        candidates, ["codes", "code"], count="sum(baskets)"
    ).filter(f"count >= {min_count}")
    return aggregate(
        extension_counts, ["codes"], additions="collect_list(struct(code, count))"
    )


def frequent_sets(items: DataFrame, min_count: int) -> DataFrame:
    """Find itemsets of any size that occur in at least `min_count` baskets, with their sorted `members` and `count`.

    `items` must have one row per basket and `item`; its other columns form the basket key. Materialize it first.

    Itemsets grow by one item per iteration. Each occurrence row holds a frequent itemset (`codes`), its candidate
    extensions within a basket (`options`) and the number of such baskets (`baskets`). Infrequent candidates are
    pruned and identical occurrences are merged, so even baskets containing every popular item stay cheap to process.
    """
    basket_cols = [column for column in items.columns if column != "item"]
    frequent_items = _find_frequent_items(items, min_count)
    baskets = aggregate(
        items.join(frequent_items, "item"),
        basket_cols,
        options="sort_array(collect_list(code))",
    )
    baskets = materialize(baskets.filter("size(options) > 1").select("options"))

    itemsets = frequent_items.selectExpr("array(code) AS codes", "count")
    occurrences = _extend_itemsets(
        baskets.selectExpr(
            "CAST(array() AS ARRAY<BIGINT>) AS codes", "options", "1L AS baskets"
        )
    )
    while not occurrences.isEmpty():
        extensions = materialize(_find_frequent_extensions(occurrences, min_count))
        extended_itemsets = extensions.selectExpr(
            "codes", "inline(additions)"
        ).selectExpr("array_append(codes, code)", "count")
        itemsets = itemsets.union(extended_itemsets)
        pruned = occurrences.join(extensions, "codes").selectExpr(
            "codes",
            "sort_array(array_intersect(options, additions.code)) AS options",
            "baskets",
        )
        occurrences = materialize(
            aggregate(
                _extend_itemsets(pruned), ["codes", "options"], baskets="sum(baskets)"
            )
        )

    members = itemsets.selectExpr("*", "explode(codes) AS code").join(
        frequent_items.select("code", "item"), "code"
    )
    return aggregate(
        members, ["codes", "count"], members="sort_array(collect_list(item))"
    ).select("members", "count")


def mine_frequent_sequences(histories: DataFrame, min_count: int) -> DataFrame:
    """Find sequences of two or three items that occur on strictly increasing days for at least `min_count` owners.

    `histories` must have one row per `owner` and `item`, with the `days` it occurs on as an integer array. Materialize
    it first. The result has `first`, `second`, `third` (null for two-item sequences) and the `count` of owners.
    Greedily matching each step to its earliest day is sufficient, so combinations of visits are never enumerated.
    """
    frequent_items = _find_frequent_items(histories, min_count)
    owner_histories = aggregate(
        histories.join(frequent_items, "item"),
        ["owner"],
        steps="collect_list(struct(code, array_min(days) AS first_day, array_max(days) AS last_day, days))",
    )
    # The sentinel code -1 terminates a two-item sequence. Its `last_day` is the maximum INT, so it follows any day.
    endings_expr = "array_append(transform(steps, s -> struct(s.code, s.last_day)), (-1L AS code, 2147483647 AS last_day))"
    occurrences = (
        owner_histories.selectExpr("steps", f"{endings_expr} AS endings")
        .selectExpr("*", "explode(steps) AS a")
        .selectExpr(
            "endings",
            "a.code AS first_code",
            "a.first_day AS since",
            "explode(steps) AS b",
        )
        .filter("b.last_day > since")
        .selectExpr(
            "endings",
            "first_code",
            "b.code AS second_code",
            "filter(b.days, day -> day > since) AS later",
        )
        .selectExpr("endings", "first_code", "second_code", "array_min(later) AS since")
        .selectExpr(
            "first_code",
            "second_code",
            "since",
            "inline(endings) AS (third_code, last_day)",
        )
        .filter("last_day > since")
    )
    sequences = aggregate(
        occurrences, ["first_code", "second_code", "third_code"], count="count(*)"
    )
    sequences = sequences.filter(f"count >= {min_count}")
    for step in ("first", "second", "third"):
        sequences = sequences.join(
            frequent_items.selectExpr(f"code AS {step}_code", f"item AS {step}"),
            f"{step}_code",
            "left",
        )
    return sequences.select("first", "second", "third", "count")
