"""Product co-purchase graph analysis. `items` is the materialized output of `build_basket_items`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.models.basket_pairs import BASKET_KEY, count_product_pairs
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import compute_pair_weights
from tillhouse.operators.frames import aggregate, with_group_totals
from tillhouse.operators.pagerank import pagerank
from tillhouse.storage.scratch import materialize

# Minimum shared basket count and Jaccard similarity (as a percentage) for a strong edge.
MIN_EDGE_BASKETS = 3
MIN_EDGE_PERCENT = 5


def compute_product_pagerank(items: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by co-occurrence count."""
    scores = pagerank(count_product_pairs(items).drop("last_seen_date"))
    return scores.toDF("product_sk", "partner_count", "total_weight", "score")


def find_strong_edges(items: DataFrame) -> DataFrame:
    """Return product pairs (`item_a < item_b`) that meet the shared basket and Jaccard similarity thresholds."""
    basket_counts = materialize(
        aggregate(items, ["product_sk"], baskets="count(*)").filter(
            f"baskets >= {MIN_EDGE_BASKETS}"
        )
    )
    # Overlap cannot exceed the rarer product's basket count, so pairs with very different counts can be pruned.
    pruning_options = {"size": "baskets", "max_size_ratio": 100 / MIN_EDGE_PERCENT}
    return (
        compute_pair_weights(
            items.join(basket_counts, "product_sk"),
            BASKET_KEY,
            "product_sk",
            **pruning_options,
        )
        .filter(f"weight >= {MIN_EDGE_BASKETS}")
        .join(basket_counts.toDF("item_a", "baskets_a"), "item_a")
        .join(basket_counts.toDF("item_b", "baskets_b"), "item_b")
        .filter(
            f"100 * weight >= {MIN_EDGE_PERCENT} * (baskets_a + baskets_b - weight)"
        )
        .select("item_a", "item_b")
    )


def find_product_components(items: DataFrame) -> DataFrame:
    """Assign each product in the `find_strong_edges` graph to its connected component."""
    edges = materialize(find_strong_edges(items))
    endpoints = edges.selectExpr("explode(array(item_a, item_b)) AS product_sk")
    components = materialize(
        connected_components(edges).toDF("product_sk", "component")
    )
    return (
        with_group_totals(
            components, ["component"], group_id="min(product_sk)", group_size="count(*)"
        )
        .join(aggregate(endpoints, ["product_sk"], link_count="count(*)"), "product_sk")
        .drop("component")
    )
