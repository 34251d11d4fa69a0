"""Product and bundle recommendations based on co-purchase counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, desc_nulls_last

from tillhouse.functions.numbers import MONEY_SUM
from tillhouse.models.basket_pairs import (
    BASKET_KEY,
    KEYS,
    build_basket_items,
    count_product_pairs,
)
from tillhouse.operators.cooccurrence import symmetrize_pairs
from tillhouse.operators.frames import (
    aggregate,
    evaluate_once,
    filter_not_null,
    filter_by_keys,
    pack_keys,
    top_n_per_group,
    unpack_keys,
)
from tillhouse.storage.scratch import materialize

PARTNERS_PER_PRODUCT = 10
RECOMMENDATIONS_PER_CUSTOMER = 5
# Target number of customer-product pairs per task, sized so that candidate aggregation fits in memory.
OWNED_PER_TASK = 100_000


def get_top_partners(items: DataFrame) -> DataFrame:
    """Return each product's most frequently co-purchased products, breaking ties by lowest key.

    `items` is the materialized output of `build_basket_items`.
    """
    pairs = symmetrize_pairs(count_product_pairs(items), "product_a", "product_b")
    pairs = pairs.withColumnsRenamed(
        {"product_a": "product_sk", "product_b": "partner_sk"}
    )
    order_by = [desc("cooccurrence_count"), asc("partner_sk")]
    return top_n_per_group(
        pairs, ["product_sk"], order_by, PARTNERS_PER_PRODUCT, "partner_rank"
    )


def enrich_partners(partners: DataFrame, products: DataFrame) -> DataFrame:
    """Add each partner's category and price from the product dimension to the output of `get_top_partners`."""
    partner_attributes = products.selectExpr(
        "product_sk AS partner_sk",
        "product_category AS partner_category",
        "unit_price AS partner_price",
    )
    return partners.join(partner_attributes, "partner_sk").select(
        "product_sk",
        "partner_rank",
        *partner_attributes.columns,
        "cooccurrence_count",
        "last_seen_date",
    )


def recommend_products(purchases: DataFrame, partners: DataFrame) -> DataFrame:
    """Recommend the highest-scoring products that each customer has not yet purchased.

    `purchases` must contain `customer_sk` and `product_sk`, and `partners` is the output of `get_top_partners`.
    A candidate's score is the sum of its co-occurrence counts as a partner of the customer's purchased products.
    Each product's candidates are shuffled as one array per customer and exploded afterwards. Customers with too many
    products for one task are salted by candidate key to spread them across partitions.
    """
    # Add each product as its own candidate with a null count. This marks it as purchased and avoids an anti-join.
    self_candidate_expr = (
        "(product_sk AS partner_sk, bigint(NULL) AS cooccurrence_count)"
    )
    candidates_by_product = aggregate(
        pack_keys(partners, "product_sk", "partner_sk"),
        ["product_sk"],
        offers=f"array_append(collect_list((partner_sk, cooccurrence_count)), {self_candidate_expr})",
    )
    purchased = materialize(
        pack_keys(filter_not_null(purchases, *KEYS).select(*KEYS), *KEYS).distinct()
    )
    salt_counts = aggregate(
        purchased, ["customer_sk"], lanes=f"ceil(count(*) / {OWNED_PER_TASK})"
    ).filter("lanes > 1")
    salt_expr = "transform(offers, offer -> (pmod(xxhash64(offer.partner_sk), lanes) AS lane, array(offer) AS offers))"
    # Sorting by product makes identical candidate arrays adjacent, so they compress to about the size of one copy.
    salted_candidates = (
        purchased.join(materialize(salt_counts), "customer_sk", "left")
        .sortWithinPartitions("product_sk")
        .transform(evaluate_once)
        .join(materialize(candidates_by_product), "product_sk")
        .selectExpr(
            "customer_sk",
            f"inline(IF(lanes IS NULL, array((0L AS lane, offers)), {salt_expr}))",
        )
    )
    num_partitions = max(
        2,
        purchased.sparkSession.sparkContext.defaultParallelism,
        purchased.count() // OWNED_PER_TASK,
    )
    salted_key = ["customer_sk", "lane"]
    candidates = aggregate(
        salted_candidates.repartition(num_partitions, *salted_key).selectExpr(
            *salted_key, "inline(offers) AS (product_sk, count)"
        ),
        [*salted_key, "product_sk"],
        score="sum(count)",
        source_products="count(*)",
        is_owned="bool_or(count IS NULL)",
    )
    unpurchased = unpack_keys(
        candidates.filter("NOT is_owned"), "product_sk", like=partners
    )
    order_by = [desc("score"), asc("product_sk")]
    top_n = top_n_per_group(
        unpurchased,
        ["customer_sk"],
        order_by,
        RECOMMENDATIONS_PER_CUSTOMER,
        "recommendation_rank",
    )
    recommendations = unpack_keys(top_n, "customer_sk", like=purchases)
    return recommendations.select(
        "customer_sk", "recommendation_rank", "product_sk", "score", "source_products"
    )


def recommend_bundles(fact: DataFrame, slow_mover_mart: DataFrame) -> DataFrame:
    """Pair each slow mover in the materialized mart with its most frequently co-purchased faster seller, if any.

    Ties are broken by highest partner revenue, then by lowest key.
    """
    products = filter_not_null(slow_mover_mart, "product_sk")
    slow_movers = products.filter("is_slow_mover").select(
        "product_sk", "product_category", "unit_price"
    )
    faster_movers = products.filter("NOT is_slow_mover").selectExpr(
        "product_sk AS partner_sk",
        "total_revenue AS partner_revenue",
        "unit_price AS partner_price",
    )
    # Keep only baskets with a slow mover. Mark the other products as already counted to skip the pairs among them.
    items = filter_by_keys(
        build_basket_items(fact),
        fact.join(slow_movers, "product_sk", "semi").select(*BASKET_KEY),
    )
    flagged_items = items.join(
        products.select("product_sk", "is_slow_mover"), "product_sk"
    )
    pairs = count_product_pairs(
        materialize(flagged_items), counted_lines="IF(is_slow_mover, 0, lines)"
    )
    candidates = (
        symmetrize_pairs(pairs, "product_a", "product_b")
        .selectExpr(
            "product_a AS product_sk", "product_b AS partner_sk", "cooccurrence_count"
        )
        .join(slow_movers, "product_sk", "semi")
        .join(faster_movers, "partner_sk")
    )
    order_by = [
        desc("cooccurrence_count"),
        desc_nulls_last("partner_revenue"),
        asc("partner_sk"),
    ]
    return slow_movers.join(
        top_n_per_group(candidates, ["product_sk"], order_by, 1, "rank"),
        "product_sk",
        "left",
    ).selectExpr(
        *slow_movers.columns,
        "partner_sk",
        "cooccurrence_count",
        f"CAST(unit_price + partner_price AS {MONEY_SUM}) AS bundle_price",
    )
