"""Association rule and frequent pattern mining for products and categories."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from tillhouse.models.basket_pairs import BASKET_KEY, basket_count, count_product_pairs
from tillhouse.operators.cooccurrence import symmetrize_pairs, compute_pair_weights
from tillhouse.operators.frames import aggregate, filter_not_null, with_group_totals
from tillhouse.operators.patterns import mine_frequent_sequences, frequent_sets
from tillhouse.storage.scratch import materialize

SEQUENCE_COLUMNS = (*BASKET_KEY, "product_category")
AFFINITY_COLUMNS = (*SEQUENCE_COLUMNS, "unit_price")

# Ratios use Fraction so that floating-point error cannot exclude a count exactly at a threshold.
MIN_OCCURRENCES = 3
MIN_ITEMSET_SUPPORT = Fraction(1, 1000)
MIN_RULE_CONFIDENCE = Fraction(1, 5)
MIN_SEQUENCE_SUPPORT = Fraction(1, 10)
MIN_HEAVY_HITTER_SHARE = Fraction(1, 2500)


def _min_count(total: int, min_support: Fraction) -> int:
    return max(MIN_OCCURRENCES, math.ceil(total * min_support))


def compute_category_lift(fact: DataFrame) -> DataFrame:
    """Compute the confidence and lift of a -> b for each ordered pair of categories that co-occur in a basket."""
    items = materialize(
        filter_not_null(fact, *AFFINITY_COLUMNS).select(*SEQUENCE_COLUMNS).distinct()
    )
    basket_counts = aggregate(items, ["product_category"], baskets="count(*)")
    pairs = compute_pair_weights(items, BASKET_KEY, "product_category").toDF(
        "category_a", "category_b", "baskets_both"
    )
    return (
        symmetrize_pairs(pairs, "category_a", "category_b")
        .join(basket_counts.toDF("category_a", "baskets_a"), "category_a")
        .join(basket_counts.toDF("category_b", "baskets_b"), "category_b")
        .selectExpr(
            "category_a",
            "category_b",
            "baskets_a",
            "baskets_b",
            "baskets_both",
            "baskets_both / baskets_a AS confidence",
            f"double(baskets_both) * {basket_count(items)} / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def mine_frequent_itemsets(
    items: DataFrame, min_support: Fraction = MIN_ITEMSET_SUPPORT
) -> DataFrame:
    """Find all product itemsets that meet `min_support`, given the materialized output of `build_basket_items`."""
    num_baskets = basket_count(items)
    return frequent_sets(
        items.selectExpr(*BASKET_KEY, "product_sk AS item"),
        _min_count(num_baskets, min_support),
    ).selectExpr(
        "array_join(members, ',') AS itemset",
        "size(members) AS item_count",
        "count AS basket_count",
        f"count / {num_baskets} AS support",
    )


def rules(
    itemsets: DataFrame, min_confidence: Fraction = MIN_RULE_CONFIDENCE
) -> DataFrame:
    """Derive single-consequent association rules that meet `min_confidence`.

    `itemsets` is the materialized output of `mine_frequent_itemsets`.
    """
    return (
        itemsets.filter("item_count > 1")
        .selectExpr(
            "basket_count", "itemset", "explode(split(itemset, ',')) AS consequent"
        )
        .selectExpr(
            "*",
            "array_join(array_remove(split(itemset, ','), consequent), ',') AS antecedent",
        )
        .join(
            itemsets.selectExpr(
                "itemset AS antecedent", "basket_count AS antecedent_count"
            ),
            "antecedent",
        )
        .filter(
            f"basket_count * {min_confidence.denominator} >= antecedent_count * {min_confidence.numerator}"
        )
        .join(
            itemsets.selectExpr(
                "itemset AS consequent", "support AS consequent_support"
            ),
            "consequent",
        )
        .selectExpr(
            "antecedent",
            "consequent",
            "basket_count",
            "basket_count / antecedent_count AS confidence",
            "confidence / consequent_support AS lift",
        )
    )


def mine_category_sequences(
    fact: DataFrame, min_support: Fraction = MIN_SEQUENCE_SUPPORT
) -> DataFrame:
    """Find sequences of two or three categories bought across visits by at least `min_support` of customers."""
    purchases = filter_not_null(fact, *SEQUENCE_COLUMNS).selectExpr(
        "customer_sk AS owner",
        "product_category AS item",
        "unix_date(sale_date) AS day",
    )
    histories = materialize(
        aggregate(purchases, ["owner", "item"], days="collect_set(day)")
    )
    num_customers = histories.select("owner").distinct().count()
    sequences = mine_frequent_sequences(
        histories, _min_count(num_customers, min_support)
    )
    return sequences.toDF(
        "first_category", "second_category", "third_category", "customer_count"
    )


def find_heavy_hitter_pairs(
    items: DataFrame, min_share: Fraction = MIN_HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find product pairs that account for at least `min_share` of the total co-occurrence count.

    `items` is the materialized output of `build_basket_items`. The total and each product's contribution are derived
    from basket sizes, without generating pairs. At most 2 / min_share products can reach the threshold, regardless of
    catalog size. Only pairs of those candidates are counted, and their counts are exact.
    """
    product_stats = materialize(
        aggregate(
            with_group_totals(
                items, BASKET_KEY, basket_lines="sum(lines)", most_lines="max(lines)"
            ),
            ["product_sk"],
            with_all="sum(lines * (basket_lines - lines))",
            with_any_one="sum(lines * least(basket_lines - lines, most_lines))",
        )
    )
    total = product_stats.selectExpr("coalesce(sum(with_all), 0) div 2").first()[0]
    threshold = math.ceil(total * min_share)
    candidates = items.join(
        product_stats.filter(f"with_any_one >= {threshold}"), "product_sk", "semi"
    )
    return (
        count_product_pairs(candidates)
        .filter(f"cooccurrence_count >= {threshold}")
        .selectExpr(
            "product_a",
            "product_b",
            "cooccurrence_count AS estimated_count",
            f"{total}L AS total_count",
        )
    )
