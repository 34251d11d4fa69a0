"""Market basket analysis. A basket is one customer's purchases on one date, across all stores and times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.keys import packed_key, unpacked_key
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.operators.cooccurrence import symmetrize_pairs, compute_pair_weights
from tillhouse.operators.frames import (
    aggregate,
    filter_not_null,
    pack_keys,
    unpack_keys,
)
from tillhouse.storage.scratch import materialize

BASKET_KEY = ("customer_sk", "sale_date")
COLUMNS = (*BASKET_KEY, "product_sk")
KEYS = ("customer_sk", "product_sk")


def build_basket_items(fact: DataFrame) -> DataFrame:
    """Count the sale `lines` per basket and product, excluding rows with a null customer, date or product."""
    items = aggregate(
        pack_keys(filter_not_null(fact, *COLUMNS), *KEYS), COLUMNS, lines="count(*)"
    )
    return unpack_keys(items, *KEYS, like=fact)


def compute_basket_stats(items: DataFrame) -> DataFrame:
    """Summarize basket items in one row: total baskets, multi-product baskets and maximum products per basket."""
    return aggregate(
        pack_keys(items, "customer_sk"), BASKET_KEY, products="count(*)"
    ).selectExpr(
        "count(*) AS total_baskets",
        "count_if(products > 1) AS multi_product_baskets",
        "coalesce(max(products), 0) AS max_products",
    )


def basket_count(items: DataFrame) -> int:
    """Count the distinct baskets in `items`."""
    return items.select(*BASKET_KEY).distinct().count()


def count_product_pairs(
    items: DataFrame, counted_lines: str | None = None, **measures: str
) -> DataFrame:
    """Return the co-occurrence count and last purchase date for each pair `product_a < product_b`.

    `items` is the materialized output of `build_basket_items`. Each basket contributes the product of the two items'
    line counts. If `counted_lines` gives the number of previously counted lines per item, the result contains only
    the count delta and the latest sale date on which the count increased.
    """
    measures = {
        "last_seen_date": "max(sale_date) FILTER (WHERE product > 0)",
        **measures,
    }
    # Curated keys may be numeric, in which case they are shuffled without packing.
    pack, unpack = (
        (packed_key, unpacked_key)
        if ("product_sk", "string") in items.dtypes
        else (str, str)
    )
    items = pack_keys(items, "customer_sk")
    pairs = compute_pair_weights(
        items,
        BASKET_KEY,
        pack("product_sk"),
        weight="lines",
        counted_weight=counted_lines,
        **measures,
    )
    return pairs.selectExpr(
        "*", f"{unpack('item_a')} AS a", f"{unpack('item_b')} AS b"
    ).selectExpr(
        "least(a, b) AS product_a",
        "greatest(a, b) AS product_b",
        "weight AS cooccurrence_count",
        *measures,
    )


def support(total_baskets: str) -> str:
    """Return SQL for a pair's co-occurrence count as a percentage of all baskets. The value may exceed 100."""
    return rounded_ratio("100BD * cooccurrence_count", total_baskets)


def build_basket_recommendations(fact: DataFrame) -> DataFrame:
    """Build the product-pair mart: count and support for every ordered pair of products that share a basket."""
    items = materialize(build_basket_items(fact))
    pairs = count_product_pairs(items).withColumn(
        "baskets", compute_basket_stats(items).select("total_baskets").scalar()
    )
    pairs_with_support = pairs.selectExpr(
        "product_a",
        "product_b",
        "cooccurrence_count",
        f"{support('baskets')} AS support",
        "last_seen_date",
    )
    return symmetrize_pairs(pairs_with_support, "product_a", "product_b")
