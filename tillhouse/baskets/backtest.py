"""Backtesting of product recommendations using a time-based train/test split."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tillhouse.baskets.suggestions import PARTNERS_PER_PRODUCT, get_top_partners
from tillhouse.models import basket_pairs
from tillhouse.models.basket_pairs import BASKET_KEY
from tillhouse.operators.frames import aggregate, filter_not_null, with_group_totals
from tillhouse.storage.scratch import materialize

COLUMNS = (*basket_pairs.COLUMNS, "product_category")


def _get_best_sellers(train_df: DataFrame) -> list[str]:
    """Return the top products by basket count, plus one extra to replace a best seller in its own recommendations."""
    basket_counts = aggregate(train_df, ["product_sk"], baskets="count(*)").orderBy(
        desc("baskets"), "product_sk"
    )
    return [row.product_sk for row in basket_counts.take(PARTNERS_PER_PRODUCT + 1)]


def _with_baseline_hits(test_df: DataFrame, best_sellers: list[str]) -> DataFrame:
    """Return each trial with its `targets` count and its hits for the popularity baseline.

    All products share one recommendation list, so hits can be derived from two counts per basket.
    """
    keys_by_flag = {
        "listed": best_sellers[:PARTNERS_PER_PRODUCT],
        "next": best_sellers[PARTNERS_PER_PRODUCT:],
    }
    flags = {
        name: col("product_sk").isin(keys).cast("int")
        for name, keys in keys_by_flag.items()
    }
    aggs = {
        "targets": "count(*) - 1",
        "all_listed": "sum(listed)",
        "has_next": "sum(next)",
    }
    return (
        with_group_totals(test_df.withColumns(flags), BASKET_KEY, **aggs)
        .filter("targets > 0")
        .selectExpr(
            *COLUMNS,
            "targets",
            f"{len(best_sellers)} > listed AS has_popular",
            "all_listed + listed * (has_next - 1) AS popular_hits",
        )
    )


def compute_hit_rates(fact: DataFrame, training_end: date) -> DataFrame:
    """Compute recommendation hit rates by `method` and category for baskets on or after `training_end`.

    Each product in a multi-product test basket is one trial, and a hit is a recommended product found in that basket.
    Recommendations use only earlier baskets: `pairs` uses `get_top_partners`, and `popular` uses the top products by
    basket count, excluding the product itself.
    """
    items = materialize(
        aggregate(filter_not_null(fact, *COLUMNS), COLUMNS, lines="count(*)")
    )
    train_df, test_df = (
        items.filter(f"sale_date {operator} DATE '{training_end}'")
        for operator in ("<", ">=")
    )
    partners = materialize(
        get_top_partners(train_df).select("product_sk", "partner_sk")
    )

    # Each trial looks up only its top partners in the basket, so the cost per product is independent of basket size.
    purchases = test_df.selectExpr(
        *BASKET_KEY, "product_sk AS partner_sk", "true AS is_bought"
    )
    recommendations = test_df.join(partners, "product_sk").join(
        purchases, [*BASKET_KEY, "partner_sk"], "left"
    )
    pair_hits = aggregate(
        recommendations, basket_pairs.COLUMNS, pair_hits="count(is_bought)"
    )
    trials = _with_baseline_hits(test_df, _get_best_sellers(train_df)).join(
        pair_hits, list(basket_pairs.COLUMNS), "left"
    )
    trials_by_method = trials.selectExpr(
        "product_category",
        "targets",
        """stack(2, 'pairs', pair_hits IS NOT NULL, coalesce(pair_hits, 0), 'popular', has_popular, popular_hits)
           AS (method, is_covered, hits)""",
    )
    return aggregate(
        trials_by_method,
        ["method", "product_category"],
        trial_count="count(*)",
        covered_trials="count_if(is_covered)",
        hit_trials="count_if(hits > 0)",
        target_count="sum(targets)",
        hit_count="sum(hits)",
        hit_rate="count_if(hits > 0) / count(*)",
    )
