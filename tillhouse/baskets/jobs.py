"""Market-basket analysis jobs that run on the raw sale lines in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets import associations, backtest, network, suggestions
from tillhouse.functions.times import as_utc
from tillhouse.models import basket_pairs, slow_movers
from tillhouse.models.readers import read_basket_items, read_products, read_sales
from tillhouse.storage.scratch import materialize

# Backtest cutoff: baskets before this time form the training set, and the rest form the test set.
TRAINING_END = datetime(2024, 10, 1, tzinfo=timezone.utc)


def product_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-purchased products for each product."""
    partners = suggestions.get_top_partners(read_basket_items(spark, data_dir))
    return suggestions.enrich_partners(partners, read_products(spark, data_dir))


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer, based on co-occurrence with their past purchases."""
    sales = materialize(read_sales(spark, data_dir, *basket_pairs.COLUMNS))
    return suggestions.recommend_products(
        sales,
        suggestions.get_top_partners(
            materialize(basket_pairs.build_basket_items(sales))
        ),
    )


def recommendations_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = TRAINING_END
) -> DataFrame:
    """Backtest co-purchase recommendations against a best-seller baseline, with `as_of` as the training cutoff."""
    return backtest.compute_hit_rates(
        read_sales(spark, data_dir, *backtest.COLUMNS), as_utc(as_of).date()
    )


def slow_mover_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a better-selling product to bundle with each slow mover."""
    sales = materialize(read_sales(spark, data_dir, *slow_movers.COLUMNS))
    return suggestions.recommend_bundles(
        sales, materialize(slow_movers.slow_movers(sales))
    )


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of categories bought together."""
    return associations.compute_category_lift(
        read_sales(spark, data_dir, *associations.AFFINITY_COLUMNS)
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product itemsets of any size that appear in at least 0.1% of baskets."""
    return associations.mine_frequent_itemsets(read_basket_items(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive association rules with at least 20% confidence from the frequent itemsets."""
    return associations.rules(materialize(frequent_itemsets(spark, data_dir)))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase sequences of two or three categories shared by at least 10% of customers."""
    return associations.mine_category_sequences(
        read_sales(spark, data_dir, *associations.SEQUENCE_COLUMNS)
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter product pairs without counting every pair."""
    return associations.find_heavy_hitter_pairs(read_basket_items(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank in the co-purchase graph to identify anchor products."""
    return network.compute_product_pagerank(read_basket_items(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products connected by strong co-purchase edges, for shelf placement and bundling."""
    return network.find_product_components(read_basket_items(spark, data_dir))
