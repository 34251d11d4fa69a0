"""Customer segmentation by top spending category."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import MONEY_SUM, rounded_ratio
from tillhouse.operators.frames import aggregate, filter_not_null
from tillhouse.storage.scratch import materialize

COLUMNS = ("customer_sk", "product_category", "total_amount")

# Reports filter on these exact tier labels, including the leading space.
HIGH_VALUE_TIER = " High-Value Category"
REGULAR_TIER = " Regular Category"


def top_category_expr(spend_col: str, *extra_cols: str) -> str:
    """Build a SQL aggregate for a customer's top category: a struct of `product_category`, `spend_col` and `extra_cols`.

    The top category has the highest spend. Null spend ranks above any amount, and ties are broken by category in
    ascending order. Rows with a null category are ignored.
    """
    candidate = f"struct({', '.join([f'-{spend_col} AS order_key', 'product_category', spend_col, *extra_cols])})"
    return f"min(IF(product_category IS NULL, NULL, {candidate}))"


def _aggregate_category_spend(fact: DataFrame) -> DataFrame:
    keys = ["customer_sk", "product_category"]
    return aggregate(
        filter_not_null(fact, *keys),
        keys,
        total_spent="sum(total_amount)",
        total_txn="count(*)",
    )


def compute_category_preferences(fact: DataFrame) -> DataFrame:
    """Compute spend, line item count and share of wallet per customer and category."""
    customer_total_expr = (
        f"CAST(sum(total_spent) OVER (PARTITION BY customer_sk) AS {MONEY_SUM})"
    )
    return (
        _aggregate_category_spend(fact)
        .selectExpr("*", f"{customer_total_expr} AS customer_total_spent")
        .selectExpr(
            "*",
            f"{rounded_ratio('100 * total_spent', 'customer_total_spent')} AS pct_of_spend",
        )
    )


def get_customer_top_categories(fact: DataFrame) -> DataFrame:
    """Return each customer's top category with its spend, share of wallet and line item count."""
    customers = aggregate(
        _aggregate_category_spend(fact),
        ["customer_sk"],
        top=top_category_expr("total_spent", "total_txn"),
        wallet="sum(total_spent)",
    )
    return customers.selectExpr(
        "customer_sk",
        "top.product_category AS top_category",
        "top.total_spent AS top_category_spend",
        f"{rounded_ratio('100 * top.total_spent', 'wallet')} AS pct_of_spend",
        "top.total_txn AS total_txn",
    )


def summarize_segments(fact: DataFrame) -> DataFrame:
    """Compute customer count, category spend, mean share of wallet and mean line item count per top category."""
    return aggregate(
        get_customer_top_categories(fact),
        ["top_category"],
        customers_count="count(*)",
        total_revenue=f"CAST(sum(top_category_spend) AS {MONEY_SUM})",
        avg_share_of_wallet=rounded_ratio("sum(pct_of_spend)", "count(pct_of_spend)"),
        avg_txn_per_cust=rounded_ratio("sum(total_txn)", "count(*)"),
    )


def build_customer_segments(fact: DataFrame) -> DataFrame:
    """Build the segment mart from `summarize_segments`, marking segments with above-average revenue as high-value."""
    segments = materialize(
        summarize_segments(fact).withColumnRenamed("top_category", "segment_label")
    )
    overall = segments.selectExpr(
        "struct(sum(total_revenue) AS revenue, count(total_revenue) AS segments)"
    ).scalar()
    above_mean = "total_revenue * overall.segments > overall.revenue"
    return segments.withColumn("overall", overall).selectExpr(
        *segments.columns,
        f"IF({above_mean}, '{HIGH_VALUE_TIER}', '{REGULAR_TIER}') AS category_tier",
    )
