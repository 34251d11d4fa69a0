"""Product reports: ABC classification, slow movers and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from tillhouse.functions.numbers import MONEY_SUM
from tillhouse.models.slow_movers import SALES_AGGREGATES
from tillhouse.operators.frames import aggregate, filter_not_null
from tillhouse.operators.quantiles import estimate_quantiles
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.timelines import build_scd2_periods
from tillhouse.storage.scratch import materialize

ABC_COLUMNS = ("product_sk", "total_amount")
PRICE_COLUMNS = ("product_id", "sale_date", "unit_price")

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def assign_abc_classes(fact: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, and add their cumulative revenue and ABC class."""
    product_totals = aggregate(
        filter_not_null(fact, "product_sk"),
        ["product_sk"],
        total_revenue="sum(total_amount)",
    )
    ranked = with_running_totals(
        product_totals.filter("total_revenue > 0"),
        [desc("total_revenue"), asc("product_sk")],
        {"revenue_position": "1", "reached": "total_revenue"},
    )
    when_clauses = " ".join(
        f"WHEN 100 * (reached - total_revenue) < {threshold} * reached_overall THEN '{abc_class}'"
        for abc_class, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.selectExpr(
        *product_totals.columns,
        "revenue_position",
        f"CAST(reached AS {MONEY_SUM}) AS cumulative_revenue",
        f"CASE {when_clauses} END AS abc_class",
    )


def estimate_slow_movers(fact: DataFrame) -> DataFrame:
    """Flag slow movers using approximate lower quartiles of units and revenue, avoiding a global sort."""
    product_totals = materialize(
        aggregate(
            filter_not_null(fact, "product_sk"), ["product_sk"], **SALES_AGGREGATES
        )
    )
    cutoffs = {
        cutoff_col: estimate_quantiles(product_totals, metric_col, {cutoff_col: 0.25})
        .select(cutoff_col)
        .scalar()
        for cutoff_col, metric_col in zip(
            ("quantity_cutoff", "revenue_cutoff"), SALES_AGGREGATES
        )
    }
    return product_totals.withColumns(cutoffs).selectExpr(
        "*",
        "(total_quantity_sold <= quantity_cutoff AND total_revenue <= revenue_cutoff) IS TRUE AS is_slow_mover",
    )


def build_price_periods(sales: DataFrame) -> DataFrame:
    """Build SCD Type 2 price periods per product from each day's most frequent price, taking the lowest on ties."""
    price_counts = aggregate(
        filter_not_null(sales, *PRICE_COLUMNS), PRICE_COLUMNS, lines="count(*)"
    )
    daily_prices = aggregate(
        price_counts,
        ["product_id", "sale_date"],
        unit_price="min(struct(-lines, unit_price)).unit_price",
    )
    periods = build_scd2_periods(daily_prices, "product_id", "sale_date", "unit_price")
    return periods.withColumnRenamed("snapshots", "selling_days")
