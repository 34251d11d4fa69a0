"""Store reports: monthly KPIs, rolling revenue and slow movers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import MONEY_SUM, rounded_ratio
from tillhouse.models.kpis import MONTH_KEY
from tillhouse.models.slow_movers import (
    SLOW_MOVER_CONDITION,
    SALES_AGGREGATES,
    with_quartiles,
)
from tillhouse.operators.frames import aggregate, filter_not_null
from tillhouse.operators.ranking import with_descending_rank
from tillhouse.storage.scratch import materialize

ROLLING_COLUMNS = ("store_sk", "sale_date", "total_amount")
MONTHLY_COLUMNS = (*ROLLING_COLUMNS, *MONTH_KEY, "sales_sk", "customer_sk", "quantity")
SLOW_MOVER_COLUMNS = (*ROLLING_COLUMNS, "product_sk", "quantity")


def compute_monthly_store_kpis(fact: DataFrame) -> DataFrame:
    """Compute each store's monthly transactions, customers, active days, revenue, average order value and rank."""
    # Each sale key belongs to one customer, so the per-customer distinct counts can be summed.
    # `days` is a bitmask with one bit per day of the month.
    customer_totals = aggregate(
        filter_not_null(fact, "store_sk", "sale_date"),
        ["store_sk", *MONTH_KEY, "customer_sk"],
        transactions="count(DISTINCT sales_sk)",
        days="bit_or(shiftleft(1L, day(sale_date)))",
        revenue="sum(total_amount)",
        units="sum(quantity)",
    )
    kpis = aggregate(
        customer_totals,
        ["store_sk", *MONTH_KEY],
        total_transactions="sum(transactions)",
        distinct_customers="count(customer_sk)",
        active_days="CAST(bit_count(bit_or(days)) AS BIGINT)",
        total_revenue=f"CAST(sum(revenue) AS {MONEY_SUM})",
        total_units_sold="sum(units)",
        avg_order_value=rounded_ratio("sum(revenue)", "sum(transactions)"),
    )
    return with_descending_rank(kpis, "total_revenue", "revenue_rank", MONTH_KEY)


def compute_canonical_monthly_kpis(
    fact: DataFrame, store_mapping: DataFrame, store_dim: DataFrame
) -> DataFrame:
    """Run `compute_monthly_store_kpis` per canonical store, merging address variants and joining the store location."""
    lines = materialize(
        filter_not_null(fact, "sale_date").join(store_mapping, "store_sk")
    )
    join_keys = ["canonical_store_id", *MONTH_KEY]
    kpis = compute_monthly_store_kpis(
        lines.withColumn("store_sk", lines.canonical_store_id)
    )
    kpis = kpis.withColumnRenamed("store_sk", "canonical_store_id")
    return (
        kpis.join(
            aggregate(lines, join_keys, spelling_count="count(DISTINCT store_sk)"),
            join_keys,
        )
        .join(
            store_dim.selectExpr("store_id AS canonical_store_id", "store_location"),
            "canonical_store_id",
        )
        .select(
            "canonical_store_id",
            "store_location",
            *MONTH_KEY,
            "spelling_count",
            *kpis.drop(*join_keys).columns,
        )
    )


def compute_rolling_revenue(fact: DataFrame) -> DataFrame:
    """Compute each store's revenue per trading day, with trailing 7-day, 28-day and year-to-date totals."""

    def trailing_window(days: int) -> str:
        return f"PARTITION BY store_sk ORDER BY unix_date(sale_date) RANGE {days - 1} PRECEDING"

    windows = {
        "revenue_7d": trailing_window(7),
        "revenue_28d": trailing_window(28),
        "revenue_ytd": "PARTITION BY store_sk, year(sale_date) ORDER BY sale_date",
    }
    group_keys = ["store_sk", "sale_date"]
    daily_revenue = aggregate(
        filter_not_null(fact, *group_keys),
        group_keys,
        revenue="coalesce(sum(total_amount), 0)",
    )
    return daily_revenue.selectExpr(
        "*",
        *(
            f"CAST(sum(revenue) OVER ({window}) AS {MONEY_SUM}) AS {name}"
            for name, window in windows.items()
        ),
    )


def find_store_slow_movers(fact: DataFrame) -> DataFrame:
    """Return each store's bottom-quartile products, flagging those that are also slow movers chain-wide."""
    store_products = materialize(
        aggregate(
            fact,
            ["store_sk", "product_sk"],
            **SALES_AGGREGATES,
            last_sold_date="max(sale_date)",
        )
    )
    chain_totals = aggregate(
        store_products,
        ["product_sk"],
        **{name: f"sum({name})" for name in SALES_AGGREGATES},
    )
    return (
        with_quartiles(
            filter_not_null(store_products, "store_sk", "product_sk"), ["store_sk"]
        )
        .filter(SLOW_MOVER_CONDITION)
        .join(
            with_quartiles(chain_totals).selectExpr(
                "product_sk", f"{SLOW_MOVER_CONDITION} AS slow_in_chain"
            ),
            "product_sk",
        )
        .select(*store_products.columns, "slow_in_chain")
    )
