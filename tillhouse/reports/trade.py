"""Sales breakdowns by state, category, week and payment method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import MONEY_SUM, growth_percent, rounded_ratio
from tillhouse.models import basket_pairs
from tillhouse.models.kpis import MONTH_KEY, MONTH_KEY_EXPRS
from tillhouse.operators.frames import aggregate, filter_not_null, aggregate_cube
from tillhouse.operators.quantiles import estimate_quantiles
from tillhouse.storage.scratch import materialize

ROLLUP_COLUMNS = ("product_category", "customer_sk", "total_amount")
TREND_COLUMNS = ("product_category", "sale_date", "total_amount")
PAYMENT_COLUMNS = (*MONTH_KEY, "payment_method", "sales_sk", "total_amount")
BASKET_VALUE_COLUMNS = (*basket_pairs.COLUMNS, "total_amount")


def compute_state_category_totals(sales: DataFrame) -> DataFrame:
    """Compute line counts, exact distinct customers and revenue by state and category, with subtotals and a grand total.

    `sales` is the fact table enriched with the `state_code` of each line's store.
    """
    customer_totals = aggregate(
        sales,
        ["state_code", "product_category", "customer_sk"],
        lines="count(*)",
        revenue="sum(total_amount)",
    )
    return aggregate_cube(
        customer_totals,
        {"state": "state_code", "category": "product_category"},
        line_count="sum(lines)",
        distinct_customers="count(DISTINCT customer_sk)",
        total_revenue=f"CAST(sum(revenue) AS {MONEY_SUM})",
    )


def compute_weekly_trend(fact: DataFrame) -> DataFrame:
    """Compute each category's revenue per ISO week, alongside its revenue 1 week and 52 weeks earlier."""

    def lagged_revenue_expr(days: int) -> str:
        window_frame = f"RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING"
        return f"max(revenue) OVER (PARTITION BY product_category ORDER BY unix_date(week_start) {window_frame})"

    weekly_revenue = aggregate(
        filter_not_null(fact, "product_category", "sale_date"),
        ["product_category", expr("trunc(sale_date, 'week') AS week_start")],
        revenue="sum(total_amount)",
    )
    return weekly_revenue.selectExpr(
        "product_category",
        "week_start",
        "extract(YEAROFWEEK FROM week_start) AS iso_year",
        "weekofyear(week_start) AS iso_week",
        "revenue",
        f"{lagged_revenue_expr(7)} AS previous_week_revenue",
        f"{lagged_revenue_expr(364)} AS previous_year_revenue",
    ).selectExpr(
        "*", f"{growth_percent('revenue', 'previous_year_revenue')} AS growth_percent"
    )


def compute_payment_shares(fact: DataFrame) -> DataFrame:
    """Compute transactions, revenue and percentage of monthly revenue by month and payment method."""
    method_totals = aggregate(
        filter_not_null(fact, *MONTH_KEY),
        [*MONTH_KEY, "payment_method"],
        total_transactions="count(DISTINCT sales_sk)",
        total_revenue="sum(total_amount)",
    )
    with_month_total = method_totals.selectExpr(
        "*",
        "sum(total_revenue) OVER (PARTITION BY sale_year, sale_month) AS month_revenue",
    )
    share_expr = rounded_ratio("100 * total_revenue", "month_revenue")
    return with_month_total.selectExpr(
        *method_totals.columns, f"{share_expr} AS revenue_share"
    )


def estimate_basket_value_quantiles(fact: DataFrame) -> DataFrame:
    """Count baskets with a non-null value per month, and estimate their median, 90th and 99th percentile values."""
    baskets = aggregate(
        filter_not_null(fact, *BASKET_VALUE_COLUMNS),
        basket_pairs.BASKET_KEY,
        value="sum(total_amount)",
    )
    basket_values = materialize(baskets.selectExpr(*MONTH_KEY_EXPRS, "value"))
    monthly_quantiles = estimate_quantiles(
        basket_values, "value", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, MONTH_KEY
    )
    return monthly_quantiles.withColumnRenamed("value_count", "basket_count")
