"""Sales KPIs by day, category and month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import MONEY_SUM, rounded_ratio
from tillhouse.operators.distinct import expand_for_distinct_count
from tillhouse.operators.frames import aggregate, pack_keys, with_group_totals
from tillhouse.storage.scratch import materialize

SUMMED_COLUMNS = ("total_amount", "discount_percent", "quantity")
COLUMNS = ("sales_sk", "sale_date", "product_category", "unit_price", *SUMMED_COLUMNS)
DAY_CATEGORY_KEY = ("sale_date", "product_category")
MONTH_KEY = ("sale_year", "sale_month")
MONTH_KEY_EXPRS = ("year(sale_date) AS sale_year", "month(sale_date) AS sale_month")
RANK_COLUMNS = (*MONTH_KEY, "product_category", "unit_price", "total_amount")

# Rows with a null price match no product, so they are reported under the null category.
PRODUCT_CATEGORY_EXPR = "IF(unit_price IS NULL, NULL, product_category)"

_MONTH_WINDOW = "PARTITION BY sale_year, sale_month"
_CATEGORY_RANK = (
    f"rank() OVER ({_MONTH_WINDOW} ORDER BY category_revenue DESC NULLS FIRST)"
)

# Roll up category rows into monthly totals. `days` is a bitmask of the days of the month with sales.
_MONTH_TOTALS = {
    "month_days": "bit_or(days)",
    "month_transactions": "sum(transactions)",
    "month_revenue": "sum(category_revenue)",
    "month_discount": "sum(discount)",
    "month_units": "sum(units)",
}


def with_product_category(fact: DataFrame) -> DataFrame:
    """Set `product_category` to null where `unit_price` is null, using `PRODUCT_CATEGORY_EXPR`."""
    return fact.withColumn("product_category", expr(PRODUCT_CATEGORY_EXPR))


def daily_categories(fact: DataFrame) -> DataFrame:
    """Aggregate transactions, revenue, discount, units and average price by day and category."""
    lines = pack_keys(with_product_category(fact), "sales_sk")
    daily_totals = aggregate(
        expand_for_distinct_count(
            lines, DAY_CATEGORY_KEY, "sales_sk", [*SUMMED_COLUMNS, "unit_price"]
        ),
        DAY_CATEGORY_KEY,
        total_transactions="count(DISTINCT sales_sk)",
        total_revenue="sum(total_amount)",
        total_discount_percent="sum(discount_percent)",
        total_quantity="sum(quantity)",
        avg_unit_price="double(sum(unit_price)) / nullif(count(unit_price), 0)",
    )
    return daily_totals.selectExpr(
        "sale_date",
        *MONTH_KEY_EXPRS,
        "weekofyear(sale_date) AS sale_week",
        "* EXCEPT (sale_date)",
    )


def _aggregate_monthly_categories(
    daily_totals: DataFrame, money_type: str
) -> DataFrame:
    return aggregate(
        daily_totals,
        [*map(expr, MONTH_KEY_EXPRS), "product_category"],
        days="bit_or(shiftleft(1L, day(sale_date)))",
        transactions="sum(total_transactions)",
        category_revenue=f"CAST(sum(total_revenue) AS {money_type})",
        discount="sum(total_discount_percent)",
        units="sum(total_quantity)",
    )


def _monthly_kpi_exprs(money_type: str) -> list[str]:
    return [
        *MONTH_KEY,
        "CAST(coalesce(bit_count(month_days), 0) AS BIGINT) AS active_days",
        "month_transactions AS total_transactions",
        f"CAST(month_revenue AS {money_type}) AS total_revenue",
        f"{rounded_ratio('month_revenue', 'month_transactions', as_type=money_type)} AS avg_order_value",
        f"{rounded_ratio('month_discount', 'month_transactions', as_type=money_type)} AS avg_discount_percent",
        "month_units AS total_units_sold",
    ]


def compute_monthly_totals(daily_totals: DataFrame) -> DataFrame:
    """Roll up `daily_categories` to one row of KPIs per month. Both averages are per transaction, not per line."""
    monthly_totals = aggregate(
        _aggregate_monthly_categories(daily_totals, MONEY_SUM),
        MONTH_KEY,
        **_MONTH_TOTALS,
    )
    return monthly_totals.selectExpr(*_monthly_kpi_exprs(MONEY_SUM))


def rank_categories(fact: DataFrame) -> DataFrame:
    """Rank categories by revenue within each month. Ties share a rank, and null revenue ranks first."""
    revenues = aggregate(
        with_product_category(fact),
        [*MONTH_KEY, "product_category"],
        category_revenue="sum(total_amount)",
    )
    return revenues.selectExpr("*", f"{_CATEGORY_RANK} AS category_rank")


def get_top_categories(category_ranks: DataFrame) -> DataFrame:
    """Return each month's top-ranked categories from the output of `rank_categories`."""
    return category_ranks.filter("category_rank = 1").selectExpr(
        *MONTH_KEY,
        "product_category AS top_category",
        "category_revenue AS top_category_revenue",
    )


def compute_monthly_kpis(
    daily_totals: DataFrame, money_type: str = MONEY_SUM
) -> DataFrame:
    """Return the KPIs of `compute_monthly_totals` with each month's top category. Ties produce one row per category.

    Sales with a null date are grouped into one row with a null month and top category.
    """
    categories = _aggregate_monthly_categories(daily_totals, money_type).selectExpr(
        "*",
        *(
            f"{agg_expr} OVER ({_MONTH_WINDOW}) AS {name}"
            for name, agg_expr in _MONTH_TOTALS.items()
        ),
        f"{_CATEGORY_RANK} AS category_rank",
        f"row_number() OVER ({_MONTH_WINDOW} ORDER BY category_revenue DESC NULLS FIRST) AS row_in_month",
    )
    return categories.filter(
        "IF(sale_year IS NULL, row_in_month, category_rank) = 1"
    ).selectExpr(
        *_monthly_kpi_exprs(money_type),
        "IF(sale_year IS NULL, NULL, product_category) AS top_category",
        "IF(sale_year IS NULL, NULL, category_revenue) AS top_category_revenue",
    )


def build_sales_kpis(
    fact: DataFrame,
    persist_daily_totals: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the monthly KPI mart. `persist_daily_totals` can store the intermediate `daily_categories` output."""
    daily_totals = daily_categories(fact)
    return compute_monthly_kpis(
        persist_daily_totals(daily_totals) if persist_daily_totals else daily_totals
    )


def build_sales_kpis_with_fanout(sales: DataFrame) -> DataFrame:
    """Build the KPI mart with the fan-out of a self-join on `location`. Rows with a null location count once.

    Fan-out inflates sums but not distinct counts. Rows are pre-aggregated by day, category and location before being
    multiplied by the fan-out factor.
    """
    lines = materialize(with_product_category(sales))
    sum_exprs = {name: f"sum({name})" for name in SUMMED_COLUMNS}
    location_totals = materialize(
        aggregate(lines, [*DAY_CATEGORY_KEY, "location"], lines="count(*)", **sum_exprs)
    )
    fanout_expr = "CAST(IF(location IS NULL, 1, sum(lines)) AS DECIMAL(19,0))"
    weighted_totals = with_group_totals(
        location_totals, ["location"], copies=fanout_expr
    ).selectExpr(
        *DAY_CATEGORY_KEY,
        "total_amount * copies AS total_revenue",
        "discount_percent * copies AS total_discount_percent",
        "quantity * copies AS total_quantity",
    )
    transaction_counts = aggregate(
        lines, DAY_CATEGORY_KEY, total_transactions="count(DISTINCT sales_sk)"
    )
    return compute_monthly_kpis(
        weighted_totals.unionByName(transaction_counts, allowMissingColumns=True),
        money_type="DECIMAL(38,2)",
    )
