"""Year-over-year growth reports: same-store sales and a price/volume/assortment revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import MONEY_SUM, growth_percent, rounded_ratio
from tillhouse.models.kpis import MONTH_KEY
from tillhouse.operators.frames import aggregate, filter_not_null, filter_by_keys
from tillhouse.storage.scratch import materialize

SAME_STORE_COLUMNS = ("store_sk", *MONTH_KEY, "sale_date", "total_amount")
BRIDGE_COLUMNS = (
    "product_category",
    "product_id",
    "sale_year",
    "quantity",
    "total_amount",
)

_LINE_TYPE_EXPR = """CASE WHEN quantity < 0 THEN 'return'
                        WHEN quantity > 0 AND product_id IS NOT NULL AND total_amount IS NOT NULL THEN 'article'
                        ELSE 'unattributed' END"""


def compute_same_store_growth(fact: DataFrame, store_mapping: DataFrame) -> DataFrame:
    """Compute monthly revenue across all canonical stores, and year-over-year growth for comparable stores.

    A store is comparable if it was active in both the month and the same month a year earlier. Active means it has
    sales in each third of the month: days 1-10, 11-20 and 21 onward. This avoids comparing a full month with a
    partial one caused by an opening, a closure or test sales.
    """
    thirds_bitmask = "bit_or(shiftleft(1, least(int((day(sale_date) - 1) div 10), 2)))"
    dated_sales = filter_not_null(fact, "sale_date")
    variant_months = aggregate(
        dated_sales,
        ["store_sk", *MONTH_KEY],
        thirds=thirds_bitmask,
        takings="sum(total_amount)",
    )
    store_months = aggregate(
        variant_months.join(store_mapping, "store_sk"),
        ["canonical_store_id", *MONTH_KEY],
        traded="bit_count(bit_or(thirds)) = 3",
        takings="coalesce(sum(takings), 0)",
    )
    same_month_window = "PARTITION BY canonical_store_id, sale_month ORDER BY sale_year"
    prior_year_window = f"{same_month_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    prior_revenue = f"IF(traded, max(IF(traded, takings, NULL)) OVER ({prior_year_window}), NULL) AS previous_takings"
    monthly_totals = aggregate(
        store_months.selectExpr("*", prior_revenue),
        MONTH_KEY,
        trading_stores="count_if(traded)",
        revenue=f"CAST(sum(takings) AS {MONEY_SUM})",
        comparable_stores="count(previous_takings)",
        comparable_revenue=f"CAST(sum(takings) FILTER (WHERE previous_takings IS NOT NULL) AS {MONEY_SUM})",
        previous_year_revenue=f"CAST(sum(previous_takings) AS {MONEY_SUM})",
    )
    return monthly_totals.selectExpr(
        "*",
        f"{growth_percent('comparable_revenue', 'previous_year_revenue')} AS growth_percent",
    )


def decompose_revenue_change(sales: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into six effects that sum exactly to that change.

    Only years with sales are reported. For a product sold in both years, `volume_effect` is the change in units valued
    at the prior year's revenue per unit. The remainder is `price_effect`, which therefore includes discounts. Other
    products count as new or dropped. Returns have a separate effect, as do lines without a product or quantity. A
    category present in only one of the two years has 0 revenue in the other, and null is treated as its own category.
    """
    lines = filter_not_null(sales, "sale_year").selectExpr(
        "*",
        f"{_LINE_TYPE_EXPR} AS kind",
        "IF(kind = 'article', product_id, NULL) AS article",
    )
    group_keys = ["product_category", "kind", "article"]
    totals_expr = (
        "struct(sum(quantity) AS units, coalesce(sum(total_amount), 0) AS takings)"
    )
    yearly_totals = materialize(
        aggregate(lines, [*group_keys, "sale_year"], totals=totals_expr)
    )
    # Emit each year's totals twice: as the current year, and as the baseline for the following year.
    stacked_totals = yearly_totals.selectExpr(
        *group_keys,
        "stack(2, sale_year, totals, NULL, sale_year + 1, NULL, totals) AS (sale_year, now, past)",
    )
    volume_expr = rounded_ratio(
        "(sum(now.units) - sum(past.units)) * sum(past.takings)", "sum(past.units)"
    )
    changes = aggregate(
        stacked_totals,
        [*group_keys, "sale_year"],
        takings="sum(now.takings)",
        past_takings="sum(past.takings)",
        change="coalesce(sum(now.takings), 0) - coalesce(sum(past.takings), 0)",
        volume=f"IF(kind = 'article', {volume_expr}, NULL)",
    )
    metrics = {
        "previous_revenue": "sum(past_takings)",
        "volume_effect": "sum(volume)",
        "price_effect": "sum(change - volume)",
        "new_articles": "sum(change) FILTER (WHERE kind = 'article' AND past_takings IS NULL)",
        "dropped_articles": "sum(change) FILTER (WHERE kind = 'article' AND takings IS NULL)",
        "returns_effect": "sum(change) FILTER (WHERE kind = 'return')",
        "unattributed_effect": "sum(change) FILTER (WHERE kind = 'unattributed')",
        "revenue": "sum(takings)",
    }
    agg_exprs = {
        name: f"CAST(coalesce({expr}, 0) AS {MONEY_SUM})"
        for name, expr in metrics.items()
    }
    return filter_by_keys(
        aggregate(changes, ["product_category", "sale_year"], **agg_exprs),
        yearly_totals.select("sale_year"),
    )
