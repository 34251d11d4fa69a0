"""Slow movers: products in the bottom quartile by both units sold and revenue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.keys import product_key
from tillhouse.functions.numbers import MONEY, rounded_ratio
from tillhouse.operators.distinct import expand_for_distinct_count
from tillhouse.operators.frames import aggregate, pack_keys
from tillhouse.operators.ranking import with_ntiles

QUARTILE_COLUMNS = ("product_sk", "quantity", "total_amount")
FLAG_COLUMNS = (*QUARTILE_COLUMNS, "sale_date")
COLUMNS = (
    *FLAG_COLUMNS,
    "product_category",
    "unit_price",
    "discount_percent",
    "customer_sk",
)

SALES_AGGREGATES = {
    "total_quantity_sold": "sum(quantity)",
    "total_revenue": "sum(total_amount)",
}
SLOW_MOVER_CONDITION = "greatest(quantity_quartile, revenue_quartile) = 1"


def with_quartiles(products: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add each product's exact quartile for each of the `SALES_AGGREGATES`, optionally partitioned by `group_cols`."""
    quartile_cols = {
        "quantity_quartile": "total_quantity_sold",
        "revenue_quartile": "total_revenue",
    }
    return with_ntiles(products, 4, quartile_cols, "product_sk", group_cols)


def compute_product_quartiles(fact: DataFrame) -> DataFrame:
    """Compute units sold, revenue and their quartiles per product. A null `product_sk` is ranked as its own product."""
    return with_quartiles(aggregate(fact, ["product_sk"], **SALES_AGGREGATES))


def _with_slow_mover_flag(products: DataFrame) -> DataFrame:
    return with_quartiles(products).selectExpr(
        *products.columns, f"{SLOW_MOVER_CONDITION} AS is_slow_mover"
    )


def flag_slow_movers(fact: DataFrame) -> DataFrame:
    """Compute a subset of the `slow_movers` columns: each product's sales totals, last sale date and slow-mover flag."""
    return _with_slow_mover_flag(
        aggregate(
            fact, ["product_sk"], **SALES_AGGREGATES, last_sold_date="max(sale_date)"
        )
    )


def slow_movers(fact: DataFrame) -> DataFrame:
    """Build the slow-mover mart with sales metrics and a slow-mover flag for every product.

    All product dimension attributes can be derived from the fact table, so no join is needed.
    """
    line_items = fact.selectExpr(
        "* EXCEPT (product_category, unit_price, discount_percent)",
        *(
            f"IF(product_sk IS NULL, NULL, {column}) AS {column}"
            for column in ("product_category", "unit_price", "discount_percent")
        ),
    )
    # Reduce shuffle size by omitting keys that can be recomputed from the category and price.
    derived_key = f"try_cast({product_key('product_category', 'unit_price')} AS {dict(fact.dtypes)['product_sk']})"
    line_items = line_items.selectExpr(
        "*",
        f"product_sk <=> {derived_key} AS is_derived",
        "IF(is_derived, NULL, product_sk) AS own",
    )
    group_cols = ["is_derived", "own", "product_category", "unit_price"]
    measure_cols = ["discount_percent", "quantity", "total_amount", "sale_date"]
    products = aggregate(
        expand_for_distinct_count(
            pack_keys(line_items, "customer_sk"),
            group_cols,
            "customer_sk",
            measure_cols,
        ),
        group_cols,
        avg_discount_percent=rounded_ratio(
            "sum(discount_percent)", "count(discount_percent)", as_type=MONEY
        ),
        distinct_customers="count(DISTINCT customer_sk)",
        **SALES_AGGREGATES,
        last_sold_date="max(sale_date)",
    )
    return _with_slow_mover_flag(
        products.selectExpr(
            f"IF(is_derived, {derived_key}, own) AS product_sk",
            "* EXCEPT (is_derived, own)",
        )
    )


def build_slow_movers_with_dimension(
    fact: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Build `slow_movers` using average discounts from a stored product dimension, which may lag the fact table."""
    mart = slow_movers(fact)
    discounts = product_dim.select("product_sk", "avg_discount_percent")
    return (
        mart.drop("avg_discount_percent")
        .join(discounts, "product_sk", "left")
        .select(*mart.columns)
    )
