"""Data quality checks on the sales fact table and its keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import MONEY_SUM
from tillhouse.operators.frames import aggregate, pack_keys, unpack_keys
from tillhouse.storage.scratch import materialize

COLLISION_COLUMNS = (
    "sales_sk",
    "customer_sk",
    "transaction_timestamp",
    "product_sk",
    "store_sk",
    "total_amount",
)
MISMATCH_COLUMNS = (
    "sales_sk",
    "store_sk",
    "sale_date",
    "quantity",
    "unit_price",
    "discount_percent",
    "total_amount",
)

AMOUNT_TOLERANCE = "0.05"
NULL_TIMESTAMP_SALT_BUCKETS = 64


def _summarize_key_usage(
    usage: DataFrame,
    model: str,
    key_col: str,
    count_col: str,
    orphans_expr: str = "bigint(NULL)",
) -> DataFrame:
    return usage.filter(f"{count_col} > 0").selectExpr(
        f"'{model}' AS model",
        f"'{key_col}' AS key_column",
        f"coalesce(sum(keys * {count_col}), 0) AS row_count",
        f"coalesce(sum({count_col}) FILTER (WHERE is_null), 0) AS null_rows",
        "coalesce(sum(keys) FILTER (WHERE NOT is_null), 0) AS distinct_keys",
        f"coalesce(sum(keys) FILTER (WHERE NOT is_null AND {count_col} > 1), 0) AS repeated_keys",
        f"coalesce(max({count_col}) FILTER (WHERE NOT is_null), 0) AS max_rows_per_key",
        f"{orphans_expr} AS orphan_rows",
    )


def check_key_integrity(
    fact: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count nulls, duplicates and orphaned fact rows for each key column of the fact table and its dimensions.

    Fact and dimension keys are counted in a single aggregation, so the fact table is scanned once and never joined.
    """
    dimensions = {
        "customer_sk": ("dim_customers", "customer_sk", customers),
        "product_sk": ("dim_products", "product_sk", products),
        "store_sk": ("clean_stores", "store_id", stores),
    }
    all_keys = fact.unpivot(
        [], ["sales_sk", *dimensions], "fact_column", "key"
    ).selectExpr("*", "true AS is_fact")
    for fact_col, (_, dim_col, dim_df) in dimensions.items():
        all_keys = all_keys.union(dim_df.selectExpr(f"'{fact_col}'", dim_col, "false"))
    key_counts = aggregate(
        all_keys,
        ["fact_column", "key"],
        in_fact="count_if(is_fact)",
        in_dimension="count_if(NOT is_fact)",
    )
    group_cols = [
        "fact_column",
        expr("key IS NULL AS is_null"),
        "in_fact",
        "in_dimension",
    ]
    usage = materialize(aggregate(key_counts, group_cols, keys="count(*)"))

    orphans_expr = "coalesce(sum(keys * in_fact) FILTER (WHERE NOT is_null AND in_dimension = 0), 0)"
    checks = [
        _summarize_key_usage(
            usage.filter("fact_column = 'sales_sk'"),
            "fact_sales",
            "sales_sk",
            "in_fact",
        )
    ]
    for fact_col, (model, dim_col, _) in dimensions.items():
        key_usage = usage.filter(f"fact_column = '{fact_col}'")
        checks.append(
            _summarize_key_usage(
                key_usage, "fact_sales", fact_col, "in_fact", orphans_expr
            )
        )
        checks.append(_summarize_key_usage(key_usage, model, dim_col, "in_dimension"))
    return reduce(DataFrame.union, checks)


def find_key_collisions(fact: DataFrame) -> DataFrame:
    """Find sale keys shared by multiple products or stores, since a key encodes only customer, category and time.

    A key with a timestamp covers a single instant, so its products and stores are collected in one step. A key with
    a null timestamp spans the whole history, so it is salted by product and store and the partial counts are summed.
    """
    sale_keys = ["sales_sk", "customer_sk", "transaction_timestamp"]
    stacked = pack_keys(
        fact, "sales_sk", "customer_sk", "product_sk", "store_sk"
    ).selectExpr(
        *sale_keys,
        "stack(2, 1, total_amount, product_sk, NULL, 0, NULL, NULL, store_sk) AS (line, amount, product, store)",
    )
    salt = expr(
        f"IF(transaction_timestamp IS NULL, pmod(hash(product, store), {NULL_TIMESTAMP_SALT_BUCKETS}), NULL) AS lane"
    )
    partial_totals = aggregate(
        stacked,
        [*sale_keys, salt],
        lines="sum(line)",
        products="size(collect_set(product))",
        stores="size(collect_set(store))",
        revenue="sum(amount)",
    )
    sale_totals = aggregate(
        partial_totals.filter("lane IS NOT NULL OR products > 1 OR stores > 1"),
        sale_keys,
        row_count="sum(lines)",
        product_count="sum(products)",
        store_count="sum(stores)",
        total_revenue=f"CAST(sum(revenue) AS {MONEY_SUM})",
    )
    return unpack_keys(
        sale_totals.filter("product_count > 1 OR store_count > 1"),
        "sales_sk",
        "customer_sk",
        like=fact,
    )


def find_total_mismatches(fact: DataFrame) -> DataFrame:
    """Find lines whose total differs from quantity times discounted price by more than `AMOUNT_TOLERANCE`.

    A null discount is treated as zero. Lines with a discount outside 0 to 100 percent are skipped.
    """
    paid_percent = "CAST(100 - coalesce(discount_percent, 0) AS DECIMAL(5,2))"
    expected_amount = (
        f"CAST(round(quantity * unit_price * {paid_percent} * 0.01, 2) AS {MONEY_SUM})"
    )
    return fact.selectExpr(
        *MISMATCH_COLUMNS,
        f"IF(coalesce(discount_percent, 0) BETWEEN 0 AND 100, {expected_amount}, NULL) AS expected_amount",
        f"CAST(total_amount - expected_amount AS {MONEY_SUM}) AS difference",
    ).filter(f"abs(difference) > {AMOUNT_TOLERANCE}")
