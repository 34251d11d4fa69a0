"""The sales fact table: one row per sale line, with its keys, measures and date parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.keys import customer_key, product_key, sale_key, store_key
from tillhouse.functions.text import state_code, upper_label
from tillhouse.models.staging import clean_sales, date_part_exprs, stage_sales
from tillhouse.operators.frames import (
    aggregate,
    evaluate_once,
    filter_not_null,
    pack_keys,
    unpack_keys,
)
from tillhouse.storage.scratch import materialize

_PASSTHROUGH_COLUMNS = (
    "quantity",
    "unit_price",
    "total_amount",
    "discount_percent",
    "sale_date",
    "sale_time",
    "sale_year",
    "sale_month",
    "sale_week",
)
FACT_COLUMNS = (
    "sales_sk",
    "customer_sk",
    "product_sk",
    "store_sk",
    *_PASSTHROUGH_COLUMNS,
    "payment_method",
    "product_category",
    "transaction_timestamp",
)
NATURAL_KEYS = ("customer_id", "product_id", "store_location")

_LINE_KEYS = (
    f"{sale_key('customer_id', 'title_category', 'sale_date', 'sale_time')} AS sales_sk",
    f"{customer_key('customer_id')} AS customer_sk",
    f"{product_key('product_category', 'unit_price')} AS product_sk",
)
# Excludes surrogate keys and date parts, which make up most of the row size and can be derived after a shuffle.
_LINE_VALUES = (
    "customer_id",
    "transaction_timestamp",
    "payment_method",
    "product_category",
    "unit_price",
    "quantity",
    "discount_percent",
    "total_amount",
)


def _normalize_sales_labels(
    raw: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Clean sales and uppercase their labels, retaining `title_category` for deriving the sale key."""
    raw_labels = ["payment_method AS raw_method", "product_category AS raw_category"]
    return clean_sales(
        stage_sales(raw, extra_columns), [*extra_columns, *raw_labels]
    ).selectExpr(
        "* EXCEPT (payment_method, product_category)",
        "product_category AS title_category",
        f"{upper_label('raw_method', 'payment_method')} AS payment_method",
        f"{upper_label('raw_category', 'product_category')} AS product_category",
    )


def keyed_sales(raw: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Stage and clean raw sale lines and add surrogate keys, without a shuffle.

    The result contains `extra_columns`, `FACT_COLUMNS` and `NATURAL_KEYS`.
    """
    keyed = _normalize_sales_labels(raw, extra_columns).selectExpr(
        "*", *_LINE_KEYS, f"{store_key('store_location')} AS store_sk"
    )
    return keyed.selectExpr(*extra_columns, *FACT_COLUMNS, *NATURAL_KEYS)


def partition_keyed_sales_by_month(raw: DataFrame) -> DataFrame:
    """Return `keyed_sales` partitioned by month and sorted by time, with `state_code` instead of `store_location`."""
    partition_columns = ("sale_year", "sale_month")
    lines = _normalize_sales_labels(raw).selectExpr(
        *partition_columns,
        f"unhex({store_key('store_location')}) AS store",
        f"{state_code('store_location')} AS state_code",
        *_LINE_VALUES,
        "title_category",
        "product_id",
    )
    partitioned = lines.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, "transaction_timestamp", "customer_id"
    )
    remaining_date_parts = (
        expr
        for expr in date_part_exprs("transaction_timestamp")
        if not expr.endswith(partition_columns)
    )
    keyed = partitioned.selectExpr("*", *remaining_date_parts).selectExpr(
        "*", *_LINE_KEYS, "lower(hex(store)) AS store_sk"
    )
    return keyed.select(*FACT_COLUMNS, "customer_id", "product_id", "state_code")


def select_sale_columns(
    raw: DataFrame, columns: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select columns or expressions from `keyed_sales`, cleaning each row once regardless of downstream filters."""
    return evaluate_once(keyed_sales(raw, extra_columns).selectExpr(*columns))


def build_sales_fact(raw: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Build fact rows from raw sale lines, with `extra_columns` placed before the fact columns."""
    return keyed_sales(raw, extra_columns).select(*extra_columns, *FACT_COLUMNS)


def location_hash_expr(location: str) -> str:
    """Return SQL that hashes a location for joins and shuffles, as the text can be thousands of characters long."""
    return f"unhex(sha2({location}, 256)) AS location"


def build_sales_fact_by_lookup(
    sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the fact table from `keyed_sales` by looking up surrogate keys in the dimensions. Unmatched keys are null.

    Use this for dimensions curated independently of the sales. For dimensions built from the same sales,
    `build_sales_fact` gives the same result without any joins.
    """
    lookups = [
        (
            stores.selectExpr(
                location_hash_expr("store_location"), "store_id AS store_sk"
            ),
            ["location"],
            "store_sk",
        ),
        (products, ["product_category", "unit_price"], "product_sk"),
        (customers, ["customer_id"], "customer_sk"),
    ]
    lines = pack_keys(sales, "sales_sk").selectExpr(
        *_LINE_VALUES, "sales_sk", location_hash_expr("trim(store_location)")
    )
    for dimension, natural_key, surrogate_key in lookups:
        lines = lines.join(
            materialize(
                pack_keys(dimension.select(*natural_key, surrogate_key), surrogate_key)
            ),
            natural_key,
            "left",
        )
    for source, _, surrogate_key in [*lookups, (sales, [], "sales_sk")]:
        lines = unpack_keys(lines, surrogate_key, like=source)
    return lines.selectExpr("*", *date_part_exprs("transaction_timestamp")).select(
        *FACT_COLUMNS
    )


def apply_product_dimension(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each fact row's product key, category and price with the dimension's values, or null if unmatched."""
    product_columns = ["product_sk", "product_category", "unit_price"]
    product_lookup = products.selectExpr(
        "product_sk", f"struct({', '.join(product_columns)}) AS known"
    )
    passthrough_keys = [
        key for key in ("sales_sk", "customer_sk") if key in fact.columns
    ]
    packable_join_keys = (
        ["product_sk"]
        if dict(fact.dtypes)["product_sk"] == dict(product_lookup.dtypes)["product_sk"]
        else []
    )
    joined = pack_keys(fact, *passthrough_keys, *packable_join_keys).join(
        materialize(pack_keys(product_lookup, *packable_join_keys)),
        "product_sk",
        "left",
    )
    return unpack_keys(joined, *passthrough_keys, like=fact).selectExpr(
        f"* EXCEPT (known, {', '.join(product_columns)})", "known.*"
    )


def build_sales_fact_with_fanout(raw: DataFrame) -> DataFrame:
    """Build fact rows with `copies`, the fan-out factor of a self-join on store location.

    Reports built on such a join count each of a location's n sales n times. `copies` reproduces those reports without
    materializing the n^2 rows. Rows with a null location have one copy.
    """
    locations = filter_not_null(raw, "storelocation").selectExpr(
        location_hash_expr("storelocation")
    )
    location_counts = materialize(aggregate(locations, ["location"], copies="count(*)"))
    lines = keyed_sales(raw).selectExpr(
        *FACT_COLUMNS, location_hash_expr("store_location")
    )
    return lines.join(location_counts, "location", "left").selectExpr(
        *FACT_COLUMNS, "coalesce(copies, 1) AS copies"
    )
