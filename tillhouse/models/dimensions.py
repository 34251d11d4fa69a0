"""The customer, product and store dimensions, built from cleaned sales."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.keys import customer_key, product_key, store_key
from tillhouse.functions.numbers import MONEY, rounded_ratio
from tillhouse.functions.text import (
    state_code,
    extract_street_address,
    extract_zip_code,
)
from tillhouse.functions.times import as_utc, timestamp_literal
from tillhouse.operators.frames import aggregate, filter_not_null

ACTIVITY_WINDOW = timedelta(days=90)
UNASSIGNED_SEGMENT = "TBD"

STORE_COLUMNS = ("store_location", "sale_date")
CUSTOMER_COLUMNS = ("customer_id", "transaction_timestamp")
PRODUCT_NATURAL_KEY = ("product_category", "unit_price")
PRODUCT_COLUMNS = (*PRODUCT_NATURAL_KEY, "product_id", "discount_percent")

DISCOUNT_AGGREGATES = {
    "discount_sum": "sum(discount_percent)",
    "discount_count": "count(discount_percent)",
}
PRODUCT_ATTRIBUTES = (
    "sample_raw_product_id",
    *PRODUCT_NATURAL_KEY,
    f"{rounded_ratio('discount_sum', 'discount_count', as_type=MONEY)} AS avg_discount_percent",
)

PARSED_STORE_COLUMNS = (
    f"{store_key('store_location')} AS store_id",
    "store_location AS raw_store_location",
    f"{extract_street_address('store_location')} AS address",
    f"{state_code('store_location')} AS state_code",
    f"{extract_zip_code('store_location')} AS zipcode",
)


def parse_store_locations(clean: DataFrame) -> DataFrame:
    """Parse each sale's non-null store location into address, state and ZIP code, and add the store ID."""
    return filter_not_null(clean, "store_location").selectExpr(*PARSED_STORE_COLUMNS)


def store_state_expr(location: str) -> str:
    """Return SQL for a location's uppercase state code, matching the store dimension."""
    return f"upper({state_code(f'trim({location})')})"


def build_store_dimension(clean: DataFrame) -> DataFrame:
    """Build one row per store, with its parsed address, sale line count and first and last sale dates."""
    stores = aggregate(
        filter_not_null(clean, "store_location"),
        [expr("trim(store_location) AS store_location")],
        sale_rows="count(*)",
        first_sale_date="min(sale_date)",
        last_sale_date="max(sale_date)",
    )
    return stores.selectExpr(
        f"{store_key('store_location')} AS store_id",
        "store_location",
        f"{extract_street_address('store_location')} AS address",
        f"{store_state_expr('store_location')} AS state_code",
        f"{extract_zip_code('store_location')} AS zipcode",
        "sale_rows",
        "first_sale_date",
        "last_sale_date",
    )


def compute_customer_activity_ranges(clean: DataFrame) -> DataFrame:
    """Return each customer's first and last transaction timestamps. Null customer IDs are grouped into one row."""
    return aggregate(
        clean,
        ["customer_id"],
        first_seen_at="min(transaction_timestamp)",
        last_seen_at="max(transaction_timestamp)",
    )


def is_active(last_seen_at: str, as_of: datetime) -> str:
    """Return a SQL predicate for `last_seen_at > as_of - ACTIVITY_WINDOW`. Null timestamps evaluate to false."""
    return f"({last_seen_at} > {timestamp_literal(as_utc(as_of) - ACTIVITY_WINDOW)}) IS TRUE"


def customer_dimension(clean: DataFrame, as_of: datetime) -> DataFrame:
    """Build one row per customer, with their surrogate key, activity range and active status at `as_of`."""
    return compute_customer_activity_ranges(clean).selectExpr(
        f"{customer_key('customer_id')} AS customer_sk",
        "customer_id",
        "first_seen_at",
        "last_seen_at",
        f"'{UNASSIGNED_SEGMENT}' AS customer_segment",
        f"{is_active('last_seen_at', as_of)} AS is_active",
    )


def aggregate_products(sales: DataFrame) -> DataFrame:
    """Compute each product's minimum raw ID, discount sum and discount count. These aggregates merge losslessly."""
    return aggregate(
        filter_not_null(sales, *PRODUCT_NATURAL_KEY),
        PRODUCT_NATURAL_KEY,
        sample_raw_product_id="min(product_id)",
        **DISCOUNT_AGGREGATES,
    )


def build_product_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per product (uppercase category and unit price) from `keyed_sales`, with its average discount."""
    return aggregate_products(sales).selectExpr(
        f"{product_key(*PRODUCT_NATURAL_KEY)} AS product_sk", *PRODUCT_ATTRIBUTES
    )
