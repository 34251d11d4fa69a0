"""Sales staging and cleaning. Both steps keep one row per line item and convert unparseable values to null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, NumericType, StructType

from tillhouse.functions.numbers import (
    finite_or_null,
    plain_number,
    repair_number,
    to_money,
    round_to_int,
)
from tillhouse.functions.text import title_case
from tillhouse.functions.times import parse_pos_timestamp, utc_clock_time, utc_date


def date_part_exprs(timestamp: str) -> list[str]:
    """Build SQL expressions that derive the sale date, time of day, year, month and week from `timestamp`."""
    return [
        f"{utc_date(timestamp)} AS sale_date",
        f"{utc_clock_time(timestamp)} AS sale_time",
        "year(sale_date) AS sale_year",
        "month(sale_date) AS sale_month",
        "weekofyear(sale_date) AS sale_week",
    ]


CLEAN_COLUMNS = (
    "customer_id",
    "product_id",
    "quantity",
    f"{parse_pos_timestamp('transaction_timestamp')} AS parsed_ts",
    *date_part_exprs("parsed_ts"),
    *(
        f"{to_money(column)} AS {column}"
        for column in ("unit_price", "total_amount", "discount_percent")
    ),
    *(
        f"{title_case(column)} AS {column}"
        for column in ("payment_method", "product_category")
    ),
    "store_location",
    "parsed_ts AS transaction_timestamp",
)


def staging_exprs(schema: StructType) -> list[str]:
    """Build the staging expressions for a source schema. String amounts are repaired; numeric amounts skip parsing."""

    def is_numeric(column: str) -> bool:
        return isinstance(schema[column].dataType, NumericType)

    def id_expr(column: str) -> str:
        # ID columns with missing values load as doubles, and `42.0` would hash to a different key than `42`.
        return (
            f"try_cast({column} AS BIGINT)"
            if isinstance(schema[column].dataType, FractionalType)
            else column
        )

    def amount_expr(column: str, percent: bool = False) -> str:
        return (
            finite_or_null(column)
            if is_numeric(column)
            else repair_number(column, percent=percent)
        )

    return [
        f"{id_expr('customerid')} AS customer_id",
        f"{id_expr('productid')} AS product_id",
        f"{round_to_int('quantity' if is_numeric('quantity') else plain_number('quantity'))} AS quantity",
        f"{amount_expr('price')} AS unit_price",
        f"{amount_expr('totalamount')} AS total_amount",
        "string(paymentmethod) AS payment_method",
        "string(productcategory) AS product_category",
        "string(storelocation) AS store_location",
        f"{amount_expr('discountapplied', percent=True)} AS discount_percent",
        "string(transactiondate) AS transaction_timestamp",
    ]


def stage_sales(raw: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Map raw line items to the warehouse column names, with integer quantities and numeric amounts.

    `passthrough_cols` lists additional columns to keep, such as a message ID.
    """
    return raw.selectExpr(*passthrough_cols, *staging_exprs(raw.schema))


def clean_sales(staged: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Clean staged sales: parse timestamps, derive date parts, round amounts to cents and title-case labels."""
    return staged.selectExpr(*passthrough_cols, *CLEAN_COLUMNS)
