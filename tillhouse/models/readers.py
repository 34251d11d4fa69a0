"""Read cleaned, keyed sales directly from a data directory, for jobs that run without a stored warehouse.

Cleaning dominates the cost of these jobs. To run several jobs on the same sales, clean them once with
`prepare_sales` and pass the prepared directory to each job instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import basket_pairs, dimensions
from tillhouse.models.fact import keyed_sales, select_sale_columns
from tillhouse.models.kpis import MONTH_KEY
from tillhouse.sources.tables import read_sale_lines, table_path
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize

PREPARED_TABLE = "keyed_sales"


def prepare_sales(spark: SparkSession, data_dir: str, prepared_dir: str) -> None:
    """Write the `keyed_sales` output for `data_dir` to `prepared_dir`, which must be new or empty.

    A separate directory is required because a copy stored alongside the raw data could silently become stale.
    """
    if files.list_folder(spark, prepared_dir):
        raise FileExistsError(f"{prepared_dir} is not empty.")
    sales = keyed_sales(read_sale_lines(spark, data_dir)).hint("rebalance", *MONTH_KEY)
    sales.write.partitionBy(*MONTH_KEY).parquet(
        table_path(prepared_dir, PREPARED_TABLE)
    )


def read_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Select `keyed_sales` columns or expressions from a raw or prepared directory, reading only required columns."""
    prepared_path = table_path(data_dir, PREPARED_TABLE)
    if files.exists(spark, f"{prepared_path}/_SUCCESS"):
        return spark.read.parquet(prepared_path).selectExpr(*columns)
    return select_sale_columns(read_sale_lines(spark, data_dir), columns)


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the sales in `data_dir`."""
    return dimensions.build_product_dimension(
        read_sales(spark, data_dir, *dimensions.PRODUCT_COLUMNS)
    )


def read_customers(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Build the customer dimension from the sales in `data_dir`, evaluating activity at `as_of`."""
    return dimensions.customer_dimension(
        read_sales(spark, data_dir, *dimensions.CUSTOMER_COLUMNS), as_of
    )


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from the sales in `data_dir`."""
    return dimensions.build_store_dimension(
        read_sales(spark, data_dir, *dimensions.STORE_COLUMNS)
    )


def read_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build basket items from the sales in `data_dir` and materialize them for jobs that scan them repeatedly."""
    return materialize(
        basket_pairs.build_basket_items(
            read_sales(spark, data_dir, *basket_pairs.COLUMNS)
        )
    )
