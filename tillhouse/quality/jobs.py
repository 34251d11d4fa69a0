"""Jobs that audit a data directory's raw sale lines and the warehouse built from them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import as_utc
from tillhouse.models.definitions import HISTORY_END, MARTS, MODELS
from tillhouse.models.readers import read_sales, read_stores
from tillhouse.plans.stored import build_missing_models
from tillhouse.quality import fact_checks, raw_checks, repairs, till_checks
from tillhouse.sources.tables import read_sale_lines, read_table
from tillhouse.storage.warehouse import Warehouse

# The chain's shared loyalty card, which is scanned for all customers who have none of their own.
SHARED_CARDS = (6_000_000_001,)

log = logging.getLogger(__name__)


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw table: missing values, distinct count, top value frequency and maximum length."""
    return raw_checks.profile_columns(read_sale_lines(spark, data_dir))


def number_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per amount column, how many values each repair step recovered and how many could not be parsed."""
    return raw_checks.audit_repairs(read_table(spark, data_dir, "transactions_raw"))


def raw_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write raw rows with unparseable dates or numbers to `quarantined_sales`, and the rest to `passed_sales`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    raw = read_sale_lines(spark, data_dir)
    validated = raw_checks.with_reject_reasons(raw)
    routed = validated.selectExpr(
        "*", "IF(reasons = '', 'passed_sales', 'quarantined_sales') AS destination"
    )
    quarantined, passed = warehouse.replace_tables(
        {"quarantined_sales": validated.columns, "passed_sales": raw.columns},
        routed,
        "destination",
    )
    log.info(
        "%d rows were quarantined and %d passed.", quarantined.count(), passed.count()
    )
    return quarantined


def repeated_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the deduplicated raw rows to `distinct_sales`, and report the duplicates with their excess revenue."""
    warehouse = warehouse or Warehouse.scratch(spark)
    deduplicated = raw_checks.deduplicate_lines(
        read_table(spark, data_dir, "transactions_raw")
    )
    version_dir = warehouse.write_version("distinct_sales", deduplicated)
    warehouse.show("distinct_sales", version_dir, deduplicated.drop("copies").schema)
    return raw_checks.repeated_lines(
        spark.read.schema(deduplicated.schema).parquet(version_dir)
    )


def warehouse_key_checks(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the stored keys for nulls, duplicates and orphans, building only the models that are missing."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_missing_models(
        warehouse,
        data_dir,
        [model for model in MODELS if model not in MARTS],
        run_time=None,
    )
    model_names = ("fact_sales", "dim_customers", "dim_products", "clean_stores")
    return fact_checks.check_key_integrity(*map(warehouse.table, model_names))


def sales_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sale keys shared by multiple products or stores."""
    return fact_checks.find_key_collisions(
        read_sales(spark, data_dir, *fact_checks.COLLISION_COLUMNS)
    )


def line_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sale lines whose total is inconsistent with their quantity, price and discount."""
    return fact_checks.find_total_mismatches(
        read_sales(spark, data_dir, *fact_checks.MISMATCH_COLUMNS)
    )


def return_origins(
    spark: SparkSession, data_dir: str, shared_cards: Sequence[int] = SHARED_CARDS
) -> DataFrame:
    """Match each return to its original purchase, to find refunds that are unmatched or exceed the price paid."""
    return till_checks.match_returns_to_purchases(
        read_sales(spark, data_dir, *till_checks.RETURN_COLUMNS), shared_cards
    )


def store_trading_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Find periods in which a regularly trading store has no sales, which may indicate missing till files."""
    store_mapping = repairs.build_canonical_store_mapping(read_stores(spark, data_dir))
    return till_checks.find_trading_gaps(
        read_sales(spark, data_dir, *till_checks.GAP_COLUMNS),
        store_mapping,
        as_utc(as_of).date(),
    )


def price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the last known price for sale lines with a null price, so that they can be assigned a product key."""
    return repairs.backfill_prices(read_sales(spark, data_dir, *repairs.PRICE_COLUMNS))


def store_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each store's address, and pick a canonical store id for each group."""
    return repairs.find_duplicate_stores(read_stores(spark, data_dir))
