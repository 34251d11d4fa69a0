"""Jobs that build the full warehouse, using a scratch warehouse if `warehouse` is not given."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.models.definitions import (
    DIM_PRODUCTS,
    HISTORY_END,
    MART_SALES_KPIS,
    register_source,
)
from tillhouse.plans.build import Outcome, build, build_report
from tillhouse.sources.loading import load_export, load_uploads
from tillhouse.sources.tables import read_uploads, table_path
from tillhouse.storage.warehouse import Warehouse


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Build all eleven models from the raw sale lines, and report each model's row count and control total."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build(register_source(warehouse, data_dir), warehouse, run_time, as_of)
    return build_report(warehouse)


def build_warehouse_resume(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Simulate a restart: stop a build before the fact table, resume it, and report which tables were reused."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = register_source(warehouse, data_dir)
    build(source, warehouse, run_time, as_of, stop_after=DIM_PRODUCTS.name)
    outcomes = build(source, warehouse, as_of=as_of)
    is_reused = col("model").isin(
        [name for name, outcome in outcomes.items() if outcome is Outcome.REUSED]
    )
    return build_report(warehouse).withColumn(
        "reused", when(col("stored_as") == "table", is_reused)
    )


def csv_to_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Load the CSV uploads, build the warehouse from them, and return its monthly KPIs."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_result = load_uploads(
        read_uploads(spark, data_dir), warehouse.schema, location=warehouse.location
    )
    build(load_result.table, warehouse, run_time, as_of)
    return warehouse.table(MART_SALES_KPIS.name).drop(*MART_SALES_KPIS.stamps)


def parquet_to_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Load the Parquet export, build the warehouse from it, and report each model's row count and control total."""
    warehouse = warehouse or Warehouse.scratch(spark)
    export_path = table_path(data_dir, "transactions_export")
    load_result = load_export(
        spark, export_path, warehouse.schema, location=warehouse.location
    )
    build(load_result.table, warehouse, run_time, as_of)
    return build_report(warehouse)
