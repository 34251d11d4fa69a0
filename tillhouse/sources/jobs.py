"""Jobs that validate and load point-of-sale exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import uploads
from tillhouse.sources.loading import RAW_TABLE, load_export, load_uploads
from tillhouse.sources.tables import read_uploads, table_path
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def ingest_parquet(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = RAW_TABLE,
) -> DataFrame:
    """Overwrite the raw table with the Parquet export, using normalized column names."""
    warehouse = warehouse or Warehouse.scratch(spark)
    export_path = table_path(data_dir, "transactions_export")
    return load_export(
        spark, export_path, warehouse.schema, table, warehouse.location
    ).rows


def ingest_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    table: str = RAW_TABLE,
) -> DataFrame:
    """Overwrite the raw table with the records from all valid CSV uploads."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return load_uploads(
        read_uploads(spark, data_dir), warehouse.schema, table, warehouse.location
    ).rows


def ingest_file_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate each CSV upload and quarantine invalid ones in the `rejected_uploads` table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    validation_results = materialize(
        uploads.validate_uploads(read_uploads(spark, data_dir))
    )
    warehouse.replace_table(
        "rejected_uploads", uploads.rejected_uploads(validation_results)
    )
    return validation_results.drop("rejected_content")


def ingest_normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the normalized column name for each upload's header fields, and flag name collisions."""
    return uploads.extract_header_names(read_uploads(spark, data_dir))


def ingest_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types, to show where dirty values turn numeric columns into strings."""
    return uploads.infer_column_types(read_uploads(spark, data_dir))
