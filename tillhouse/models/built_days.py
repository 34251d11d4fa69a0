"""Daily aggregates persisted during a KPI mart build, so its first update need not recount all transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.storage import files
from tillhouse.storage.warehouse import Warehouse

_TABLE_NAME = "built_sale_days"


def keep(warehouse: Warehouse, fact_folder: str, daily_totals: DataFrame) -> DataFrame:
    """Persist the `daily_categories` output for the fact table in `fact_folder` and return the stored rows."""
    folder = warehouse.write_version(_TABLE_NAME, daily_totals)
    files.append_record(
        warehouse.spark,
        warehouse.folder(_TABLE_NAME),
        {"fact_folder": fact_folder, "folder": folder},
    )
    return warehouse.spark.read.schema(daily_totals.schema).parquet(folder)


def find(warehouse: Warehouse, fact_folder: str) -> DataFrame | None:
    """Return the latest persisted daily aggregates if they were built from `fact_folder`, otherwise None.

    Fact files are immutable, so a matching folder means the aggregates are still valid.
    """
    record = files.read_latest_record(warehouse.spark, warehouse.folder(_TABLE_NAME))
    return (
        warehouse.spark.read.parquet(record["folder"])
        if record and record["fact_folder"] == fact_folder
        else None
    )
