"""Definitions of the eleven warehouse models: dependencies, materialization and auditing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import ClassVar

from pyspark.sql import DataFrame

from tillhouse.functions.times import timestamp_literal
from tillhouse.models import (
    basket_pairs,
    dimensions,
    fact,
    kpis,
    segments,
    slow_movers,
    staging,
    transactions,
)
from tillhouse.sources.tables import read_table, require_sale_line_columns, table_path
from tillhouse.storage.warehouse import Warehouse

# Cutover from the historical load to the incremental feed. Also the default as-of time for customer activity.
HISTORY_END = datetime(2025, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class ModelInputs:
    """Inputs to a model build. `source` names the raw table and can be omitted if only stored models are read."""

    warehouse: Warehouse
    source: str | None = None
    as_of: datetime = HISTORY_END

    def raw(self) -> DataFrame:
        """Read the raw sale lines."""
        return self.warehouse.spark.table(self.source)

    def clean(self) -> DataFrame:
        """Return the staged and cleaned sales, as in the `clean_sales` view."""
        return staging.clean_sales(staging.stage_sales(self.raw()))


@dataclass(frozen=True, kw_only=True, eq=False)
class Model:
    """A named dataset. `stamps` lists its audit columns, and `control_total` is a SQL aggregate for reconciliation."""

    STORED_AS: ClassVar[str]

    name: str
    depends_on: Sequence[str] = ()
    stamps: Sequence[str] = ()
    control_total: str

    def summary(self, rows: DataFrame) -> DataFrame:
        """Return a one-row summary with the model's name, materialization type, row count and control total."""
        return rows.selectExpr(
            f"'{self.name}' AS model",
            f"'{self.STORED_AS}' AS stored_as",
            "count(*) AS row_count",
            f"CAST(coalesce({self.control_total}, 0) AS DECIMAL(38,2)) AS control_total",
        )

    def stamped(self, run_time: datetime | None) -> list[str]:
        """Return SQL expressions that set the audit columns to `run_time`."""
        run_time_expr = timestamp_literal(run_time)
        return [f"{run_time_expr} AS {audit_column}" for audit_column in self.stamps]


@dataclass(frozen=True, kw_only=True, eq=False)
class View(Model):
    """A model that is computed whenever it is read."""

    STORED_AS = "view"

    query: Callable[[ModelInputs], str]

    def publish(self, inputs: ModelInputs, run_time: datetime | None) -> None:
        """Create or replace the view."""
        query = _build_select_query(
            ["*", *self.stamped(run_time)], f"({self.query(inputs)})"
        )
        inputs.warehouse.publish_view(self.name, query)


@dataclass(frozen=True, kw_only=True, eq=False)
class Table(Model):
    """A model that is materialized as a table and fully refreshed on every build.

    `rows` builds its contents from keyed sale lines and an as-of time. `key` is its unique key, if it has one.
    """

    STORED_AS = "table"

    rows: Callable[[DataFrame, datetime], DataFrame]
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def prepare(self, rows: DataFrame, run_time: datetime | None) -> DataFrame:
        """Add audit columns and, for partitioned tables, rebalance and sort to produce well-sized, sorted files."""
        with_audit_columns = rows.selectExpr("*", *self.stamped(run_time))
        if not self.partition_by:
            return with_audit_columns
        return with_audit_columns.hint(
            "rebalance", *self.partition_by
        ).sortWithinPartitions(*self.partition_by, *self.sort_by)

    def store(
        self,
        rows: DataFrame,
        warehouse: Warehouse | None,
        run_time: datetime | None,
        **notes: int,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the stored rows without the audit columns."""
        warehouse = warehouse or Warehouse.scratch(rows.sparkSession)
        stored = warehouse.replace_table(
            self.name, self.prepare(rows, run_time), self.partition_by, **notes
        )
        return stored.drop(*self.stamps)


def register_source(warehouse: Warehouse, data_dir: str) -> str:
    """Register the raw sale lines in the catalog with their declared schema and return the qualified table name."""
    spark = warehouse.spark
    path = table_path(data_dir, "transactions_raw")
    require_sale_line_columns(spark.read.parquet(path))
    warehouse.register(
        "source_sale_lines",
        path,
        read_table(spark, data_dir, "transactions_raw").schema,
    )
    return warehouse.qualified("source_sale_lines")


def _build_select_query(columns: Sequence[str], relation: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {relation}"


STG_SALES = View(
    name="stg_sales",
    query=lambda inputs: _build_select_query(
        staging.staging_exprs(inputs.raw().schema), inputs.source
    ),
    stamps=["_ingested_at"],
    control_total="sum(quantity)",
)
CLEAN_SALES = View(
    name="clean_sales",
    depends_on=["stg_sales"],
    query=lambda inputs: _build_select_query(
        [*staging.CLEAN_COLUMNS, "_ingested_at"],
        inputs.warehouse.qualified("stg_sales"),
    ),
    control_total="sum(total_amount)",
)
CLEAN_STORES = View(
    name="clean_stores",
    depends_on=["clean_sales"],
    query=lambda inputs: _build_select_query(
        dimensions.PARSED_STORE_COLUMNS,
        f"{inputs.warehouse.qualified('clean_sales')} WHERE store_location IS NOT NULL",
    ),
    stamps=["_cleaned_at"],
    control_total="count(state_code)",
)
DIM_CUSTOMERS = Table(
    name="dim_customers",
    depends_on=["clean_sales"],
    rows=dimensions.customer_dimension,
    key=["customer_id"],
    stamps=["ingested_at", "record_created_at"],
    control_total="count_if(is_active)",
)
DIM_PRODUCTS = Table(
    name="dim_products",
    depends_on=["clean_sales"],
    rows=lambda sales, _: dimensions.build_product_dimension(sales),
    key=["product_sk"],
    stamps=["_created_at"],
    control_total="sum(unit_price)",
)
# The fact table derives its own keys. It depends on the dimensions only to preserve referential integrity.
FACT_SALES = Table(
    name="fact_sales",
    depends_on=["clean_sales", "clean_stores", "dim_customers", "dim_products"],
    rows=lambda sales, _: sales.select(*fact.FACT_COLUMNS),
    partition_by=["sale_year", "sale_month"],
    sort_by=["sale_date"],
    stamps=["_fact_ingested_at", "_fact_created_at"],
    control_total="sum(total_amount)",
)
MART_SALES_KPIS = Table(
    name="mart_sales_kpis",
    depends_on=["fact_sales"],
    rows=lambda sales, _: kpis.build_sales_kpis(sales),
    key=[*kpis.MONTH_KEY, "top_category"],
    stamps=["_mart_created_at"],
    control_total="sum(total_revenue)",
)
MART_SLOW_SKUS = Table(
    name="mart_slow_skus",
    depends_on=["fact_sales"],
    rows=lambda sales, _: slow_movers.slow_movers(sales),
    key=["product_sk"],
    stamps=["_mart_created_at"],
    control_total="sum(total_revenue) FILTER (WHERE is_slow_mover)",
)
MART_BASKET_RECOMMENDATIONS = Table(
    name="mart_basket_recommendations",
    depends_on=["fact_sales"],
    rows=lambda sales, _: basket_pairs.build_basket_recommendations(sales),
    key=["product_a", "product_b"],
    stamps=["_generated_at"],
    control_total="sum(cooccurrence_count)",
)
MART_CUSTOMER_SEGMENTS = Table(
    name="mart_customer_segments",
    depends_on=["fact_sales"],
    rows=lambda sales, _: segments.build_customer_segments(sales),
    key=["segment_label"],
    stamps=["_created_at"],
    control_total="sum(total_revenue)",
)
MART_MULTI_ITEM_TXNS = View(
    name="mart_multi_item_txns",
    depends_on=["fact_sales"],
    query=lambda inputs: transactions.MULTI_ITEM_QUERY.format(
        fact=inputs.warehouse.qualified("fact_sales")
    ),
    control_total="sum(multi_item_txns)",
)

MARTS = (
    MART_SALES_KPIS,
    MART_SLOW_SKUS,
    MART_BASKET_RECOMMENDATIONS,
    MART_CUSTOMER_SEGMENTS,
    MART_MULTI_ITEM_TXNS,
)

# Each layer depends only on the layers before it.
LAYERS: Sequence[Sequence[View | Table]] = (
    (STG_SALES,),
    (CLEAN_SALES,),
    (CLEAN_STORES, DIM_CUSTOMERS, DIM_PRODUCTS),
    (FACT_SALES,),
    MARTS,
)
MODELS = tuple(model for layer in LAYERS for model in layer)
