"""Jobs that build a single model or intermediate mart step from the raw sale lines in a data directory.

Jobs that persist a model write to `warehouse`, or to a scratch warehouse if none is given, and set the audit
columns to `run_time`, which defaults to now. They return the model's rows without the audit columns. Marts are
rebuilt from the stored fact table and product dimension when available, without reading the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import as_utc
from tillhouse.models import (
    basket_pairs,
    definitions,
    dimensions,
    fact,
    kpis,
    segments,
    slow_movers,
    staging,
    transactions,
)
from tillhouse.models.definitions import (
    HISTORY_END,
    ModelInputs,
    Table,
    View,
    register_source,
)
from tillhouse.models.readers import (
    read_basket_items,
    read_customers,
    read_products,
    read_sales,
    read_stores,
)
from tillhouse.operators.cooccurrence import symmetrize_pairs
from tillhouse.plans.stored import (
    build_missing_models,
    get_mart_dependencies,
    model_exists,
    rebuild_mart,
)
from tillhouse.sources.exports import read_export
from tillhouse.sources.tables import read_sale_lines, table_path
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def _publish_views(
    views: Sequence[View],
    warehouse: Warehouse,
    data_dir: str,
    run_time: datetime | None,
) -> ModelInputs:
    inputs = ModelInputs(warehouse, register_source(warehouse, data_dir))
    run_time = as_utc(run_time)
    for view in views:
        view.publish(inputs, run_time)
    return inputs


def _materialize_model(
    model: Table,
    sales: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
) -> DataFrame:
    return model.store(model.rows(sales, HISTORY_END), warehouse, run_time)


def _replace_mart(
    mart: Table,
    columns: Sequence[str],
    warehouse: Warehouse,
    data_dir: str,
    run_time: datetime | None,
) -> DataFrame:
    if all(
        model_exists(warehouse, model.name) for model in get_mart_dependencies(mart)
    ):
        return rebuild_mart(warehouse, mart.name, run_time)
    return _materialize_model(
        mart, read_sales(warehouse.spark, data_dir, *columns), warehouse, run_time
    )


def stg_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Stage the raw sale lines, with integer quantities and repaired amounts, and publish them as a view."""
    inputs = _publish_views(
        [definitions.STG_SALES],
        warehouse or Warehouse.scratch(spark),
        data_dir,
        run_time,
    )
    return staging.stage_sales(inputs.raw())


def stg_sales_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the Parquet export, whose amounts are already numeric."""
    return staging.stage_sales(
        read_export(spark, table_path(data_dir, "transactions_export"))
    )


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Cast and standardize the staged sales, and publish them as a view."""
    views = [definitions.STG_SALES, definitions.CLEAN_SALES]
    return _publish_views(
        views, warehouse or Warehouse.scratch(spark), data_dir, run_time
    ).clean()


def clean_stores(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Parse each sale's store location into address, state and ZIP code, and publish the result as a view."""
    views = [definitions.STG_SALES, definitions.CLEAN_SALES, definitions.CLEAN_STORES]
    return dimensions.parse_store_locations(
        _publish_views(
            views, warehouse or Warehouse.scratch(spark), data_dir, run_time
        ).clean()
    )


def dim_stores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the store dimension: one row per store, with its address and first and last sale dates."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.replace_table("dim_stores", read_stores(spark, data_dir))


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Rebuild the customer dimension: first and last purchase, and activity in the 90 days before `as_of`."""
    return definitions.DIM_CUSTOMERS.store(
        read_customers(spark, data_dir, as_of), warehouse, run_time
    )


def dim_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the product dimension: one row per category and price, with its average discount."""
    return definitions.DIM_PRODUCTS.store(
        read_products(spark, data_dir), warehouse, run_time
    )


def fact_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the sales fact table: one row per sale line, with its keys, measures and date parts."""
    return definitions.FACT_SALES.store(
        fact.build_sales_fact(read_sale_lines(spark, data_dir)), warehouse, run_time
    )


def fact_sales_store_grain(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return fact rows by joining sale lines to the stored dimensions, building any missing dimensions first."""
    warehouse = warehouse or Warehouse.scratch(spark)
    dimension_names = ("dim_customers", "dim_products", "dim_stores")
    sales = fact.keyed_sales(read_sale_lines(spark, data_dir))
    if missing_dimensions := {
        name for name in dimension_names if not model_exists(warehouse, name)
    }:
        sales = materialize(sales.drop("customer_sk", "product_sk", "store_sk"))
    for model in (definitions.DIM_CUSTOMERS, definitions.DIM_PRODUCTS):
        if model.name in missing_dimensions:
            _materialize_model(model, sales, warehouse)
    if "dim_stores" in missing_dimensions:
        warehouse.replace_table("dim_stores", dimensions.build_store_dimension(sales))
    return fact.build_sales_fact_by_lookup(
        sales, *map(warehouse.table, dimension_names)
    )


def fact_sales_source_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row with the fan-out factor of a self-join on store location."""
    return fact.build_sales_fact_with_fanout(read_sale_lines(spark, data_dir))


def kpi_daily_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, revenue, discount, units and average price by day and category."""
    return kpis.daily_categories(read_sales(spark, data_dir, *kpis.COLUMNS))


def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row of KPIs per month, without the top category."""
    return kpis.compute_monthly_totals(kpi_daily_category(spark, data_dir))


def kpi_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by revenue within each month, keeping ties."""
    return kpis.rank_categories(read_sales(spark, data_dir, *kpis.RANK_COLUMNS))


def kpi_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue category for each month, including ties."""
    return kpis.get_top_categories(kpi_category_ranks(spark, data_dir))


def mart_sales_kpis(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the KPI mart: monthly transactions, revenue, order value, discount, units and top category."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _replace_mart(
        definitions.MART_SALES_KPIS, kpis.COLUMNS, warehouse, data_dir, run_time
    )


def mart_sales_kpis_source_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs with location join fan-out, to reconcile reports built on the fanned-out fact table."""
    return kpis.build_sales_kpis_with_fanout(
        read_sales(
            spark, data_dir, *kpis.COLUMNS, fact.location_hash_expr("store_location")
        )
    )


def sku_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to exact quartiles by units sold and by revenue."""
    return slow_movers.compute_product_quartiles(
        read_sales(spark, data_dir, *slow_movers.QUARTILE_COLUMNS)
    )


def mart_slow_skus(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the slow-mover mart, which flags products in the bottom quartile by both units and revenue."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _replace_mart(
        definitions.MART_SLOW_SKUS, slow_movers.COLUMNS, warehouse, data_dir, run_time
    )


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and multi-product basket counts and the maximum number of products per basket."""
    return basket_pairs.compute_basket_stats(
        basket_pairs.build_basket_items(
            read_sales(spark, data_dir, *basket_pairs.COLUMNS)
        )
    )


def pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket co-occurrence count and last purchase date for each ordered product pair."""
    return symmetrize_pairs(
        basket_pairs.count_product_pairs(read_basket_items(spark, data_dir)),
        "product_a",
        "product_b",
    )


def mart_basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the product-pair mart: co-occurrence counts, with support as a percentage of all baskets."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _replace_mart(
        definitions.MART_BASKET_RECOMMENDATIONS,
        basket_pairs.COLUMNS,
        warehouse,
        data_dir,
        run_time,
    )


def customer_category_pref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend and share of wallet in every category they bought from."""
    return segments.compute_category_preferences(
        read_sales(spark, data_dir, *segments.COLUMNS)
    )


def customer_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top category by spend."""
    return segments.get_customer_top_categories(
        read_sales(spark, data_dir, *segments.COLUMNS)
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers grouped by their top category."""
    return segments.summarize_segments(read_sales(spark, data_dir, *segments.COLUMNS))


def mart_customer_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the segment mart: customers grouped by top category, with the segments tiered by revenue."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _replace_mart(
        definitions.MART_CUSTOMER_SEGMENTS,
        segments.COLUMNS,
        warehouse,
        data_dir,
        run_time,
    )


def txn_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct products in every transaction."""
    return transactions.count_products_per_transaction(
        read_sales(spark, data_dir, *transactions.COLUMNS)
    )


def mart_multi_item_txns(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Compute each customer's multi-item transaction rate and publish it as a view.

    With a `warehouse`, create a persistent view over its fact table, building that table if it is missing.
    Otherwise, create a session-scoped temporary view.
    """
    mart = definitions.MART_MULTI_ITEM_TXNS
    if warehouse:
        build_missing_models(warehouse, data_dir, [definitions.FACT_SALES], run_time)
        return rebuild_mart(warehouse, mart.name, run_time)
    rates = transactions.compute_multi_item_rates(
        read_sales(spark, data_dir, *transactions.COLUMNS)
    )
    rates.createOrReplaceTempView(mart.name)
    return rates
