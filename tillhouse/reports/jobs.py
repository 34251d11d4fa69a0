"""Reporting jobs that run on the raw sale lines in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import as_utc
from tillhouse.models.definitions import HISTORY_END
from tillhouse.models.dimensions import store_state_expr
from tillhouse.models.readers import read_sales, read_stores
from tillhouse.models.slow_movers import QUARTILE_COLUMNS
from tillhouse.quality.repairs import build_canonical_store_mapping
from tillhouse.reports import customers, growth, products, stores, trade
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def state_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and customers by state and category, with subtotals for each and a grand total."""
    state_expr = f"{store_state_expr('store_location')} AS state_code"
    return trade.compute_state_category_totals(
        read_sales(spark, data_dir, state_expr, *trade.ROLLUP_COLUMNS)
    )


def weekly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's weekly revenue with the previous week and the same week a year earlier."""
    return trade.compute_weekly_trend(read_sales(spark, data_dir, *trade.TREND_COLUMNS))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue and transactions by payment method."""
    return trade.compute_payment_shares(
        read_sales(spark, data_dir, *trade.PAYMENT_COLUMNS)
    )


def approx_basket_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value per month."""
    return trade.estimate_basket_value_quantiles(
        read_sales(spark, data_dir, *trade.BASKET_VALUE_COLUMNS)
    )


def like_for_like_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly year-over-year growth for stores active in both periods, excluding new openings."""
    store_mapping = build_canonical_store_mapping(read_stores(spark, data_dir))
    return growth.compute_same_store_growth(
        read_sales(spark, data_dir, *growth.SAME_STORE_COLUMNS), store_mapping
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, price, assortment, returns and unattributed effects."""
    return growth.decompose_revenue_change(
        read_sales(spark, data_dir, *growth.BRIDGE_COLUMNS)
    )


def store_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs and revenue rank for each store."""
    return stores.compute_monthly_store_kpis(
        read_sales(spark, data_dir, *stores.MONTHLY_COLUMNS)
    )


def canonical_store_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs and revenue rank for each store, merging spelling variants of the same address."""
    store_dim = materialize(read_stores(spark, data_dir))
    sales = read_sales(spark, data_dir, *stores.MONTHLY_COLUMNS)
    return stores.compute_canonical_monthly_kpis(
        sales, build_canonical_store_mapping(store_dim), store_dim
    )


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily revenue with trailing 7-day, 28-day and year-to-date totals."""
    return stores.compute_rolling_revenue(
        read_sales(spark, data_dir, *stores.ROLLING_COLUMNS)
    )


def store_slow_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each store's slow movers and flag those that are also slow chain-wide."""
    return stores.find_store_slow_movers(
        read_sales(spark, data_dir, *stores.SLOW_MOVER_COLUMNS)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return products.assign_abc_classes(
        read_sales(spark, data_dir, *products.ABC_COLUMNS)
    )


def approx_slow_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag slow movers using approximate quartile cutoffs, for assortments too large to rank exactly."""
    return products.estimate_slow_movers(read_sales(spark, data_dir, *QUARTILE_COLUMNS))


def product_price_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each product's SCD Type 2 price history, which links the separate product keys created by price changes."""
    periods = products.build_price_periods(
        read_sales(spark, data_dir, *products.PRICE_COLUMNS)
    )
    return (warehouse or Warehouse.scratch(spark)).replace_table(
        "product_price_history", periods
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        read_sales(spark, data_dir, *customers.SPEND_COLUMNS), as_utc(as_of).date()
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into cohorts by first purchase month and compute each cohort's monthly retention."""
    return customers.compute_cohort_activity(
        read_sales(spark, data_dir, *customers.SPEND_COLUMNS)
    )


def daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 90-day active customer count, with new and returning customers per day."""
    return customers.compute_daily_activity(
        read_sales(spark, data_dir, *customers.VISIT_COLUMNS)
    )


def customer_segment_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the history of each customer's top category as validity periods."""
    sales = read_sales(spark, data_dir, *customers.CATEGORY_COLUMNS, "total_amount")
    periods = customers.build_top_category_periods(sales)
    return (warehouse or Warehouse.scratch(spark)).replace_table(
        "customer_segment_history", periods
    )


def approx_customer_counts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a customer sketch per month and category to `customer_sketches`, and estimate all subtotals from it."""
    sketches = customers.customer_sketches(
        read_sales(spark, data_dir, *customers.CATEGORY_COLUMNS)
    )
    stored_sketches = (warehouse or Warehouse.scratch(spark)).replace_table(
        "customer_sketches", sketches
    )
    return customers.estimate_distinct_customers(stored_sketches)
