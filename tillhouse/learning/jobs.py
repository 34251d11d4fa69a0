"""Machine learning jobs that run on the raw sale lines in a data directory."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import as_utc
from tillhouse.learning import (
    churn,
    demand,
    embeddings,
    segments,
    tastes,
    unusual_sales,
)
from tillhouse.models.definitions import DIM_CUSTOMERS, HISTORY_END
from tillhouse.models.readers import (
    read_basket_items,
    read_customers,
    read_products,
    read_sales,
)
from tillhouse.reports.customers import SPEND_COLUMNS, compute_rfm_metrics
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Training cutoff for models that predict sales. The last quarter of the history is reserved for testing.
TRAINING_END = datetime(2024, 10, 1, tzinfo=timezone.utc)


def customer_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Group customers into five clusters by RFM metrics, and store these as the segments in `dim_customers`."""
    rfm_metrics = compute_rfm_metrics(
        read_sales(spark, data_dir, *SPEND_COLUMNS), as_utc(as_of).date()
    )
    clustered = segments.with_clusters(rfm_metrics)
    dim_customers = read_customers(spark, data_dir, as_of)
    DIM_CUSTOMERS.store(
        segments.with_segments(dim_customers, clustered, "cluster"), warehouse, run_time
    )
    return clustered


def customer_segment_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    as_of: datetime = HISTORY_END,
) -> DataFrame:
    """Train a classifier on buying habits and analyst labels, and store the predicted segments in `dim_customers`."""
    sales = read_sales(spark, data_dir, *segments.HABIT_COLUMNS)
    predictions = segments.predict_segments(
        sales, read_table(spark, data_dir, "customer_labels")
    )
    dim_customers = read_customers(spark, data_dir, as_of)
    DIM_CUSTOMERS.store(
        segments.with_segments(dim_customers, predictions, "predicted_segment"),
        warehouse,
        run_time,
    )
    return predictions


def lookalike_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer, find five others with a similar category mix."""
    return segments.find_lookalikes(
        read_sales(spark, data_dir, *segments.PROFILE_COLUMNS)
    )


def customer_churn_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Predict which customers are inactive at `as_of` from their purchases before the 90-day activity window."""
    return churn.compute_churn_scores(
        read_sales(spark, data_dir, *churn.COLUMNS), as_of
    )


def learned_recommendations(
    spark: SparkSession, data_dir: str, as_of: datetime = TRAINING_END
) -> DataFrame:
    """Learn preferences from purchases before `as_of`, and recommend ten unpurchased products to each customer."""
    return tastes.recommendations(
        read_sales(spark, data_dir, *tastes.COLUMNS), as_utc(as_of).date()
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    as_of: datetime = TRAINING_END,
) -> DataFrame:
    """Store each category's forecast for the four weeks from `as_of`, and log the forecast and baseline errors."""
    forecast = demand.forecast_demand(
        read_sales(spark, data_dir, *demand.FORECAST_COLUMNS), as_utc(as_of).date()
    )
    stored_forecast = (warehouse or Warehouse.scratch(spark)).replace_table(
        "category_demand_forecast", forecast
    )
    log.info(
        "Absolute error in units: forecast %s, baseline %s.",
        *demand.compute_forecast_errors(stored_forecast).first(),
    )
    return stored_forecast


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of sale line quantity on discount for each category."""
    return demand.fit_discount_slopes(
        read_sales(spark, data_dir, *demand.RESPONSE_COLUMNS)
    )


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train product embeddings on basket co-occurrence, and find each product's nearest substitute and complement."""
    vectors = embeddings.train_product_embeddings(read_basket_items(spark, data_dir))
    return embeddings.with_related_products(vectors, read_products(spark, data_dir))


def unusual_sales_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sale line for anomalies within its store and category, to detect point-of-sale errors and abuse."""
    return unusual_sales.compute_anomaly_scores(
        read_sales(spark, data_dir, *unusual_sales.COLUMNS)
    )
