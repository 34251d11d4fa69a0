"""Jobs that incrementally update a warehouse's stored models from the feed in a data directory.

Models missing from `warehouse` are first built from the raw history. The feed is then split into `batches` batches,
loaded into `fact_sales` and applied to the job's models, which keep their names. Changed rows get `run_time` as their
audit timestamp. Jobs are idempotent: they can run in any order and be rerun at any time, including after a failure.
A later run can take the full feed again or, more cheaply, a directory containing only the newly landed files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.basket_pairs import PairMart
from tillhouse.incremental.dimensions import CustomerDimension, ProductDimension
from tillhouse.incremental.feed import split_into_batches
from tillhouse.incremental.following import IncrementalModel
from tillhouse.incremental.journal import FactJournal, Journal
from tillhouse.incremental.kpis import MonthlyKpis
from tillhouse.models.definitions import (
    DIM_PRODUCTS,
    FACT_SALES,
    MART_MULTI_ITEM_TXNS,
    MARTS,
)
from tillhouse.models.fact import FACT_COLUMNS
from tillhouse.plans.build import report_on
from tillhouse.plans.stored import (
    INCREMENTAL_MODELS,
    build_missing_models,
    rebuild_mart,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Warehouse

DEFAULT_NUM_BATCHES = 3

# End of the feed's first quarter, used as the default as-of time for customer activity.
FEED_END = datetime(2025, 4, 1, tzinfo=timezone.utc)


def _update_models(spark: SparkSession, models: Sequence[IncrementalModel]) -> None:
    for future in run_concurrently(spark, lambda model: model.catch_up(), models):
        future.result()


def _replay_feed(
    warehouse: Warehouse,
    data_dir: str,
    model_classes: Sequence[type[IncrementalModel]],
    batches: int,
    run_time: datetime | None,
    as_of: datetime = FEED_END,
) -> tuple[FactJournal, list[IncrementalModel]]:
    spark = warehouse.spark
    build_missing_models(
        warehouse,
        data_dir,
        [FACT_SALES, *(model_cls.MODEL for model_cls in model_classes)],
        run_time,
    )
    journal = FactJournal(warehouse, run_time)
    models = [model_cls(journal) for model_cls in model_classes]
    for model in models:
        if isinstance(model, CustomerDimension):
            model.judge_at(as_of)
    for messages in split_into_batches(
        read_table(spark, data_dir, "transactions_feed"), "received_at", batches
    ):
        journal.admit(messages)
        _update_models(spark, models)
    return journal, models


def _read_correction_batches(
    spark: SparkSession, data_dir: str, batches: int
) -> list[DataFrame]:
    return split_into_batches(
        read_table(spark, data_dir, "feed_corrections"), "correction_id", batches
    )


def fact_sales_append(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append each new sale line to `fact_sales` exactly once, without modifying existing rows."""
    journal, _ = _replay_feed(
        warehouse or Warehouse.scratch(spark), data_dir, [], batches, run_time
    )
    lines = journal.history().unionByName(journal.standing(), allowMissingColumns=True)
    return lines.select("message_id", *FACT_COLUMNS)


def dim_customers_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    run_time: datetime | None = None,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Upsert the feed into `dim_customers`, evaluate activity at `as_of`, and return each row with its merge result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _, (customers,) = _replay_feed(
        warehouse, data_dir, [CustomerDimension], batches, run_time, as_of
    )
    return customers.with_merge_result()


def dim_products_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert the feed into `dim_products`, keeping mean discounts exact, and return each row with its merge result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _, (products,) = _replay_feed(
        warehouse, data_dir, [ProductDimension], batches, run_time
    )
    return products.with_merge_result()


def kpis_refresh_months(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Refresh the months in `mart_sales_kpis` affected by new or late-arriving sales."""
    _, (kpis,) = _replay_feed(
        warehouse or Warehouse.scratch(spark),
        data_dir,
        [MonthlyKpis],
        batches,
        run_time,
    )
    return kpis.rows("refreshed")


def basket_pairs_update(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Update `mart_basket_recommendations` with new sales, including late-arriving lines for existing baskets."""
    _, (pairs,) = _replay_feed(
        warehouse or Warehouse.scratch(spark), data_dir, [PairMart], batches, run_time
    )
    return pairs.rows("added_count")


def update_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_time: datetime | None = None,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Run the nightly load: append new fact rows, update both dimensions and two marts, and return a report."""
    warehouse = warehouse or Warehouse.scratch(spark)
    _replay_feed(warehouse, data_dir, INCREMENTAL_MODELS, 1, run_time, as_of)
    return report_on(
        warehouse, [FACT_SALES, *(model_cls.MODEL for model_cls in INCREMENTAL_MODELS)]
    ).drop("stored_as")


def fact_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Merge amendments and voids into the feed's fact rows in `corrected_fact_sales`. Requires no historical data."""
    journal = Journal(warehouse or Warehouse.scratch(spark), "corrected_fact_sales")
    journal.admit(read_table(spark, data_dir, "transactions_feed"))
    for corrections in _read_correction_batches(spark, data_dir, batches):
        journal.correct(corrections)
    return journal.standing().select("message_id", "correction_id", *FACT_COLUMNS)


def marts_apply_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    run_time: datetime | None = None,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Apply amendments and voids to the fact, both dimensions and two marts; return the union of the last four."""
    warehouse = warehouse or Warehouse.scratch(spark)
    journal, models = _replay_feed(
        warehouse, data_dir, INCREMENTAL_MODELS, 1, run_time, as_of
    )
    for corrections in _read_correction_batches(spark, data_dir, batches):
        journal.correct(corrections)
        _update_models(spark, models)
    model_dfs = (
        model.rows().selectExpr(f"'{model.MODEL.name}' AS model", "*")
        for model in models
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), model_dfs)


def marts_from_stored_models(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    run_time: datetime | None = None,
) -> DataFrame:
    """Append the feed to the fact, rebuild materialized marts from stored models only, and report on all five marts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    build_missing_models(
        warehouse, data_dir, [DIM_PRODUCTS, FACT_SALES, MART_MULTI_ITEM_TXNS], run_time
    )
    _replay_feed(warehouse, data_dir, [], batches, run_time)
    for mart in MARTS:
        if mart is not MART_MULTI_ITEM_TXNS:
            rebuild_mart(warehouse, mart.name, run_time)
    return report_on(warehouse, MARTS)
