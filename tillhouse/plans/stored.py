"""Operations on an existing warehouse: looking up models, building missing ones, and rebuilding a single mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.times import as_utc
from tillhouse.incremental.basket_pairs import PairMart
from tillhouse.incremental.dimensions import CustomerDimension, ProductDimension
from tillhouse.incremental.journal import FactJournal
from tillhouse.incremental.kpis import MonthlyKpis
from tillhouse.models import fact, kpis, slow_movers
from tillhouse.models.definitions import (
    DIM_PRODUCTS,
    FACT_SALES,
    LAYERS,
    MART_SALES_KPIS,
    MART_SLOW_SKUS,
    MARTS,
    ModelInputs,
    Model,
    Table,
    View,
    register_source,
)
from tillhouse.plans.build import Build
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.warehouse import Warehouse

INCREMENTAL_MODELS = (CustomerDimension, ProductDimension, MonthlyKpis, PairMart)

# Builders for the marts that take their product attributes from the stored product dimension.
_DIMENSION_MART_BUILDERS = {
    MART_SALES_KPIS: lambda sales, products: kpis.build_sales_kpis(
        fact.apply_product_dimension(sales, products)
    ),
    MART_SLOW_SKUS: lambda sales, products: slow_movers.build_slow_movers_with_dimension(
        fact.apply_product_dimension(sales, products), products
    ),
}


def model_exists(warehouse: Warehouse, name: str) -> bool:
    """Return whether the model exists. If only its files do, re-register it in the catalog, including any updates."""
    if warehouse.has(name):
        return True
    if not (version := warehouse.last_version(name)):
        return False
    warehouse.register(name, version.folder, version.columns, version.partition_by)
    if name == FACT_SALES.name:
        FactJournal(warehouse)
    for model_cls in INCREMENTAL_MODELS:
        if model_cls.MODEL.name == name and model_exists(warehouse, FACT_SALES.name):
            model_cls(FactJournal(warehouse)).publish()
    return True


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the current rows of a model, or raise `LookupError` if it has not been built."""
    if not model_exists(warehouse, name):
        raise LookupError(f"{warehouse.qualified(name)} has not been built.")
    return warehouse.table(name)


def build_missing_models(
    warehouse: Warehouse,
    data_dir: str,
    models: Sequence[Model],
    run_time: datetime | None,
) -> None:
    """Build any missing `models` from the raw sale lines in `data_dir`, leaving all other models unchanged."""
    missing_models = [
        model for model in models if not model_exists(warehouse, model.name)
    ]
    if not missing_models:
        return
    build = Build(
        ModelInputs(warehouse, register_source(warehouse, data_dir)), as_utc(run_time)
    )
    if FACT_SALES in missing_models:
        build.clean_once(for_report=False)
    for layer in LAYERS:
        for future in run_concurrently(
            warehouse.spark,
            build.make,
            [model for model in layer if model in missing_models],
        ):
            future.result()


def get_mart_dependencies(mart: Model) -> list[Table]:
    """Return the stored models needed to rebuild a mart."""
    return (
        [FACT_SALES, DIM_PRODUCTS] if mart in _DIMENSION_MART_BUILDERS else [FACT_SALES]
    )


def rebuild_mart(
    warehouse: Warehouse, name: str, run_time: datetime | None = None
) -> DataFrame:
    """Rebuild one mart using only the stored models, and return its rows without the audit columns.

    Fails before writing anything if an upstream model is missing. In the KPI and slow-mover marts, a sale whose
    product is missing from the stored dimension is treated as having no product.
    """
    marts = {mart.name: mart for mart in MARTS}
    if name not in marts:
        raise ValueError(f"{name!r} is none of the marts {', '.join(marts)}.")
    mart = marts[name]
    sources = [
        read_model(warehouse, model.name) for model in get_mart_dependencies(mart)
    ]
    if isinstance(mart, View):
        mart.publish(ModelInputs(warehouse), run_time)
        return warehouse.table(name)
    fact_has_updates = warehouse.is_view(FACT_SALES.name) and warehouse.last_version(
        FACT_SALES.name
    )
    journal_position = FactJournal(warehouse).position if fact_has_updates else {}
    with scratch_scope(warehouse.spark):
        mart_df = (
            _DIMENSION_MART_BUILDERS[mart](*sources)
            if mart in _DIMENSION_MART_BUILDERS
            else mart.rows(*sources, as_utc(run_time))
        )
        return mart.store(mart_df, warehouse, run_time, **journal_position)
