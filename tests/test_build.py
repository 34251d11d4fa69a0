"""Test warehouse builds: audit columns, failures and restarts."""

import shutil

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_df, append_rows, line, parse_utc
from tillhouse.job_index import load_reference_queries
from tillhouse.models import jobs
from tillhouse.plans.jobs import build_warehouse
from tillhouse.plans.stored import rebuild_mart
from tillhouse.quality.jobs import warehouse_key_checks
from tillhouse.storage import files

MONDAY = parse_utc("2025-01-06 02:00")
TUESDAY = parse_utc("2025-01-07 02:00")


@pytest.fixture
def data_dir(spark, tmp_path):
    return append_rows(
        tmp_path, "transactions_raw", [line(), line(price="9"), line(customerid=43), {}]
    )


def names_with_outcome(outcomes, expected_outcome):
    return {name for name, outcome in outcomes.items() if outcome is expected_outcome}


def test_build_and_report_scan_raw_table_once(
    spark, warehouse, data_dir, executed_plans
):
    spark.range(5).write.saveAsTable(warehouse.qualified("dim_customers"))
    assert_same_rows(
        build_warehouse(spark, data_dir, warehouse),
        run_sql(load_reference_queries()["build_warehouse"], data_dir),
    )
    scans = [
        plan_line
        for plan in executed_plans()
        for plan_line in plan.splitlines()
        if "FileScan" in plan_line
    ]
    assert sum("source_sale_lines" in scan for scan in scans) == 1


def test_uses_curated_dimension_without_modifying_it(spark, warehouse, data_dir):
    curated_df = make_df(
        spark, [("gold", 42)], "customer_sk STRING, customer_id BIGINT"
    )
    curated_df.write.saveAsTable(warehouse.qualified("dim_customers"))
    keys = [
        row.customer_sk
        for row in jobs.fact_sales_store_grain(spark, data_dir, warehouse).collect()
    ]
    assert sorted(keys, key=str) == [None, None, "gold", "gold"]
    assert_same_rows(warehouse.table("dim_customers"), curated_df)


def test_rebuilds_marts_from_stored_models_only(spark, warehouse, data_dir):
    jobs.fact_sales(spark, data_dir, warehouse)
    with pytest.raises(LookupError, match="dim_products"):
        rebuild_mart(warehouse, "mart_slow_skus")
    assert not files.exists(spark, warehouse.folder("mart_slow_skus"))

    products = jobs.dim_products(spark, data_dir, warehouse)
    warehouse.replace_table("dim_products", products.filter("unit_price < 9"))
    shutil.rmtree(f"{data_dir}/transactions_raw.parquet")
    slow_skus = jobs.mart_slow_skus(spark, data_dir, warehouse, TUESDAY)
    assert sorted(slow_skus.select("total_quantity_sold", "unit_price").collect()) == [
        (1, None),
        (2, 2.5),
    ]
    assert set(
        warehouse.table("mart_slow_skus").toArrow()["_mart_created_at"].to_pylist()
    ) == {TUESDAY}
    multi_item_rates = jobs.mart_multi_item_txns(spark, data_dir, warehouse)
    assert_same_rows(
        spark.newSession().table(warehouse.qualified("mart_multi_item_txns")),
        multi_item_rates,
    )
