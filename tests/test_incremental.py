"""Test that incremental updates match a full rebuild regardless of batching, replays or interruptions."""

import re

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.made_up import (
    make_df,
    append_rows,
    line,
    make_message,
    read,
    split_randomly,
    parse_utc,
)
from tests.stops import stopping_before
from tillhouse.incremental import jobs
from tillhouse.incremental.feed import split_into_batches
from tillhouse.job_index import load_reference_queries
from tillhouse.models import definitions
from tillhouse.plans.jobs import build_warehouse
from tillhouse.plans.stored import INCREMENTAL_MODELS, rebuild_mart, read_model
from tillhouse.storage.warehouse import Warehouse

SQL = load_reference_queries()

# Maps each job to the last table it writes in a batch.
LAST_WRITTEN_TABLES = {
    "fact_sales_append": "fact_sales_journal",
    "dim_customers_upsert": "dim_customers_state_changes",
    "dim_products_upsert": "dim_products_state_changes",
    "kpis_refresh_months": "mart_sales_kpis_state_changes",
    "basket_pairs_update": "mart_basket_recommendations_state_changes",
    "fact_corrections_merge": "corrected_fact_sales_journal",
}


@pytest.mark.parametrize("name", LAST_WRITTEN_TABLES)
def test_interrupted_job_recovers_with_late_arriving_rows(
    spark, awkward_dir, tmp_path, warehouse, name
):
    job = getattr(jobs, name)
    data_dir = append_rows(
        tmp_path, "transactions_raw", read(awkward_dir, "transactions_raw")
    )
    splits = {
        table: split_randomly(read(awkward_dir, table), 2)
        for table in ("transactions_feed", "feed_corrections")
    }
    for table, (first, _) in splits.items():
        append_rows(tmp_path, table, first)
    with stopping_before(LAST_WRITTEN_TABLES[name], batch=1):
        job(spark, data_dir, warehouse, batches=2)
    for table, (_, second) in splits.items():
        append_rows(tmp_path, table, second)
    assert_same_rows(
        job(spark, data_dir, warehouse, batches=1), run_sql(SQL[name], data_dir)
    )


def test_kpi_refresh_writes_only_affected_months_and_drops_stale_top_category(
    spark, tmp_path, warehouse
):
    november_sale = line(transactiondate="11/1/2023 9:00")
    append_rows(
        tmp_path,
        "transactions_raw",
        [november_sale, line(), line(productcategory="books")],
    )
    data_dir = append_rows(
        tmp_path, "transactions_feed", [make_message(1), make_message(1)]
    )
    kpis_df = jobs.kpis_refresh_months(spark, data_dir, warehouse, batches=1)
    actual_df = kpis_df.select(
        "sale_month",
        "total_transactions",
        "top_category",
        "top_category_revenue",
        "refreshed",
    )
    assert sorted(actual_df.collect()) == [
        (11, 1, "TOYS", 2.5, False),
        (12, 2, "TOYS", 5, True),
    ]
    assert {
        row.sale_month
        for row in warehouse.table("mart_sales_kpis_state_changes").collect()
    } == {12}


def test_incremental_updates_are_visible_under_original_model_names(
    spark, tmp_path, warehouse
):
    history = [line(), line(price="3")]
    messages = [
        make_message(1, price="4"),
        make_message(2, customerid=43),
        make_message(3, price="5"),
    ]
    append_rows(tmp_path, "transactions_raw", history)
    data_dir = append_rows(tmp_path, "transactions_feed", messages[:2])
    build_warehouse(spark, data_dir, warehouse, run_time=parse_utc("2025-01-01"))
    models = [
        definitions.FACT_SALES,
        *(model_cls.MODEL for model_cls in INCREMENTAL_MODELS),
    ]
    initial_dtypes = [warehouse.table(model.name).dtypes for model in models]

    with stopping_before("mart_sales_kpis_state_changes", batch=1):
        jobs.update_warehouse(spark, data_dir, warehouse)
    rebuild_mart(warehouse, "mart_basket_recommendations")
    jobs.update_warehouse(
        spark,
        append_rows(tmp_path, "transactions_feed", messages),
        warehouse,
        run_time=parse_utc("2030-01-01"),
    )

    combined_dir = append_rows(
        tmp_path / "together", "transactions_raw", history + messages
    )
    uncatalogued_warehouse = Warehouse(
        spark, f"{warehouse.schema}_again", warehouse.location
    )
    for model, dtypes in zip(models, initial_dtypes):
        for df in (
            warehouse.table(model.name),
            read_model(uncatalogued_warehouse, model.name),
        ):
            expected = run_sql(SQL[model.name], combined_dir)
            assert df.dtypes == dtypes
            assert_same_rows(df.select(*expected.column_names), expected)
        assert max(df.toArrow()[model.stamps[-1]].to_pylist()) == parse_utc(
            "2030-01-01"
        )
    assert_same_rows(
        warehouse.table("mart_multi_item_txns"),
        run_sql(SQL["mart_multi_item_txns"], combined_dir),
    )

    build_warehouse(spark, data_dir, warehouse)
    assert warehouse.table("fact_sales").count() == len(history)
    assert jobs.fact_sales_append(spark, data_dir, warehouse, batches=1).count() == len(
        history + messages
    )


def test_voids_retract_customers_months_and_last_seen_dates_and_amendment_restores_line(
    spark, tmp_path, warehouse
):
    def make_correction(correction_id, message_id, change_kind, **values):
        return {
            "correction_id": correction_id,
            "message_id": message_id,
            "change_kind": change_kind,
            **values,
        }

    in_january = {"transactiondate": "1/5/2025 9:00"}
    append_rows(tmp_path, "transactions_raw", [line(), line(price="3")])
    messages = [
        make_message(1, **in_january),
        make_message(2, price="3", **in_january),
        make_message(4, price="6", productid=1),
    ]
    append_rows(
        tmp_path,
        "transactions_feed",
        [
            *messages,
            make_message(3, customerid=43, price="8", transactiondate="2/1/2025 9:00"),
        ],
    )
    data_dir = append_rows(
        tmp_path, "feed_corrections", [make_correction(n, n, "void") for n in (2, 3, 4)]
    )
    with stopping_before("mart_basket_recommendations_state_changes", batch=2):
        jobs.marts_apply_corrections(spark, data_dir, warehouse, batches=1)
    append_rows(
        tmp_path,
        "feed_corrections",
        [
            make_correction(1, 3, "amend", price="8"),
            make_correction(5, 4, "amend", price="3"),
        ],
    )
    result_df = jobs.marts_apply_corrections(spark, data_dir, warehouse, batches=1)
    assert_same_rows(result_df, run_sql(SQL["marts_apply_corrections"], data_dir))
    pairs_df = warehouse.table("mart_basket_recommendations").selectExpr(
        "cooccurrence_count", "string(last_seen_date)"
    )
    assert pairs_df.collect() == [(2, "2023-12-26")] * 2
    assert [
        warehouse.table(name).count()
        for name in ("fact_sales", "dim_customers", "dim_products")
    ] == [4, 1, 2]


def test_batch_pushes_down_feed_filters_and_prunes_history_partitions(
    spark, tmp_path, executed_plans
):
    append_rows(tmp_path, "transactions_raw", [line(), line(price="3")])
    data_dir = append_rows(
        tmp_path,
        "transactions_feed",
        [make_message(n, f"2025-01-0{n}", price=str(n)) for n in (4, 5)],
    )
    jobs.basket_pairs_update(spark, data_dir, batches=2)
    scans = [
        plan_line
        for plan in executed_plans()
        for plan_line in plan.splitlines()
        if "FileScan" in plan_line
    ]
    feed_scans = [
        scan for scan in scans if "transactions_feed" in scan and "price" in scan
    ]
    assert len(feed_scans) == 2 and all(
        re.search(r"(LessThanOrEqual|GreaterThan)\(received_at", scan)
        for scan in feed_scans
    )
    history_scans = [scan for scan in scans if "fact_sales_history" in scan]
    # Only the initial basket count scans all month partitions.
    assert (
        len(history_scans) > 1
        and sum("PartitionFilters: []" in scan for scan in history_scans) == 1
    )
    assert not any("_snapshot_" in scan for scan in scans)


def test_batches_contain_each_row_exactly_once_with_skewed_offsets(spark):
    offsets = [-3, *[5] * 20, 8, 9]
    batches = split_into_batches(
        make_df(spark, [(n,) for n in offsets], "n BIGINT"), "n", 4
    )
    assert len(batches) == 4
    assert [
        n for batch in batches for n in sorted(row.n for row in batch.collect())
    ] == offsets
