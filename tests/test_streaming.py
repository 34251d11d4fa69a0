"""Tests that streaming jobs handle out-of-order data and recover from failures without losing or duplicating rows."""

import os

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.made_up import append_rows, make_message, read, split_randomly
from tests.stops import stopping_before
from tillhouse.incremental.feed import Ledger
from tillhouse.job_index import load_reference_queries
from tillhouse.streaming import jobs, running

SQL = load_reference_queries()

# Maps each job to the last table it writes in a micro-batch.
LAST_WRITTEN_TABLES = {
    "stream_fact_sales": "live_fact_sales",
    "stream_csv_ingest": "uploaded_sales_load_log",
    "stream_daily_kpis": "live_daily_kpis_tallies_changes",
    "stream_store_windows": "live_store_windows_changes",
    "stream_late_sales": "live_arrivals_diverted",
    "stream_customer_profiles": "live_customer_profiles_categories_changes",
    "stream_shopping_sessions": "live_shopping_sessions_spans_changes",
    "stream_basket_pairs": "live_basket_pairs_changes",
    "stream_slow_mover_sales": "live_sale_alerts",
}


@pytest.mark.parametrize("name", LAST_WRITTEN_TABLES)
def test_recovers_from_mid_batch_failure_with_out_of_order_input(
    spark, awkward_dir, tmp_path, warehouse, name
):
    job = getattr(jobs, name)
    source = "csv_files" if name == "stream_csv_ingest" else "transactions_feed"
    first, second, third = split_randomly(read(awkward_dir, source), 3)
    append_rows(tmp_path, "transactions_raw", read(awkward_dir, "transactions_raw"))
    job(spark, append_rows(tmp_path, source, first), warehouse)
    with stopping_before(LAST_WRITTEN_TABLES[name], batch=1):
        job(spark, append_rows(tmp_path, source, second), warehouse)
    assert_same_rows(
        job(spark, append_rows(tmp_path, source, third), warehouse),
        run_sql(SQL[name], awkward_dir),
    )


def test_ingests_new_file_with_old_modification_time(spark, tmp_path, warehouse):
    jobs.stream_fact_sales(
        spark, append_rows(tmp_path, "transactions_feed", [make_message(1)]), warehouse
    )
    data_dir = append_rows(tmp_path, "transactions_feed", [make_message(2)])
    os.utime(tmp_path / "transactions_feed.parquet" / "part-1.parquet", (1, 1))
    assert jobs.stream_fact_sales(spark, data_dir, warehouse).count() == 2


def test_late_event_merges_two_sessions(spark, tmp_path, warehouse):
    def ingest_and_collect_sessions(*messages):
        sessions = jobs.stream_shopping_sessions(
            spark, append_rows(tmp_path, "transactions_feed", messages), warehouse
        )
        return (
            sessions.orderBy("session_start")
            .select("line_count", "product_count")
            .collect()
        )

    event_times = {1: "9:00", 2: "10:00", 3: "10:31"}
    initial_messages = [
        make_message(n, transactiondate=f"1/5/2025 {time}")
        for n, time in event_times.items()
    ]
    assert ingest_and_collect_sessions(*initial_messages) == [(1, 1)] * 3
    assert ingest_and_collect_sessions(
        make_message(4, transactiondate="1/5/2025 9:30", price="9")
    ) == [(3, 2), (1, 1)]


def test_extending_session_does_not_rewrite_existing_contents(
    spark, tmp_path, warehouse
):
    messages = [
        make_message(
            n, transactiondate=f"1/5/2025 {9 + n // 3}:{n % 3 * 20}", price=str(n)
        )
        for n in range(30)
    ]
    jobs.stream_shopping_sessions(
        spark, append_rows(tmp_path, "transactions_feed", messages), warehouse
    )
    new_messages = [
        make_message(30, transactiondate="1/5/2025 8:40", price="1"),
        make_message(31, transactiondate="1/5/2025 19:00"),
    ]
    sessions = jobs.stream_shopping_sessions(
        spark, append_rows(tmp_path, "transactions_feed", new_messages), warehouse
    )
    assert sessions.select("line_count", "product_count").collect() == [(32, 31)]
    assert warehouse.table("live_shopping_sessions_contents_changes").count() == 1


def test_running_stream_ingests_late_messages_exactly_once_without_state_store(
    spark, tmp_path, warehouse
):
    data_dir = append_rows(
        tmp_path,
        "transactions_feed",
        [make_message(1, "2025-01-01"), make_message(2, "2025-03-01")],
    )
    query = running.start_feed_stream(
        data_dir, Ledger(warehouse, "lines", []), every="1 second"
    )
    try:
        query.processAllAvailable()
        append_rows(
            tmp_path,
            "transactions_feed",
            [make_message(1, "2025-01-01"), make_message(3, "2025-01-01")],
        )
        query.processAllAvailable()
        assert query.lastProgress.stateOperators == []
    finally:
        query.stop()
    assert sorted(row.message_id for row in warehouse.table("lines").collect()) == [
        1,
        2,
        3,
    ]


def test_on_time_sales_and_rejected_uploads_are_routed_to_separate_tables(
    spark, awkward_dir, warehouse
):
    diverted_df = jobs.stream_late_sales(spark, awkward_dir, warehouse).select(
        "message_id"
    )
    routed_df = diverted_df.union(
        warehouse.table("live_arrivals_on_time").select("message_id")
    )
    assert_same_rows(
        routed_df,
        run_sql("SELECT DISTINCT message_id FROM transactions_feed", awkward_dir),
    )
    jobs.stream_csv_ingest(spark, awkward_dir, warehouse)
    rejected_sql = f"""SELECT file_id, file_name, status, content
                   FROM ({SQL["ingest_file_check"]}) JOIN csv_files USING (file_id, file_name) WHERE status <> 'ok'"""
    assert_same_rows(
        warehouse.table("uploaded_sales_rejected").drop("_batch"),
        run_sql(rejected_sql, awkward_dir),
    )
