"""Test that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import re
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, run_sql
from tillhouse.job_index import get_all_jobs, load_reference_queries

JOBS = get_all_jobs()
SQL = load_reference_queries()
JOBS_MARKDOWN = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", JOBS_MARKDOWN, re.MULTILINE)
)


@pytest.mark.parametrize("name", SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    expected = run_sql(SQL[name], awkward_dir)
    assert expected.num_rows
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    assert ", ".join(result_df.columns) == DOCUMENTED_COLUMNS[name]
    if name in SQL:
        assert_same_rows(result_df, run_sql(SQL[name], empty_dir))
    else:
        assert result_df.isEmpty()


@pytest.mark.parametrize(
    "name", ["fact_sales", "dim_customers", "ingest_csv", "stream_store_windows"]
)
def test_matches_sql_in_non_utc_time_zone_without_ansi_mode(
    spark, awkward_dir, settings, name
):
    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_same_rows(JOBS[name](spark, awkward_dir), run_sql(SQL[name], awkward_dir))


@pytest.mark.parametrize(
    ("name", "table", "expected"),
    [
        ("repeated_sales", "distinct_sales", "SELECT DISTINCT * FROM transactions_raw"),
        (
            "raw_quarantine",
            "passed_sales",
            "FROM transactions_raw EXCEPT ALL SELECT * EXCLUDE (reasons) FROM result",
        ),
        (
            "ingest_file_check",
            "rejected_uploads",
            "SELECT file_id, file_name, status, content FROM result NATURAL JOIN csv_files WHERE status <> 'ok'",
        ),
    ],
)
def test_side_output_tables_match_sql(
    spark, awkward_dir, warehouse, name, table, expected
):
    JOBS[name](spark, awkward_dir, warehouse)
    assert_same_rows(
        warehouse.table(table),
        run_sql(f"WITH result AS ({SQL[name]}) {expected}", awkward_dir),
    )


def test_revenue_bridge_reconciles_with_fact_totals(spark, awkward_dir):
    yearly_query = f"SELECT product_category, sale_year, sum(total_amount) FROM ({SQL['fact_sales']}) GROUP BY ALL"
    yearly_rows = map(dict.values, run_sql(yearly_query, awkward_dir).to_pylist())
    totals = {(category, year): total or 0 for category, year, total in yearly_rows}
    bridge = JOBS["revenue_bridge"](spark, awkward_dir).collect()
    assert {row[:2] for row in bridge} >= {
        (category, year) for category, year in totals if year
    }
    for category, year, prior_revenue, *effects, revenue in bridge:
        assert (prior_revenue, revenue) == (
            totals.get((category, year - 1), 0),
            totals.get((category, year), 0),
        )
        assert prior_revenue + sum(effects) == revenue
