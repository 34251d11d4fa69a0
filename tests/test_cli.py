"""Test the CLI in-process, using the shared test Spark session."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.made_up import CSV_HEADER, append_rows, line
from tillhouse.cli import main
from tillhouse.job_index import get_all_jobs, load_reference_queries


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = [
        output_line.split(maxsplit=1)
        for output_line in capsys.readouterr().out.splitlines()
        if output_line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(get_all_jobs())


def test_load_then_build(spark, tmp_path, capsys):
    csv_path = tmp_path / "sales.csv"
    csv_path.write_text(
        f"{CSV_HEADER}\n1,2,3,$4,1/2/2024 3:04,cash,1 Elm St,toys,0,12\n"
    )
    main(["load", str(csv_path), "--schema", "landing"])
    assert "Loaded 1 rows" in capsys.readouterr().out
    main(
        [
            "build",
            "--source",
            "landing.transactions_raw",
            "--schema",
            "built",
            "--location",
            str(tmp_path / "built"),
        ]
    )
    assert "mart_multi_item_txns" in capsys.readouterr().out
    assert spark.sql(
        "SELECT top_category, total_revenue FROM built.mart_sales_kpis"
    ).collect() == [("TOYS", 12)]


def test_run_passes_options_to_job_and_writes_output(spark, tmp_path, warehouse):
    data_dir = append_rows(tmp_path, "transactions_raw", [line()])
    output = str(tmp_path / "result")
    main(
        [
            "run",
            "dim_customers",
            data_dir,
            "--schema",
            warehouse.schema,
            "--as-of",
            "2024-01-01",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).first().is_active
    assert warehouse.table("dim_customers").count() == 1


def test_jobs_return_same_rows_on_prepared_sales(spark, awkward_dir, tmp_path):
    main(["prepare", awkward_dir, str(tmp_path)])
    for name in ("mart_sales_kpis", "state_category_rollup", "kpi_category_ranks"):
        assert_same_rows(
            get_all_jobs()[name](spark, str(tmp_path)),
            run_sql(load_reference_queries()[name], awkward_dir),
        )
    with pytest.raises(FileExistsError):
        main(["prepare", awkward_dir, awkward_dir])


def test_rejects_unsupported_job_option(tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "payment_mix", str(tmp_path), "--batches", "2"])
