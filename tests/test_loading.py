"""Test ingestion of CSV exports and uploads using synthetic files, including malformed ones."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import CSV_HEADER, make_df, parse_utc
from tillhouse.models.fact import build_sales_fact
from tillhouse.sources import uploads
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.tables import SCHEMAS, read_uploads


def write_csv_file(directory, content, file_name="sales.csv"):
    (directory / file_name).write_text(content, encoding="utf-8", newline="")
    return str(directory / file_name)


def make_uploads_df(spark, contents):
    rows = [
        (file_id, "sales.csv", parse_utc("2025-01-01"), content)
        for file_id, content in enumerate(contents)
    ]
    return make_df(spark, rows, SCHEMAS["csv_files"])


def accepted_lines(uploads_df):
    return uploads.parse_uploads(uploads_df).filter("status = 'ok'")


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_parses_csv_regardless_of_split_boundaries(spark, tmp_path, settings, line_end):
    rng = random.Random(1)
    tokens = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '",',
        "\\",
        line_end,
        "\r",
        f"plain{line_end}" * 60,
    ]
    rows = [
        [str(n), *("".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(2))]
        for n in range(40)
    ]
    content = io.StringIO()
    csv.writer(content, lineterminator=line_end).writerows(rows)
    settings({"spark.sql.files.maxPartitionBytes": "150"})
    records_df = read_records(spark, write_csv_file(tmp_path, content.getvalue()))
    assert [record.fields for record in records_df.orderBy("place").collect()] == rows
    assert records_df.select("place.split").distinct().count() > 10


def test_parses_lines_with_ambiguous_opening_or_closing_quotes(
    spark, tmp_path, settings
):
    rng = random.Random(2)
    field_values = ["\n", "\n\n", "\na\n", "a\n", "\na", "a\nb", "a"]
    rows = [rng.choices(field_values, k=2) for _ in range(150)] + [
        [value] for value in field_values for _ in range(70)
    ]
    content = io.StringIO()
    csv.writer(content, lineterminator="\n").writerows(rows)
    settings({"spark.sql.files.maxPartitionBytes": "151"})
    records_df = read_records(spark, write_csv_file(tmp_path, content.getvalue()))
    assert [record.fields for record in records_df.orderBy("place").collect()] == rows


def test_quote_state_is_tracked_per_file(spark, tmp_path, settings):
    text = "plain\n" * 80
    for file_name, content in {
        "a.csv": text,
        "b.csv": f'"{text}"\n',
        "c.csv": text,
        "d.csv": f'"{text}"',
    }.items():
        write_csv_file(tmp_path, content, file_name)
    settings({"spark.sql.files.maxPartitionBytes": "150"})
    records_df = read_records(spark, str(tmp_path)).orderBy("file", "place")
    assert [record.fields for record in records_df.collect()] == (
        [["plain"]] * 80 + [[text]]
    ) * 2
    write_csv_file(tmp_path, '"open\n', "e.csv")
    write_csv_file(tmp_path, 'shut"\n', "f.csv")
    with pytest.raises(ValueError, match="e.csv never closes"):
        read_records(spark, str(tmp_path))


def test_parsing_random_uploads_matches_strict_csv_reader(spark):
    rng = random.Random(1)
    columns = CSV_HEADER.split(",")[::-1]
    tokens = ["a", " ", ",", ",,,", '"', '""', '"b,\n"', "\n", "\r", "\r\n"]
    bodies = ["".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(1500)]

    expected_statuses, expected_records = {}, []
    for file_id, body in enumerate(bodies):
        try:
            rows = [
                row
                for row in csv.reader(io.StringIO(body, newline=""), strict=True)
                if row
            ]
            expected_statuses[file_id] = (
                "long_record" if any(len(row) > len(columns) for row in rows) else "ok"
            )
        except csv.Error:
            expected_statuses[file_id] = "bad_quoting"
        if expected_statuses[file_id] == "ok":
            expected_records += [(file_id, *(row + [""] * 7)[:7]) for row in rows]

    uploads_df = make_uploads_df(
        spark, [f"{','.join(columns)}\n{body}" for body in bodies]
    )
    assert set(expected_statuses.values()) == {"ok", "long_record", "bad_quoting"}
    assert (
        dict(uploads.validate_uploads(uploads_df).select("file_id", "status").collect())
        == expected_statuses
    )
    actual_df = accepted_lines(uploads_df).select("file_id", *columns[:7]).fillna("")
    assert sorted(actual_df.collect()) == sorted(expected_records)


def test_large_upload_is_distributed_across_partitions(spark, many_partitions):
    record = f'1,2,3,4,5,6,"{"x" * 100}",8,9,10\n'
    record_count = 30 * uploads.RECORDS_PER_SLICE
    lines_df = accepted_lines(
        make_uploads_df(spark, [f"{CSV_HEADER}\n{record * record_count}"])
    )
    partition_sizes = [
        row["count"]
        for row in lines_df.selectExpr("spark_partition_id() AS n")
        .groupBy("n")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == record_count
    assert max(partition_sizes) < record_count / 2


def test_record_counts_match_loaded_lines(spark, awkward_dir):
    uploads_df = read_uploads(spark, awkward_dir)
    counts_df = (
        uploads.validate_uploads(uploads_df)
        .filter("record_count > 0")
        .selectExpr("file_id", "record_count AS count")
    )
    assert_same_rows(accepted_lines(uploads_df).groupBy("file_id").count(), counts_df)
