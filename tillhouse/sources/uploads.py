"""Validation and parsing of CSV uploads, stored as a table of `file_id`, `file_name` and full file `content`.

Each upload has its own header and may be malformed in a different way. Validation and parsing are row-level
expressions, so one malformed file cannot block the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import csv_text
from tillhouse.functions.text import snake_case, string_literal
from tillhouse.operators.frames import aggregate, evaluate_once
from tillhouse.sources.column_types import TYPE_PARSERS, inferred_type_expr
from tillhouse.sources.tables import SALE_LINE_COLUMNS, SALE_LINE_TYPES

# Records are repartitioned in slices of this size before parsing, to spread a large upload across many tasks.
RECORDS_PER_SLICE = 1024

LINE_COLUMNS = ("file_id", *SALE_LINE_COLUMNS)
REJECT_COLUMNS = ("file_id", "file_name", "status", "content")

_REQUIRED_COLUMNS_SQL = f"array({', '.join(map(string_literal, SALE_LINE_COLUMNS))})"

_UPLOAD_STATUS_SQL = f"""
    CASE WHEN NOT endswith(file_name, '.csv') THEN 'bad_suffix'
         WHEN NOT {csv_text.has_records("text")} THEN 'empty'
         WHEN NOT fits_header AND NOT {csv_text.has_valid_quoting("text")} THEN 'bad_quoting'
         WHEN size(array_distinct(names)) < size(names) THEN 'name_collision'
         WHEN size(array_except({_REQUIRED_COLUMNS_SQL}, names)) > 0 THEN 'missing_column'
         WHEN NOT fits_header THEN 'long_record'
         ELSE 'ok' END
"""


def _with_validation_status(uploads: DataFrame, *exprs: str) -> DataFrame:
    """Select each upload's `status` plus `exprs`, which may reference its `text`, `header` and normalized `names`."""
    header_fields = csv_text.fields(csv_text.first_record("text"))
    parsed = uploads.selectExpr(
        "*",
        f"{csv_text.strip_byte_order_mark('content')} AS text",
        f"transform({header_fields}, field -> {csv_text.unquoted('field')}) AS header",
        f"transform(header, name -> {snake_case('name')}) AS names",
        f"{csv_text.fits_field_count('text', 'size(names)')} AS fits_header",
        f"{_UPLOAD_STATUS_SQL} AS status",
    )
    return evaluate_once(parsed.selectExpr("status", *exprs))


def _parse_records(uploads: DataFrame, layout_expr: str) -> DataFrame:
    """Split each valid upload's data records into `fields`, evaluating `layout_expr` once per upload as `layout`.

    A rejected upload produces a single row with its `REJECT_COLUMNS` and no fields.
    """
    reject_exprs = [
        f"IF(status = 'ok', NULL, {column}) AS {column}"
        for column in ("file_name", "content")
    ]
    return (
        _with_validation_status(
            uploads,
            "file_id",
            *reject_exprs,
            f"{layout_expr} AS layout",
            "IF(status = 'ok', text, NULL) AS text",
        )
        .selectExpr(
            "* EXCEPT (text)",
            f"posexplode_outer({csv_text.split_records('text')}) AS (record_no, record)",
        )
        .filter("NOT record_no <=> 0")
        .repartition("file_id", expr(f"record_no div {RECORDS_PER_SLICE}"))
        .selectExpr(*REJECT_COLUMNS, "layout", f"{csv_text.fields('record')} AS fields")
    )


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's `status`: `ok` with its `record_count`, or the first error with its `rejected_content`."""
    return _with_validation_status(
        uploads,
        "file_id",
        "file_name",
        f"IF(status = 'ok', size({csv_text.split_records('text')}) - 1L, NULL) AS record_count",
        "IF(status = 'ok', NULL, content) AS rejected_content",
    ).select("file_id", "file_name", "status", "record_count", "rejected_content")


def rejected_uploads(results: DataFrame) -> DataFrame:
    """Return the rows to quarantine from the results of `validate_uploads`."""
    return results.filter("status <> 'ok'").selectExpr(
        "file_id", "file_name", "status", "rejected_content AS content"
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Validate each upload once, returning its records as `LINE_COLUMNS` if `status` is `ok`, else `REJECT_COLUMNS`.

    Fields are mapped to columns by header name. An ID or quantity that is not a plain number becomes null.
    """
    field_indexes = f"transform({_REQUIRED_COLUMNS_SQL}, name -> int(array_position(names, name)) - 1)"
    lines = _parse_records(uploads, field_indexes).selectExpr(
        *REJECT_COLUMNS,
        *(
            f"get(fields, layout[{i}]) AS {name}"
            for i, name in enumerate(SALE_LINE_COLUMNS)
        ),
    )
    for transform in (csv_text.unquoted, csv_text.without_null_marks):
        lines = lines.selectExpr(
            *REJECT_COLUMNS,
            *(f"{transform(name)} AS {name}" for name in SALE_LINE_COLUMNS),
        )
    cast_exprs = (
        f"{TYPE_PARSERS[dtype](name)} AS {name}"
        for name, dtype in SALE_LINE_TYPES.items()
    )
    return lines.selectExpr(*REJECT_COLUMNS, *cast_exprs)


def extract_header_names(uploads: DataFrame) -> DataFrame:
    """Return the header fields of each readable upload, with their normalized names and a name collision flag."""
    return (
        _with_validation_status(
            uploads, "file_id", "arrays_zip(header, names) AS columns"
        )
        .filter("status NOT IN ('bad_suffix', 'empty', 'bad_quoting')")
        .selectExpr("file_id", "posexplode(columns) AS (place, column)")
        .selectExpr(
            "file_id",
            "place + 1 AS column_no",
            "column.header AS raw_name",
            "column.names AS column_name",
        )
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides"
        )
    )


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Return the inferred type and null count per column for each valid upload with at least one record."""
    values = (
        _parse_records(uploads, "names")
        .filter("status = 'ok'")
        .selectExpr("file_id", "fields", "posexplode(layout) AS (place, column_name)")
        .selectExpr(
            "file_id",
            "column_name",
            f"{csv_text.unquoted('get(fields, place)')} AS value",
        )
        .selectExpr(
            "file_id", "column_name", f"{csv_text.without_null_marks('value')} AS value"
        )
    )
    return aggregate(
        values,
        ["file_id", "column_name"],
        inferred_type=inferred_type_expr("value"),
        null_count="count_if(value IS NULL)",
    )
