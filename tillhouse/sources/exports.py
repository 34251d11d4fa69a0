"""Readers for point-of-sale exports: a `.parquet` or `.csv` file, or a directory of such files with that suffix."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.csv_text import without_null_marks
from tillhouse.functions.text import snake_case_name
from tillhouse.operators.frames import aggregate
from tillhouse.sources.column_types import TYPE_PARSERS, inferred_type_expr
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.tables import SALE_LINE_TYPES
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize


def normalize_column_names(names: Iterable[str]) -> list[str]:
    """Convert column names to snake case, raising `ValueError` if any collide."""
    normalized = [snake_case_name(name) for name in names]
    duplicates = [name for name, count in Counter(normalized).items() if count > 1]
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}.")
    return normalized


def read_parquet_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export, normalizing column names and preserving types.

    NaN is converted to null because the exporter uses it for missing values.
    """
    export = spark.read.parquet(path)
    export = export.toDF(*normalize_column_names(export.columns))
    return export.selectExpr(
        *(
            (
                f"IF(isnan(`{name}`), NULL, `{name}`) AS `{name}`"
                if dtype in ("float", "double")
                else f"`{name}`"
            )
            for name, dtype in export.dtypes
        )
    )


def _validate_headers(headers: DataFrame, path: str) -> list[str]:
    """Return the header shared by all files, raising `ValueError` if it is missing or any file fails validation."""
    first_file = headers.orderBy("file").first()
    if first_file is None:
        raise ValueError(f"{path} has no header.")
    error_conditions = {
        "has text after a closing quote": headers.broken,
        "has records with more fields than the header": "widest > size(header)",
        "has another header than the files beside it": headers.header
        != lit(first_file.header),
    }
    for message, condition in error_conditions.items():
        if invalid_row := headers.filter(condition).first():
            raise ValueError(f"{invalid_row.file} {message}.")
    return first_file.header


def read_csv_export(
    spark: SparkSession, path: str, types: Mapping[str, str] = SALE_LINE_TYPES
) -> DataFrame:
    """Read a CSV export, normalizing column names and converting null markers to null.

    Columns listed in `types` use the declared type; other types are inferred from all of the column's values.
    Raises `ValueError` on malformed quoting or a record with more fields than the header.
    """
    records = read_records(spark, path)
    agg_exprs = {
        "header": "min_by(fields, place)",
        "broken": "bool_or(fields IS NULL)",
        "widest": "max(size(fields))",
    }
    headers = materialize(aggregate(records, ["file"], **agg_exprs, place="min(place)"))
    names = normalize_column_names(_validate_headers(headers, path))
    raw_rows = records.join(headers, ["file", "place"], "anti").selectExpr(
        *(
            f"{without_null_marks(f'get(fields, {i})')} AS `{name}`"
            for i, name in enumerate(names)
        )
    )
    if untyped := [name for name in names if name not in types]:
        inferred = raw_rows.selectExpr(
            *(f"upper({inferred_type_expr(f'`{name}`')})" for name in untyped)
        ).first()
        types = {**types, **dict(zip(untyped, inferred))}
    return raw_rows.selectExpr(
        *(f"{TYPE_PARSERS[types[name]](f'`{name}`')} AS `{name}`" for name in names)
    )


def read_export(
    spark: SparkSession, path: str, csv_types: Mapping[str, str] = SALE_LINE_TYPES
) -> DataFrame:
    """Read an export based on its file extension, raising an error for a missing path or unsupported extension."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no export at {path}.")
    match path.rstrip("/").rpartition(".")[2]:
        case "parquet":
            return read_parquet_export(spark, path)
        case "csv":
            return read_csv_export(spark, path, csv_types)
    raise ValueError(f"{path} ends in neither .parquet nor .csv.")
