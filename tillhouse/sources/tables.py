"""Schemas and readers for the input tables.

Each table is stored in the data directory as `<name>.parquet`, either a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage import files

SALE_LINE_TYPES = {
    "customerid": "BIGINT",
    "productid": "BIGINT",
    "quantity": "DOUBLE",
    "price": "STRING",
    "transactiondate": "STRING",
    "paymentmethod": "STRING",
    "storelocation": "STRING",
    "productcategory": "STRING",
    "discountapplied": "STRING",
    "totalamount": "STRING",
}
SALE_LINE_COLUMNS = tuple(SALE_LINE_TYPES)
SALE_LINE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in SALE_LINE_TYPES.items()
)

SCHEMAS = {
    "transactions_raw": SALE_LINE_SCHEMA,
    "transactions_feed": f"message_id BIGINT, received_at TIMESTAMP_LTZ, {SALE_LINE_SCHEMA}",
    "feed_corrections": (
        "correction_id BIGINT, message_id BIGINT, corrected_at TIMESTAMP_LTZ, change_kind STRING, "
        "quantity DOUBLE, price STRING, discountapplied STRING, totalamount STRING"
    ),
    "csv_files": "file_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_LTZ, content STRING",
    "customer_labels": "customerid BIGINT, segment STRING, labelled_at TIMESTAMP_LTZ",
}

# Micro-batch size when processing a backlog. Limits the work lost on interruption and the rows per key in a batch.
MICRO_BATCH_BYTES = 4 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sale lines from the data directory."""
    return read_table(spark, data_dir, "transactions_raw")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV uploads from the data directory."""
    return read_table(spark, data_dir, "csv_files")


def size_in_bytes(scan: DataFrame) -> int:
    """Return the size of a scan's input files, according to Spark's plan statistics."""
    return int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def require_sale_line_columns(source: DataFrame) -> None:
    """Raise `ValueError` if the source is missing any of the ten sale line columns."""
    missing = [name for name in SALE_LINE_COLUMNS if name not in source.columns]
    if missing:
        raise ValueError(f"The source lacks the columns {', '.join(missing)}.")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # By default Spark ignores new files more than a week older than the latest one, which could skip restored files.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=MICRO_BATCH_BYTES, maxFileAge="36500d"
    )
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # A file stream requires a directory or glob, so pass a single-file table as a glob that matches only that file.
    return reader.parquet(
        path if files.is_folder(spark, path) else table_path(data_dir, f"{{{name}}}")
    )


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new sale lines as a stream."""
    return stream_table(spark, data_dir, "transactions_feed")
