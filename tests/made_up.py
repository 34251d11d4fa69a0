"""Builders for test input tables. All card numbers, addresses and malformed values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import INPUT_TABLES
from tillhouse.sources.tables import SCHEMAS

HOUSE_CARD_ID = 6_000_000_001
INFINITY, NAN = float("inf"), float("nan")

DEFAULT_SALE_LINE = {
    "customerid": 42,
    "productid": 7,
    "quantity": 1.0,
    "price": "2.50",
    "transactiondate": "12/26/2023 12:32",
    "paymentmethod": "cash",
    "storelocation": "12 Main St, Austin, TX 78701",
    "productcategory": "toys",
    "discountapplied": "0",
    "totalamount": "2.50",
}
CSV_HEADER = ",".join(DEFAULT_SALE_LINE)

_EDGE_CASE_AMOUNTS = [
    None,
    "",
    " 3 ",
    "0",
    "-0.004",
    "-2.675",
    "1.005",
    "$1,234.50",
    "4.6-05",
    "8.2-04%",
    "1e999",
    "9.9e17",
]
EDGE_CASE_VALUES = {
    "customerid": [None, 0, -1, 1, 2, 3, 2**63 - 1],
    "productid": [None, 0, -5, 1, 2],
    "quantity": [
        None,
        0.0,
        -0.0,
        -1.0,
        -3.0,
        0.5,
        2.5,
        2.0**31 - 1,
        2.0**31,
        NAN,
        INFINITY,
    ],
    "price": _EDGE_CASE_AMOUNTS,
    "transactiondate": [
        None,
        "",
        "2/30/2024 10:00",
        "1/1/2024 24:00",
        "2024-01-05 10:00",
        " 1/2/2000 0:0",
        "12/30/2024 23:59:59",
        "10/3/2024 0:00",
        "10/03/2024 00:01",
        "2/29/2024 9:05 am",
        "12/31/2023 23:50",
        "1/1/2024 0:20",
        "10/10/1582 7:07",
        "12/30/9999 23:59",
    ],
    "paymentmethod": [None, "", " ", "gift-CARD", "store's voucher", "CASH "],
    "storelocation": [
        None,
        "",
        "  ",
        "78701",
        " TX 78701",
        "12 Main St, Austin, TX 78701 ",
        "12 main st,\nAustin, tx 78701",
        "12 Mian St, Austin, TX 78701",
        ".9 Quo St,WA 93711",
        "3 Großweg " + "leave at the door " * 200 + "NY 10001",
    ],
    "productcategory": [
        None,
        "",
        " ",
        "TOYS",
        "toys ",
        "straße",
        "STRASSE",
        "éco|living",
        "men's 3D",
        "玩具",
    ],
    "discountapplied": [*_EDGE_CASE_AMOUNTS, "10%", "100", "100.01", "none"],
    "totalamount": [*_EDGE_CASE_AMOUNTS, "-2.50", "5-", "98765432109876.55"],
}


def line(**overrides: object) -> dict:
    """Return the default raw sale line with the given column overrides."""
    return {**DEFAULT_SALE_LINE, **overrides}


def make_message(
    message_id: int, received_at: str = "2025-01-05 10:00", **overrides: object
) -> dict:
    """Return a feed message received at the given UTC time."""
    return {
        "message_id": message_id,
        "received_at": parse_utc(received_at),
        **line(**overrides),
    }


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _to_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable, schema: str = SCHEMAS["transactions_raw"]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using the raw sale line schema by default."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def append_rows(data_dir: Path, table_name: str, rows: pa.Table | Iterable) -> str:
    """Append the rows to a table as a new Parquet file and return the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else _to_arrow_table(rows, SCHEMAS[table_name])
    )
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    temp_file = table_dir / "_draft"
    pq.write_table(table, temp_file)
    temp_file.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


def read(data_dir: Path | str, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def split_randomly(table: pa.Table, num_splits: int) -> list[pa.Table]:
    """Split the rows randomly, so duplicates, baskets and sessions span multiple splits."""
    indices = random.Random(num_splits).sample(range(len(table)), len(table))
    return [table.take(indices[split::num_splits]) for split in range(num_splits)]


def _add_edge_case_lines(rows: list[dict], rng: random.Random) -> list[dict]:
    hot_keys = [
        {"customerid": HOUSE_CARD_ID},
        {"storelocation": "1 Big Mall, Hotville, TX 70000"},
        {"productid": 1, "productcategory": "Pantry", "price": "1.00"},
    ]
    for row in rows:
        for hot_key in hot_keys:
            if rng.random() < 1 / 3:
                row.update(hot_key)
        if rng.random() < 0.2:
            row.update(
                {
                    column: rng.choice(values)
                    for column, values in EDGE_CASE_VALUES.items()
                    if rng.random() < 0.6
                }
            )
    rows[0].update(dict.fromkeys(EDGE_CASE_VALUES))
    return rows + rng.choices(rows, k=len(rows) // 20) + [rows[len(rows) // 2]] * 100


def _add_edge_case_uploads(rows: list[dict]) -> list[dict]:
    record = '1,2,3,"$4,000.50",1/2/2024 3:04,cash,"say ""hi""\r\nthere",NA,"",5'
    contents = [
        None,
        "",
        "\n\r\n",
        "\ufeff",
        CSV_HEADER,
        f"\ufeff{CSV_HEADER.upper()}\r{record}\r\r7",
        f"{CSV_HEADER}\n,\n \n",
        f"{CSV_HEADER}\n{record},",
        f'{CSV_HEADER}\n"1"x',
        f'{CSV_HEADER}\n"1',
        f"{CSV_HEADER}, Price \n{record}",
        f'{CSV_HEADER},,Größe\n 9223372036854775808 , +5 ,1e999\n{record},a"b,1',
        CSV_HEADER.replace(",", ";"),
    ]
    upload = {"file_name": "odd.csv", "uploaded_at": parse_utc("2025-01-01")}
    return rows + [
        {**upload, "file_id": -n, "content": content}
        for n, content in enumerate(contents, 1)
    ]


def _add_edge_case_corrections(
    rows: list[dict], feed: list[dict], rng: random.Random
) -> list[dict]:
    midnight = parse_utc("2025-02-01")
    for correction_id in range(-60, 0):
        rows.append(
            {
                "correction_id": correction_id,
                "message_id": rng.choice(
                    [None, -1, *(row["message_id"] for row in feed[:12])]
                ),
                "corrected_at": rng.choice(
                    [None, midnight, midnight + timedelta(days=1)]
                ),
                "change_kind": rng.choice(
                    ["amend", "amend", "void", "hold", "VOID", None]
                ),
                **{
                    name: rng.choice(EDGE_CASE_VALUES[name])
                    for name in ("quantity", "price", "totalamount")
                },
            }
        )
    return rows + rows[-10:]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    """Copy the input tables to `target_dir`, adding edge cases, skew and duplicates, and return its path."""
    rng = random.Random(1)
    tables = {name: read(source_dir, name) for name in INPUT_TABLES}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    # Duplicates of a message must stay identical, so deduplicate here and add new duplicates after mutating the rows.
    rows["transactions_feed"] = list(
        {row["message_id"]: row for row in rows["transactions_feed"]}.values()
    )
    for name in ("transactions_raw", "transactions_feed"):
        rows[name] = _add_edge_case_lines(rows[name], rng)
    # Add two product pairs that are always bought together and have one product in common.
    for day, prices in product(range(1, 5), [("71", "72"), ("72", "73")]):
        visit = {"customerid": int(prices[0]), "transactiondate": f"5/{day}/2024 9:00"}
        rows["transactions_raw"] += [line(price=price, **visit) for price in prices]
    rows["csv_files"] = _add_edge_case_uploads(rows["csv_files"])
    rows["feed_corrections"] = _add_edge_case_corrections(
        rows["feed_corrections"], rows["transactions_feed"], rng
    )
    rows["transactions_export"] += [
        {},
        {"quantity": -(2**31), "price": -INFINITY, "totalamount": NAN},
    ]
    rows["customer_labels"] += [
        {},
        {"customerid": HOUSE_CARD_ID, "segment": " FAMILY "},
    ]
    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    """Write schema-only copies of the input tables to `target_dir` and return its path."""
    for name in INPUT_TABLES:
        append_rows(target_dir, name, read(source_dir, name).slice(0, 0))
    return str(target_dir)
