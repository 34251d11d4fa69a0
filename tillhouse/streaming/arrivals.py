"""Late-data routing and windowed aggregates. Lateness depends only on each line's event time and ingestion time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from tillhouse.operators.frames import aggregate
from tillhouse.storage.batch_tables import AppendTable
from tillhouse.storage.warehouse import Warehouse

ALLOWED_LATENESS = timedelta(hours=24)
WINDOW_DURATION = "60 minutes"
SLIDE_DURATION = "15 minutes"
WINDOW_KEY = ("window_start", "window_end", "store_sk")
WINDOW_COLUMNS = ("store_sk", "transaction_timestamp", "total_amount")

_DELAY_SECONDS_SQL = (
    "(unix_micros(received_at) - unix_micros(transaction_timestamp)) * 0.000001BD"
)
_ARRIVAL_STATUS_SQL = f"""CASE WHEN transaction_timestamp IS NULL THEN 'undated'
                   WHEN {_DELAY_SECONDS_SQL} < 0 THEN 'early'
                   WHEN {_DELAY_SECONDS_SQL} > {ALLOWED_LATENESS.total_seconds()} THEN 'late'
                   ELSE 'on_time' END"""


class ArrivalRouter:
    """Appends each sale line to `on_time`, or to `diverted` if it is late, future-dated or has no event time."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.on_time = AppendTable(warehouse, f"{name}_on_time")
        self.diverted = AppendTable(warehouse, f"{name}_diverted")

    def take(self, batch_id: int, sales_df: DataFrame) -> None:
        """Add `status` and `delay_seconds` to each sale line and route it by status."""
        classified_df = sales_df.selectExpr(
            "*",
            f"{_ARRIVAL_STATUS_SQL} AS status",
            f"bigint(floor({_DELAY_SECONDS_SQL})) AS delay_seconds",
        )
        self.on_time.append(batch_id, classified_df.filter("status = 'on_time'"))
        self.diverted.append(batch_id, classified_df.filter("status <> 'on_time'"))


def aggregate_store_windows(sales_df: DataFrame) -> DataFrame:
    """Compute line count and revenue per store over sliding windows, using only on-time sale lines."""
    windows_df = aggregate(
        sales_df.filter(f"store_sk IS NOT NULL AND {_ARRIVAL_STATUS_SQL} = 'on_time'"),
        ["store_sk", window("transaction_timestamp", WINDOW_DURATION, SLIDE_DURATION)],
        line_count="count(*)",
        revenue="sum(total_amount)",
    )
    return windows_df.selectExpr(
        "store_sk",
        "window.start AS window_start",
        "window.end AS window_end",
        "line_count",
        "revenue",
    )
