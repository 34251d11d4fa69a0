"""Streaming ingestion of CSV uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.models.staging import clean_sales, stage_sales
from tillhouse.operators.frames import aggregate
from tillhouse.sources.uploads import LINE_COLUMNS, REJECT_COLUMNS, parse_uploads
from tillhouse.storage.batch_tables import AppendTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


class UploadLoader:
    """Appends accepted records to `sale_lines`, rejected files to `rejected`, and a row per upload to `load_log`.

    Writes are idempotent: after a restart, Spark replays the same uploads with the same batch ID, and tables that
    already contain that batch skip it.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.sale_lines = AppendTable(warehouse, name)
        self.rejected = AppendTable(warehouse, f"{name}_rejected")
        self.load_log = AppendTable(warehouse, f"{name}_load_log")

    def take(self, batch_id: int, uploads: DataFrame) -> None:
        """Load one micro-batch. The load log is written last, from the rows committed to the other two tables."""
        parsed = materialize(parse_uploads(uploads))
        rejected = self.rejected.append(
            batch_id, parsed.filter("status <> 'ok'").select(*REJECT_COLUMNS)
        )
        accepted = self.sale_lines.append(
            batch_id, parsed.filter("status = 'ok'").select(*LINE_COLUMNS)
        )
        sales = clean_sales(stage_sales(accepted, ["file_id"]), ["file_id"])
        log_entries = (
            uploads.join(rejected.select("file_id", "status"), "file_id", "left")
            .join(
                aggregate(
                    sales, ["file_id"], lines="count(*)", revenue="sum(total_amount)"
                ),
                "file_id",
                "left",
            )
            .selectExpr(
                "file_id",
                "file_name",
                "coalesce(status, 'ok') AS status",
                "coalesce(lines, 0) AS rows_loaded",
                "revenue AS loaded_revenue",
            )
        )
        self.load_log.append(batch_id, log_entries)
