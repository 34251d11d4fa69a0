"""Journals of the feed's fact rows, with back-office amendments and voids, that extend the stored fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit

from tillhouse.functions.keys import product_key
from tillhouse.functions.numbers import repair_number, to_money, round_to_int
from tillhouse.functions.times import as_utc, timestamp_literal
from tillhouse.incremental.feed import Ledger, null_safe_isin, sale_date_filter
from tillhouse.models.definitions import FACT_SALES
from tillhouse.models.fact import FACT_COLUMNS
from tillhouse.operators.frames import top_n_per_group
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Warehouse

_DEFAULT_CORRECTION_COLUMNS = (
    "1 AS sign",
    "bigint(NULL) AS correction_id",
    "CAST(NULL AS TIMESTAMP_LTZ) AS corrected_at",
)
_AMENDED_COLUMNS = {
    "quantity": round_to_int("change.quantity"),
    "unit_price": to_money(repair_number("change.price")),
    "total_amount": to_money(repair_number("change.totalamount")),
    "discount_percent": to_money(repair_number("change.discountapplied", percent=True)),
    "sign": "IF(change.change_kind = 'void', 0, 1)",
    "correction_id": "change.correction_id",
    "corrected_at": "change.corrected_at",
}


def _get_latest_per_message(df: DataFrame) -> DataFrame:
    order_by = [desc_nulls_last("corrected_at"), desc_nulls_last("correction_id")]
    return top_n_per_group(df, ["message_id"], order_by, 1, "rank").drop("rank")


class Journal(Ledger):
    """A ledger of fact rows, stored in `<view>_journal`, that supports corrections. The view exposes the active rows.

    A correction reverses the line item's latest entry with `sign` -1 and appends a replacement. A void's replacement
    has `sign` 0: it is excluded from results, but lets a later amendment restore the line item and makes earlier or
    duplicate corrections no-ops.
    """

    def __init__(
        self, warehouse: Warehouse, view: str, run_time: datetime | None = None
    ) -> None:
        self.view = view
        self.run_time = as_utc(run_time)
        columns = [
            *FACT_COLUMNS,
            "customer_id",
            "product_id",
            *FACT_SALES.stamped(self.run_time),
            *_DEFAULT_CORRECTION_COLUMNS,
        ]
        super().__init__(warehouse, f"{view}_journal", columns)
        if self.batches:
            warehouse.publish_view(view, self._view_query())

    def append(
        self, batch_id: int, df: DataFrame, span_of: str | None = None
    ) -> DataFrame:
        """Append a batch of entries and republish the view to include it."""
        stored_df = super().append(batch_id, df, span_of)
        self.warehouse.publish_view(self.view, self._view_query())
        return stored_df

    def correct(self, corrections_df: DataFrame) -> None:
        """Apply each line item's latest amendment or void if it is newer than the last correction applied."""
        valid_df = corrections_df.filter(
            "change_kind IN ('amend', 'void') AND message_id IS NOT NULL"
        )
        with scratch_scope(self.warehouse.spark):
            latest_df = materialize(_get_latest_per_message(valid_df)).selectExpr(
                "message_id", "struct(*) AS change"
            )
            min_id, max_id = latest_df.selectExpr(
                "min(message_id)", "max(message_id)"
            ).first()
            entries_df = (
                self.read()
                .filter("sign >= 0")
                .filter(col("message_id").between(lit(min_id), lit(max_id)))
            )
            superseded_df = _get_latest_per_message(
                entries_df.join(latest_df, "message_id")
            ).filter(
                "(change.corrected_at, change.correction_id) > (corrected_at, correction_id)"
            )
            reversals_df = superseded_df.filter("sign = 1").withColumn("sign", lit(-1))
            column_exprs = _AMENDED_COLUMNS | {
                "_fact_created_at": timestamp_literal(self.run_time)
            }
            corrected_df = superseded_df.withColumns(
                {column: F.expr(expr) for column, expr in column_exprs.items()}
            )
            replacements_df = corrected_df.withColumn(
                "product_sk", F.expr(product_key("product_category", "unit_price"))
            )
            self.append(
                self.next_batch,
                reversals_df.union(replacements_df)
                .drop("change")
                .sortWithinPartitions("sale_date"),
            )

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's changes, with `sign` 1 for an insert and -1 for a reversal."""
        return self.batch(batch_id).filter("sign <> 0")

    def changes_before(
        self, batch_id: int, sale_dates: Sequence[date | None] | None = None
    ) -> DataFrame:
        """Return all `changes` before a batch, optionally filtered to `sale_dates` (see `get_sale_dates`)."""
        return (
            self.read(before=batch_id)
            .filter("sign <> 0")
            .filter("true" if sale_dates is None else sale_date_filter(sale_dates))
        )

    def standing(self, before: int | None = None) -> DataFrame:
        """Return the active entries (inserts with no reversal), either now or as of just before the given batch."""
        return self.warehouse.spark.sql(
            self._standing(f"_batch < {self.next_batch if before is None else before}")
        )

    def _standing(self, batches: str = "true") -> str:
        inserts_sql, reversals_sql = (
            f"(SELECT * FROM {self.qualified_name} WHERE sign = {sign} AND {batches})"
            for sign in (1, -1)
        )
        join_condition = "line.message_id = back.message_id AND line.correction_id <=> back.correction_id"
        return f"SELECT * FROM {inserts_sql} AS line ANTI JOIN {reversals_sql} AS back ON {join_condition}"

    def _view_query(self) -> str:
        return f"SELECT message_id, correction_id, {', '.join(FACT_COLUMNS)} FROM ({self._standing()})"


class FactJournal(Journal):
    """The journal for a warehouse's base fact table. Once it has a batch, `fact_sales` is the union of both.

    The base files are never rewritten. The journal is tied to that build, so the next build starts without one.
    """

    def __init__(self, warehouse: Warehouse, run_time: datetime | None = None) -> None:
        self.home = warehouse
        self.built = warehouse.adopt(FACT_SALES.name, FACT_SALES.partition_by)
        self._history = f"{FACT_SALES.name}_history"
        if not warehouse.shows(self._history, self.built.folder):
            warehouse.register(
                self._history,
                self.built.folder,
                self.built.columns,
                self.built.partition_by,
            )
        updates_warehouse = warehouse.at(
            f"{warehouse.folder(FACT_SALES.name)}/updates-{self.built.number}"
        )
        super().__init__(updates_warehouse, FACT_SALES.name, run_time)

    @property
    def position(self) -> dict[str, int]:
        """The base fact version and batch count that `fact_sales` currently reflects."""
        return {"fact_version": self.built.number, "batches": self.next_batch}

    def history(self) -> DataFrame:
        """Return the rows of the base fact table."""
        return self.home.table(self._history)

    def changes_before(
        self, batch_id: int, sale_dates: Sequence[date | None] | None = None
    ) -> DataFrame:
        """Return the base rows as inserts, plus the journal's changes before a batch.

        If `sale_dates` is given, filter to those dates and read only their monthly partitions.
        """
        history_df = self.history().selectExpr("*", "1 AS sign")
        if sale_dates is not None:
            years = (day and day.year for day in sale_dates)
            months = (day and day.month for day in sale_dates)
            history_df = history_df.filter(
                null_safe_isin("sale_year", years)
                & null_safe_isin("sale_month", months)
                & sale_date_filter(sale_dates)
            )
        return (
            history_df.unionByName(
                super().changes_before(batch_id, sale_dates), allowMissingColumns=True
            )
            if batch_id
            else history_df
        )

    def _view_query(self) -> str:
        shared_columns = (*FACT_COLUMNS, *FACT_SALES.stamps)
        select_list = ", ".join(
            name if name in shared_columns else "NULL"
            for name in self.history().columns
        )
        history_table = self.home.qualified(self._history)
        return f"SELECT * FROM {history_table} UNION ALL SELECT {select_list} FROM ({self._standing()})"
