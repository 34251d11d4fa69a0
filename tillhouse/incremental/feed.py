"""Exactly-once batch ingestion of feed messages.

New sale lines are first appended to a `Ledger`, and each downstream table then processes the ledger's batches. Every
step writes one numbered batch atomically, so no line is lost or double-counted, regardless of late arrivals, batch
boundaries, replays or interruptions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import TimestampType

from tillhouse.functions.times import EPOCH, FIRST_GREGORIAN_DAY, SECONDS_PER_HOUR
from tillhouse.models.fact import keyed_sales
from tillhouse.storage.batch_tables import AppendTable
from tillhouse.storage.warehouse import Warehouse

MESSAGE_COLUMNS = ("message_id", "received_at")

_RECEIVED_HOUR = f"floor(unix_seconds(received_at) / {SECONDS_PER_HOUR})"


def split_into_batches(df: DataFrame, column: str, batches: int) -> list[DataFrame]:
    """Split a DataFrame into roughly equal batches by consecutive ranges of a non-null integer or timestamp column.

    The filters compare against literals, so predicate pushdown lets each batch read only its part of a Parquet table.
    """
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    to_number, from_number = (
        ("unix_micros", "timestamp_micros") if is_timestamp else ("bigint", "bigint")
    )
    quantiles = ", ".join(f"{n / batches}D" for n in range(1, batches))
    bounds = (
        quantiles
        and df.selectExpr(
            f"percentile_approx({to_number}({column}), array({quantiles}))"
        ).first()[0]
    )
    if not bounds:
        return [df]
    predicates = [
        "false",
        *(f"{column} <= {from_number}({bound})" for bound in bounds),
        "true",
    ]
    return [
        df.filter(f"{current} AND NOT ({previous})")
        for previous, current in pairwise(predicates)
    ]


def get_sale_dates(df: DataFrame) -> list[date | None]:
    """Collect the distinct sale dates to the driver. The result size is bounded by the number of calendar days."""
    epoch_days, has_nulls = df.selectExpr(
        "collect_set(unix_date(sale_date))", "bool_or(sale_date IS NULL)"
    ).first()
    return [EPOCH + timedelta(day) for day in sorted(epoch_days)] + (
        [None] if has_nulls else []
    )


def null_safe_isin(column: str, values: Iterable[object]) -> Column:
    """Build an `isin` filter in which `None` matches nulls. It can be pushed down to Parquet and the catalog."""
    values = set(values)
    return col(column).isin(sorted(values - {None})) | (
        isnull(column) & lit(None in values)
    )


def sale_date_filter(sale_dates: Sequence[date | None]) -> Column:
    """Build a filter for dates from `get_sale_dates`. Pre-Gregorian dates use a range, which may match extra rows."""
    pre_gregorian_dates = {
        day for day in sale_dates if day and day < FIRST_GREGORIAN_DAY
    }
    in_legacy_range = col("sale_date") <= FIRST_GREGORIAN_DAY
    return null_safe_isin("sale_date", set(sale_dates) - pre_gregorian_dates) | (
        in_legacy_range & lit(bool(pre_gregorian_dates))
    )


class Ledger(AppendTable):
    """Append-only log of sale lines: `MESSAGE_COLUMNS` followed by `columns`, SQL expressions over `keyed_sales`."""

    def __init__(self, warehouse: Warehouse, name: str, columns: Sequence[str]) -> None:
        super().__init__(warehouse, name)
        self._columns = [column for column in columns if column not in MESSAGE_COLUMNS]

    def admit(self, messages: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Deduplicate messages, append the new ones as `batch_id` (default: the next batch) and return their lines."""
        new_messages = messages.dropDuplicates(["message_id"])
        if (existing := self.received_with(messages)) is not None:
            new_messages = new_messages.join(existing, "message_id", "anti")
        lines = keyed_sales(new_messages, MESSAGE_COLUMNS).selectExpr(
            *MESSAGE_COLUMNS, *self._columns
        )
        # Every file has some null and incorrect dates, so data skipping on sale_date only works if rows are sorted.
        sorted_lines = (
            lines.sortWithinPartitions("sale_date")
            if "sale_date" in self._columns
            else lines
        )
        return self.append(
            self.next_batch if batch_id is None else batch_id,
            sorted_lines,
            span_of=_RECEIVED_HOUR,
        )

    def received_with(self, messages: DataFrame) -> DataFrame | None:
        """Return stored lines the messages may duplicate, or `None`. Duplicates keep their original `received_at`."""
        hours = (
            messages.selectExpr(f"collect_set({_RECEIVED_HOUR})").first()[0]
            if self.batches
            else []
        )
        if not (batch_ids := self.batches_spanning(hours)):
            return None
        start, end = (
            f"timestamp_seconds({hour * SECONDS_PER_HOUR})"
            for hour in (min(hours), max(hours) + 1)
        )
        return self.batch(*batch_ids).filter(
            f"received_at >= {start} AND received_at < {end}"
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's lines with a `sign` column: 1 for an insert, -1 for a retraction."""
        return self.batch(batch_id).selectExpr("*", "1 AS sign")

    def changes_before(
        self, batch_id: int, sale_dates: Sequence[date | None]
    ) -> DataFrame:
        """Return all `changes` before `batch_id` for the given sale dates (see `get_sale_dates`)."""
        return (
            self.read(before=batch_id)
            .filter(sale_date_filter(sale_dates))
            .selectExpr("*", "1 AS sign")
        )

    def with_same_days(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return a batch's `changes` and the prior changes for the same sale dates."""
        changes = self.changes(batch_id)
        return changes, self.changes_before(batch_id, get_sale_dates(changes))
