"""Restartable streaming queries. Each stores its checkpoint in the warehouse, alongside its output tables.

If `every` sets a trigger interval, such as `"1 minute"`, a query runs until stopped. Otherwise it processes the data
available at startup and terminates. In both cases it resumes from the checkpoint of the query with the same name.

No query uses Spark's state store, which would either grow without bound or drop data behind the watermark. Messages
are deduplicated against a persisted ledger, and running totals are kept in the output tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.incremental.feed import Ledger
from tillhouse.sources.tables import stream_feed
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Warehouse

BatchHandler = Callable[[int, DataFrame], object]


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `handler` with the ID and rows of each micro-batch.

    After a restart, Spark may replay the last batch with the same ID, so `handler` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read the batch back in the warehouse's session, which has up-to-date table metadata.
        with scratch_scope(warehouse.spark):
            handler(batch_id, materialize(batch_df, warehouse.spark))

    return (
        stream_df.writeStream.queryName(f"{warehouse.schema}_{name}")
        .option("checkpointLocation", f"{warehouse.folder('_streams')}/{name}")
        .trigger(**{"processingTime": every} if every else {"availableNow": True})
        .foreachBatch(process_batch)
        .start()
    )


def start_feed_stream(
    data_dir: str,
    ledger: Ledger,
    handler: BatchHandler | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Stream a data folder's feed into the ledger, passing each micro-batch's deduplicated sale lines to `handler`."""

    def ingest_batch(batch_id: int, messages_df: DataFrame) -> None:
        new_sales_df = ledger.admit(messages_df, batch_id)
        if handler:
            handler(batch_id, new_sales_df)

    return start(
        stream_feed(ledger.warehouse.spark, data_dir),
        ingest_batch,
        ledger.warehouse,
        ledger.name,
        every,
    )
