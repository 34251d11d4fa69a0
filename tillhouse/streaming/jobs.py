"""Jobs that stream a data folder's feed or uploads, and return the live table once all available data is processed.

When rerun on the same `warehouse`, a job reads only new files. If `every` sets a trigger interval, such as
`"1 minute"`, it keeps running instead. Each message is counted exactly once, however late it or a duplicate arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.basket_pairs import (
    PAIR_KEY,
    PAIR_MERGE_AGGREGATES,
    get_affected_basket_items,
)
from tillhouse.incremental.feed import Ledger
from tillhouse.incremental.kpis import (
    DAILY_MERGE_AGGREGATES,
    DAILY_METRICS_QUERY,
    compute_daily_deltas,
)
from tillhouse.models import basket_pairs, kpis, slow_movers
from tillhouse.models.fact import FACT_COLUMNS
from tillhouse.models.readers import read_sales
from tillhouse.sources.tables import stream_table
from tillhouse.storage.batch_tables import AppendTable, KeyedTable
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import alerts, arrivals, profiles, sessions
from tillhouse.streaming.running import start_feed_stream, start
from tillhouse.streaming.uploads import UploadLoader


def stream_fact_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming sale lines, add surrogate keys, and append each line to `live_fact_sales` exactly once."""
    ledger = Ledger(
        warehouse or Warehouse.scratch(spark), "live_fact_sales", FACT_COLUMNS
    )
    start_feed_stream(data_dir, ledger, every=every).awaitTermination()
    return ledger.read()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each CSV upload into `uploaded_sales` as it arrives, and return the load log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "uploaded_sales"
    loader = UploadLoader(warehouse, name)
    start(
        stream_table(spark, data_dir, "csv_files"), loader.take, warehouse, name, every
    ).awaitTermination()
    return loader.load_log.read()


def stream_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain transactions, revenue and units per sale date and category in `live_daily_kpis`, including late data."""
    warehouse, name = warehouse or Warehouse.scratch(spark), "live_daily_kpis"
    ledger = Ledger(warehouse, f"{name}_lines", kpis.COLUMNS)
    totals_table = KeyedTable(
        warehouse, f"{name}_tallies", kpis.DAY_CATEGORY_KEY, DAILY_MERGE_AGGREGATES
    )
    query = DAILY_METRICS_QUERY.format(tallies=totals_table.qualified_name)

    def process_batch(batch_id: int, _: DataFrame) -> None:
        totals_table.add(
            batch_id, compute_daily_deltas(*ledger.with_same_days(batch_id))
        )
        warehouse.publish_view(name, query)

    start_feed_stream(data_dir, ledger, process_batch, every).awaitTermination()
    warehouse.publish_view(name, query)
    return warehouse.table(name)


def stream_store_windows(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain revenue per store in `live_store_windows`, over one-hour windows that slide every 15 minutes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "live_store_windows"
    windows_table = KeyedTable(
        warehouse, name, arrivals.WINDOW_KEY, {"line_count": "sum", "revenue": "sum"}
    )

    def process_batch(batch_id: int, sales_df: DataFrame) -> None:
        windows_table.add(batch_id, arrivals.aggregate_store_windows(sales_df))

    start_feed_stream(
        data_dir,
        Ledger(warehouse, f"{name}_lines", arrivals.WINDOW_COLUMNS),
        process_batch,
        every,
    ).awaitTermination()
    return windows_table.read()


def stream_late_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Quarantine and return sale lines that are over a day late, are future-dated or have no valid timestamp."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "live_arrivals"
    router = arrivals.ArrivalRouter(warehouse, name)
    start_feed_stream(
        data_dir, Ledger(warehouse, f"{name}_lines", FACT_COLUMNS), router.take, every
    ).awaitTermination()
    return router.diverted.read().select(
        "message_id",
        "status",
        "received_at",
        "transaction_timestamp",
        "delay_seconds",
        "store_sk",
        "total_amount",
    )


def stream_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each customer's first and last activity, spend and top category in `live_customer_profiles`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "live_customer_profiles"
    customer_profiles = profiles.CustomerProfiles(warehouse, name)
    ledger = Ledger(warehouse, f"{name}_lines", profiles.COLUMNS)
    start_feed_stream(
        data_dir, ledger, customer_profiles.take, every
    ).awaitTermination()
    return customer_profiles.publish()


def stream_shopping_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each customer's sale lines into `live_shopping_sessions`, splitting on gaps of over 30 minutes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "live_shopping_sessions"
    sessionizer = sessions.ShoppingSessions(warehouse, name)
    start_feed_stream(
        data_dir,
        Ledger(warehouse, f"{name}_lines", sessions.COLUMNS),
        sessionizer.take,
        every,
    ).awaitTermination()
    return sessionizer.publish()


def stream_basket_pairs(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain counts of products bought together in `live_basket_pairs`, even when a basket spans micro-batches."""
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "live_basket_pairs"
    ledger = Ledger(warehouse, f"{name}_lines", basket_pairs.COLUMNS)
    pairs_table = KeyedTable(warehouse, name, PAIR_KEY, PAIR_MERGE_AGGREGATES)

    def process_batch(batch_id: int, _: DataFrame) -> None:
        pairs_table.add(
            batch_id,
            basket_pairs.count_product_pairs(
                get_affected_basket_items(*ledger.with_same_days(batch_id)), "counted"
            ),
        )

    start_feed_stream(data_dir, ledger, process_batch, every).awaitTermination()
    return pairs_table.read()


def stream_slow_mover_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append an alert to `live_sale_alerts` for each sale line of a slow mover or a product with no sales history.

    The slow-mover mart is persisted on the first run, so a restarted stream uses the same snapshot.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    name = "live_sale_alerts"
    alerts_table = AppendTable(warehouse, name)
    mart_table = AppendTable(warehouse, f"{name}_products")
    if not mart_table.batches:
        mart_table.append(
            0,
            slow_movers.flag_slow_movers(
                read_sales(spark, data_dir, *slow_movers.FLAG_COLUMNS)
            ),
        )

    def process_batch(batch_id: int, sales_df: DataFrame) -> None:
        alerts_table.append(
            batch_id, alerts.build_sale_alerts(sales_df, mart_table.read())
        )

    start_feed_stream(
        data_dir,
        Ledger(warehouse, f"{name}_lines", alerts.INPUT_COLUMNS),
        process_batch,
        every,
    ).awaitTermination()
    return alerts_table.read()
