"""Live customer profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import MONEY_SUM
from tillhouse.models.segments import top_category_expr
from tillhouse.operators.frames import aggregate, filter_not_null
from tillhouse.storage.batch_tables import KeyedTable
from tillhouse.storage.warehouse import Warehouse

CUSTOMER_CATEGORY_KEY = ("customer_sk", "product_category")
COLUMNS = (*CUSTOMER_CATEGORY_KEY, "transaction_timestamp", "total_amount")

PROFILES_QUERY = f"""
    SELECT customer_sk, min(first_at) AS first_seen_at, max(last_at) AS last_seen_at, sum(lines) AS line_count,
           CAST(sum(spend) AS {MONEY_SUM}) AS total_spent,
           {top_category_expr("spend")}.product_category AS top_category, {top_category_expr("spend")}.spend AS top_category_spend
    FROM {{totals}}
    GROUP BY customer_sk
"""


class CustomerProfiles:
    """Maintains the view `name` with one row per customer: first and last activity, line count, spend and top category.

    Totals are stored per customer and category because a return can change the top category. Each micro-batch only
    adds deltas, and map-side aggregation limits skew from hot keys such as a store's shared loyalty card.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse, self._name = warehouse, name
        merge_aggregates = {
            "first_at": "min",
            "last_at": "max",
            "lines": "sum",
            "spend": "sum",
        }
        self._totals = KeyedTable(
            warehouse, f"{name}_categories", CUSTOMER_CATEGORY_KEY, merge_aggregates
        )

    def take(self, batch_id: int, sales_df: DataFrame) -> None:
        """Merge a micro-batch of sale lines into the running totals and publish the view."""
        totals_df = aggregate(
            filter_not_null(sales_df, "customer_sk"),
            CUSTOMER_CATEGORY_KEY,
            first_at="min(transaction_timestamp)",
            last_at="max(transaction_timestamp)",
            lines="count(*)",
            spend="sum(total_amount)",
        )
        self._totals.add(batch_id, totals_df)
        self.publish()

    def publish(self) -> DataFrame:
        """Publish the view, and return its rows."""
        self._warehouse.publish_view(
            self._name, PROFILES_QUERY.format(totals=self._totals.qualified_name)
        )
        return self._warehouse.table(self._name)
