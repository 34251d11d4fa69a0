"""Transactions: line items grouped by customer and timestamp, with null treated as a valid value for either key.

The models are SQL templates over `{fact}` because the warehouse publishes `MULTI_ITEM_QUERY` as a catalog view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.keys import packed_key
from tillhouse.functions.numbers import rounded_ratio

COLUMNS = ("customer_sk", "transaction_timestamp", "product_sk")

PRODUCT_COUNTS_QUERY = """
    SELECT customer_sk, transaction_timestamp, count(product_sk) AS product_count
    FROM (SELECT DISTINCT customer_sk, transaction_timestamp, product_sk FROM {fact})
    GROUP BY ALL
"""

# A transaction has multiple products if its min and max product keys differ, so only those two values are shuffled.
MULTI_ITEM_QUERY = f"""
    SELECT customer_sk, count(*) AS total_txns, count_if(has_several) AS multi_item_txns,
           {rounded_ratio("count_if(has_several)", "count(*)", places=3, as_type="DECIMAL(4,3)")}
               AS pct_multi_item_txns
    FROM (SELECT customer_sk, min(product) <> max(product) AS has_several
          FROM (SELECT customer_sk, transaction_timestamp, {packed_key("string(product_sk)")} AS product FROM {{fact}})
          GROUP BY customer_sk, transaction_timestamp)
    GROUP BY ALL
    ORDER BY total_txns DESC, customer_sk
"""


def count_products_per_transaction(fact: DataFrame) -> DataFrame:
    """Count the distinct products in each transaction."""
    return fact.sparkSession.sql(PRODUCT_COUNTS_QUERY, fact=fact)


def compute_multi_item_rates(fact: DataFrame) -> DataFrame:
    """Compute each customer's count and share of multi-product transactions, sorted by total transactions descending."""
    return fact.sparkSession.sql(MULTI_ITEM_QUERY, fact=fact)
