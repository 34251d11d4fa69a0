"""Alerts for sales of slow-moving or new products."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.frames import filter_not_null

INPUT_COLUMNS = ("message_id", "product_sk", "sale_date", "quantity")


def build_sale_alerts(sales_df: DataFrame, slow_movers_df: DataFrame) -> DataFrame:
    """Return an alert for each sale line whose product is flagged in, or missing from, the slow-mover mart."""
    products_df = slow_movers_df.select("product_sk", "is_slow_mover", "last_sold_date")
    joined_df = filter_not_null(sales_df, "product_sk").join(
        products_df, "product_sk", "left"
    )
    return joined_df.filter("is_slow_mover IS NOT FALSE").selectExpr(
        "message_id",
        "IF(is_slow_mover, 'slow_mover', 'new_product') AS alert",
        "product_sk",
        "sale_date",
        "quantity",
        "last_sold_date",
        "datediff(sale_date, last_sold_date) AS days_since_last_sale",
    )
