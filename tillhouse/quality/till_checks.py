"""Point-of-sale anomaly checks: refunds without a matching purchase, and gaps in a store's sales data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.functions.numbers import MONEY, rounded_ratio
from tillhouse.operators.frames import aggregate
from tillhouse.operators.timelines import forward_fill
from tillhouse.storage.scratch import materialize

PURCHASE_KEY = ("customer_id", "product_id")
RETURN_COLUMNS = (
    *PURCHASE_KEY,
    "transaction_timestamp",
    "quantity",
    "unit_price",
    "discount_percent",
    "total_amount",
)
GAP_COLUMNS = ("store_sk", "sale_date")

# Length of the baseline window before a gap. A gap is scored only if this window has enough trading days.
BASELINE_DAYS = 28
MIN_TRADING_DAYS = 7
GAP_PROBABILITY_THRESHOLD = 0.001


def _net_price_expr() -> str:
    """Return SQL for the discounted unit price, falling back to total per unit if the price or discount is invalid."""
    discounted_price = "round(unit_price * CAST(100 - coalesce(discount_percent, 0) AS DECIMAL(5,2)) * 0.01, 2)"
    validated_price = (
        f"IF(coalesce(discount_percent, 0) BETWEEN 0 AND 100, {discounted_price}, NULL)"
    )
    return f"CAST(coalesce({validated_price}, abs({rounded_ratio('total_amount', 'quantity')})) AS {MONEY})"


def match_returns_to_purchases(
    cleaned_sales: DataFrame, shared_cards: Sequence[int] = ()
) -> DataFrame:
    """Match each return (negative quantity) to the customer's latest purchase of that product as of the return.

    Both prices are per unit after the discount. If the purchase had multiple prices, the highest is used as the price
    paid. The `verdict` is `untraceable` if the customer, product or timestamp is null or a shared card was used, and
    otherwise `never_bought`, `above_price_paid`, `matched` or `price_unknown`.
    """
    join_keys = [*PURCHASE_KEY, "transaction_timestamp"]
    is_complete = expr(" AND ".join(f"{column} IS NOT NULL" for column in join_keys))
    priced_sales = cleaned_sales.selectExpr(
        *join_keys, "quantity", f"{_net_price_expr()} AS net_price"
    )
    lines = materialize(
        priced_sales.withColumn(
            "is_traceable", is_complete & ~col("customer_id").isin(*shared_cards)
        )
    )
    returns = lines.filter("quantity < 0")
    events = aggregate(
        lines.filter("is_traceable"),
        join_keys,
        bought="any(quantity > 0)",
        price="max(IF(quantity > 0, net_price, NULL))",
    )
    history = events.join(
        returns.select(*PURCHASE_KEY).distinct(), list(PURCHASE_KEY), "semi"
    ).selectExpr(*join_keys, "IF(bought, struct(price), NULL) AS purchase")
    latest_purchases = forward_fill(
        history, PURCHASE_KEY, "transaction_timestamp", "purchase"
    )
    return returns.join(latest_purchases, join_keys, "left").selectExpr(
        *join_keys,
        "quantity",
        "net_price AS price_refunded",
        "last_time AS bought_at",
        "last_value.price AS price_paid",
        """CASE WHEN NOT is_traceable THEN 'untraceable'
                WHEN bought_at IS NULL THEN 'never_bought'
                WHEN price_refunded > price_paid THEN 'above_price_paid'
                WHEN price_refunded <= price_paid THEN 'matched'
                ELSE 'price_unknown' END AS verdict""",
    )


def find_trading_gaps(
    fact: DataFrame, store_mapping: DataFrame, as_of: date
) -> DataFrame:
    """Find periods before `as_of` in which a canonical store has no sales under any of its store keys.

    Only statistically unlikely gaps are returned, which often indicate missing till files. `chance` is the probability
    of a gap that long, given the store's share of trading days in the preceding `BASELINE_DAYS`. `expected_lines` is
    the number of sale lines expected at the baseline rate. `is_open` marks gaps that last until `as_of`.
    """
    store_day_keys = ["canonical_store_id", "sale_date"]
    date_window = "PARTITION BY canonical_store_id ORDER BY unix_date(sale_date)"
    daily_counts = aggregate(
        fact.filter(f"sale_date < DATE '{as_of}'"), GAP_COLUMNS, lines="count(*)"
    )
    daily_stats = aggregate(
        daily_counts.join(store_mapping, "store_sk"), store_day_keys, lines="sum(lines)"
    ).selectExpr(
        *store_day_keys,
        f"count(*) OVER ({date_window} RANGE {BASELINE_DAYS - 1} PRECEDING) AS trading_days",
        f"sum(lines) OVER ({date_window} RANGE {BASELINE_DAYS - 1} PRECEDING) AS usual_lines",
        f"lead(sale_date, 1, DATE '{as_of}') OVER ({date_window}) AS resumed",
    )
    gaps = daily_stats.filter(f"trading_days >= {MIN_TRADING_DAYS}").selectExpr(
        "canonical_store_id",
        "sale_date + 1 AS first_silent_date",
        "resumed - 1 AS last_silent_date",
        "datediff(resumed, sale_date) - 1 AS silent_days",
        f"usual_lines * silent_days div {BASELINE_DAYS} AS expected_lines",
        f"pow(1 - trading_days / {BASELINE_DAYS + 1}, silent_days) AS chance",
        f"resumed = DATE '{as_of}' AS is_open",
    )
    return gaps.filter(f"chance < {GAP_PROBABILITY_THRESHOLD}")
