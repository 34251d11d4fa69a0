"""Proposed data repairs: backfilling missing prices and mapping duplicate stores to a canonical id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aggregate, filter_not_null, with_group_totals
from tillhouse.operators.similar_texts import group_similar_texts
from tillhouse.operators.timelines import forward_fill
from tillhouse.storage.scratch import materialize

PRICE_COLUMNS = ("customer_id", "product_id", "transaction_timestamp", "unit_price")

MAX_EDIT_DISTANCE = 4


def backfill_prices(cleaned_sales: DataFrame) -> DataFrame:
    """For each sale with a null price, return its product's latest price as of the sale and that price's timestamp.

    If the product had multiple prices at that timestamp, the lowest is proposed.
    """
    join_keys = ["product_id", "transaction_timestamp"]
    lines = materialize(cleaned_sales.select(*PRICE_COLUMNS))
    prices = aggregate(
        filter_not_null(lines, *join_keys), join_keys, price="min(unit_price)"
    )
    return (
        lines.filter("unit_price IS NULL")
        .join(
            forward_fill(prices, ["product_id"], "transaction_timestamp", "price"),
            join_keys,
            "left",
        )
        .selectExpr(
            "customer_id",
            *join_keys,
            "last_value AS filled_price",
            "last_time AS price_seen_at",
        )
    )


def find_duplicate_stores(stores: DataFrame) -> DataFrame:
    """Assign each row of the store dimension to a group of duplicates by fuzzy matching on its location.

    Locations are normalised to lower-case ASCII letters and digits. Two match if they start with the same house
    number and are at most `MAX_EDIT_DISTANCE` edits apart. The variant with the most sales is the canonical one.
    """
    locations = materialize(
        stores.selectExpr(
            "store_id",
            "sale_rows",
            "lower(regexp_replace(store_location, '[^A-Za-z0-9]+', '')) AS spelling",
            "regexp_extract(spelling, '^[0-9]*', 0) AS block",
            "substr(spelling, length(block) + 1) AS text",
        ).drop("spelling")
    )
    groups = group_similar_texts(locations.filter("block <> ''"), MAX_EDIT_DISTANCE)
    members = materialize(
        locations.join(groups, ["block", "text"], "left").selectExpr(
            "store_id", "sale_rows", "coalesce(string(group), store_id) AS group"
        )
    )
    return with_group_totals(
        members,
        ["group"],
        canonical_store_id="min(struct(-sale_rows, store_id)).store_id",
        group_size="count(*)",
        group_sale_rows="sum(sale_rows)",
    ).drop("group", "sale_rows")


def build_canonical_store_mapping(stores: DataFrame) -> DataFrame:
    """Map each `store_sk` to its `canonical_store_id`. The result is materialized so that Spark knows its size."""
    return materialize(
        find_duplicate_stores(stores).selectExpr(
            "store_id AS store_sk", "canonical_store_id"
        )
    )
