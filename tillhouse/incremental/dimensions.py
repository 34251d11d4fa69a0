"""Upserts of new and corrected sales into the customer and product dimensions, without rescanning history."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame

from tillhouse.functions.keys import customer_key, product_key
from tillhouse.functions.times import as_utc
from tillhouse.incremental.following import IncrementalModel
from tillhouse.models import definitions, dimensions
from tillhouse.operators.frames import (
    aggregate,
    filter_not_null,
    filter_by_keys,
    join_null_safe,
)
from tillhouse.storage import files
from tillhouse.storage.batch_tables import TOMBSTONE_COLUMN
from tillhouse.storage.scratch import materialize


class IncrementalDimension(IncrementalModel):
    """A dimension aggregated from sale lines. `COMPARED` lists the columns that new lines can change.

    Keys and labels from the base table are preserved, including manually curated ones.
    """

    COMPARED: ClassVar[Sequence[str]]

    @abstractmethod
    def tallies(self, lines: DataFrame) -> DataFrame:
        """Compute partial aggregates to merge into the state, one row per key."""

    def apply(self, batch_id: int) -> None:
        """Merge the batch's aggregates. Min and max cannot be retracted, so corrected keys are recomputed."""
        changes = self.journal.changes(batch_id)
        if changes.filter("sign < 0").isEmpty():
            self.state.add(batch_id + 1, self.stamped(self.tallies(changes)))
            return
        keys = materialize(self.tallies(changes).select(*self.KEY))
        base = self.state.lookup(keys, before=self.start + 1).drop(*self.MODEL.stamps)
        partial_aggs = base.unionByName(
            self.tallies(
                filter_by_keys(self.journal.standing(before=batch_id + 1), keys)
            )
        )
        recomputed = aggregate(
            partial_aggs.selectExpr("*", "true AS occurs").unionByName(
                keys, allowMissingColumns=True
            ),
            self.KEY,
            **{name: f"{agg_func}({name})" for name, agg_func in self.COMBINE.items()},
            **{TOMBSTONE_COLUMN: "count(occurs) = 0"},
        )
        self.state.replace(batch_id + 1, self.stamped(recomputed))

    def with_merge_result(self) -> DataFrame:
        """Return the current rows, each marked as inserted, updated or unchanged since the last full build."""
        values = f"struct({', '.join(self.COMPARED)})"
        base = self.built.selectExpr(*self.KEY, f"{values} AS starting")
        return join_null_safe(self.rows(), base, self.KEY, "left").selectExpr(
            "* EXCEPT (starting)",
            f"IF(starting IS NULL, 'inserted', IF(starting <=> {values}, 'unchanged', 'updated')) AS merge_result",
        )


class CustomerDimension(IncrementalDimension):
    """Customer dimension. `is_active` is computed on read, so changing the as-of time rewrites no rows."""

    MODEL = definitions.DIM_CUSTOMERS
    KEY = ("customer_id",)
    COMBINE = {
        "first_seen_at": "min",
        "last_seen_at": "max",
        "customer_sk": "max",
        "customer_segment": "max",
    }
    COMPARED = ("first_seen_at", "last_seen_at", "is_active")

    def judge_at(self, as_of: datetime) -> None:
        """Set the as-of time for `is_active`, effective from the next `catch_up`."""
        files.append_record(
            self.updates.spark,
            self.updates.location,
            {"as_of": as_utc(as_of).isoformat()},
        )

    def starting_rows(self) -> DataFrame:
        """Return the customer activity ranges from the base table."""
        return self.stamped(self.built).select(
            *self.KEY, *self.COMBINE, *self.MODEL.stamps
        )

    def tallies(self, lines: DataFrame) -> DataFrame:
        """Compute each customer's first-seen and last-seen timestamps in the given lines."""
        null_columns = (
            "string(NULL) AS customer_sk",
            "string(NULL) AS customer_segment",
        )
        return dimensions.compute_customer_activity_ranges(lines).selectExpr(
            "*", *null_columns
        )

    def columns(self) -> Sequence[str]:
        """Return the dimension's column expressions, with `is_active` as of the time last set by `judge_at`."""
        as_of_record = files.read_latest_record(
            self.updates.spark, self.updates.location
        )
        as_of = (
            datetime.fromisoformat(as_of_record["as_of"])
            if as_of_record
            else self.journal.run_time
        )
        return [
            f"coalesce(customer_sk, {customer_key('customer_id')}) AS customer_sk",
            *("customer_id", "first_seen_at", "last_seen_at"),
            f"coalesce(customer_segment, '{dimensions.UNASSIGNED_SEGMENT}') AS customer_segment",
            f"{dimensions.is_active('last_seen_at', as_of)} AS is_active",
        ]


class ProductDimension(IncrementalDimension):
    """Product dimension. The state stores the discount sum and count, so the average is rounded only once."""

    MODEL = definitions.DIM_PRODUCTS
    KEY = dimensions.PRODUCT_NATURAL_KEY
    COMBINE = {
        "sample_raw_product_id": "min",
        "discount_sum": "sum",
        "discount_count": "sum",
        "product_sk": "max",
    }
    COMPARED = ("sample_raw_product_id", "avg_discount_percent")

    def starting_rows(self) -> DataFrame:
        """Return the base products joined with discount aggregates from the base fact table."""
        discounts = aggregate(
            filter_not_null(self.journal.history(), *self.KEY),
            self.KEY,
            **dimensions.DISCOUNT_AGGREGATES,
        )
        products = self.stamped(self.built).join(discounts, list(self.KEY), "left")
        return products.select(*self.KEY, *self.COMBINE, *self.MODEL.stamps)

    def tallies(self, lines: DataFrame) -> DataFrame:
        """Compute the minimum raw product ID and the discount aggregates per product."""
        return dimensions.aggregate_products(lines).selectExpr(
            "*", "string(NULL) AS product_sk"
        )

    def columns(self) -> Sequence[str]:
        """Return the dimension's column expressions."""
        return [
            f"coalesce(product_sk, {product_key(*self.KEY)}) AS product_sk",
            *dimensions.PRODUCT_ATTRIBUTES,
        ]
