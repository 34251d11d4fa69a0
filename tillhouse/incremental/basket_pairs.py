"""Incremental product co-occurrence counts, handling corrections and baskets that span multiple batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.incremental.feed import get_sale_dates
from tillhouse.incremental.following import IncrementalModel
from tillhouse.incremental.journal import FactJournal
from tillhouse.models import definitions
from tillhouse.models.basket_pairs import (
    BASKET_KEY,
    COLUMNS,
    KEYS,
    count_product_pairs,
    support,
)
from tillhouse.operators.cooccurrence import symmetric_pairs_expr
from tillhouse.operators.frames import (
    aggregate,
    filter_not_null,
    filter_by_keys,
    pack_keys,
    unpack_keys,
)
from tillhouse.storage.batch_tables import TOMBSTONE_COLUMN, AppendTable
from tillhouse.storage.scratch import materialize

PAIR_KEY = ("product_a", "product_b")
PAIR_MERGE_AGGREGATES = {"cooccurrence_count": "sum", "last_seen_date": "max"}


def get_affected_basket_items(
    changes: DataFrame, prior_changes: DataFrame
) -> DataFrame:
    """Materialize the items of affected baskets, with their current (`lines`) and previous (`counted`) line counts."""
    lines, candidates = (
        pack_keys(filter_not_null(df, *COLUMNS), *KEYS)
        for df in (changes, prior_changes)
    )
    prior_lines = filter_by_keys(candidates, lines.select(*BASKET_KEY))
    combined = lines.selectExpr(*COLUMNS, "sign", "0 AS had").union(
        prior_lines.select(*COLUMNS, "sign", "sign")
    )
    items = aggregate(combined, COLUMNS, lines="sum(sign)", counted="sum(had)")
    return materialize(unpack_keys(items, *KEYS, like=changes))


def _get_last_seen_dates(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Find each materialized pair's latest co-occurrence date, probing only baskets with its less frequent product."""
    products = pairs.selectExpr("explode(array(product_a, product_b)) AS product_sk")
    product_lines = filter_by_keys(filter_not_null(lines, *COLUMNS), products)
    items = materialize(
        aggregate(product_lines, COLUMNS, lines="sum(sign)")
        .filter("lines > 0")
        .drop("lines")
    )
    basket_counts = materialize(aggregate(items, ["product_sk"], baskets="count(*)"))
    probes = (
        pairs.join(basket_counts.toDF("product_a", "with_a"), "product_a")
        .join(basket_counts.toDF("product_b", "with_b"), "product_b")
        .selectExpr(
            *PAIR_KEY, "IF(with_a <= with_b, product_a, product_b) AS product_sk"
        )
    )
    candidates = probes.join(items, "product_sk").selectExpr(
        *PAIR_KEY,
        *BASKET_KEY,
        "IF(product_sk = product_a, product_b, product_a) AS product_sk",
    )
    return aggregate(
        candidates.join(items, list(COLUMNS), "semi"),
        PAIR_KEY,
        found_date="max(sale_date)",
    )


class PairMart(IncrementalModel):
    """Incremental product-pair mart. Each batch recomputes only the affected baskets.

    The state has one row per pair `product_a < product_b`, with the `added_count` since the last full build. Every
    new basket changes the support of all pairs, so the view derives support from the stored basket count.
    """

    MODEL = definitions.MART_BASKET_RECOMMENDATIONS
    KEY = PAIR_KEY
    COMBINE = PAIR_MERGE_AGGREGATES | {"added_count": "sum"}

    def __init__(self, journal: FactJournal) -> None:
        super().__init__(journal)
        self._baskets = AppendTable(self.updates, f"{self.MODEL.name}_baskets")

    def starting_rows(self) -> DataFrame:
        """Return one direction of each base pair, and store the initial basket count from a one-time fact scan."""
        lines = filter_not_null(self.journal.changes_before(self.start), *COLUMNS)
        baskets = aggregate(
            pack_keys(lines, "customer_sk"), BASKET_KEY, lines="sum(sign)"
        )
        self._baskets.append(
            self.start, baskets.selectExpr("count_if(lines > 0) AS baskets")
        )
        return self.built.filter("product_a < product_b").selectExpr(
            "* EXCEPT (support)", "0L AS added_count"
        )

    def apply(self, batch_id: int) -> None:
        """Apply pair count deltas for the affected baskets and record the net change in the basket count."""
        items = get_affected_basket_items(*self.journal.with_same_days(batch_id))
        baskets = aggregate(
            items, BASKET_KEY, lines="sum(lines)", counted="sum(counted)"
        )
        self._baskets.append(
            batch_id + 1,
            baskets.selectExpr(
                "count_if(lines > 0) - count_if(counted > 0) AS baskets"
            ),
        )
        deltas = count_product_pairs(
            items, "counted", shrunk_on="max(sale_date) FILTER (WHERE product < 0)"
        )
        deltas = deltas.selectExpr("*", "cooccurrence_count AS added_count")
        if items.filter("lines < counted").isEmpty():
            self.state.add(batch_id + 1, self.stamped(deltas))
        else:
            self.state.replace(
                batch_id + 1,
                self.stamped(self._after_losses(batch_id, materialize(deltas))),
            )

    def _after_losses(self, batch_id: int, deltas: DataFrame) -> DataFrame:
        """Return full rows for affected pairs, recomputing last-seen dates that a retraction may have invalidated."""
        existing = self.state.lookup(deltas.select(*PAIR_KEY), before=batch_id + 1)
        agg_exprs = {
            name: f"{agg_func}({name})" for name, agg_func in self.COMBINE.items()
        }
        needs_recompute = (
            "max(shrunk_on) >= max(last_seen_date) AND sum(cooccurrence_count) > 0"
        )
        combined = deltas.unionByName(existing, allowMissingColumns=True)
        pairs = materialize(
            aggregate(combined, PAIR_KEY, **agg_exprs, unsure=needs_recompute)
        )
        recomputed_dates = self._last_dates(
            batch_id, materialize(pairs.filter("unsure").select(*PAIR_KEY))
        )
        return pairs.join(recomputed_dates, list(PAIR_KEY), "left").selectExpr(
            "* EXCEPT (last_seen_date)",
            "coalesce(found_date, last_seen_date) AS last_seen_date",
            f"cooccurrence_count = 0 AS {TOMBSTONE_COLUMN}",
        )

    def _last_dates(self, batch_id: int, pairs: DataFrame) -> DataFrame:
        """Return each materialized pair's latest co-occurrence date after the batch is applied.

        Base fact rows are immutable. If the mart was built from those alone, its dates remain valid for days with no
        journal entries, so only dates present in the journal are scanned.
        """
        sale_dates = (
            None
            if self.start
            else get_sale_dates(self.journal.read(before=batch_id + 1))
        )
        lines = pack_keys(self.journal.changes_before(batch_id + 1, sale_dates), *KEYS)
        last_seen = unpack_keys(
            _get_last_seen_dates(pack_keys(pairs, *PAIR_KEY), lines),
            *PAIR_KEY,
            like=pairs,
        )
        if self.start:
            return last_seen
        base_last_seen = self.state.lookup(pairs, before=1).select(
            *PAIR_KEY, "last_seen_date"
        )
        return aggregate(
            last_seen.union(base_last_seen), PAIR_KEY, found_date="max(found_date)"
        )

    def columns(self) -> Sequence[str]:
        """Return the mart's column expressions, emitting both directions of each pair."""
        (basket_count,) = (
            self._baskets.read(before=self.state.next_batch)
            .selectExpr("sum(baskets)")
            .first()
        )
        return [
            symmetric_pairs_expr(*PAIR_KEY),
            "cooccurrence_count",
            f"{support(f'{basket_count}L')} AS support",
            "last_seen_date",
        ]
