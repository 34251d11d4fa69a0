"""Incremental updates to the KPI mart from new, late-arriving and amended sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.incremental.following import IncrementalModel
from tillhouse.incremental.journal import FactJournal
from tillhouse.models import built_days, definitions, kpis
from tillhouse.operators.frames import (
    aggregate,
    filter_by_keys,
    join_null_safe,
    pack_keys,
)
from tillhouse.storage.batch_tables import TOMBSTONE_COLUMN, KeyedTable
from tillhouse.storage.scratch import materialize

_SUM_COLUMNS = {
    "total_revenue": "total_amount",
    "total_discount_percent": "discount_percent",
    "total_quantity": "quantity",
}
# A sum over no values must be null, so also track non-null counts, which can be decremented on retraction.
_DELTA_AGGREGATES = {
    "lines": "sum(gain)",
    **{
        name: f"sum(CASE gain WHEN 1 THEN {column} WHEN -1 THEN -{column} END)"
        for name, column in _SUM_COLUMNS.items()
    },
    **{
        f"{name}_values": f"sum(nvl2({column}, gain, 0))"
        for name, column in _SUM_COLUMNS.items()
    },
}
DAILY_MERGE_AGGREGATES = dict.fromkeys(
    ["total_transactions", *_DELTA_AGGREGATES], "sum"
)

# Totals for each day and category that has sale lines, from the accumulated `compute_daily_deltas` output.
DAILY_METRICS_QUERY = f"""
    SELECT sale_date, product_category, total_transactions,
           {", ".join(f"IF({name}_values > 0, {name}, NULL) AS {name}" for name in _SUM_COLUMNS)}
    FROM {{tallies}}
    WHERE lines > 0
"""


def _compute_transaction_deltas(
    changed_lines: DataFrame, prior_changes: DataFrame | None
) -> DataFrame:
    transaction_key = ["sales_sk", *kpis.DAY_CATEGORY_KEY]
    signed_lines = changed_lines.selectExpr(*transaction_key, "gain", "0 AS had")
    if prior_changes is not None:
        prior_lines = pack_keys(kpis.with_product_category(prior_changes), "sales_sk")
        affected_lines = filter_by_keys(
            prior_lines, changed_lines.select("sales_sk", "product_category")
        )
        signed_lines = signed_lines.union(
            affected_lines.selectExpr(*transaction_key, "0 AS gain", "sign AS had")
        )
    transactions = aggregate(
        signed_lines,
        transaction_key,
        begun="bigint(sum(had + gain) > 0) - bigint(sum(had) > 0)",
    )
    return aggregate(
        transactions, kpis.DAY_CATEGORY_KEY, total_transactions="sum(begun)"
    )


def compute_daily_deltas(
    changes: DataFrame,
    prior_changes: DataFrame | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Aggregate signed sale lines into deltas per day and category, to be merged with `DAILY_MERGE_AGGREGATES`.

    `prior_changes` holds the earlier signed lines for the same days. A transaction count changes only when a
    transaction's first line is added or its last is removed, so only the affected transactions are checked.
    `counted` optionally supplies precomputed `total_transactions` deltas by day and category.
    Amounts are aggregated directly by day and category. `changes` is read several times, so materialize it first.
    """
    changed_lines = pack_keys(
        kpis.with_product_category(changes), "sales_sk"
    ).selectExpr(
        *("sales_sk", *kpis.DAY_CATEGORY_KEY),
        *(
            "total_amount",
            "discount_percent",
            "bigint(quantity) AS quantity",
            "sign AS gain",
        ),
    )
    if counted is None:
        counted = _compute_transaction_deltas(changed_lines, prior_changes)
    counts = counted.select(*kpis.DAY_CATEGORY_KEY, "total_transactions")
    deltas = counts.unionByName(
        aggregate(changed_lines, kpis.DAY_CATEGORY_KEY, **_DELTA_AGGREGATES),
        allowMissingColumns=True,
    )
    dtypes = dict(deltas.dtypes)
    return aggregate(
        deltas,
        kpis.DAY_CATEGORY_KEY,
        **{x: f"CAST(sum({x}) AS {dtypes[x]})" for x in DAILY_MERGE_AGGREGATES},
    )


class MonthlyKpis(IncrementalModel):
    """Incremental KPI mart that recomputes only the months with changed sale lines and flags them as `refreshed`.

    A separate state table holds aggregates per day and category. Months are rolled up from it to avoid rescanning sales.
    """

    MODEL = definitions.MART_SALES_KPIS
    KEY = kpis.MONTH_KEY

    def __init__(self, journal: FactJournal) -> None:
        super().__init__(journal)
        self._days = KeyedTable(
            self.updates,
            f"{self.MODEL.name}_days",
            kpis.DAY_CATEGORY_KEY,
            DAILY_MERGE_AGGREGATES,
        )

    def starting_rows(self) -> DataFrame:
        """Return the months from the full build, and run a one-time backfill of daily aggregates from the stored fact.

        Reuses the build's transaction counts if they were computed from the same version of the fact table.
        """
        transaction_counts = (
            None
            if self.start
            else built_days.find(self.journal.home, self.journal.built.folder)
        )
        self._days.add(
            self.start,
            compute_daily_deltas(
                self.journal.changes_before(self.start), counted=transaction_counts
            ),
        )
        return self.built.selectExpr("*", "false AS refreshed")

    def apply(self, batch_id: int) -> None:
        """Recompute the months affected by the batch, deleting any that have no sale lines left."""
        deltas = materialize(
            compute_daily_deltas(*self.journal.with_same_days(batch_id))
        )
        self._days.add(batch_id + 1, deltas)
        affected_months = deltas.selectExpr(*kpis.MONTH_KEY_EXPRS).distinct()
        daily_metrics = deltas.sparkSession.sql(
            DAILY_METRICS_QUERY, tallies=self._days.read(before=batch_id + 2)
        )
        monthly_kpis = kpis.compute_monthly_kpis(
            join_null_safe(
                daily_metrics.selectExpr("*", *kpis.MONTH_KEY_EXPRS),
                affected_months,
                self.KEY,
                "semi",
            )
        )
        refreshed = self.stamped(monthly_kpis).selectExpr(
            "*", "true AS refreshed", f"false AS {TOMBSTONE_COLUMN}"
        )
        tombstones = affected_months.selectExpr("*", f"true AS {TOMBSTONE_COLUMN}")
        self.state.replace(
            batch_id + 1, refreshed.unionByName(tombstones, allowMissingColumns=True)
        )

    def columns(self) -> Sequence[str]:
        """Return the mart's column names, excluding audit timestamps."""
        return self.built.drop(*self.MODEL.stamps).columns
