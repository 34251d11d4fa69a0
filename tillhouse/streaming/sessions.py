"""Sessionize each customer's sale lines across all tills, splitting on an inactivity gap."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame

from tillhouse.functions.numbers import MONEY_SUM
from tillhouse.functions.times import EPOCH, FIRST_GREGORIAN_DAY, SECONDS_PER_DAY
from tillhouse.operators.frames import aggregate, filter_not_null
from tillhouse.storage.batch_tables import TOMBSTONE_COLUMN, KeyedTable
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

COLUMNS = ("customer_sk", "transaction_timestamp", "product_sk", "total_amount")

SESSION_GAP_SECONDS = 30 * 60

# `opened_at` is the session's original start time, so the key stays stable when the session is extended.
SESSION_KEY = ("opened_at", "customer_sk")

SESSIONS_QUERY = """
    SELECT customer_sk, session_start, session_end, line_count, product_count,
           product_count > 1 AS is_multi_item, revenue
    FROM {sessions}
"""


def assign_merged_sessions(intervals: DataFrame) -> DataFrame:
    """Assign each interval to a merged session, identified by the `heir` column.

    The input holds stored sessions and new per-minute aggregates, which have a null `opened_at`. Intervals that overlap
    or fall within the session gap merge into the stored session with the most products. Sessions with no new activity
    are dropped. Till timestamps have minute precision, which bounds the number of rows sorted per window partition.
    """
    window_spec = (
        "PARTITION BY customer_sk ORDER BY session_start, session_end, opened_at"
    )
    max_prior_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_within_gap = f"unix_seconds(session_start) - unix_seconds({max_prior_end}) <= {SESSION_GAP_SECONDS}"
    over_session = "OVER (PARTITION BY customer_sk, merged_start)"
    return (
        intervals.selectExpr(
            "*", f"IF({is_within_gap}, NULL, session_start) AS opening"
        )
        .selectExpr("*", f"max(opening) OVER ({window_spec}) AS merged_start")
        .selectExpr(
            *intervals.columns,
            f"coalesce((max(struct(product_count, opened_at)) {over_session}).opened_at, merged_start) AS heir",
            f"bool_or(opened_at IS NULL) {over_session} AS is_touched",
        )
        .filter("is_touched")
    )


def _build_overlap_filter(
    start_col: str, end_col: str, times: DataFrame, margin: int = 0
) -> str:
    """Build a SQL predicate matching intervals within `margin` seconds of any day in `times`.

    `times` must have a single timestamp column. The predicate can be pushed down to Parquet.
    """
    days = (
        times.toDF("time")
        .selectExpr(f"collect_set(floor(unix_seconds(time) / {SECONDS_PER_DAY}))")
        .first()[0]
    )
    conditions = []
    for _, group in groupby(enumerate(sorted(days)), lambda pair: pair[1] - pair[0]):
        day_range = [day for _, day in group]
        lower = day_range[0] * SECONDS_PER_DAY - margin
        upper = (day_range[-1] + 1) * SECONDS_PER_DAY + margin
        may_predate_gregorian = (
            lower < (FIRST_GREGORIAN_DAY - EPOCH).total_seconds() + SECONDS_PER_DAY
        )
        lower_condition = (
            "true"
            if may_predate_gregorian
            else f"{end_col} >= timestamp_seconds({lower})"
        )
        conditions.append(
            f"{lower_condition} AND {start_col} < timestamp_seconds({upper})"
        )
    return " OR ".join(conditions) or "false"


class ShoppingSessions:
    """Maintains one current row per session in the view `name`. Late-arriving lines may extend or merge sessions.

    Products are stored as one row per session and product to keep distinct counts exact. Each micro-batch writes only
    the products new to a session, which avoids rewriting the product set of an always-active house card.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self._warehouse, self._name = warehouse, name
        self._sessions = KeyedTable(
            warehouse, f"{name}_spans", SESSION_KEY, found_by=["customer_sk"]
        )
        self._contents = KeyedTable(
            warehouse,
            f"{name}_contents",
            [*SESSION_KEY, "product_sk"],
            found_by=SESSION_KEY,
        )

    def take(self, batch_id: int, lines: DataFrame) -> None:
        """Sessionize a micro-batch of sale lines and merge it with adjacent or overlapping stored sessions."""
        lines = filter_not_null(
            lines, "customer_sk", "transaction_timestamp"
        ).selectExpr(
            "customer_sk",
            "transaction_timestamp AS session_start",
            "product_sk",
            "total_amount",
        )
        intervals = materialize(assign_merged_sessions(self._pieces(batch_id, lines)))
        new_products = materialize(self._gained_products(batch_id, lines, intervals))
        self._contents.replace(batch_id, new_products)

        product_count_expr = "IF(opened_at = heir, product_count, 0) AS product_count"
        partials = intervals.selectExpr(
            "heir AS opened_at",
            product_count_expr,
            "* EXCEPT (opened_at, product_count)",
        )
        merged = aggregate(
            partials.unionByName(
                new_products.selectExpr(*SESSION_KEY, "1L AS product_count"),
                allowMissingColumns=True,
            ),
            SESSION_KEY,
            session_start="min(session_start)",
            session_end="max(session_end)",
            line_count="sum(line_count)",
            product_count="sum(product_count)",
            revenue=f"CAST(sum(revenue) AS {MONEY_SUM})",
            **{TOMBSTONE_COLUMN: "false"},
        )
        tombstones = intervals.filter("opened_at <> heir").selectExpr(
            *merged.columns[:-1], "true"
        )
        self._sessions.replace(batch_id, merged.union(tombstones))
        self.publish()

    def publish(self) -> DataFrame:
        """Publish the sessions view and return its rows."""
        self._warehouse.publish_view(
            self._name, SESSIONS_QUERY.format(sessions=self._sessions.qualified_name)
        )
        return self._warehouse.table(self._name)

    def _pieces(self, batch_id: int, lines: DataFrame) -> DataFrame:
        by_minute = aggregate(
            lines,
            ["customer_sk", "session_start"],
            line_count="count(*)",
            revenue="sum(total_amount)",
        )
        intervals = by_minute.selectExpr(
            "*",
            "session_start AS session_end",
            "0L AS product_count",
            "CAST(NULL AS TIMESTAMP_LTZ) AS opened_at",
        )
        if not batch_id:
            return intervals
        predicate = _build_overlap_filter(
            "session_start",
            "session_end",
            lines.select("session_start"),
            SESSION_GAP_SECONDS,
        )
        return intervals.unionByName(
            self._sessions.lookup(
                lines.select("customer_sk").distinct(), batch_id, predicate
            )
        )

    def _gained_products(
        self, batch_id: int, lines: DataFrame, intervals: DataFrame
    ) -> DataFrame:
        new_intervals = intervals.filter("opened_at IS NULL").select(
            "customer_sk", "session_start", "opened_at", "heir"
        )
        products = filter_not_null(lines, "product_sk").join(
            new_intervals, ["customer_sk", "session_start"]
        )
        if batch_id:
            sessions = filter_not_null(intervals, "opened_at").select(
                *SESSION_KEY, "heir"
            )
            predicate = _build_overlap_filter(
                "opened_at", "opened_at", sessions.select("opened_at")
            )
            stored_products = self._contents.lookup(
                sessions.select(*SESSION_KEY), batch_id, predicate
            ).join(sessions, list(SESSION_KEY))
            products = products.unionByName(stored_products, allowMissingColumns=True)
        deduplicated = aggregate(
            products,
            ["heir", "customer_sk", "product_sk"],
            is_held="bool_or(opened_at <=> heir)",
        )
        return deduplicated.filter("NOT is_held").selectExpr(
            "heir AS opened_at", "customer_sk", "product_sk"
        )
