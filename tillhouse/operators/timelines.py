"""Time series operators: forward filling values and collapsing snapshots into validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aggregate

TIME_BUCKET_SECONDS = 28 * 24 * 60 * 60


def forward_fill(
    series: DataFrame, key_cols: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return the latest non-null value (`last_value`) and its time (`last_time`) as of each key and timestamp.

    `series` must have one row per key and timestamp. Each key's history is sorted in four-week buckets, each seeded
    with the last value before it, so a skewed key is spread across tasks without limiting the lookback.
    """
    bucketed = series.selectExpr(
        *key_cols,
        f"floor(unix_seconds({time_col}) / {TIME_BUCKET_SECONDS}) AS stretch",
        time_col,
        f"IF({value_col} IS NULL, NULL, struct({time_col} AS last_time, {value_col} AS last_value)) AS known",
    )
    partition_clause = f"PARTITION BY {', '.join(key_cols)}"
    prior_buckets_window = f"{partition_clause} ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    seed_rows = aggregate(
        bucketed, [*key_cols, "stretch"], closing="max(known)"
    ).selectExpr(
        *key_cols,
        "stretch",
        f"NULL AS {time_col}",
        f"max(closing) OVER ({prior_buckets_window}) AS known",
    )
    fill_window = f"{partition_clause}, stretch ORDER BY {time_col} NULLS FIRST ROWS UNBOUNDED PRECEDING"
    filled = bucketed.union(seed_rows).selectExpr(
        *key_cols, time_col, f"last(known, true) OVER ({fill_window}) AS latest"
    )
    return filled.filter(f"{time_col} IS NOT NULL").select(
        *key_cols, time_col, "latest.*"
    )


def build_scd2_periods(
    snapshots: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive snapshots with the same non-null value into one SCD Type 2 row.

    `snapshots` must have one row per key and date, so the number of dates bounds every window. The result has
    `valid_from`, the exclusive `valid_to`, the value, the period's number of `snapshots`, and `is_current`.
    """
    date_window = f"OVER (PARTITION BY {key_col} ORDER BY {date_col})"
    changes = snapshots.selectExpr(
        "*",
        f"row_number() {date_window} AS place",
        f"count(*) OVER (PARTITION BY {key_col}) AS places",
        f"{value_col} IS DISTINCT FROM lag({value_col}) {date_window} AS changed",
    ).filter("changed")
    return changes.selectExpr(
        key_col,
        f"{date_col} AS valid_from",
        f"lead({date_col}) {date_window} AS valid_to",
        value_col,
        f"coalesce(lead(place) {date_window}, places + 1) - place AS snapshots",
    ).selectExpr("*", "valid_to IS NULL AS is_current")
