"""Exact running totals, ranks and ntiles over groups of any size.

A window function sorts each group in a single task, or the whole table if the window is unpartitioned. These
operators instead range-partition the rows into partitions of similar size. Each partition is ranked independently
and then offset by the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
)

from tillhouse.operators.frames import aggregate, join_null_safe
from tillhouse.storage.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total, including the current row, and its group total as `<name>_overall`.

    `order_by` must uniquely order the rows within each group. Use `1` as a measure to get row numbers.
    """
    # Range boundaries are sampled, so materialize the result to keep the partitions consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    keys = [*group_cols, "_slice"]

    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = aggregate(
        partitioned,
        keys,
        **{name: f"sum({measure})" for name, measure in measures.items()},
    )
    offsets = subtotals.select(
        *keys,
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_{name}_before"
            )
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_overall") for name in measures),
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: col(f"_{name}_before") + F.sum(expr(measure)).over(running_window)
        for name, measure in measures.items()
    }
    temp_cols = ["_slice", *(f"_{name}_before" for name in measures)]
    return (
        join_null_safe(partitioned, offsets, keys).withColumns(totals).drop(*temp_cols)
    )


def _ntile_expr(row_number: str, group_size: str, num_buckets: int) -> str:
    """Build the ntile expression for a 1-based row number. The first `group_size % num_buckets` buckets get an extra row."""
    base_size = f"({group_size} div {num_buckets})"
    remainder = f"({group_size} % {num_buckets})"
    return f"""CAST(1 + CASE WHEN {row_number} <= {remainder} * ({base_size} + 1) THEN ({row_number} - 1) div ({base_size} + 1)
                             ELSE ({row_number} - 1 - {remainder}) div {base_size} END AS INT)"""


def with_ntiles(
    df: DataFrame,
    num_buckets: int,
    value_cols: Mapping[str, str],
    tiebreaker_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an exact `ntile(num_buckets)` column for each entry in `value_cols`, using a single distributed sort.

    Rows are ordered by the value (a count or an amount), then by `tiebreaker_col`, which must be unique within its
    group. Both are sorted ascending with nulls last.
    """
    value_list = ", ".join(
        f"CAST({column} AS DECIMAL(38,2))" for column in value_cols.values()
    )
    unpivoted = df.selectExpr(
        "*", f"posexplode(array({value_list})) AS (_ordering, _value)"
    )
    order_by = [asc_nulls_last("_value"), asc_nulls_last(tiebreaker_col)]
    ranked = with_running_totals(
        unpivoted, order_by, {"_position": "1"}, ["_ordering", *group_cols]
    )
    bucket_expr = _ntile_expr("_position", "_position_overall", num_buckets)
    return aggregate(
        ranked,
        df.columns,
        **{
            name: f"max(IF(_ordering = {i}, {bucket_expr}, NULL))"
            for i, name in enumerate(value_cols)
        },
    )


def with_descending_rank(
    df: DataFrame, value_col: str, rank_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add `rank_col`, the SQL `RANK` by `value_col` descending within each group. Null values get a null rank."""
    df = materialize(df)
    value_counts = aggregate(
        df.filter(f"{value_col} IS NOT NULL"),
        [*group_cols, value_col],
        _tied="count(*)",
    )
    ranks = with_running_totals(
        value_counts, [desc(value_col)], {"_reached": "_tied"}, group_cols
    ).selectExpr(
        *group_cols, value_col, f"CAST(_reached - _tied + 1 AS INT) AS {rank_col}"
    )
    return join_null_safe(df, ranks, [*group_cols, value_col], "left")
