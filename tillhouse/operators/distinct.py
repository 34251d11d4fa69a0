"""Exact distinct counts alongside other aggregates, with reduced shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def expand_for_distinct_count(
    df: DataFrame,
    group_cols: Sequence[str],
    distinct_col: str,
    measure_cols: Sequence[str],
) -> DataFrame:
    """Expand each row into two that share `group_cols`: one with only `distinct_col` and one with only `measure_cols`.

    Aggregates that ignore nulls are unaffected. When combined with `count(DISTINCT distinct_col)`, Spark normally
    shuffles their partial aggregates for every distinct value; after expansion, each task emits just one per group.
    """
    measure_list = ", ".join(measure_cols)
    stack_args = f"{distinct_col}{', NULL' * len(measure_cols)}, NULL, {measure_list}"
    return df.selectExpr(
        *group_cols, f"stack(2, {stack_args}) AS ({distinct_col}, {measure_list})"
    )
