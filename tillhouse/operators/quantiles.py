"""Approximate quantiles whose results are always values present in the input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.frames import aggregate, with_group_totals

RANK_ERROR = 0.001


def estimate_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `value_count` and each named quantile per group, with a relative rank error of at most `RANK_ERROR`.

    Spark's mergeable quantile sketch uses doubles, which lose precision on large decimals, so a second pass selects
    the input value nearest to each estimate. Materialize `df` first, as it is read twice.
    """
    probabilities = ", ".join(f"{probability}D" for probability in quantiles.values())
    percentile_expr = f"percentile_approx(double({value_col}), array({probabilities}), {round(1 / RANK_ERROR)})"
    if group_cols:
        df = with_group_totals(df, group_cols, estimates=percentile_expr)
    else:
        df = df.withColumn("estimates", df.selectExpr(percentile_expr).scalar())
    nearest_exprs = {
        name: f"min_by({value_col}, abs(double({value_col}) - estimates[{i}]))"
        for i, name in enumerate(quantiles)
    }
    return aggregate(df, group_cols, value_count=f"count({value_col})", **nearest_exprs)
