"""Small DataFrame helpers shared by the models and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from tillhouse.functions.keys import packed_key, unpacked_key
from tillhouse.storage.scratch import materialize


def aggregate(
    rows: DataFrame, keys: Sequence[str | Column], /, **measures: str
) -> DataFrame:
    """Group by `keys` and compute `measures`, which map output column names to SQL aggregate expressions."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{measure} AS {name}") for name, measure in measures.items())
    )


def pack_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Encode the string columns in `keys` with `packed_key`. Numeric curated keys are left unchanged."""
    return rows.withColumns(
        {key: expr(packed_key(key)) for key in keys if (key, "string") in rows.dtypes}
    )


def unpack_keys(rows: DataFrame, *keys: str, like: DataFrame) -> DataFrame:
    """Reverse `pack_keys`, using the schema of its original input, `like`, to identify the packed keys."""
    return rows.withColumns(
        {key: expr(unpacked_key(key)) for key in keys if (key, "string") in like.dtypes}
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], /, **measures: str
) -> DataFrame:
    """Join group aggregates back onto each row, for groups too large for a window function.

    Materialize `rows` first. The aggregates are also materialized so that Spark can choose a broadcast join based
    on their size, or otherwise split skewed partitions.
    """
    return join_null_safe(rows, materialize(aggregate(rows, keys, **measures)), keys)


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to Parquet scans."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter potentially skewed `rows` with a null-safe semi join on all columns of `keys`.

    The distinct keys are materialized so that Spark can choose a broadcast join based on their size, or otherwise
    split skewed partitions.
    """
    return join_null_safe(rows, materialize(keys.distinct()), keys.columns, "semi")


def evaluate_once(rows: DataFrame) -> DataFrame:
    """Add a predicate pushdown barrier, leaving the data unchanged.

    Catalyst pushes a filter below a projection by inlining the projected expressions. For columns computed from
    several regular expressions and a hash, that doubles the work without pruning any files.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on `keys`. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per group, with a 1-based row number in `rank_col`.

    Spark also applies the limit in each task before the shuffle, so no single task receives all of a large group.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def aggregate_cube(
    rows: DataFrame, dimensions: Mapping[str, str], **measures: str
) -> DataFrame:
    """Aggregate over a cube of the columns in `dimensions`, labelling each grouping set in a `level` column.

    `level` joins the keys of the grouped dimensions with underscores, or is `total` for the grand total.
    """
    level_parts = ", ".join(
        f"IF(grouping({column}) = 0, '{name}', NULL)"
        for name, column in dimensions.items()
    )
    measures = {
        "level": f"coalesce(nullif(concat_ws('_', {level_parts}), ''), 'total')",
        **measures,
    }
    cube = rows.cube(*dimensions.values()).agg(
        *(expr(f"{measure} AS {name}") for name, measure in measures.items())
    )
    return cube.selectExpr("level", "* EXCEPT (level)")
