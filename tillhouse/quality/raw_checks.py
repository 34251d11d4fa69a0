"""Data quality checks on raw sale lines, before they are modelled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr

from tillhouse.functions.numbers import MONEY_SUM, repair_outcome
from tillhouse.functions.text import string_literal
from tillhouse.models.staging import clean_sales, stage_sales
from tillhouse.operators.frames import aggregate
from tillhouse.sources.tables import SALE_LINE_COLUMNS

# Target number of raw lines per deduplication task, sized to fit in task memory.
LINES_PER_TASK = 200_000

# Maps each reject reason to the raw column and the cleaned column that it checks.
REJECT_REASONS = {
    "bad_date": ("transactiondate", "transaction_timestamp"),
    "bad_quantity": ("quantity", "quantity"),
    "bad_price": ("price", "unit_price"),
    "bad_discount": ("discountapplied", "discount_percent"),
    "bad_total": ("totalamount", "total_amount"),
}


def _clean_with_raw_struct(raw: DataFrame) -> DataFrame:
    """Clean the sales, keeping each source row in a `raw` struct column."""
    return clean_sales(stage_sales(raw, ["struct(*) AS raw"]), ["raw"])


def audit_repairs(raw: DataFrame) -> DataFrame:
    """Count rows and distinct raw strings per amount column and repair outcome, with the minimum as an example."""
    values = raw.unpivot(
        [], ["price", "totalamount", "discountapplied"], "column_name", "text"
    )
    value_counts = aggregate(values, ["column_name", "text"], uses="count(*)")
    outcome_expr = f"IF(column_name = 'discountapplied', {repair_outcome('text', percent=True)}, {repair_outcome('text')})"
    return aggregate(
        value_counts,
        ["column_name", expr(f"{outcome_expr} AS outcome")],
        row_count="sum(uses)",
        distinct_texts="count(text)",
        example="min(text)",
    )


def with_reject_reasons(raw: DataFrame) -> DataFrame:
    """Add `reasons`: the comma-separated `REJECT_REASONS` for values that cleaning nulls out, empty for valid rows."""
    reason_exprs = ", ".join(
        f"IF(raw.{raw_col} IS NOT NULL AND {cleaned_col} IS NULL, '{reason}', NULL)"
        for reason, (raw_col, cleaned_col) in REJECT_REASONS.items()
    )
    return _clean_with_raw_struct(raw).selectExpr(
        "raw.*", f"concat_ws(',', {reason_exprs}) AS reasons"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table: missing values, exact distinct count, top value frequency and max length.

    All columns are counted in one scan and one shuffle. Partial aggregation reduces a skewed value to a single row
    per task before the shuffle.
    """

    def to_string_expr(name: str, dtype: str) -> str:
        # Adding zero turns -0.0 into 0.0.
        return (
            f"string(`{name}` + 0)"
            if dtype in ("float", "double")
            else f"string(`{name}`)"
        )

    string_exprs = ", ".join(to_string_expr(name, dtype) for name, dtype in df.dtypes)
    cells = df.selectExpr(f"posexplode(array({string_exprs})) AS (n, value)")
    # Placeholders ensure that every column gets an output row even if the table is empty.
    placeholders = df.sparkSession.range(len(df.columns)).selectExpr(
        "int(id) AS n", "NULL AS value", "0L AS uses"
    )
    column_stats = aggregate(
        aggregate(cells, ["n", "value"], uses="count(*)").union(placeholders),
        ["n"],
        row_count="sum(uses)",
        null_count="sum(IF(value IS NULL, uses, 0))",
        distinct_count="count(value)",
        top_count="max(IF(value IS NULL, 0, uses))",
        blanks="sum(IF(trim(value) = '', uses, 0))",
        longest="max(length(value))",
    )
    is_string = (
        f"array({', '.join(str(dtype == 'string') for _, dtype in df.dtypes)})[n]"
    )
    return column_stats.selectExpr(
        f"array({', '.join(map(string_literal, df.columns))})[n] AS column_name",
        "* EXCEPT (n, blanks, longest)",
        f"IF({is_string}, blanks, NULL) AS blank_count",
        f"IF({is_string}, longest, NULL) AS max_length",
    )


def _count_rows(df: DataFrame) -> int:
    """Count rows in a single stage, without reading any columns or shuffling."""
    observation = Observation()
    df.select().observe(observation, count("*").alias("rows")).write.format(
        "noop"
    ).mode("overwrite").save()
    return observation.get["rows"]


def deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate the raw sale lines, recording each line's number of occurrences in `copies`.

    Nearly all lines are unique, so Spark's partial aggregation would hold a task's whole input in memory.
    Pre-aggregating small Arrow batches avoids that, and still reduces the skew from heavily duplicated lines.
    """
    columns = list(SALE_LINE_COLUMNS)

    def count_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).to_batches()

    lines = raw.select(*columns)
    partial_counts = lines.mapInArrow(
        count_copies, lines.selectExpr("*", "0L AS count_all").schema.toNullable()
    )
    num_partitions = max(
        raw.sparkSession.sparkContext.defaultParallelism,
        _count_rows(raw) // LINES_PER_TASK,
    )
    # Spark groups by normalised floats, so partitioning on the raw float columns would cause a second shuffle.
    repartitioned = partial_counts.repartition(
        num_partitions,
        *(name for name, dtype in lines.dtypes if dtype not in ("float", "double")),
    )
    return aggregate(repartitioned, columns, copies="sum(count_all)")


def repeated_lines(deduplicated: DataFrame) -> DataFrame:
    """Return the rows from `deduplicate_lines` that had duplicates, with the excess revenue from the extra copies."""
    return _clean_with_raw_struct(deduplicated.filter("copies > 1")).selectExpr(
        "raw.*",
        f"CAST((raw.copies - 1) * total_amount AS {MONEY_SUM}) AS excess_amount",
    )
