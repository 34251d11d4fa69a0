"""Document join keys, used to join results that do not carry the text back to their source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# The composite key is `id`, where a null `doc_id` sorts last, and `row`, a hash that distinguishes different texts
# with the same id. Neither is ever null, and `row` spreads duplicate texts evenly to avoid skew.
ID_EXPR = "coalesce(CAST(doc_id AS BIGINT), 9223372036854775807) AS id"
ROW_HASH_EXPR = "xxhash64(doc_id, text) AS row"
KEY = ["id", "row"]


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return each row's key and a `document` struct of its columns, avoiding name collisions with temporary columns."""
    return docs.selectExpr(ID_EXPR, ROW_HASH_EXPR, "struct(*) AS document")


def unpack_documents(rows: DataFrame, **columns: str) -> DataFrame:
    """Flatten the `document` struct, adding or replacing `columns`, given as SQL expressions over `rows`."""
    document = col("document")
    for name, expr in columns.items():
        document = document.withField(name, F.expr(expr))
    return rows.select(document.alias("document")).select("document.*")
