"""Product embeddings, in which products with similar basket co-occurrence patterns have similar vectors.

The embeddings factorize the positive pointwise mutual information (PPMI) matrix of products, which is what
skip-gram models do implicitly (Levy and Goldberg, 2014). Alternating least squares (ALS) keeps both the matrix and
the vectors partitioned, whereas MLlib's Word2Vec needs every vector in one machine's memory.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, expr

from tillhouse.models import basket_pairs
from tillhouse.operators.cooccurrence import symmetrize_pairs, compute_pair_weights
from tillhouse.operators.frames import aggregate
from tillhouse.operators.neighbours import find_nearest_neighbours
from tillhouse.operators.ranking import with_running_totals
from tillhouse.storage.scratch import materialize

EMBEDDING_DIM = 16
EPOCHS = 6
SEARCH_SORTS = 8


def train_product_embeddings(basket_items: DataFrame) -> DataFrame:
    """Train an L2-normalized `embedding` for each product that shares a basket with another.

    `basket_items` should be the materialized output of `build_basket_items`.
    """
    pairs = symmetrize_pairs(
        materialize(
            compute_pair_weights(basket_items, basket_pairs.BASKET_KEY, "product_sk")
        ),
        "item_a",
        "item_b",
    )
    totals = aggregate(pairs, [expr("item_a AS product_sk")], total="sum(weight)")
    products = materialize(
        with_running_totals(
            totals, [asc("product_sk")], {"number": "1", "reached": "total"}
        )
    )
    if products.isEmpty():
        return products.selectExpr(
            "product_sk", "CAST(array() AS ARRAY<FLOAT>) AS embedding"
        )

    matrix_rows = products.selectExpr(
        "product_sk AS item_a", "int(number) AS user", "total"
    )
    matrix_columns = products.selectExpr(
        "product_sk AS item_b",
        "int(number) AS item",
        "total / reached_overall AS share",
    )
    weighted_ppmi = (
        pairs.join(matrix_rows, "item_a")
        .join(matrix_columns, "item_b")
        .selectExpr(
            "user",
            "item",
            "float(sqrt(weight) * ln(weight / (total * share))) AS rating",
        )
        .filter("rating > 0")
    )
    num_blocks = basket_items.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=EMBEDDING_DIM,
        maxIter=EPOCHS,
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=1,
    )
    return (
        als.fit(weighted_ppmi)
        .itemFactors.selectExpr(
            "*", "sqrt(aggregate(features, 0D, (sum, x) -> sum + x * x)) AS length"
        )
        .filter("length > 0")
        .join(products.selectExpr("int(number) AS id", "product_sk"), "id")
        .selectExpr(
            "product_sk", "transform(features, x -> float(x / length)) AS embedding"
        )
    )


def with_related_products(embeddings: DataFrame, products: DataFrame) -> DataFrame:
    """Return every product in the dimension with its `train_product_embeddings` vector, substitute and complement.

    The substitute is the nearest neighbour found in the same category, and the complement is the nearest found in
    any other. Either is null if there is no match. Categories of up to 1,023 products are searched exhaustively.
    Products without an embedding get no matches and are never returned as a match.
    """
    enriched_products = products.select(
        "product_sk", "product_category", "unit_price"
    ).join(embeddings, "product_sk", "left")
    enriched_products = materialize(enriched_products)
    sparse_vector_expr = (
        "transform(embedding, (x, n) -> (n AS coordinate, x AS value)) AS vector"
    )
    vectors = enriched_products.filter("embedding IS NOT NULL").selectExpr(
        "product_sk AS id", sparse_vector_expr, "product_category"
    )
    related_products = aggregate(
        find_nearest_neighbours(vectors, 1, "product_category", SEARCH_SORTS),
        [expr("id AS product_sk")],
        substitute_sk="max(neighbour) FILTER (WHERE same_kind)",
        complement_sk="max(neighbour) FILTER (WHERE NOT same_kind)",
    )
    return enriched_products.join(related_products, "product_sk", "left")
