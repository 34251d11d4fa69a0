"""Customer segmentation: clustering, classification from analyst labels, and lookalike search."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, coalesce, desc_nulls_last, expr

from tillhouse.functions.keys import customer_key
from tillhouse.functions.times import utc_hour
from tillhouse.learning.holdout import IS_HELD_OUT
from tillhouse.operators.frames import aggregate, filter_not_null, top_n_per_group
from tillhouse.operators.neighbours import find_nearest_neighbours
from tillhouse.storage.scratch import materialize

PROFILE_COLUMNS = ("customer_sk", "product_category")
HABIT_COLUMNS = (
    *PROFILE_COLUMNS,
    "customer_id",
    "discount_percent",
    "transaction_timestamp",
)

NUM_CLUSTERS = 5
NUM_HASH_FEATURES = 1 << 14
LOOKALIKES_PER_CUSTOMER = 5
MIN_PROFILE_LINES = 5


def with_clusters(customers: DataFrame) -> DataFrame:
    """Add a k-means `cluster` to `compute_rfm_metrics` output, fitted on the log-transformed, standardized metrics."""
    customers = materialize(customers)
    if customers.isEmpty():
        return customers.selectExpr("*", "0 AS cluster")
    log_exprs = ", ".join(
        f"log1p(greatest({name}, 0))"
        for name in ("recency_days", "visit_days", "total_spent")
    )
    features_df = customers.withColumn(
        "logarithms", array_to_vector(expr(f"array({log_exprs})"))
    )
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=NUM_CLUSTERS, predictionCol="cluster", maxIter=100, tol=0.01, seed=1),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*customers.columns, "cluster")
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each customer's latest label, trimmed and lowercased, as `given_segment`. Ties break alphabetically."""
    normalized_labels = labels.selectExpr(
        f"{customer_key('customerid')} AS customer_sk",
        "lower(trim(segment)) AS given_segment",
        "labelled_at",
    ).filter("customer_sk IS NOT NULL AND given_segment <> ''")
    order_by = [desc_nulls_last("labelled_at"), asc("given_segment")]
    return top_n_per_group(
        normalized_labels, ["customer_sk"], order_by, 1, "rank"
    ).select("customer_sk", "given_segment")


def _build_habit_features(sales: DataFrame) -> DataFrame:
    """Build bag-of-words features per customer from product category, discount use and time of day.

    Tokens are hashed into `NUM_HASH_FEATURES` buckets and their counts are log-scaled, which bounds the size of each
    bag and prevents one heavy buyer from dominating a segment.
    """
    tokens_expr = f"""array(hash('category', product_category), hash('discounted', discount_percent > 0),
                      hash('hours', {utc_hour("transaction_timestamp")} div 3))"""
    customer_columns = ["customer_sk", "customer_id"]
    tokens = filter_not_null(sales, "customer_sk").selectExpr(
        *customer_columns, f"explode({tokens_expr}) AS word"
    )
    counts = aggregate(
        tokens,
        [*customer_columns, expr(f"pmod(word, {NUM_HASH_FEATURES}) AS slot")],
        uses="count(*)",
    )
    return aggregate(
        counts,
        customer_columns,
        habits="flatten(collect_list(array_repeat(slot, int(log2(uses)) + 1)))",
    )


def predict_segments(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each customer's analyst label and the segment that a naive Bayes model predicts from their buying habits.

    The model is trained on labelled customers outside the holdout set. If there are none, all predictions are null.
    """
    customers = materialize(
        _build_habit_features(sales)
        .join(get_latest_labels(labels), "customer_sk", "left")
        .selectExpr("*", f"{IS_HELD_OUT} AS held_out")
    )
    output_columns = ["customer_sk", "customer_id", "given_segment", "held_out"]
    train_df = customers.filter("given_segment IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        return customers.selectExpr(
            *output_columns, "string(NULL) AS predicted_segment"
        )
    stages = [
        StringIndexer(
            inputCol="taught", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="habits", outputCol="features", numFeatures=NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=0.01),
    ]
    model = Pipeline(stages=stages).fit(
        train_df.selectExpr("habits", "given_segment AS taught")
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_segment",
        labels=model.stages[0].labels,
    )
    return label_decoder.transform(model.transform(customers)).select(
        *output_columns, "predicted_segment"
    )


def with_segments(
    dim_customers: DataFrame, assignments: DataFrame, segment_column: str
) -> DataFrame:
    """Set `customer_segment` from `segment_column` of `assignments`. Unassigned customers keep their current value."""
    segments = assignments.selectExpr(
        "customer_sk", f"string({segment_column}) AS assigned_segment"
    )
    return (
        dim_customers.join(segments, "customer_sk", "left")
        .withColumn(
            "customer_segment", coalesce("assigned_segment", "customer_segment")
        )
        .select(*dim_customers.columns)
    )


def find_lookalikes(sales: DataFrame) -> DataFrame:
    """Find nearest neighbours by category mix among customers with at least `MIN_PROFILE_LINES` sale lines."""
    profiles = aggregate(
        aggregate(
            filter_not_null(sales, *PROFILE_COLUMNS), PROFILE_COLUMNS, lines="count(*)"
        ),
        ["customer_sk"],
        vector="collect_list((xxhash64(product_category) AS coordinate, lines AS value))",
        lines="sum(lines)",
    )
    vectors = profiles.filter(f"lines >= {MIN_PROFILE_LINES}").selectExpr(
        "customer_sk AS id", "vector"
    )
    return find_nearest_neighbours(vectors, LOOKALIKES_PER_CUSTOMER).selectExpr(
        "id AS customer_sk",
        "rank AS neighbour_rank",
        "neighbour AS neighbour_sk",
        "similarity",
    )
