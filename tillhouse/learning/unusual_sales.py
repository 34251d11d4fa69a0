"""Anomaly scores for sale lines, relative to their store and category.

The model is a histogram per feature, store and category (Goldstein and Dengel, "Histogram-based Outlier Score",
2012). Unlike means and standard deviations, bin counts are robust to the outliers being detected, and they suit
discrete features such as the discount, which takes a few round values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.times import utc_hour
from tillhouse.operators.frames import aggregate, join_null_safe
from tillhouse.storage.scratch import materialize

PEER_GROUP_COLUMNS = ("product_category", "store_sk")
COLUMNS = (
    "sales_sk",
    "store_sk",
    "product_category",
    "transaction_timestamp",
    "quantity",
    "unit_price",
    "discount_percent",
    "total_amount",
)

# Pseudo-count for smoothing each store histogram towards its category's, and each category's towards the chain's.
PRIOR_LINES = 50
UNSEEN_PROBABILITY = 0.001


def _magnitude(expr: str) -> str:
    return f"int(sign({expr}) * round(log2(1 + abs(double({expr})))))"


_EXPECTED_TOTAL = "(quantity * double(unit_price) * (1 - double(coalesce(discount_percent, 0)) / 100))"
# Add five currency units to the denominator so that rounding on small totals does not register as a deviation.
_PERCENT_DEVIATION = (
    f"rint(100 * (total_amount - {_EXPECTED_TOTAL}) / (abs({_EXPECTED_TOTAL}) + 5))"
)

# Each expression assigns a sale line to a histogram bin. The bin count per feature is in the hundreds at most.
FEATURES = {
    "quantity": _magnitude("quantity"),
    "price": _magnitude("unit_price"),
    "discount": "int(width_bucket(discount_percent, 0, 100, 20))",
    "total": _magnitude(_PERCENT_DEVIATION),
    "hour": f"int({utc_hour('transaction_timestamp')} div 2)",
}


def _surprises(binned_sales: DataFrame) -> DataFrame:
    """Build a map from bin to surprisal (-log2 probability) for each feature, per store and category."""
    bin_key = ["trait", "bin"]
    feature_bins = binned_sales.selectExpr(
        *PEER_GROUP_COLUMNS, "posexplode(bins) AS (trait, bin)"
    ).filter("bin IS NOT NULL")
    counts = materialize(
        aggregate(feature_bins, [*PEER_GROUP_COLUMNS, *bin_key], lines="count(*)")
    )

    probabilities = None
    for depth in range(len(PEER_GROUP_COLUMNS) + 1):
        group_columns = list(PEER_GROUP_COLUMNS[:depth])
        histogram = aggregate(
            counts, [*group_columns, *bin_key], lines="sum(lines)"
        ).selectExpr(
            "*",
            f"sum(lines) OVER (PARTITION BY {', '.join([*group_columns, 'trait'])}) AS all_lines",
        )
        if probabilities is None:
            histogram = histogram.selectExpr(
                "*", f"{UNSEEN_PROBABILITY}D AS probability"
            )
        else:
            histogram = join_null_safe(
                histogram, probabilities, [*group_columns[:-1], *bin_key]
            )
        # Use a leave-one-out estimate so that a sale line cannot inflate the probability of its own bin.
        smoothed_expr = f"(lines - 1 + {PRIOR_LINES} * probability) / (all_lines - 1 + {PRIOR_LINES})"
        probabilities = histogram.selectExpr(
            *group_columns, *bin_key, f"{smoothed_expr} AS probability"
        )
    surprisal_maps = {
        f"{feature}_surprises": f"map_from_entries(collect_list(IF(trait = {i}, (bin, -log2(probability)), NULL)))"
        for i, feature in enumerate(FEATURES)
    }
    return aggregate(probabilities, PEER_GROUP_COLUMNS, **surprisal_maps)


def compute_anomaly_scores(sales: DataFrame) -> DataFrame:
    """Return each sale line with its anomaly `score` and its top contributing feature as `main_reason`.

    The score is the total surprisal in bits over all `FEATURES`. Null values do not contribute, since the quarantine
    already reports them.
    """
    binned_sales = materialize(
        sales.selectExpr(*COLUMNS, f"array({', '.join(FEATURES.values())}) AS bins")
    )
    scored_sales = join_null_safe(
        binned_sales, materialize(_surprises(binned_sales)), PEER_GROUP_COLUMNS, "left"
    ).selectExpr(
        *COLUMNS,
        *(
            f"{feature}_surprises[bins[{i}]] AS {feature}_bits"
            for i, feature in enumerate(FEATURES)
        ),
    )
    score_columns = [f"{feature}_bits" for feature in FEATURES]
    reason_cases = " ".join(
        f"WHEN {feature}_bits THEN '{feature}'" for feature in FEATURES
    )
    return scored_sales.selectExpr(
        *COLUMNS,
        " + ".join(f"coalesce({column}, 0)" for column in score_columns) + " AS score",
        f"CASE greatest({', '.join(score_columns)}) {reason_cases} END AS main_reason",
    )
