"""Churn prediction, using the customer dimension's definition of inactivity."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, lit, log1p

from tillhouse.functions.times import as_utc, timestamp_literal
from tillhouse.learning.holdout import IS_HELD_OUT
from tillhouse.models.dimensions import ACTIVITY_WINDOW
from tillhouse.operators.frames import aggregate, filter_not_null
from tillhouse.storage.scratch import materialize

COLUMNS = ("customer_sk", "transaction_timestamp", "sale_date")

# Aggregates over a customer's visit days up to the cutoff. `age` is the number of days from visit to cutoff.
FEATURES = {
    "recency": "min(age)",
    "tenure": "max(age)",
    "visits": "count(age)",
    "visits_in_90_days": "count_if(age <= 90)",
    "visits_in_180_days": "count_if(age <= 180)",
    "visits_missed": "min(age) * count(age) / (max(age) - min(age) + 30)",
}


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit a logistic regression on log-transformed `FEATURES` and return the churn log-odds as a column expression."""
    if train_df.isEmpty():
        return lit(0.0)
    log_features = [log1p(name) for name in FEATURES]
    examples = train_df.select(
        array_to_vector(array(*log_features)).alias("features"),
        expr("double(churned) AS label"),
    )
    model = LogisticRegression(family="binomial", regParam=0.001, tol=1e-4).fit(
        examples
    )
    return sum(
        (
            feature * float(weight)
            for feature, weight in zip(log_features, model.coefficients)
        ),
        lit(model.intercept),
    )


def compute_churn_scores(sales: DataFrame, as_of: datetime) -> DataFrame:
    """Return the churn label and probability for each customer seen by the cutoff, 90 days before `as_of`.

    A customer has churned if they have no visits after the cutoff. The model uses features from visits up to the
    cutoff, and holdout customers are excluded from training.
    """
    cutoff = as_utc(as_of) - ACTIVITY_WINDOW
    in_feature_window = f"transaction_timestamp <= {timestamp_literal(cutoff)}"
    age_expr = (
        f"IF({in_feature_window}, datediff(DATE '{cutoff.date()}', sale_date), NULL)"
    )
    visits = (
        filter_not_null(sales, *COLUMNS)
        .selectExpr("customer_sk", f"{age_expr} AS age")
        .distinct()
    )
    customers = aggregate(
        visits,
        ["customer_sk"],
        held_out=IS_HELD_OUT,
        churned="every(age IS NOT NULL)",
        **FEATURES,
    )
    customers = materialize(customers.filter("visits > 0"))
    probability = 1 / (1 + exp(-_fit_log_odds(customers.filter("NOT held_out"))))
    return customers.select(
        "customer_sk", "held_out", "churned", probability.alias("churn_probability")
    )
