"""Evaluate the ML models on held-out data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.made_up import make_df, line, parse_utc
from tillhouse.job_index import load_reference_queries, get_area_jobs
from tillhouse.learning import (
    churn,
    demand,
    embeddings,
    jobs,
    segments,
    tastes,
    unusual_sales,
)
from tillhouse.models.basket_pairs import build_basket_items, count_product_pairs
from tillhouse.models.definitions import HISTORY_END
from tillhouse.models.fact import keyed_sales
from tillhouse.models.readers import read_sales
from tillhouse.sources.tables import SCHEMAS, read_table
from tillhouse.storage.scratch import materialize

SQL = load_reference_queries()
TRAINING_END = date(2024, 10, 1)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(samples, request):
    return str(samples / request.param)


@pytest.fixture(scope="module")
def fact(data_dir):
    return run_sql(SQL["fact_sales"], data_dir).to_pandas()


@pytest.fixture(scope="module")
def sales(spark, samples):
    return materialize(read_sales(spark, str(samples / "sf0.01"), "*"))


def test_clusters_have_lower_inertia_than_frequency_score_groups(
    spark, data_dir, warehouse
):
    rfm_scores = run_sql(SQL["customer_rfm"], data_dir).to_pandas()
    customers = (
        jobs.customer_clusters(spark, data_dir, warehouse).toPandas().merge(rfm_scores)
    )
    features = np.log1p(
        customers[["recency_days", "visit_days", "total_spent"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std()

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.cluster).mean().to_numpy()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert len(customers) == len(rfm_scores)
    assert set(customers.cluster) == set(range(5))
    assert (nearest_cluster == customers.cluster).mean() >= 0.95
    assert compute_inertia(customers.cluster) <= 0.8 * compute_inertia(
        customers.f_score
    )
    stored = (
        warehouse.table("dim_customers")
        .select("customer_sk", "customer_segment")
        .toPandas()
        .merge(customers)
    )
    assert (stored.customer_segment == stored.cluster.astype(str)).all()


def test_predicted_segments_beat_majority_class_baseline(spark, data_dir, fact):
    customers = jobs.customer_segment_scoring(spark, data_dir).toPandas()
    labelled = customers.dropna(subset="given_segment")
    train = labelled[~labelled.held_out]
    holdout = labelled[labelled.held_out]
    baseline_accuracy = (holdout.given_segment == train.given_segment.mode()[0]).mean()
    assert sorted(customers.customer_sk) == sorted(fact.customer_sk.dropna().unique())
    assert set(customers.predicted_segment) <= set(train.given_segment)
    assert (
        holdout.predicted_segment == holdout.given_segment
    ).mean() >= baseline_accuracy + 0.25


def test_churn_scores_meet_auc_and_brier_thresholds_on_holdout(spark, data_dir):
    customers = jobs.customer_churn_scores(spark, data_dir).toPandas()
    holdout = customers[customers.held_out]
    churned_scores = holdout.churn_probability[holdout.churned]
    retained_scores = holdout.churn_probability[~holdout.churned]
    base_rate = customers.churned[~customers.held_out].mean()
    joined = customers.merge(run_sql(SQL["dim_customers"], data_dir).to_pandas())
    assert (joined.churned != joined.is_active).all()
    assert (
        churned_scores.to_numpy()[:, None] > retained_scores.to_numpy()
    ).mean() >= 0.75
    assert ((holdout.churn_probability - holdout.churned) ** 2).mean() < (
        (base_rate - holdout.churned) ** 2
    ).mean()


def test_recommendations_beat_best_seller_baseline(spark, data_dir, fact):
    purchases = fact.dropna(subset=["customer_sk", "product_sk", "sale_date"])
    train = purchases[purchases.sale_date < TRAINING_END].drop_duplicates(
        ["customer_sk", "product_sk"]
    )
    holdout = set(
        purchases[purchases.sale_date >= TRAINING_END][
            ["customer_sk", "product_sk"]
        ].itertuples(index=False)
    )
    products_by_customer = train.groupby("customer_sk").product_sk.agg(set)
    best_sellers = (
        train.groupby("product_sk")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    baseline = {
        (customer, product)
        for customer, purchased in products_by_customer.items()
        for product in [
            item
            for item in best_sellers[: len(purchased) + 10]
            if item not in purchased
        ][:10]
    }
    actual = (
        jobs.learned_recommendations(spark, data_dir)
        .toPandas()
        .sort_values("recommendation_rank")
    )
    recommended = set(zip(actual.customer_sk, actual.product_sk))
    assert len(actual) == len(recommended) == len(baseline)
    assert actual.merge(train, on=["customer_sk", "product_sk"]).empty
    assert actual.groupby("customer_sk").score.is_monotonic_decreasing.all()
    assert len(recommended & holdout) >= 1.25 * len(baseline & holdout)


def test_forecast_beats_seasonal_naive_and_zero_baselines(spark, data_dir, fact):
    forecast = jobs.category_demand_forecast(spark, data_dir).toPandas()
    units = fact.groupby(["product_category", "sale_date"]).quantity.sum()
    absolute_error = (forecast.forecast_units - forecast.actual_units).abs().sum()
    assert list(forecast.actual_units) == [
        units.get(key, 0) for key in zip(forecast.product_category, forecast.sale_date)
    ]
    assert len(forecast) == 28 * len(
        {category for category, day in units.index if day < TRAINING_END}
    )
    assert (forecast.forecast_units >= 0).all()
    assert (
        absolute_error
        <= 0.95 * (forecast.baseline_units - forecast.actual_units).abs().sum()
    )
    assert absolute_error < forecast.actual_units.abs().sum()


def test_lookalikes_approximate_exact_nearest_neighbours(spark, data_dir, fact):
    profiles = (
        fact.groupby(["customer_sk", "product_category"]).size().unstack(fill_value=0)
    )
    profiles = profiles[profiles.sum(axis=1) >= 5]
    normalized = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    matrix = normalized.to_numpy()
    exact_top5_mean = pd.Series(
        [np.sort(matrix @ vector)[-6:-1].mean() for vector in matrix], normalized.index
    )

    actual = jobs.lookalike_customers(spark, data_dir).toPandas()
    cosines = (
        normalized.loc[actual.customer_sk].to_numpy()
        * normalized.loc[actual.neighbour_sk].to_numpy()
    ).sum(axis=1)
    np.testing.assert_allclose(actual.similarity, cosines, atol=1e-12)
    assert len(
        actual.query("customer_sk != neighbour_sk").groupby(
            ["customer_sk", "neighbour_sk"]
        )
    ) == 5 * len(normalized)
    assert (
        exact_top5_mean - actual.groupby("customer_sk").similarity.mean() <= 0.03
    ).mean() >= 0.9


def test_embedding_similarity_predicts_holdout_cooccurrence(sales):
    train_df = materialize(
        build_basket_items(sales.where(f"sale_date < DATE '{TRAINING_END}'"))
    )
    holdout_df = materialize(
        build_basket_items(sales.where(f"sale_date >= DATE '{TRAINING_END}'"))
    )
    vectors = {
        key: np.array(vector)
        for key, vector in embeddings.train_product_embeddings(train_df).collect()
    }
    pairs = count_product_pairs(holdout_df).where("cooccurrence_count > 2").collect()
    vector_pairs = [
        (vectors[a], vectors[b]) for a, b, *_ in pairs if {a, b} <= vectors.keys()
    ]
    vectors_a, vectors_b = np.array(vector_pairs).swapaxes(0, 1)
    pair_cosines = (vectors_a * vectors_b).sum(axis=1)
    random_cosines = (vectors_a * np.random.default_rng(1).permutation(vectors_b)).sum(
        axis=1
    )
    np.testing.assert_allclose(np.linalg.norm(vectors_a, axis=1), 1, rtol=1e-5)
    assert (pair_cosines[:, None] > random_cosines).mean() >= 0.65


def test_substitutes_share_category_and_complements_do_not(spark):
    rows = [
        ("a", "TEA", 1, [1, 0]),
        ("b", "TEA", 2, [0, 1]),
        ("c", "TEA", 3, [-1, 1]),
        ("d", "CAKE", 1, [9, 1]),
    ]
    products_df = make_df(
        spark,
        rows,
        "product_sk STRING, product_category STRING, unit_price INT, embedding ARRAY<FLOAT>",
    )
    related_df = embeddings.with_related_products(
        products_df.select("product_sk", "embedding"), products_df
    )
    assert sorted(
        related_df.select("product_sk", "substitute_sk", "complement_sk").collect()
    ) == [
        ("a", "b", "d"),
        ("b", "c", "d"),
        ("c", "b", "d"),
        ("d", None, "a"),
    ]


def test_embeddings_job_covers_all_products_and_approximates_nearest_related_products(
    spark, data_dir, fact
):
    products = jobs.product_embeddings(spark, data_dir).toPandas()
    assert set(products.product_sk) == set(fact.product_sk.dropna())
    embedded = products.dropna(subset="embedding").set_index("product_sk")
    vectors = np.stack(embedded.embedding)
    categories = embedded.product_category.to_numpy()
    cosines = vectors @ vectors.T - 9 * np.eye(len(embedded))
    same_category = categories[:, None] == categories
    for column, candidate_mask in (
        ("substitute_sk", same_category),
        ("complement_sk", ~same_category),
    ):
        max_cosines = np.where(candidate_mask, cosines, -9).max(axis=1)
        actual_cosines = cosines[
            np.arange(len(embedded)), embedded.index.get_indexer(embedded[column])
        ]
        assert list(embedded[column].notna()) == list(max_cosines > -2)
        assert np.mean((actual_cosines > max_cosines - 1e-5)[max_cosines > -2]) >= 0.9


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    normal_lines = [
        line(quantity=float(n % 3 + 1), totalamount=str(2.5 * (n % 3 + 1)))
        for n in range(300)
    ]
    # Each line contains one synthetic point-of-sale error.
    anomalies = {
        "quantity": line(quantity=900.0, totalamount="2250"),
        "price": line(price="250", totalamount="250"),
        "discount": line(discountapplied="90", totalamount="0.25"),
        "total": line(totalamount="25"),
        "hour": line(transactiondate="12/26/2023 3:10"),
    }
    sales_df = keyed_sales(
        make_df(
            spark,
            [
                *normal_lines,
                *anomalies.values(),
                {},
                line(discountapplied=None, totalamount=None),
            ],
        )
    )
    scores = (
        unusual_sales.compute_anomaly_scores(sales_df)
        .toPandas()
        .sort_values("score", ascending=False)
    )
    assert len(scores) == len(normal_lines) + len(anomalies) + 2
    assert set(scores.main_reason[: len(anomalies)]) == set(anomalies)
    assert scores.score.iloc[len(anomalies) - 1] > 3 * scores.score.iloc[len(anomalies)]


def test_selects_latest_label_and_breaks_ties_alphabetically(spark):
    monday = parse_utc("2024-11-04")
    tuesday = parse_utc("2024-11-05")
    labels = [
        (1, "a", None),
        (1, "b", monday),
        (1, " D ", tuesday),
        (1, "e", tuesday),
        (1, " ", parse_utc("2024-12-01")),
    ]
    latest_df = segments.get_latest_labels(
        make_df(spark, [*labels, (None, "a", monday)], SCHEMAS["customer_labels"])
    )
    assert [row.given_segment for row in latest_df.collect()] == ["d"]


def test_holdout_labels_do_not_leak_into_predictions(spark, samples, sales):
    labels_df = read_table(spark, str(samples / "sf0.01"), "customer_labels")
    train_df = labels_df.where("md5(string(customerid)) >= '4'")
    assert_same_rows(
        *(
            segments.predict_segments(sales, df).drop("given_segment")
            for df in (labels_df, train_df)
        )
    )


def test_future_sales_of_holdout_customers_do_not_leak_into_churn_scores(sales):
    truncated_df = sales.where(
        "customer_sk >= '4' OR transaction_timestamp <= TIMESTAMP '2024-10-03 00:00:00Z'"
    )
    assert_same_rows(
        *(
            churn.compute_churn_scores(df, HISTORY_END).drop("churned")
            for df in (sales, truncated_df)
        ),
        1e-6,
    )


def test_future_sales_do_not_leak_into_recommendations_or_forecasts(sales):
    input_dfs = (sales, sales.where(f"sale_date < DATE '{TRAINING_END}'"))
    assert_same_rows(*(tastes.recommendations(df, TRAINING_END) for df in input_dfs))
    assert_same_rows(
        *(
            demand.forecast_demand(df, TRAINING_END).drop("actual_units")
            for df in input_dfs
        )
    )


@pytest.mark.parametrize(
    "name", [name for name in get_area_jobs("learning") if name not in SQL]
)
def test_results_are_finite_on_edge_case_tables(spark, awkward_dir, name):
    result = get_area_jobs("learning")[name](spark, awkward_dir).toArrow().to_pandas()
    assert len(result)
    assert np.isfinite(
        result.filter(regex="score|probability|forecast|similarity|cluster").to_numpy(
            float
        )
    ).all()
