"""Test that the approximate jobs stay within their error bounds of the exact results."""

import numpy as np
import pytest

from tests.comparing import run_sql
from tillhouse.baskets.jobs import product_centrality
from tillhouse.job_index import load_reference_queries
from tillhouse.reports import jobs

SQL = load_reference_queries()


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(samples / request.param)


def query_fact(query, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(f"FROM ({SQL['fact_sales']}) {query}", data_dir).to_pylist()
    ]


def is_near_quantile(estimate, values, quantile):
    ranks = [n for n, value in enumerate(sorted(values), 1) if value == estimate]
    return any(
        abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1 for rank in ranks
    )


def test_approx_customer_counts(spark, data_dir):
    exact = query_fact(
        """SELECT ['month_category', 'month', 'category', 'total'][1 + grouping(month, product_category)],
                  date_trunc('month', sale_date)::DATE AS month, product_category, count(*), count(DISTINCT customer_sk)
           WHERE customer_sk IS NOT NULL AND product_category IS NOT NULL AND sale_date IS NOT NULL
           GROUP BY CUBE (month, product_category)""",
        data_dir,
    )
    estimates = {
        row[:4]: row.customers
        for row in jobs.approx_customer_counts(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.05, abs=2
    )


def test_approx_basket_value_quantiles(spark, data_dir):
    baskets = query_fact(
        """SELECT sale_year, sale_month, sum(total_amount)
           WHERE customer_sk IS NOT NULL AND product_sk IS NOT NULL AND sale_date IS NOT NULL
           GROUP BY sale_year, sale_month, customer_sk, sale_date HAVING count(total_amount) > 0""",
        data_dir,
    )
    months = jobs.approx_basket_value_quantiles(spark, data_dir).collect()
    assert sorted(month[:2] for month in months) == sorted(
        {basket[:2] for basket in baskets}
    )
    for month in months:
        values = [basket[2] for basket in baskets if basket[:2] == month[:2]]
        assert month.basket_count == len(values)
        assert all(
            is_near_quantile(month[name], values, q)
            for name, q in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
        )


def test_approx_slow_mover_cutoffs(spark, data_dir):
    totals_query = "SELECT product_sk, sum(quantity), sum(total_amount) WHERE product_sk IS NOT NULL GROUP BY ALL"
    products = jobs.approx_slow_skus(spark, data_dir).collect()
    assert sorted(row[:3] for row in products) == sorted(
        query_fact(totals_query, data_dir)
    )
    ((quantity_cutoff, revenue_cutoff),) = {
        (row.quantity_cutoff, row.revenue_cutoff) for row in products
    }
    assert is_near_quantile(
        quantity_cutoff, [row[1] for row in products if row[1] is not None], 0.25
    )
    assert is_near_quantile(
        revenue_cutoff, [row[2] for row in products if row[2] is not None], 0.25
    )
    for _, quantity, revenue, *_, is_slow in products:
        assert is_slow == (
            None not in (quantity, revenue)
            and quantity <= quantity_cutoff
            and revenue <= revenue_cutoff
        )


def test_centrality_is_within_one_percent_of_converged_power_iteration(spark, data_dir):
    edges = run_sql(SQL["mart_basket_recommendations"], data_dir).to_pandas()
    actual = product_centrality(spark, data_dir).toPandas().set_index("product_sk")
    source = actual.index.get_indexer(edges.product_a)
    target = actual.index.get_indexer(edges.product_b)
    total_weights = np.bincount(source, edges.cooccurrence_count)
    transition_probs = edges.cooccurrence_count.to_numpy() / total_weights[source]
    scores = np.full(len(actual), 1 / len(actual))
    for _ in range(150):
        scores = 0.15 / len(actual) + 0.85 * np.bincount(
            target, scores[source] * transition_probs
        )
    assert list(actual.partner_count) == list(np.bincount(source))
    assert list(actual.total_weight) == list(total_weights)
    np.testing.assert_allclose(actual.score, scores, rtol=0.01)
