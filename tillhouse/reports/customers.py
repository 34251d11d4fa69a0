"""Customer reports: RFM scores, cohort retention, activity and category preferences.

Windows partitioned by customer always run after aggregating to days or months, so the date range bounds their size
even for a shared loyalty card with a third of all sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import MONEY_SUM, rounded_ratio
from tillhouse.models.dimensions import ACTIVITY_WINDOW
from tillhouse.operators.frames import aggregate, filter_not_null, aggregate_cube
from tillhouse.operators.ranking import with_ntiles
from tillhouse.operators.timelines import build_scd2_periods

VISIT_COLUMNS = ("customer_sk", "sale_date")
SPEND_COLUMNS = (*VISIT_COLUMNS, "total_amount")
CATEGORY_COLUMNS = (*VISIT_COLUMNS, "product_category")

MONTH_START = "trunc(sale_date, 'month') AS month_start"

# 2^14 buckets give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14


def compute_rfm_metrics(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days since last visit, number of visit days and total spend from sales before `as_of`."""
    return aggregate(
        fact.filter(f"customer_sk IS NOT NULL AND sale_date < DATE '{as_of}'"),
        ["customer_sk"],
        recency_days=f"datediff(DATE '{as_of}', max(sale_date))",
        visit_days="count(DISTINCT sale_date)",
        total_spent="coalesce(sum(total_amount), 0)",
    )


def compute_rfm_scores(fact: DataFrame, as_of: date) -> DataFrame:
    """Return `compute_rfm_metrics` with an exact quintile score for each metric, from 1 (worst) to 5."""
    score_exprs = {
        "r_score": "-recency_days",
        "f_score": "visit_days",
        "m_score": "total_spent",
    }
    return with_ntiles(compute_rfm_metrics(fact, as_of), 5, score_exprs, "customer_sk")


def compute_cohort_activity(fact: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    visits = filter_not_null(fact, *VISIT_COLUMNS)
    monthly_spend = aggregate(
        visits, ["customer_sk", expr(MONTH_START)], spend="sum(total_amount)"
    )
    cohorts = aggregate(
        monthly_spend.selectExpr(
            "*", "min(month_start) OVER (PARTITION BY customer_sk) AS cohort_month"
        ),
        ["cohort_month", "month_start"],
        active_customers="count(*)",
        revenue=f"CAST(sum(spend) AS {MONEY_SUM})",
    )
    # Every customer in a cohort is active in its first month, so the maximum active count is the cohort size.
    return cohorts.selectExpr(
        "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    ).selectExpr(
        "cohort_month",
        "12 * (year(month_start) - year(cohort_month)) + month(month_start) - month(cohort_month) AS months_since",
        "cohort_size",
        "active_customers",
        f"{rounded_ratio('100 * active_customers', 'cohort_size')} AS retention_percent",
        "revenue",
    )


def compute_daily_activity(fact: DataFrame) -> DataFrame:
    """Count buying, 90-day active, new and reactivated customers for each trading day.

    A visit keeps a customer active until their next visit, for at most 90 days. These intervals do not overlap, so
    the active count is a running sum of their start and end events. An interval that crosses into a new year
    restarts on 1 January, so the running sum can be partitioned by year.
    """
    window_days = ACTIVITY_WINDOW.days
    date_window = "OVER (PARTITION BY customer_sk ORDER BY sale_date)"
    active_intervals = (
        filter_not_null(fact, *VISIT_COLUMNS)
        .select(*VISIT_COLUMNS)
        .distinct()
        .selectExpr(
            "sale_date AS starts",
            f"least(lead(sale_date) {date_window}, sale_date + {window_days}) AS ends",
            f"datediff(sale_date, lag(sale_date) {date_window}) AS days_away",
        )
    )
    events = active_intervals.selectExpr(
        "days_away",
        """inline(array((starts AS sale_date, 1 AS change, true AS is_visit),
                        (trunc(ends, 'year') AS sale_date, year(ends) - year(starts) AS change, false AS is_visit),
                        (ends AS sale_date, -1 AS change, false AS is_visit)))""",
    )
    daily_counts = aggregate(
        events,
        ["sale_date"],
        buying_customers="count_if(is_visit)",
        active_customers="sum(sum(change)) OVER (PARTITION BY year(sale_date) ORDER BY sale_date)",
        new_customers="count_if(is_visit AND days_away IS NULL)",
        reactivated_customers=f"count_if(is_visit AND days_away > {window_days})",
    )
    return daily_counts.filter("buying_customers > 0")


def build_top_category_periods(fact: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of each customer's top category, ranked by cumulative spend at each month end."""
    monthly_spend = aggregate(
        filter_not_null(fact, *CATEGORY_COLUMNS),
        ["customer_sk", "product_category", expr(MONTH_START)],
        spend="sum(total_amount)",
    )
    month_window = (
        "OVER (PARTITION BY customer_sk, product_category ORDER BY month_start)"
    )
    # A category's running total stays valid until the next month in which the customer buys from it.
    running_totals = monthly_spend.repartition("customer_sk").selectExpr(
        "*",
        f"-sum(spend) {month_window} AS order_key",
        f"lead(month_start) {month_window} AS next_month",
    )
    # Sort by spend descending with nulls first, breaking ties by category. The first total valid in a month gives
    # its top category, which avoids exploding each total into one row per month.
    ranked = aggregate(
        running_totals,
        ["customer_sk"],
        months="collect_set(month_start)",
        totals="sort_array(collect_list(struct(order_key, product_category, month_start, next_month)))",
    )
    is_valid_at_snapshot = "total.month_start <= snapshot AND (snapshot < total.next_month OR total.next_month IS NULL)"
    top_category_expr = (
        f"filter(totals, total -> {is_valid_at_snapshot})[0].product_category"
    )
    snapshots = ranked.selectExpr(
        "customer_sk",
        f"inline(transform(months, snapshot -> struct(snapshot, {top_category_expr}))) AS (snapshot, top_category)",
    )
    return build_scd2_periods(
        snapshots, "customer_sk", "snapshot", "top_category"
    ).drop("snapshots")


def customer_sketches(fact: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customers for each month and category."""
    return aggregate(
        filter_not_null(fact, *CATEGORY_COLUMNS),
        [expr(MONTH_START), "product_category"],
        line_count="count(*)",
        sketch=f"hll_sketch_agg(customer_sk, {SKETCH_BITS})",
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of month and category, using only the output of `customer_sketches`."""
    return aggregate_cube(
        sketches,
        {"month": "month_start", "category": "product_category"},
        line_count="sum(line_count)",
        customers="hll_sketch_estimate(hll_union_agg(sketch))",
    )
