"""Physical plan checks for performance regressions that small test datasets would not reveal."""

import re

import pytest

from tests.made_up import append_rows, line, read, split_randomly
from tillhouse.baskets.jobs import product_top_partners
from tillhouse.learning import jobs as learning
from tillhouse.models import jobs
from tillhouse.models.fact import build_sales_fact
from tillhouse.quality.jobs import raw_profile
from tillhouse.reports import jobs as reports
from tillhouse.sources.tables import read_sale_lines

# The JVM does not JIT-compile methods larger than this.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_sales_fact_compiles_to_single_stage_without_shuffle(
    spark, awkward_dir, explain
):
    fact = build_sales_fact(read_sale_lines(spark, awkward_dir))
    assert not re.search("Exchange|Python", explain(fact))
    (max_method_bytes,) = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(fact, "codegen")
    )
    assert int(max_method_bytes) < MAX_JIT_METHOD_BYTES


def test_job_prunes_columns_and_cleans_each_once(spark, awkward_dir, explain):
    plan = explain(jobs.basket_stats(spark, awkward_dir))
    (columns,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", columns) == [
        "customerid",
        "price",
        "transactiondate",
        "productcategory",
    ]
    assert not re.search("Condition.*(RLIKE|regexp|md5)", plan)


def test_all_columns_are_profiled_in_one_scan(spark, awkward_dir, explain):
    assert explain(raw_profile(spark, awkward_dir)).count("ReadSchema") == 1


def test_month_filter_prunes_fact_partitions(spark, awkward_dir, explain):
    month_df = jobs.fact_sales(spark, awkward_dir).filter(
        "sale_year = 2024 AND sale_month = 2"
    )
    assert re.search("PartitionFilters:.*sale_year.*sale_month", explain(month_df))


@pytest.mark.parametrize(
    "job",
    [
        jobs.sku_quartiles,
        jobs.pair_cooccurrence,
        reports.customer_rfm,
        reports.daily_active_customers,
    ],
)
def test_plan_avoids_single_partition_broadcast_and_cross_join(
    spark, awkward_dir, explain, many_partitions, job
):
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian", explain(job(spark, awkward_dir))
    )


def test_top_partners_limit_is_applied_before_shuffle(spark, awkward_dir, explain):
    assert re.search(
        "WindowGroupLimit.*Partial",
        explain(product_top_partners(spark, awkward_dir), "simple"),
    )


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (jobs.fact_sales_store_grain, ["location", "product_category", "customer_id"]),
        (jobs.fact_sales_source_grain, ["location"]),
        (learning.learned_recommendations, [""]),
        (learning.unusual_sales_scores, [""]),
    ],
)
def test_hot_keys_trigger_skew_join_optimization(
    spark, awkward_dir, tmp_path, settings, executed_plans, job, keys
):
    settings(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    # AQE can only split a skewed partition by map task, so spread the input across several files.
    skewed_rows = [line(customerid=n, totalamount=str(n)) for n in range(400)]
    for part in split_randomly(read(awkward_dir, "transactions_raw"), 4):
        data_dir = append_rows(
            tmp_path, "transactions_raw", part.to_pylist() + skewed_rows
        )
    job(spark, data_dir).collect()
    plans = "".join(executed_plans())
    assert all(re.search(rf"Join\(skew=true\) \[{key}", plans) for key in keys)
