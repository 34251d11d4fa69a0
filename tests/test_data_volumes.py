"""Test how much data the expensive steps shuffle and buffer. All sales data is synthetic."""

import re
from datetime import date
from itertools import product

import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_df, append_rows, line, make_message, parse_utc
from tillhouse.baskets import suggestions
from tillhouse.functions import text
from tillhouse.incremental.basket_pairs import PairMart
from tillhouse.incremental.jobs import (
    basket_pairs_update,
    dim_products_upsert,
    kpis_refresh_months,
)
from tillhouse.incremental.journal import FactJournal
from tillhouse.incremental.kpis import compute_daily_deltas
from tillhouse.learning import tastes
from tillhouse.models import basket_pairs, dimensions, fact, kpis, slow_movers
from tillhouse.models.definitions import HISTORY_END
from tillhouse.quality import fact_checks, raw_checks
from tillhouse.quality.jobs import raw_quarantine
from tillhouse.reports.customers import build_top_category_periods
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.tables import SCHEMAS, read_sale_lines
from tillhouse.storage.scratch import materialize

LINE_COUNT = 20_000


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that evaluates any given DataFrames and reports shuffle bytes written since its last call."""
    spark_context, total_bytes = spark.sparkContext._jsc.sc(), 0

    def measure_shuffle_bytes(*dfs):
        nonlocal total_bytes
        for df in dfs:
            df.write.format("noop").mode("overwrite").save()
        spark_context.listenerBus().waitUntilEmpty()
        previous_bytes, total_bytes = (
            total_bytes,
            spark_context.statusStore().executorSummary("driver").totalShuffleWrite(),
        )
        return total_bytes - previous_bytes

    measure_shuffle_bytes()
    return measure_shuffle_bytes


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    """Write four-line, single-category visits for 1,009 customers and return the data directory."""
    lines = [
        line(
            customerid=n // 4 % 1009,
            transactiondate=f"{n // 4 % 9 + 1}/{n // 4 % 28 + 1}/2024 10:{n // 4 % 59:02}",
            productcategory=f"kind {n // 4 % 7}",
            storelocation=f"{n // 4 % 499} Main St, Austin, TX 78701",
            price=f"{n * n % 601}.50",
            totalamount=f"{n % 997}.25",
            discountapplied=str(n % 31),
        )
        for n in range(LINE_COUNT)
    ]
    return append_rows(tmp_path_factory.mktemp("sales"), "transactions_raw", lines)


@pytest.fixture(scope="module")
def sales(spark, sales_dir):
    return materialize(fact.keyed_sales(read_sale_lines(spark, sales_dir)))


def test_void_skips_dates_not_affected_by_feed(
    spark, tmp_path, warehouse, shuffled_bytes
):
    append_rows(
        tmp_path,
        "transactions_raw",
        [line(customerid=n // 2, price=str(n % 2)) for n in range(LINE_COUNT)],
    )
    feed = [
        make_message(n, price=str(n), transactiondate="1/5/2025 9:00") for n in range(2)
    ]
    basket_pairs_update(
        spark, append_rows(tmp_path, "transactions_feed", feed), warehouse, batches=1
    )
    journal = FactJournal(warehouse)
    void = {
        "correction_id": 1,
        "message_id": 1,
        "corrected_at": parse_utc("2025-01-06"),
        "change_kind": "void",
    }
    journal.correct(make_df(spark, [void], SCHEMAS["feed_corrections"]))
    shuffled_bytes()
    PairMart(journal).catch_up()
    assert shuffled_bytes() < 5 * LINE_COUNT
    pairs = warehouse.table(PairMart.MODEL.name).select(
        "cooccurrence_count", "last_seen_date"
    )
    assert pairs.collect() == [(LINE_COUNT // 2, date(2023, 12, 26))] * 2


def test_candidates_are_exploded_after_shuffle_and_salting_preserves_results(
    sales, shuffled_bytes, monkeypatch
):
    partners = materialize(
        suggestions.get_top_partners(
            materialize(basket_pairs.build_basket_items(sales))
        )
    )
    shuffled_bytes()
    assert (
        shuffled_bytes(suggestions.recommend_products(sales, partners))
        < 180 * LINE_COUNT
    )
    purchases = sales.filter("customer_id < 3")
    unsalted_df = materialize(suggestions.recommend_products(purchases, partners))
    monkeypatch.setattr(suggestions, "OWNED_PER_TASK", 6)
    assert_same_rows(suggestions.recommend_products(purchases, partners), unsalted_df)


def test_fact_joins_product_dimension_on_packed_keys(
    sales, many_partitions, shuffled_bytes
):
    lines = sales.select(
        "sales_sk", "customer_sk", "product_sk", "product_category", "unit_price"
    )
    joined_df = fact.apply_product_dimension(
        lines, materialize(dimensions.build_product_dimension(sales))
    )
    shuffled_bytes()
    assert shuffled_bytes(joined_df) < 65 * LINE_COUNT
    assert_same_rows(joined_df, lines)


@pytest.mark.parametrize(
    ("mart", "bytes_a_line"),
    [(kpis.daily_categories, 12), (slow_movers.slow_movers, 85)],
)
def test_partial_aggregates_are_not_shuffled_per_distinct_key(
    sales, shuffled_bytes, mart, bytes_a_line
):
    assert shuffled_bytes(mart(sales)) < bytes_a_line * LINE_COUNT


def test_daily_deltas_do_not_shuffle_per_transaction_amounts(sales, shuffled_bytes):
    assert (
        shuffled_bytes(compute_daily_deltas(sales.selectExpr("*", "1 AS sign")))
        < 10 * LINE_COUNT
    )


def test_surrogate_key_lookups_shuffle_narrow_rows(
    sales, many_partitions, shuffled_bytes
):
    customers = materialize(dimensions.customer_dimension(sales, HISTORY_END))
    products = materialize(dimensions.build_product_dimension(sales))
    stores = materialize(dimensions.build_store_dimension(sales))
    shuffled_bytes()
    assert (
        shuffled_bytes(
            fact.build_sales_fact_by_lookup(sales, customers, products, stores)
        )
        < 190 * LINE_COUNT
    )


def test_collision_check_aggregates_each_timestamped_key_into_one_row(
    spark, sales, shuffled_bytes
):
    assert shuffled_bytes(fact_checks.find_key_collisions(sales)) < 80 * LINE_COUNT
    null_timestamp_lines = [
        line(transactiondate=None, price=str(n % 200), storelocation=str(n % 150))
        for n in range(600)
    ]
    (collision,) = fact_checks.find_key_collisions(
        fact.build_sales_fact(make_df(spark, null_timestamp_lines))
    ).collect()
    assert collision[2:] == (None, 600, 200, 150, 1500)


def test_basket_items_are_grouped_by_packed_keys(sales, shuffled_bytes):
    assert shuffled_bytes(basket_pairs.build_basket_items(sales)) < 50 * LINE_COUNT


def test_already_purchased_products_are_not_scored(sales, shuffled_bytes):
    assert (
        shuffled_bytes(tastes.recommendations(sales, date(2024, 10, 1)))
        < 200 * LINE_COUNT
    )


def test_category_totals_are_not_exploded_across_later_months(spark, executed_plans):
    spend = [
        (1, "toys", "5"),
        (2, "books", "5"),
        (3, "books", "-1"),
        (4, "games", None),
        (5, "games", "1"),
    ]
    lines = [
        line(
            transactiondate=f"{month}/1/2024 9:00",
            productcategory=category,
            totalamount=amount,
        )
        for month, category, amount in spend
    ]
    periods = build_top_category_periods(
        fact.build_sales_fact(make_df(spark, lines))
    ).collect()
    assert [row.top_category for row in sorted(periods)] == [
        "TOYS",
        "BOOKS",
        "TOYS",
        "GAMES",
        "TOYS",
    ]
    assert not re.search("explode|SortAggregate", "".join(executed_plans()))


def test_deduplication_skips_partial_aggregation_before_shuffle(
    spark, executed_plans, shuffled_bytes
):
    lines = [
        line(quantity=quantity) for quantity in (0.0, -0.0, float("nan"), None)
    ] * (LINE_COUNT // 4)
    distinct_rows = raw_checks.deduplicate_lines(make_df(spark, lines)).collect()
    assert sorted(row.copies for row in distinct_rows) == [
        LINE_COUNT // 4,
        LINE_COUNT // 4,
        LINE_COUNT // 2,
    ]
    assert shuffled_bytes() < LINE_COUNT
    _, map_side_plan = "".join(executed_plans()).split("Exchange")
    assert "Aggregate" not in map_side_plan


def test_rows_are_quarantined_without_a_sort(
    spark, tmp_path, warehouse, executed_plans
):
    data_dir = append_rows(
        tmp_path, "transactions_raw", [line(), line(price="free"), line()]
    )
    assert [
        row.reasons for row in raw_quarantine(spark, data_dir, warehouse).collect()
    ] == ["bad_price"]
    assert warehouse.table("passed_sales").count() == 2
    assert "Sort " not in "".join(executed_plans())


def test_product_upsert_does_not_parse_store_addresses(spark, tmp_path, executed_plans):
    append_rows(tmp_path, "transactions_raw", [line()])
    products = dim_products_upsert(
        spark,
        append_rows(tmp_path, "transactions_feed", [make_message(1, price="4")]),
        batches=1,
    )
    assert sorted(row.merge_result for row in products.collect()) == [
        "inserted",
        "unchanged",
    ]
    assert "state_code" not in "".join(executed_plans())


def test_title_case_fast_path_covers_accents_and_standalone_punctuation_and_matches_slow_path(
    spark, monkeypatch
):
    examples = make_df(
        spark, [("dairy & eggs",), ("café, TEA",), ("hi-fi",)], "x STRING"
    )
    assert examples.filter(f"x NOT RLIKE r'{text.PLAIN_WORDS}'").collect() == [
        ("hi-fi",)
    ]
    affixes = ("", " ", "a", "É", "7", "& ", "-", "\n")
    labels = make_df(
        spark,
        [("".join(x),) for x in product(affixes, map(chr, range(256)), affixes)],
        "x STRING",
    )
    titles = labels.selectExpr("x", f"{text.title_case('x')} AS title")
    monkeypatch.setattr(text, "PLAIN_WORDS", "(?!)")
    assert titles.filter(f"title IS DISTINCT FROM {text.title_case('x')}").isEmpty()


def test_historical_transactions_are_recounted_only_when_fact_table_is_replaced(
    spark, tmp_path, warehouse, executed_plans
):
    def count_transactions_and_full_scans():
        (month,) = kpis_refresh_months(spark, data_dir, warehouse, batches=1).collect()
        scans = [
            plan_line
            for plan in executed_plans()
            for plan_line in plan.splitlines()
            if "fact_sales_history" in plan_line
        ]
        return month.total_transactions, sum(
            "sales_sk" in scan and "PartitionFilters: []" in scan for scan in scans
        )

    append_rows(
        tmp_path,
        "transactions_raw",
        [line(), line(), line(customerid=1), line(customerid=2, price="9")],
    )
    data_dir = append_rows(
        tmp_path, "transactions_feed", [make_message(1), make_message(2, customerid=3)]
    )
    assert count_transactions_and_full_scans() == (4, 0)
    filtered_df = FactJournal(warehouse).history().filter("unit_price <> 9")
    warehouse.replace_table("fact_sales", filtered_df, kpis.MONTH_KEY)
    executed_plans()
    assert count_transactions_and_full_scans() == (3, 1)


@pytest.mark.parametrize("address", ["1 Main St\nAustin", "\n1 Main St\n"])
def test_newlines_in_quoted_fields_do_not_increase_shuffle_size(
    spark, tmp_path, shuffled_bytes, address
):
    (tmp_path / "sales.csv").write_text(
        "".join(f'{n},"{address}"\n' for n in range(LINE_COUNT))
    )
    records = read_records(spark, str(tmp_path / "sales.csv"))
    assert shuffled_bytes() < 1000
    assert [row.fields for row in records.orderBy("place").collect()] == [
        [str(n), address] for n in range(LINE_COUNT)
    ]
