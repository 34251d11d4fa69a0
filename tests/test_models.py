"""Test how dimensions and marts handle ties, missing data and boundary values on small inputs."""

from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from tests.made_up import make_df, line, parse_utc
from tillhouse.models import (
    basket_pairs,
    dimensions,
    kpis,
    segments,
    slow_movers,
    transactions,
)
from tillhouse.models.fact import (
    keyed_sales,
    build_sales_fact_by_lookup,
    build_sales_fact_with_fanout,
)
from tillhouse.quality import fact_checks, repairs, till_checks
from tillhouse.reports import growth

MISSPELT_ADDRESS = "12 Mian St, Austin, TX 78701"


@pytest.fixture
def sales(spark):
    return lambda *lines: keyed_sales(make_df(spark, lines))


def build_canonical_stores(sales_df):
    return repairs.build_canonical_store_mapping(
        dimensions.build_store_dimension(sales_df)
    )


def values(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=repr)


def test_customer_becomes_inactive_90_days_after_last_purchase(sales):
    timestamps = {1: "10/3/2024 0:00", 2: "10/3/2024 0:01", 3: None}
    sales_df = sales(
        *(
            line(customerid=customer_id, transactiondate=ts)
            for customer_id, ts in timestamps.items()
        )
    )
    customers_df = dimensions.customer_dimension(sales_df, parse_utc("2025-01-01"))
    assert values(customers_df, "customer_id", "is_active") == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_products_are_keyed_by_category_and_price(sales):
    sales_df = sales(
        line(productid=9, discountapplied="0.01"),
        line(productid=8, productcategory="TOYS", price="2.5"),
        line(productid=None, discountapplied=None),
        line(price=None),
    )
    products_df = dimensions.build_product_dimension(sales_df)
    assert values(products_df, "sample_raw_product_id", "avg_discount_percent") == [
        (8, Decimal("0.01"))
    ]


def test_tied_top_categories_each_get_a_row(sales):
    kpis_df = kpis.build_sales_kpis(
        sales(
            line(),
            line(productcategory="books"),
            line(productcategory="x", totalamount="1"),
        )
    )
    assert values(kpis_df, "top_category", "total_revenue", "total_transactions") == [
        ("BOOKS", 6, 3),
        ("TOYS", 6, 3),
    ]


def test_null_revenue_ranks_first_and_undated_sales_have_no_top_category(sales):
    undated_lines = [
        line(transactiondate=None),
        line(transactiondate=None, productcategory="books"),
    ]
    kpis_df = kpis.build_sales_kpis(
        sales(line(), line(productcategory="books", totalamount=None), *undated_lines)
    )
    assert values(kpis_df, "sale_month", "active_days", "top_category") == [
        (12, 1, "BOOKS"),
        (None, 0, None),
    ]


def test_uneven_quartiles_assign_extra_product_to_first_quartile(sales):
    sales_df = sales(
        *(
            line(price=str(n), quantity=float(n), totalamount=str(6 - n))
            for n in range(1, 6)
        )
    )
    quartiles = values(
        slow_movers.compute_product_quartiles(sales_df),
        "quantity_quartile",
        "revenue_quartile",
    )
    assert quartiles == [(1, 3), (1, 4), (2, 2), (3, 1), (4, 1)]


def test_duplicate_lines_add_to_pair_counts_so_support_may_exceed_100(sales):
    pairs_df = basket_pairs.build_basket_recommendations(
        sales(line(), line(), line(price="9"), line(customerid=None))
    )
    assert values(pairs_df, "cooccurrence_count", "support") == [(2, 200), (2, 200)]


@pytest.mark.parametrize(
    "keys",
    [
        [
            "0" * 32,
            "f0" * 16,
            "F0" * 16,
            "f" * 31,
            "z" * 32,
            "sixteen letters!",
            "é",
            "",
        ],
        [9, 10, -1],
    ],
)
def test_pairs_preserve_values_and_sort_order_of_non_hash_keys(spark, keys):
    rows = [("card", date(2024, 1, 1), key, 1) for key in keys]
    pairs_df = basket_pairs.count_product_pairs(
        spark.createDataFrame(rows, [*basket_pairs.COLUMNS, "lines"])
    )
    assert sorted(values(pairs_df, "product_a", "product_b")) == list(
        combinations(sorted(keys), 2)
    )


def test_multi_item_transaction_requires_distinct_products(sales):
    later_time = "12/26/2023 12:33"
    sales_df = sales(
        line(),
        line(),
        line(transactiondate=later_time),
        line(transactiondate=later_time, price="9"),
    )
    assert values(
        transactions.compute_multi_item_rates(sales_df),
        "total_txns",
        "pct_multi_item_txns",
    ) == [(2, Decimal("0.5"))]


def test_zero_spend_has_null_wallet_share_and_average_segment_is_regular_tier(sales):
    segments_df = segments.build_customer_segments(
        sales(line(), line(productcategory="books", totalamount="-2.50"))
    )
    assert values(segments_df, "segment_label", "avg_share_of_wallet") == [
        ("TOYS", None)
    ]
    assert values(segments_df, "category_tier") == [(" Regular Category",)]


def test_fanout_counts_lines_with_identical_store_location(spark):
    lines = [
        line(storelocation=location) for location in ("A", "A", "A", "A ", None, None)
    ]
    assert values(build_sales_fact_with_fanout(make_df(spark, lines)), "copies") == [
        (1,),
        (1,),
        (1,),
        (3,),
        (3,),
        (3,),
    ]


def test_missing_dimension_keys_are_null_on_lookup_and_reported_as_orphans(
    spark, sales
):
    known_df = sales(line())
    new_line = line(customerid=43)
    customers_df = dimensions.customer_dimension(known_df, parse_utc("2025-01-01"))
    products_df = dimensions.build_product_dimension(known_df)
    stores_df = dimensions.build_store_dimension(known_df)
    fact_row = build_sales_fact_by_lookup(
        sales(new_line), customers_df, products_df, stores_df
    ).first()
    assert (fact_row.customer_sk, fact_row.product_sk) == (
        None,
        known_df.first().product_sk,
    )
    checks_df = fact_checks.check_key_integrity(
        sales(line(), new_line, new_line), customers_df, products_df, stores_df
    )
    assert values(checks_df.filter("orphan_rows > 0"), "key_column", "orphan_rows") == [
        ("customer_sk", 2)
    ]


def test_return_matches_latest_prior_purchase(sales):
    sales_df = sales(
        line(transactiondate="1/1/2023 9:00", quantity=-1.0),
        line(transactiondate="2/1/2023 9:00", price="5"),
        line(transactiondate="3/1/2023 9:00", price="4"),
        line(transactiondate="3/1/2023 9:00", price="4", quantity=-2.0),
        line(transactiondate="9/1/2024 9:00", price="5", quantity=-3.0),
        line(customerid=None, quantity=-4.0),
    )
    assert values(
        till_checks.match_returns_to_purchases(sales_df),
        "quantity",
        "price_paid",
        "verdict",
    ) == [
        (-1, None, "never_bought"),
        (-2, 4, "matched"),
        (-3, 4, "above_price_paid"),
        (-4, None, "untraceable"),
    ]


def test_refund_is_compared_to_discounted_price_and_shared_cards_are_untraceable(sales):
    purchase_fields = {
        "price": "100",
        "discountapplied": "50",
        "totalamount": "50",
        "transactiondate": "1/1/2023 9:00",
    }
    sales_df = sales(
        *(line(customerid=customer_id, **purchase_fields) for customer_id in (42, 77)),
        line(quantity=-1.0, price="100", totalamount="-100"),
        line(quantity=-2.0, price=None, totalamount="-100"),
        line(quantity=-3.0, price=None, totalamount=None),
        line(quantity=-4.0, customerid=77),
    )
    assert values(
        till_checks.match_returns_to_purchases(sales_df, [77]),
        "quantity",
        "price_refunded",
        "price_paid",
        "verdict",
    ) == [
        (-1, 100, 50, "above_price_paid"),
        (-2, 50, 50, "matched"),
        (-3, None, 50, "price_unknown"),
        (-4, 2.5, None, "untraceable"),
    ]


def test_detects_closed_and_open_gaps_for_daily_trading_store_across_address_variants(
    sales,
):
    daily_lines = [line(transactiondate=f"1/{day}/2024 9:00") for day in range(1, 29)]
    weekly_lines = [
        line(transactiondate=f"1/{day}/2024 9:00", storelocation="kiosk")
        for day in range(1, 32, 7)
    ]
    misspelt_lines = [
        line(transactiondate=f"2/{day}/2024 9:00", storelocation=MISSPELT_ADDRESS)
        for day in range(1, 6)
    ]
    sales_df = sales(
        *daily_lines,
        *weekly_lines,
        *misspelt_lines,
        *(line(transactiondate=f"2/6/{year} 9:00") for year in (2024, 2030)),
    )
    gaps_df = till_checks.find_trading_gaps(
        sales_df, build_canonical_stores(sales_df), as_of=date(2024, 4, 1)
    )
    assert values(
        gaps_df, "first_silent_date", "silent_days", "expected_lines", "is_open"
    ) == [
        (date(2024, 1, 29), 3, 3, False),
        (date(2024, 2, 7), 54, 48, True),
    ]


def test_same_store_growth_compares_canonical_stores_trading_throughout_both_months(
    sales,
):
    def make_december_lines(year, days, **overrides):
        return [
            line(transactiondate=f"12/{day}/{year} 9:00", **overrides) for day in days
        ]

    sales_df = sales(
        *make_december_lines(2023, (10, 11, 21), totalamount="100"),
        *make_december_lines(2024, (1, 20), totalamount="110"),
        *make_december_lines(
            2024, (31,), totalamount="110", storelocation=MISSPELT_ADDRESS
        ),
        *make_december_lines(
            2023, (30, 31), totalamount="1", storelocation="new store"
        ),
        *make_december_lines(
            2024, (5, 15, 25), totalamount="500", storelocation="new store"
        ),
    )
    growth_df = growth.compute_same_store_growth(
        sales_df, build_canonical_stores(sales_df)
    )
    assert values(
        growth_df,
        "sale_year",
        "trading_stores",
        "revenue",
        "comparable_stores",
        "growth_percent",
    ) == [
        (2023, 1, 302, 0, None),
        (2024, 2, 1830, 1, 10),
    ]


def test_revenue_bridge_accounts_for_full_year_over_year_change(sales):
    in_2024 = {"transactiondate": "12/1/2024 9:00"}
    sales_df = sales(
        line(quantity=10.0, totalamount="100"),
        line(productid=8, totalamount="20"),
        line(productcategory="ended", totalamount="7"),
        line(quantity=12.0, totalamount="132", **in_2024),
        line(productid=9, totalamount="5", **in_2024),
        line(quantity=-1.0, totalamount="-10", **in_2024),
        line(productid=None, totalamount="50", **in_2024),
        line(productcategory=None, totalamount="3", **in_2024),
    )
    assert sorted(
        growth.decompose_revenue_change(sales_df).filter("sale_year > 2023").collect(),
        key=str,
    ) == [
        ("ENDED", 2024, 7, 0, 0, 0, -7, 0, 0, 0),
        ("TOYS", 2024, 120, 20, 12, 5, -20, -10, 50, 177),
        (None, 2024, 0, 0, 0, 3, 0, 0, 0, 3),
    ]
