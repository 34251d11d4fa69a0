"""Test row-level cleaning rules against hand-computed results. The malformed strings are synthetic."""

import hashlib
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tests.made_up import INFINITY, NAN, make_df, line, parse_utc
from tillhouse.functions import numbers, text, times
from tillhouse.models.fact import build_sales_fact


def assert_expression_results(spark, expression, cases, input_type="STRING"):
    df = make_df(spark, [(value,) for value in cases], f"x {input_type}")
    assert (
        dict(zip(cases, df.selectExpr(f"{expression} AS y").toArrow()["y"].to_pylist()))
        == cases
    )


def md5(value):
    return hashlib.md5(value.encode()).hexdigest()


@pytest.mark.parametrize("percent", [False, True])
def test_repair_number_tries_direct_parse_then_exponent_repair_then_stripping(
    spark, percent
):
    parseable = {
        "12.5": 12.5,
        "-3": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1e3": 1000.0,
        "1E-3": 0.001,
        "1e-999": 0.0,
        "4.6-05": 4.6e-05,
        "-4.6-05": -4.6e-05,
        "10-20": 1e-19,
        "2023-01": 202.3,
        "12%": 12.0,
        "$1,234.50": 1234.5,
        "USD 12": 12.0,
        " 12 ": 12.0,
        "12\n": 12.0,
        "4,99": 499.0,
        "(5)": 5.0,
        "4.6-05%": 4.6e-05 if percent else None,
    }
    unparseable = [
        None,
        "",
        ".",
        "n/a",
        "12 each",
        "12 EUR",
        "$4.6-05",
        "1-2-3",
        "5-",
        "7.-3",
        "1e999",
        "NaN",
        "١٢",
    ]
    assert_expression_results(
        spark,
        numbers.repair_number("x", percent=percent),
        parseable | dict.fromkeys(unparseable),
    )


def test_repair_outcome_labels_each_case(spark):
    cases = {
        None: "missing",
        "1": "as_is",
        "1-2": "mended",
        "$1": "stripped",
        "$1e999": "overflow",
        "": "unreadable",
    }
    assert_expression_results(spark, numbers.repair_outcome("x"), cases)


def test_quantities_round_half_to_even_within_int32_range(spark):
    cases = {
        2.5: 2,
        3.5: 4,
        -0.5: 0,
        2147483647.4: 2147483647,
        2147483647.5: None,
        NAN: None,
        -INFINITY: None,
    }
    assert_expression_results(spark, numbers.round_to_int("x"), cases, "DOUBLE")


def test_money_rounds_decimal_representation_half_away_from_zero(spark):
    cases = {
        2.675: Decimal("2.68"),
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e-19: 0,
        1e16: None,
    }
    assert_expression_results(spark, numbers.to_money("x"), cases, "DOUBLE")


@pytest.mark.parametrize("places", [2, 3])
def test_ratios_are_rounded_only_once(spark, places):
    rng = random.Random(places)
    cents = [
        (rng.randint(-(10**20), 10**20), rng.randint(1, 10 ** rng.randint(1, 20)))
        for _ in range(300)
    ]
    cents += [
        (49_999_999, 10**10),
        (1, 200),
        (-1, 200),
        (1, -200),
        (1, 2000),
        (0, 5),
        (5, 0),
    ]
    pairs = [
        (Decimal(numerator) / 100, Decimal(denominator) / 100)
        for numerator, denominator in cents
    ]
    ratio = numbers.rounded_ratio("a", "b", places=places, as_type="DECIMAL(30,3)")
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            round(numerator / denominator, places) if denominator else None
            for numerator, denominator in pairs
        ]
    rows = (
        make_df(spark, pairs, "a DECIMAL(28,2), b DECIMAL(28,2)")
        .selectExpr(ratio)
        .collect()
    )
    assert [row[0] for row in rows] == expected


def test_parses_pos_timestamps(spark):
    parseable = {
        "12/26/2023 12:32": parse_utc("2023-12-26 12:32"),
        "  1/2/2024 3:4": parse_utc("2024-01-02 03:04"),
        "2/29/2024 23:59:58 x\ny": parse_utc("2024-02-29 23:59"),
    }
    unparseable = [
        None,
        "",
        "2/29/2023 1:00",
        "13/1/2024 1:00",
        "1/1/2024 24:00",
        "1/1/2024 1:60",
        "1/1/2024 1:000",
        "1/1/24 1:00",
        "1/1/0000 1:00",
        "2024-01-01 01:00",
        "1/1/2024",
        "\t1/1/2024 1:00",
        "1/1/2024  1:00",
    ]
    assert_expression_results(
        spark, times.parse_pos_timestamp("x"), parseable | dict.fromkeys(unparseable)
    )


def test_title_case_treats_each_alphanumeric_run_as_a_word(spark):
    cases = {
        "men's 3D": "Men'S 3d",
        "4-NOT SPECIFIED": "4-Not Specified",
        " pet  FOOD ": " Pet  Food ",
        "2nd éCOLE": "2nd École",
        "a_b\tc & d": "A_B\tC & D",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.title_case("x"), cases)


def test_parses_store_locations(spark):
    cases = {
        "12 Main St, Austin, TX 78701": ["12 Main St, Austin", "TX", "78701"],
        "12 Café St\ntx\t78701": ["12 Café St", "tx", "78701"],
        ".12 Main St,TX 78701": ["12 Main St,TX 78701", None, "78701"],
        "12 Main St, TX 123": ["12 Main St, TX 123", None, None],
        "12 Main St, TX 787012": ["12 Main St, TX 787012", None, "87012"],
        "12 Main St, TX 78701\n": ["12 Main St, TX 78701\n", None, None],
        "TX 78701": ["TX 78701", None, "78701"],
        " TX 78701": [None, "TX", "78701"],
        "8701": ["8701", None, None],
        " ,.": [None, None, None],
    }
    assert_expression_results(
        spark,
        f"array({text.extract_street_address('x')}, {text.state_code('x')}, {text.extract_zip_code('x')})",
        cases,
    )


def test_snake_case_matches_between_sql_and_python(spark):
    cases = {
        " Discount Applied (%) ": "discount_applied",
        "a--b__C": "a_b_c",
        "Größe": "gr_e",
        "%%": "col",
        "": "col",
    }
    assert_expression_results(spark, text.snake_case("x"), cases)
    assert {name: text.snake_case_name(name) for name in cases} == cases


def test_string_literal_escapes_special_characters(spark):
    value = "it's a \\' \"path\"\n; --"
    assert spark.sql(f"SELECT {text.string_literal(value)}").first()[0] == value


def test_derives_surrogate_keys_and_date_parts(spark):
    raw = line(
        productcategory="straße-toys",
        price="$12.5",
        storelocation=" 1 Elm ",
        transactiondate="12/30/2024 8:05",
    )
    fact = build_sales_fact(make_df(spark, [raw])).first()
    assert fact.sales_sk == md5("42|Straße-Toys|2024-12-30 08:05:00+00")
    assert (fact.customer_sk, fact.product_sk, fact.store_sk) == (
        md5("42"),
        md5("STRASSE-TOYS|12.50"),
        md5("1 Elm"),
    )
    assert (fact.sale_date, fact.sale_time, fact.sale_year, fact.sale_week) == (
        date(2024, 12, 30),
        "08:05:00",
        2024,
        1,
    )


def test_handles_timestamp_before_unix_epoch(spark):
    fact = build_sales_fact(
        make_df(spark, [line(transactiondate="12/31/1969 23:01")])
    ).first()
    assert (fact.sale_date, fact.sale_time) == (date(1969, 12, 31), "23:01:00")


def test_all_null_line_populates_only_sales_key(spark):
    fact = build_sales_fact(make_df(spark, [{}])).first().asDict()
    assert fact.pop("sales_sk") == md5("||")
    assert set(fact.values()) == {None}
