"""Recommendations from a model of each customer's tastes.

A customer picks a category by their own taste, and then a product by its recent popularity in that category.
The taste is their visits to each category, plus a few imagined visits that follow the taste of the whole chain.
Within a category all customers thus rank the products alike. So the exact best products lie near the top of a
few shared lists, and no customer is scored against the whole range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from tillhouse.operators.frames import (
    aggregate,
    filter_not_null,
    filter_by_keys,
    pack_keys,
    top_n_per_group,
    unpack_keys,
)
from tillhouse.operators.ranking import with_running_totals
from tillhouse.storage.scratch import materialize

COLUMNS = ("customer_sk", "product_sk", "product_category", "sale_date")

RECOMMENDATIONS_PER_CUSTOMER = 10
PRIOR_VISITS = 5
POPULARITY_HALF_LIFE_DAYS = 90
# A task scores the customers of about this many owned products and visited categories, which fit its memory.
MARKS_PER_TASK = 100_000

# The number of each popularity list.
_CATEGORY_LIST_ID = "xxhash64(product_category)"
_GLOBAL_LIST_ID = "0L"


def _rank_by_popularity(owned: DataFrame) -> DataFrame:
    """Each product's `place` and `share` of popularity in two lists: that of its category and that of the chain."""
    # Whole numbers add up alike in any order, which keeps ties the same from run to run.
    products = aggregate(
        owned,
        ["product_sk", "list"],
        popularity=f"sum(1 + bigint(1e6 * pow(0.5, age / {POPULARITY_HALF_LIFE_DAYS})))",
    )
    listed = products.selectExpr(
        "product_sk", "popularity", f"explode(array(list, {_GLOBAL_LIST_ID})) AS list"
    )
    order = [desc("popularity"), asc("product_sk")]
    ranked = with_running_totals(
        listed, order, {"place": "1", "reached": "popularity"}, ["list"]
    )
    # Of a product's two rows, the one in the chain's longer list has the smaller share and the later place.
    return ranked.selectExpr(
        "list", "place", "product_sk", "popularity / reached_overall AS share"
    ).selectExpr(
        "*",
        "min(share) OVER (PARTITION BY product_sk) AS chain_share",
        "max(place) OVER (PARTITION BY product_sk) AS chain_place",
    )


def _get_candidate_ranks(owned: DataFrame, visits: DataFrame) -> DataFrame:
    """The first `RECOMMENDATIONS` places of each customer's lists that they do not own, with their `visits` there.

    `owned` has each product's `place` in its `list` and its `chain_place`. The free places are the gaps between those.
    """
    openers = visits.selectExpr(
        "customer_sk", "list", "0L AS place", "0L AS chain_place", "visits"
    )
    marks = materialize(
        openers.union(
            owned.selectExpr("customer_sk", "list", "place", "chain_place", "0L")
        )
    )
    tasks = max(
        2,
        marks.sparkSession.sparkContext.defaultParallelism,
        marks.count() // MARKS_PER_TASK,
    )
    in_both_lists = f"stack(2, list, place, visits, {_GLOBAL_LIST_ID}, chain_place, 0L) AS (list, place, visits)"
    down_the_list = "OVER (PARTITION BY customer_sk, list ORDER BY place)"
    gaps = (
        marks.repartition(tasks, "customer_sk")
        .selectExpr("customer_sk", in_both_lists)
        .selectExpr(
            "customer_sk",
            "list",
            f"max(visits) {down_the_list} AS visits",
            "place + 1 AS begins",
            f"least(lead(place) {down_the_list}, dense_rank() {down_the_list} + {RECOMMENDATIONS_PER_CUSTOMER}) - 1 AS ends",
        )
    )
    places = "explode(sequence(begins, ends)) AS place"
    return gaps.filter("begins <= ends").selectExpr(
        "customer_sk", "list", "visits", places
    )


def recommendations(fact: DataFrame, cutoff: date) -> DataFrame:
    """The best products that each customer had not bought before `cutoff`, learned from the sales before it."""
    known = filter_not_null(fact, *COLUMNS).filter(f"sale_date < DATE '{cutoff}'")
    age = f"datediff(DATE '{cutoff}', sale_date) AS age"
    keys = ("customer_sk", "product_sk")
    training = materialize(
        pack_keys(known, *keys).selectExpr(*keys, f"{_CATEGORY_LIST_ID} AS list", age)
    )
    owned = materialize(aggregate(training, [*keys, "list"], age="min(age)"))
    lists = materialize(
        _rank_by_popularity(unpack_keys(owned, "product_sk", like=fact))
    )
    places = pack_keys(lists.filter(f"list <> {_GLOBAL_LIST_ID}"), "product_sk")
    visits = aggregate(
        training, ["customer_sk", "list"], visits="bigint(size(collect_set(age)))"
    )
    to_try = _get_candidate_ranks(
        owned.select(*keys).join(places, "product_sk"), visits
    )
    # Few places are ever tried. Stored apart, they can be broadcast, and the candidates stay with their customer.
    tried = materialize(
        filter_by_keys(lists.drop("product_sk"), to_try.select("list", "place"))
    )
    candidates = to_try.join(tried, ["list", "place"]).selectExpr(
        "customer_sk",
        "chain_place",
        f"visits * share + {PRIOR_VISITS} * chain_share AS score",
    )
    order = [desc("score"), asc("chain_place")]
    # A product is a candidate from two lists at most, so twice as many rows hold the best products.
    leading = top_n_per_group(
        candidates, ["customer_sk"], order, 2 * RECOMMENDATIONS_PER_CUSTOMER, "rank"
    )
    scored = aggregate(leading, ["customer_sk", "chain_place"], score="max(score)")
    best = top_n_per_group(
        scored,
        ["customer_sk"],
        order,
        RECOMMENDATIONS_PER_CUSTOMER,
        "recommendation_rank",
    )
    # A product travels as its place in the chain's list, which is much shorter than its key.
    products = lists.filter(f"list = {_GLOBAL_LIST_ID}").select(
        "product_sk", "chain_place"
    )
    named = unpack_keys(best.join(products, "chain_place"), "customer_sk", like=fact)
    return named.select("customer_sk", "recommendation_rank", "product_sk", "score")
