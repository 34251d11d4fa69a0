"""Test the distributed operators against brute-force references on random, multi-partition input."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.made_up import make_df
from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import compute_pair_weights
from tillhouse.operators.neighbours import find_nearest_neighbours
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.patterns import mine_frequent_sequences, frequent_sets
from tillhouse.operators.ranking import with_descending_rank, with_ntiles
from tillhouse.operators.similar_texts import group_similar_texts
from tillhouse.operators.timelines import forward_fill


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def ranked_rows(spark, rng, many_partitions):
    """Return a skewed DataFrame with one large group, several tiny ones, and many ties and nulls."""
    groups = (
        ["large"] * 500 + [None] * 7 + ["one", "two", "two", "three", "three", "three"]
    )
    rows = [
        (group, rng.choice([None, 1, 1, rng.randint(-50, 50)]), n or None)
        for n, group in enumerate(groups)
    ]
    return make_df(spark, rows, "part STRING, value BIGINT, id INT")


def group_by_label(labelled_items):
    """Group (item, label) pairs into one frozenset of items per label."""
    members = defaultdict(set)
    for item, label in labelled_items:
        members[label].add(item)
    return set(map(frozenset, members.values()))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    return set(components.values())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize(("tiles", "group"), [(4, []), (5, ["part"])])
def test_ntiles_match_window_function(ranked_rows, tiles, group):
    def build_ntile_sql(order_by):
        return f"ntile({tiles}) OVER ({'PARTITION BY part' * len(group)} ORDER BY {order_by} NULLS LAST, id NULLS LAST)"

    expected_df = ranked_rows.selectExpr(
        "*", f"{build_ntile_sql('value')} AS up", f"{build_ntile_sql('-value')} AS down"
    )
    assert_same_rows(
        with_ntiles(ranked_rows, tiles, {"up": "value", "down": "-value"}, "id", group),
        expected_df,
    )


def test_ranks_match_window_function(ranked_rows):
    rank_sql = "IF(value IS NULL, NULL, rank() OVER (PARTITION BY part ORDER BY value DESC NULLS LAST)) AS place"
    assert_same_rows(
        with_descending_rank(ranked_rows, "value", "place", ["part"]),
        ranked_rows.selectExpr("*", rank_sql),
    )


@pytest.mark.parametrize("chunk_size", [1, 7, 512])
def test_pair_weights_are_independent_of_chunk_size(
    spark, rng, many_partitions, chunk_size
):
    basket_sizes = [60, 15, 14, 8, 7, 2, 1, *(rng.randint(1, 5) for _ in range(40))]
    items = [
        (basket, item, weight := rng.randint(1, 4), rng.randint(0, weight))
        for basket, size in enumerate(basket_sizes)
        for item in rng.sample(range(70), size)
    ]
    weight_deltas = Counter()
    for (basket_a, a, weight_a, counted_a), (
        basket_b,
        b,
        weight_b,
        counted_b,
    ) in product(items, items):
        if basket_a == basket_b and a < b:
            weight_deltas[a, b] += weight_a * weight_b - counted_a * counted_b
    items_df = make_df(spark, items, "basket INT, item INT, lines INT, old INT")
    pairs_df = compute_pair_weights(
        items_df,
        ["basket"],
        "item",
        weight="lines",
        counted_weight="old",
        chunk_size=chunk_size,
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, weight) for pair, weight in weight_deltas.items() if weight
    )


def test_large_basket_pairing_is_distributed_across_partitions(spark, capsys):
    pairs_df = compute_pair_weights(
        spark.range(1200).selectExpr("1 AS basket", "id AS item"), ["basket"], "item"
    )
    pairs_df.explain()
    assert re.search(r"high#\d+L?, 3\), REPARTITION_BY_NUM", capsys.readouterr().out)
    assert pairs_df.groupBy("weight").count().collect() == [(1, 1200 * 1199 // 2)]


def test_connected_components_on_long_chain_star_and_random_edges(spark, rng):
    edges = [(n, n + 1) for n in range(400)] + [(1000, 1000 + n) for n in range(1, 200)]
    edges += [
        (rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(150)
    ] + [(5000, 5000), (1, 0)]
    actual = connected_components(make_df(spark, edges, "a INT, b INT")).collect()
    assert group_by_label(actual) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_pagerank_matches_exact_solution_within_tolerance(spark, rng):
    weights = {
        tuple(sorted(rng.sample(range(40), 2))): rng.choice([1, 2, 1000])
        for _ in range(70)
    }
    weights |= {(0, n): 1 for n in range(40, 60)} | {(60, 61): 5}
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[nodes.index(a), nodes.index(b)] = adjacency[
            nodes.index(b), nodes.index(a)
        ] = weight
    exact = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    edges_df = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "a INT, b INT, weight BIGINT",
    )
    scores = pagerank(edges_df).toPandas().sort_values("node")
    assert list(scores.degree) == list((adjacency > 0).sum(0))
    assert list(scores.total_weight) == list(adjacency.sum(0))
    np.testing.assert_allclose(scores.score, exact, rtol=0.005)


def test_finds_frequent_itemsets_of_every_size(spark, rng):
    baskets = [set("abcde")] * 4 + [
        set(rng.sample("abcdefghijk", rng.randint(1, 6))) for _ in range(40)
    ]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 7)
        for itemset in combinations(sorted(basket), size)
    )
    items_df = make_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket INT, item STRING",
    )
    actual = sorted(
        (tuple(itemset), count)
        for itemset, count in frequent_sets(items_df, 4).collect()
    )
    assert actual == sorted(
        (itemset, count) for itemset, count in counts.items() if count >= 4
    )


def test_frequent_sequences_require_strictly_increasing_days(
    spark, rng, many_partitions
):
    events_by_owner = {
        owner: {(rng.randint(0, 5), rng.choice("aabbcdz")) for _ in range(6)}
        for owner in range(40)
    }
    counts = Counter()
    for events in events_by_owner.values():
        sequences = (
            seq
            for size in (2, 3)
            for seq in combinations(sorted(events), size)
            if len(dict(seq)) == size
        )
        counts.update({(*(item for _, item in seq), None)[:3] for seq in sequences})
    histories = [
        (owner, item, days)
        for (owner, events), item in product(events_by_owner.items(), "abcdz")
        if (days := [day for day, event_item in events if event_item == item])
    ]
    actual = mine_frequent_sequences(
        make_df(spark, histories, "owner INT, item STRING, days ARRAY<INT>"), 4
    ).collect()
    assert {row[:3]: row[3] for row in actual} == {
        seq: count for seq, count in counts.items() if count >= 4
    }


@pytest.mark.parametrize(("max_edits", "crowd_size"), [(4, 64), (2, 3)])
def test_similar_text_groups_match_all_pairs_comparison(
    spark, rng, max_edits, crowd_size
):
    def add_typos(text):
        for _ in range(rng.randint(0, max_edits + 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *"abcd"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    base_texts = [
        "",
        *(
            "".join(rng.choices("abcd", k=rng.randint(1, 22))) + "road"
            for _ in range(25)
        ),
    ]
    texts = sorted(
        {(rng.choice("12"), add_typos(rng.choice(base_texts))) for _ in range(260)}
    )
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if a[0] == b[0] and edit_distance(a[1], b[1]) <= max_edits
    ]
    groups = group_similar_texts(
        make_df(spark, texts, "block STRING, text STRING"), max_edits, crowd_size
    ).collect()
    assert group_by_label(
        (row[:2], row.group) for row in groups
    ) == reference_components(texts, edges)


def test_forward_fill_spans_any_number_of_time_buckets(spark, rng, many_partitions):
    points = {
        (rng.randint(1, 3), rng.randint(-400, 400)): rng.choice([*[None] * 15, 1, 2, 3])
        for _ in range(300)
    }
    series_df = make_df(
        spark,
        [(*point, value) for point, value in points.items()],
        "id INT, day BIGINT, value INT",
    )
    series_df = series_df.selectExpr(
        "id", "timestamp_seconds(day * 86400) AS time", "value"
    )
    expected_df = series_df.selectExpr(
        "id",
        "time",
        "max(IF(value IS NULL, NULL, time)) OVER (PARTITION BY id ORDER BY time) AS last_time",
        "last(value, true) OVER (PARTITION BY id ORDER BY time) AS last_value",
    )
    assert_same_rows(forward_fill(series_df, ["id"], "time", "value"), expected_df)


@pytest.mark.parametrize("size", [1, 3, 100])
def test_identical_vectors_get_up_to_k_distinct_neighbours(spark, size):
    vectors_df = spark.range(size).selectExpr(
        "id", "array((1L AS coordinate, 2 AS value)) AS vector"
    )
    actual = find_nearest_neighbours(vectors_df, 5, block_size=8).collect()
    assert len(
        {(row.id, row.neighbour) for row in actual if row.id != row.neighbour}
    ) == size * min(5, size - 1)
    assert all(row.similarity == pytest.approx(1) for row in actual)
