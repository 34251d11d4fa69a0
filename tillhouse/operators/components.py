"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest random priority within two hops, producing a smaller
graph. The number of iterations is logarithmic in a component's size, regardless of its diameter
(Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.cooccurrence import symmetrize_pairs
from tillhouse.operators.frames import aggregate, with_group_totals
from tillhouse.storage.scratch import materialize


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority_expr(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS priority, {node_col} AS node)"

    one_hop_minima = with_group_totals(
        edges, ["b"], best=f"min(least({priority_expr('a')}, {priority_expr('b')}))"
    )
    return aggregate(one_hop_minima, ["a"], leader="min(best).node").toDF(
        "node", "leader"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a <> leader_b")
        .selectExpr("leader_a AS a", "leader_b AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in an undirected two-column edge list with its `component`, identified by a member node."""
    remaining_edges = materialize(symmetrize_pairs(edges.toDF("a", "b"), "a", "b"))
    leader_mappings: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        leader_mappings.append(
            materialize(_select_leaders(remaining_edges, seed=len(leader_mappings)))
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, leader_mappings[-1])
        )

    components = (leader_mappings.pop() if leader_mappings else remaining_edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components
