"""Weighted PageRank for undirected graphs, with a guaranteed per-node error bound.

The scores solve `(I - damping * P) x = teleport`. With symmetric weights, this system is positive definite under
an inner product weighted by 1 / total weight, so the conjugate gradient method needs far fewer passes over the edges
than power iteration. The Chronopoulos and Gear (1989) variant needs only one Spark job per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr, monotonically_increasing_id

from tillhouse.operators.cooccurrence import symmetrize_pairs
from tillhouse.operators.frames import aggregate
from tillhouse.storage.scratch import materialize

MAX_ITERATIONS = 200


def _multiply_residual(
    state: DataFrame, edges: DataFrame, damping: float
) -> tuple[DataFrame, dict[str, float]]:
    """Return the materialized state with the matrix-residual product in `image`, and the metrics for the next step."""
    messages = edges.join(
        state.selectExpr("id AS source", "residual / total_weight AS per_weight"),
        "source",
    )
    inflows = aggregate(
        messages, [expr("target AS id")], inflow="sum(weight * per_weight)"
    )
    observation = Observation()
    updated_state = (
        state.join(inflows, "id")
        .selectExpr(*state.columns, f"residual - {damping}D * inflow AS image")
        .observe(
            observation,
            expr("sum(residual * residual / total_weight) AS norm"),
            expr("sum(residual * image / total_weight) AS curvature"),
            expr("max(abs(residual)) AS worst"),
        )
    )
    return materialize(updated_state), observation.get


def _solve(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    node_count, weight_sum = nodes.selectExpr(
        "count(*)", "sum(double(total_weight))"
    ).first()
    teleport = (1 - damping) / node_count
    state = nodes.selectExpr(
        "*",
        f"total_weight / {weight_sum}D AS score",
        f"{teleport}D - {1 - damping}D * score AS residual",
        "0D AS direction",
        "0D AS direction_image",
    )
    squared_norm, step_size = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        state, metrics = _multiply_residual(state, edges, damping)
        # The matrix has a non-negative inverse, so this bounds the relative error of every score.
        if metrics["worst"] <= tolerance * teleport:
            return state
        beta = metrics["norm"] / squared_norm
        squared_norm = metrics["norm"]
        step_size = squared_norm / (
            metrics["curvature"] - beta * squared_norm / step_size
        )
        direction = f"residual + {beta}D * direction"
        direction_image = f"image + {beta}D * direction_image"
        state = state.selectExpr(
            *nodes.columns,
            f"score + {step_size}D * ({direction}) AS score",
            f"residual - {step_size}D * ({direction_image}) AS residual",
            f"{direction} AS direction",
            f"{direction_image} AS direction_image",
        )
    raise RuntimeError(
        f"PageRank did not come within {tolerance} in {MAX_ITERATIONS} passes."
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return each `node` with its `degree`, `total_weight` and PageRank `score`, accurate to the relative `tolerance`.

    `edges` must have three columns: two distinct nodes and a positive weight. Each edge must appear only once.
    """
    edges = materialize(edges.toDF("a", "b", "weight"))
    degrees = aggregate(
        symmetrize_pairs(edges, "a", "b"),
        ["a"],
        degree="count(*)",
        total_weight="sum(weight)",
    )
    nodes = materialize(
        degrees.withColumnRenamed("a", "node").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    if nodes.isEmpty():
        return nodes.selectExpr("node", "degree", "total_weight", "0D AS score")

    node_ids = nodes.select("node", "id")
    indexed_edges = (
        edges.join(node_ids.toDF("a", "source"), "a")
        .join(node_ids.toDF("b", "target"), "b")
        .drop("a", "b")
    )
    # Persist the partitioned edges so that each iteration shuffles only the scores. Lost partitions are recomputed.
    directed_edges = (
        symmetrize_pairs(indexed_edges, "source", "target")
        .repartition("source")
        .sortWithinPartitions("source")
        .persist()
    )
    try:
        return _solve(nodes, directed_edges, damping, tolerance).select(
            "node", "degree", "total_weight", "score"
        )
    finally:
        directed_edges.unpersist()
