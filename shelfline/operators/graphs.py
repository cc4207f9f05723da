"""Iterative graph algorithms over edge tables with `source` and `target` columns.

Each iteration is materialized to shared storage, which truncates the lineage and limits
recomputation after an executor failure to one iteration.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its connected `component`.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node
    with the lowest hash among itself and its neighbors. The graph shrinks by a constant factor per
    iteration regardless of its shape, so even long chains need only O(log n) iterations.
    """
    mappings = []
    active_edges = _deduplicate_edges(edges)
    while not active_edges.isEmpty():
        mappings.append(_select_representatives(active_edges, seed=len(mappings)))
        for endpoint in ("source", "target"):
            active_edges = (
                active_edges.join(
                    mappings[-1].withColumnRenamed("node", endpoint), endpoint
                )
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        active_edges = _deduplicate_edges(active_edges)
    if not mappings:
        return active_edges.toDF("node", "component")

    # A label is always a node in its own component, so labels never collide across iterations.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every (source, target) pair connected by a path.

    Each iteration doubles the maximum path length. The graph may contain cycles.
    """
    paths = edges.select("source", "target").distinct()
    previous_count = None
    while True:
        extended = (
            paths.toDF("source", "via")
            .join(paths.toDF("via", "target"), "via")
            .drop("via")
        )
        paths = materialize(paths.unionByName(extended).distinct())
        if (path_count := paths.count()) == previous_count:
            return paths
        previous_count = path_count


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute weighted PageRank for an undirected graph that lists each edge in both directions.

    Returns `node`, `degree`, `strength` (the sum of its `weight`) and `score`. The linear system is
    symmetric for such a graph, so the conjugate gradient method converges much faster than power
    iteration; the Chronopoulos and Gear (1989) variant scans the edges once per iteration. Stops
    when no residual exceeds `tolerance` times the teleport probability, which bounds each score's
    relative error by `tolerance`.
    """
    nodes = materialize(
        edges.groupBy(F.col("source").alias("node")).agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    if not (node_count := nodes.count()):
        return nodes.withColumn("score", F.lit(0.0))
    teleport_prob = (1 - damping) / node_count
    initial_values = {
        "score": 0.0,
        "residual": teleport_prob,
        "direction": 0.0,
        "effect": 0.0,
    }
    state = nodes.withColumns(
        {name: F.lit(value) for name, value in initial_values.items()}
    )
    residual = F.col("residual")
    response = F.col("response")
    scaled_residual = residual / F.col("strength")
    norm, step_size = math.inf, 1.0
    while True:
        outflow = state.select(
            F.col("node").alias("source"), scaled_residual.alias("per_weight")
        )
        inflow = (
            edges.join(outflow, "source")
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("weight") * F.col("per_weight")).alias("inflow"))
        )
        state, metrics = materialize_with_metrics(
            state.join(inflow, "node")
            .withColumn("response", residual - damping * F.col("inflow"))
            .drop("inflow"),
            largest=F.max(F.abs(residual)),
            norm=F.sum(residual * scaled_residual),
            curvature=F.sum(response * scaled_residual),
        )
        if metrics["largest"] <= tolerance * teleport_prob:
            return state.select(*nodes.columns, "score")
        momentum = metrics["norm"] / norm
        norm = metrics["norm"]
        step_size = norm / (metrics["curvature"] - momentum * norm / step_size)
        direction = residual + momentum * F.col("direction")
        direction_response = response + momentum * F.col("effect")
        state = state.withColumns(
            {
                "score": F.col("score") + step_size * direction,
                "residual": residual - step_size * direction_response,
                "direction": direction,
                "effect": direction_response,
            }
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    normalized = edges.filter(F.col("source") != F.col("target")).select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return materialize(normalized.distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbors.

    The first iteration (seed 0) compares raw ids, so a star centered on its lowest id contracts in
    a single step.
    """

    def sort_key(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)

    leader = F.when(sort_key("source") < sort_key("target"), F.col("source")).otherwise(
        F.col("target")
    )
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"), leader.alias("leader")
    )
    return materialize(
        endpoints.groupBy("node").agg(
            F.min_by("leader", sort_key("leader")).alias("component")
        )
    )
