"""Iterative graph algorithms built on joins and aggregations, checkpointed to the shared scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import sum_or_zero
from starcart.operators.frames import union_all
from starcart.operators.joins import lookup_join
from starcart.operators.numbering import with_row_numbers
from starcart.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`, the minimum reachable node.

    The minimum node of each component is omitted. Uses the alternating large-star/small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    increases, and the number of iterations is logarithmic in the length of the longest path.
    """
    links = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links = materialize(links.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(links):
        # Large-star: replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if any.
        parents = links.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        links = lookup_join(links, parents, ["low"]).select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        # Small-star: connect each node and all its lower neighbours to the minimum among them.
        parents = links.groupBy("high").agg(F.min("low").alias("lowest"))
        child = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        links = lookup_join(links, parents, ["high"]).select(
            child.alias("high"), F.col("lowest").alias("low")
        )
        links = materialize(links.distinct())
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter("is_high = 1 AND edges > 1").isEmpty()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank over edges with columns `source`, `target` and `weight`.

    Returns `node`, `weight_in`, `weight_out` and `score`. Dangling nodes redistribute their score
    uniformly across all nodes. Scores sum to 1, with an L1 error of at most `tolerance`.
    """
    edges = materialize(edges)
    endpoints = [
        edges.selectExpr("target AS node", "weight AS weight_in"),
        edges.selectExpr("source AS node", "weight AS weight_out"),
    ]
    weight_sums = [
        sum_or_zero(name).alias(name) for name in ("weight_in", "weight_out")
    ]
    nodes = with_row_numbers(
        union_all(endpoints).groupBy("node").agg(*weight_sums), "id"
    )
    node_count = nodes.count()
    if node_count == 0:
        return nodes.drop("id").withColumn("score", F.lit(0.0))
    transitions = _build_transitions(edges, nodes, damping)

    # The teleport term (`jump`) is the same for every node and only scales the solution. It can stay fixed
    # for several iterations, which therefore run as one job with no global aggregation in between.
    scores = nodes.select("id", F.lit(1 / node_count).alias("score"))
    dangling_mass = 0.0
    score = F.col("score")
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            scores = _page_rank_step(
                transitions,
                scores,
                jump=(1 - damping + damping * dangling_mass) / node_count,
            )
        scores = materialize(scores)
        total, dangling_total, l1_delta = scores.agg(
            F.sum(score),
            sum_or_zero(F.when(F.col("dead_end"), score)),
            F.sum(F.abs(score - F.col("previous"))),
        ).first()
        scores = scores.select("id", (score / total).alias("score"))
        dangling_mass = dangling_total / total
        if 2 * l1_delta / total * damping / (1 - damping) <= tolerance:
            return nodes.join(scores, "id").drop("id")


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the damped transition probabilities (`share`) from node `id` to node `to`.

    Numeric IDs keep shuffles small. A zero-weight self-loop on every node keeps it in the output
    of each iteration and carries its previous score forward.
    """
    edges = lookup_join(
        edges,
        nodes.selectExpr("node AS source", "id", "weight_out"),
        ["source"],
        "inner",
    )
    edges = lookup_join(
        edges, nodes.selectExpr("node AS target", "id AS to"), ["target"], "inner"
    )
    transitions = edges.select(
        "id", "to", (damping * F.col("weight") / F.col("weight_out")).alias("share")
    )
    self_loops = nodes.selectExpr(
        "id", "id AS to", "0D AS share", "weight_out = 0 AS dead_end"
    )
    return materialize(union_all([transitions, self_loops]))


def _page_rank_step(
    transitions: DataFrame, scores: DataFrame, jump: float
) -> DataFrame:
    return (
        lookup_join(transitions, scores.select("id", "score"), ["id"], "inner")
        .groupBy("to")
        .agg(
            (F.sum(F.col("score") * F.col("share")) + jump).alias("score"),
            F.max(F.when(F.col("id") == F.col("to"), F.col("score"))).alias("previous"),
            F.bool_or("dead_end").alias("dead_end"),
        )
        .withColumnRenamed("to", "id")
    )
