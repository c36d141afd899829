"""Graph algorithms built on joins and aggregations. Each pass is checkpointed to shared storage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.operators.joins import skew_join
from keeperbook.session import materialize

_STEPS_PER_PASS = 5

# Scores take 16 bytes per node and are broadcast for graphs of up to this many nodes.
MAX_BROADCAST_NODES = 2_000_000


def _is_forest_of_stars(edges: DataFrame) -> bool:
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (vertex, parents, is_parent)"
    )
    role_counts = roles.groupBy("vertex").agg(
        (F.sum("parents") + F.max("is_parent")).alias("ties")
    )
    return role_counts.where(F.col("ties") > 1).count() == 0


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return skew_join(edges, min_parents, ["node"]).select(
        child.alias("node"), F.col("smallest").alias("parent")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "smallest")
    return skew_join(edges, min_parents, ["parent"], "left").select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by its smallest node.

    Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of passes grows logarithmically with path length.
    """
    parent_edges = materialize(
        edges.where(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("parent"),
        )
    )
    while not _is_forest_of_stars(parent_edges):
        parent_edges = materialize(_large_star(_small_star(parent_edges)).distinct())
    members = F.explode(F.array("node", "parent")).alias("node")
    return parent_edges.select(members, F.col("parent").alias("component")).distinct()


def _build_indexed_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges as numeric (``id``, ``target``) pairs with a normalized weight ``share``.

    Each node also gets a self-loop with a null share, which keeps it in every iteration's output.
    """
    sources = nodes.selectExpr("node AS source", "id", "out_weight")
    targets = nodes.selectExpr("node AS target", "id AS target_id")
    weighted_edges = skew_join(edges.where("weight > 0"), sources, ["source"])
    return (
        skew_join(weighted_edges, targets, ["target"])
        .selectExpr("id", "target_id AS target", "weight / out_weight AS share")
        .union(nodes.selectExpr("id", "id", "NULL"))
    )


def _iterate_until_converged(
    edges: DataFrame,
    scores: DataFrame,
    damping: float,
    threshold: float,
    broadcast: bool,
) -> DataFrame:
    """Propagate scores until the largest relative change in a step is at most ``threshold``."""
    score = F.expr(
        f"{1 - damping}D + {damping}D * coalesce(sum(share * score), 0)"
    ).alias("score")
    previous_score = F.expr("max(if(share IS NULL, score, NULL))").alias("before")
    while True:
        for _ in range(_STEPS_PER_PASS):
            contributions = skew_join(
                edges, F.broadcast(scores) if broadcast else scores, ["id"]
            )
            scores = contributions.groupBy(F.col("target").alias("id")).agg(
                score, previous_score
            )
        scores = materialize(scores)
        max_change, total = scores.selectExpr(
            "max(abs(1 - before / score))", "sum(score)"
        ).first()
        if max_change <= threshold:
            return scores.select("id", (F.col("score") / total).alias("score"))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return each ``node`` with its ``in_weight`` and weighted PageRank ``score``.

    ``edges`` has ``source``, ``target`` and ``weight``; a zero-weight edge only adds its nodes to
    the graph. Teleportation and dangling-node scores are distributed uniformly over all nodes,
    which is equivalent to normalizing the final scores to sum to 1. The relative error of each
    score is at most ``tolerance``.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
        )
        .groupBy("node")
        .agg(F.sum("sent").alias("out_weight"), F.sum("got").alias("in_weight"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    num_nodes, mean_weight = nodes.agg(F.count("*"), F.avg("in_weight")).first()
    if num_nodes == 0:
        return nodes.selectExpr("node", "in_weight", "0D AS score")
    indexed_edges = materialize(_build_indexed_edges(edges, nodes))
    initial_score = 1 - damping + damping * F.col("in_weight") / (mean_weight or 1.0)
    scores = nodes.select("id", initial_score.alias("score"))

    # A score's remaining error is bounded by the last change times the mean length of the walks
    # ending at its node. Damping keeps that length logarithmic in the graph size.
    threshold = tolerance / (2 * (math.log(num_nodes) + 1) / (1 - damping))
    if num_nodes <= broadcast_nodes:
        # Partition by target to avoid a shuffle per step. A target has at most one edge per node.
        partitioned_edges = indexed_edges.repartition("target").persist()
        try:
            scores = _iterate_until_converged(
                partitioned_edges, scores, damping, threshold, broadcast=True
            )
        finally:
            partitioned_edges.unpersist()
    else:
        scores = _iterate_until_converged(
            indexed_edges, scores, damping, threshold, broadcast=False
        )
    return nodes.join(scores, "id").select("node", "in_weight", "score")
