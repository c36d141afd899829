"""Keeper network analysis: competition, handovers and wallets that share an operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.operators.graphs import connected_components, page_rank
from keeperbook.operators.joins import skew_join
from keeperbook.operators.similarity import SimilarityThresholds, find_similar_sets
from keeperbook.operators.timeline import with_previous_row


def races(history: DataFrame) -> DataFrame:
    """Count each keeper's races and wins, and find the rival it loses to most often.

    A race occurs when multiple keepers send the same instruction type in the same block.
    """
    race_key = ["block_height", "instruction_type"]
    keeper = F.col("keeper_address")
    winner = F.col("winner")
    count = F.col("count")
    winners = (
        history.groupBy(*race_key)
        .agg(
            F.min(F.struct("block_second", "transaction_id", keeper)).alias("first"),
            (F.min(keeper) != F.max(keeper)).alias("is_contested"),
        )
        .where("is_contested")
        .select(*race_key, F.col("first.keeper_address").alias("winner"))
    )
    participants = history.select(*race_key, keeper).distinct()
    is_winner = keeper == winner
    return (
        skew_join(participants, winners, race_key)
        .groupBy(keeper, winner)
        .count()
        .groupBy(keeper)
        .agg(
            F.sum(count).alias("races"),
            F.sum(F.when(is_winner, count).otherwise(0)).alias("wins"),
            F.min_by(winner, F.when(~is_winner, F.struct(-count, winner))).alias(
                "top_rival"
            ),
            F.max(F.when(is_winner, 0).otherwise(count)).alias("losses_to_rival"),
        )
    )


def find_correlated_pairs(
    history: DataFrame, thresholds: SimilarityThresholds = SimilarityThresholds()
) -> DataFrame:
    """Find all pairs of keepers that are active in mostly the same blocks."""
    blocks = history.selectExpr("keeper_address AS owner", "block_height AS item")
    pairs = find_similar_sets(blocks, thresholds)
    return pairs.toDF("keeper_a", "keeper_b", "shared_blocks", "similarity")


def find_fleet_members(
    history: DataFrame, thresholds: SimilarityThresholds = SimilarityThresholds()
) -> DataFrame:
    """Group correlated keepers into fleets: connected components keyed by their minimum address."""
    pairs = find_correlated_pairs(history, thresholds)
    return connected_components(pairs, "keeper_a", "keeper_b").toDF(
        "keeper_address", "fleet_id"
    )


def with_fleet_totals(members: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the fleet's size and total reward to each member."""
    fleet_totals = (
        members.join(totals, "keeper_address", "left")
        .groupBy("fleet_id")
        .agg(
            F.count("*").alias("fleet_size"),
            F.coalesce(F.sum("total_keeper_reward"), F.lit(0.0)).alias("fleet_reward"),
        )
    )
    return skew_join(members, fleet_totals, ["fleet_id"]).select(
        "keeper_address", "fleet_id", "fleet_size", "fleet_reward"
    )


def compute_handover_centrality(history: DataFrame) -> DataFrame:
    """Compute each keeper's takeover count and PageRank in the keeper handover graph."""
    order_cols = [
        "block_second",
        "block_height",
        "transaction_id",
        "keeper_address",
        "place",
    ]
    # Duplicate rows form zero-weight self-loops. Salting with the partition ID limits their skew.
    salted = history.withColumn("place", F.spark_partition_id())
    source = F.coalesce("previous.keeper_address", "keeper_address")
    edges = (
        with_previous_row(salted, ["instruction_type"], order_cols, ["keeper_address"])
        .select(source.alias("source"), F.col("keeper_address").alias("target"))
        .groupBy("source", "target")
        .agg(F.count_if(F.col("source") != F.col("target")).alias("weight"))
    )
    return page_rank(edges).toDF("keeper_address", "takeovers", "score")
