"""K-means segmentation of keepers by their distribution of maintenance instruction types."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.config import KEEPER_PREFIXES
from keeperbook.plans.transactions import deduplicate_history
from keeperbook.session import materialize, run_concurrently

log = logging.getLogger(__name__)

_TYPES = sorted(KEEPER_PREFIXES.values())

# Concurrent k-means initializations per round. A poor fit triggers another round.
_NUM_INITS = 3
_MOST_STARTS = 12


def _compute_type_shares(history: DataFrame) -> DataFrame:
    """Compute each keeper's ``row_count``, ``main_type`` and ``mix`` (share of rows per type)."""
    type_col = F.col("instruction_type")
    count = F.col("count")
    shares = (
        F.sum(F.when(type_col == name, count).otherwise(0)) / F.sum(count)
        for name in _TYPES
    )
    return (
        deduplicate_history(history)
        .groupBy("keeper_address", type_col)
        .count()
        .groupBy("keeper_address")
        .agg(
            F.sum(count).alias("row_count"),
            F.min_by(type_col, F.struct(-count, type_col)).alias("main_type"),
            F.array(*shares).alias("mix"),
        )
    )


def _fit_centroids(
    type_shares: DataFrame, segments: int, max_unexplained: float, seed: int
) -> list[list[float]]:
    """Return the best model's centroids, sorted so that segment IDs depend only on their values."""
    variance = sum(F.var_pop(F.col("mix")[index]) for index in range(len(_TYPES)))
    total_sum_squares = type_shares.agg(variance * F.count("*")).first()[0]
    if not total_sum_squares:
        return [[0.0] * len(_TYPES)]
    points = type_shares.select(array_to_vector(F.col("mix")).alias("features"))

    def make_fit_task(seed_offset: int):
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        return lambda: KMeans(
            k=segments, seed=seed + seed_offset, tol=1e-3, solver="row"
        ).fit(points)

    models = []
    while True:
        seed_offsets = range(len(models), len(models) + _NUM_INITS)
        models += run_concurrently(
            type_shares.sparkSession, *map(make_fit_task, seed_offsets)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        unexplained_ratio = best_model.summary.trainingCost / total_sum_squares
        if unexplained_ratio <= max_unexplained or len(models) >= _MOST_STARTS:
            break
    if unexplained_ratio > max_unexplained:
        message = (
            "The best of %d fits leaves %.3f of the variance, above the bound of %.3f."
        )
        log.warning(message, len(models), unexplained_ratio, max_unexplained)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def segment_keepers(
    history: DataFrame, segments: int = 5, max_unexplained: float = 0.4, seed: int = 0
) -> DataFrame:
    """Assign each keeper a ``segment`` by k-means on its type shares, weighting keepers equally.

    A model is accepted if its fraction of unexplained variance is at most ``max_unexplained``. If
    none qualifies, the best model is used and a warning reports its fraction and the threshold.
    """
    type_shares = materialize(_compute_type_shares(history))
    distances = F.transform(
        F.lit(_fit_centroids(type_shares, segments, max_unexplained, seed)),
        lambda centroid: F.aggregate(
            F.zip_with("mix", centroid, lambda x, y: (x - y) ** 2),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
    )
    nearest = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    return type_shares.select(
        "keeper_address", "row_count", "main_type", nearest.alias("segment")
    )
