"""Context-tree weighting over bytes, computed level by level from a table of counts.

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding
bits, has a tree whose nodes are contexts of 0 to ``depth`` preceding bytes. A node averages its own
Krichevsky-Trofimov (KT) estimate with the product of its children's weighted probabilities
(Willems, Shtarkov and Tjalkens, 1995). The estimates are independent of data order, so training
only needs counts and the model never has to fit on one machine.

A *gram* is an integer with the current byte in its lowest eight bits and the preceding bytes in the
higher bits. A *node* uses the same encoding, with the decision in place of the current byte.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.llm.workspace import ScratchSpace

MAX_DEPTH = 6

_STIRLING_SHIFT = 8


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with a shifted Stirling series, accurate to ten digits for x >= 1/2."""
    z = x + _STIRLING_SHIFT
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / (z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod(
        (x + step for step in range(1, _STIRLING_SHIFT)), start=x
    )
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )


def _log_kt_probability() -> Column:
    """Return the KT log probability for a node's ``zeros`` and ``ones`` counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_beta = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    return F.when(zeros + ones == 0, 0.0).otherwise(log_beta - math.log(math.pi))


def _explode_bit_decisions(grams: DataFrame) -> DataFrame:
    """Explode each gram into eight decisions, each with its leaf ``node`` and observed ``bit``."""
    return grams.selectExpr("*", "explode(sequence(0, 7)) AS place").selectExpr(
        "gram",
        "count",
        "gram & ~255 | shiftright(gram & 255 | 256, place + 1) AS node",
        "getbit(gram, place) AS bit",
    )


def _get_ancestor_node(depth: int) -> Column:
    return F.col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _build_weighted_levels(
    grams: DataFrame, depth: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Return the nodes at each depth, roots first, with the log-``odds`` of their own estimate."""
    leaves = (
        _explode_bit_decisions(grams)
        .groupBy("node")
        .agg(
            F.expr("sum(count * (1 - bit)) AS zeros"),
            F.expr("sum(count * bit) AS ones"),
        )
        .withColumns({"log_weighted": _log_kt_probability(), "odds": F.lit(math.inf)})
    )
    levels = [scratch.store(leaves, "tree-level")]
    for level in reversed(range(depth)):
        log_odds = F.col("odds")
        log_mixture = (
            F.greatest(log_odds, F.lit(0.0))
            + F.log1p(F.exp(-F.abs(log_odds)))
            - math.log(2)
        )
        parents = (
            levels[0]
            .groupBy(_get_ancestor_node(level).alias("node"))
            .agg(
                *(F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
            )
            .withColumn("odds", _log_kt_probability() - F.col("log_weighted"))
            .withColumn("log_weighted", F.col("log_weighted") + log_mixture)
        )
        levels.insert(0, scratch.store(parents, "tree-level"))
    return levels


def _predict_bit_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute ``p0`` and ``p1`` per leaf as the posterior-weighted sum of its path's estimates."""
    predictions = None
    for level, nodes in enumerate(levels):
        if predictions is None:
            nodes = nodes.selectExpr("*", "0D AS p0", "0D AS p1", "1D AS rest")
        else:
            parents = predictions.withColumnRenamed("node", "parent")
            nodes = nodes.withColumn("parent", _get_ancestor_node(level - 1)).join(
                parents, "parent"
            )
        weight_expr = "rest / (1 + exp(-odds)) / (zeros + ones + 1)"
        predictions = nodes.selectExpr(
            "node",
            f"p0 + {weight_expr} * (zeros + 0.5D) AS p0",
            f"p1 + {weight_expr} * (ones + 0.5D) AS p1",
            "rest / (1 + exp(odds)) AS rest",
        )
    return predictions


def compute_code_lengths(
    grams: DataFrame, depth: int, scratch: ScratchSpace
) -> DataFrame:
    """Train on (gram, count) rows and return the code length in ``bits`` of each gram's byte.

    To score a gram without affecting the model, include it with a count of 0.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH} bytes.")
    return (
        _explode_bit_decisions(grams)
        .join(
            _predict_bit_probabilities(_build_weighted_levels(grams, depth, scratch)),
            "node",
        )
        .groupBy("gram")
        .agg(F.expr("-sum(log2(if(bit = 1, p1, p0))) AS bits"))
    )
