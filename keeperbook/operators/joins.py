"""Join helpers for skewed keys and for broadcasting inputs of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.session import materialize

BROADCAST_BYTES = 64 << 20


def skew_join(
    rows: DataFrame, other: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which adaptive query execution (AQE) can always split a hot key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. A side
    that was just aggregated by the join keys reuses its partitioning instead, leaving the hot key
    in a single task. Adding a hash of the keys to the join forces a new shuffle on each side. A
    side that turns out to be small at runtime is still broadcast.
    """
    key_hash = F.xxhash64(*join_keys)
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, other))
    return left.join(right, ["_key_hash", *join_keys], how).drop("_key_hash")


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if their size is within ``limit_bytes``.

    AQE makes the same decision, but only after it has also shuffled the other side of the join.
    """
    rows = materialize(rows)
    size_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(rows) if (size_bytes or 0) <= limit_bytes else rows
