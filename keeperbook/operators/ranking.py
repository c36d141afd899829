"""Global row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.session import materialize

# monotonically_increasing_id() stores the position within a partition in this many low bits.
_POSITION_BITS = 33


def with_partition_positions(
    rows: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort; add each row's partition ID (``_slice``) and ``_position`` in it."""
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    return (
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_slice": F.spark_partition_id(), "_position": position})
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number over all rows sorted by ``order_by``.

    Only per-partition row counts are collected to the driver. The partitions are materialized first,
    because their boundaries are sampled and must be the same for counting and for numbering.
    """
    partitioned = materialize(with_partition_positions(rows, order_by))
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.expr(f"array({', '.join(map(str, offsets))})[_slice]")
    return partitioned.withColumn(output_col, offset + F.col("_position")).drop(
        "_slice", "_position"
    )
