"""Window operations on series that are too large for a single task.

``lag`` over a window partitioned by the series' key would send a whole series to one task. These
operators split each series into blocks, apply the window within each block, and then link the
blocks using only their boundary (first and last) rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.functions.times import DAY
from keeperbook.operators.ranking import with_partition_positions


def _with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: str,
    lag_cols: Sequence[str],
) -> DataFrame:
    lag_struct = F.struct(*lag_cols)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    blocks = rows.withColumn("_block", block).withColumns(
        {
            "previous": F.lag(lag_struct).over(block_window),
            "_next": F.lead(order_by).over(block_window),
        }
    )
    # Interior rows stay partitioned by block. Boundary rows share one window partition per series,
    # where each block's first row directly follows the previous block's last row.
    is_interior = F.col("previous").isNotNull() & F.col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("_block"))
    ).orderBy("_block", order_by)
    previous = F.coalesce("previous", F.lag(lag_struct).over(boundary_window))
    return blocks.withColumn("previous", previous).drop("_block", "_next")


def with_previous_second(
    rows: DataFrame, keys: Sequence[str], epoch_col: str, lag_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: a struct of ``epoch_col`` and ``lag_cols`` from the series' preceding row.

    ``rows`` must have at most one row per key and epoch second, so that no task sees more than
    86,400 rows of a series at once. ``previous`` is null on a series' first row.
    """
    return _with_previous(
        rows, keys, F.floor(F.col(epoch_col) / DAY), epoch_col, [epoch_col, *lag_cols]
    )


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``lag_cols`` from the series' preceding row in any total order.

    The blocks are sampled range partitions, so even a single hot second is spread across tasks.
    """
    partitioned = with_partition_positions(rows, [*keys, *order_by])
    lagged = _with_previous(partitioned, keys, F.col("_slice"), "_position", lag_cols)
    return lagged.drop("_slice", "_position")


def with_run_start(
    rows: DataFrame, keys: Sequence[str], start: str, end: Column
) -> DataFrame:
    """Add ``run_start``, which identifies each run of overlapping or adjacent intervals per key.

    An interval extends a run if its ``start`` is at or before the ``end`` of an earlier one. One
    task sorts a key's intervals, so callers must aggregate them to a bounded number first.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = F.when(
        F.coalesce(F.col(start) > max_previous_end, F.lit(True)), F.col(start)
    )
    marked = rows.withColumn("run_start", new_run_start)
    return marked.withColumn("run_start", F.max("run_start").over(window))


def running_extremes(
    rows: DataFrame,
    order_by: str,
    max_so_far: Sequence[str],
    min_from_here: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running maximum or their reverse running minimum.

    ``order_by`` must hold distinct integers, such as epoch seconds. For sparse values that increase
    with it, this is an as-of join in either direction and at any distance. Values propagate within
    each block, then across the boundary rows of all blocks, and then within each block again.
    """

    def propagate(series: DataFrame, partition_key: Column) -> DataFrame:
        window = Window.partitionBy("_group")
        asc_window = window.orderBy(order_by)
        desc_window = window.orderBy(F.desc(order_by))
        return series.withColumn("_group", partition_key).withColumns(
            {name: F.max(name).over(asc_window) for name in max_so_far}
            | {name: F.min(name).over(desc_window) for name in min_from_here}
        )

    block = F.floor(F.col(order_by) / DAY)
    block_window = Window.partitionBy("_group").orderBy(order_by)
    is_interior = (
        F.lag(order_by).over(block_window).isNotNull()
        & F.lead(order_by).over(block_window).isNotNull()
    )
    return propagate(
        propagate(propagate(rows, block), F.when(is_interior, block)), block
    ).drop("_group")
