"""Exact percentiles of integers, computed from histograms instead of sorted groups.

Uses the nearest-rank method: percentile p of n values is the value at rank ceil(p * n / 100).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BAND_WIDTH = 16_384


def histogram_percentile(
    value_col: str, cumulative_col: str, total_col: str, percent: int
) -> Column:
    """Return an aggregate that computes a percentile from a histogram's cumulative counts."""
    return F.min(
        F.when(
            F.col(cumulative_col) * 100 >= F.col(total_col) * percent, F.col(value_col)
        )
    )


def summarize_values(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Return one row per key with ``aggregates`` and the named ``percentiles`` of ``value_col``.

    ``aggregates`` run on the histogram, which has the columns ``value_col`` and ``frequency``.
    Nulls are included in the histogram but excluded from percentiles. The cumulative count is
    computed within range buckets and then across them, so no task sorts all values of a key.
    """
    histogram = (
        rows.groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumns(
            {
                "_band": F.coalesce(F.floor(F.col(value_col) / _BAND_WIDTH), F.lit(0)),
                "_known": F.when(F.col(value_col).isNull(), 0).otherwise(
                    F.col("frequency")
                ),
            }
        )
    )
    key_window = Window.partitionBy(*keys)
    bucket_offsets = (
        histogram.groupBy(*keys, "_band")
        .agg(F.sum("_known").alias("_size"))
        .select(
            *keys,
            "_band",
            (F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size")).alias(
                "_below"
            ),
            F.sum("_size").over(key_window).alias("_total"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    percentile_exprs = (
        histogram_percentile(value_col, "_through", "_total", percent).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        histogram.join(bucket_offsets, [*keys, "_band"])
        .withColumn("_through", F.col("_below") + F.sum("_known").over(bucket_window))
        .groupBy(*keys)
        .agg(*aggregates, *percentile_exprs)
    )
