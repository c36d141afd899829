"""Gap filling for time series with missing periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.session import materialize


def fill_with_zeros(counts: DataFrame, period_col: str, step: int = 1) -> DataFrame:
    """Add a row of zeros for each missing ``step`` between the min and max of ``period_col``.

    ``period_col`` must be a bigint column, and all other columns must be counts.
    """
    counts = materialize(counts)
    min_period, max_period = counts.agg(F.min(period_col), F.max(period_col)).first()
    if min_period is None:
        return counts
    periods = counts.sparkSession.range(min_period, max_period + 1, step).toDF(
        period_col
    )
    return periods.join(counts, period_col, "left").fillna(0)
