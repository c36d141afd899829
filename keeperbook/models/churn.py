"""Churn prediction: which of last week's active keepers will be inactive in the coming week."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.functions.times import DAY, HOUR, WEEK, to_epoch_second
from keeperbook.models.logistic import fit_probability
from keeperbook.session import materialize


def _build_weekly_features(history: DataFrame, origin: date) -> DataFrame:
    """Build one feature row per keeper and active ``week``, with week 0 starting at ``origin``.

    All columns except the ``churned`` label use only data available by the end of that week.
    """
    offset_seconds = F.col("block_second") - to_epoch_second(origin)
    week = F.col("week")
    keeper_window = Window.partitionBy("keeper_address").orderBy(week)
    return (
        history.where(offset_seconds < WEEK)
        .groupBy("keeper_address", F.floor(offset_seconds / HOUR).alias("hour"))
        .agg(F.max(offset_seconds).alias("last_second"))
        .groupBy("keeper_address", F.floor(F.col("last_second") / WEEK).alias("week"))
        .agg(
            F.max("last_second").alias("last_second"),
            F.count("*").alias("active_hours"),
            F.size(F.collect_set(F.floor(F.col("last_second") / DAY))).alias(
                "active_days"
            ),
        )
        .withColumns(
            {
                "idle_days": ((week + 1) * WEEK - F.col("last_second")) / DAY,
                "weeks_so_far": F.row_number().over(keeper_window),
                "continued": F.lag(week).over(keeper_window).eqNullSafe(week - 1),
                "churned": ~F.lead(week).over(keeper_window).eqNullSafe(week + 1),
            }
        )
    )


def churn_risk(history: DataFrame, origin: date) -> DataFrame:
    """Predict next-week churn probability for each keeper active in the week before ``origin``.

    The model is trained on all earlier weeks whose label was known by ``origin``. ``churned`` is
    the observed outcome, limited to the period that ``history`` covers.
    """
    weekly_features = materialize(_build_weekly_features(history, origin))
    features = [
        F.col("idle_days"),
        F.log1p(F.col("idle_days") * 24),
        F.log("active_hours"),
        F.col("idle_days") * F.log("active_hours"),
        F.col("active_days"),
        F.log("weeks_so_far"),
        F.col("continued").cast("int"),
    ]
    probability = fit_probability(
        weekly_features.where(F.col("week") < -1), features, "churned", 0.01
    )
    return weekly_features.where(F.col("week") == -1).select(
        "keeper_address", probability.alias("churn_probability"), "churned"
    )
