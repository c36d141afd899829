"""Cumulative rewards. A total ignores null rewards and is null if all rewards to date are null."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.functions.times import date_array, is_in_dates

TOTAL_COLUMNS = ("as_of_date", "keeper_address", "total_keeper_reward")


def totals_as_of(rewards: DataFrame, as_of: date) -> DataFrame:
    """Return the total reward of every keeper with a reward row on or before ``as_of``."""
    return (
        rewards.where(F.col("reward_date") <= as_of)
        .groupBy("keeper_address")
        .agg(F.sum("daily_keeper_reward").alias("total_keeper_reward"))
        .withColumn("as_of_date", F.lit(as_of))
        .select(*TOTAL_COLUMNS)
    )


def totals_for_dates(rewards: DataFrame, dates: Collection[date]) -> DataFrame:
    """Compute ``totals_as_of`` for many dates in one pass, forward-filling inactive days.

    Rewards before the first date are aggregated into that date, so a keeper never has more rows
    than there are days from the first date to the last.
    """
    if not dates:
        return totals_as_of(rewards, date.max).limit(0)
    daily_totals = (
        rewards.where(F.col("reward_date") <= max(dates))
        .groupBy(
            "keeper_address", F.greatest("reward_date", F.lit(min(dates))).alias("day")
        )
        .agg(F.sum("daily_keeper_reward").alias("earned"))
    )
    # Explode each keeper's first row to add a placeholder row for every later requested date.
    is_first = (
        F.lag("day").over(Window.partitionBy("keeper_address").orderBy("day")).isNull()
    )
    row_date = F.array("day")
    later_dates = F.filter(date_array(dates), lambda day: day > F.col("day"))
    as_of_dates = F.when(F.col("is_first"), F.concat(row_date, later_dates)).otherwise(
        row_date
    )
    cumulative_window = Window.partitionBy("keeper_address").orderBy("as_of_date")
    return (
        daily_totals.withColumn("is_first", is_first)
        .withColumn("as_of_date", F.explode(as_of_dates))
        .groupBy("keeper_address", "as_of_date")
        .agg(
            F.sum(F.when(F.col("as_of_date") == F.col("day"), F.col("earned"))).alias(
                "earned"
            )
        )
        .withColumn("total_keeper_reward", F.sum("earned").over(cumulative_window))
        .where(is_in_dates("as_of_date", dates))
        .select(*TOTAL_COLUMNS)
    )
