"""Hourly keeper volume forecast: the product of daily seasonality, weekend effect and type share."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.analytics.service import compute_hourly_volume
from keeperbook.functions.times import DAY, HOUR, epoch_second_to_date, to_epoch_second
from keeperbook.session import materialize

# Half-life of the exponential decay applied to hourly observations.
_HALF_LIFE = 14 * DAY

# Volume spikes are capped at this multiple of the median for the same hour of day.
_BURST_LIMIT = 3


def _hour_of_day() -> Column:
    return (F.pmod("hour", F.lit(DAY)) / HOUR).cast("int")


def _is_weekend() -> Column:
    return F.weekday(epoch_second_to_date(F.col("hour"))) >= 5


def _forecast_total_volume(training_df: DataFrame) -> Column:
    """Return an expression for the expected row count in ``hour`` across all types.

    Hours with no rows are treated as ingestion gaps rather than zero volume, and are excluded.
    """
    median_rows = F.median("rows").over(Window.partitionBy(_hour_of_day()))
    buckets = (
        training_df.groupBy("hour", "weight")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("rows", F.least("rows", median_rows * _BURST_LIMIT))
        .groupBy(_hour_of_day().alias("hour_of_day"), _is_weekend().alias("is_weekend"))
        .agg(
            F.sum(F.col("rows") * F.col("weight")).alias("rows"),
            F.sum("weight").alias("weight"),
        )
        .collect()
    )
    hourly_means = [0.0] * 24
    for hour in {bucket.hour_of_day for bucket in buckets}:
        matching = [bucket for bucket in buckets if bucket.hour_of_day == hour]
        hourly_means[hour] = sum(bucket.rows for bucket in matching) / sum(
            bucket.weight for bucket in matching
        )

    def compute_day_effect(is_weekend: bool) -> float:
        matching = [bucket for bucket in buckets if bucket.is_weekend == is_weekend]
        expected = sum(
            bucket.weight * hourly_means[bucket.hour_of_day] for bucket in matching
        )
        return sum(bucket.rows for bucket in matching) / expected if matching else 1.0

    day_effect = F.when(_is_weekend(), compute_day_effect(True)).otherwise(
        compute_day_effect(False)
    )
    return F.get(F.lit(hourly_means), _hour_of_day()) * day_effect


def forecast_volume(history: DataFrame, origin: date, hours: int = 168) -> DataFrame:
    """Return forecast and actual rows per type and hour from ``origin``, trained on earlier data."""
    start = to_epoch_second(origin)
    volume = materialize(
        compute_hourly_volume(
            history.where(F.col("block_second") < start + hours * HOUR)
        )
    )
    half_lives = F.least((start - F.col("hour")) / _HALF_LIFE, F.lit(500))
    training_df = volume.where(F.col("hour") < start).withColumn(
        "weight", F.pow(0.5, half_lives)
    )
    weighted_volume = F.sum(F.col("rows") * F.col("weight"))
    type_shares = (
        training_df.groupBy("instruction_type")
        .agg(weighted_volume.alias("share"))
        .withColumn("share", F.col("share") / training_df.agg(weighted_volume).scalar())
    )
    forecast_hours = F.explode(
        F.expr(f"sequence({start}L, {start + (hours - 1) * HOUR}L, {HOUR}L)")
    )
    return (
        type_shares.withColumn("hour", forecast_hours)
        .join(volume, ["instruction_type", "hour"], "left")
        .select(
            "instruction_type",
            F.timestamp_seconds("hour").alias("hour_start"),
            (F.col("share") * _forecast_total_volume(training_df)).alias(
                "forecast_rows"
            ),
            F.coalesce("rows", F.lit(0)).alias("actual_rows"),
        )
    )
