"""ML model queries. Those with an ``origin`` train on data before that date and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keeperbook.models import churn, failures, gaming, log_types, segments, volume
from keeperbook.plans.transactions import through
from keeperbook.queries.common import (
    LAST_CLOSED_DAY,
    load_history,
    load_instructions,
    load_rates,
)

HISTORY_ORIGIN = date(2022, 6, 6)
FEED_ORIGIN = date(2022, 6, 22)


def keeper_churn_model(
    spark: SparkSession, data_dir: str, origin: date = HISTORY_ORIGIN
) -> DataFrame:
    """Predict each active keeper's probability of sending no transactions in the next week."""
    return churn.churn_risk(load_history(spark, data_dir), origin)


def keeper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keepers into five segments by activity mix."""
    return segments.segment_keepers(load_history(spark, data_dir))


def volume_forecast(
    spark: SparkSession, data_dir: str, origin: date = HISTORY_ORIGIN
) -> DataFrame:
    """Forecast hourly volume per instruction type for the next week."""
    return volume.forecast_volume(load_history(spark, data_dir), origin)


def type_from_logs_model(
    spark: SparkSession, data_dir: str, origin: date = FEED_ORIGIN
) -> DataFrame:
    """Predict each instruction's type from its log and account count."""
    return log_types.predict_types(load_instructions(spark, data_dir), origin)


def failure_risk_model(
    spark: SparkSession, data_dir: str, origin: date = FEED_ORIGIN
) -> DataFrame:
    """Predict each transaction's failure probability."""
    return failures.predict_failure_risk(load_instructions(spark, data_dir), origin)


def reward_gaming_scores(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Score each wallet for signs of reward gaming."""
    history = through(load_history(spark, data_dir), as_of)
    return gaming.compute_gaming_scores(history, load_rates(spark, data_dir))
