"""Risk scores that flag suspected reward farming for manual review before payout."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.analytics.activity import compute_interval_stats
from keeperbook.analytics.networks import find_correlated_pairs
from keeperbook.analytics.service import OUTAGE_SECONDS
from keeperbook.operators.keys import KeyHasher
from keeperbook.plans.profiles import (
    TOTAL_COUNT_COLUMN,
    TYPE_COUNT_COLUMNS,
    transaction_counts,
)
from keeperbook.plans.rewards import KEEPER_SECONDS, credited_time_by, reward_rows
from keeperbook.plans.totals import totals_as_of
from keeperbook.session import materialize, run_concurrently

# Transaction count at which a wallet's confidence weight reaches 0.5.
_EVIDENCE_HALF_SATURATION = 10

# Z-score at which a signal saturates.
_SATURATION_DEVIATIONS = 3

# The score that each signal would give at full strength on its own.
_SIGNAL_WEIGHTS = {
    "lockstep": 0.8,
    "reward_per_fee": 0.7,
    "outage_harvest": 0.5,
    "clockwork": 0.4,
    "bundling": 0.4,
}


def _build_behaviour_features(
    history: DataFrame, rates: DataFrame, key_hasher: KeyHasher
) -> DataFrame:
    """Build per-keeper activity and reward features."""
    credited_time = credited_time_by(
        history, after_outage=F.col("gap") > OUTAGE_SECONDS
    )
    credited_time = key_hasher.shorten(credited_time)
    history = key_hasher.shorten(history)
    totals = totals_as_of(reward_rows(credited_time, rates), date.max)
    outage_seconds = F.sum(F.when(F.col("after_outage"), F.col(KEEPER_SECONDS)))
    outage_shares = credited_time.groupBy("keeper_address").agg(
        F.try_divide(outage_seconds, F.sum(KEEPER_SECONDS)).alias("harvest")
    )
    repeated_interval_share = F.col("usual_share") - 1 / F.col("intervals")
    return (
        transaction_counts(history)
        .join(compute_interval_stats(history), "keeper_address", "left")
        .join(outage_shares, "keeper_address", "left")
        .join(totals, "keeper_address", "left")
        .select(
            "keeper_address",
            F.col(TOTAL_COUNT_COLUMN).alias("transactions"),
            "total_keeper_reward",
            (F.col("total_keeper_reward") / F.col("total_sol_burn")).alias(
                "reward_per_fee"
            ),
            (
                F.expr(" + ".join(TYPE_COUNT_COLUMNS.values()))
                / F.col(TOTAL_COUNT_COLUMN)
            ).alias("types_per_fee"),
            repeated_interval_share.alias("repeated_interval_share"),
            F.col("harvest").alias("outage_seconds_share"),
        )
        .fillna(0)
    )


def _signal_strengths(wallets: DataFrame) -> dict[str, Column]:
    """Return signal strengths in [0, 1].

    Behavioural signals are scaled, clipped z-scores, discounted for wallets with few transactions.
    """
    metrics = {
        "reward_per_fee": F.sqrt(F.greatest("reward_per_fee", F.lit(0))),
        "outage_harvest": F.col("outage_seconds_share"),
        "clockwork": F.col("repeated_interval_share"),
        "bundling": F.col("types_per_fee"),
    }
    moments = (
        F.array(F.avg(metric), F.stddev_pop(metric)) for metric in metrics.values()
    )
    confidence = F.col("transactions") / (
        F.col("transactions") + _EVIDENCE_HALF_SATURATION
    )
    strengths = {"lockstep": 1 - F.pow(0.3, F.col("lockstep_partners"))}
    for (name, metric), (mean, stddev) in zip(
        metrics.items(), wallets.agg(*moments).first()
    ):
        scaled_z = (
            (metric - mean) / (stddev * _SATURATION_DEVIATIONS)
            if (stddev or 0) > 1e-9
            else F.lit(0)
        )
        strengths[name] = confidence * F.least(F.greatest(scaled_z, F.lit(0)), F.lit(1))
    return strengths


def compute_gaming_scores(
    history: DataFrame, rates: DataFrame, hold_threshold: float = 0.5
) -> DataFrame:
    """Return each keeper's ``gaming_score`` in [0, 1], ``main_signal`` and underlying features.

    The signals are activity synchronized with other wallets, a high reward-to-fee ratio, a high
    share of time credited after outages, regular intervals, and many types per transaction. They
    are combined as independent probabilities (noisy-OR). A score of at least ``hold_threshold``
    sets ``hold_payout``, but is not proof of abuse.
    """
    key_hasher = KeyHasher(history, "keeper_address")
    features, correlated_pairs = run_concurrently(
        history.sparkSession,
        lambda: materialize(_build_behaviour_features(history, rates, key_hasher)),
        lambda: materialize(find_correlated_pairs(key_hasher.shorten(history))),
    )
    partner_counts = (
        correlated_pairs.select(
            F.explode(F.array("keeper_a", "keeper_b")).alias("keeper_address")
        )
        .groupBy("keeper_address")
        .agg(F.count("*").alias("lockstep_partners"))
    )
    strengths = _signal_strengths(features)
    signals = F.array(
        *(
            F.struct(
                (strengths[name] * weight).alias("chance"), F.lit(name).alias("name")
            )
            for name, weight in _SIGNAL_WEIGHTS.items()
        )
    )
    score = 1 - F.aggregate("signals.chance", F.lit(1.0), lambda acc, p: acc * (1 - p))
    return (
        key_hasher.restore(
            features.join(partner_counts, "keeper_address", "left"), "keeper_address"
        )
        .fillna(0)
        .withColumn("signals", signals)
        .withColumns(
            {
                "gaming_score": score,
                "main_signal": F.when(score > 0, F.array_max("signals")["name"]),
                "hold_payout": score >= hold_threshold,
            }
        )
        .drop("signals")
    )
