"""Transaction failure prediction from features available at submission time."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.config import KNOWN_PREFIXES, TRACKED_PROGRAM
from keeperbook.functions.instructions import extract_prefix
from keeperbook.functions.times import DAY, epoch_second_to_date
from keeperbook.models.logistic import fit_probability
from keeperbook.operators.joins import skew_join
from keeperbook.plans.transactions import filter_by_program, with_block_time
from keeperbook.session import materialize

# Pseudo-count used to smooth each wallet's failure rate toward the global rate.
_PRIOR_TRANSACTIONS = 10


def _aggregate_transactions(instructions: DataFrame, program: str) -> DataFrame:
    """Aggregate to one row per signature. ``types`` is a bitmask of its instruction types."""
    calls = with_block_time(
        filter_by_program(instructions, program).dropna(
            subset=["transaction_id", "fee_payer", "success"]
        )
    )
    position = F.array_position(
        F.lit(list(KNOWN_PREFIXES)), extract_prefix(F.col("payload"))
    )
    return (
        calls.withColumn("position", F.coalesce(position.cast("int"), F.lit(0)))
        .groupBy("transaction_id")
        .agg(
            F.min("fee_payer").alias("wallet"),
            F.min("block_second").alias("second"),
            epoch_second_to_date(F.min("block_second")).alias("day"),
            F.expr("bit_or(shiftleft(1, position))").alias("types"),
            F.greatest(F.max("accounts_count"), F.lit(0)).alias("accounts"),
            (~F.min("success")).alias("failed"),
        )
    )


def _leave_one_day_out_stats(transactions: DataFrame, origin: date) -> DataFrame:
    """Per wallet and day, count sent and failed transactions on all other days before ``origin``.

    Excluding the day itself prevents a training example's label from leaking into its features.
    """
    is_training = F.col("day") < origin
    wallet_window = Window.partitionBy("wallet")
    return (
        transactions.groupBy("wallet", "day")
        .agg(
            F.count_if(is_training).alias("sent"),
            F.count_if(is_training & F.col("failed")).alias("lost"),
        )
        .withColumns(
            {
                name: F.sum(name).over(wallet_window) - F.col(name)
                for name in ("sent", "lost")
            }
        )
    )


def predict_failure_risk(
    instructions: DataFrame, origin: date, program: str = TRACKED_PROGRAM
) -> DataFrame:
    """Predict failure probability for transactions from ``origin`` on, training on earlier ones.

    Features are the wallet's failure rate, instruction types, account count and time of day.
    """
    transactions = materialize(_aggregate_transactions(instructions, program))
    is_training = F.col("day") < origin
    num_sent, num_failed = (
        transactions.where(is_training).agg(F.count("*"), F.count_if("failed")).first()
    )
    prior_failures = _PRIOR_TRANSACTIONS * (num_failed + 1) / (num_sent + 2)
    wallet_failure_rate = (F.col("lost") + prior_failures) / (
        F.col("sent") + _PRIOR_TRANSACTIONS
    )
    phase = F.pmod("second", F.lit(DAY)) * (2 * math.pi / DAY)
    features = [
        F.log(wallet_failure_rate / (1 - wallet_failure_rate)),
        F.log1p("accounts"),
        *(
            trig_fn(phase * harmonic)
            for harmonic in (1, 2)
            for trig_fn in (F.sin, F.cos)
        ),
        *(
            F.getbit("types", F.lit(position + 1))
            for position in range(len(KNOWN_PREFIXES))
        ),
    ]
    wallet_stats = _leave_one_day_out_stats(transactions, origin)
    enriched = skew_join(transactions, wallet_stats, ["wallet", "day"])
    probability = fit_probability(enriched.where(is_training), features, "failed")
    return enriched.where(~is_training).select(
        "transaction_id", probability.alias("failure_probability"), "failed"
    )
