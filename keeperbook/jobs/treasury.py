"""Reconcile actual transfers against earned rewards."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.jobs.rewards import report_unrated
from keeperbook.plans import rewards
from keeperbook.plans.transactions import through
from keeperbook.session import materialize, run_concurrently
from keeperbook.sinks.store import Store

log = logging.getLogger(__name__)


def _get_exclusion_reason(end_date: date) -> Column:
    return (
        F.when(F.isnull("success"), "unconfirmed")
        .when(~F.col("success"), "failed")
        .when(F.isnull("keeper_address"), "no_address")
        .when(F.isnull("units"), "no_units")
        .when(F.col("reward_date") > end_date, "later_date")
    )


def _quarantine_transfers(store: Store, excluded_transfers: DataFrame) -> None:
    store.uncounted_transfers.publish(excluded_transfers.distinct())
    for reason, count in (
        store.uncounted_transfers.read().groupBy("reason").count().collect()
    ):
        log.warning("%d transfers do not count: %s.", count, reason)


def _compute_amounts_due(history: DataFrame, rates: DataFrame) -> DataFrame:
    """Return ``keeper_address`` and ``due`` units, with at least one row per rewarded keeper."""
    credited = rewards.credited_time(history)
    report_unrated(
        sorted(credited.agg(F.collect_set("reward_date")).first()[0]), rates, False
    )
    daily_rewards = rewards.reward_rows(credited, rates)
    payouts = materialize(rewards.allocate_integer_payouts(daily_rewards))
    pool_totals = payouts.groupBy(*rewards.POOL_KEY, "pool_units").agg(
        F.sum("payout_units").alias("sum")
    )
    if mismatch := pool_totals.where("sum != pool_units").first():
        raise RuntimeError(f"The units due do not add up to their pool: {mismatch}")
    amounts_due = payouts.select("keeper_address", F.col("payout_units").alias("due"))
    return amounts_due.union(daily_rewards.select("keeper_address", F.lit(0)))


def reconcile_payouts(
    store: Store,
    history: DataFrame,
    rates: DataFrame,
    transfers: DataFrame,
    end_date: date,
) -> DataFrame:
    """Return the units due through ``end_date``, the units paid and the balance for each address.

    Transfers are deduplicated and included, regardless of when they were sent, if they succeeded,
    have an address and an amount, and are not for a later reward date. Excluded transfers are
    written to the store's ``uncounted_transfers`` with the reason.
    """
    classified = transfers.withColumn("reason", _get_exclusion_reason(end_date))
    amounts_due, _ = run_concurrently(
        store.spark,
        lambda: _compute_amounts_due(through(history, end_date), rates),
        lambda: _quarantine_transfers(store, classified.where("reason IS NOT NULL")),
    )
    payments = classified.where("reason IS NULL").select(
        "transfer_id", "keeper_address", "units"
    )
    return (
        amounts_due.unionByName(payments.distinct(), allowMissingColumns=True)
        .groupBy("keeper_address")
        .agg(
            F.expr("CAST(coalesce(sum(due), 0) AS bigint) AS due_units"),
            F.expr("coalesce(sum(units), 0) AS paid_units"),
            F.count("units").alias("transfers"),
            F.count("due").alias("reward_rows"),
        )
        .withColumn("balance_units", F.col("due_units") - F.col("paid_units"))
        .withColumn(
            "status",
            F.when(F.col("reward_rows") == 0, "no_rewards")
            .when(F.col("balance_units") > 0, "owed")
            .when(F.col("balance_units") < 0, "overpaid")
            .otherwise("settled"),
        )
        .drop("reward_rows")
    )
