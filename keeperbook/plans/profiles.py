"""Keeper profiles: transaction counts, fees, tenure, and reward and time share statistics."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.config import CONSUME_CLASS, OTHER_CLASS, TRANSACTION_FEE
from keeperbook.operators.ranking import with_global_row_number
from keeperbook.plans.rewards import rewards_through
from keeperbook.plans.totals import totals_as_of
from keeperbook.plans.transactions import through
from keeperbook.session import materialize, run_concurrently

TOTAL_COUNT_COLUMN = "total_transactions_confirmed"
TYPE_COUNT_COLUMNS = {
    "CachePerpMarkets": "cache_perp_markets_txns",
    "CachePrices": "cache_prices_txns",
    "CacheRootBanks": "cache_root_banks_txns",
    "UpdateRootBank": "update_root_bank_txns",
    "UpdateFunding": "update_funding_txns",
    "ConsumeEvents": "consume_events_txns",
}

_COUNT_BITMASKS = {
    column: 1 << index
    for index, column in enumerate([TOTAL_COUNT_COLUMN, *TYPE_COUNT_COLUMNS.values()])
}

# The keys combine into the twelve statistic column names, e.g. best_other_events_reward.
STATISTICS = {"avg_daily": F.avg, "best": F.max, "worst": F.min}
CLASSES = {"consume_events": CONSUME_CLASS, "other_events": OTHER_CLASS}
MEASURES = {"reward": "daily_keeper_reward", "pct_of_time": "pct_of_time"}


class KeeperSnapshots(NamedTuple):
    """The totals and profiles snapshots used to serve lookups."""

    totals: DataFrame
    profiles: DataFrame


def fees(transaction_count: Column) -> Column:
    """Return the total fees for a number of transactions."""
    return transaction_count * TRANSACTION_FEE


def transaction_types(history: DataFrame, *by: str | Column) -> DataFrame:
    """Return each keeper's distinct transactions with a ``types`` bitmask of instruction types.

    Seven distinct counts would expand every row seven times. Aggregating each transaction into a
    bitmask shuffles it once and distributes a high-volume keeper across all tasks.
    """
    cases = " ".join(
        f"WHEN '{name}' THEN {_COUNT_BITMASKS[column]}"
        for name, column in TYPE_COUNT_COLUMNS.items()
    )
    bitmask_sql = f"bit_or({_COUNT_BITMASKS[TOTAL_COUNT_COLUMN]} | CASE instruction_type {cases} ELSE 0 END) AS types"
    return history.groupBy("keeper_address", "transaction_id", *by).agg(
        F.expr(bitmask_sql)
    )


def count_types(transactions: DataFrame) -> DataFrame:
    """Count each keeper's transactions per ``transaction_types`` bit, and add the total fees."""
    count_exprs = (
        F.expr(f"count_if(types & {mask} > 0) AS {column}")
        for column, mask in _COUNT_BITMASKS.items()
    )
    counts = transactions.groupBy("keeper_address").agg(*count_exprs)
    return counts.withColumn("total_sol_burn", fees(F.col(TOTAL_COUNT_COLUMN)))


def transaction_counts(history: DataFrame) -> DataFrame:
    """Return each keeper's exact distinct transaction counts, overall and per type, and fees."""
    return count_types(transaction_types(history))


def aggregate_keeper_days(rewards: DataFrame) -> DataFrame:
    """Pivot to one row per keeper and date, with total ``earned`` and per-class reward and share."""
    pivot_exprs = (
        F.max(F.when(F.col("instruction_type") == reward_class, F.col(column))).alias(
            f"{label}_{measure}"
        )
        for measure, column in MEASURES.items()
        for label, reward_class in CLASSES.items()
    )
    # A keeper has at most two rows a day, so partition by keeper and reuse this shuffle in the
    # next aggregation.
    grouped = rewards.repartition("keeper_address").groupBy(
        "keeper_address", "reward_date"
    )
    return grouped.agg(F.sum("daily_keeper_reward").alias("earned"), *pivot_exprs)


def reward_statistics(rewards: DataFrame) -> DataFrame:
    """Compute each rewarded keeper's tenure and mean, max and min reward and share per class."""
    statistic_exprs = (
        agg_func(f"{label}_{measure}").alias(f"{statistic}_{label}_{measure}")
        for measure in MEASURES
        for statistic, agg_func in STATISTICS.items()
        for label in CLASSES
    )
    return (
        aggregate_keeper_days(rewards)
        .groupBy("keeper_address")
        .agg(
            F.min("reward_date").alias("first_keeper_day"),
            F.count("*").alias("number_of_days_keeping"),
            *statistic_exprs,
        )
    )


def build_profiles(counts: DataFrame, rewards: DataFrame) -> DataFrame:
    """Build the 23-column profile of every keeper in ``transaction_counts``, rewarded or not."""
    statistics = reward_statistics(rewards)
    profiles = counts.join(statistics, "keeper_address", "left")
    return profiles.selectExpr(*statistics.columns, *counts.columns[1:])


def profiles_as_of(history: DataFrame, rewards: DataFrame, as_of: date) -> DataFrame:
    """Build profiles from the transactions and rewards up to and including ``as_of``."""
    counts = transaction_counts(through(history, as_of))
    return build_profiles(counts, rewards.where(F.col("reward_date") <= as_of))


def build_keeper_snapshots(
    history: DataFrame, rates: DataFrame, as_of: date
) -> KeeperSnapshots:
    """Build totals and profiles directly from a history, when no daily rewards are published."""
    counts, rewards = run_concurrently(
        history.sparkSession,
        lambda: materialize(transaction_counts(through(history, as_of))),
        lambda: rewards_through(history, rates, as_of),
    )
    return KeeperSnapshots(
        totals_as_of(rewards, as_of), build_profiles(counts, rewards)
    )


def rank_by_transactions(history: DataFrame) -> DataFrame:
    """Return ``transaction_counts`` with a ``keeper_rank`` by descending total count."""
    counts = transaction_counts(history)
    ranked = with_global_row_number(
        counts, [F.desc(TOTAL_COUNT_COLUMN), "keeper_address"], "keeper_rank"
    )
    return ranked.select("keeper_rank", *counts.columns)


def rank_by_reward(rewards: DataFrame) -> DataFrame:
    """Assign rewarded keepers a ``keeper_rank`` by mean daily ConsumeEvents reward.

    Means are compared to six decimals so that floating-point summation order cannot affect ranks.
    """
    means = reward_statistics(rewards).select(
        "keeper_address",
        "number_of_days_keeping",
        "avg_daily_consume_events_reward",
        "avg_daily_other_events_reward",
    )
    sort_keys = [
        F.round("avg_daily_consume_events_reward", 6).desc_nulls_last(),
        "keeper_address",
    ]
    return with_global_row_number(means, sort_keys, "keeper_rank").select(
        "keeper_rank", *means.columns
    )
