"""Partial aggregates (tallies) of keeper profiles that can be merged across periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.plans.profiles import (
    CLASSES,
    MEASURES,
    TOTAL_COUNT_COLUMN,
    count_types,
    fees,
    aggregate_keeper_days,
)

TRANSACTION_KEY = ("keeper_address", "transaction_id")
REWARD_MEASURES = tuple(
    f"{label}_{measure}" for measure in MEASURES for label in CLASSES
)


def count_new_transactions(ledger_entries: DataFrame) -> DataFrame:
    """Apply ``count_types`` to the transactions and types found only in new ledger entries."""
    new_types_mask = F.expr("bit_or(types) & ~bit_or(if(is_new, 0, types)) AS types")
    transactions = ledger_entries.groupBy("key_hash", *TRANSACTION_KEY).agg(
        new_types_mask
    )
    return count_types(transactions.where("types != 0"))


def aggregate_rewards(rewards: DataFrame) -> DataFrame:
    """Compute each keeper's tenure, total reward, and per-measure sum, day count, max and min."""
    agg_funcs = {"sum": F.sum, "days": F.count, "best": F.max, "worst": F.min}
    return (
        aggregate_keeper_days(rewards)
        .groupBy("keeper_address")
        .agg(
            F.min("reward_date").alias("first_keeper_day"),
            F.count("*").alias("number_of_days_keeping"),
            F.sum("earned").alias("total_keeper_reward"),
            *(
                agg_func(measure).alias(f"{prefix}_{measure}")
                for measure in REWARD_MEASURES
                for prefix, agg_func in agg_funcs.items()
            ),
        )
    )


def _merge_aggregate(column: str) -> Column:
    if column == "total_sol_burn":
        return fees(F.sum(TOTAL_COUNT_COLUMN))
    agg_by_prefix = {"first": F.min, "worst": F.min, "last": F.max, "best": F.max}
    return agg_by_prefix.get(column.partition("_")[0], F.sum)(column)


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge tallies per keeper: min of first/worst columns, max of last/best, sum of the rest."""
    metric_columns = (name for name in tallies.columns if name != "keeper_address")
    return tallies.groupBy("keeper_address").agg(
        *(_merge_aggregate(name).alias(name) for name in metric_columns)
    )


def profiles_from_aggregates(tallies: DataFrame) -> DataFrame:
    """Build profiles by adding daily means to the tallies of keepers that have transactions."""
    means = {
        f"avg_daily_{measure}": F.try_divide(f"sum_{measure}", f"days_{measure}")
        for measure in REWARD_MEASURES
    }
    return tallies.where(F.col(TOTAL_COUNT_COLUMN) > 0).withColumns(means)
