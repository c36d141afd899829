"""Compute daily rewards from credited seconds.

In reward rows ``instruction_type`` holds the reward class, ``ConsumeEvents`` or ``OtherEvents``.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.config import CONSUME_CLASS, OTHER_CLASS, TOKEN_DECIMALS
from keeperbook.functions.instructions import get_reward_class
from keeperbook.operators.joins import broadcast_if_small
from keeperbook.operators.ranking import with_global_row_number
from keeperbook.plans.gaps import (
    daily_entries_by_prefix,
    daily_entries,
    find_preceding_day_ends,
    first_row_gaps_for_dates,
    with_tie_winners,
)
from keeperbook.plans.transactions import filter_by_dates, through
from keeperbook.session import materialize

log = logging.getLogger(__name__)

KEEPER_SECONDS = "total_time_by_address_instruction_type"
CLASS_SECONDS = "total_time_overall"
POOL_KEY = ("reward_date", "instruction_type")
REWARD_KEY = ("reward_date", "keeper_address", "instruction_type")
REWARD_COLUMNS = (
    "keeper_address",
    "instruction_type",
    KEEPER_SECONDS,
    CLASS_SECONDS,
    "pct_of_time",
    "daily_total_reward",
    "daily_keeper_reward",
    "reward_date",
)


def sum_credits(entries: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``gap`` by date, keeper, class and any ``extra_keys``.

    This reduces the history to the aggregate that all reward metrics derive from. The result is
    materialized because share calculations read it twice and would otherwise rescan the history.
    """
    sums = entries.groupBy(
        *extra_keys,
        F.col("activity_date").alias("reward_date"),
        "keeper_address",
        get_reward_class(F.col("instruction_type")).alias("instruction_type"),
    ).agg(F.coalesce(F.sum("gap"), F.lit(0)).alias(KEEPER_SECONDS))
    return materialize(sums)


def credited_time_by(history: DataFrame, **dimensions: Column) -> DataFrame:
    """Compute ``credited_time`` grouped by extra ``dimensions``, which are functions of ``gap``."""
    sums = sum_credits(
        daily_entries_by_prefix(history).withColumns(dimensions), [*dimensions, "tie"]
    )
    untied = sums.where("tie IS NULL").drop("tie")
    tied = sums.where("tie IS NOT NULL")
    if tied.isEmpty():
        return untied
    group_keys = [*dimensions, *REWARD_KEY]
    tie_winners = materialize(with_tie_winners(tied, history).select(*untied.columns))
    winner_keys = broadcast_if_small(tie_winners.select(*REWARD_KEY))
    updated = untied.join(winner_keys, list(REWARD_KEY), "left_semi").unionByName(
        tie_winners
    )
    updated = materialize(
        updated.groupBy(*group_keys).agg(F.sum(KEEPER_SECONDS).alias(KEEPER_SECONDS))
    )
    return updated.unionByName(untied.join(winner_keys, list(REWARD_KEY), "left_anti"))


def credited_time(
    history: DataFrame, first_row_gaps: DataFrame | None = None
) -> DataFrame:
    """Sum each keeper's seconds per date and class. A gap is credited in full to its row's date."""
    if first_row_gaps is None:
        return credited_time_by(history)
    return sum_credits(daily_entries(history, first_row_gaps))


def with_shares(
    credited_seconds: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add the class total and ``pct_of_time``, a fraction that is null where the total is 0.

    A window function would send all of a day's keepers to one task, so the totals are aggregated
    and joined back. They have two rows per calendar date, which bounds the broadcast size.
    """
    keys = [*extra_keys, *POOL_KEY]
    totals = credited_seconds.groupBy(*keys).agg(
        F.sum(KEEPER_SECONDS).alias(CLASS_SECONDS)
    )
    share = F.try_divide(KEEPER_SECONDS, CLASS_SECONDS).alias("pct_of_time")
    return credited_seconds.join(F.broadcast(totals), keys).select(
        *credited_seconds.columns, CLASS_SECONDS, share
    )


def time_shares(
    history: DataFrame, first_row_gaps: DataFrame | None = None
) -> DataFrame:
    """Compute each keeper's credited seconds and time share per date and class."""
    return with_shares(credited_time(history, first_row_gaps))


def _finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def build_reward_pools(rates: DataFrame) -> DataFrame:
    """Unpivot rates to one row per date and class, with ``rate_rows`` and ``daily_total_reward``.

    The pool is null unless the date has exactly one rate row and the amount is finite.
    """
    rate_columns = {
        CONSUME_CLASS: "consume_events_reward",
        OTHER_CLASS: "other_events_reward",
    }
    daily_rates = (
        rates.where(F.col("reward_date").isNotNull())
        .groupBy("reward_date")
        .agg(
            F.count("*").alias("rate_rows"),
            *(F.max(c).alias(c) for c in rate_columns.values()),
        )
    )
    pool_structs = (
        F.struct(
            F.lit(reward_class).alias("instruction_type"),
            F.when(F.col("rate_rows") == 1, _finite_or_null(F.col(column))).alias(
                "daily_total_reward"
            ),
        )
        for reward_class, column in rate_columns.items()
    )
    return daily_rates.select(
        "reward_date", "rate_rows", F.inline(F.array(*pool_structs))
    )


def with_rewards(shares: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the pool amount and the keeper's reward. Dates without exactly one rate row are dropped.

    Rates are never forward-filled. Like the class totals, pools have two rows per calendar date.
    """
    pools = build_reward_pools(rates).where(F.col("rate_rows") == 1).drop("rate_rows")
    return shares.join(F.broadcast(pools), list(POOL_KEY)).withColumn(
        "daily_keeper_reward", F.col("pct_of_time") * F.col("daily_total_reward")
    )


def reward_rows(credited_seconds: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute rewards from ``credited_time``: one row per keeper, class and date with a rate."""
    return with_rewards(with_shares(credited_seconds), rates).select(*REWARD_COLUMNS)


def rewards_through(history: DataFrame, rates: DataFrame, end_date: date) -> DataFrame:
    """Compute daily rewards up to and including ``end_date``."""
    return reward_rows(credited_time(through(history, end_date)), rates)


def rewards_for_dates(
    history: DataFrame,
    rates: DataFrame,
    dates: Collection[date],
    day_ends: DataFrame | None = None,
) -> DataFrame:
    """Compute daily rewards for a few dates. Pass the history's ``day_ends`` if precomputed."""
    day_ends = find_preceding_day_ends(history, dates) if day_ends is None else day_ends
    first_row_gaps = first_row_gaps_for_dates(history, dates, day_ends)
    return reward_rows(
        credited_time(filter_by_dates(history, dates), first_row_gaps), rates
    )


def rank_in_pool(rows: DataFrame, measure: str, rank_column: str) -> DataFrame:
    """Number each pool's rows from 1, by ``measure`` descending and then by address."""
    numbered = with_global_row_number(
        rows, [*POOL_KEY, F.desc(measure), "keeper_address"], rank_column
    )
    # Small enough to broadcast: two rows per calendar date.
    offsets = numbered.groupBy(*POOL_KEY).agg(
        (F.min(rank_column) - 1).alias("_rows_before")
    )
    return (
        numbered.join(F.broadcast(offsets), list(POOL_KEY))
        .withColumn(rank_column, F.col(rank_column) - F.col("_rows_before"))
        .drop("_rows_before")
    )


def pool_units(decimals: int = TOKEN_DECIMALS) -> Column:
    """Return the pool amount rounded to the token's base units, or null if it exceeds 31 digits.

    Scales by adjusting the exponent in the decimal string, since multiplying doubles is inexact.
    """
    amount_str = F.col("daily_total_reward").cast("string")
    exponent = F.coalesce(
        F.split_part(amount_str, F.lit("E"), F.lit(2)).try_cast("int"), F.lit(0)
    )
    scaled_str = F.concat_ws(
        "E", F.substring_index(amount_str, "E", 1), exponent + decimals
    )
    return scaled_str.try_cast("decimal(31)")


def _filter_payable_rewards(rewards: DataFrame, decimals: int) -> DataFrame:
    """Return the rows of payable pools with ``pool_units``. Warn on negative or oversized pools."""
    candidates = rewards.where(
        f"daily_total_reward IS NOT NULL AND {CLASS_SECONDS} > 0"
    )
    candidates = candidates.withColumn("pool_units", pool_units(decimals))
    is_payable = F.expr("daily_total_reward >= 0 AND pool_units IS NOT NULL")
    unpayable = (
        candidates.where(~is_payable).select(*POOL_KEY, "daily_total_reward").distinct()
    )
    for pool in sorted(unpayable.collect()):
        log.warning("On %s the pool of %s, %s tokens, cannot be paid in units.", *pool)
    return candidates.where(is_payable)


def allocate_integer_payouts(
    rewards: DataFrame, decimals: int = TOKEN_DECIMALS
) -> DataFrame:
    """Allocate rewards in the token's base units, as decimals that sum exactly to each pool.

    Uses the largest remainder method: every keeper gets the integer part of its share, and the
    leftover units go to the largest remainders. Pools with no credited seconds or a null amount
    are omitted. Pools that are negative or overflow ``pool_units`` are omitted with a warning.
    """
    keeper_seconds, class_seconds = (
        F.col(name).cast("decimal(15)") for name in (KEEPER_SECONDS, CLASS_SECONDS)
    )
    # Compute whole units per second first so that no product overflows 38 digits.
    residual_units = F.col("pool_units") % class_seconds
    units_per_second = ((F.col("pool_units") - residual_units) / class_seconds).cast(
        "decimal(31)"
    )
    shares = _filter_payable_rewards(rewards, decimals).select(
        *REWARD_KEY,
        "pool_units",
        (
            units_per_second * keeper_seconds
            + F.call_function("div", residual_units * keeper_seconds, class_seconds)
        ).alias("whole"),
        (residual_units * keeper_seconds % class_seconds).alias("remainder"),
    )
    ranked = rank_in_pool(shares, "remainder", "turn")
    # Small enough to broadcast: two rows per calendar date.
    unallocated = ranked.groupBy(*POOL_KEY).agg(
        (F.max("pool_units") - F.sum("whole")).alias("spare")
    )
    return ranked.join(F.broadcast(unallocated), list(POOL_KEY)).selectExpr(
        *REWARD_KEY, "pool_units", "whole + if(turn <= spare, 1, 0) AS payout_units"
    )
