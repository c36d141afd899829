"""Reward pool concentration metrics and payouts under alternative rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.functions.instructions import get_reward_class
from keeperbook.functions.times import epoch_second_to_date
from keeperbook.plans import gaps, rewards
from keeperbook.plans.rewards import KEEPER_SECONDS, POOL_KEY, REWARD_KEY

GAP_RULES = ("type", "class", "keeper", "any")


def _group_into_tiers(credited: DataFrame) -> DataFrame:
    """Group each pool's keepers into tiers of equal ``seconds``, keeping only positive tiers.

    Each tier has its ``size``, the ``keepers_above`` and ``seconds_above`` in higher tiers, and the
    pool's ``keepers`` and ``total``. At most sqrt(2T) + 1 distinct non-negative integers can sum
    to T, so a typical day has under a thousand tiers regardless of the number of keepers.
    """
    pool_window = Window.partitionBy(*POOL_KEY)
    running_window = pool_window.orderBy(F.desc("seconds"))
    tier_size = F.col("size")
    tier_seconds = F.col("seconds") * tier_size
    return (
        credited.groupBy(*POOL_KEY, F.col(KEEPER_SECONDS).alias("seconds"))
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "keepers_above": F.sum(tier_size).over(running_window) - tier_size,
                "seconds_above": F.sum(tier_seconds).over(running_window)
                - tier_seconds,
                "keepers": F.sum(tier_size).over(pool_window),
                "total": F.sum(tier_seconds).over(pool_window),
            }
        )
        .where(F.col("seconds") > 0)
    )


def compute_concentration_metrics(credited: DataFrame) -> DataFrame:
    """Compute each pool's top shares, Herfindahl and Gini indices, and minimum majority size."""
    seconds = F.col("seconds")
    size = F.col("size")
    num_above = F.col("keepers_above")
    keepers = F.col("keepers")
    share = F.col("seconds") / F.col("total")
    top_ten_count = F.greatest(F.lit(0), F.least(size, 10 - num_above))
    # Number of keepers below the tier minus the number above it.
    gini_weight = (keepers - 2 * num_above - size).cast("double")
    doubled_shortfall = F.col("total") - 2 * F.col("seconds_above")
    needed = F.floor(doubled_shortfall / (2 * seconds)) + 1
    return (
        _group_into_tiers(credited)
        .groupBy(*POOL_KEY, "keepers")
        .agg(
            F.max(share).alias("top_share"),
            (F.sum(top_ten_count * seconds) / F.max("total")).alias("top10_share"),
            F.sum(size * share * share).alias("hhi"),
            (F.sum(size * seconds * gini_weight) / keepers / F.max("total")).alias(
                "gini"
            ),
            F.min(F.when(needed.between(1, size), num_above + needed)).alias(
                "majority_keepers"
            ),
        )
    )


def compute_capped_rewards(
    credited: DataFrame, rates: DataFrame, cap: float = 0.05
) -> DataFrame:
    """Compute rewards with each keeper's pool share capped at ``cap`` and the excess redistributed.

    With the top k keepers capped, the others' share per second is (1 - k * cap) divided by the
    remaining seconds. Redistribution raises this rate to its maximum, so no iteration is needed.
    """
    rate = (1 - F.col("keepers_above") * cap) / (
        F.col("total") - F.col("seconds_above")
    )
    # Small enough to broadcast: two rows per calendar date.
    pools = (
        _group_into_tiers(credited)
        .groupBy(*POOL_KEY, "total")
        .agg(F.max(rate).alias("worth"))
    )
    seconds = F.col(KEEPER_SECONDS)
    shares = credited.join(F.broadcast(pools), list(POOL_KEY)).select(
        *REWARD_KEY,
        (seconds / F.col("total")).alias("pct_of_time"),
        F.least(F.lit(cap), seconds * F.col("worth")).alias("capped_share"),
    )
    capped_reward = (F.col("capped_share") * F.col("daily_total_reward")).alias(
        "capped_reward"
    )
    return rewards.with_rewards(shares, rates).select(*shares.columns, capped_reward)


def _compute_shared_gaps(history: DataFrame) -> DataFrame:
    """Return the positive gaps for each ``gap_rule`` whose series spans all keepers.

    The first row of a second within a class, or overall, is also first within its own type. These
    rules therefore share one shuffle by date of each type's first row per second, at most 86,400
    rows per type and date.
    """
    instruction_type = F.col("instruction_type")
    second = F.col("block_second")
    series = {
        "type": [instruction_type],
        "class": [get_reward_class(instruction_type)],
        "any": [],
    }
    day = F.unix_date("activity_date")
    previous_end_exprs = {}
    gap_exprs = {}
    for rule, keys in series.items():
        prior_days = (
            Window.partitionBy(*keys)
            .orderBy(day)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        intraday = Window.partitionBy("activity_date", *keys).orderBy(
            second, *gaps.TIEBREAK_COLUMNS
        )
        previous_end_exprs[rule] = F.max(second).over(prior_days)
        gap_exprs[rule] = second - F.coalesce(F.lag(second).over(intraday), F.col(rule))
    # Small enough to broadcast: one row per type and calendar date.
    previous_day_ends = (
        gaps.day_ends(history).withColumns(previous_end_exprs).drop("block_second")
    )
    return (
        gaps.first_rows_per_second(history)
        .withColumn("activity_date", epoch_second_to_date(second))
        .repartition("activity_date")
        .join(F.broadcast(previous_day_ends), ["instruction_type", "activity_date"])
        .withColumns(gap_exprs)
        .unpivot(
            ["activity_date", "keeper_address", instruction_type],
            [*gap_exprs],
            "gap_rule",
            "gap",
        )
        .where("gap > 0")
    )


def compare_gap_rules(history: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each keeper's seconds and reward under each definition of "previous transaction".

    It can be the previous transaction of the same type, class or keeper, or the previous overall.
    All rules are evaluated in one query plan, as separate series keyed by ``gap_rule``.
    """
    keeper_gaps = gaps.first_row_gaps(history, ["keeper_address"]).withColumn(
        "gap_rule", F.lit("keeper")
    )
    shared_gaps = _compute_shared_gaps(history)
    all_gaps = shared_gaps.union(keeper_gaps.select(*shared_gaps.columns))
    zero_gaps = gaps.zero_gap_entries(history).withColumn(
        "gap_rule", F.explode(F.lit(list(GAP_RULES)))
    )
    entries = zero_gaps.union(all_gaps.select(*zero_gaps.columns))
    shares = rewards.with_shares(
        rewards.sum_credits(entries, ["gap_rule"]), ["gap_rule"]
    )
    return (
        rewards.with_rewards(shares, rates)
        .groupBy("gap_rule", "keeper_address")
        .agg(
            F.sum(KEEPER_SECONDS).alias("credited_seconds"),
            F.sum("daily_keeper_reward").alias("total_keeper_reward"),
        )
    )
