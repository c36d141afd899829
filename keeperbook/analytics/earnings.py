"""Keeper earnings reports: statements, leaderboards, rolling sums and balances."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.functions.times import format_month
from keeperbook.operators.joins import skew_join
from keeperbook.plans.gaps import first_row_gaps
from keeperbook.plans.profiles import fees
from keeperbook.plans.replies import REWARDS_COMMAND
from keeperbook.plans.rewards import (
    KEEPER_SECONDS,
    POOL_KEY,
    REWARD_KEY,
    credited_time,
    rank_in_pool,
    reward_rows,
)
from keeperbook.plans.totals import totals_as_of
from keeperbook.plans.transactions import through
from keeperbook.session import materialize, run_concurrently


def build_leaderboard(rewards: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N keepers per date and class, with their prior-day rank even if beyond N."""
    entries = rewards.select(
        *REWARD_KEY,
        F.col(KEEPER_SECONDS).alias("credited_seconds"),
        "daily_keeper_reward",
    )
    ranked = rank_in_pool(entries, "credited_seconds", "keeper_rank")
    previous_day_ranks = ranked.select(
        F.date_add("reward_date", 1).alias("reward_date"),
        "keeper_address",
        "instruction_type",
        F.col("keeper_rank").alias("previous_rank"),
    )
    return (
        ranked.where(F.col("keeper_rank") <= top_n)
        .join(previous_day_ranks, list(REWARD_KEY), "left")
        .select(
            *POOL_KEY,
            "keeper_rank",
            "keeper_address",
            "credited_seconds",
            "daily_keeper_reward",
            "previous_rank",
        )
    )


def build_monthly_statements(rewards: DataFrame) -> DataFrame:
    """Roll up seconds and rewards by month, keeper and class, with subtotals and a grand total."""
    rollup_cols = ["reward_month", "keeper_address", "instruction_type"]
    level = F.element_at(
        F.lit(["class", "keeper", "month", "all"]), F.bit_count("rolled_up") + 1
    )
    measures = {
        "keepers": F.count_distinct("payee"),
        "reward_days": F.size(F.collect_set("reward_date")).cast("bigint"),
        "credited_seconds": F.sum(KEEPER_SECONDS),
        "reward": F.coalesce(F.sum("daily_keeper_reward"), F.lit(0.0)),
    }
    return (
        rewards.withColumns(
            {
                "reward_month": format_month(F.col("reward_date")),
                "payee": F.col("keeper_address"),
            }
        )
        .rollup(*rollup_cols)
        .agg(
            F.grouping_id().alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(level.alias("total_level"), *rollup_cols, *measures)
        .fillna("ALL", subset=rollup_cols)
    )


def compute_rolling_rewards(rewards: DataFrame) -> DataFrame:
    """Compute each keeper's reward per reward date, with rolling 7 and 30 calendar-day sums."""
    keeper_window = Window.partitionBy("keeper_address").orderBy("day")
    window_7d = keeper_window.rangeBetween(-6, 0)
    window_30d = keeper_window.rangeBetween(-29, 0)
    # A keeper has at most two rows per day, so the groupBy and windows share one shuffle by keeper.
    return (
        rewards.repartition("keeper_address")
        .groupBy("keeper_address", "reward_date")
        .agg(F.coalesce(F.sum("daily_keeper_reward"), F.lit(0.0)).alias("day_reward"))
        .withColumn("day", F.unix_date("reward_date"))
        .withColumns(
            {
                "reward_7d": F.sum("day_reward").over(window_7d),
                "reward_30d": F.sum("day_reward").over(window_30d),
                "reward_days_7d": F.count("*").over(window_7d),
            }
        )
        .drop("day")
    )


def _count_distinct_transactions(rows: DataFrame, output_col: str) -> DataFrame:
    return rows.groupBy("keeper_address").agg(
        F.count_distinct("transaction_id").alias(output_col)
    )


def compute_fee_efficiency(
    history: DataFrame, rates: DataFrame, as_of: date
) -> DataFrame:
    """Compare each keeper's rewards to its fees. Transactions with no credited time are wasted."""
    history = through(history, as_of)
    gaps, sent_counts = run_concurrently(
        history.sparkSession,
        lambda: materialize(
            first_row_gaps(history).drop("block_second", "block_height")
        ),
        lambda: materialize(_count_distinct_transactions(history, "transactions")),
    )
    totals = totals_as_of(reward_rows(credited_time(history, gaps), rates), as_of)
    credited_counts = _count_distinct_transactions(
        gaps.where(F.col("gap") > 0), "earning"
    )
    counts = sent_counts.join(credited_counts, "keeper_address", "left").selectExpr(
        *sent_counts.columns,
        "transactions - coalesce(earning, 0) AS wasted_transactions",
    )
    return counts.join(totals, "keeper_address", "left").select(
        *counts.columns,
        fees(F.col("transactions")).alias("total_sol_burn"),
        fees(F.col("wasted_transactions")).alias("wasted_sol_burn"),
        "total_keeper_reward",
        (F.col("total_keeper_reward") / F.col("transactions")).alias(
            "reward_per_transaction"
        ),
    )


def compute_balances_at_request(
    commands: DataFrame, rewards: DataFrame, cutoff: date
) -> DataFrame:
    """Return the wallet's total as of the previous day for each rewards command with an address.

    The as-of date is capped at ``cutoff``. Requests are deduplicated by wallet and date before the
    running totals are computed, so a frequently requested wallet does not cause skew.
    """
    join_keys = ["keeper_address", "as_of_date"]
    requests = commands.where(
        (F.col("command") == REWARDS_COMMAND) & F.col("keeper_address").isNotNull()
    ).withColumn("as_of_date", F.least(F.date_sub("sent_date", 1), F.lit(cutoff)))
    earnings = rewards.selectExpr(
        "keeper_address",
        "reward_date AS as_of_date",
        "reward_date",
        "daily_keeper_reward",
    )
    running_window = Window.partitionBy("keeper_address").orderBy("as_of_date")
    balances = (
        earnings.unionByName(
            requests.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .withColumns(
            {
                "last_reward_date": F.max("reward_date").over(running_window),
                "total_keeper_reward": F.sum("daily_keeper_reward").over(
                    running_window
                ),
            }
        )
        .where(F.col("reward_date").isNull())
    )
    return skew_join(requests, balances, join_keys).select(
        "message_id", *join_keys, "last_reward_date", "total_keeper_reward"
    )
