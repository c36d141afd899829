"""Payout audits: pool reconciliation, the impact of late-arriving data, and audit sampling."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.config import CONSUME_CLASS, OTHER_CLASS
from keeperbook.functions.times import DAY, MINUTE, epoch_second_to_date, get_day_starts
from keeperbook.plans import gaps, listing, rewards
from keeperbook.plans.rewards import KEEPER_SECONDS, POOL_KEY, REWARD_KEY
from keeperbook.plans.transactions import (
    TRANSACTION_COLUMNS,
    deduplicate_history,
    through,
)
from keeperbook.session import materialize, run_concurrently

# How long after midnight the nightly close reads the table.
CLOSE_DELAY_SECONDS = 30 * MINUTE


def reconcile_pools(history: DataFrame, rates: DataFrame, end_date: date) -> DataFrame:
    """Return the payout and status of both reward classes for every scheduled or active date."""
    pool_amount = F.col("daily_total_reward")
    # Small enough to broadcast: two rows per calendar date.
    pools = rewards.build_reward_pools(rates.where(F.col("reward_date") <= end_date))
    payouts = (
        rewards.time_shares(through(history, end_date))
        .join(F.broadcast(pools), list(POOL_KEY), "left")
        .groupBy(*POOL_KEY)
        .agg(
            F.struct(
                F.count("*").alias("keepers"),
                F.sum(KEEPER_SECONDS).alias("seconds"),
                F.sum(F.col("pct_of_time") * pool_amount).alias("paid_out"),
            ).alias("work")
        )
    )
    both_classes = payouts.withColumn(
        "listed", F.explode(F.lit([CONSUME_CLASS, OTHER_CLASS]))
    ).select(
        "reward_date",
        F.col("listed").alias("instruction_type"),
        F.when(F.col("listed") == F.col("instruction_type"), F.col("work")).alias(
            "work"
        ),
    )
    status = (
        F.when(F.col("rate_rows").isNull(), "no_rate")
        .when(F.col("rate_rows") > 1, "repeated_rate")
        .when(pool_amount.isNull(), "no_pool")
        .when(F.col("work").isNull(), "no_activity")
        .when(F.col("work.seconds") == 0, "zero_time")
        .otherwise("paid")
    )
    return (
        both_classes.unionByName(pools, allowMissingColumns=True)
        .groupBy(*POOL_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("work", "rate_rows", "daily_total_reward")
            )
        )
        .select(
            *POOL_KEY,
            status.alias("status"),
            pool_amount.alias("pool"),
            F.coalesce("work.keepers", F.lit(0)).alias("keepers"),
            F.coalesce("work.paid_out", F.lit(0.0)).alias("paid_out"),
        )
    )


def _get_opening_block_times(activity: DataFrame) -> DataFrame:
    """Return the latest prior ``block_second`` visible to the close, per type and date."""
    date_window = Window.partitionBy("instruction_type").orderBy("activity_date")
    visible_from = F.greatest(F.date_add("activity_date", 1), "first_close").alias(
        "seen_from"
    )
    return (
        activity.groupBy("instruction_type", "activity_date", visible_from)
        .agg(F.max("block_second").alias("last_second"))
        .selectExpr(
            "instruction_type",
            "stack(2, seen_from, last_second, activity_date, NULL) AS (activity_date, last_second)",
        )
        .withColumn("block_second", F.max("last_second").over(date_window))
        .drop("last_second")
        .distinct()
    )


def _build_final_and_nightly_entries(history: DataFrame, close_delay: int) -> DataFrame:
    """Build daily entries for the ``final`` history and the rows visible to each ``nightly`` close.

    Both reuse two materialized aggregates: keeper activity grouped by the first close it was
    visible to, and the first row per second, computed separately for on-time and late rows.
    """
    second = F.col("block_second")
    is_on_time = F.col("first_close") <= F.col("activity_date")
    flagged = history.withColumn(
        "first_close", epoch_second_to_date(F.unix_seconds("loaded_at") - close_delay)
    ).withColumn("is_on_time", is_on_time)
    by_close = flagged.groupBy(
        "activity_date", "keeper_address", "instruction_type", "first_close"
    )
    activity, first_rows = run_concurrently(
        history.sparkSession,
        lambda: materialize(by_close.agg(F.max(second).alias("block_second"))),
        lambda: materialize(
            gaps.first_rows_per_second(flagged, ["instruction_type", "is_on_time"])
        ),
    )
    daily_window = Window.partitionBy("instruction_type", "activity_date").orderBy(
        second
    )
    on_time_gaps = (
        first_rows.where("is_on_time")
        .withColumn("activity_date", epoch_second_to_date(second))
        .unionByName(_get_opening_block_times(activity), allowMissingColumns=True)
        .withColumn("gap", second - F.lag(second).over(daily_window))
        .where(F.col("keeper_address").isNotNull())
    )
    nightly = gaps.daily_entries(activity.where(is_on_time), on_time_gaps)
    final = gaps.daily_entries(activity, gaps.first_row_gaps(first_rows))
    return nightly.withColumn("run", F.lit("nightly")).union(
        final.select("*", F.lit("final"))
    )


def compute_nightly_drift(
    history: DataFrame,
    rates: DataFrame,
    end_date: date,
    close_delay: int = CLOSE_DELAY_SECONDS,
) -> DataFrame:
    """Compare each final reward with the reward computed from data available at its nightly close.

    All closes are replayed in a single pass. ``history`` must include ``loaded_at``.
    """
    entries = _build_final_and_nightly_entries(through(history, end_date), close_delay)
    credited_time = rewards.sum_credits(entries, ["run"])
    payouts = rewards.with_rewards(rewards.with_shares(credited_time, ["run"]), rates)
    return payouts.groupBy(*REWARD_KEY).agg(
        *(
            F.max(F.when(F.col("run") == run, F.col(column))).alias(f"{run}_{metric}")
            for metric, column in (
                ("seconds", KEEPER_SECONDS),
                ("reward", "daily_keeper_reward"),
            )
            for run in ("nightly", "final")
        )
    )


def windfalls(history: DataFrame, rates: DataFrame, objects: DataFrame) -> DataFrame:
    """Find rewards paid for time not covered by any stored file, which a backfill may reverse.

    The first keeper to run after a missing interval is credited with the entire interval.
    """
    first_rows = materialize(
        gaps.first_row_gaps(history).drop("block_height", "transaction_id")
    )
    start = F.col("block_second") - F.col("gap")
    end = F.col("block_second")
    missing_start = F.unix_seconds("hole_start")
    missing_end = F.unix_seconds("hole_end")
    midnight = F.col("midnight")
    overlap = F.least(end, missing_end, midnight + DAY) - F.greatest(
        start, missing_start, midnight
    )
    missing_day_starts = F.explode(get_day_starts(missing_start, missing_end))
    uncovered_gaps = (
        first_rows.withColumn("midnight", F.explode(get_day_starts(start, end)))
        .join(
            listing.holes(objects).withColumn("midnight", missing_day_starts),
            "midnight",
        )
        .where(overlap > 0)
        .withColumn("gap", overlap)
    )
    at_risk = rewards.sum_credits(uncovered_gaps).withColumnRenamed(
        KEEPER_SECONDS, "unloaded_seconds"
    )
    payouts = rewards.reward_rows(rewards.credited_time(history, first_rows), rates)
    return payouts.join(at_risk, list(REWARD_KEY)).selectExpr(
        *REWARD_KEY,
        f"{KEEPER_SECONDS} AS credited_seconds",
        "unloaded_seconds",
        "daily_keeper_reward",
        f"daily_keeper_reward * unloaded_seconds / {KEEPER_SECONDS} AS reward_at_risk",
    )


def stratified_sample(
    history: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per date and type, with sampling weights.

    Rows with the smallest seeded hash are selected, so the result is independent of row order,
    partitioning and duplicates. Each task keeps only its top ``sample_size`` rows per stratum
    before the shuffle.
    """
    stratum_columns = ["activity_date", "instruction_type"]
    deduplicated = deduplicate_history(history)
    sample_window = Window.partitionBy(*stratum_columns).orderBy(
        "lot", *TRANSACTION_COLUMNS
    )
    sampled = (
        deduplicated.withColumn("lot", F.xxhash64(F.lit(seed), *TRANSACTION_COLUMNS))
        .withColumn("turn", F.row_number().over(sample_window))
        .where(F.col("turn") <= sample_size)
    )
    stratum_sizes = deduplicated.groupBy(*stratum_columns).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    return sampled.join(stratum_sizes, stratum_columns).select(
        *TRANSACTION_COLUMNS,
        "activity_date",
        "stratum_rows",
        weight.alias("sample_weight"),
    )
