"""Keeper activity reports: lifecycle, streaks, retention, intervals and instruction bundling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.operators.grids import fill_with_zeros
from keeperbook.operators.percentiles import histogram_percentile
from keeperbook.operators.timeline import with_previous_second, with_run_start
from keeperbook.plans.gaps import first_row_gaps
from keeperbook.session import materialize


def compute_daily_lifecycle_counts(history: DataFrame) -> DataFrame:
    """Count new, continuing, returning and newly lapsed keepers for every calendar date."""
    with_day = history.withColumn("day", F.unix_date("activity_date").cast("bigint"))
    gap_days = F.col("day") - F.lag("day").over(
        Window.partitionBy("keeper_address").orderBy("day")
    )
    keeper_days = (
        with_day.select("day", "keeper_address")
        .distinct()
        .withColumn("pause", gap_days)
    )
    counts = (
        with_day.select("day", "transaction_id")
        .distinct()
        .unionByName(keeper_days, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.count("keeper_address").alias("active_keepers"),
            (F.count("keeper_address") - F.count("pause")).alias("new_keepers"),
            F.count_if(F.col("pause") == 1).alias("continuing_keepers"),
            F.count_if(F.col("pause") > 1).alias("returning_keepers"),
            F.count("transaction_id").alias("transactions"),
        )
    )
    daily_counts = fill_with_zeros(counts, "day")
    previous_day_counts = daily_counts.selectExpr(
        "day + 1 AS day", "active_keepers AS before"
    )
    return daily_counts.join(previous_day_counts, "day", "left").select(
        F.date_from_unix_date("day").alias("activity_date"),
        "active_keepers",
        "new_keepers",
        "continuing_keepers",
        "returning_keepers",
        (F.coalesce("before", F.lit(0)) - F.col("continuing_keepers")).alias(
            "lapsed_keepers"
        ),
        "transactions",
    )


def compute_activity_streaks(history: DataFrame) -> DataFrame:
    """Return each keeper's runs of consecutive active dates and the idle days before each run.

    A transaction recorded on several dates counts once per run, on the date that has no earlier
    occurrence in that run. This allows transactions to be pre-aggregated before runs are known.
    """
    day, run_start = F.col("day"), F.col("run_start")
    transaction_counts = (
        history.groupBy("transaction_id", "keeper_address")
        .agg(F.sort_array(F.collect_set(F.unix_date("activity_date"))).alias("days"))
        .select("keeper_address", "days", F.posexplode("days").alias("index", "day"))
        .groupBy(
            "keeper_address",
            day,
            F.get("days", F.col("index") - 1).alias("seen_before"),
        )
        .count()
    )
    is_first_in_run = F.coalesce(F.col("seen_before") < run_start, F.lit(True))
    previous_end = F.lag("run_end").over(
        Window.partitionBy("keeper_address").orderBy(run_start)
    )
    return (
        with_run_start(transaction_counts, ["keeper_address"], "day", day + 1)
        .groupBy("keeper_address", run_start)
        .agg(
            F.max(day).alias("run_end"),
            F.sum(F.when(is_first_in_run, F.col("count"))).alias("transactions"),
        )
        .select(
            "keeper_address",
            F.date_from_unix_date(run_start).alias("first_day"),
            F.date_from_unix_date("run_end").alias("last_day"),
            (F.col("run_end") - run_start + 1).cast("bigint").alias("streak_days"),
            "transactions",
            (run_start - previous_end - 1).cast("bigint").alias("idle_days_before"),
        )
    )


def compute_weekly_retention(history: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of keepers grouped by their first active week."""
    week_start = F.date_sub("activity_date", F.weekday("activity_date"))
    cohort = F.col("cohort_week")
    active_by_week = F.col("active_by_week")
    counts = materialize(
        history.select("keeper_address", week_start.alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("keeper_address"))
        )
        .groupBy(cohort, "week")
        .count()
    )
    last_week = counts.agg(F.max("week")).scalar()
    cohorts = (
        counts.groupBy(cohort)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "active_by_week"
            )
        )
        .withColumn("weeks", (F.datediff(last_week, cohort) / 7).cast("int"))
    )
    cohort_size = F.try_element_at(active_by_week, cohort)
    active_in_week = F.try_element_at(
        active_by_week, F.date_add(cohort, F.col("week_offset") * 7)
    )
    retained_count = F.coalesce(active_in_week, F.lit(0))
    return cohorts.withColumn(
        "week_offset", F.explode(F.sequence(F.lit(0), "weeks"))
    ).select(
        cohort,
        "week_offset",
        cohort_size.alias("cohort_size"),
        retained_count.alias("active_keepers"),
        (retained_count / cohort_size).alias("retention"),
    )


def compute_interval_stats(history: DataFrame) -> DataFrame:
    """Compute the median, p90 and mode of the intervals between each keeper's distinct block times.

    A keeper's distinct intervals sum to at most its lifetime, so its histogram has no more than a
    few thousand rows. Exact percentiles are computed from that histogram.
    """
    block_times = history.select("keeper_address", "block_second").distinct()
    interval = F.col("block_second") - F.col("previous.block_second")
    keeper_window = Window.partitionBy("keeper_address")
    return (
        with_previous_second(block_times, ["keeper_address"], "block_second")
        .where(F.col("previous").isNotNull())
        .groupBy("keeper_address", interval.alias("seconds"))
        .count()
        .withColumns(
            {
                "through": F.sum("count").over(keeper_window.orderBy("seconds")),
                "intervals": F.sum("count").over(keeper_window),
            }
        )
        .groupBy("keeper_address", "intervals")
        .agg(
            histogram_percentile("seconds", "through", "intervals", 50).alias(
                "median_interval"
            ),
            histogram_percentile("seconds", "through", "intervals", 90).alias(
                "p90_interval"
            ),
            F.min_by("seconds", F.struct(-F.col("count"), "seconds")).alias(
                "usual_interval"
            ),
            (F.max("count") / F.col("intervals")).alias("usual_share"),
        )
    )


def summarize_instruction_bundles(history: DataFrame) -> DataFrame:
    """Summarize usage and credited seconds per set of instruction types sent in one transaction."""
    transaction_key = ["transaction_id", "keeper_address"]
    credited = (
        first_row_gaps(history)
        .groupBy(*transaction_key)
        .agg(F.sum("gap").alias("seconds"))
    )
    total_seconds = F.coalesce(F.sum("seconds"), F.lit(0))
    return (
        history.groupBy(*transaction_key)
        .agg(
            F.array_join(F.sort_array(F.collect_set("instruction_type")), "+").alias(
                "bundle"
            )
        )
        .join(credited, transaction_key, "left")
        .groupBy("bundle")
        .agg(
            F.count("*").alias("transactions"),
            F.count_distinct("keeper_address").alias("keepers"),
            total_seconds.alias("credited_seconds"),
            (total_seconds / F.count("*")).alias("seconds_per_transaction"),
        )
    )
