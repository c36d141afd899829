"""Reports on earnings, fairness, keeper behaviour and service quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keeperbook.analytics import (
    activity,
    earnings,
    estimates,
    fairness,
    feed,
    networks,
    service,
)
from keeperbook.plans.replies import commands
from keeperbook.plans.rewards import credited_time
from keeperbook.plans.transactions import through
from keeperbook.queries.common import (
    LAST_CLOSED_DAY,
    load_history,
    load_instructions,
    load_rates,
    load_rewards,
    load_totals,
)
from keeperbook.session import run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.sources.inputs import Inputs


def daily_leaderboard(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Return the top ten keepers per date and class, with their rank on the previous day."""
    return earnings.build_leaderboard(load_rewards(spark, data_dir, as_of))


def monthly_statement(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Build monthly statements per keeper and class, with subtotals."""
    return earnings.build_monthly_statements(load_rewards(spark, data_dir, as_of))


def rolling_rewards(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Compute each keeper's earnings over the trailing 7 and 30 days."""
    return earnings.compute_rolling_rewards(load_rewards(spark, data_dir, as_of))


def keeper_efficiency(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Compare each keeper's rewards with its fees and wasted transactions."""
    return earnings.compute_fee_efficiency(
        load_history(spark, data_dir), load_rates(spark, data_dir), as_of
    )


def balance_at_request(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Return each wallet's total reward at the time of each lookup request."""
    requests = commands(Inputs(spark, data_dir).chat_messages())
    return earnings.compute_balances_at_request(
        requests, load_rewards(spark, data_dir, as_of), as_of
    )


def reward_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each reward pool is among the top keepers."""
    return fairness.compute_concentration_metrics(
        credited_time(load_history(spark, data_dir))
    )


def capped_rewards(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Simulate rewards with each keeper capped at 5% of a pool."""
    credited_seconds = credited_time(through(load_history(spark, data_dir), as_of))
    return fairness.compute_capped_rewards(
        credited_seconds, load_rates(spark, data_dir)
    )


def gap_rule_comparison(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Compare each keeper's earnings under four definitions of "the previous transaction"."""
    history = through(load_history(spark, data_dir), as_of)
    return fairness.compare_gap_rules(history, load_rates(spark, data_dir))


def daily_keeper_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, returning and lapsed keepers per date."""
    return activity.compute_daily_lifecycle_counts(load_history(spark, data_dir))


def keeper_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keeper's streaks of consecutive active days."""
    return activity.compute_activity_streaks(load_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly keeper retention, with cohorts defined by first active week."""
    return activity.compute_weekly_retention(load_history(spark, data_dir))


def keeper_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and regularity of each keeper's transactions."""
    return activity.compute_interval_stats(load_history(spark, data_dir))


def instruction_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize instruction type combinations within a transaction and their credited seconds."""
    return activity.summarize_instruction_bundles(load_history(spark, data_dir))


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate keeper activity into ten-minute tumbling windows."""
    return service.compute_window_activity(load_history(spark, data_dir))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly volume spikes and drops per instruction type."""
    return service.detect_volume_anomalies(load_history(spark, data_dir))


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages per instruction type, and flag those that missing loads could explain."""
    return service.outages(
        load_history(spark, data_dir), Inputs(spark, data_dir).stored_objects()
    )


def freshness_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each day in which each type's latest call was under a minute old."""
    return service.compute_freshness(load_history(spark, data_dir))


def order_service_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price staleness and wait time for each order."""
    return service.compute_order_latencies(load_instructions(spark, data_dir))


def failed_transaction_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fees each wallet paid for failed keeper transactions."""
    return feed.compute_failure_costs(load_instructions(spark, data_dir))


def compute_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize compute unit usage per date and instruction type."""
    return feed.summarize_daily_compute_units(
        Inputs(spark, data_dir).chain_instructions()
    )


def wallet_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each wallet as a keeper, a trader or both."""
    return feed.classify_wallet_roles(load_instructions(spark, data_dir))


def approx_active_keepers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per date and type, and estimate distinct counts from the stored sketches."""
    table = Store.scratch(spark).activity_sketches
    table.replace(estimates.activity_sketches(load_history(spark, data_dir)))
    return estimates.estimate_active_counts(table.read())


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate gap quantiles per date and instruction type."""
    return service.compute_gap_quantiles(load_history(spark, data_dir))


def approx_heavy_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent fee payers (heavy hitters) in the feed for each date."""
    return estimates.find_frequent_payers(load_instructions(spark, data_dir))


def block_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each keeper's same-block races, wins and top competitor."""
    return networks.races(load_history(spark, data_dir))


def lockstep_wallet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of wallets that mostly transact in the same blocks."""
    return networks.find_correlated_pairs(load_history(spark, data_dir))


def wallet_fleets(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Find wallet clusters likely run by one operator, with each cluster's total rewards."""
    members, totals = run_concurrently(
        spark,
        lambda: networks.find_fleet_members(load_history(spark, data_dir)),
        lambda: load_totals(spark, data_dir, as_of),
    )
    return networks.with_fleet_totals(members, totals)


def handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keeper's centrality in the graph of handovers between keepers."""
    return networks.compute_handover_centrality(load_history(spark, data_dir))
