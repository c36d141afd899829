"""Queries for gaps, time shares, rewards, totals and profiles, and the lookups built on them."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeperbook.functions.times import to_utc_date, is_in_dates
from keeperbook.jobs import lookups, progress, upkeep
from keeperbook.jobs import rewards as jobs
from keeperbook.jobs.gaps import GAP_KEY, refresh_gaps
from keeperbook.plans import gaps, listing, profiles, replies, rewards, views
from keeperbook.plans.rewards import KEEPER_SECONDS
from keeperbook.plans.transactions import HISTORY_COLUMNS, through
from keeperbook.plans.windows import parse_delivery
from keeperbook.queries.common import (
    LAST_CLOSED_DAY,
    load_history,
    load_rates,
    load_rewards,
    bootstrap_store,
    load_totals,
)
from keeperbook.session import run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.sources.inputs import Inputs

BUSIEST_WALLET = "KeepR7uXw3nYb5QmZt8cVd2FgHs4JpLa6Ne9TyCo1Bxk"

RATE_CORRECTIONS = (
    upkeep.Correction(date(2022, 5, 11), 46_000.0, 20_000.0),
    upkeep.Correction(date(2022, 5, 17), 49_000.0, 19_500.0),
    upkeep.Correction(date(2022, 5, 26), 48_500.0, 19_000.0),
)


def _store_with_rewards(spark: SparkSession, data_dir: str, last: date) -> Store:
    """Create a scratch store populated with daily rewards through ``last``."""
    store = Store.scratch(spark)
    jobs.backfill_daily_rewards(
        store, load_history(spark, data_dir), load_rates(spark, data_dir), last
    )
    return store


def _store_with_snapshots(spark: SparkSession, data_dir: str, as_of: date) -> Store:
    """Create a scratch store populated with the totals and profile snapshots for ``as_of``."""
    store = Store.scratch(spark)
    jobs.publish_current_snapshots(
        store, load_history(spark, data_dir), load_rates(spark, data_dir), as_of
    )
    return store


def _add_with_gaps(store: Store, rows: DataFrame) -> DataFrame:
    """Insert new transactions, refresh the gap table and return the changed gaps."""
    store.transactions.insert_new(rows)
    return refresh_gaps(store)


def txn_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keeper transaction with the seconds since the previous one of the same type."""
    return gaps.compute_time_lags(load_history(spark, data_dir))


def gap_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap table from the history, refresh it with fetched rows and label the changes."""
    store = Store.scratch(spark)
    delivery, _ = run_concurrently(
        spark,
        lambda: parse_delivery(Inputs(spark, data_dir).api_responses()),
        lambda: _add_with_gaps(store, load_history(spark, data_dir)),
    )
    changes = _add_with_gaps(store, delivery.rows)
    gap_table = store.gaps.read()
    affected_dates = changes.agg(
        F.collect_set(to_utc_date(F.col("date_time")))
    ).first()[0]
    is_affected = is_in_dates("gap_date", affected_dates)
    labeled_gaps = gap_table.where(is_affected).join(changes, list(GAP_KEY), "left")
    all_gaps = gap_table.where(~is_affected).unionByName(
        labeled_gaps, allowMissingColumns=True
    )
    return all_gaps.fillna({"change_kind": "unchanged"})


def time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keeper's credited seconds and time share per date and reward class."""
    return rewards.time_shares(load_history(spark, data_dir))


def daily_rewards(
    spark: SparkSession, data_dir: str, run_date: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Publish and return the rewards for ``run_date``."""
    store = Store.scratch(spark)
    history = load_history(spark, data_dir)
    rates = load_rates(spark, data_dir)
    jobs.publish_daily_rewards(store, history, rates, run_date)
    return store.daily_rewards.read([run_date])


def daily_rewards_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the rewards for every closed date."""
    store = Store.scratch(spark)
    history = load_history(spark, data_dir)
    rates = load_rates(spark, data_dir)
    closed_dates = listing.closed_dates(Inputs(spark, data_dir).stored_objects())
    jobs.backfill_daily_rewards(store, history, rates, only=closed_dates)
    return store.daily_rewards.read()


def total_rewards_as_of(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Publish the daily rewards and then their totals, and return the current snapshot."""
    store = _store_with_rewards(spark, data_dir, as_of)
    jobs.publish_totals(store, as_of)
    return store.current_totals.read()


def total_rewards_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the cumulative totals as of every closed date."""
    store = Store.scratch(spark)
    closed_dates = listing.closed_dates(Inputs(spark, data_dir).stored_objects())
    rewards_df = load_rewards(spark, data_dir, max(closed_dates, default=date.min))
    jobs.backfill_totals(
        store, closed_dates, rewards_df.where(is_in_dates("reward_date", closed_dates))
    )
    return store.total_rewards.read()


def keeper_stats(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Publish the keeper profiles and return the current snapshot."""
    store = Store.scratch(spark)
    jobs.publish_profiles(
        store, load_history(spark, data_dir), as_of, load_rates(spark, data_dir)
    )
    return store.current_profiles.read()


def close_day(
    spark: SparkSession, data_dir: str, run_date: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Publish the prior days, close ``run_date`` and return each keeper's closing statement."""
    previous_date = run_date - timedelta(days=1)
    store = _store_with_rewards(spark, data_dir, previous_date)
    history = load_history(spark, data_dir)
    rates = load_rates(spark, data_dir)
    jobs.close_dates(store, history, rates, [], also_total=[previous_date])
    jobs.close_day(store, history, rates, run_date)
    return lookups.build_closing_statement(store, run_date)


def _publish_closed_date_rewards(store: Store, data_dir: str) -> list[date]:
    """Publish rewards for the closed dates in the object listing and return those dates."""
    inputs = Inputs(store.spark, data_dir)
    history = load_history(store.spark, data_dir)
    closed_dates = listing.closed_dates(inputs.stored_objects())
    jobs.backfill_daily_rewards(
        store, history, inputs.reward_rates(), only=closed_dates
    )
    progress.record_paid_dates(store, closed_dates)
    return closed_dates


def catch_up_and_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog, close the newly completed dates and return each keeper's statement."""
    store = bootstrap_store(spark, data_dir)
    inputs = Inputs(spark, data_dir)
    _publish_closed_date_rewards(store, data_dir)
    close_result = upkeep.catch_up_and_close(
        store, inputs.api_responses(), inputs.reward_rates()
    )
    return lookups.build_statement(store, close_result.dates)


def rate_correction(
    spark: SparkSession,
    data_dir: str,
    corrections: Sequence[upkeep.Correction] = RATE_CORRECTIONS,
) -> DataFrame:
    """Publish rewards and totals, apply rate corrections and compare old and restated totals."""
    store = Store.scratch(spark)
    jobs.backfill_totals(store, _publish_closed_date_rewards(store, data_dir))
    return upkeep.correct_rates(store, load_history(spark, data_dir), corrections)


def rewards_from_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rewards for the raw feed's closed dates and return each keeper's total."""
    store = Store.scratch(spark)
    inputs = Inputs(spark, data_dir)
    jobs.reward_feed(store, inputs.chain_instructions(), inputs.reward_rates())
    keeper_activity = (
        store.daily_rewards.read()
        .groupBy("keeper_address")
        .agg(
            F.count_distinct("reward_date").alias("reward_days"),
            F.sum(KEEPER_SECONDS).alias("credited_seconds"),
        )
    )
    totals = store.current_totals.read().join(keeper_activity, "keeper_address")
    return totals.select("as_of_date", *keeper_activity.columns, "total_keeper_reward")


def rewards_restatement(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Publish rewards, restate them with the refetched rows and return the changes."""
    store, delivery = run_concurrently(
        spark,
        lambda: _store_with_rewards(spark, data_dir, as_of),
        lambda: parse_delivery(Inputs(spark, data_dir).api_responses()),
    )
    refetched = delivery.rows.select(*HISTORY_COLUMNS)
    merged_history = (
        load_history(spark, data_dir).select(*HISTORY_COLUMNS).union(refetched)
    )
    return jobs.restate_rewards(
        store, merged_history, refetched, load_rates(spark, data_dir), as_of
    )


def token_payouts(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Allocate daily rewards in integer token units that sum exactly to each pool."""
    return rewards.allocate_integer_payouts(load_rewards(spark, data_dir, as_of))


def rewards_message(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Format the rewards message for every wallet with a reward total."""
    return replies.format_rewards_messages(load_totals(spark, data_dir, as_of))


def stats_report(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Format the statistics report for every wallet with a profile."""
    snapshots = profiles.build_keeper_snapshots(
        load_history(spark, data_dir), load_rates(spark, data_dir), as_of
    )
    return replies.format_stats_reports(snapshots.profiles)


def wallet_lookup_batch(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Publish the totals and profile snapshots and use them to answer every chat command."""
    store = _store_with_snapshots(spark, data_dir, as_of)
    return lookups.answer_commands(store, Inputs(spark, data_dir).chat_messages())


def wallet_lookup(
    spark: SparkSession,
    data_dir: str,
    address: str = BUSIEST_WALLET,
    as_of: date = LAST_CLOSED_DAY,
) -> DataFrame:
    """Publish the totals and profile snapshots and look up one wallet address."""
    return lookups.look_up_wallet(
        _store_with_snapshots(spark, data_dir, as_of), address
    )


def sql_views(
    spark: SparkSession, data_dir: str, as_of: date = date(2022, 5, 31)
) -> DataFrame:
    """Publish date-partitioned gaps and rewards and summarise each keeper in parameterised SQL."""
    store = Store.scratch(spark)
    history = load_history(spark, data_dir)
    run_concurrently(
        spark,
        lambda: _add_with_gaps(store, history),
        lambda: jobs.backfill_daily_rewards(
            store, history, load_rates(spark, data_dir)
        ),
    )
    return lookups.run_sql(store, views.KEEPER_SUMMARY_SQL, as_of)


def keepers_by_transactions(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Rank all keepers by confirmed transaction count."""
    return profiles.rank_by_transactions(through(load_history(spark, data_dir), as_of))


def keepers_by_reward(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Rank all rewarded keepers by mean daily ConsumeEvents reward."""
    return profiles.rank_by_reward(load_rewards(spark, data_dir, as_of))
