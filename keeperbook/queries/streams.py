"""Queries that run each streaming job by replaying a full table as micro-batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeperbook.jobs.rewards import publish_profiles
from keeperbook.plans.transactions import TRANSACTION_COLUMNS
from keeperbook.queries.common import (
    LAST_CLOSED_DAY,
    load_history,
    load_rates,
    load_totals,
)
from keeperbook.session import run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.sources.inputs import Inputs
from keeperbook.streaming import ingest, keepers, monitoring, retries, rewards, sessions
from keeperbook.streaming.landing import replay_as_stream


def _replay_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(Inputs(spark, data_dir).chain_instructions(), "received_at")


def _replay_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(Inputs(spark, data_dir).keeper_transactions(), "loaded_at")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all API responses as a stream and return the transaction table."""
    store = Store.scratch(spark)
    responses = replay_as_stream(Inputs(spark, data_dir).api_responses(), "fetched_at")
    ingest.follow_responses(store, responses).awaitTermination()
    return store.transactions.read().select(*TRANSACTION_COLUMNS)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the instruction feed and return the deduplicated keeper transactions."""
    store = Store.scratch(spark)
    ingest.follow_feed(store, _replay_instructions(spark, data_dir)).awaitTermination()
    return store.transactions.read().select(
        "block_height",
        F.timestamp_seconds("block_second").alias("date_time"),
        "keeper_address",
        "instruction_type",
        "transaction_id",
    )


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, failed and late keeper instructions per ten-minute window."""
    store = Store.scratch(spark)
    monitoring.follow_window_counts(
        store, _replay_instructions(spark, data_dir)
    ).awaitTermination()
    return store.window_counts.read()


def stream_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for instruction types with no success for ten minutes."""
    store = Store.scratch(spark)
    monitoring.follow_stalls(
        store, _replay_instructions(spark, data_dir)
    ).awaitTermination()
    return store.stall_alerts.read()


def stream_failed_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed keeper instruction to its retry, if any."""
    store = Store.scratch(spark)
    retries.follow_retries(
        store, _replay_instructions(spark, data_dir)
    ).awaitTermination()
    return retries.read_current_retries(store)


def stream_provisional_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional rewards for every date in the feed, including the open date."""
    store = Store.scratch(spark)
    feed = _replay_instructions(spark, data_dir)
    rates = load_rates(spark, data_dir)
    rewards.follow_provisional_rewards(store, feed, rates).awaitTermination()
    return store.provisional_rewards.read()


def stream_wallet_replies(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Answer streamed chat messages from the published totals and return the outbox."""
    store = Store.scratch(spark)
    messages, _ = run_concurrently(
        spark,
        lambda: replay_as_stream(Inputs(spark, data_dir).chat_messages(), "sent_at"),
        lambda: store.current_totals.publish(
            load_totals(spark, data_dir, as_of), as_of.isoformat()
        ),
    )
    rewards.follow_rewards_commands(store, messages).awaitTermination()
    return store.outbox.read().drop("sent_date")


def stream_stats_replies(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Answer streamed ``$stats`` commands from the published profiles and return the outbox."""
    store = Store.scratch(spark)
    history = load_history(spark, data_dir)
    messages, _ = run_concurrently(
        spark,
        lambda: replay_as_stream(Inputs(spark, data_dir).chat_messages(), "sent_at"),
        lambda: publish_profiles(store, history, as_of, load_rates(spark, data_dir)),
    )
    rewards.follow_stats_commands(store, messages).awaitTermination()
    return store.stats_outbox.read().drop("sent_date")


def stream_keeper_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact transaction counts and fees per keeper."""
    store = Store.scratch(spark)
    keepers.follow_keeper_counts(
        store, _replay_transactions(spark, data_dir)
    ).awaitTermination()
    return store.keeper_counts.read()


def stream_keeper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each keeper's transactions and return the sessions."""
    store = Store.scratch(spark)
    sessions.follow_sessions(
        store, _replay_transactions(spark, data_dir)
    ).awaitTermination()
    return store.sessions.read().drop("slot_transactions", "end_date")
