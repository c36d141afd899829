"""Streaming jobs for provisional intraday rewards and replies to chat commands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keeperbook.config import TRACKED_PROGRAM
from keeperbook.plans import replies
from keeperbook.plans.gaps import (
    dates_affected_by,
    day_ends,
    select_reward_relevant_rows,
)
from keeperbook.plans.rewards import rewards_for_dates
from keeperbook.plans.transactions import build_keeper_history
from keeperbook.session import run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.sources.instructions import flatten_feed
from keeperbook.streaming import runner


def follow_provisional_rewards(
    store: Store,
    feed: DataFrame,
    rates: DataFrame,
    every: str | None = None,
    program: str = TRACKED_PROGRAM,
) -> StreamingQuery:
    """After each batch, publish rewards for the affected dates as if those dates were closed.

    Only rows that determine rewards are stored, and duplicates do not affect the result. A late row
    triggers a recompute of its own date and its type's next active date. No other dates are read.
    """

    def recompute_rewards(batch_df: DataFrame, batch_id: str) -> None:
        day_ends_df = day_ends(
            store.day_ends.read().unionByName(batch_df, allowMissingColumns=True)
        )
        run_concurrently(
            store.spark,
            lambda: store.reward_basis.append(select_reward_relevant_rows(batch_df)),
            lambda: store.day_ends.publish(day_ends_df, batch_id),
        )
        day_ends_df = store.day_ends.read()
        affected_dates = dates_affected_by(batch_df, day_ends_df)
        rewards_df = rewards_for_dates(
            store.reward_basis.read(affected_dates), rates, affected_dates, day_ends_df
        )
        store.provisional_rewards.replace_dates(rewards_df, affected_dates)

    history_df = build_keeper_history(flatten_feed(feed), program)
    return runner.start(
        store, "provisional_rewards", history_df, recompute_rewards, every
    )


def follow_rewards_commands(
    store: Store, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write one reply per ``$rewards`` command to the outbox, using totals as of processing time.

    A redelivered message keeps its existing reply.
    """

    def write_replies(batch_df: DataFrame, batch_id: str) -> None:
        replies_df = replies.answer(batch_df.distinct(), store.current_totals.read())
        store.outbox.insert_new(replies_df, store.outbox.near(batch_df))

    commands_df = replies.parse_commands(messages).where(
        F.col("command") == replies.REWARDS_COMMAND
    )
    return runner.start(store, "rewards_commands", commands_df, write_replies, every)


def follow_stats_commands(
    store: Store, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Write one report per ``$stats`` command to its outbox, using profiles as of processing time.

    A redelivered message keeps its existing reply.
    """

    def write_replies(batch_df: DataFrame, batch_id: str) -> None:
        replies_df = replies.with_stats_replies(
            batch_df.distinct(), store.current_profiles.read()
        )
        store.stats_outbox.insert_new(replies_df, store.stats_outbox.near(batch_df))

    commands_df = replies.parse_commands(messages).where(
        F.col("command") == replies.STATS_COMMAND
    )
    return runner.start(store, "stats_commands", commands_df, write_replies, every)
