"""Queries against the published tables and snapshots."""

import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.functions.times import utc_yesterday
from keeperbook.jobs.gaps import find_changed_dates
from keeperbook.plans import replies
from keeperbook.plans.profiles import TOTAL_COUNT_COLUMN
from keeperbook.sinks.store import Store
from keeperbook.streaming.retries import read_current_retries

log = logging.getLogger(__name__)

_WALLET_COLUMNS = (
    "total_keeper_reward",
    "first_keeper_day",
    "number_of_days_keeping",
    TOTAL_COUNT_COLUMN,
)


def look_up_wallet(store: Store, address: str) -> DataFrame:
    """Return exactly one row for an address, with nulls for values missing from the snapshots.

    Reads one file per snapshot.
    """
    totals = store.current_totals.find(address)
    profile = store.current_profiles.find(address)
    wallet_rows = totals.unionByName(profile, allowMissingColumns=True)
    return wallet_rows.agg(
        F.lit(address).alias("keeper_address"),
        F.lit(store.current_totals.stamp()).cast("date").alias("as_of_date"),
        (F.count(TOTAL_COUNT_COLUMN) > 0).alias("found"),
        *(F.max(column).alias(column) for column in _WALLET_COLUMNS),
    )


def answer_commands(store: Store, messages: DataFrame) -> DataFrame:
    """Return a reply to each ``$rewards`` and ``$stats`` command in the chat messages."""
    commands = replies.commands(messages).drop("sent_date")
    return replies.answer(
        commands, store.current_totals.read(), store.current_profiles.read()
    )


def build_statement(store: Store, dates: Collection[date]) -> DataFrame:
    """Return each keeper's current total and count, and ``new_reward`` for newly closed dates."""
    new_rewards = (
        store.daily_rewards.read(dates)
        .groupBy("keeper_address")
        .agg(F.sum("daily_keeper_reward").alias("new_reward"))
    )
    as_of = F.lit(store.current_profiles.stamp()).cast("date").alias("as_of_date")
    return (
        store.current_profiles.read()
        .join(new_rewards, "keeper_address", "left")
        .join(store.current_totals.read(), "keeper_address", "left")
        .select(
            as_of,
            "keeper_address",
            "new_reward",
            "total_keeper_reward",
            TOTAL_COUNT_COLUMN,
        )
    )


def build_closing_statement(store: Store, as_of: date) -> DataFrame:
    """Return each keeper's previous total, daily reward and new total for a newly closed date."""
    previous_totals = store.total_rewards.read([as_of - timedelta(days=1)]).select(
        "keeper_address", F.col("total_keeper_reward").alias("previous_total")
    )
    return (
        build_statement(store, [as_of])
        .join(previous_totals, "keeper_address", "left")
        .selectExpr(
            "as_of_date",
            "keeper_address",
            "previous_total",
            "new_reward AS day_reward",
            "total_keeper_reward",
            TOTAL_COUNT_COLUMN,
        )
    )


def run_sql(store: Store, statement: str, as_of: date | None = None) -> DataFrame:
    """Run Spark SQL on the store, binding ``:as_of_date`` to ``as_of`` (yesterday by default).

    Every table and snapshot is registered as a temporary view under its name in ``Store``.
    ``txn_time_lag`` is the gap table, which supports partition pruning on ``gap_date``, and
    ``retries`` has one row per failed instruction.
    """
    datasets = store.datasets()
    views = {
        **datasets,
        "txn_time_lag": datasets["gaps"],
        "retries": read_current_retries(store),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    if changed_dates := find_changed_dates(store):
        log.warning(
            "txn_time_lag is out of date from %s on; refresh the gaps.",
            min(changed_dates),
        )
    return store.spark.sql(statement, args={"as_of_date": as_of or utc_yesterday()})
