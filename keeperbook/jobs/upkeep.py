"""Maintenance jobs that use the store's current state to determine what to publish."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.config import TRACKED_PROGRAM
from keeperbook.jobs import ingest, progress, rewards
from keeperbook.jobs.carry import CheckpointValidator
from keeperbook.plans import listing
from keeperbook.session import materialize
from keeperbook.sinks.store import Store
from keeperbook.sources.api import Fetcher
from keeperbook.sources.schemas import REWARD_RATES


class Correction(NamedTuple):
    """Corrected amounts for a date's two reward pools."""

    reward_date: date
    consume_events_reward: float | None
    other_events_reward: float | None


def catch_up_and_close(
    store: Store,
    source: DataFrame | Fetcher,
    rates: DataFrame,
    start: datetime | None = None,
    program: str = TRACKED_PROGRAM,
    strict: bool = False,
) -> rewards.CloseResult:
    """Ingest the backlog and close all open ingested dates, excluding the latest ingested date.

    A date counts as closed only once its rewards, totals and profiles are published, so the next
    run completes an interrupted one. Nothing is published if the store is already up to date.
    """
    ingest.catch_up(store, store.listing.read(), source, start, program)
    complete_dates = listing.closed_dates(progress.list_loaded_objects(store))
    unpaid_dates = sorted(set(complete_dates) - progress.get_paid_dates(store))
    history = store.transactions.read()
    if not complete_dates or (
        not unpaid_dates
        and CheckpointValidator(store, history).holds(complete_dates[-1])
    ):
        return rewards.CloseResult([], [], [], [])
    affected_dates = [
        day
        for day in complete_dates
        if day >= min(unpaid_dates, default=complete_dates[-1])
    ]
    return rewards.close_dates(
        store, history, rates, unpaid_dates, affected_dates, strict
    )


def apply_rate_corrections(store: Store, rates: DataFrame) -> DataFrame:
    """Return the rate schedule with all rows for each corrected date replaced by its correction."""
    corrections = store.rate_corrections.read()
    return rates.join(corrections, "reward_date", "left_anti").unionByName(corrections)


def correct_rates(
    store: Store, history: DataFrame, corrections: Sequence[Correction]
) -> DataFrame:
    """Recompute closed dates at corrected rates, then rebuild all later totals and both snapshots.

    All corrections, including those for open dates, are upserted for ``apply_rate_corrections``.
    If a date has several corrections, the last one is used. Returns each total from the earliest
    corrected date onward, with its value before this run and an ``is_new`` flag.
    """
    corrections_by_date = {
        day: (day, *(None if pool is None else float(pool) for pool in pools))
        for day, *pools in corrections
    }
    store.rate_corrections.upsert(
        store.spark.createDataFrame(list(corrections_by_date.values()), REWARD_RATES)
    )
    affected_dates = rewards.get_total_dates_since(
        store, min(corrections_by_date, default=date.max)
    )
    join_keys = ["as_of_date", "keeper_address"]
    old_totals = store.total_rewards.read(affected_dates).select(
        *join_keys, F.struct("total_keeper_reward").alias("old")
    )
    old_totals = materialize(old_totals)
    if closed_dates := set(corrections_by_date) & set(affected_dates):
        rewards.close_dates(
            store, history, store.rate_corrections.read(), closed_dates, affected_dates
        )
    return (
        store.total_rewards.read(affected_dates)
        .join(old_totals, join_keys, "left")
        .selectExpr(
            *join_keys,
            "old.total_keeper_reward AS old_total",
            "total_keeper_reward AS new_total",
            "old IS NULL AS is_new",
        )
    )
