"""Publish daily rewards, totals and profiles.

Each job overwrites exactly the date partitions it computes, so reruns are idempotent. No job
replaces a current snapshot with an older one. Run dates default to yesterday in UTC.
"""

import logging
from collections.abc import Collection, Iterable, Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.config import TRACKED_PROGRAM
from keeperbook.functions.times import dates_between, is_in_dates, utc_yesterday
from keeperbook.jobs import progress
from keeperbook.jobs.carry import IncrementalClose, CheckpointValidator
from keeperbook.jobs.history import insert_missing_rows
from keeperbook.plans import transactions
from keeperbook.plans.gaps import dates_affected_by, day_ends
from keeperbook.plans.profiles import profiles_as_of, build_keeper_snapshots
from keeperbook.plans.rewards import (
    CLASS_SECONDS,
    KEEPER_SECONDS,
    REWARD_KEY,
    credited_time,
    reward_rows,
    rewards_for_dates,
)
from keeperbook.plans.totals import totals_as_of, totals_for_dates
from keeperbook.session import materialize, run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.sources.instructions import flatten_feed

log = logging.getLogger(__name__)


class RateProblem(NamedTuple):
    """A date that cannot be paid because its rate schedule row is missing or duplicated."""

    reward_date: date
    rate_rows: int

    def __str__(self) -> str:
        return f"{self.reward_date}: rate {'repeated' if self.rate_rows else 'missing'}"


class CloseResult(NamedTuple):
    """Problems found while closing ``dates``.

    ``uncovered`` dates were paid although their windows are not all loaded. ``stale_totals`` are
    later dates whose totals are inconsistent with the daily rewards until ``refresh_totals`` runs.
    """

    dates: list[date]
    unrated: list[RateProblem]
    uncovered: list[date]
    stale_totals: list[date]


class RateError(ValueError):
    """Raised in strict mode, before anything is written, if a date cannot be paid."""


def _count_rates_by_date(rates: DataFrame) -> dict[date, int]:
    """Return the number of rate schedule rows per date."""
    return dict(
        rates.dropna(subset="reward_date").groupBy("reward_date").count().collect()
    )


def _report_unrated(
    dates: Iterable[date], rate_counts: Mapping[date, int], strict: bool
) -> list[RateProblem]:
    problems = [
        RateProblem(day, rate_counts.get(day, 0))
        for day in dates
        if rate_counts.get(day) != 1
    ]
    if problems and strict:
        raise RateError("; ".join(map(str, problems)))
    for problem in problems:
        log.warning("No rewards are written for %s.", problem)
    return problems


def report_unrated(
    dates: Iterable[date], rates: DataFrame, strict: bool
) -> list[RateProblem]:
    """Log and return the dates without exactly one rate, or raise ``RateError`` if ``strict``."""
    return _report_unrated(dates, _count_rates_by_date(rates), strict)


def publish_daily_rewards(
    store: Store,
    history: DataFrame,
    rates: DataFrame,
    run_date: date | None = None,
    strict: bool = False,
) -> list[RateProblem]:
    """Allocate a date's reward pools to its keepers, or report a missing or duplicate rate."""
    run_date = run_date or utc_yesterday()
    problems = report_unrated([run_date], rates, strict)
    if not problems:
        store.daily_rewards.replace_dates(
            rewards_for_dates(history, rates, [run_date]), [run_date]
        )
    return problems


def backfill_daily_rewards(
    store: Store,
    history: DataFrame,
    rates: DataFrame,
    end_date: date = date.max,
    only: Collection[date] | None = None,
    strict: bool = False,
) -> list[RateProblem]:
    """Publish rewards for all dates through ``end_date``, or ``only`` those listed, in one pass.

    Dates with activity but without exactly one rate are reported first and skipped.
    """
    if only is not None:
        end_date = min(end_date, max(only, default=date.min))
    rate_counts, credited = run_concurrently(
        store.spark,
        lambda: _count_rates_by_date(rates),
        lambda: credited_time(transactions.through(history, end_date)),
    )
    if only is not None:
        credited = credited.where(is_in_dates("reward_date", only))
    active_dates = credited.agg(F.collect_set("reward_date")).first()[0]
    problems = _report_unrated(sorted(active_dates), rate_counts, strict)
    target_dates = rate_counts if only is None else only
    payable_dates = [
        day for day in target_dates if day <= end_date and rate_counts.get(day) == 1
    ]
    store.daily_rewards.replace_dates(reward_rows(credited, rates), payable_dates)
    return problems


def _publish_current_totals(store: Store, as_of: date) -> None:
    store.current_totals.publish(store.total_rewards.read([as_of]), as_of.isoformat())


def publish_totals(store: Store, as_of: date | None = None) -> None:
    """Sum published daily rewards through ``as_of`` and update the totals history and snapshot."""
    as_of = as_of or utc_yesterday()
    store.total_rewards.replace_dates(
        totals_as_of(store.daily_rewards.read(), as_of), [as_of]
    )
    _publish_current_totals(store, as_of)


def backfill_totals(
    store: Store, dates: Collection[date], rewards: DataFrame | None = None
) -> None:
    """Publish the totals as of each date in one pass and make the latest the current snapshot.

    ``rewards`` defaults to the published daily rewards.
    """
    if dates:
        rewards = store.daily_rewards.read() if rewards is None else rewards
        store.total_rewards.replace_dates(totals_for_dates(rewards, dates), dates)
        _publish_current_totals(store, max(dates))


def publish_profiles(
    store: Store,
    history: DataFrame,
    as_of: date | None = None,
    rates: DataFrame | None = None,
) -> None:
    """Replace the current keeper profiles.

    Uses the published daily rewards, or recomputes the rewards if ``rates`` is given.
    """
    as_of = as_of or utc_yesterday()
    if rates is None:
        profiles = profiles_as_of(history, store.daily_rewards.read(), as_of)
    else:
        profiles = build_keeper_snapshots(history, rates, as_of).profiles
    store.current_profiles.publish(profiles, as_of.isoformat())


def publish_current_snapshots(
    store: Store, history: DataFrame, rates: DataFrame, as_of: date | None = None
) -> None:
    """Rebuild both current snapshots directly from ``history``, for a serving-only store."""
    as_of = as_of or utc_yesterday()
    totals, profiles = build_keeper_snapshots(history, rates, as_of)
    run_concurrently(
        store.spark,
        lambda: store.current_totals.publish(totals, as_of.isoformat()),
        lambda: store.current_profiles.publish(profiles, as_of.isoformat()),
    )


def _find_stale_total_dates(store: Store, as_of: date) -> list[date]:
    """Return all later dates if the next totals differ from ``as_of`` totals plus rewards since."""
    if (store.current_totals.stamp() or "") <= as_of.isoformat():
        return []
    later_dates = get_total_dates_since(store, as_of + timedelta(days=1)) or [
        get_last_closed_date(store)
    ]
    new_rewards = store.daily_rewards.read(dates_between(as_of, later_dates[0])[1:])
    expected = (
        store.total_rewards.read([as_of])
        .drop("as_of_date")
        .union(new_rewards.select("keeper_address", "daily_keeper_reward"))
        .groupBy("keeper_address")
        .agg(
            F.sum("total_keeper_reward").alias("due"),
            F.lit(later_dates[0]).alias("due_date"),
        )
    )
    mismatches = expected.join(
        store.total_rewards.read(later_dates[:1]), "keeper_address", "full"
    ).where(
        "NOT due_date <=> as_of_date OR isnull(due) != isnull(total_keeper_reward)"
        " OR abs(due - total_keeper_reward) > 1e-9 * greatest(abs(due), 1)"
    )
    return [] if mismatches.isEmpty() else later_dates


def _publish_incremental_close(
    store: Store, history: DataFrame, incremental: IncrementalClose, dates: list[date]
) -> None:
    """Publish totals for ``dates``, then profiles for the last date, then commit its checkpoint."""
    backfill_totals(store, dates, incremental.earnings())
    store.current_profiles.publish(incremental.advance(), dates[-1].isoformat())
    CheckpointValidator(store, history).seal(dates[-1])


def close_dates(
    store: Store,
    history: DataFrame,
    rates: DataFrame,
    dates: Collection[date],
    also_total: Collection[date] = (),
    strict: bool = False,
) -> CloseResult:
    """Publish rewards for ``dates``, then totals for ``dates`` and ``also_total``, then profiles.

    Reads only the history since the last checkpointed close before these dates.
    """
    dates, total_dates = sorted(dates), sorted({*dates, *also_total})
    problems = report_unrated(dates, rates, strict)
    uncovered_dates = progress.find_uncovered_dates(store, dates)
    for day in uncovered_dates:
        log.warning("%s is closed although its windows do not wholly cover it.", day)

    incremental = IncrementalClose(store, history, total_dates[0], total_dates[-1])
    if payable_dates := set(dates) - {problem.reward_date for problem in problems}:
        rewards = rewards_for_dates(
            incremental.rows_on(payable_dates),
            rates,
            payable_dates,
            incremental.day_ends,
        )
        store.daily_rewards.replace_dates(rewards, payable_dates)
    _publish_incremental_close(store, history, incremental, total_dates)
    progress.record_paid_dates(store, dates)

    if stale_dates := _find_stale_total_dates(store, total_dates[-1]):
        log.warning(
            "The totals from %s to %s are stale; refresh them.",
            stale_dates[0],
            stale_dates[-1],
        )
    return CloseResult(dates, problems, uncovered_dates, stale_dates)


def close_day(
    store: Store,
    history: DataFrame,
    rates: DataFrame,
    run_date: date | None = None,
    strict: bool = False,
) -> CloseResult:
    """Run the nightly close: publish rewards, then update totals and profiles incrementally."""
    return close_dates(
        store, history, rates, [run_date or utc_yesterday()], strict=strict
    )


def get_total_dates_since(store: Store, start_date: date) -> list[date]:
    """Return the dates on or after ``start_date`` for which totals have been published."""
    published_dates = {*store.total_rewards.dates(), *progress.get_paid_dates(store)}
    return sorted(day for day in published_dates if day >= start_date)


def refresh_totals(store: Store, history: DataFrame, start_date: date) -> None:
    """Recompute totals from ``start_date`` onward, and both snapshots, from the daily rewards."""
    if dates := get_total_dates_since(store, start_date):
        _publish_incremental_close(
            store, history, IncrementalClose(store, history, dates[0], dates[-1]), dates
        )


def close_history(
    store: Store,
    history: DataFrame,
    rates: DataFrame,
    end_date: date | None = None,
    strict: bool = False,
) -> list[RateProblem]:
    """Close all dates through ``end_date`` in one pass per table, as if closed sequentially."""
    end_date = end_date or utc_yesterday()
    problems = backfill_daily_rewards(store, history, rates, end_date, strict=strict)
    active_dates = [
        *store.daily_rewards.dates(),
        *(problem.reward_date for problem in problems),
    ]
    dates = dates_between(min([*active_dates, end_date]), end_date)
    _publish_incremental_close(
        store, history, IncrementalClose(store, history, dates[0], end_date), dates
    )
    progress.record_paid_dates(store, dates)
    return problems


def reward_feed(
    store: Store, feed: DataFrame, rates: DataFrame, program: str = TRACKED_PROGRAM
) -> date | None:
    """Ingest the raw feed and publish totals. Return their date, or None if there is no activity.

    The latest date with activity is still open, so rewards are paid through the previous day.
    """
    insert_missing_rows(
        store, transactions.build_keeper_history(flatten_feed(feed), program)
    )
    dates = store.transactions.dates()
    if not dates:
        return None
    as_of = dates[-1] - timedelta(days=1)
    backfill_daily_rewards(store, store.transactions.read(), rates, as_of)
    publish_totals(store, as_of)
    return as_of


def get_last_closed_date(store: Store) -> date:
    """Return the as-of date of the current totals snapshot."""
    snapshot_date = store.current_totals.stamp()
    if not snapshot_date:
        raise LookupError(f"No totals have been published in {store.root}.")
    return date.fromisoformat(snapshot_date)


def _diff_rewards(published: DataFrame, revised: DataFrame) -> DataFrame:
    old, new = (
        rewards.select(
            *REWARD_KEY,
            F.col(KEEPER_SECONDS).alias(f"{side}_seconds"),
            F.col(CLASS_SECONDS).alias(f"{side}_total"),
            F.col("daily_keeper_reward").alias(f"{side}_reward"),
        )
        for side, rewards in (("old", published), ("new", revised))
    )
    change_kind = F.expr(
        "CASE WHEN old_seconds IS NULL THEN 'inserted' WHEN new_seconds IS NULL THEN 'deleted'"
        " ELSE 'updated' END AS change_kind"
    )
    return (
        new.join(old, list(REWARD_KEY), "full")
        .where("NOT (old_seconds <=> new_seconds AND old_total <=> new_total)")
        .select(
            *REWARD_KEY,
            change_kind,
            "old_seconds",
            "new_seconds",
            "old_reward",
            "new_reward",
        )
    )


def restate_rewards(
    store: Store,
    history: DataFrame,
    late_rows: DataFrame,
    rates: DataFrame,
    end_date: date | None = None,
) -> DataFrame:
    """Restate published rewards and totals for late-arriving rows and return the changed rows.

    ``history`` must already include ``late_rows``, and ``end_date`` defaults to
    ``get_last_closed_date``. Only potentially affected dates are recomputed, and only partitions
    that differ are overwritten. Changes are recorded in the store's ``restatements``. Restatements
    and totals are written first: a rerun compares against the daily rewards, so writing those last
    lets it complete an interrupted run.
    """
    end_date = end_date or get_last_closed_date(store)
    day_end_rows = materialize(day_ends(transactions.through(history, end_date)))
    affected_dates = dates_affected_by(late_rows, day_end_rows)
    revised = materialize(
        rewards_for_dates(history, rates, affected_dates, day_end_rows)
    )
    payable_dates = [
        day
        for day, count in _count_rates_by_date(rates).items()
        if count == 1 and day in affected_dates
    ]
    changes = materialize(
        _diff_rewards(store.daily_rewards.read(payable_dates), revised)
    )
    changed_dates = changes.agg(F.collect_set("reward_date")).first()[0]
    if changed_dates:
        store.restatements.append(
            changes.subtract(store.restatements.read(changed_dates))
        )
        is_changed = is_in_dates("reward_date", changed_dates)
        corrected = revised.where(is_changed)
        unchanged = store.daily_rewards.read().where(~is_changed)
        backfill_totals(
            store,
            dates_between(min(changed_dates), end_date),
            unchanged.unionByName(corrected),
        )
        store.daily_rewards.replace_dates(corrected, changed_dates)
    return changes
