"""Checkpointed state that keeps the cost of the nightly close independent of the history size.

Each close stores per-keeper aggregates, the last run of each instruction type and the transactions
already counted, then commits the checkpoint with a digest of their source files. The next close
resumes from the latest checkpoint whose digest still matches. Late-arriving or deleted rows and
restated rewards change those files, so the close automatically reprocesses as far back as needed.
"""

import hashlib
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.plans import gaps, tallies
from keeperbook.plans.profiles import transaction_types
from keeperbook.plans.transactions import HISTORY_COLUMNS, between, filter_by_dates
from keeperbook.session import materialize, run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.sources import files

# Limit the dates a close materializes so the materialized data does not grow with the history.
MAX_MATERIALIZED_DATES = 7


def _materialize_if_needed(rows: DataFrame, date_count: int) -> DataFrame:
    """Materialize rows that span only a few dates, unless the source is partitioned by date.

    Date partitions are cheap to reread. With any other layout, each use may scan the full history.
    """
    if (
        date_count <= MAX_MATERIALIZED_DATES
        and date.min in files.compute_partition_digests(rows, "activity_date")
    ):
        return materialize(rows.select(*HISTORY_COLUMNS))
    return rows


class CheckpointValidator:
    """Validates a date's checkpoint against the history files and rewards published through it.

    A history with no backing files cannot be verified and never has a valid checkpoint. If the
    history mixes file-backed rows with other rows, those other rows must not change.
    """

    def __init__(self, store: Store, history: DataFrame) -> None:
        self._tallies = store.tallies
        self._history = files.compute_partition_digests(history, "activity_date")
        self._rewards = files.compute_partition_digests(
            store.daily_rewards.read(), "reward_date"
        )

    def _name(self, as_of: date) -> str:
        partition_digests = sorted([*self._history.items(), *self._rewards.items()])
        hash_input = " ".join(
            digest for day, digest in partition_digests if day <= as_of
        )
        return f"sealed-{hashlib.sha256(hash_input.encode()).hexdigest()}"

    def holds(self, as_of: date) -> bool:
        """Check whether ``as_of`` has a committed checkpoint whose inputs are unchanged."""
        return bool(self._history) and self._tallies.is_marked(as_of, self._name(as_of))

    def seal(self, as_of: date) -> None:
        """Write the commit marker that records the close for ``as_of`` as complete."""
        self._tallies.mark(as_of, self._name(as_of))


class IncrementalClose:
    """Processes dates through ``as_of`` from the last valid checkpoint before ``first``, if any."""

    def __init__(
        self, store: Store, history: DataFrame, first: date, as_of: date
    ) -> None:
        self._store, self._as_of = store, as_of
        prior_dates = [day for day in reversed(store.tallies.dates()) if day < first]
        checkpoint_date = (
            next(filter(CheckpointValidator(store, history).holds, prior_dates), None)
            if prior_dates
            else None
        )
        self._base = [checkpoint_date] if checkpoint_date else []
        self._since = (
            checkpoint_date + timedelta(days=1) if checkpoint_date else date.min
        )
        date_count = (as_of - self._since).days + 1
        self.history = _materialize_if_needed(
            between(history, self._since, as_of), date_count
        )
        previous_runs = store.last_runs.read(self._base).drop("as_of_date")
        day_ends = gaps.day_ends(self.history, F.count("*").alias("rows"))
        self._days = materialize(
            day_ends.unionByName(previous_runs, allowMissingColumns=True)
        )
        self.day_ends = self._days.drop("rows")

    def _count_rows(self) -> int:
        return self._days.agg(F.sum("rows")).first()[0] or 0

    def _tallies(self) -> DataFrame:
        return self._store.tallies.read(self._base)

    def _rewards(self) -> DataFrame:
        table = self._store.daily_rewards
        return table.read(
            [day for day in table.dates() if self._since <= day <= self._as_of]
        )

    def rows_on(self, dates: Collection[date]) -> DataFrame:
        """Return this increment's history for ``dates``, materialized for reuse if needed."""
        return _materialize_if_needed(filter_by_dates(self.history, dates), len(dates))

    def earnings(self) -> DataFrame:
        """Return rewards published since the checkpoint, plus an opening balance row per keeper."""
        balances = self._tallies().where("number_of_days_keeping > 0")
        rewards = self._rewards().select(
            "keeper_address", "reward_date", "daily_keeper_reward"
        )
        return rewards.union(
            balances.select("keeper_address", "as_of_date", "total_keeper_reward")
        )

    def advance(self) -> DataFrame:
        """Write the state for the next close and return the keeper profiles.

        Rewards must be published before calling this method.
        """
        store, as_of = self._store, self._as_of
        since = str(self._since) if self._base else ""
        stamped_history = self.history.withColumn(
            "stamp", F.col("activity_date").cast("string")
        )
        stale_partitions = [
            part for part in store.counted.parts() if since <= part <= str(as_of)
        ]
        store.counted.size_for(self._count_rows)
        store.counted.record(stamped_history, stale_partitions, transaction_types)
        new_counts = tallies.count_new_transactions(
            store.counted.with_earlier(since, str(as_of))
        )
        merged = tallies.merge_tallies(
            self._tallies()
            .drop("as_of_date")
            .unionByName(new_counts, allowMissingColumns=True)
            .unionByName(
                tallies.aggregate_rewards(self._rewards()), allowMissingColumns=True
            )
        )
        last_runs = self.day_ends.groupBy("instruction_type").agg(
            *(F.max(name).alias(name) for name in ("activity_date", "block_second"))
        )
        partition_cols = {"as_of_date": F.lit(as_of)}
        run_concurrently(
            store.spark,
            lambda: store.tallies.replace_dates(
                merged.withColumns(partition_cols), [as_of]
            ),
            lambda: store.last_runs.replace_dates(
                last_runs.withColumns(partition_cols), [as_of]
            ),
        )
        return tallies.profiles_from_aggregates(store.tallies.read([as_of]))
