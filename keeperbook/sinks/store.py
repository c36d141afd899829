"""Storage layout for all job outputs."""

from pyspark.sql import DataFrame, SparkSession

from keeperbook.plans.tallies import TRANSACTION_KEY, merge_tallies
from keeperbook.plans.transactions import TRANSACTION_COLUMNS
from keeperbook.plans.windows import WINDOW_COLUMNS
from keeperbook.session import configure, new_shared_path
from keeperbook.sinks import schemas
from keeperbook.sinks.ledgers import KeyLedger
from keeperbook.sinks.snapshots import IncrementalSnapshot, Snapshot
from keeperbook.sinks.tables import DatePartitionedTable
from keeperbook.sources.schemas import REWARD_RATES, STORED_OBJECTS


class Store:
    """The tables and snapshots under one root directory. Each is created on first write."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = root.rstrip("/")

        # Ingestion.
        self.raw_windows = self._table(
            "raw_windows",
            schemas.RAW_WINDOWS,
            "window_date",
            part_column="window_id",
            key=(*WINDOW_COLUMNS, *TRANSACTION_COLUMNS),
        )
        self.transactions = self._table(
            "transactions",
            schemas.TRANSACTIONS,
            "activity_date",
            sort_column="block_second",
            key=TRANSACTION_COLUMNS,
            optional=["from_window"],
        )
        self.confirmed_rows = self._table(
            "confirmed_rows", schemas.HISTORY, "activity_date", key=TRANSACTION_COLUMNS
        )
        self.daily_transactions = self._table(
            "daily_transactions", schemas.DAILY_TRANSACTIONS, "window_date"
        )
        self.requests = self._table(
            "requests",
            schemas.REQUESTS,
            "window_date",
            key=(*WINDOW_COLUMNS, "request_id", "accepted"),
        )
        self.rejected_responses = self._table(
            "rejected_responses",
            schemas.REJECTED_RESPONSES,
            "window_date",
            key=("response_id",),
        )
        self.quarantined_transactions = self._snapshot(
            "quarantined_transactions", schemas.QUARANTINED_TRANSACTIONS, "source_file"
        )
        self.manifest = self._snapshot("manifest", schemas.MANIFEST, *WINDOW_COLUMNS)
        self.held_windows = self._snapshot(
            "held_windows", schemas.HELD_WINDOWS, "window_start"
        )
        self.listing = self._snapshot("listing", STORED_OBJECTS, "object_name")

        # Rewards.
        self.gaps = self._table(
            "gaps", schemas.GAPS, "gap_date", sort_column="date_time"
        )
        self.gap_sources = self._snapshot(
            "gap_sources", schemas.GAP_SOURCES, "activity_date"
        )
        self.daily_rewards = self._table(
            "daily_rewards", schemas.DAILY_REWARDS, "reward_date", month_column="month"
        )
        self.total_rewards = self._table(
            "total_rewards", schemas.TOTAL_REWARDS, "as_of_date", month_column="month"
        )
        self.current_totals = self._snapshot(
            "current_totals", schemas.TOTAL_REWARDS, "keeper_address", indexed=True
        )
        self.current_profiles = self._snapshot(
            "current_profiles", schemas.PROFILES, "keeper_address", indexed=True
        )
        self.activity_sketches = self._table(
            "activity_sketches", schemas.ACTIVITY_SKETCHES, "activity_date"
        )
        self.closed_dates = self._snapshot(
            "closed_dates", schemas.CLOSED_DATES, "reward_date"
        )
        self.rate_corrections = self._snapshot(
            "rate_corrections", REWARD_RATES, "reward_date"
        )
        self.restatements = self._table(
            "restatements", schemas.RESTATEMENTS, "reward_date"
        )
        self.uncounted_transfers = self._snapshot(
            "uncounted_transfers", schemas.UNCOUNTED_TRANSFERS, "transfer_id"
        )

        # State carried forward between daily closes.
        self.tallies = self._table("carried/tallies", schemas.TALLIES, "as_of_date")
        self.last_runs = self._table(
            "carried/last_runs", f"{schemas.DAY_ENDS}, as_of_date date", "as_of_date"
        )
        self.counted = self._ledger("carried/counted", schemas.SEEN_TRANSACTIONS)

        # Streaming.
        self.reward_basis = self._table(
            "live/reward_basis", schemas.HISTORY, "activity_date"
        )
        self.day_ends = self._snapshot(
            "live/day_ends", schemas.DAY_ENDS, "instruction_type", "activity_date"
        )
        self.provisional_rewards = self._table(
            "live/provisional_rewards", schemas.DAILY_REWARDS, "reward_date"
        )
        self.attempts = self._table(
            "live/attempts",
            schemas.ATTEMPTS,
            "activity_date",
            sort_column="minute",
            key=(*TRANSACTION_KEY, "instruction_type", "block_second", "success"),
        )
        self.retry_log = self._table("live/retry_log", schemas.RETRIES, "activity_date")
        self.outbox = self._table(
            "live/outbox",
            schemas.OUTBOX,
            "sent_date",
            sort_column="message_id",
            key=["message_id"],
        )
        self.stats_outbox = self._table(
            "live/stats_outbox",
            schemas.STATS_OUTBOX,
            "sent_date",
            sort_column="message_id",
            key=["message_id"],
        )
        self.live_counted = self._ledger("live/counted", schemas.SEEN_TRANSACTIONS)
        self.keeper_counts = IncrementalSnapshot(
            self._snapshot("live/keeper_counts", schemas.LIVE_COUNTS, "keeper_address"),
            merge_tallies,
        )
        self.window_counts = self._snapshot(
            "live/window_counts",
            schemas.WINDOW_COUNTS,
            "window_start",
            "instruction_type",
        )
        self.stall_alerts = self._snapshot(
            "live/stall_alerts",
            schemas.STALL_ALERTS,
            "instruction_type",
            "silent_since",
        )
        self.sessions = self._table("live/sessions", schemas.SESSIONS, "end_date")
        self.session_rows = self._ledger("live/session_rows", schemas.SEEN_ROWS)
        self.spread_transactions = IncrementalSnapshot(
            self._snapshot(
                "live/spread_transactions", schemas.SPREAD_TRANSACTIONS, "slot"
            ),
            lambda df: df.distinct(),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared directory for an isolated run."""
        return cls(spark, new_shared_path(spark, "store"))

    def datasets(self) -> dict[str, DataFrame]:
        """Return a DataFrame for each table and snapshot, keyed by name."""
        dataset_types = DatePartitionedTable | Snapshot | IncrementalSnapshot
        return {
            name: attr.read()
            for name, attr in vars(self).items()
            if isinstance(attr, dataset_types)
        }

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{name}"

    def _table(
        self, name: str, schema: str, date_column: str, **options
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/{name}", schema, date_column, **options
        )

    def _snapshot(
        self, name: str, schema: str, *key: str, indexed: bool = False
    ) -> Snapshot:
        return Snapshot(self.spark, f"{self.root}/{name}", schema, key, indexed)

    def _ledger(self, name: str, schema: str) -> KeyLedger:
        return KeyLedger(self.spark, f"{self.root}/{name}", schema, TRANSACTION_KEY)
