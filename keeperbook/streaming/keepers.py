"""Exact streaming transaction counts per keeper.

Duplicates can arrive at any time and with any block time, so exact counts require tracking every
transaction. They are tracked in a bucketed table, and the stream itself is stateless. Each batch
writes only the increments for its own keepers, as a delta keyed by batch ID to avoid double counting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keeperbook.plans.profiles import transaction_types
from keeperbook.plans.tallies import count_new_transactions
from keeperbook.plans.transactions import usable
from keeperbook.sinks.store import Store
from keeperbook.streaming import runner


def follow_keeper_counts(
    store: Store, transactions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each keeper's distinct transaction counts (total and by type), fees and last-seen time."""

    def update_counts(batch_df: DataFrame, batch_id: str) -> None:
        store.live_counted.record_batch(batch_df, batch_id, transaction_types)
        increments_df = count_new_transactions(
            store.live_counted.with_earlier(batch_id, batch_id)
        )
        last_seen = F.timestamp_seconds(F.max("block_second")).alias("last_seen")
        last_seen_df = batch_df.groupBy("keeper_address").agg(last_seen)
        store.keeper_counts.add(
            last_seen_df.join(increments_df, "keeper_address", "left").fillna(0),
            batch_id,
        )

    required_columns = (
        "keeper_address",
        "transaction_id",
        "instruction_type",
        "block_second",
    )
    return runner.start(
        store,
        "keeper_counts",
        usable(transactions).select(*required_columns),
        update_counts,
        every,
    )
