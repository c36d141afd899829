"""Incremental sessionization of keeper activity by inactivity gap.

Time is divided into slots as long as the gap, so a keeper's rows in one slot share a session. Each
batch is deduplicated against a bucketed table of previously seen rows, then reduced to one partial
aggregate per keeper and slot. An aggregate can open a session, extend one or merge two. Sessions are
never recomputed from their rows, even if they span months, and the stream itself is stateless.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keeperbook.functions.times import epoch_second_to_date, utc_time
from keeperbook.operators.timeline import with_run_start
from keeperbook.plans.tallies import TRANSACTION_KEY
from keeperbook.plans.transactions import usable
from keeperbook.session import materialize, run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.streaming import runner

SESSION_GAP_SECONDS = 1_800

_ROW_COLUMNS = (*TRANSACTION_KEY, "block_second", "block_height", "instruction_type")


def _slot(time_column: str, pause: int) -> Column:
    return F.floor(F.col(time_column) / pause)


def _aggregate_transaction_slots(entries_df: DataFrame, pause: int) -> DataFrame:
    """Aggregate new rows per transaction and slot, flagging pairs that had no earlier rows."""
    new_block_second = F.when(F.col("is_new"), F.col("block_second"))
    return (
        entries_df.groupBy("key_hash", *_ROW_COLUMNS)
        .agg(F.bool_and("is_new").alias("is_new"))
        .groupBy(
            "key_hash", *TRANSACTION_KEY, _slot("block_second", pause).alias("slot")
        )
        .agg(
            F.min(new_block_second).alias("first"),
            F.max(new_block_second).alias("last"),
            F.count(new_block_second).alias("row_count"),
            F.bool_and("is_new").alias("is_new"),
        )
    )


def _aggregate_keeper_slots(transaction_slots_df: DataFrame) -> DataFrame:
    """Aggregate a batch's new rows per keeper and slot."""
    return (
        transaction_slots_df.where("row_count > 0")
        .groupBy("keeper_address", "slot")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            F.count_if("is_new").alias("slot_transactions"),
        )
    )


def _find_multi_slot_transactions(transaction_slots_df: DataFrame) -> DataFrame:
    """Return the slots of the rare transactions that span more than one slot."""
    slot_count = F.count("*").over(Window.partitionBy("key_hash", *TRANSACTION_KEY))
    return transaction_slots_df.withColumn("slots", slot_count).where("slots > 1")


def _read_adjacent_sessions(
    store: Store, keeper_slots_df: DataFrame, pause: int
) -> DataFrame:
    """Read stored sessions within ``pause`` seconds of the time range of their keeper's new rows."""
    lower_bound = F.min("first") - pause
    upper_bound = F.max("last") + pause
    ranges_df = keeper_slots_df.groupBy("keeper_address").agg(
        lower_bound.alias("low"), upper_bound.alias("high")
    )
    min_date = utc_time(keeper_slots_df.agg(lower_bound).first()[0]).date()
    existing_df = store.sessions.read(
        [day for day in store.sessions.dates() if day >= min_date]
    )
    session_bounds = {
        "first": F.unix_seconds("session_start"),
        "last": F.unix_seconds("session_end"),
    }
    candidates_df = existing_df.withColumns(session_bounds).join(
        ranges_df, "keeper_address"
    )
    return candidates_df.where("last >= low AND first <= high")


def _merge_sessions(
    existing_df: DataFrame, keeper_slots_df: DataFrame, pause: int
) -> DataFrame:
    """Return sessions with new activity, listing superseded stored sessions in ``replaces``."""
    intervals_df = existing_df.unionByName(keeper_slots_df, allowMissingColumns=True)
    replaced_key = F.when(
        F.col("end_date").isNotNull(), F.struct("session_start", "end_date")
    )
    return (
        with_run_start(intervals_df, ["keeper_address"], "first", F.col("last") + pause)
        .groupBy("keeper_address", F.col("run_start").alias("first"))
        .agg(
            F.max("last").alias("last"),
            F.sum("row_count").alias("row_count"),
            F.sum("slot_transactions").alias("slot_transactions"),
            F.count("slot").alias("pieces"),
            F.collect_list(replaced_key).alias("replaces"),
        )
        .where("pieces > 0")
        .withColumn("end_date", epoch_second_to_date(F.col("last")))
    )


def _count_transactions(
    sessions_df: DataFrame, multi_slot_df: DataFrame, pause: int
) -> DataFrame:
    """Add ``transactions``: the sum of per-slot counts, minus duplicates across slots."""
    slots = F.explode(F.sequence(_slot("first", pause), _slot("last", pause))).alias(
        "slot"
    )
    duplicate_counts_df = (
        sessions_df.select("keeper_address", "first", slots)
        .join(multi_slot_df, ["keeper_address", "slot"])
        .groupBy("keeper_address", "first")
        .agg((F.count("*") - F.count_distinct("transaction_id")).alias("surplus"))
    )
    return sessions_df.join(
        duplicate_counts_df, ["keeper_address", "first"], "left"
    ).withColumns(
        {
            "session_start": F.timestamp_seconds("first"),
            "session_end": F.timestamp_seconds("last"),
            "transactions": F.col("slot_transactions")
            - F.coalesce("surplus", F.lit(0)),
        }
    )


def _upsert_sessions(
    store: Store, merged_df: DataFrame, pause: int, batch_id: str
) -> None:
    """Rewrite the partitions for the current and previous end dates of changed sessions."""
    end_dates = F.explode(F.array_append("replaces.end_date", F.col("end_date"))).alias(
        "day"
    )
    affected_dates = merged_df.select(end_dates).agg(F.collect_set("day")).first()[0]
    replaced_df = merged_df.select("keeper_address", F.inline("replaces"))
    unchanged_df = store.sessions.read(affected_dates).join(
        replaced_df, replaced_df.columns, "left_anti"
    )
    updated_df = _count_transactions(merged_df, store.spread_transactions.read(), pause)
    store.sessions.rewrite(
        unchanged_df.union(updated_df.select(*unchanged_df.columns)),
        affected_dates,
        batch_id,
    )


def follow_sessions(
    store: Store,
    transactions: DataFrame,
    every: str | None = None,
    pause: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain open and closed sessions, split at gaps longer than ``pause`` seconds.

    Sessions are partitioned by end date. Each rewrite is staged under its batch ID, so a replayed
    batch completes that rewrite instead of applying its aggregates twice.
    """

    def update_sessions(batch_df: DataFrame, batch_id: str) -> None:
        if store.sessions.finish_rewrite() == batch_id:
            return
        store.session_rows.record_batch(
            batch_df, batch_id, lambda df, *_: df.distinct()
        )
        transaction_slots_df = _aggregate_transaction_slots(
            store.session_rows.with_earlier(batch_id, batch_id), pause
        )
        keeper_slots_df, _ = run_concurrently(
            store.spark,
            lambda: materialize(_aggregate_keeper_slots(transaction_slots_df)),
            lambda: store.spread_transactions.add(
                _find_multi_slot_transactions(transaction_slots_df), batch_id
            ),
        )
        if not keeper_slots_df.isEmpty():
            merged_df = _merge_sessions(
                _read_adjacent_sessions(store, keeper_slots_df, pause),
                keeper_slots_df,
                pause,
            )
            _upsert_sessions(store, materialize(merged_df), pause, batch_id)

    return runner.start(
        store,
        "sessions",
        usable(transactions).select(*_ROW_COLUMNS),
        update_sessions,
        every,
    )
