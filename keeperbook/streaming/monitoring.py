"""Streaming counts and alerts for the instruction feed.

Both streams keep one small state row per instruction type and ten-minute window, regardless of
volume. That state can be retained indefinitely, so no watermark is needed and late rows always count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keeperbook.config import TRACKED_PROGRAM, WINDOW_SECONDS
from keeperbook.functions.times import floor_to, add_seconds
from keeperbook.operators.timeline import with_previous_second
from keeperbook.plans.transactions import (
    filter_keeper_calls,
    build_keeper_history,
    with_block_time,
)
from keeperbook.sinks.store import Store
from keeperbook.sources.instructions import flatten_feed
from keeperbook.streaming import runner

LATE_SECONDS = 600
STALL_SECONDS = 600


def follow_window_counts(
    store: Store,
    feed: DataFrame,
    every: str | None = None,
    program: str = TRACKED_PROGRAM,
) -> StreamingQuery:
    """Count delivered, failed and late keeper instructions per type and block-time window."""
    block_time = F.timestamp_seconds("block_second")
    counts_df = (
        with_block_time(filter_keeper_calls(flatten_feed(feed), program))
        .groupBy(F.window(block_time, f"{WINDOW_SECONDS} seconds"), "instruction_type")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(~F.col("success")).alias("failed_deliveries"),
            F.count_if(
                F.col("received_at") > add_seconds(block_time, LATE_SECONDS)
            ).alias("late_deliveries"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )
    return runner.start(
        store, "window_counts", counts_df, store.window_counts.upsert, every, "update"
    )


def _build_stall_alerts(periods_df: DataFrame, stall_seconds: int) -> DataFrame:
    """Return each type's activity gaps over ``stall_seconds``, including any open at the latest row."""
    closed_gaps_df = with_previous_second(
        periods_df, ["instruction_type"], "first", ["last"]
    ).select(
        "instruction_type",
        F.col("previous.last").alias("since"),
        F.col("first").alias("until"),
        F.timestamp_seconds("first").alias("resumed_at"),
    )
    latest_second = periods_df.agg(F.max("last")).scalar()
    open_gaps_df = (
        periods_df.groupBy("instruction_type")
        .agg(F.max("last").alias("since"))
        .withColumn("until", latest_second)
    )
    return (
        closed_gaps_df.unionByName(open_gaps_df, allowMissingColumns=True)
        .withColumns(
            {
                "silent_since": F.timestamp_seconds("since"),
                "silent_seconds": F.col("until") - F.col("since"),
            }
        )
        .where(F.col("silent_seconds") > stall_seconds)
    )


def follow_stalls(
    store: Store,
    feed: DataFrame,
    every: str | None = None,
    program: str = TRACKED_PROGRAM,
    stall_seconds: int = STALL_SECONDS,
) -> StreamingQuery:
    """Maintain stall alerts per instruction type. An alert is open while ``resumed_at`` is null.

    The state holds the first and last block second of each period, and a period is too short to
    contain a stall. Alerts are recomputed from this state after every batch, so a late row can
    shorten, split or retract them.
    """
    periods_df = (
        build_keeper_history(flatten_feed(feed), program)
        .groupBy(
            "instruction_type",
            floor_to(F.col("block_second"), stall_seconds).alias("period"),
        )
        .agg(F.min("block_second").alias("first"), F.max("block_second").alias("last"))
    )

    def publish_alerts(all_periods_df: DataFrame, batch_id: str) -> None:
        store.stall_alerts.publish(
            _build_stall_alerts(all_periods_df, stall_seconds), batch_id
        )

    return runner.start(
        store, "stall_alerts", periods_df, publish_alerts, every, "complete"
    )
