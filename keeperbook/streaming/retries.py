"""Match failed keeper instructions to their successful retries."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keeperbook.config import TRACKED_PROGRAM
from keeperbook.functions.times import epoch_second_to_date, floor_to
from keeperbook.operators.joins import skew_join
from keeperbook.plans.transactions import filter_keeper_calls, with_block_time
from keeperbook.session import materialize
from keeperbook.sinks.store import Store
from keeperbook.sources.instructions import flatten_feed
from keeperbook.streaming import runner

RETRY_WINDOW_SECONDS = 60

_SERIES_KEY = ("keeper_address", "instruction_type")
_ATTEMPT_COLUMNS = (
    *_SERIES_KEY,
    "transaction_id",
    "block_second",
    "success",
    "activity_date",
)


def match_retries(attempts_df: DataFrame) -> DataFrame:
    """Match each distinct failure to the next success of the same keeper and type within a minute.

    Attempts are pre-aggregated to one row per second, then sorted within daily partitions. Each
    day's first minute is also copied to the previous day so that retries match across midnight.
    """
    block_second = F.col("block_second")
    success = F.col("success")
    partition_dates = F.array_distinct(
        F.array(
            epoch_second_to_date(block_second),
            epoch_second_to_date(block_second - RETRY_WINDOW_SECONDS),
        )
    )
    later_attempts_window = (
        Window.partitionBy(*_SERIES_KEY, "day")
        .orderBy(F.desc("block_second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    retry_delay = F.col("retry.block_second") - block_second
    retries_df = (
        attempts_df.groupBy(block_second, *_SERIES_KEY)
        .agg(
            F.min(F.when(success, F.struct(block_second, "transaction_id"))).alias(
                "succeeded"
            ),
            F.max(~success).alias("has_failure"),
        )
        .withColumn("day", F.explode(partition_dates))
        .withColumn("retry", F.min("succeeded").over(later_attempts_window))
        .where(
            F.col("has_failure") & (F.col("day") == epoch_second_to_date(block_second))
        )
        .where(retry_delay <= RETRY_WINDOW_SECONDS)
        .select(
            *_SERIES_KEY,
            block_second,
            F.col("retry.transaction_id").alias("retry_transaction_id"),
            retry_delay.alias("retry_seconds"),
        )
    )
    failures_df = attempts_df.where(~success).distinct()
    matched_df = skew_join(
        failures_df, retries_df, [*_SERIES_KEY, "block_second"], "left"
    )
    return matched_df.withColumn("failed_at", F.timestamp_seconds(block_second))


def follow_retries(
    store: Store,
    feed: DataFrame,
    every: str | None = None,
    program: str = TRACKED_PROGRAM,
) -> StreamingQuery:
    """Log every failure with its retry, regardless of arrival order.

    Each batch is matched together with stored attempts for the same keepers and types in the same
    or adjacent minutes. A failure is logged immediately, even if unmatched, and again when its match
    changes. The entry with the earliest retry takes precedence. Both tables skip existing rows, so
    reprocessing a batch is idempotent.
    """
    attempts_df = (
        with_block_time(filter_keeper_calls(flatten_feed(feed), program))
        .select(
            *_ATTEMPT_COLUMNS,
            floor_to(F.col("block_second"), RETRY_WINDOW_SECONDS).alias("minute"),
        )
        .dropna()
    )

    def update_retry_log(batch_df: DataFrame, batch_id: str) -> None:
        store.attempts.insert_new(batch_df)
        minute = F.col("minute")
        lookup_minutes = F.explode(
            F.array(
                minute - RETRY_WINDOW_SECONDS, minute, minute + RETRY_WINDOW_SECONDS
            )
        )
        lookup_keys_df = (
            batch_df.select(*_SERIES_KEY, lookup_minutes.alias("minute"))
            .distinct()
            .withColumn("activity_date", epoch_second_to_date(minute))
        )
        candidates_df = store.attempts.near(
            lookup_keys_df, same=[*_SERIES_KEY, "minute"]
        )
        matched_df = materialize(match_retries(materialize(candidates_df)))
        existing_df = store.retry_log.near(matched_df, same=["transaction_id"])
        store.retry_log.append(
            matched_df.select(*existing_df.columns).subtract(existing_df)
        )

    return runner.start(store, "retries", attempts_df, update_retry_log, every)


def read_current_retries(
    store: Store, dates: Collection[date] | None = None
) -> DataFrame:
    """Return one row per logged failure, with its earliest known retry."""
    retry = F.struct("retry_seconds", "retry_transaction_id")
    failure_key = [*_SERIES_KEY, "transaction_id", "failed_at"]
    return (
        store.retry_log.read(dates)
        .groupBy(*failure_key)
        .agg(F.min(F.when(F.col("retry_seconds").isNotNull(), retry)).alias("retry"))
        .select(*failure_key, "retry.retry_transaction_id", "retry.retry_seconds")
    )
