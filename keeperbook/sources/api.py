"""Windowed fetching of time ranges from the instruction API."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keeperbook.config import WINDOW_SECONDS
from keeperbook.functions.times import to_epoch_second
from keeperbook.session import materialize
from keeperbook.sources.instructions import ACCEPTED, validate, drop_accepted_bodies
from keeperbook.sources.schemas import API_RESPONSES


@dataclass(frozen=True)
class WindowRange:
    """Tumbling windows of length ``seconds`` that start in ``[start, end)``.

    ``in_hand`` holds the start times, in epoch seconds, of windows to skip when fetching.
    """

    start: datetime
    end: datetime
    seconds: int = WINDOW_SECONDS
    in_hand: frozenset[int] = frozenset()

    def __post_init__(self) -> None:
        if self.seconds <= 0 or to_epoch_second(self.end) < to_epoch_second(self.start):
            raise ValueError(f"Not a range of windows: {self}")

    @classmethod
    def finished_since(cls, start: datetime) -> "WindowRange":
        """Return the default-size windows from ``start`` that have ended and can be fully fetched."""
        num_windows = (
            max(int(time.time()) - to_epoch_second(start), 0) // WINDOW_SECONDS
        )
        return cls(start, start + timedelta(seconds=num_windows * WINDOW_SECONDS))

    @property
    def starts(self) -> range:
        """Window start times in epoch seconds."""
        return range(
            to_epoch_second(self.start), to_epoch_second(self.end), self.seconds
        )

    def windows(self, spark: SparkSession) -> DataFrame:
        """Return one row per window to fetch, with ``window_start`` and ``window_end``."""
        starts = spark.range(self.starts.start, self.starts.stop, self.seconds)
        return starts.where(~F.col("id").isin(*self.in_hand)).select(
            F.timestamp_seconds("id").alias("window_start"),
            F.timestamp_seconds(F.col("id") + self.seconds).alias("window_end"),
        )

    def contains(self, timestamp: Column) -> Column:
        """Return a filter for ``timestamp`` in ``[start, end)`` that supports predicate pushdown."""
        start, end = (
            F.timestamp_seconds(F.lit(to_epoch_second(t)))
            for t in (self.start, self.end)
        )
        return (timestamp >= start) & (timestamp < end)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and linear backoff for API requests."""

    retries: int = 10
    pause_step_seconds: int = 150

    @property
    def attempts(self) -> int:
        return self.retries + 1

    def pause_before(self, attempt: int) -> int:
        """Return the backoff in seconds before an attempt. The first retry is immediate."""
        return self.pause_step_seconds * max(attempt - 2, 0)


# A fetcher returns the responses for a window range, using the landed response schema. A fetcher
# that applies the retry policy itself returns the output schema of ``fetch_range``.
Fetcher = Callable[[WindowRange, RetryPolicy], DataFrame]

# One API call: (window start, window end, shard index) -> (HTTP status, body).
ApiCall = Callable[[datetime, datetime, int], tuple[int | None, str | None]]


def _validate_attempts(responses: DataFrame) -> DataFrame:
    validated_df = drop_accepted_bodies(validate(responses, "variant"))
    return validated_df.withColumn("instruction_count", F.array_size("instructions"))


def make_replay_fetcher(landed_df: DataFrame) -> Fetcher:
    """Create a fetcher that replays previously landed responses without backoff."""

    def fetch(window_range: WindowRange, policy: RetryPolicy) -> DataFrame:
        start = F.col("window_start")
        offset = F.unix_micros(start) - to_epoch_second(window_range.start) * 1_000_000
        return landed_df.where(
            window_range.contains(start)
            & (offset % (window_range.seconds * 1_000_000) == 0)
        )

    return fetch


def make_api_fetcher(
    spark: SparkSession,
    api_call: ApiCall,
    num_shards: int = 1,
    sleep: Callable[[float], None] = time.sleep,
) -> Fetcher:
    """Create a fetcher that runs ``api_call`` on the executors, once per window and shard.

    Each pass sends all pending requests, and rejected ones are retried in the next pass, so
    backoff never blocks an executor. Each pass is materialized, so losing an executor does not
    repeat completed calls. A call that raises ``OSError`` is treated as a timeout.
    """

    def send_requests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples():
                start = pd.Timestamp(request.start_second, unit="s", tz="UTC")
                end = pd.Timestamp(request.end_second, unit="s", tz="UTC")
                try:
                    status, body = api_call(
                        start.to_pydatetime(),
                        end.to_pydatetime(),
                        request.request_id % num_shards,
                    )
                except OSError:
                    status, body = None, None
                yield pd.DataFrame(
                    {
                        "response_id": [request.response_id],
                        "request_id": [request.request_id],
                        "window_start": [start],
                        "window_end": [end],
                        "fetched_at": [pd.Timestamp.now(tz="UTC")],
                        "status_code": pd.array([status], dtype="Int32"),
                        "body": [body],
                    }
                )

    def fetch(window_range: WindowRange, policy: RetryPolicy) -> DataFrame:
        first_id = F.unix_seconds("window_start") * num_shards
        pending_df = window_range.windows(spark).withColumn(
            "request_id", F.explode(F.sequence(first_id, first_id + num_shards - 1))
        )
        passes = []
        while len(passes) < policy.attempts and not (passes and pending_df.isEmpty()):
            sleep(policy.pause_before(len(passes) + 1))
            requests = pending_df.select(
                "request_id",
                F.xxhash64("request_id", F.lit(time.time_ns())).alias("response_id"),
                F.unix_seconds("window_start").alias("start_second"),
                F.unix_seconds("window_end").alias("end_second"),
            ).repartition(spark.sparkContext.defaultParallelism, "request_id")
            responses = _validate_attempts(
                requests.mapInPandas(send_requests, API_RESPONSES)
            )
            passes.append(
                materialize(responses.withColumn("attempt", F.lit(len(passes) + 1)))
            )
            pending_df = passes[-1].where(F.col("verdict") != ACCEPTED)
        return reduce(DataFrame.unionByName, passes)

    return fetch


def fetch_range(
    window_range: WindowRange, fetcher: Fetcher, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Fetch a window range and return one row per request attempt, ready for ingestion.

    Each attempt is validated separately. A request stops at its first accepted attempt or when its
    retries are exhausted, independently of other requests. Adds ``attempt`` (1-based), ``verdict``
    and ``instruction_count``. Accepted responses carry parsed content instead of the raw body to
    avoid parsing twice.
    """
    responses = fetcher(window_range, policy)
    if "attempt" in responses.columns:
        return responses
    attempt_order = Window.partitionBy("window_start", "request_id").orderBy(
        "fetched_at", "response_id"
    )
    preceding_frame = attempt_order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _validate_attempts(responses)
        .withColumn("attempt", F.row_number().over(attempt_order))
        .where(F.col("attempt") <= policy.attempts)
        .withColumn(
            "accepted_before", F.count("instruction_count").over(preceding_frame)
        )
        .where(F.col("accepted_before") == 0)
        .drop("accepted_before")
    )


def build_fetch_report(
    window_range: WindowRange, attempts: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Summarize ``fetch_range`` requests, attempts, failures, instructions and backoff per window."""
    backoffs = F.lit(
        [policy.pause_before(attempt + 1) for attempt in range(policy.attempts)]
    )
    request_count = F.count_if(F.col("attempt") == 1)
    window_stats = attempts.groupBy("window_start").agg(
        request_count.alias("requests"),
        F.count("*").alias("attempts"),
        (request_count - F.count("instruction_count")).alias("failed_requests"),
        F.sum("instruction_count").alias("instruction_count"),
        F.sum(F.element_at(backoffs, F.col("attempt"))).alias("wait_seconds"),
    )
    windows = window_range.windows(attempts.sparkSession).select("window_start")
    return windows.join(window_stats, "window_start", "left").fillna(0)
