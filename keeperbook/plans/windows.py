"""Extract keeper rows from API responses and track the completeness of each fetch window."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.config import TRACKED_PROGRAM, WINDOW_SECONDS
from keeperbook.functions.object_names import window_id
from keeperbook.functions.times import to_utc_date, parse_time, add_seconds
from keeperbook.operators.joins import skew_join
from keeperbook.plans import transactions
from keeperbook.plans.transactions import (
    BLOCK_TIME,
    HISTORY_COLUMNS,
    TRANSACTION_COLUMNS,
)
from keeperbook.session import materialize
from keeperbook.sources.instructions import ACCEPTED, explode_instructions

WINDOW_COLUMNS = ("window_start", "window_end")
COMPLETE = "complete"
PARTIAL = "partial"
FAILED = "failed"

_WINDOW_PARTITION_COLUMNS = (*WINDOW_COLUMNS, "window_date", "window_id")
_RESPONSE_COLUMNS = (
    "response_id",
    "request_id",
    "fetched_at",
    "status_code",
    "body",
    "verdict",
)
_REQUIRED_LEAF_FIELDS = (
    "program_id",
    "payload",
    "success",
    "transaction_id",
    "fee_payer",
    "block_height",
    BLOCK_TIME,
)


def with_partition_columns(rows: DataFrame) -> DataFrame:
    """Add the partition columns ``window_date`` and ``window_id``, based on the window start."""
    start = F.col("window_start")
    return rows.withColumns(
        {"window_date": to_utc_date(start), "window_id": window_id(start)}
    )


@dataclass(frozen=True)
class Delivery:
    """Parsed responses.

    ``responses`` has one row per response, with its validation result in ``verdict``. ``rows`` is a
    history with one row per keeper instruction, along with its ``response_id`` and window.
    """

    responses: DataFrame
    rows: DataFrame

    @classmethod
    def of(cls, parsed: DataFrame) -> "Delivery":
        """Build a delivery from the output of ``parse_bodies``."""
        rows = transactions.usable(
            parsed.select(*_WINDOW_PARTITION_COLUMNS, "response_id", "work.*")
        )
        return cls(
            parsed.where("is_first").select(
                *_WINDOW_PARTITION_COLUMNS, *_RESPONSE_COLUMNS
            ),
            rows.select(*_WINDOW_PARTITION_COLUMNS, "response_id", *HISTORY_COLUMNS),
        )

    def where(self, condition: Column) -> "Delivery":
        """Filter responses and rows by a condition on their window columns."""
        return Delivery(self.responses.where(condition), self.rows.where(condition))

    def of_windows(self, windows: DataFrame) -> "Delivery":
        """Filter responses and rows to the given windows."""
        join_keys = list(WINDOW_COLUMNS)
        dfs = (self.responses, self.rows)
        return Delivery(*(skew_join(df, windows, join_keys, "left_semi") for df in dfs))

    def rejected(self) -> DataFrame:
        """Return the rejected responses, including ``body`` and ``verdict``."""
        return self.responses.where(F.col("verdict") != ACCEPTED)

    def requests(self) -> DataFrame:
        """Return the request for each response, and whether the response was accepted."""
        is_accepted = (F.col("verdict") == ACCEPTED).alias("accepted")
        return self.responses.select(
            *WINDOW_COLUMNS, "request_id", is_accepted, "window_date"
        )

    def latest_rows(self) -> DataFrame:
        """Return the rows of each request's latest accepted response, including duplicates."""
        latest_response_ids = (
            self.responses.where(F.col("verdict") == ACCEPTED)
            .groupBy("request_id")
            .agg(F.max(F.struct("fetched_at", "response_id")).alias("latest"))
            .select("latest.response_id")
        )
        return skew_join(self.rows, latest_response_ids, ["response_id"], "left_semi")


def parse_bodies(responses: DataFrame, program_id: str = TRACKED_PROGRAM) -> DataFrame:
    """Parse a batch or stream of responses into the ingestion columns ``Delivery.of`` expects.

    Windows are half-open, so an instruction on a boundary second, which the API sends with both
    windows, counts for the later one only.
    """
    block_time = parse_time(F.col(BLOCK_TIME))
    in_window = (block_time >= F.col("window_start")) & (
        block_time < F.col("window_end")
    )
    is_eligible_call = (
        transactions.is_keeper_call(program_id) & F.col("success") & in_window
    )
    is_first = F.coalesce("element_index", F.lit(0)) == 0
    parsed = transactions.with_keeper_columns(
        explode_instructions(with_partition_columns(responses), _REQUIRED_LEAF_FIELDS)
    ).select(
        *_WINDOW_PARTITION_COLUMNS,
        *_RESPONSE_COLUMNS,
        is_first.alias("is_first"),
        F.when(is_eligible_call, F.struct(*TRANSACTION_COLUMNS)).alias("work"),
    )
    # Drop rows with explode: a filter would be pushed below the projection and recompute each
    # leaf's type.
    is_needed = F.col("is_first") | F.col("work").isNotNull()
    return parsed.withColumn("work", F.explode(F.when(is_needed, F.array("work"))))


def parse_delivery(responses: DataFrame, program_id: str = TRACKED_PROGRAM) -> Delivery:
    """Parse and materialize response bodies so that downstream steps do not reparse them."""
    return Delivery.of(materialize(parse_bodies(responses, program_id)))


def build_manifest_entries(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the status and distinct keeper row count of every requested window."""
    outcomes = (
        requests.groupBy(*WINDOW_COLUMNS, "request_id")
        .agg(F.max("accepted").alias("accepted"))
        .select(*WINDOW_COLUMNS, "accepted")
    )
    keeper_rows = (
        rows.select(*WINDOW_COLUMNS, *TRANSACTION_COLUMNS)
        .distinct()
        .select(*WINDOW_COLUMNS)
    )
    counts = (
        outcomes.unionByName(keeper_rows, allowMissingColumns=True)
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            F.count("accepted").alias("requests"),
            F.count_if("accepted").alias("accepted_requests"),
            F.count_if(F.col("accepted").isNull()).alias("row_count"),
        )
    )
    status = (
        F.when(F.col("accepted_requests") == 0, FAILED)
        .when(F.col("accepted_requests") == F.col("requests"), COMPLETE)
        .otherwise(PARTIAL)
    )
    return with_partition_columns(counts).withColumn("status", status)


def is_aligned_window(origin_second: int) -> Column:
    """Return whether a window is a standard tumbling window counted from the given epoch second."""
    start = F.col("window_start")
    offset_micros = F.unix_micros(start) - origin_second * 1_000_000
    return (
        (start >= F.timestamp_seconds(F.lit(origin_second)))
        & (offset_micros % (WINDOW_SECONDS * 1_000_000) == 0)
        & (F.col("window_end") == add_seconds(start, WINDOW_SECONDS))
    )


def first_incomplete_window_start(
    manifest_entries: DataFrame, origin_second: int
) -> int:
    """Return the start of the first incomplete standard window at or after ``origin_second``."""
    complete_windows = manifest_entries.where(
        (F.col("status") == COMPLETE) & is_aligned_window(origin_second)
    )
    bounds = complete_windows.selectExpr(
        "stack(2, unix_seconds(window_start), true, unix_seconds(window_end), false)"
        " AS (second, is_complete)"
    )
    first_complete_start, first_incomplete_start = (
        bounds.groupBy("second")
        .agg(F.max("is_complete").alias("is_complete"))
        .agg(F.min("second"), F.min(F.when(~F.col("is_complete"), F.col("second"))))
        .first()
    )
    return (
        first_incomplete_start
        if first_complete_start == origin_second
        else origin_second
    )
