"""Ingest API responses into the store.

Every load writes its rows first and the manifest last. A window therefore counts as fetched only
once its rows are stored, and an interrupted load can be completed by rerunning it.
"""

import logging
import math
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.config import TRACKED_PROGRAM, WINDOW_SECONDS
from keeperbook.functions.times import DAY, to_epoch_second, floor_to, utc_time
from keeperbook.jobs import history, progress
from keeperbook.operators.joins import broadcast_if_small
from keeperbook.plans import listing, windows
from keeperbook.plans.transactions import TRANSACTION_COLUMNS, deduplicate_history
from keeperbook.plans.windows import WINDOW_COLUMNS, Delivery
from keeperbook.session import materialize, no_rows, run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.sources.api import Fetcher, WindowRange, fetch_range
from keeperbook.sources.instructions import ACCEPTED, CONTENT_COLUMNS, validate
from keeperbook.sources.schemas import API_RESPONSES

log = logging.getLogger(__name__)

# The live load fetches and commits this many windows at a time.
CHUNK_WINDOWS = DAY // WINDOW_SECONDS


class CatchUpResult(NamedTuple):
    """A live load's resume point and the start of the incomplete window where it stopped."""

    resumed_at: datetime
    stopped_at: datetime


def _get_responses(source: DataFrame | Fetcher, window_range: WindowRange) -> DataFrame:
    return (
        source if isinstance(source, DataFrame) else fetch_range(window_range, source)
    )


def _insert_from_windows(store: Store, rows: DataFrame) -> None:
    store.transactions.insert_new(rows.withColumn("from_window", F.lit(True)))


def validate_responses(store: Store, responses: DataFrame) -> DataFrame:
    """Quarantine invalid responses without loading the valid ones.

    Returns all responses with their ``verdict`` and ``instruction_count``. The body is set to null
    for accepted responses.
    """
    is_rejected = F.col("verdict") != ACCEPTED
    validated = validate(windows.with_partition_columns(responses)).withColumns(
        {
            "instruction_count": F.array_size("instructions").cast("bigint"),
            "body": F.when(is_rejected, F.col("body")),
        }
    )
    results = materialize(validated.drop(*CONTENT_COLUMNS))
    store.rejected_responses.insert_new(results.where(is_rejected))
    return results


def load_parsed_responses(
    store: Store, batch: Delivery, whole_windows: bool = False
) -> None:
    """Insert new records from parsed responses, then upsert their windows' manifest entries.

    A window's responses may span several loads, so its entry also counts previously stored data. If
    the batch contains ``whole_windows``, requests that failed in earlier loads are ignored.
    """
    requests = batch.requests()
    existing_requests, existing_rows = run_concurrently(
        store.spark,
        lambda: store.requests.near(requests),
        lambda: store.raw_windows.near(batch.responses),
    )
    entries = windows.build_manifest_entries(
        requests if whole_windows else existing_requests.unionByName(requests),
        existing_rows.unionByName(batch.rows.select(*existing_rows.columns)),
    ).join(
        requests.select(*WINDOW_COLUMNS).distinct(), list(WINDOW_COLUMNS), "left_semi"
    )
    *_, entries = run_concurrently(
        store.spark,
        lambda: store.raw_windows.insert_new(batch.rows, existing_rows),
        lambda: _insert_from_windows(store, batch.rows),
        lambda: store.rejected_responses.insert_new(batch.rejected()),
        lambda: store.requests.insert_new(requests, existing_requests),
        lambda: materialize(entries),
    )
    store.manifest.upsert(entries)


def ingest_responses(
    store: Store, responses: DataFrame, program: str = TRACKED_PROGRAM
) -> None:
    """Store the keeper rows from accepted responses and quarantine rejected responses.

    The load is idempotent: existing rows are skipped, so duplicates and reruns add nothing.
    """
    load_parsed_responses(store, windows.parse_delivery(responses, program))


def read_ingested_rows(store: Store) -> DataFrame:
    """Return deduplicated raw rows, each with the date of the earliest window containing it."""
    raw = store.raw_windows.read()
    return raw.groupBy(*TRANSACTION_COLUMNS).agg(
        F.min("window_date").alias("window_date")
    )


def find_resume_point(
    store: Store, objects: DataFrame, start: datetime | None = None
) -> datetime | None:
    """Return the start of the live load's next window, using only stored state.

    The cursor begins at the end of the last window file in ``objects``, falling back to ``start``,
    and advances past consecutive complete windows in the manifest. Returns None if there is neither
    a window file nor a ``start``.
    """
    cursor = (
        listing.compute_resume_cursor(objects)
        .select(F.unix_seconds("after_time"))
        .first()[0]
    )
    if cursor is None:
        if start is None:
            log.warning("No window file to resume from, and no start was given.")
            return None
        cursor = to_epoch_second(start)
    return utc_time(
        windows.first_incomplete_window_start(store.manifest.read(), cursor)
    )


def _load_chunk(
    store: Store, source: DataFrame | Fetcher, start: int, end: int, program: str
) -> int:
    """Load the windows in ``[start, end)`` up to the first incomplete one and return its start."""
    window_start = F.unix_seconds("window_start")
    buffered = store.held_windows.read()
    buffered_in_chunk = buffered.where((window_start >= start) & (window_start < end))
    buffered_starts = frozenset(
        buffered_in_chunk.agg(F.collect_set(window_start)).first()[0]
    )
    window_range = WindowRange(utc_time(start), utc_time(end), in_hand=buffered_starts)
    in_chunk = window_range.contains(F.col("window_start")) & windows.is_aligned_window(
        start
    )
    responses = _get_responses(source, window_range).where(
        in_chunk & ~window_start.isin(*buffered_starts)
    )
    parsed = materialize(
        windows.parse_bodies(responses, program).unionByName(buffered_in_chunk)
    )
    batch = Delivery.of(parsed)
    statuses = windows.build_manifest_entries(batch.requests(), batch.rows.limit(0))
    stop = windows.first_incomplete_window_start(statuses, start)
    if stop > start:
        load_parsed_responses(
            store, batch.where(window_start < stop), whole_windows=True
        )
    if stop < end and not isinstance(source, DataFrame):
        pending_windows = statuses.where(
            (F.col("status") == windows.COMPLETE) & (window_start > stop)
        )
        pending_responses = parsed.join(
            pending_windows, list(WINDOW_COLUMNS), "left_semi"
        )
        store.held_windows.publish(
            pending_responses.unionByName(buffered.where(window_start >= end))
        )
    return stop


def catch_up(
    store: Store,
    objects: DataFrame,
    source: DataFrame | Fetcher,
    start: datetime | None = None,
    program: str = TRACKED_PROGRAM,
    chunk_windows: int = CHUNK_WINDOWS,
) -> CatchUpResult | None:
    """Resume the live load from ``find_resume_point`` up to the first incomplete window.

    ``source`` is a table of landed responses, or a fetcher, which is called only for windows that
    have already ended. The backlog is committed in chunks, and nothing is fetched beyond the chunk
    where the run stops. Responses for that chunk's later complete windows are buffered for the
    next run.
    """
    resumed_at = find_resume_point(store, objects, start)
    if resumed_at is None:
        return None
    latest_window_end = to_epoch_second(WindowRange.finished_since(resumed_at).end)
    end = math.inf if isinstance(source, DataFrame) else latest_window_end
    cursor = chunk_end = to_epoch_second(resumed_at)
    while cursor == chunk_end < end:
        chunk_end = min(cursor + chunk_windows * WINDOW_SECONDS, end)
        cursor = _load_chunk(store, source, cursor, chunk_end, program)
    log.warning(
        "The live load stopped at the incomplete window of %s.", utc_time(cursor)
    )
    return CatchUpResult(resumed_at, utc_time(cursor))


def backfill(
    store: Store,
    source: DataFrame | Fetcher,
    start: datetime,
    end: datetime,
    program: str = TRACKED_PROGRAM,
) -> list[datetime]:
    """Load the windows starting in ``[start, end)`` and return the start times of incomplete ones.

    Each window's raw files are overwritten with the latest accepted response per request, including
    duplicate instructions. Missing rows are deduplicated and inserted into the transaction table,
    and rows that came only from the overwritten files are deleted. A window with no accepted
    response keeps its existing data.
    """
    window_range = WindowRange(start, end)
    had_rows = bool(store.transactions.dates())
    in_range = window_range.contains(F.col("window_start"))
    batch = windows.parse_delivery(
        _get_responses(source, window_range).where(in_range), program
    )
    rows = materialize(batch.latest_rows())
    entries = materialize(windows.build_manifest_entries(batch.requests(), rows))
    statuses = entries.withColumn("second", F.unix_seconds("window_start")).drop(
        *WINDOW_COLUMNS
    )
    fetched = [entry for entry in statuses.collect() if entry.status != windows.FAILED]
    run_concurrently(
        store.spark,
        lambda: store.raw_windows.replace(
            rows, [(e.window_date, e.window_id) for e in fetched]
        ),
        lambda: _insert_from_windows(store, rows),
        lambda: store.rejected_responses.insert_new(batch.rejected()),
        lambda: store.requests.insert_new(batch.requests()),
    )
    has_failed = F.col("status") == windows.FAILED
    for day in (
        history.delete_orphaned_rows(store, entries.where(~has_failed))
        if had_rows
        else ()
    ):
        log.warning("Rows of %s were withdrawn; if it is closed, close it again.", day)
    new_entries = entries.join(store.manifest.read(), list(WINDOW_COLUMNS), "left_anti")
    store.manifest.upsert(
        entries.where(~has_failed).unionByName(new_entries.where(has_failed))
    )

    complete_starts = {
        entry.second for entry in fetched if entry.status == windows.COMPLETE
    }
    incomplete_starts = [
        utc_time(second)
        for second in window_range.starts
        if second not in complete_starts
    ]
    for window_start in incomplete_starts:
        log.warning("The window of %s could not be fetched completely.", window_start)
    return incomplete_starts


def _get_responses_for_holes(
    coverage_gaps: DataFrame, source: DataFrame | Fetcher
) -> DataFrame:
    """Return responses whose windows overlap a coverage gap. A fetcher handles each gap in turn."""
    if not isinstance(source, DataFrame):
        bounds = coverage_gaps.select(
            F.unix_seconds("hole_start"), F.unix_seconds("hole_end")
        )
        window_ranges = (
            WindowRange(*map(utc_time, gap)) for gap in bounds.toLocalIterator()
        )
        fetched = [fetch_range(window_range, source) for window_range in window_ranges]
        return reduce(
            DataFrame.union,
            fetched or [no_rows(coverage_gaps.sparkSession, API_RESPONSES)],
        )
    overlapping = (
        listing.explode_by_day(
            source.select(*WINDOW_COLUMNS).distinct(), *WINDOW_COLUMNS
        )
        .join(
            listing.explode_by_day(coverage_gaps, "hole_start", "hole_end"), "midnight"
        )
        .where("window_start < hole_end AND hole_start < window_end")
        .select(*WINDOW_COLUMNS)
    )
    return source.join(
        broadcast_if_small(overlapping), list(WINDOW_COLUMNS), "left_semi"
    )


def _count_rows_by_interval(
    intervals: DataFrame, counts_by_second: DataFrame
) -> DataFrame:
    block_time = F.timestamp_seconds("block_second")
    in_interval = (block_time >= F.col("stretch_start")) & (
        block_time < F.col("stretch_end")
    )
    same_day = F.col("midnight") == floor_to(F.col("block_second"), DAY)
    return (
        listing.explode_by_day(intervals, "stretch_start", "stretch_end")
        .join(counts_by_second, same_day & in_interval, "left")
        .groupBy(*intervals.columns)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows_added"))
    )


def backfill_missing_windows(
    store: Store, source: DataFrame | Fetcher, program: str = TRACKED_PROGRAM
) -> DataFrame:
    """Load every complete window that overlaps a coverage gap and warn about incomplete ones.

    Returns the original gaps split into intervals that are now ``filled`` or still ``open``, each
    with the number of rows this run added to it.
    """
    initial_windows = materialize(progress.loaded_windows(store))
    responses = _get_responses_for_holes(
        listing.find_coverage_gaps(initial_windows), source
    )
    batch = windows.parse_delivery(responses, program)
    statuses = materialize(
        windows.build_manifest_entries(batch.requests(), batch.rows.limit(0))
    )
    is_complete = F.col("status") == windows.COMPLETE
    incomplete_starts = statuses.where(~is_complete).select(
        F.unix_seconds("window_start")
    )
    for (window_start,) in incomplete_starts.toLocalIterator():
        log.warning("The window of %s could not be completed.", utc_time(window_start))

    complete = batch.of_windows(statuses.where(is_complete))
    join_key = list(TRANSACTION_COLUMNS)
    new_rows = deduplicate_history(complete.rows).join(
        store.transactions.near(complete.rows, join_key), join_key, "left_anti"
    )
    counts_by_second = materialize(new_rows.groupBy("block_second").count())
    load_parsed_responses(store, complete, whole_windows=True)

    open_gaps = materialize(
        progress.hole_report(store).select("hole_start", "hole_end")
    )
    filled_gaps = listing.find_coverage_gaps(initial_windows.union(open_gaps)).select(
        *open_gaps.columns
    )
    intervals = filled_gaps.select("*", F.lit("filled")).union(
        open_gaps.select("*", F.lit("open"))
    )
    return _count_rows_by_interval(
        intervals.toDF("stretch_start", "stretch_end", "status"), counts_by_second
    )
