"""Transaction history maintenance: import, merge, orphan deletion and compaction."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.functions.times import dates_between_epoch_seconds, is_in_dates
from keeperbook.plans.transactions import (
    TRANSACTION_COLUMNS,
    rejection_reason,
    deduplicate_history,
    usable,
)
from keeperbook.session import materialize, run_concurrently
from keeperbook.sinks.store import Store

# About 128 MB of Parquet, most of it signatures.
ROWS_PER_FILE = 1_000_000


class ImportCounts(NamedTuple):
    """Row counts for an import, including duplicates."""

    received: int
    usable: int
    quarantined: int


def _mark_rows_confirmed(store: Store, rows: DataFrame) -> None:
    """Mark rows first loaded from a window as confirmed, so a refetch cannot delete them."""
    if store.raw_windows.dates():
        join_key = list(TRANSACTION_COLUMNS)
        window_rows = store.transactions.near(rows, join_key).where("from_window")
        store.confirmed_rows.insert_new(
            materialize(rows.join(window_rows, join_key, "left_semi"))
        )


def insert_missing_rows(store: Store, rows: DataFrame) -> None:
    """Insert missing transactions from a source other than the store's raw windows."""
    _mark_rows_confirmed(store, rows)
    store.transactions.insert_new(rows)


def delete_orphaned_rows(store: Store, windows: DataFrame) -> list[date]:
    """Delete orphaned rows in the time range of ``windows`` and return the affected dates.

    A row is orphaned if it came only from raw files and no raw file contains it any more. The job
    relies only on stored state, so an interrupted run can be completed by rerunning it.
    """
    start = F.unix_seconds("window_start")
    end = F.unix_seconds("window_end")
    min_start, max_end = windows.agg(F.min(start), F.max(end)).first()
    if min_start is None:
        return []
    overlapping = windows.unionByName(store.manifest.read()).where(
        (start <= max_end) & (end >= min_start)
    )
    raw = store.raw_windows.read(
        overlapping.agg(F.collect_set("window_date")).first()[0]
    )
    join_key = list(TRANSACTION_COLUMNS)
    dates = dates_between_epoch_seconds(min_start, max_end)
    orphaned_rows = materialize(
        store.transactions.read(dates)
        .where(F.col("from_window") & F.col("block_second").between(min_start, max_end))
        .join(raw, join_key, "left_anti")
        .join(store.confirmed_rows.read(dates), join_key, "left_anti")
    )
    affected_dates = sorted(
        orphaned_rows.agg(F.collect_set("activity_date")).first()[0]
    )
    if affected_dates:
        remaining_rows = store.transactions.read(affected_dates).join(
            orphaned_rows, join_key, "left_anti"
        )
        store.transactions.rewrite(remaining_rows, affected_dates)
    return affected_dates


def import_history(store: Store, transactions: DataFrame) -> ImportCounts:
    """Insert the valid rows of an append-only history and quarantine the invalid ones.

    Invalid rows are not repaired. The job fails if the two counts do not sum to the input count.
    """
    valid_rows = usable(transactions)
    invalid_rows = transactions.withColumn("reason", rejection_reason()).where(
        F.col("reason").isNotNull()
    )

    def quarantine_invalid_rows() -> int:
        store.quarantined_transactions.publish(invalid_rows)
        return store.quarantined_transactions.read().count()

    _, *row_counts = run_concurrently(
        store.spark,
        lambda: insert_missing_rows(store, valid_rows),
        transactions.count,
        valid_rows.count,
        quarantine_invalid_rows,
    )
    counts = ImportCounts(*row_counts)
    if counts.usable + counts.quarantined != counts.received:
        raise RuntimeError(
            f"Usable and quarantined rows do not add up to the input: {counts}"
        )
    return counts


def merge_transactions(store: Store, source: DataFrame) -> DataFrame:
    """Run an insert-only merge of ``source`` into the transaction table.

    Returns the merged table with each row's ``origin``: ``stored``, ``matched`` or ``inserted``.
    Matching reads only the source's date partitions, and only those with new rows get a new file.
    """
    _mark_rows_confirmed(store, source)
    join_key = list(TRANSACTION_COLUMNS)
    existing_rows = store.transactions.near(source, join_key).selectExpr(
        *join_key, "'matched' AS origin"
    )
    joined = materialize(
        deduplicate_history(source).join(existing_rows, join_key, "left")
    )
    store.transactions.append(joined.where(F.col("origin").isNull()))
    origins = joined.select(*join_key, "origin").fillna({"origin": "inserted"})
    is_source_date = is_in_dates(
        "activity_date", joined.agg(F.collect_set("activity_date")).first()[0]
    )
    merged = store.transactions.read()
    with_origin = (
        merged.where(is_source_date).select(*join_key).join(origins, join_key, "left")
    )
    other_rows = merged.where(~is_source_date).select(*join_key)
    return with_origin.unionByName(other_rows, allowMissingColumns=True).fillna(
        {"origin": "stored"}
    )


def compact_days(
    store: Store,
    dates: Collection[date] | None = None,
    raw: DataFrame | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact window files into daily partitions without changing or dropping any rows.

    ``raw`` has the transaction columns and ``window_date``, and defaults to the store's raw files.
    Each date is written as a single file unless it has more than ``rows_per_file`` rows, in which
    case multiple tasks write it in parallel.
    """
    raw = store.raw_windows.read(dates) if raw is None else raw
    if dates is not None:
        raw = raw.where(is_in_dates("window_date", dates))
    row_counts = {
        day: count for day, count in raw.groupBy("window_date").count().collect() if day
    }
    for single_file in (True, False):
        batch_dates = [
            day
            for day, count in row_counts.items()
            if (count <= rows_per_file) == single_file
        ]
        if batch_dates:
            batch = raw.where(is_in_dates("window_date", batch_dates))
            store.daily_transactions.replace(batch, single_files=single_file)
    empty_dates = set(dates or ()) - set(row_counts)
    if empty_dates:
        store.daily_transactions.replace_dates(raw.limit(0), empty_dates)
