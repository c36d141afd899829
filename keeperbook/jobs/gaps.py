"""Maintain the transaction gap table, partitioned by date.

The table is derived from the store's transactions. File digests and the last occurrence of each
instruction type are tracked per date, so an incremental refresh reads only the changed dates and
the dates whose first gaps depend on them, regardless of how long a type was inactive in between.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.functions.times import date_array, to_utc_date, is_in_dates
from keeperbook.plans import gaps
from keeperbook.session import materialize
from keeperbook.sinks.store import Store
from keeperbook.sources import files

GAP_KEY = (
    "keeper_address",
    "instruction_type",
    "transaction_id",
    "block_height",
    "date_time",
)


def find_changed_dates(store: Store) -> dict[date, str | None]:
    """Map each date whose transactions changed since the last refresh to its current digest."""
    current = files.compute_partition_digests(
        store.transactions.read(), "activity_date"
    )
    previous = (
        store.gap_sources.read().select("activity_date", "digest").dropna().collect()
    )
    return {
        day: current.get(day)
        for day, _ in set(map(tuple, previous)) ^ set(current.items())
    }


def _recompute_gaps(store: Store, dates: list[date], day_ends: DataFrame) -> DataFrame:
    lags = gaps.time_lags_for_dates(store.transactions.read(dates), dates, day_ends)
    return lags.withColumn("gap_date", to_utc_date(F.col("date_time")))


def _rewrite_changed_dates(
    store: Store, dates: list[date], day_ends: DataFrame
) -> DataFrame:
    """Compare stored gaps with recomputed gaps and overwrite the partitions that differ."""
    join_key = ["gap_date", *GAP_KEY]
    recomputed = _recompute_gaps(store, dates, day_ends)
    new, old = (
        df.select(*join_key, F.struct("seconds_since_last_txn").alias(side))
        for side, df in (("new", recomputed), ("old", store.gaps.read(dates)))
    )
    change_kind = F.expr(
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'"
        " WHEN old != new THEN 'updated' END AS change_kind"
    )
    diff = materialize(
        new.join(old, join_key, "full").select(*join_key, "new.*", change_kind)
    )
    changes = diff.where("change_kind IS NOT NULL")
    if changed_dates := changes.agg(F.collect_set("gap_date")).first()[0]:
        current = diff.where("change_kind IS DISTINCT FROM 'deleted'")
        store.gaps.replace_dates(
            current.where(is_in_dates("gap_date", changed_dates)), changed_dates
        )
    return changes.select(*GAP_KEY, "change_kind")


def refresh_gaps(store: Store) -> DataFrame:
    """Refresh the gap table, overwriting only partitions that differ, and return the changed rows.

    Each row has its key and a ``change_kind``: ``inserted``, ``updated`` or ``deleted``. Source
    metadata is written last, so an interrupted refresh can be rerun. A new partition is written
    without a comparison. Its result rows are read lazily from the table, so consume them before
    that date is refreshed again.
    """
    changed_dates = find_changed_dates(store)
    unchanged = store.gap_sources.read().where(
        ~is_in_dates("activity_date", changed_dates)
    )
    digests = F.lit([changed_dates[day] for day in sorted(changed_dates)]).cast(
        "array<string>"
    )
    digest_rows = store.spark.range(1).select(
        F.inline(F.arrays_zip(date_array(changed_dates), digests))
    )
    sources = materialize(
        unchanged.unionByName(
            gaps.day_ends(store.transactions.read(changed_dates)),
            allowMissingColumns=True,
        ).unionByName(
            digest_rows.toDF("activity_date", "digest"), allowMissingColumns=True
        )
    )
    day_ends = sources.where("instruction_type IS NOT NULL").drop("digest")
    affected_dates = gaps.dates_dependent_on(changed_dates, day_ends)

    stored_dates = set(store.gaps.dates())
    if new_dates := sorted(set(affected_dates) - stored_dates):
        store.gaps.replace(_recompute_gaps(store, new_dates, day_ends), gathered=True)
    changes = store.gaps.read(new_dates).select(
        *GAP_KEY, F.lit("inserted").alias("change_kind")
    )
    if existing_dates := sorted(set(affected_dates) & stored_dates):
        changes = changes.union(_rewrite_changed_dates(store, existing_dates, day_ends))
    if changed_dates:
        store.gap_sources.publish(sources)
    return changes
