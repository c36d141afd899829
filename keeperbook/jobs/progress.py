"""Track the store's loaded windows and closed dates.

Load progress is recorded in two places: the listing of pre-existing files imported by the store,
and the manifest of its own loads. ``list_loaded_objects`` combines both into one listing, which is
the input to the date, coverage gap, outage and windfall reports.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.config import MARKER_BYTES
from keeperbook.functions.object_names import (
    build_compacted_file_name,
    build_window_file_name,
)
from keeperbook.functions.times import date_array
from keeperbook.plans import listing
from keeperbook.plans.windows import COMPLETE, WINDOW_COLUMNS
from keeperbook.sinks.store import Store


def _read_complete_windows(store: Store) -> DataFrame:
    return store.manifest.read().where(F.col("status") == COMPLETE)


def list_loaded_objects(store: Store) -> DataFrame:
    """Return the imported listing plus an object for each window and compacted day added since.

    Sizes of the added objects are synthetic and only distinguish empty from non-empty windows.
    """
    manifest_objects = _read_complete_windows(store).select(
        build_window_file_name(F.col("window_start"), F.col("window_end")),
        F.col("row_count") * MARKER_BYTES,
    )
    days = store.spark.range(1).select(
        F.explode(date_array(store.daily_transactions.dates()))
    )
    return (
        store.listing.read()
        .select("object_name", "size_bytes")
        .union(manifest_objects)
        .union(days.select(build_compacted_file_name(days[0]), F.lit(MARKER_BYTES)))
        .groupBy("object_name")
        .agg(F.max("size_bytes").alias("size_bytes"))
    )


def loaded_windows(store: Store) -> DataFrame:
    """Return the bounds of every listed window file and every fully loaded window."""
    listed_windows = listing.window_files(store.listing.read()).select(*WINDOW_COLUMNS)
    return listed_windows.union(_read_complete_windows(store).select(*WINDOW_COLUMNS))


def date_report(store: Store) -> DataFrame:
    """Return the ingested dates and whether each is closed and compacted."""
    return listing.ingested_dates(list_loaded_objects(store))


def hole_report(store: Store) -> DataFrame:
    """Return the coverage gaps that still need to be loaded."""
    return listing.find_coverage_gaps(loaded_windows(store))


def find_uncovered_dates(store: Store, dates: Collection[date]) -> list[date]:
    """Return the dates not fully covered by loaded windows, or ``[]`` if no window is recorded."""
    if not dates or not (store.listing.version() or store.manifest.version()):
        return []
    return sorted(set(dates) - listing.covered_dates(loaded_windows(store)))


def get_paid_dates(store: Store) -> set[date]:
    """Return all closed dates, including those with no rewards to pay."""
    return {day for (day,) in store.closed_dates.read().collect()}


def record_paid_dates(store: Store, dates: Collection[date]) -> None:
    """Upsert ``dates`` into the closed dates returned by ``get_paid_dates``."""
    date_rows = store.spark.range(1).select(
        F.explode(date_array(dates)).alias("reward_date")
    )
    store.closed_dates.upsert(date_rows)
