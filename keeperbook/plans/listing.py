"""Derive ingestion progress from the object names in an object store listing."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.config import MARKER_BYTES, WINDOW_SECONDS
from keeperbook.functions import object_names, times
from keeperbook.operators.timeline import with_previous_second, with_run_start


def window_files(objects: DataFrame) -> DataFrame:
    """Filter the listing to window files and add ``window_start`` and ``window_end``."""
    name = F.col("object_name")
    return objects.where(object_names.is_window_file(name)).withColumns(
        {
            "window_start": object_names.parse_file_start(name),
            "window_end": object_names.parse_file_end(name),
        }
    )


def parse_object_names(objects: DataFrame) -> DataFrame:
    """Parse the date and timestamps in each object name and check it against the expected name."""
    name = F.col("object_name")
    start = F.col("window_start")
    time_matches = F.regexp_extract_all(
        F.substring_index(name, "/", -1), F.lit(times.TIME_PATTERN), 0
    )
    expected = object_names.build_window_file_name(
        start, times.add_seconds(start, WINDOW_SECONDS)
    )
    return objects.select(
        name,
        times.parse_date(F.split_part(name, F.lit("/"), F.lit(2))).alias("folder_date"),
        times.parse_time(F.try_element_at(time_matches, F.lit(1))).alias(
            "window_start"
        ),
        times.parse_time(F.try_element_at(time_matches, F.lit(-1))).alias("window_end"),
    ).withColumns(
        {
            "window_month": times.format_month(times.to_utc_date(start)),
            "expected_name": expected,
            "is_regular": name.eqNullSafe(expected),
        }
    )


def compute_resume_cursor(objects: DataFrame) -> DataFrame:
    """Return one row: the window after the last file, and the first gap resuming there would skip."""
    bounds = window_files(objects).selectExpr(
        "stack(2, window_start, true, NULL, window_end, false, object_name)"
        " AS (moment, starts_a_file, ends_file)"
    )
    bounds_by_time = bounds.groupBy("moment").agg(
        F.max("starts_a_file").alias("starts_a_file"),
        F.max("ends_file").alias("ends_file"),
        F.count("ends_file").alias("files"),
    )
    resume_time = F.max_by("moment", "ends_file")
    return bounds_by_time.agg(
        F.coalesce(F.sum("files"), F.lit(0)).alias("window_files"),
        resume_time.alias("after_time"),
        times.add_seconds(resume_time, WINDOW_SECONDS).alias("till_time"),
        F.min(F.when(~F.col("starts_a_file"), F.col("moment"))).alias("first_hole"),
    )


def ingested_dates(objects: DataFrame) -> DataFrame:
    """Summarize each date with a raw folder. The latest is still loading; the rest are closed."""
    name = F.col("object_name")
    raw_date = object_names.parse_raw_folder_date(name)
    parsed = objects.select(
        raw_date.alias("raw_date"),
        object_names.compacted_date(name).alias("compacted_date"),
        F.when(object_names.is_window_file(name), F.col("size_bytes")).alias(
            "file_bytes"
        ),
    )
    latest_date = objects.agg(F.max(raw_date)).scalar()
    return (
        parsed.groupBy(F.coalesce("raw_date", "compacted_date").alias("window_date"))
        .agg(
            F.count("raw_date").alias("raw_objects"),
            F.count("file_bytes").alias("window_files"),
            F.count_if(F.col("file_bytes") < MARKER_BYTES).alias("empty_windows"),
            (F.count("compacted_date") > 0).alias("is_compacted"),
        )
        .where(F.col("raw_objects") > 0)
        .withColumn("is_closed", F.col("window_date") < latest_date)
        .select(
            "window_date", "window_files", "empty_windows", "is_closed", "is_compacted"
        )
    )


def closed_dates(objects: DataFrame) -> list[date]:
    """Return all ingested dates except the latest, in ascending order."""
    dates = objects.agg(
        F.collect_set(object_names.parse_raw_folder_date(F.col("object_name")))
    )
    return sorted(dates.first()[0])[:-1]


def holes(objects: DataFrame) -> DataFrame:
    """Return the coverage gaps between the first and last window files."""
    return find_coverage_gaps(window_files(objects))


def _to_decimal_seconds(timestamp_col: str) -> Column:
    return F.unix_micros(timestamp_col).cast("decimal(19)") / 1_000_000


def explode_by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into one row per day it overlaps, with the day's start as ``midnight``.

    Using ``midnight`` (an epoch second) as a join key finds overlaps without a cross join.
    """
    days = times.get_day_starts(
        F.unix_seconds(start), F.ceil(_to_decimal_seconds(end)).cast("bigint")
    )
    return intervals.where(F.col(start) < F.col(end)).withColumn(
        "midnight", F.explode(days)
    )


def _merge_windows_by_day(windows: DataFrame) -> DataFrame:
    """Split windows at midnight and merge overlapping or adjacent ones within each day."""
    midnight = F.col("midnight")
    daily_intervals = explode_by_day(windows, "window_start", "window_end").select(
        midnight,
        F.greatest(_to_decimal_seconds("window_start"), midnight).alias("start"),
        F.least(_to_decimal_seconds("window_end"), midnight + times.DAY).alias("end"),
    )
    return (
        with_run_start(daily_intervals, ["midnight"], "start", F.col("end"))
        .groupBy("midnight", "run_start")
        .agg(F.max("end").alias("run_end"))
    )


def covered_dates(windows: DataFrame) -> set[date]:
    """Return the dates that are fully covered by the windows."""
    full_days = _merge_windows_by_day(windows).where(
        F.col("run_end") - F.col("run_start") == times.DAY
    )
    return set(
        full_days.agg(
            F.collect_set(times.epoch_second_to_date(F.col("midnight")))
        ).first()[0]
    )


def find_coverage_gaps(windows: DataFrame) -> DataFrame:
    """Return the uncovered intervals between the first and last windows."""
    gap_seconds = F.col("run_start") - F.col("previous.run_end")
    return (
        with_previous_second(
            _merge_windows_by_day(windows), [], "run_start", ["run_end"]
        )
        .where(gap_seconds > 0)
        .select(
            F.timestamp_seconds("previous.run_end").alias("hole_start"),
            F.timestamp_seconds("run_start").alias("hole_end"),
            F.ceil(gap_seconds / WINDOW_SECONDS).alias("windows_to_fetch"),
        )
    )
