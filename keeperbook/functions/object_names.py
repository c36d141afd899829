"""Build and parse object names for ``raw/DATE/START-END.parquet`` and compacted daily files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keeperbook.functions.times import (
    DATE_PATTERN,
    TIME_PATTERN,
    to_utc_date,
    format_time,
    parse_date,
    parse_time,
)

_RAW_FOLDER = rf"\Araw/(?!0000)({DATE_PATTERN})/"
_WINDOW_FILE = rf"\Araw/{DATE_PATTERN}/({TIME_PATTERN})-({TIME_PATTERN})\.parquet\z"
_COMPACTED_DAY = rf"\Adaily/({DATE_PATTERN})/\1-daily-aggregation\.parquet\z"


def parse_raw_folder_date(name: Column) -> Column:
    """Parse the date from a ``raw/DATE/`` prefix, or return null if the name does not match."""
    return F.regexp_extract(F.substring(name, 1, 15), _RAW_FOLDER, 1).try_cast("date")


def compacted_date(name: Column) -> Column:
    """Parse the date from a compacted file name, or return null if the name does not match."""
    return parse_date(F.regexp_extract(name, _COMPACTED_DAY, 1))


def build_compacted_file_name(day: Column) -> Column:
    """Build the compacted file name for a date."""
    return F.format_string(
        "daily/%1$s/%1$s-daily-aggregation.parquet", day.cast("string")
    )


def parse_file_start(name: Column) -> Column:
    """Parse the start timestamp from a window file name."""
    return parse_time(F.regexp_extract(name, _WINDOW_FILE, 1))


def parse_file_end(name: Column) -> Column:
    """Parse the end timestamp from a window file name."""
    return parse_time(F.regexp_extract(name, _WINDOW_FILE, 2))


def is_window_file(name: Column) -> Column:
    """Check whether the name fully matches the window file pattern, with a valid date and times."""
    return (
        parse_raw_folder_date(name).isNotNull()
        & parse_file_start(name).isNotNull()
        & parse_file_end(name).isNotNull()
    )


def build_window_file_name(start: Column, end: Column) -> Column:
    """Build a window's object name, under the directory for its UTC start date."""
    return F.concat(
        F.lit("raw/"),
        to_utc_date(start).cast("string"),
        F.lit("/"),
        format_time(start),
        F.lit("-"),
        format_time(end),
        F.lit(".parquet"),
    )


def window_id(start: Column) -> Column:
    """Format a window's start as ``yyyyMMddTHHmmss``, which is path-safe on every file system."""
    return F.translate(format_time(start), "-:Z", "")
