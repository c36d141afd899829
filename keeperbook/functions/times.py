"""Strict date and timestamp parsing, and UTC arithmetic.

Timestamps are handled as epoch seconds, so results are independent of the session and system time
zones.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + "T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"

# If a string casts to a timestamp, these separators and suffixes are enough to enforce the format.
_SEPARATORS = {5: "-", 11: "T", 17: ":"}
_VALID_SUFFIXES = ", ".join(f"'{digit}Z'" for digit in range(10))


def _build_timestamp_ntz_sql(column: str) -> str:
    return f"try_cast(substr({column}, 1, 19) AS TIMESTAMP_NTZ)"


def is_valid_time(column: str) -> Column:
    """Check whether the named column is a valid timestamp in exact ``yyyy-MM-ddTHH:mm:ssZ`` format.

    This runs on every fact row, where a regex would cost as much as reading the row. The cast
    validates the digits and calendar date, and the other checks reject the alternative formats
    that the cast accepts.
    """
    checks = [
        *(
            f"substr({column}, {pos}, 1) = '{separator}'"
            for pos, separator in _SEPARATORS.items()
        ),
        f"substr({column}, 19) IN ({_VALID_SUFFIXES})",
        f"{column} >= '0001'",
        f"{_build_timestamp_ntz_sql(column)} IS NOT NULL",
    ]
    return F.expr(" AND ".join(checks))


def valid_time_to_epoch_second(column: str) -> Column:
    """Convert a column already validated by ``is_valid_time`` to epoch seconds."""
    return F.expr(
        f"CAST({_build_timestamp_ntz_sql(column)} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)"
    )


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp, or return null if it would fail ``is_valid_time``."""
    return F.when(
        text.rlike(rf"\A(?!0000){TIME_PATTERN}\z"), text.try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date in exact ``yyyy-MM-dd`` format, or return null if it is invalid."""
    return F.when(text.rlike(rf"\A(?!0000){DATE_PATTERN}\z"), text.try_cast("date"))


def floor_to(second: Column, step: int) -> Column:
    """Round ``second`` down to a multiple of ``step`` seconds."""
    return F.floor(second / step) * step


def get_day_starts(start: Column, end: Column) -> Column:
    """Return the starting epoch second of each day in ``[start, end)``, or null if it is empty."""
    return F.when(end > start, F.sequence(floor_to(start, DAY), end - 1, F.lit(DAY)))


def epoch_second_to_date(second: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(second / DAY).cast("int"))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_second_to_date(F.unix_seconds(timestamp))


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(day.cast("string"), 1, 7)


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``."""
    second = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    time_part = F.format_string(
        "T%02d:%02d:%02dZ",
        F.floor(second / HOUR),
        F.floor(second % HOUR / MINUTE),
        second % MINUTE,
    )
    return F.concat(to_utc_date(timestamp).cast("string"), time_part)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal of dates in ascending order."""
    literals = ", ".join(f"'{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"CAST(array({literals}) AS ARRAY<DATE>)")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` predicate on the named date column that supports partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def to_epoch_second(value: date | datetime) -> int:
    """Convert a date or datetime to epoch seconds, treating dates and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return int((value if value.tzinfo else value.replace(tzinfo=UTC)).timestamp())


def utc_time(second: int) -> datetime:
    """Convert epoch seconds to a timezone-aware UTC datetime."""
    return datetime.fromtimestamp(second, UTC)


def dates_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def dates_between_epoch_seconds(start: int, end: int) -> list[date]:
    """Return all UTC dates between two epoch seconds, inclusive."""
    return dates_between(utc_time(start).date(), utc_time(end).date())


def utc_yesterday() -> date:
    """Return yesterday's UTC date, the default run date for nightly jobs."""
    return datetime.now(UTC).date() - timedelta(days=1)
