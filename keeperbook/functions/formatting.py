"""Locale-independent number formatting for the lookup bot, with half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "nan"


def plain(value: Column) -> Column:
    """Cast a value, such as a date or integer, to a string, replacing null with ``MISSING``."""
    return F.coalesce(value.cast("string"), F.lit(MISSING))


def amount(value: Column) -> Column:
    """Format a number with thousands separators and two decimals, e.g. ``1,234.50``."""
    return plain(F.format_number(value, 2))


def count(value: Column) -> Column:
    """Format a number with thousands separators and no decimals, e.g. ``1,234``."""
    return plain(F.format_number(value, 0))


def percentage(fraction: Column) -> Column:
    """Format a fraction as a percentage with one decimal, e.g. 0.125 as ``12.5%``."""
    return F.concat(plain(F.format_number(fraction * 100, 1)), F.lit("%"))
