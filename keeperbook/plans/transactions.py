"""Validate keeper transactions and extract them from raw instructions.

A *history* is a DataFrame of valid rows: the five transaction columns without nulls, plus
``block_second`` (the block time in epoch seconds) and ``activity_date``. A history may contain
duplicate rows. Most reports are designed to tolerate duplicates, which avoids a full-table
shuffle; the others call ``deduplicate_history``.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.config import KNOWN_PREFIXES, TRACKED_PROGRAM
from keeperbook.functions import times
from keeperbook.functions.instructions import (
    has_prefix,
    extract_prefix,
    get_reward_class,
    get_instruction_type,
)

BLOCK_TIME = "block_timestamp_iso8601"
TRANSACTION_COLUMNS = (
    "block_height",
    BLOCK_TIME,
    "keeper_address",
    "instruction_type",
    "transaction_id",
)
HISTORY_COLUMNS = (*TRANSACTION_COLUMNS, "block_second", "activity_date")


def rejection_reason() -> Column:
    """Return the first reason a transaction row is ineligible for rewards, or null if valid."""
    return (
        F.when(F.col("block_height").isNull(), "no_height")
        .when(F.col(BLOCK_TIME).isNull(), "no_time")
        .when(~times.is_valid_time(BLOCK_TIME), "bad_time")
        .when(F.col("keeper_address").isNull(), "no_keeper")
        .when(F.col("transaction_id").isNull(), "no_transaction_id")
        .when(F.col("instruction_type").isNull(), "no_type")
    )


def with_block_time(rows: DataFrame) -> DataFrame:
    """Keep the rows with a valid block time, and add ``block_second`` and ``activity_date``."""
    return rows.where(times.is_valid_time(BLOCK_TIME)).withColumns(
        {
            "block_second": times.valid_time_to_epoch_second(BLOCK_TIME),
            "activity_date": F.expr(f"try_cast({BLOCK_TIME} AS DATE)"),
        }
    )


def usable(transactions: DataFrame) -> DataFrame:
    """Build a history from the transaction rows that have no ``rejection_reason``."""
    not_null_predicate = " AND ".join(
        f"{name} IS NOT NULL" for name in TRANSACTION_COLUMNS
    )
    return with_block_time(transactions.where(not_null_predicate))


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Drop duplicate history rows. Different types in one transaction remain separate rows."""
    return history.select(*HISTORY_COLUMNS).distinct()


def deduplicate_without_time_text(history: DataFrame) -> DataFrame:
    """Like ``deduplicate_history``, but drop the timestamp string to reduce shuffle size."""
    return history.select(
        *(name for name in HISTORY_COLUMNS if name != BLOCK_TIME)
    ).distinct()


def between(history: DataFrame, start_date: date | None, end_date: date) -> DataFrame:
    """Filter to the rows from ``start_date`` (unbounded if None) to ``end_date``, inclusive.

    The bounds are applied twice: to the date, for partition pruning on stored tables, and to the
    timestamp string, which sorts chronologically, for predicate pushdown to Parquet row groups.
    """
    activity_date = F.col("activity_date")
    block_time = F.col(BLOCK_TIME)
    rows = history.where(
        (block_time <= f"{end_date}T23:59:59Z")
        & (activity_date <= F.lit(str(end_date)).cast("date"))
    )
    if start_date is None:
        return rows
    return rows.where(
        (block_time >= str(start_date))
        & (activity_date >= F.lit(str(start_date)).cast("date"))
    )


def through(history: DataFrame, end_date: date) -> DataFrame:
    """Filter to the rows up to and including ``end_date``."""
    return between(history, None, end_date)


def filter_by_dates(history: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter to the rows on the given dates."""
    rows = history.where(times.is_in_dates("activity_date", dates))
    return between(rows, min(dates), max(dates)) if dates else rows


def filter_by_program(
    instructions: DataFrame, program_id: str = TRACKED_PROGRAM
) -> DataFrame:
    """Filter to one program's instructions. Other programs use the same payload prefixes."""
    return instructions.where(F.col("program_id") == program_id)


def filter_successful_between(
    instructions: DataFrame,
    start: datetime,
    end: datetime,
    program_id: str = TRACKED_PROGRAM,
) -> DataFrame:
    """Keep a program's successful instructions in ``[start, end)``; adjacent ranges are disjoint."""
    lower_bound, upper_bound = (
        times.format_time(F.timestamp_seconds(F.lit(times.to_epoch_second(bound))))
        for bound in (start, end)
    )
    in_range = (F.col(BLOCK_TIME) >= lower_bound) & (F.col(BLOCK_TIME) < upper_bound)
    return with_block_time(
        filter_by_program(instructions, program_id).where(F.col("success") & in_range)
    )


def classify(instructions: DataFrame) -> DataFrame:
    """Add ``prefix``, ``instruction_type`` and, for keeper types, ``reward_class``.

    The type is an empty string for an empty payload, and ``other`` for a null or unknown one.
    """
    payload = F.col("payload")
    instruction_type = F.coalesce(
        get_instruction_type(payload, KNOWN_PREFIXES | {"": ""}), F.lit("other")
    )
    return instructions.withColumns(
        {
            "prefix": extract_prefix(payload),
            "instruction_type": instruction_type,
            "reward_class": F.when(
                has_prefix(payload), get_reward_class(instruction_type)
            ),
        }
    )


def is_keeper_call(program_id: str = TRACKED_PROGRAM) -> Column:
    """Return whether an instruction is a maintenance call to the program, successful or not."""
    return (F.col("program_id") == program_id) & has_prefix(F.col("payload"))


def with_keeper_columns(instructions: DataFrame) -> DataFrame:
    """Add ``keeper_address`` (the fee payer) and the keeper ``instruction_type``."""
    return instructions.withColumns(
        {
            "keeper_address": F.col("fee_payer"),
            "instruction_type": get_instruction_type(F.col("payload")),
        }
    )


def filter_keeper_calls(
    instructions: DataFrame, program_id: str = TRACKED_PROGRAM
) -> DataFrame:
    """Return all keeper calls, including failed ones, with keeper address and instruction type."""
    return with_keeper_columns(instructions.where(is_keeper_call(program_id)))


def build_keeper_history(
    instructions: DataFrame, program_id: str = TRACKED_PROGRAM
) -> DataFrame:
    """Build a history from the successful keeper calls in ``instructions``."""
    return usable(
        filter_keeper_calls(instructions, program_id).where("success")
    ).select(*HISTORY_COLUMNS)
