"""Compute the seconds credited to each transaction.

A row's gap is the time since the previous row of its series, over the full history. By default a
series is an instruction type across all keepers; ``gap_keys`` selects other columns. Only the first
row in each second can have a gap above zero. These *first rows* are found by an aggregation that
reduces the data before the shuffle, and there are at most 86,400 of them per series and day
regardless of table size. Each task sorts its own rows to find them, but only first rows are sorted
across tasks. When every row is needed with its gap, the rows are instead shuffled once, by hour.
When only sums are needed, just a prefix of each transaction signature is shuffled.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.functions.times import (
    HOUR,
    date_array,
    epoch_second_to_date,
    floor_to,
    is_in_dates,
)
from keeperbook.operators.joins import broadcast_if_small, skew_join
from keeperbook.operators.timeline import with_previous_second
from keeperbook.plans.transactions import HISTORY_COLUMNS, filter_by_dates, through
from keeperbook.session import materialize

BY_TYPE = ("instruction_type",)

# Sort order for rows within the same second.
TIEBREAK_COLUMNS = (
    "block_height",
    "transaction_id",
    "keeper_address",
    "instruction_type",
)

# A (type, hour) group with more rows than this is sharded across several tasks.
SHARD_ROWS = 500_000

# Target number of rows sorted per task.
TASK_ROWS = 500_000

# A signature prefix of this length is almost always enough to determine a block's first row.
_SIGNATURE_PREFIX_BYTES = 8

_ROW_COLUMNS = ("block_second", *TIEBREAK_COLUMNS)
_SHARD_KEY = ("hour", "shard", "instruction_type")


def first_rows_per_second(
    history: DataFrame, gap_keys: Sequence[str] = BY_TYPE
) -> DataFrame:
    """Return the first row of each series in each second."""
    first_row = F.min(
        F.struct(*(name for name in TIEBREAK_COLUMNS if name not in gap_keys))
    )
    first_rows = history.groupBy("block_second", *gap_keys).agg(
        first_row.alias("first")
    )
    return first_rows.select("block_second", *gap_keys, "first.*")


def _with_gaps(first_rows: DataFrame, gap_keys: Sequence[str]) -> DataFrame:
    block_second = F.col("block_second")
    gap = block_second - F.col("previous.block_second")
    return (
        with_previous_second(first_rows, gap_keys, "block_second")
        .withColumns({"activity_date": epoch_second_to_date(block_second), "gap": gap})
        .drop("previous")
    )


def first_row_gaps(history: DataFrame, gap_keys: Sequence[str] = BY_TYPE) -> DataFrame:
    """Return each second's first row with ``activity_date`` and ``gap`` (null at a series' start).

    Pass the result to functions that take ``first_rows`` to reuse it or to apply other ``gap_keys``.
    """
    return _with_gaps(first_rows_per_second(history, gap_keys), gap_keys)


def zero_gap_entries(history: DataFrame) -> DataFrame:
    """Return one entry with a ``gap`` of 0 for each date, keeper and type with activity."""
    active_keys = history.select(
        "activity_date", "keeper_address", "instruction_type"
    ).distinct()
    return active_keys.selectExpr("*", "0L AS gap")


def daily_entries(history: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Return entries by date, keeper and type whose ``gap`` sums to the credited seconds.

    This unions ``first_rows`` with ``zero_gap_entries``, which avoids shuffling the full history.
    """
    zero_entries = zero_gap_entries(history)
    return zero_entries.union(first_rows.select(*zero_entries.columns))


def _select_lag_columns(rows: DataFrame, gap: Column) -> DataFrame:
    return rows.select(
        "keeper_address",
        "instruction_type",
        "transaction_id",
        "block_height",
        F.timestamp_seconds("block_second").alias("date_time"),
        gap.alias("seconds_since_last_txn"),
    )


def _hour() -> Column:
    return floor_to(F.col("block_second"), HOUR).alias("hour")


def _compute_hourly_sizes(history: DataFrame, day_end_rows: DataFrame) -> DataFrame:
    """Compute the number of ``rows`` and ``shards`` and the ``last`` second per type and hour."""
    columns = (_hour(), "instruction_type", "block_second")
    return materialize(
        history.select(*columns)
        .union(day_end_rows.select(*columns))
        .groupBy("hour", "instruction_type")
        .agg(F.max("block_second").alias("last"), F.count("*").alias("rows"))
        .withColumn("shards", F.ceil(F.col("rows") / SHARD_ROWS))
    )


def _estimate_num_tasks(hourly_sizes: DataFrame) -> int:
    """Estimate the tasks needed to sort in memory. AQE would size them by compressed bytes."""
    rows, num_hours = hourly_sizes.agg(
        F.sum("rows"), F.size(F.collect_set("hour"))
    ).first()
    parallelism = hourly_sizes.sparkSession.sparkContext.defaultParallelism
    return max((rows or 0) // TASK_ROWS + 1, min(num_hours, parallelism))


def _with_row_fractions(hourly_sizes: DataFrame) -> DataFrame:
    """Add the fraction of a type's rows in ``earlier`` hours and the fraction ``per_shard``."""
    type_window = Window.partitionBy(*BY_TYPE)
    rows = F.col("rows")
    total = F.sum(rows).over(type_window)
    running_total = F.sum(rows).over(type_window.orderBy("hour"))
    return hourly_sizes.withColumns(
        {
            "earlier": (running_total - rows) / total,
            "per_shard": rows / F.col("shards") / total,
        }
    )


def _repartition_by_range(sharded: DataFrame, num_tasks: int) -> DataFrame:
    """Give each ``task`` an equal-sized range of every type, avoiding an extra scan for sampling."""
    # The offset varies by type, so that types with few shards do not all land in the same tasks.
    offset = F.pmod(F.hash(*BY_TYPE), F.lit(num_tasks)) / num_tasks
    shards_before = F.greatest(F.col("shard") - 1, F.lit(0))
    quantile = F.col("earlier") + F.col("per_shard") * (shards_before + offset)
    return sharded.withColumn(
        "task", (quantile * num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")


def _assign_shards(
    history: DataFrame, day_end_rows: DataFrame, hourly_sizes: DataFrame | None = None
) -> DataFrame:
    """Add each row's ``hour``, its type's last second ``before`` that hour, and a ``shard``.

    Shard 0 holds all rows of a normal hour. For a hot hour it holds each second's first row, and the
    other rows, whose gaps are 0, are hashed across further shards. Pass the result of
    ``_compute_hourly_sizes`` if available; any columns added to it are included in the output.
    """
    join_keys = ["hour", "instruction_type"]
    rows = history.select(_hour(), *_ROW_COLUMNS)
    hourly_sizes = (
        _compute_hourly_sizes(history, day_end_rows)
        if hourly_sizes is None
        else hourly_sizes
    )
    hours = with_previous_second(hourly_sizes, BY_TYPE, "hour", ["last"])
    hours = hours.withColumn("before", F.col("previous.last")).drop(
        "previous", "last", "rows"
    )
    rows = skew_join(rows, broadcast_if_small(hours), join_keys)
    is_hot = F.col("shards") > 1
    if hourly_sizes.where(is_hot).isEmpty():
        return rows.withColumn("shard", F.col("shards") - 1)
    first_rows = first_rows_per_second(rows.where(is_hot)).withColumn(
        "leads", F.lit(True)
    )
    hashed_shard = F.pmod(F.xxhash64(*_ROW_COLUMNS), F.col("shards")) + 1
    return skew_join(
        rows, broadcast_if_small(first_rows), _ROW_COLUMNS, "left"
    ).withColumn(
        "shard", F.when(is_hot & F.col("leads").isNull(), hashed_shard).otherwise(0)
    )


def _with_previous(
    partitioned: DataFrame, shard_key: Sequence[str] = _SHARD_KEY
) -> DataFrame:
    """Add the ``previous`` row and the ``gap`` to rows partitioned by a subset of ``shard_key``."""
    shard_window = Window.partitionBy(*shard_key).orderBy(*_ROW_COLUMNS)
    gap = F.col("block_second") - F.coalesce("previous.block_second", "before")
    rows = partitioned.withColumn(
        "previous", F.lag(F.struct(*_ROW_COLUMNS)).over(shard_window)
    )
    return rows.withColumn("gap", F.when(F.col("shard") == 0, gap).otherwise(0))


def _lags_by_hour(history: DataFrame, day_end_rows: DataFrame) -> DataFrame:
    """Compute time lags in one shuffle, leaving the result range-partitioned by time."""
    hourly_sizes = _compute_hourly_sizes(history, day_end_rows)
    sharded = _assign_shards(history, day_end_rows, hourly_sizes)
    rows = _with_previous(
        sharded.repartitionByRange(_estimate_num_tasks(hourly_sizes), "hour", "shard")
    )
    return _select_lag_columns(
        rows.where(~F.struct(*_ROW_COLUMNS).eqNullSafe(F.col("previous"))), F.col("gap")
    )


def daily_entries_by_prefix(history: DataFrame) -> DataFrame:
    """Compute ``daily_entries`` in one shuffle that includes only a prefix of each signature.

    If keepers tie on the prefix for a second's first row, the gap goes to an extra entry with a null
    keeper, whose ``tie`` identifies the second for ``with_tie_winners``. Otherwise ``tie`` is null.
    """
    prefix = F.substring(
        F.col("transaction_id").cast("binary"), 1, _SIGNATURE_PREFIX_BYTES
    )
    hourly_sizes = _compute_hourly_sizes(history, empty_day_ends := history.limit(0))
    sharded = _assign_shards(
        history, empty_day_ends, _with_row_fractions(hourly_sizes)
    ).withColumn("transaction_id", prefix)
    shard_key = (*_SHARD_KEY, "task")
    rows = _with_previous(
        _repartition_by_range(sharded, _estimate_num_tasks(hourly_sizes)), shard_key
    )
    tie_window = Window.partitionBy(
        *shard_key, "block_second", "block_height", "transaction_id"
    )
    keeper = F.col("keeper_address")
    gap = F.col("gap")
    is_tie_entry = F.col("tie").isNotNull()
    ties = F.when(
        F.col("is_tied"), F.array(F.lit(None), F.struct("block_second", *BY_TYPE))
    )
    return (
        rows.withColumn(
            "is_tied", (gap > 0) & (F.max(keeper).over(tie_window) != keeper)
        )
        .withColumn("tie", F.explode_outer(ties))
        .select(
            epoch_second_to_date(F.col("block_second")).alias("activity_date"),
            F.when(~is_tie_entry, keeper).alias("keeper_address"),
            "instruction_type",
            F.when(F.col("is_tied") & ~is_tie_entry, 0).otherwise(gap).alias("gap"),
            "tie",
        )
    )


def with_tie_winners(tied: DataFrame, history: DataFrame) -> DataFrame:
    """Resolve each ``tie`` to the keeper of that second's first row, using full signatures."""
    tie = F.struct("block_second", *BY_TYPE).alias("tie")
    tie_keys = broadcast_if_small(tied.select("tie.*"))
    winners = first_rows_per_second(
        skew_join(history, tie_keys, tie_keys.columns, "left_semi")
    )
    return tied.drop("keeper_address").join(
        winners.select(tie, "keeper_address"), "tie"
    )


def compute_time_lags(
    history: DataFrame, first_rows: DataFrame | None = None
) -> DataFrame:
    """Return every distinct row with ``seconds_since_last_txn``, null for a series' first row."""
    if first_rows is None:
        # Sorting by time keeps a transaction's rows adjacent, so a file stores its signature once.
        lags = _lags_by_hour(history, history.limit(0))
        return lags.sortWithinPartitions("date_time", "block_height", "transaction_id")
    # Joining on the whole row avoids hot keys and reuses the deduplication shuffle.
    gap_lookup = first_rows.select(*_ROW_COLUMNS, F.struct("gap").alias("lead")).hint(
        "shuffle_hash"
    )
    rows = (
        history.select(*_ROW_COLUMNS)
        .distinct()
        .join(gap_lookup, list(_ROW_COLUMNS), "left")
    )
    return _select_lag_columns(rows, F.expr("if(lead IS NULL, 0, lead.gap)"))


def time_lags_for_dates(
    history: DataFrame, dates: Collection[date], day_end_rows: DataFrame
) -> DataFrame:
    """Compute time lags for ``dates`` from their rows and the ``day_ends`` of other dates.

    The result is range-partitioned by time, so it can be written by date without repartitioning.
    """
    return _lags_by_hour(
        filter_by_dates(history, dates),
        day_end_rows.where(~is_in_dates("activity_date", dates)),
    )


def select_reward_relevant_rows(history: DataFrame) -> DataFrame:
    """Return a small subset of the history with the same rewards, even when other rows are added.

    It keeps each second's first row, plus one row per keeper, type and date to record activity.
    """
    columns = [
        *TIEBREAK_COLUMNS,
        *(name for name in HISTORY_COLUMNS if name not in TIEBREAK_COLUMNS),
    ]
    first_row = F.min(F.struct(*columns)).alias("row")
    first_rows = history.groupBy("block_second", "instruction_type").agg(first_row)
    activity_rows = history.groupBy(
        "keeper_address", "instruction_type", "activity_date"
    ).agg(first_row)
    return first_rows.select("row.*").unionByName(activity_rows.select("row.*"))


def day_ends(history: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the last ``block_second`` per type and active date, the only state later dates need.

    Any additional ``aggregates`` are computed in the same scan.
    """
    last_second = F.max("block_second").alias("block_second")
    return history.groupBy("instruction_type", "activity_date").agg(
        last_second, *aggregates
    )


def _neighbour_date(offset: int) -> Column:
    type_window = Window.partitionBy("instruction_type").orderBy("activity_date")
    return F.lead("activity_date", offset).over(type_window)


def find_preceding_day_ends(history: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return enough ``day_ends`` to compute the gaps on ``dates``.

    Normally every type also ran the day before, so a nightly run reads two days. All earlier
    history is scanned only if a type was inactive for a whole day.
    """
    previous_dates = {day - timedelta(days=1) for day in dates if day > date.min}
    recent = materialize(
        day_ends(filter_by_dates(history, {*dates, *previous_dates})).withColumn(
            "before", _neighbour_date(-1)
        )
    )
    active_previous_day = F.col("before").eqNullSafe(F.date_sub("activity_date", 1))
    if recent.where(
        is_in_dates("activity_date", dates) & ~active_previous_day
    ).isEmpty():
        return recent.drop("before")
    return day_ends(through(history, max(dates)))


def first_row_gaps_for_dates(
    history: DataFrame, dates: Collection[date], day_end_rows: DataFrame
) -> DataFrame:
    """Compute ``first_row_gaps`` for ``dates`` from their rows and other dates' ``day_ends``."""
    is_target_date = is_in_dates("activity_date", dates)
    first_rows = first_rows_per_second(filter_by_dates(history, dates)).unionByName(
        day_end_rows.where(~is_target_date), allowMissingColumns=True
    )
    return _with_gaps(first_rows, BY_TYPE).where(is_target_date)


def dates_affected_by(new_rows: DataFrame, day_end_rows: DataFrame) -> list[date]:
    """Return the dates whose gaps ``new_rows`` can change.

    These are the rows' own dates and the next active date of their types, whose first gap may
    shrink. ``day_end_rows`` must already reflect the new rows.
    """
    join_keys = ["instruction_type", "activity_date"]
    changed_dates, next_dates = (
        day_end_rows.withColumn("next_date", _neighbour_date(1))
        .join(new_rows.select(*join_keys).distinct(), join_keys, "left_semi")
        .agg(F.collect_set("activity_date"), F.collect_set("next_date"))
        .first()
    )
    return sorted({*changed_dates, *next_dates})


def dates_dependent_on(
    changed_dates: Collection[date], day_end_rows: DataFrame
) -> list[date]:
    """Return ``changed_dates`` plus every type's next active date after each of them.

    Gaps on all other dates are unaffected, whether rows were inserted or deleted.
    """
    day = F.col("activity_date")
    spans = day_end_rows.select(day, _neighbour_date(-1).alias("before"))
    is_affected = F.exists(
        date_array(changed_dates), lambda d: d.between(F.coalesce("before", d), day)
    )
    return sorted(
        {*changed_dates, *spans.where(is_affected).agg(F.collect_set(day)).first()[0]}
    )
