"""Audits for duplicates, conflicts, ingestion delays and partial loads in transaction history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.config import MARKER_BYTES, WINDOW_SECONDS
from keeperbook.functions.object_names import is_window_file
from keeperbook.functions.times import DAY, HOUR, epoch_second_to_date, floor_to
from keeperbook.operators.joins import broadcast_if_small, skew_join
from keeperbook.operators.percentiles import summarize_values
from keeperbook.operators.ranking import with_global_row_number
from keeperbook.plans.transactions import TRANSACTION_COLUMNS, filter_by_dates
from keeperbook.plans.windows import WINDOW_COLUMNS, Delivery

_BLOCKS_PER_TASK = 5_000


def count_duplicates_by_file(transactions: DataFrame) -> DataFrame:
    """Count each file's distinct records, duplicates and records that also appear in other files.

    Invalid rows are included. Shared records are counted by subtracting those exclusive to the
    file, which avoids a potentially skewed join on the record columns.
    """
    load_counts = (
        transactions.groupBy("source_file", "loaded_at", *TRANSACTION_COLUMNS)
        .count()
        .groupBy("source_file", "loaded_at")
        .agg(F.sum("count").alias("rows"), F.count("*").alias("loaded_records"))
    )
    file_records = transactions.select("source_file", *TRANSACTION_COLUMNS).distinct()
    exclusive_records = (
        file_records.groupBy(*TRANSACTION_COLUMNS)
        .agg(F.count("*").alias("exclusive"), F.max("source_file").alias("source_file"))
        .where(F.col("exclusive") == 1)
        .select("source_file", "exclusive")
    )
    row_count = F.sum("rows")
    loaded_count = F.sum("loaded_records")
    record_count = F.count("record")
    return (
        load_counts.unionByName(exclusive_records, allowMissingColumns=True)
        .unionByName(
            file_records.selectExpr("source_file", "1 AS record"),
            allowMissingColumns=True,
        )
        .groupBy("source_file")
        .agg(
            row_count.alias("row_count"),
            F.count("rows").alias("loads"),
            record_count.alias("records"),
            (row_count - loaded_count).alias("repeats_within_load"),
            (loaded_count - record_count).alias("repeats_across_loads"),
            (record_count - F.count("exclusive")).alias("records_in_other_files"),
        )
    )


def find_conflicting_signatures(history: DataFrame) -> DataFrame:
    """Find transactions with conflicting heights, times or keepers, which could be paid twice.

    A cheap min/max aggregation finds the conflicts first, so the three distinct counts only run
    on the affected rows.
    """
    record = F.struct("block_height", "block_second", "keeper_address")
    conflicting_ids = (
        history.groupBy("transaction_id")
        .agg((F.min(record) != F.max(record)).alias("differs"))
        .where("differs")
        .select("transaction_id")
    )
    return (
        skew_join(
            history,
            broadcast_if_small(conflicting_ids),
            ["transaction_id"],
            "left_semi",
        )
        .groupBy("transaction_id")
        .agg(
            F.count_distinct("block_height").alias("heights"),
            F.count_distinct("block_second").alias("times"),
            F.count_distinct("keeper_address").alias("keepers"),
            F.min("block_height").alias("first_height"),
            F.max("block_height").alias("last_height"),
        )
    )


def _neighbor_median(column: str, step: int, window: Window) -> Column:
    """Return the median over the three preceding or following blocks.

    If there are only two, use the value that is less likely to flag an anomaly.
    """
    values = F.array_compact(
        F.array(*(F.lead(column, n * step).over(window) for n in (1, 2, 3)))
    )
    return F.get(F.sort_array(values, asc=step > 0), 1)


def find_block_time_anomalies(history: DataFrame) -> DataFrame:
    """Find out-of-order block times and report their ``direction`` and ``seconds_off``.

    A time is ``behind`` if it is earlier than the median of the previous three blocks by height,
    and ``ahead`` if it is later than the median of the next three. Using medians keeps a single
    outlier from flagging its neighbors. Gaps are computed in recorded time order, so anomalous
    rows have their gaps measured against the wrong neighbors.
    """
    blocks = history.groupBy("block_height").agg(
        F.min("block_second").alias("earliest"), F.max("block_second").alias("latest")
    )
    row_num = F.col("place")
    window = Window.partitionBy("stretch").orderBy("place")
    # Replicate boundary blocks into the adjacent bucket so the window sees all their neighbors.
    bucket_ids = F.array(
        *(F.floor((row_num + offset) / _BLOCKS_PER_TASK) for offset in (-3, 3))
    )
    return (
        with_global_row_number(blocks, ["block_height"], "place")
        .withColumn("stretch", F.explode(F.array_distinct(bucket_ids)))
        .withColumn(
            "behind", _neighbor_median("earliest", -1, window) - F.col("earliest")
        )
        .withColumn("ahead", F.col("latest") - _neighbor_median("latest", 1, window))
        .where(F.col("stretch") == F.floor(row_num / _BLOCKS_PER_TASK))
        .selectExpr(
            "block_height",
            "stack(2, timestamp_seconds(earliest), 'behind', behind,"
            " timestamp_seconds(latest), 'ahead', ahead) AS (block_time, direction, seconds_off)",
        )
        .where("seconds_off > 0")
    )


def compute_ingestion_delays(history: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from block time to first load for each date.

    ``history`` must include ``loaded_at``.
    """
    delays = history.groupBy(
        "block_second",
        "block_height",
        "keeper_address",
        "instruction_type",
        "transaction_id",
    ).agg(
        epoch_second_to_date(F.col("block_second")).alias("activity_date"),
        (F.unix_seconds(F.min("loaded_at")) - F.col("block_second")).alias("delay"),
    )
    frequency = F.col("frequency")
    percentiles = {"median_delay": 50, "p99_delay": 99, "max_delay": 100}
    return summarize_values(
        delays,
        ["activity_date"],
        "delay",
        percentiles,
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(F.col("delay") > HOUR, frequency).otherwise(0)).alias(
            "over_one_hour"
        ),
        F.sum(F.when(F.col("delay") > DAY, frequency).otherwise(0)).alias(
            "over_one_day"
        ),
    )


def compare_refetch(delivery: Delivery, history: DataFrame) -> DataFrame:
    """Count matched, fetched-only and stored-only rows for each window with an accepted response.

    The history is filtered to the windows' dates, then range-joined using ten-minute buckets.
    """
    fetched_windows = (
        delivery.requests().where("accepted").select(*WINDOW_COLUMNS).distinct()
    )
    start = F.col("window_start")
    end = F.col("window_end")
    bucket_starts = F.sequence(
        floor_to(F.unix_seconds(start), WINDOW_SECONDS),
        F.unix_seconds(end),
        F.lit(WINDOW_SECONDS),
    )
    buckets = broadcast_if_small(
        fetched_windows.withColumn(
            "slot", F.explode(F.when(end > start, bucket_starts))
        )
    )
    dates = buckets.agg(F.collect_set(epoch_second_to_date(F.col("slot")))).first()[0]
    block_time = F.timestamp_seconds("block_second")
    stored_rows = (
        filter_by_dates(history, dates)
        .withColumn("slot", floor_to(F.col("block_second"), WINDOW_SECONDS))
        .join(buckets, "slot")
        .where((block_time >= start) & (block_time < end))
    )
    key_columns = [*WINDOW_COLUMNS, *TRANSACTION_COLUMNS]
    presence_flags = (
        delivery.rows.select(*key_columns, F.lit(True).alias("fetched"))
        .union(stored_rows.select(*key_columns, F.lit(False)))
        .groupBy(*key_columns)
        .agg(F.max("fetched").alias("fetched"), (~F.min("fetched")).alias("stored"))
    )
    was_fetched = F.col("fetched")
    was_stored = F.col("stored")
    return (
        presence_flags.unionByName(fetched_windows, allowMissingColumns=True)
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            F.count_if(was_fetched & was_stored).alias("in_both"),
            F.count_if(was_fetched & ~was_stored).alias("only_fetched"),
            F.count_if(was_stored & ~was_fetched).alias("only_stored"),
        )
    )


def compare_files(transactions: DataFrame, objects: DataFrame) -> DataFrame:
    """Reconcile the table with the object listing, returning a status per window or source file."""
    name = F.col("object_name")
    size = F.col("size_bytes")
    row_count = F.col("row_count")
    counts_by_file = transactions.groupBy(
        F.col("source_file").alias("object_name")
    ).agg(F.count("*").alias("row_count"))
    status = (
        F.when(size.isNull(), "not_listed")
        .when((size < MARKER_BYTES) & (row_count > 0), "marker_with_rows")
        .when((size >= MARKER_BYTES) & (row_count == 0), "no_rows")
        .otherwise("ok")
    )
    return (
        counts_by_file.join(objects, "object_name", "full")
        .fillna({"row_count": 0})
        .where((row_count > 0) | is_window_file(name))
        .select(name, row_count, size, status.alias("status"))
    )
