"""Service-level metrics for the program: volume, outages, freshness and order latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.config import KNOWN_PREFIXES, TRACKED_PROGRAM, WINDOW_SECONDS
from keeperbook.functions.instructions import get_instruction_type
from keeperbook.functions.object_names import parse_file_start, build_window_file_name
from keeperbook.functions.times import (
    DAY,
    HOUR,
    WEEK,
    epoch_second_to_date,
    floor_to,
    get_day_starts,
    add_seconds,
)
from keeperbook.operators.grids import fill_with_zeros
from keeperbook.operators.joins import skew_join
from keeperbook.operators.percentiles import histogram_percentile
from keeperbook.operators.timeline import running_extremes, with_previous_second
from keeperbook.plans.transactions import (
    deduplicate_without_time_text,
    filter_by_program,
    with_block_time,
)
from keeperbook.session import materialize

OUTAGE_SECONDS = 600
FRESH_SECONDS = 60


def compute_window_activity(
    history: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count rows, transactions and keepers per tumbling window, including empty windows."""
    counts = (
        deduplicate_without_time_text(history)
        .groupBy(floor_to(F.col("block_second"), window_seconds).alias("start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("transactions"),
            F.count_distinct("keeper_address").alias("keepers"),
        )
    )
    return fill_with_zeros(counts, "start", window_seconds).select(
        F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + window_seconds).alias("window_end"),
        "row_count",
        "transactions",
        "keepers",
    )


def compute_hourly_volume(history: DataFrame) -> DataFrame:
    """Count distinct ``rows`` per type and ``hour`` (in epoch seconds), omitting empty hours."""
    return (
        deduplicate_without_time_text(history)
        .groupBy(
            "instruction_type", floor_to(F.col("block_second"), HOUR).alias("hour")
        )
        .agg(F.count("*").alias("rows"))
    )


def detect_volume_anomalies(
    history: DataFrame, factor: int = 3, min_difference: int = 10
) -> DataFrame:
    """Find hours whose volume spikes or drops against the same-hour median of the prior seven days.

    Each count is exploded to the seven hours whose baseline includes it. An hour with no resulting
    rows has zero volume and baseline and cannot be anomalous, so no dense hourly grid is needed.
    """
    volume = materialize(compute_hourly_volume(history))
    first_hour, last_hour = (
        volume.agg(agg_fn("hour")).scalar() for agg_fn in (F.min, F.max)
    )
    count = F.col("row_count")
    baseline = F.col("baseline")
    days_later = F.col("days_later")
    prior_counts = F.sort_array(
        F.collect_list(F.when(days_later > 0, F.col("rows"))), asc=False
    )
    kind = F.when(count >= factor * baseline, "spike").when(
        baseline >= factor * count, "drop"
    )
    return (
        volume.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy("instruction_type", (F.col("hour") + days_later * DAY).alias("start"))
        .agg(
            F.sum(F.when(days_later == 0, F.col("rows")).otherwise(0)).alias(
                "row_count"
            ),
            F.coalesce(F.get(prior_counts, 3), F.lit(0)).alias("baseline"),
        )
        .where(kind.isNotNull() & (F.abs(count - baseline) >= min_difference))
        .where(F.col("start").between(first_hour + WEEK, last_hour))
        .select(
            "instruction_type",
            F.timestamp_seconds("start").alias("hour_start"),
            count,
            baseline,
            kind.alias("anomaly_kind"),
        )
    )


def outages(
    history: DataFrame, objects: DataFrame, threshold: int = OUTAGE_SECONDS
) -> DataFrame:
    """Find each type's gaps over ``threshold`` seconds and count the unloaded windows in each.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is pre-aggregated to
    its first and last row.
    """
    sort_key = F.struct(
        "block_second", "block_height", "transaction_id", "keeper_address"
    )
    buckets = history.groupBy(
        floor_to(F.col("block_second"), threshold).alias("period"), "instruction_type"
    ).agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    start, end = F.col("start"), F.col("end")
    outage_gaps = (
        with_previous_second(buckets, ["instruction_type"], "period", ["last"])
        .select(
            "instruction_type",
            F.col("previous.last.block_second").alias("start"),
            F.col("first.block_second").alias("end"),
            F.col("previous.last.keeper_address").alias("last_keeper"),
            F.col("first.keeper_address").alias("credited_keeper"),
        )
        .where(end - start > threshold)
    )

    name = F.col("object_name")
    file_start = F.col("window_start")
    file_start_second = F.unix_seconds(file_start)
    loaded_by_day = (
        objects.withColumn("window_start", parse_file_start(name))
        .where(file_start_second % WINDOW_SECONDS == 0)
        .where(
            name
            == build_window_file_name(
                file_start, add_seconds(file_start, WINDOW_SECONDS)
            )
        )
        .groupBy(floor_to(file_start_second, DAY).alias("midnight"))
        .agg(F.collect_set(file_start_second).alias("loaded"))
    )
    loaded_in_gap = F.filter(
        "loaded", lambda window: window.between(start, end - WINDOW_SECONDS)
    )
    num_windows = F.floor(end / WINDOW_SECONDS) - F.ceil(start / WINDOW_SECONDS)
    return (
        outage_gaps.withColumn("midnight", F.explode(get_day_starts(start, end)))
        .join(loaded_by_day, "midnight", "left")
        .groupBy(*outage_gaps.columns)
        .agg(
            F.coalesce(F.sum(F.array_size(loaded_in_gap)), F.lit(0)).alias(
                "loaded_windows"
            )
        )
        .select(
            "instruction_type",
            F.timestamp_seconds(start).alias("outage_start"),
            F.timestamp_seconds(end).alias("outage_end"),
            (end - start).alias("outage_seconds"),
            "last_keeper",
            "credited_keeper",
            (F.greatest(num_windows, F.lit(0)) - F.col("loaded_windows")).alias(
                "unloaded_windows"
            ),
        )
    )


def compute_gap_quantiles(history: DataFrame) -> DataFrame:
    """Compute the count, p50, p90, p99 and maximum of the gaps per date and instruction type.

    Only the row count per second is needed: one row has the gap and the rest have 0. A day has at
    most a few hundred distinct gaps, so an exact histogram is as small as an approximate sketch.
    """
    group_cols = ["activity_date", "instruction_type"]
    counts = (
        deduplicate_without_time_text(history)
        .groupBy("block_second", *group_cols)
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    return (
        with_previous_second(counts, ["instruction_type"], "block_second")
        .selectExpr(
            *group_cols,
            "stack(2, block_second - previous.block_second, 1L, 0L, count - 1) AS (gap, n)",
        )
        .where("gap IS NOT NULL AND n > 0")
        .groupBy(*group_cols, "gap")
        .agg(F.sum("n").alias("n"))
        .withColumns(
            {
                "through": F.sum("n").over(group_window.orderBy("gap")),
                "gap_count": F.sum("n").over(group_window),
            }
        )
        .groupBy(*group_cols, "gap_count")
        .agg(
            *(
                histogram_percentile("gap", "through", "gap_count", percent).alias(
                    f"p{percent}_gap"
                )
                for percent in (50, 90, 99)
            ),
            F.max("gap").alias("max_gap"),
        )
    )


def compute_freshness(history: DataFrame) -> DataFrame:
    """Count the seconds per date and type when the latest call was less than a minute old.

    A non-empty minute is fresh from its first row onward, and freshness carries over into the next
    minute up to the offset of its last row. This avoids a sort.
    """
    offset = F.pmod("block_second", F.lit(FRESH_SECONDS))
    minute_buckets = history.groupBy(
        "instruction_type",
        floor_to(F.col("block_second"), FRESH_SECONDS).alias("start"),
    ).agg((FRESH_SECONDS - F.min(offset)).alias("own"), F.max(offset).alias("carried"))
    return (
        minute_buckets.selectExpr(
            "instruction_type",
            f"stack(2, start, own, start + {FRESH_SECONDS}, carried) AS (start, seconds)",
        )
        .groupBy("instruction_type", "start")
        .agg(F.least(F.sum("seconds"), F.lit(FRESH_SECONDS)).alias("seconds"))
        .groupBy(
            epoch_second_to_date(F.col("start")).alias("activity_date"),
            "instruction_type",
        )
        .agg(
            F.sum("seconds").alias("fresh_seconds"),
            (F.sum("seconds") / DAY).alias("fresh_share"),
        )
        .where(F.col("fresh_seconds") > 0)
    )


def compute_order_latencies(
    instructions: DataFrame, program: str = TRACKED_PROGRAM
) -> DataFrame:
    """Compute each order's cached price age and latency to the next ``ConsumeEvents`` call."""
    calls = with_block_time(
        filter_by_program(instructions, program)
        .where("success")
        .dropna(subset=["transaction_id", "fee_payer"])
        .withColumn("type", get_instruction_type(F.col("payload"), KNOWN_PREFIXES))
        .where(F.col("type").isin("PlacePerpOrder", "CachePrices", "ConsumeEvents"))
    )
    second = F.col("block_second")
    call_type = F.col("type")
    # ConsumeEvents only applies to strictly earlier orders, so shift it back by one second.
    effective_second = F.when(call_type == "ConsumeEvents", second - 1).otherwise(
        second
    )
    timeline = calls.groupBy(effective_second.alias("moment")).agg(
        F.max(call_type == "PlacePerpOrder").alias("has_orders"),
        F.max(F.when(call_type == "CachePrices", second)).alias("priced"),
        F.min(
            F.when(call_type == "ConsumeEvents", F.struct(second, "fee_payer"))
        ).alias("consumed"),
    )
    as_of_lookup = (
        running_extremes(
            timeline, "moment", max_so_far=["priced"], min_from_here=["consumed"]
        )
        .where("has_orders")
        .withColumnRenamed("moment", "block_second")
    )
    orders = (
        calls.where(call_type == "PlacePerpOrder")
        .select("transaction_id", second)
        .distinct()
    )
    return skew_join(orders, as_of_lookup, ["block_second"]).select(
        "transaction_id",
        F.timestamp_seconds(second).alias("order_time"),
        (second - F.col("priced")).alias("price_age_seconds"),
        (F.col("consumed.block_second") - second).alias("wait_seconds"),
        F.col("consumed.fee_payer").alias("consumer_address"),
    )
