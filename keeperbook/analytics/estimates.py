"""Approximate metrics from mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.plans.transactions import with_block_time

# 2 ** 14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14


def activity_sketches(history: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of keepers and transactions per date and instruction type."""
    return history.groupBy("activity_date", "instruction_type").agg(
        F.hll_sketch_agg(F.xxhash64("keeper_address"), _REGISTER_BITS).alias("keepers"),
        F.hll_sketch_agg(F.xxhash64("transaction_id"), _REGISTER_BITS).alias(
            "transactions"
        ),
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct keepers (daily, rolling 7-day, cumulative) and cumulative transactions."""
    running_window = Window.partitionBy("instruction_type").orderBy("day")
    metric_sketches = {
        "keepers_day": F.col("keepers"),
        "keepers_7d": F.hll_union_agg("keepers").over(
            running_window.rangeBetween(-6, 0)
        ),
        "keepers_to_date": F.hll_union_agg("keepers").over(running_window),
        "transactions_to_date": F.hll_union_agg("transactions").over(running_window),
    }
    return sketches.withColumn("day", F.unix_date("activity_date")).select(
        "activity_date",
        "instruction_type",
        *(
            F.hll_sketch_estimate(sketch).alias(name)
            for name, sketch in metric_sketches.items()
        ),
    )


def find_frequent_payers(instructions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: wallets that pay for at least ``min_share`` of a date's rows.

    Wallets below half that share are never returned. A frequent-items sketch with 40 / min_share
    counters has an error under a tenth of ``min_share``, so the threshold is set at the midpoint
    of the tolerance range.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    return (
        with_block_time(instructions.where(F.col("fee_payer").isNotNull()))
        .groupBy("activity_date")
        .agg(
            F.expr(f"approx_top_k(fee_payer, {top_k}, {max_items_tracked})").alias(
                "busiest"
            ),
            F.count("*").alias("day_rows"),
        )
        .select(
            "activity_date",
            F.inline("busiest").alias("fee_payer", "estimated_rows"),
            "day_rows",
        )
        .where(F.col("estimated_rows") >= 0.75 * min_share * F.col("day_rows"))
    )
