"""Reports that require the unfiltered feed: failures, compute cost and wallet roles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.config import (
    KEEPER_PREFIXES,
    KNOWN_PREFIXES,
    TRACKED_PROGRAM,
    TRADING_PREFIXES,
)
from keeperbook.functions.instructions import (
    extract_compute_units,
    has_prefix,
    get_instruction_type,
)
from keeperbook.operators.percentiles import summarize_values
from keeperbook.plans.profiles import fees
from keeperbook.plans.transactions import (
    filter_keeper_calls,
    filter_by_program,
    with_block_time,
)
from keeperbook.sources.instructions import flatten_feed


def compute_failure_costs(
    instructions: DataFrame, program: str = TRACKED_PROGRAM
) -> DataFrame:
    """Return each wallet's fees lost on failed keeper transactions and its most frequent error."""
    calls = filter_keeper_calls(instructions, program).dropna(
        subset=["keeper_address", "transaction_id"]
    )
    has_failed = ~F.col("success")
    failed_count = F.count_if("failed")
    counts = (
        calls.groupBy("keeper_address", "transaction_id")
        .agg(F.max(has_failed).alias("failed"))
        .groupBy("keeper_address")
        .agg(
            F.count("*").alias("transactions"),
            failed_count.alias("failed_transactions"),
            (failed_count / F.count("*")).alias("failure_rate"),
            fees(failed_count).alias("failed_sol_burn"),
        )
    )
    top_errors = (
        calls.where(has_failed & F.col("log_result").isNotNull())
        .groupBy("keeper_address", "log_result")
        .agg(F.count_distinct("transaction_id").alias("count"))
        .groupBy("keeper_address")
        .agg(
            F.min_by("log_result", F.struct(-F.col("count"), "log_result")).alias(
                "top_error"
            )
        )
    )
    return counts.join(top_errors, "keeper_address", "left")


def summarize_daily_compute_units(
    feed: DataFrame, program: str = TRACKED_PROGRAM
) -> DataFrame:
    """Summarize the compute units logged by successful calls, per date and instruction type.

    Rows that differ only in ``received_at`` are deduplicated. Logs are compared by SHA-256 digest,
    so they are read in full but never shuffled.
    """
    log = F.col("log").withField("logs", F.unhex(F.sha2("log.logs", 256))).alias("log")
    dedup_key = F.struct(
        *(col for col in feed.columns if col not in ("log", "received_at")), log
    )
    instructions = flatten_feed(feed.withColumn("content", dedup_key), keep=["content"])
    payload = F.col("payload")
    units = F.col("units")
    frequency = F.col("frequency")
    is_successful_known_call = F.col("success") & has_prefix(payload, KNOWN_PREFIXES)
    calls = (
        with_block_time(
            filter_by_program(instructions, program).where(is_successful_known_call)
        )
        .select(
            "activity_date",
            get_instruction_type(payload, KNOWN_PREFIXES).alias("instruction_type"),
            extract_compute_units(F.col("log_logs")).alias("units"),
            "content",
        )
        .distinct()
    )
    return summarize_values(
        calls,
        ["activity_date", "instruction_type"],
        "units",
        {"median_units": 50, "p95_units": 95, "max_units": 100},
        F.sum(F.when(units.isNotNull(), frequency).otherwise(0)).alias("measured"),
        F.sum(F.when(units.isNull(), frequency).otherwise(0)).alias("unmeasured"),
        F.sum(units * frequency).alias("total_units"),
    )


def classify_wallet_roles(
    instructions: DataFrame, program: str = TRACKED_PROGRAM
) -> DataFrame:
    """Classify each wallet as keeper, trader, both or neither.

    A wallet with both roles may earn rewards for clearing its own orders.
    """
    payload = F.col("payload")
    conditions = {
        "keeper_transactions": has_prefix(payload, KEEPER_PREFIXES),
        "trading_transactions": has_prefix(payload, TRADING_PREFIXES),
        "other_transactions": payload.isNull() | ~has_prefix(payload, KNOWN_PREFIXES),
    }
    is_keeper = F.col("keeper_transactions") > 0
    is_trader = F.col("trading_transactions") > 0
    role = (
        F.when(is_keeper & is_trader, "both")
        .when(is_keeper, "keeper")
        .when(is_trader, "trader")
        .otherwise("neither")
    )
    return (
        filter_by_program(instructions, program)
        .where("success")
        .dropna(subset=["fee_payer", "transaction_id"])
        .groupBy(F.col("fee_payer").alias("wallet_address"), "transaction_id")
        .agg(*(F.max(condition).alias(name) for name, condition in conditions.items()))
        .groupBy("wallet_address")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
        .select("wallet_address", role.alias("wallet_role"), *conditions)
    )
