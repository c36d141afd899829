"""Audit queries for ingestion and payouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keeperbook.audits import drift, loads, payouts
from keeperbook.jobs.treasury import reconcile_payouts
from keeperbook.plans.transactions import HISTORY_COLUMNS, through
from keeperbook.plans.windows import parse_delivery
from keeperbook.queries.common import (
    LAST_CLOSED_DAY,
    load_history,
    load_instructions,
    load_rates,
)
from keeperbook.sinks.store import Store
from keeperbook.sources.inputs import Inputs


def duplicate_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates per window file caused by reruns, backfills and overlapping boundaries."""
    return loads.count_duplicates_by_file(Inputs(spark, data_dir).keeper_transactions())


def signature_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions recorded with conflicting blocks, timestamps or keepers."""
    return loads.find_conflicting_signatures(load_history(spark, data_dir))


def clock_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks whose timestamps are out of order relative to block height."""
    return loads.find_block_time_anomalies(load_history(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ingestion delay of each date's transactions."""
    return loads.compute_ingestion_delays(load_history(spark, data_dir))


def refetch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows missing from either the history or the refetch, per refetched window."""
    delivery = parse_delivery(Inputs(spark, data_dir).api_responses())
    return loads.compare_refetch(delivery, load_history(spark, data_dir))


def file_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each window was written to both the table and the object store."""
    inputs = Inputs(spark, data_dir)
    return loads.compare_files(inputs.keeper_transactions(), inputs.stored_objects())


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in API responses."""
    return drift.profile_response_fields(Inputs(spark, data_dir).api_responses())


def unknown_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload prefixes that do not map to an instruction type."""
    return drift.find_unknown_prefixes(load_instructions(spark, data_dir))


def pool_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Check whether each date's reward pools were fully paid out, and report the reason if not."""
    return payouts.reconcile_pools(
        load_history(spark, data_dir), load_rates(spark, data_dir), as_of
    )


def payout_reconciliation(
    spark: SparkSession, data_dir: str, last: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Compute each wallet's underpayment or overpayment, including refetched rows."""
    inputs = Inputs(spark, data_dir)
    refetched = parse_delivery(inputs.api_responses()).rows.select(*HISTORY_COLUMNS)
    history = load_history(spark, data_dir).select(*HISTORY_COLUMNS).union(refetched)
    rates = inputs.reward_rates()
    transfers = inputs.token_transfers()
    return reconcile_payouts(Store.scratch(spark), history, rates, transfers, last)


def late_row_reward_drift(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Compare the rewards as of each nightly close with those from the complete history."""
    return payouts.compute_nightly_drift(
        load_history(spark, data_dir), load_rates(spark, data_dir), as_of
    )


def hole_windfalls(
    spark: SparkSession, data_dir: str, as_of: date = LAST_CLOSED_DAY
) -> DataFrame:
    """Find rewards paid for time ranges that were never ingested."""
    inputs = Inputs(spark, data_dir)
    history = through(load_history(spark, data_dir), as_of)
    return payouts.windfalls(history, inputs.reward_rates(), inputs.stored_objects())


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample, stratified by date and type, to verify on-chain before payout."""
    return payouts.stratified_sample(load_history(spark, data_dir), seed=seed)
