"""Queries that fetch, validate and ingest instructions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeperbook.config import TRACKED_PROGRAM, WINDOW_SECONDS
from keeperbook.functions.object_names import (
    parse_raw_folder_date,
    build_window_file_name,
)
from keeperbook.jobs import history, ingest
from keeperbook.plans import listing, transactions, windows
from keeperbook.plans.transactions import TRANSACTION_COLUMNS
from keeperbook.queries.common import (
    COVERAGE_GAP_END,
    COVERAGE_GAP_START,
    load_history,
    load_instructions,
    bootstrap_store,
)
from keeperbook.session import run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.sources import api, instructions
from keeperbook.sources.inputs import Inputs


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed API responses and return the keeper transactions written."""
    store = Store.scratch(spark)
    ingest.ingest_responses(store, Inputs(spark, data_dir).api_responses())
    return ingest.read_ingested_rows(store)


def ingest_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume live ingestion after the last stored file and return the processed windows."""
    store = Store.scratch(spark)
    inputs = Inputs(spark, data_dir)
    ingest.catch_up(store, inputs.stored_objects(), inputs.api_responses())
    object_name = build_window_file_name(
        F.col("window_start"), F.col("window_end")
    ).alias("object_name")
    return store.manifest.read().select(
        "window_start", "window_end", object_name, "row_count"
    )


def ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = COVERAGE_GAP_START,
    end: datetime = COVERAGE_GAP_END,
) -> DataFrame:
    """Backfill a time range and return its raw rows, including duplicates."""
    store = Store.scratch(spark)
    ingest.backfill(store, Inputs(spark, data_dir).api_responses(), start, end)
    return store.raw_windows.read().select("window_start", *TRANSACTION_COLUMNS)


def repair_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing windows where possible and report which ranges are filled or still open."""
    return ingest.backfill_missing_windows(
        bootstrap_store(spark, data_dir), Inputs(spark, data_dir).api_responses()
    )


def transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, merge in the refetched rows and report each row's source."""
    store = Store.scratch(spark)
    delivery, _ = run_concurrently(
        spark,
        lambda: windows.parse_delivery(Inputs(spark, data_dir).api_responses()),
        lambda: store.transactions.insert_new(load_history(spark, data_dir)),
    )
    return history.merge_transactions(store, delivery.rows)


def daily_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by each source file's directory date and return the daily table."""
    store = Store.scratch(spark)
    keeper_transactions = Inputs(spark, data_dir).keeper_transactions()
    raw = keeper_transactions.withColumn(
        "window_date", parse_raw_folder_date(F.col("source_file"))
    )
    history.compact_days(store, raw=raw)
    return store.daily_transactions.read()


def transaction_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the history and return the quarantined rows with their rejection reasons."""
    store = Store.scratch(spark)
    history.import_history(store, Inputs(spark, data_dir).keeper_transactions())
    return store.quarantined_transactions.read()


def windowed_source(
    spark: SparkSession,
    data_dir: str,
    start: datetime = COVERAGE_GAP_START,
    end: datetime = COVERAGE_GAP_END,
    window_seconds: int = WINDOW_SECONDS,
    fetcher: api.Fetcher | None = None,
) -> DataFrame:
    """Fetch a time range, replaying landed responses by default, and report on each window."""
    window_range = api.WindowRange(start, end, window_seconds)
    fetcher = fetcher or api.make_replay_fetcher(
        Inputs(spark, data_dir).api_responses()
    )
    return api.build_fetch_report(window_range, api.fetch_range(window_range, fetcher))


def response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and return the validation result for every response."""
    responses = Inputs(spark, data_dir).api_responses()
    validation_results = ingest.validate_responses(Store.scratch(spark), responses)
    return validation_results.select(
        "response_id", "window_start", "verdict", "instruction_count"
    )


def flatten_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the accepted responses into one typed row per instruction."""
    return instructions.flatten_responses(Inputs(spark, data_dir).api_responses())


def source_filter(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2022, 6, 16, tzinfo=UTC),
    end: datetime = datetime(2022, 6, 23, tzinfo=UTC),
    program: str = TRACKED_PROGRAM,
) -> DataFrame:
    """Filter the feed to one program's successful instructions within a time range."""
    return transactions.filter_successful_between(
        load_instructions(spark, data_dir), start, end, program
    ).select(
        F.timestamp_seconds("block_second").alias("date_time"),
        "block_height",
        "transaction_id",
        "fee_payer",
        "payload",
        "accounts_count",
    )


def classify_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a type and reward class to each of the tracked program's instructions."""
    classified = transactions.classify(
        transactions.filter_by_program(load_instructions(spark, data_dir))
    )
    return classified.select(
        "transaction_id", "prefix", "instruction_type", "reward_class"
    )


def feed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keeper transactions in the feed."""
    keeper_history = transactions.build_keeper_history(
        load_instructions(spark, data_dir)
    )
    return keeper_history.select(*TRANSACTION_COLUMNS).distinct()


def window_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each requested window's status and row count, and return the manifest."""
    store = Store.scratch(spark)
    delivery = windows.parse_delivery(Inputs(spark, data_dir).api_responses())
    store.manifest.upsert(
        windows.build_manifest_entries(delivery.requests(), delivery.rows)
    )
    return store.manifest.read()


def window_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and window bounds from each object name and flag nonstandard names."""
    return listing.parse_object_names(Inputs(spark, data_dir).stored_objects())


def resume_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next window to fetch and the first coverage gap before it."""
    return listing.compute_resume_cursor(Inputs(spark, data_dir).stored_objects())


def ingested_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates that have raw files and whether each is closed and compacted."""
    return listing.ingested_dates(Inputs(spark, data_dir).stored_objects())


def missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing time ranges that need a backfill."""
    return listing.holes(Inputs(spark, data_dir).stored_objects())
