"""Default parameters and shared input loaders for the built-in queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from keeperbook.plans.rewards import rewards_through
from keeperbook.plans.totals import totals_as_of
from keeperbook.plans.transactions import usable
from keeperbook.session import run_concurrently
from keeperbook.sinks.store import Store
from keeperbook.sources.inputs import Inputs
from keeperbook.sources.instructions import flatten_feed

LAST_CLOSED_DAY = date(2022, 6, 12)

# Time range that live ingestion never fetched.
COVERAGE_GAP_START = datetime(2022, 5, 4, tzinfo=UTC)
COVERAGE_GAP_END = datetime(2022, 5, 5, 3, 30, tzinfo=UTC)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the transaction history."""
    return usable(Inputs(spark, data_dir).keeper_transactions())


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reward pool schedule."""
    return Inputs(spark, data_dir).reward_rates()


def load_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the instruction feed."""
    return flatten_feed(Inputs(spark, data_dir).chain_instructions())


def load_rewards(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Compute daily rewards from the transaction history through ``as_of``."""
    return rewards_through(
        load_history(spark, data_dir), load_rates(spark, data_dir), as_of
    )


def load_totals(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Compute cumulative reward totals through ``as_of``."""
    return totals_as_of(load_rewards(spark, data_dir, as_of), as_of)


def bootstrap_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a scratch store seeded with the valid transactions and the object listing."""
    store = Store.scratch(spark)
    run_concurrently(
        spark,
        lambda: store.transactions.insert_new(load_history(spark, data_dir)),
        lambda: store.listing.publish(Inputs(spark, data_dir).stored_objects()),
    )
    return store
