"""Test how many times queries shuffle the history. All addresses and signatures are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest

from keeperbook.functions.times import DAY
from keeperbook.queries.catalog import all_queries
from tests.support import (
    timestamp_at,
    body,
    element,
    make_raw_file_name,
    make_response,
    settings,
    transaction,
    write_tables,
)

ROWS, TEXT_BYTES = 1_000, 4_000
FIRST_DAY = 7 * DAY

# (query name, column, maximum number of times the query may shuffle the entire column)
SHUFFLE_PASS_CASES = [
    ("sql_views", "transaction_id", 4),
    ("gap_table_refresh", "transaction_id", 2),
    ("reward_gaming_scores", "instruction_type", 1),
    ("wallet_fleets", "instruction_type", 1),
    ("stream_keeper_sessions", "transaction_id", 2),
    ("catch_up_and_close", "transaction_id", 3),
    ("transactions_merge", "transaction_id", 1),
    ("rate_correction", "transaction_id", 3),
    ("gap_rule_comparison", "transaction_id", 3),
    ("close_day", "transaction_id", 2),
    ("stream_keeper_counts", "transaction_id", 2),
    ("handover_rank", "transaction_id", 1),
    ("txn_time_lag", "transaction_id", 1),
]


def make_tables_with_large_column(column):
    """Build a closed day whose size is dominated by ``column``, plus a response for a later day."""
    rng = random.Random(1)
    rows = [transaction(FIRST_DAY + second, f"k{second % 3}") for second in range(ROWS)]
    # The instruction type repeats in every row, so it must be longer than the compression window.
    long_type = rng.randbytes(20_000).hex()
    for row in rows:
        row[column] = (
            long_type
            if column == "instruction_type"
            else rng.randbytes(TEXT_BYTES // 2).hex()
        )
    later_day = FIRST_DAY + 2 * DAY
    return {
        "keeper_transactions": rows,
        "api_responses": [
            make_response(1, later_day // 600, body(element(later_day, "k0")))
        ],
        "reward_rates": [(timestamp_at(FIRST_DAY).date(), 1.0, 1.0)],
        "stored_objects": [
            {
                "object_name": make_raw_file_name(timestamp_at(start)),
                "size_bytes": 9_000,
                "updated_at": timestamp_at(later_day),
            }
            for start in (FIRST_DAY, later_day - 600)
        ],
    }


def measure_shuffle_bytes(spark, action):
    """Return the total size in bytes of the shuffle files written while ``action`` runs."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files, sizes = list_shuffle_files(), {}
    with ThreadPoolExecutor(1) as pool:
        future, done = pool.submit(action), False
        while not done:
            done = wait([future], 0.3).done
            for path in list_shuffle_files() - existing_files - set(sizes):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
    future.result()
    return sum(sizes.values())


@pytest.mark.parametrize("name, column, passes", SHUFFLE_PASS_CASES)
def test_query_stays_within_shuffle_pass_limit(spark, tmp_path, name, column, passes):
    tables = make_tables_with_large_column(column)
    data_dir = write_tables(tmp_path, **tables)
    column_bytes = sum(len(row[column]) for row in tables["keeper_transactions"])
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with settings(spark, shuffle_conf):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: all_queries()[name](spark, data_dir).toArrow()
        )
    assert 0.5 < shuffle_bytes / column_bytes < passes + 0.5
