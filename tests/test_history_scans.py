"""Check how many times jobs scan the history. All addresses and signatures are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from keeperbook.functions.times import DAY, HOUR
from keeperbook.jobs import carry, upkeep
from keeperbook.jobs import rewards as jobs
from keeperbook.plans import gaps, rewards
from keeperbook.plans.profiles import TOTAL_COUNT_COLUMN
from keeperbook.queries.common import load_history
from keeperbook.sinks import ledgers
from keeperbook.sources import schemas
from tests.support import make_df, make_history_df, rows_of, transaction, write_tables
from tests.test_reward_jobs import DATES, TRANSACTIONS, assert_standings

# Synthetic edge cases: duplicates, a signature on two dates, an empty address and malformed rows.
ROWS = [
    *TRANSACTIONS,
    *TRANSACTIONS,
    transaction(3 * DAY + 900, "A", "CachePrices", signature="A-100"),
    transaction(DAY + 7, ""),
    transaction(3 * DAY + 8, None),
    transaction(3 * DAY + 9, "C") | {"transaction_id": None},
    transaction(DAY + 9, "C") | {"block_timestamp_iso8601": "2022-05-05"},
]


@pytest.fixture
def rates(spark):
    return make_df(spark, [(day, 864.0, 1.0) for day in DATES], schemas.REWARD_RATES)


def track_scans(df):
    """Return an instrumented DataFrame and a function that returns its scan count so far."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()
    count_row_udf = F.udf(
        lambda: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.where(count_row_udf()), lambda: rows_read.value / row_count


@pytest.fixture
def history(spark, tmp_path):
    return load_history(spark, write_tables(tmp_path, keeper_transactions=ROWS))


def test_initial_close_sizes_ledger_without_extra_scan(
    store, history, rates, monkeypatch
):
    monkeypatch.setattr(ledgers, "BUCKET_ROWS", 1)
    tracked_df, get_scan_count = track_scans(history)
    jobs.close_dates(store, tracked_df, rates, [], also_total=[DATES[3]])
    assert store.counted._buckets() == 15
    counts = rows_of(
        store.current_profiles.read(), "keeper_address", TOTAL_COUNT_COLUMN
    )
    assert counts == [("", 1), ("A", 3), ("B", 3)]
    assert get_scan_count() == 2


def test_only_incremental_close_looks_up_existing_ledger_entries(store, history, rates):
    with patch.object(ledgers, "_stamps", wraps=ledgers._stamps) as lookup_spy:
        jobs.close_dates(store, history, rates, DATES[:3])
        assert lookup_spy.call_count == 0
        jobs.close_day(store, history, rates, DATES[3])
        assert lookup_spy.call_count == 1
    assert_standings(store, history, rates, DATES[3])


def test_initial_close_of_empty_history_publishes_empty_snapshots(
    spark, store, empty_dir, rates
):
    jobs.close_day(store, load_history(spark, empty_dir), rates, DATES[0])
    assert store.current_profiles.stamp() == str(DATES[0])
    assert (
        rows_of(store.current_profiles.read())
        == rows_of(store.current_totals.read())
        == []
    )


def test_credited_time_avoids_sampling_scan(history):
    tracked_df, get_scan_count = track_scans(history)
    expected_df = rewards.credited_time(history, gaps.first_row_gaps(history))
    assert rows_of(rewards.credited_time(tracked_df)) == rows_of(expected_df)
    assert rows_of(rewards.credited_time(history.limit(0))) == []
    assert get_scan_count() == 2


def test_partitions_stay_balanced_with_timestamp_skew_and_rare_types(
    spark, monkeypatch, capsys
):
    uniform_rows = [transaction(n * 600, "A") for n in range(1_000)]
    skewed_rows = [transaction(DAY, "B", signature=f"s{n}") for n in range(700)]
    rare_type_rows = [transaction(n * HOUR, "C", f"Type{n}") for n in range(300)]
    monkeypatch.setattr(gaps, "TASK_ROWS", 100)
    monkeypatch.setattr(gaps, "SHARD_ROWS", 50)
    entries_df = gaps.daily_entries_by_prefix(
        make_history_df(spark, [*uniform_rows, *skewed_rows, *rare_type_rows])
    )
    assert max(rows_of(entries_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        170,
    )
    entries_df.explain()
    assert capsys.readouterr().out.count("- Exchange") == 1


def test_daily_close_scans_unpartitioned_history_once(store, history, rates):
    jobs.close_dates(store, history, rates, DATES[:2])
    tracked_df, get_scan_count = track_scans(history)
    for day in DATES[2:4]:
        jobs.close_day(store, tracked_df, rates, day)
    assert_standings(store, history, rates, DATES[3])
    assert get_scan_count() == len(DATES[2:4])


def test_rate_correction_scans_once_for_all_corrected_dates(store, history, rates):
    jobs.backfill_daily_rewards(
        store, history, rates.where(f"reward_date = '{DATES[0]}'")
    )
    jobs.backfill_totals(store, DATES[:4])
    tracked_df, get_scan_count = track_scans(history)
    upkeep.correct_rates(store, tracked_df, [(DATES[n], 864.0, 1.0) for n in (1, 3)])
    assert_standings(store, history, rates, DATES[3])
    # The other two scans build the last-run state and the ledger, which no close has persisted yet.
    assert get_scan_count() == 3


def test_close_does_not_materialize_partitioned_history_or_long_date_ranges(
    store, history
):
    store.transactions.append(history)
    partitioned_close = carry.IncrementalClose(
        store, store.transactions.read(), DATES[0], DATES[3]
    )
    assert partitioned_close.rows_on(DATES[:1]).inputFiles()
    assert carry.IncrementalClose(
        store, history, DATES[0], DATES[3]
    ).history.inputFiles()
