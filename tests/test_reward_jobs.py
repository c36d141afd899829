from datetime import date
from pathlib import Path

import pytest

from keeperbook.functions.times import DAY, utc_yesterday
from keeperbook.jobs import lookups, progress, upkeep
from keeperbook.jobs import rewards as jobs
from keeperbook.jobs.gaps import refresh_gaps
from keeperbook.plans.gaps import compute_time_lags
from keeperbook.plans.profiles import TOTAL_COUNT_COLUMN, build_keeper_snapshots
from keeperbook.plans.rewards import rewards_through, allocate_integer_payouts
from keeperbook.sinks.store import Store
from keeperbook.sources import schemas
from tests.support import (
    Stop,
    assert_same_rows,
    timestamp_at,
    body,
    list_data_files,
    element,
    make_raw_file_name,
    make_df,
    make_history_df,
    make_response,
    rows_of,
    settings,
    stopping,
    transaction,
)

DATES = [date(2022, 5, day) for day in range(4, 9)]

# Keepers A and B are active on every date except the third.
TRANSACTIONS = [
    transaction(day * DAY + second, keeper)
    for day in (0, 1, 3, 4)
    for second, keeper in ((100, "A"), (400, "B"))
]


@pytest.fixture
def history(spark):
    return make_history_df(spark, TRANSACTIONS)


@pytest.fixture
def rates(spark):
    return make_df(spark, [(day, 864.0, 1.0) for day in DATES], schemas.REWARD_RATES)


def read_published_rows(store):
    tables = (
        store.daily_rewards,
        store.total_rewards,
        store.current_totals,
        store.current_profiles,
    )
    return [rows_of(table.read()) for table in tables]


def test_nightly_close_recovers_from_failure_and_matches_backfill(
    spark, store, history, rates
):
    jobs.close_history(store, history, rates, DATES[2])
    files_before = list_data_files(store.daily_rewards.path)
    with stopping(store.current_totals, "publish"), pytest.raises(Stop):
        jobs.close_day(store, history, rates, DATES[3])
    jobs.close_day(store, history, rates, DATES[3])
    assert files_before < list_data_files(store.daily_rewards.path)

    assert jobs.close_day(store, history, rates, DATES[1]).stale_totals == []
    backfill_store = Store.scratch(spark)
    jobs.close_history(backfill_store, history, rates, DATES[3])
    for nightly, backfilled in zip(
        read_published_rows(store), read_published_rows(backfill_store)
    ):
        assert_same_rows(nightly, backfilled)

    assert_same_rows(
        rows_of(lookups.look_up_wallet(store, "B")),
        [("B", DATES[3], True, 868.5, DATES[0], 3, 3)],
    )
    assert rows_of(lookups.look_up_wallet(store, "b")) == [
        ("b", DATES[3], False, *[None] * 4)
    ]


def test_dates_with_missing_or_duplicate_rates_are_reported_and_skipped(
    spark, store, history, caplog
):
    rows = [(DATES[0], 1.0, 1.0), (DATES[1], 1.0, 1.0), (DATES[1], 1.0, 1.0)]
    rates = make_df(spark, rows, schemas.REWARD_RATES)
    with pytest.raises(
        jobs.RateError, match="2022-05-05: rate repeated; 2022-05-07: rate missing"
    ):
        jobs.backfill_daily_rewards(store, history, rates, DATES[3], strict=True)
    assert jobs.publish_daily_rewards(store, history, rates) == [(utc_yesterday(), 0)]
    assert list_data_files(store.root) == set()

    rate_errors = jobs.backfill_daily_rewards(store, history, rates, DATES[3])
    assert rate_errors == [(DATES[1], 2), (DATES[3], 0)]
    assert "2022-05-07: rate missing" in caplog.text
    assert set(rows_of(store.daily_rewards.read(), "reward_date")) == {(DATES[0],)}


def test_rerun_with_empty_input_clears_date_partition(store, history, rates):
    jobs.backfill_daily_rewards(store, history, rates, DATES[1])
    jobs.publish_daily_rewards(store, history.limit(0), rates, DATES[1])
    assert set(rows_of(store.daily_rewards.read(), "reward_date")) == {(DATES[0],)}


def test_late_arriving_row_restates_its_date_and_next_active_date(
    spark, store, history, rates
):
    jobs.close_history(store, history, rates, DATES[-1])
    files_before = list_data_files(store.daily_rewards.path)
    late_df = make_history_df(spark, [transaction(DAY + 50_000, "C")])
    merged_df = history.union(late_df)

    with stopping(store.daily_rewards, "replace"), pytest.raises(Stop):
        jobs.restate_rewards(store, merged_df, late_df, rates, DATES[-1])
    changes = jobs.restate_rewards(store, merged_df, late_df, rates, DATES[-1])
    assert rows_of(changes, "reward_date", "keeper_address", "change_kind") == [
        (DATES[1], "A", "updated"),
        (DATES[1], "B", "updated"),
        (DATES[1], "C", "inserted"),
        (DATES[3], "A", "updated"),
        (DATES[3], "B", "updated"),
    ]
    unchanged_partitions = {
        name.split("/")[1]
        for name in files_before & list_data_files(store.daily_rewards.path)
    }
    assert unchanged_partitions == {
        f"reward_date={DATES[0]}",
        f"reward_date={DATES[4]}",
    }

    backfill_store = Store.scratch(spark)
    jobs.close_history(backfill_store, merged_df, rates, DATES[-1])
    for restated, backfilled in zip(
        read_published_rows(store)[:3], read_published_rows(backfill_store)
    ):
        assert_same_rows(restated, backfilled)

    files_before_rerun = list_data_files(store.root)
    assert jobs.restate_rewards(store, merged_df, late_df, rates, DATES[-1]).isEmpty()
    assert list_data_files(store.root) == files_before_rerun
    assert rows_of(store.restatements.read()) == rows_of(changes)


def corrupt_partitions(table, dates):
    """Corrupt the data files in the given date partitions so that reading any of them fails."""
    for day in dates:
        for path in Path(table.path).glob(f"**/*={day}/part-*"):
            path.write_bytes(b"damaged")


def assert_standings(store, history, rates, as_of):
    snapshots = store.current_totals, store.current_profiles
    for snapshot, expected in zip(
        snapshots, build_keeper_snapshots(history, rates, as_of)
    ):
        assert_same_rows(rows_of(snapshot.read()), rows_of(expected))


def test_nightly_close_skips_older_partitions_even_after_inactive_day(
    spark, store, rates
):
    repeated_signature_row = transaction(
        3 * DAY + 900, "A", "CachePrices", signature="A-100"
    )
    history = make_history_df(spark, [*TRANSACTIONS, repeated_signature_row])
    store.transactions.append(history)
    jobs.close_history(store, store.transactions.read(), rates, DATES[1])
    corrupt_partitions(store.transactions, DATES[:2])
    corrupt_partitions(store.daily_rewards, DATES[:2])
    for day in DATES[2:4]:
        jobs.close_day(store, store.transactions.read(), rates, day)
    assert_standings(store, history, rates, DATES[3])


def test_close_day_picks_up_late_arriving_rows_for_closed_dates(
    spark, store, history, rates
):
    store.transactions.append(history)
    jobs.close_history(store, store.transactions.read(), rates, DATES[2])
    store.transactions.append(make_history_df(spark, [transaction(100, "Z")]))
    jobs.close_day(store, store.transactions.read(), rates, DATES[3])
    counts = rows_of(
        store.current_profiles.read(), "keeper_address", TOTAL_COUNT_COLUMN
    )
    assert counts == [("A", 3), ("B", 3), ("Z", 1)]


def test_closing_older_date_reports_stale_totals(store, history, rates):
    jobs.close_history(
        store, history, rates.where(f"reward_date > '{DATES[0]}'"), DATES[2]
    )
    assert jobs.close_day(store, history, rates, DATES[0]).stale_totals == DATES[1:3]
    jobs.refresh_totals(store, history, DATES[1])
    assert_standings(store, history, rates, DATES[2])


def test_out_of_order_rate_corrections_match_corrected_schedule(
    spark, store, history, rates
):
    bad_rates = make_df(
        spark, [(DATES[1], 1.0, 1.0), (DATES[3], 864.0, 1.0)], schemas.REWARD_RATES
    )
    jobs.close_history(store, history, bad_rates, DATES[3])
    first_rate, second_rate, open_date_rate = (
        (DATES[n], 864.0, 1.0) for n in (0, 1, 4)
    )
    changes = upkeep.correct_rates(store, history, [first_rate, open_date_rate])
    assert rows_of(changes.where("is_new"), "keeper_address", "new_total") == [
        ("A", 0),
        ("B", 864),
    ]

    files_before = list_data_files(store.total_rewards.path)
    with stopping(store.total_rewards, "replace"), pytest.raises(Stop):
        upkeep.correct_rates(store, history, [second_rate])
    upkeep.correct_rates(store, history, [second_rate])
    unchanged_partitions = {
        name.split("/")[1]
        for name in files_before & list_data_files(store.total_rewards.path)
    }
    assert unchanged_partitions == {f"as_of_date={DATES[0]}"}
    assert_standings(store, history, rates, DATES[3])
    assert {
        row[1] for row in rows_of(upkeep.apply_rate_corrections(store, bad_rates))
    } == {864}


def test_catch_up_closes_completed_dates_exactly_once(spark, store, rates):
    listing_rows = [
        (make_raw_file_name(timestamp_at(DAY - 1_200)), 5_000, timestamp_at(0))
    ]
    store.listing.publish(make_df(spark, listing_rows, schemas.STORED_OBJECTS))
    store.transactions.append(make_history_df(spark, TRANSACTIONS[:1]))
    rows = [
        make_response(1, 143, body(element(DAY - 1, "B"))),
        make_response(2, 144, body()),
    ]
    responses = make_df(spark, rows, schemas.API_RESPONSES)
    with stopping(store.current_profiles, "publish"), pytest.raises(Stop):
        upkeep.catch_up_and_close(store, responses, rates)
    assert upkeep.catch_up_and_close(store, responses, rates) == (
        [DATES[0]],
        [],
        [DATES[0]],
        [],
    )
    assert rows_of(lookups.build_statement(store, DATES[:1])) == [
        (DATES[0], "A", 0, 0, 1),
        (DATES[0], "B", 864, 864, 1),
    ]
    report = rows_of(progress.date_report(store), "window_date", "is_closed")
    assert report == [(DATES[0], True), (DATES[1], False)]

    files_before_rerun = list_data_files(store.root)
    assert upkeep.catch_up_and_close(store, responses, rates).dates == []
    assert list_data_files(store.root) == files_before_rerun


def test_gap_table_refreshes_incrementally_and_prunes_partitions(
    spark, store, history, capsys
):
    store.transactions.append(history)
    refresh_gaps(store)
    files_before = list_data_files(store.gaps.path)
    new_df = make_history_df(
        spark, [transaction(DAY + 500, "late"), transaction(20 * DAY, "new")]
    )
    store.transactions.append(new_df)
    corrupt_partitions(store.transactions, [DATES[0], DATES[4]])
    with stopping(store.gap_sources, "publish"), pytest.raises(Stop):
        refresh_gaps(store)
    assert refresh_gaps(store).isEmpty()
    assert rows_of(store.gaps.read().drop("gap_date")) == rows_of(
        compute_time_lags(history.union(new_df))
    )
    unchanged_partitions = {
        name.split("/")[0] for name in files_before & list_data_files(store.gaps.path)
    }
    assert unchanged_partitions == {f"gap_date={DATES[0]}", f"gap_date={DATES[4]}"}

    single_day_query = "SELECT * FROM txn_time_lag WHERE gap_date = :as_of_date"
    corrupt_partitions(store.gaps, DATES[:3])
    result = lookups.run_sql(store, single_day_query, DATES[3])
    assert rows_of(result, "seconds_since_last_txn") == [(300,), (2 * DAY - 400,)]
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        result.explain()
    assert f"= {DATES[3]})]" in capsys.readouterr().out.partition("PartitionFilters")[2]


def test_payouts_sum_to_pool_at_18_decimals_and_unpayable_pools_are_logged(
    spark, caplog
):
    seconds = (0, 1, 3, 7, DAY, 2 * DAY)
    history = make_history_df(
        spark, [transaction(second, f"k{second}") for second in seconds]
    )
    schedule = [
        (DATES[0], 1_000_000_000.1, 0.0),
        (DATES[1], 1e20, 0.0),
        (DATES[2], -1.0, 0.0),
    ]
    rewards_df = rewards_through(
        history, make_df(spark, schedule, schemas.REWARD_RATES), DATES[2]
    )
    units = [int(row[-1]) for row in rows_of(allocate_integer_payouts(rewards_df, 18))]
    pool = 10_000_000_001 * 10**17
    assert sum(units) == pool
    assert all(
        0 <= payout - pool * share // 7 <= 1
        for payout, share in zip(units, (0, 1, 2, 4))
    )
    assert f"On {DATES[1]}" in caplog.text and f"On {DATES[2]}" in caplog.text
