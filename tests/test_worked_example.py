"""Tests on three days of instructions, with all expected values calculated by hand."""

from datetime import date

import pytest

from keeperbook.plans import gaps, profiles, replies, rewards, totals, transactions
from keeperbook.sources import schemas
from keeperbook.sources.instructions import flatten_feed
from tests.support import assert_same_rows, element, feed_row, make_df, rows_of

FIRST = date(2022, 5, 4)
SECOND = date(2022, 5, 5)
THIRD = date(2022, 5, 6)
CONSUME, OTHER = "ConsumeEvents", "OtherEvents"

# Arguments: seconds since the start, keeper, payload, signature and block height.
INSTRUCTIONS = [
    element(0, "A", "HRDyPa", "t01", 100),
    element(10, "B", "HRDyPa", "t02", 110),
    element(10, "B", "HRDyPb", "t02", 110),
    element(40, "A", "HRDyPa", "t03", 140),
    element(60, "A", "BNuyRa", "t04", 150),
    element(60, "A", "CruFma", "t04", 150),
    element(80, "B", "BNuyRa", "t05", 170),
    element(80, "C", "BNuyRa", "t06", 171),
    element(120, "A", "CruFma", "t07", 200),
    element(180, "D", "BcYfWa", "t08", 210),
    element(181, "D", "5QCjNa", "t09", 211),
    element(182, "D", "hrdypa", "t10", 212),
    element(183, "D", "", "t11", 213),
    element(184, "D", None),
    element(185, "D", success=False),
    element(186, "D", program="another"),
    element(600, "C", "QioWXa", "t12", 300),
    element(86_390, "B", "SCnnsa", "t13", 900),
    element(86_420, "C", "SCnnsa", "t14", 910),
    element(86_440, "B", "HRDyPa", "t15", 920),
    element(172_805, "E", "Y8jvFa", "t16", 990),
]


@pytest.fixture(scope="module")
def history(spark):
    feed_df = make_df(spark, map(feed_row, INSTRUCTIONS), schemas.CHAIN_INSTRUCTIONS)
    return transactions.build_keeper_history(flatten_feed(feed_df))


@pytest.fixture(scope="module")
def earned(spark, history):
    rates_df = make_df(
        spark, [(FIRST, 1000.0, 400.0), (SECOND, 800.0, 200.0)], schemas.REWARD_RATES
    )
    return rewards.rewards_through(history, rates_df, THIRD)


def test_gaps_are_computed_per_instruction_type_across_midnight(history):
    actual = rows_of(
        gaps.compute_time_lags(history), "transaction_id", "seconds_since_last_txn"
    )
    assert len(actual) == 13
    assert {signature: gap for signature, gap in actual if gap is not None} == {
        "t02": 10,
        "t03": 30,
        "t05": 20,
        "t06": 0,
        "t07": 60,
        "t14": 30,
        "t15": 86_400,
    }


def test_gaps_can_be_partitioned_by_keeper(history):
    lags_df = gaps.compute_time_lags(
        history, gaps.first_row_gaps(history, ["keeper_address"])
    )
    actual = rows_of(
        lags_df.where("keeper_address = 'A'"),
        "transaction_id",
        "seconds_since_last_txn",
    )
    assert actual == [("t01", None), ("t03", 40), ("t04", 0), ("t04", 20), ("t07", 60)]


def test_reward_pools_are_split_in_proportion_to_credited_seconds(earned):
    assert rows_of(earned) == [
        ("A", CONSUME, 30, 40, 0.75, 1000, 750, FIRST),
        ("A", OTHER, 60, 80, 0.75, 400, 300, FIRST),
        ("B", CONSUME, 10, 40, 0.25, 1000, 250, FIRST),
        ("B", CONSUME, 86_400, 86_400, 1, 800, 800, SECOND),
        ("B", OTHER, 20, 80, 0.25, 400, 100, FIRST),
        ("C", OTHER, 0, 80, 0, 400, 0, FIRST),
        ("C", OTHER, 30, 30, 1, 200, 200, SECOND),
    ]


def test_reward_is_null_when_pool_has_zero_credited_seconds(spark, history):
    rates_df = make_df(spark, [(THIRD, 5.0, 7.0)], schemas.REWARD_RATES)
    rewards_df = rewards.rewards_for_dates(history, rates_df, [THIRD])
    assert rows_of(rewards_df) == [("E", OTHER, 0, 0, None, 7, None, THIRD)]


def test_integer_payouts_sum_to_pool_total(spark, history):
    rates_df = make_df(spark, [(FIRST, 7.0, 2.0)], schemas.REWARD_RATES)
    payouts_df = rewards.allocate_integer_payouts(
        rewards.rewards_through(history, rates_df, FIRST), decimals=0
    )
    assert rows_of(
        payouts_df, "instruction_type", "keeper_address", "payout_units"
    ) == [
        (CONSUME, "A", 5),
        (CONSUME, "B", 2),
        (OTHER, "A", 2),
        (OTHER, "B", 0),
        (OTHER, "C", 0),
    ]


def test_totals_carry_forward_over_inactive_days(earned):
    second_day = [(SECOND, "A", 1050), (SECOND, "B", 1150), (SECOND, "C", 200)]
    first_day = [(FIRST, "A", 1050), (FIRST, "B", 350), (FIRST, "C", 0)]
    assert (
        rows_of(totals.totals_for_dates(earned, [FIRST, SECOND]))
        == first_day + second_day
    )
    assert rows_of(totals.totals_for_dates(earned, [SECOND])) == second_day
    assert rows_of(totals.totals_as_of(earned, SECOND)) == second_day


def test_profiles_include_keepers_without_rewards(history, earned):
    actual = rows_of(
        profiles.profiles_as_of(history, earned, THIRD),
        "keeper_address",
        "number_of_days_keeping",
        "avg_daily_consume_events_reward",
        "avg_daily_other_events_reward",
        "total_transactions_confirmed",
        "cache_root_banks_txns",
        "total_sol_burn",
    )
    expected = [
        ("A", 1, 750, 300, 4, 2, 0.00002),
        ("B", 2, 525, 100, 4, 0, 0.00002),
        ("C", 2, None, 100, 3, 0, 0.000015),
        ("E", None, None, None, 1, 0, 0.000005),
    ]
    assert_same_rows(actual, expected)


def test_replies_are_formatted(history, earned):
    messages = dict(
        rows_of(replies.format_rewards_messages(totals.totals_as_of(earned, SECOND)))
    )
    assert (
        messages["A"]
        == "Your wallet has earned 1,050.00 tokens as of 2022-05-05 23:59:59 UTC"
    )
    reports_df = replies.format_stats_reports(
        profiles.profiles_as_of(history, earned, THIRD)
    )
    assert dict(rows_of(reports_df, "keeper_address", "report_values"))["C"] == (
        "2022-05-04|2|nan|nan|nan|100.00|200.00|0.00|nan%|nan%|nan%|50.0%|100.0%|0.0%"
        "|3|1|1|0|0|1|0|0.00"
    )
