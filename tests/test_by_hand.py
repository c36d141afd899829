"""One small test case per report with hand-computed results, including ties and boundary values.

Wallets, signatures, chat messages and malformed rows are synthetic test data.
"""

from datetime import date, timedelta

import pytest

from keeperbook.functions.times import DAY, HOUR
from keeperbook.queries.catalog import all_queries
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    body,
    element,
    feed_row,
    make_raw_file_name,
    make_response,
    run_concurrently,
    transaction,
    to_sorted_tuples,
    write_tables,
)

CONSUME = "ConsumeEvents"
OTHER = "OtherEvents"
PRICES = "CachePrices"
D0, D1, D2, D3 = (START.date() + timedelta(days=n) for n in range(4))
FILE_0, FILE_1, FILE_2, FILE_3 = (
    make_raw_file_name(timestamp_at(600 * n)) for n in range(4)
)


def work(*rows, **other_tables):
    return {"keeper_transactions": list(rows), **other_tables}


def feed(*elements):
    return {"chain_instructions": [feed_row(item) for item in elements]}


def listed(*names, size=5_000):
    return [(name, size, START) for name in names]


def loaded(row, offset_seconds):
    return {**row, "loaded_at": timestamp_at(offset_seconds)}


# On D0, A is credited 300 seconds of ConsumeEvents and B 100, C loses a tie-break, and B is
# credited all 700 seconds of OtherEvents. B is credited all of D1. D2 has duplicate rates and D3
# has no rate. So A earns 300, B 1,034 and C nothing.
SHARED_SCENARIO = work(
    transaction(0, "A"),
    transaction(0, "A", PRICES),
    transaction(5, None),
    transaction(100, "B"),
    transaction(100, "C"),
    *[transaction(400, "A")] * 2,
    transaction(700, "B", PRICES),
    transaction(DAY + 400, "B"),
    transaction(3 * DAY + 400, "A"),
    reward_rates=[(D0, 400.0, 70.0), (D1, 864.0, None), (D2, 1.0, 1.0), (D2, 1.0, 1.0)],
    stored_objects=listed(FILE_0, make_raw_file_name(timestamp_at(DAY))),
    chat_messages=[
        *[(1, timestamp_at(DAY), 7, 1, "$rewards\tB please")] * 2,
        (2, timestamp_at(DAY - 1), 7, 1, "$rewards A"),
        (3, timestamp_at(99 * DAY), 7, 1, "$rewards b"),
        (4, START, 7, 1, "$stats"),
        (5, START, 7, 1, " $rewards A"),
        (6, START, 7, 1, None),
    ],
    token_transfers=[
        *[(1, "s", START, D0, "A", 300_000_000, True)] * 2,
        (2, "s", START, None, "B", 1_000_000_000, True),
        (3, "s", START, D1, "B", 34_000_000, False),
        (4, "s", START, date(2022, 6, 13), "B", 34_000_000, True),
        (5, "s", START, D0, "C", 5, True),
        (6, "s", START, D0, "X", -5, True),
    ],
)
REWARD_MESSAGE_TEMPLATE = (
    "Your wallet has earned {} tokens as of 2022-06-12 23:59:59 UTC"
)

SHARED_SCENARIO_EXPECTED = {
    "keepers_by_transactions": [
        (1, "A", 3, 0, 1, 0, 0, 0, 3, 15e-6),
        (2, "B", 3, 0, 1, 0, 0, 0, 2, 15e-6),
        (3, "C", 1, 0, 0, 0, 0, 0, 1, 5e-6),
    ],
    "keepers_by_reward": [
        (1, "B", 2, 482, 70),
        (2, "A", 1, 300, 0),
        (3, "C", 1, 0, None),
    ],
    "wallet_lookup_batch": [
        (1, 7, "rewards", "B", True, REWARD_MESSAGE_TEMPLATE.format("1,034.00")),
        (2, 7, "rewards", "A", True, REWARD_MESSAGE_TEMPLATE.format("300.00")),
        (3, 7, "rewards", "b", False, None),
        (4, 7, "stats", None, False, None),
    ],
    "balance_at_request": [
        (1, "B", D0, D0, 170),
        (2, "A", date(2022, 5, 3), None, None),
        (3, "b", date(2022, 6, 12), None, None),
    ],
    "sql_views": [
        (date(2022, 5, 31), "A", 3, 300 + 2 * DAY, timestamp_at(3 * DAY + 400), 300),
        (date(2022, 5, 31), "B", 3, 87_200, timestamp_at(DAY + 400), 1_034),
        (date(2022, 5, 31), "C", 1, 0, timestamp_at(100), 0),
    ],
    "payout_reconciliation": [
        ("A", 300_000_000, 300_000_000, 1, 0, "settled"),
        ("B", 1_034_000_000, 1_000_000_000, 1, 34_000_000, "owed"),
        ("C", 0, 5, 1, -5, "overpaid"),
        ("X", 0, -5, 1, 5, "no_rewards"),
    ],
    "pool_reconciliation": [
        (D0, CONSUME, "paid", 400, 3, 400),
        (D0, OTHER, "paid", 70, 2, 70),
        (D1, CONSUME, "paid", 864, 1, 864),
        (D1, OTHER, "no_pool", None, 0, 0),
        (D2, CONSUME, "repeated_rate", None, 0, 0),
        (D2, OTHER, "repeated_rate", None, 0, 0),
        (D3, CONSUME, "no_rate", None, 1, 0),
        (D3, OTHER, "no_rate", None, 0, 0),
    ],
    "hole_windfalls": [
        (D0, "B", OTHER, 700, 100, 70, 10),
        (D1, "B", CONSUME, DAY, 85_800, 864, 858),
    ],
    "daily_leaderboard": [
        (D0, CONSUME, 1, "A", 300, 300, None),
        (D0, CONSUME, 2, "B", 100, 100, None),
        (D0, CONSUME, 3, "C", 0, 0, None),
        (D0, OTHER, 1, "B", 700, 70, None),
        (D0, OTHER, 2, "A", 0, 0, None),
        (D1, CONSUME, 1, "B", DAY, 864, 2),
    ],
    "monthly_statement": [
        ("all", "ALL", "ALL", "ALL", 3, 2, 87_500, 1_334),
        ("class", "2022-05", "A", CONSUME, 1, 1, 300, 300),
        ("class", "2022-05", "A", OTHER, 1, 1, 0, 0),
        ("class", "2022-05", "B", CONSUME, 1, 2, 86_500, 964),
        ("class", "2022-05", "B", OTHER, 1, 1, 700, 70),
        ("class", "2022-05", "C", CONSUME, 1, 1, 0, 0),
        ("keeper", "2022-05", "A", "ALL", 1, 1, 300, 300),
        ("keeper", "2022-05", "B", "ALL", 1, 2, 87_200, 1_034),
        ("keeper", "2022-05", "C", "ALL", 1, 1, 0, 0),
        ("month", "2022-05", "ALL", "ALL", 3, 2, 87_500, 1_334),
    ],
    "keeper_efficiency": [
        ("A", 3, 1, 15e-6, 5e-6, 300, 100),
        ("B", 3, 0, 15e-6, 0, 1_034, 1_034 / 3),
        ("C", 1, 1, 5e-6, 5e-6, 0, 0),
    ],
    "reward_concentration": [
        (D0, CONSUME, 3, 0.75, 1, 0.625, 0.5, 1),
        (D0, OTHER, 2, 1, 1, 1, 0.5, 1),
        (D1, CONSUME, 1, 1, 1, 1, 0, 1),
        (D3, CONSUME, 1, 1, 1, 1, 0, 1),
    ],
    "gap_rule_comparison": [
        (rule, keeper, seconds, reward)
        for rule, metrics in {
            "any": [(300, 300), (86_500, 1_034), (0, 0)],
            "class": [(300, 300), (87_200, 1_034), (0, 0)],
            "keeper": [(400, 400), (86_700, 934), (0, 0)],
            "type": [(300, 300), (87_200, 1_034), (0, 0)],
        }.items()
        for keeper, (seconds, reward) in zip("ABC", metrics)
    ],
    "daily_keeper_flow": [
        (D0, 3, 3, 0, 0, 0, 5),
        (D1, 1, 0, 1, 0, 2, 1),
        (D2, 0, 0, 0, 0, 1, 0),
        (D3, 1, 0, 0, 1, 0, 1),
    ],
    "keeper_streaks": [
        ("A", D0, D0, 1, 2, None),
        ("A", D3, D3, 1, 1, 2),
        ("B", D0, D1, 2, 3, None),
        ("C", D0, D0, 1, 1, None),
    ],
    "keeper_cadence": [
        ("A", 2, 400, 3 * DAY, 400, 0.5),
        ("B", 2, 600, 86_100, 600, 0.5),
    ],
    "instruction_bundles": [
        (PRICES, 1, 1, 700, 700),
        (f"{PRICES}+{CONSUME}", 1, 1, 0, 0),
        (CONSUME, 5, 3, 259_600, 51_920),
    ],
    "block_races": [("B", 1, 1, None, 0), ("C", 1, 0, "B", 1)],
}

JUNE_16 = 43 * DAY
PAYLOADS = ["HRDyP", "SCnnsx", "BcYfWx", "hrdypx", "HRD", "", None]

# (instruction type, first-hour row count on each of seven baseline days, row count on day eight)
VOLUMES = [(CONSUME, 5, 15), (PRICES, 10, 0), ("UpdateFunding", 4, 13)]

# Input tables and expected rows for the reports that do not use the shared scenario.
STANDALONE_CASES = {
    "source_filter": (
        feed(
            element(JUNE_16 - 1, "early"),
            *[element(JUNE_16, "A")] * 2,
            element(JUNE_16 + 1, "failed", success=False),
            element(JUNE_16 + 2, "foreign", program="another"),
            element("2022-06-17 00:00:00", "malformed"),
            element(JUNE_16 + 7 * DAY, "late"),
        ),
        [(timestamp_at(JUNE_16), 1, f"A-{JUNE_16}", "A", "HRDyPa", None)] * 2,
    ),
    "classify_instructions": (
        feed(
            *(
                element(n, "A", payload, success=False)
                for n, payload in enumerate(PAYLOADS)
            )
        ),
        [
            ("A-0", "HRDyP", CONSUME, CONSUME),
            ("A-1", "SCnns", "UpdateFunding", OTHER),
            ("A-2", "BcYfW", "PlacePerpOrder", None),
            ("A-3", "hrdyp", "other", None),
            ("A-4", "HRD", "other", None),
            ("A-5", "", "", None),
            ("A-6", None, "other", None),
        ],
    ),
    "rewards_from_chain": (
        {
            **feed(
                element(0, "A"),
                element(10, "failed", success=False),
                *[element(30, "B")] * 2,
                element(35, "foreign", program="another"),
                element(40, "A"),
                element(DAY, "open"),
            ),
            "reward_rates": [(D0, 8.0, 1.0), (D1, 8.0, 1.0)],
        },
        [(D0, "A", 1, 10, 2), (D0, "B", 1, 30, 6)],
    ),
    "window_paths": (
        {
            "stored_objects": listed(
                FILE_0, make_raw_file_name(timestamp_at(0), 900), "raw/2022-02-30/note"
            )
        },
        [
            ("raw/2022-02-30/note", None, None, None, None, None, False),
            (FILE_0, D0, timestamp_at(0), timestamp_at(600), "2022-05", FILE_0, True),
            (
                make_raw_file_name(timestamp_at(0), 900),
                D0,
                timestamp_at(0),
                timestamp_at(900),
                "2022-05",
                FILE_0,
                False,
            ),
        ],
    ),
    "ingested_dates": (
        {
            "stored_objects": listed(FILE_0, f"raw/{D2}/", size=999)
            + listed(FILE_1, f"daily/{D0}/{D0}-daily-aggregation.parquet", size=1_000)
        },
        [(D0, 2, 1, True, True), (D2, 0, 0, False, False)],
    ),
    "missing_windows": (
        {
            "stored_objects": listed(
                make_raw_file_name(timestamp_at(0), 1_500),
                FILE_1,
                make_raw_file_name(timestamp_at(2_101)),
                make_raw_file_name(timestamp_at(1_900), -60),
            )
        },
        [(timestamp_at(1_500), timestamp_at(2_101), 2)],
    ),
    "tumbling_windows": (
        work(
            transaction(599, "A"),
            transaction(599, "A", PRICES),
            transaction(1_200, "B"),
        ),
        [
            (timestamp_at(0), timestamp_at(600), 2, 1, 1),
            (timestamp_at(600), timestamp_at(1_200), 0, 0, 0),
            (timestamp_at(1_200), timestamp_at(1_800), 1, 1, 1),
        ],
    ),
    "duplicate_load_audit": (
        work(
            *[transaction(1, None)] * 2,
            loaded(transaction(1, None), 9_000),
            transaction(600, "B"),
            {
                **transaction(600, "B"),
                "source_file": FILE_0,
                "loaded_at": timestamp_at(61),
            },
        ),
        [(FILE_0, 4, 2, 2, 1, 1, 1), (FILE_1, 1, 1, 1, 0, 0, 1)],
    ),
    "signature_conflicts": (
        work(
            transaction(1, "A"),
            transaction(1, "A", PRICES),
            transaction(2, "A", signature="twice"),
            transaction(2, "B", signature="twice", height=9),
        ),
        [("twice", 2, 1, 2, 2, 9)],
    ),
    "late_arrivals": (
        work(
            loaded(transaction(10, "A"), 5),
            loaded(transaction(10, "A"), 9 * DAY),
            loaded(transaction(0, "B"), HOUR),
            loaded(transaction(0, "C"), DAY),
            loaded(transaction(0, "D"), DAY + 1),
        ),
        [(D0, 4, 2, 1, HOUR, DAY + 1, DAY + 1)],
    ),
    "clock_regressions": (
        work(
            *(
                transaction({4_999: 90_000, 5_001: 7}.get(n, n // 2), "A", height=3 * n)
                for n in range(5_020)
            )
        ),
        [
            (14_997, timestamp_at(90_000), "ahead", 87_500),
            (15_003, timestamp_at(7), "behind", 2_493),
        ],
    ),
    "refetch_reconciliation": (
        work(
            transaction(1, "A"),
            transaction(2, "B"),
            transaction(600, "next"),
            api_responses=[
                make_response(
                    1, 0, body(element(1, "A"), element(3, "C"), element(600, "next"))
                ),
                make_response(2, 1, "cut off"),
                make_response(3, 2, body()),
            ],
        ),
        [
            (timestamp_at(0), timestamp_at(600), 1, 1, 1),
            (timestamp_at(1_200), timestamp_at(1_800), 0, 0, 0),
        ],
    ),
    "file_table_reconciliation": (
        work(
            *(transaction(second, None) for second in (0, 600, 1_800)),
            stored_objects=listed(FILE_0, FILE_2, size=1_000)
            + listed(FILE_1, "note", size=999),
        ),
        [
            (FILE_0, 1, 1_000, "ok"),
            (FILE_1, 1, 999, "marker_with_rows"),
            (FILE_2, 0, 1_000, "no_rows"),
            (FILE_3, 1, None, "not_listed"),
        ],
    ),
    "response_schema_drift": (
        {
            "api_responses": [
                make_response(
                    1, 0, body({"a": {"b": 1}, "c": [{"d": 1}]}, {"a": {"b": 2.5}}, 7)
                ),
                make_response(
                    2, 1, body({"a": {"b": "1"}}, {"a": None, "e": {}}, {"a": {"b": 3}})
                ),
            ]
        },
        [
            ("a", "null", 1, 1, timestamp_at(600), timestamp_at(600)),
            ("a.b", "number", 3, 2, timestamp_at(0), timestamp_at(600)),
            ("a.b", "string", 1, 1, timestamp_at(600), timestamp_at(600)),
            ("c", "array", 1, 1, timestamp_at(0), timestamp_at(0)),
        ],
    ),
    "unknown_prefixes": (
        feed(
            *[element(1, "A", "zzzzz1")] * 2,
            element(9, None, "zzzzz2"),
            element("soon", "A", "HRD"),
            element(2, "A", "yyyyy", success=False),
            element(3, "A", ""),
            element(4, "A", "5QCjNx"),
        ),
        [
            ("HRD", 1, 1, 1, None, None),
            ("zzzzz", 3, 2, 1, timestamp_at(1), timestamp_at(9)),
        ],
    ),
    "late_row_reward_drift": (
        work(
            transaction(0, "A"),
            loaded(transaction(100, "B"), DAY + 1_800),
            loaded(transaction(400, "C"), DAY + 1_799),
            reward_rates=[(D0, 40.0, 1.0)],
        ),
        [
            (D0, "A", CONSUME, 0, 0, 0, 0),
            (D0, "B", CONSUME, None, 100, None, 10),
            (D0, "C", CONSUME, 400, 300, 40, 30),
        ],
    ),
    "rolling_rewards": (
        work(
            transaction(0, "A"),
            *(transaction(day * DAY + 1, "A") for day in (0, 6, 7, 30)),
            reward_rates=[
                (D0 + timedelta(days=day), day + 1.0, 0.0) for day in (0, 6, 7, 30)
            ],
        ),
        [
            ("A", D0, 1, 1, 1, 1),
            ("A", date(2022, 5, 10), 7, 8, 8, 2),
            ("A", date(2022, 5, 11), 8, 15, 16, 2),
            ("A", date(2022, 6, 3), 31, 31, 46, 1),
        ],
    ),
    "capped_rewards": (
        work(
            transaction(0, "first"),
            transaction(75, "big"),
            *(transaction(76 + n, f"small{n:02}") for n in range(25)),
            reward_rates=[(D0, 1_000.0, 1.0)],
        ),
        [
            (D0, "big", CONSUME, 0.75, 0.05, 50),
            (D0, "first", CONSUME, 0, 0, 0),
            *((D0, f"small{n:02}", CONSUME, 0.01, 0.038, 38) for n in range(25)),
        ],
    ),
    "cohort_retention": (
        work(
            transaction(0, "A"),
            transaction(5 * DAY - 1, "B"),
            transaction(5 * DAY, "C"),
            transaction(12 * DAY, "A"),
        ),
        [
            (date(2022, 5, 2), 0, 2, 2, 1),
            (date(2022, 5, 2), 1, 2, 0, 0),
            (date(2022, 5, 2), 2, 2, 1, 0.5),
            (date(2022, 5, 9), 0, 1, 1, 1),
            (date(2022, 5, 9), 1, 1, 0, 0),
        ],
    ),
    "volume_anomalies": (
        work(
            *(
                transaction(day * DAY + n, "A", instruction_type)
                for instruction_type, baseline_count, last_day_count in VOLUMES
                for day in range(8)
                for n in range(last_day_count if day == 7 else baseline_count)
            )
        ),
        [
            (PRICES, timestamp_at(7 * DAY), 0, 10, "drop"),
            (CONSUME, timestamp_at(7 * DAY), 15, 5, "spike"),
        ],
    ),
    "service_outages": (
        work(
            transaction(0, "A"),
            transaction(600, "B"),
            transaction(2_400, "C"),
            stored_objects=listed(FILE_2),
        ),
        [(CONSUME, timestamp_at(600), timestamp_at(2_400), 1_800, "B", "C", 2)],
    ),
    "freshness_coverage": (
        work(transaction(0, "A"), transaction(30, "B"), transaction(DAY - 10, "A")),
        [(D0, CONSUME, 100, 100 / DAY), (D1, CONSUME, 50, 50 / DAY)],
    ),
    "order_service_times": (
        feed(
            element(5, "T", "BcYfW"),
            element(10, "P", "BNuyR"),
            element(10, "T", "BcYfW"),
            element(10, "Z"),
            element(10, "K"),
        ),
        [
            ("T-10", timestamp_at(10), 0, None, None),
            ("T-5", timestamp_at(5), None, 5, "K"),
        ],
    ),
    "failed_transaction_costs": (
        feed(
            *[element(1, "A", success=False, result="stale")] * 2,
            element(2, "A", success=False, result="busy"),
            element(3, "A", success=None),
            element(4, "A"),
            element(5, "B"),
            element(6, "B", "BcYfW", success=False),
        ),
        [("A", 4, 2, 0.5, 10e-6, "busy"), ("B", 1, 0, 0, 0, None)],
    ),
    "compute_usage": (
        feed(
            *[element(1, "A", logs="used 7 of 9 units\nused 10 of 99 units\nused 3 of")]
            * 2,
            element(2, "A", logs="used 30 of 99 units"),
            element(3, "A", logs=" used 5 of 99 units"),
            element(4, "A", "BcYfW"),
        ),
        [
            (D0, CONSUME, 2, 1, 40, 10, 30, 30),
            (D0, "PlacePerpOrder", 0, 1, None, None, None, None),
        ],
    ),
    "wallet_roles": (
        feed(
            element(1, "A"),
            element(1, "A", "BcYfW"),
            element(2, "B"),
            element(2, "B", "5QCjN", success=False),
            element(3, "C", "5QCjN"),
            element(4, "D", None),
        ),
        [
            ("A", "both", 1, 1, 0),
            ("B", "keeper", 1, 0, 0),
            ("C", "trader", 0, 1, 0),
            ("D", "neither", 0, 0, 1),
        ],
    ),
    "wallet_fleets": (
        work(
            *(
                transaction(height, keeper)
                for keeper, heights in {
                    "A": (1, 2, 3),
                    "B": (1, 2, 3, 4, 5, 6),
                    "C": (4, 5, 6),
                    "D": (5, 6, 11),
                }.items()
                for height in heights
            ),
            reward_rates=[(D0, 100.0, 1.0)],
        ),
        [(keeper, "A", 3, 50) for keeper in "ABC"],
    ),
}

CASES = {
    name: (SHARED_SCENARIO, rows) for name, rows in SHARED_SCENARIO_EXPECTED.items()
} | STANDALONE_CASES


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in CASES.items()
    }
    return run_concurrently(
        lambda name: all_queries()[name](spark, data_dirs[name]).toArrow(), CASES
    )


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(results, name):
    assert_same_rows(to_sorted_tuples(results[name].result()), CASES[name][1])
