"""Small edge-case input tables with ties, boundary values, duplicates and malformed records.

All test data is synthetic, including wallets, signatures, chat messages and corrupted text.
"""

import random
from datetime import UTC, date, datetime, timedelta

from keeperbook.config import KEEPER_PREFIXES, KNOWN_PREFIXES
from keeperbook.queries.rewards import BUSIEST_WALLET
from tests.support import (
    START,
    timestamp_at,
    body,
    element,
    feed_row,
    make_raw_file_name,
    format_iso,
)

WALLETS = (
    [BUSIEST_WALLET] * 12
    + [f"w{n}" for n in range(26)]
    + ["", "W1", " w1", "ALL", "é", "😀"]
)
TYPES = [*KEEPER_PREFIXES.values(), "ConsumeEvents", "CachePrices", "SomethingNew"]
PAYLOADS = [f"{prefix}x" for prefix in KNOWN_PREFIXES] * 4
PAYLOADS += ["HRDyP", "HRDy", "hrdypx", " HRDyP", "", None, "zzzzzz", "ééééééé"]
BAD_TIMESTAMPS = [
    None,
    "",
    "2022-06-31T00:00:00Z",
    "2022-06-12 10:00:00",
    "2022-06-12T24:00:00Z",
    "2022-06-12T10:00:00Z\n",
    " 2022-06-12T10:00:00Z",
    "2022-06-12T10:00:0.Z",
    "2022-06-12T10:00:00+00:00",
]
BAD_BODIES = [
    None,
    "",
    "<html>down</html>",
    "[]",
    body()[:-1],
    body() + " trailing",
    '{"errors": null, "data": {"solana": {"instructions": []}}}',
    '{"data": {"solana": {"instructions": {}}}}',
]
LOGS = [
    None,
    "",
    "used 5 of 9 units",
    "used 7 of 9 units\nnote\nused 123456789 of 200000 units\n",
    "used 40000 of 200000 units\nused 3 of 9 units\r",
    "used 1234567890 of 9 units",
    "note used 8 of 9 units",
]

# Seconds of the day around midnight, window boundaries, and report thresholds.
BOUNDARY_SECONDS = [
    0,
    1,
    59,
    60,
    61,
    599,
    600,
    601,
    1200,
    1201,
    1800,
    3001,
    4802,
    86339,
    86340,
    86398,
    86399,
]


def _random_timestamp(rng, days):
    second = (
        rng.choice(BOUNDARY_SECONDS) if rng.random() < 0.6 else rng.randrange(86_400)
    )
    return timestamp_at(second, datetime(2022, *rng.choice(days), tzinfo=UTC))


def _maybe_replace(rng, value, replacements=(None,)):
    return rng.choice(replacements) if rng.random() < 0.04 else value


def _floor_to_window(timestamp):
    return timestamp_at((timestamp - START).total_seconds() // 600 * 600)


def _generate_transactions(rng):
    days = [
        (5, 3),
        (5, 4),
        (5, 6),
        (5, 30),
        (5, 31),
        (6, 1),
        (6, 5),
        (6, 11),
        (6, 12),
        (6, 13),
    ]
    events = []
    for _ in range(900):
        event_time = _random_timestamp(rng, days)
        height = int(event_time.timestamp()) // 600 + rng.randrange(2)
        signature = f"s{rng.randrange(400)}"
        events.append(
            (height, event_time, rng.choice(WALLETS), rng.choice(TYPES), signature)
        )
    # Add a chain of wallets in which only adjacent wallets have synchronized activity,
    # and an instruction type with a steady daily volume that then stops.
    for wallet_index in range(9):
        events += [
            (n, timestamp_at(n), f"chain{wallet_index * 4 % 9}", TYPES[0], "c")
            for n in range(wallet_index, wallet_index + 4)
        ]
    events += [
        (n, timestamp_at(day * 86_400 + 7_200 + n), "w1", TYPES[1], "d")
        for day in range(5, 10)
        for n in range(100, 112)
    ]
    rows = []
    for height, event_time, keeper, instruction_type, signature in events:
        record = (
            _maybe_replace(rng, height),
            _maybe_replace(rng, format_iso(event_time), BAD_TIMESTAMPS),
            _maybe_replace(rng, keeper),
            instruction_type,
            _maybe_replace(rng, signature),
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            file_name = make_raw_file_name(
                _floor_to_window(timestamp_at(-rng.randrange(2), event_time))
            )
            delay = rng.choice([-0.5, 0, 60, 60, 1801, 3600.5, 86_401, 88_200, 400_000])
            source = _maybe_replace(
                rng, file_name, ["manual", "raw/2022-02-30/x", "raw/2022-06-12/note"]
            )
            rows.append((*record, source, timestamp_at(delay, event_time)))
    return rows


def _generate_element(rng, event_time):
    instruction = element(
        _maybe_replace(rng, format_iso(event_time), BAD_TIMESTAMPS),
        _maybe_replace(rng, rng.choice(WALLETS[8:16])),
        rng.choice(PAYLOADS),
        signature=f"s{rng.randrange(400)}",
        height=_maybe_replace(rng, rng.randrange(3)),
        success=_maybe_replace(rng, rng.random() < 0.75),
        logs=rng.choice(LOGS),
        result=rng.choice([None, "ok", "Stale", "stale"]),
        accounts=rng.choice([None, -1, 5, 6]),
    )
    instruction["program"] = _maybe_replace(
        rng, instruction["program"], [{"id": "another"}, {"id": None}]
    )
    return {key: _maybe_replace(rng, value) for key, value in instruction.items()}


def _generate_feed(rng):
    days = [(6, 15), (6, 16), (6, 17), (6, 20), (6, 22), (6, 23)]
    rows = []
    for _ in range(1_200):
        event_time = _random_timestamp(rng, days)
        instruction = _generate_element(rng, event_time)
        for _ in range(rng.choice([1, 1, 2])):
            rows.append(
                feed_row(
                    instruction,
                    timestamp_at(rng.choice([1, 600, 600.001, 300_000]), event_time),
                )
            )
    return rows


def _generate_responses(rng, transactions):
    cursor = datetime(2022, 6, 13, 9, 20, tzinfo=UTC)
    starts = [timestamp_at(600 * n) for n in (-1, 0, 1, 2, 143, 164, 165)] + [
        timestamp_at(-300),
        timestamp_at(0.5),
    ]
    windows = [(start, timestamp_at(600, start)) for start in starts] + [
        (timestamp_at(0), timestamp_at(1_200)),
        (timestamp_at(9), timestamp_at(3)),
    ]
    windows += [
        (timestamp_at(600 * n, cursor), timestamp_at(600 * n + 600, cursor))
        for n in (-1, 0, 1, 2, 4)
    ]
    prefix_by_type = {name: prefix for prefix, name in KEEPER_PREFIXES.items()}
    stored_elements = [
        element(time, keeper, prefix_by_type.get(instruction_type), signature, height)
        for height, time, keeper, instruction_type, signature, *_ in transactions
        if (time or "").startswith("2022-05-04T00:")
    ]
    rows = []
    for request_id, (start, end) in enumerate(windows * 2):
        failure_count = rng.choice([0, 0, 1, 3, 10, 11])
        for attempt in range(
            failure_count + (rng.choice([0, 1, 2]) if start < cursor else 1)
        ):
            offsets = rng.choices([-1, 0, 1, 299, 300, 599, 600], k=rng.choice([0, 8]))
            elements = [
                _generate_element(rng, timestamp_at(offset, start))
                for offset in offsets
            ]
            elements += [
                *rng.sample(stored_elements, 4),
                {"new": {"a": {"b": {"c": {"d": {"e": 1.5}}}}}},
            ]
            elements += [
                None,
                7,
                {"list": [{"x": 1}], "void": {}, "a.b": True, "a": {"b": False}},
            ]
            text = body(*elements) if offsets else body()
            status, text = rng.choice(
                [(200, rng.choice(BAD_BODIES))] * 4 + [(500, text), (None, None)]
                if attempt < failure_count
                else [(200, text), (200, f" \n{text}\t")]
            )
            rows.append(
                (
                    len(rows),
                    request_id,
                    start,
                    end,
                    timestamp_at(attempt // 2, end),
                    status,
                    text,
                )
            )
    return rows


def _generate_messages(rng):
    templates = [
        "$rewards {}",
        "$stats {}",
        "$rewards\t\r\n{} please",
        "$stats  {}\n",
        "$rewards {} ",
    ]
    templates += [
        " $rewards {}",
        "$Rewards {}",
        "$rewards{}",
        "$rewards",
        "$stats \n",
        "$stats\x0b{}",
    ]
    rows = []
    for message_id in range(200):
        content = _maybe_replace(
            rng, rng.choice(templates).format(rng.choice([*WALLETS, "stranger"]))
        )
        sent_at = _random_timestamp(rng, [(5, 3), (5, 5), (6, 1), (6, 13), (6, 20)])
        rows += [
            (message_id, sent_at, message_id % 3, message_id % 7, content)
        ] * rng.choice([1, 1, 2])
    return rows


def _rates(rng):
    dates = [date(2022, 5, 1) + timedelta(days=offset) for offset in range(56)]
    rows = {day: (day, rng.uniform(1e3, 1e5), rng.uniform(1, 1e3)) for day in dates}
    rows[date(2022, 5, 6)] = (date(2022, 5, 6), float("nan"), float("inf"))
    rows[date(2022, 6, 1)] = (date(2022, 6, 1), None, 0.0)
    del rows[date(2022, 5, 30)], rows[date(2022, 6, 17)]
    return [*rows.values(), rows[date(2022, 6, 5)], (None, 1.0, 2.0)]


def _generate_objects(rng, transactions):
    latest_file = make_raw_file_name(datetime(2022, 6, 13, 9, 10, tzinfo=UTC))
    names = {
        row[5]
        for row in transactions
        if row[5] < latest_file and "05-31" not in row[5][:14]
    }
    names = {name for name in sorted(names) if rng.random() < 0.8}
    names |= {
        latest_file,
        make_raw_file_name(timestamp_at(86_000), 90_000),
        make_raw_file_name(timestamp_at(30_030)),
        make_raw_file_name(timestamp_at(50_400), -600),
        make_raw_file_name(timestamp_at(600 * 500)).replace(
            "raw/2022-05-07", "raw/2022-05-02"
        ),
        make_raw_file_name(timestamp_at(0)) + ".tmp",
        "raw/",
        "raw/2022-05-20/",
        "raw/2022-05-21/2022-05-21T25:00:00Z-2022-05-21T25:10:00Z.parquet",
        "daily/2022-05-04/2022-05-04-daily-aggregation.parquet",
        "daily/2022-05-06/2022-05-03-daily-aggregation.parquet",
        "daily/2022-07-01/2022-07-01-daily-aggregation.parquet",
    }
    return [
        (name, rng.choice([0, 999, 1_000, 50_000]), START) for name in sorted(names)
    ]


def _generate_transfers(rng):
    days = [None, date(2022, 5, 4), date(2022, 6, 12), date(2022, 6, 13)]
    rows = [
        (
            transfer_id,
            rng.choice([None, "sig"]),
            START,
            rng.choice(days),
            rng.choice([*WALLETS, None, "stranger"]),
            rng.choice([None, 0, -5, 1_000_000, 10**11]),
            rng.choice([True, True, True, False, None]),
        )
        for transfer_id in range(200)
    ]
    return rows + rows[:30]


def tables(seed):
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    return {
        "keeper_transactions": transactions,
        "chain_instructions": _generate_feed(rng),
        "api_responses": _generate_responses(rng, transactions),
        "chat_messages": _generate_messages(rng),
        "reward_rates": _rates(rng),
        "stored_objects": _generate_objects(rng, transactions),
        "token_transfers": _generate_transfers(rng),
    }
