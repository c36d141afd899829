"""Schemas for all output datasets."""

from keeperbook.plans.tallies import REWARD_MEASURES
from keeperbook.sources.schemas import API_RESPONSES, TOKEN_TRANSFERS, TRANSACTION

_WINDOW_FIELDS = "window_start timestamp, window_end timestamp"

RAW_WINDOWS = f"{_WINDOW_FIELDS}, {TRANSACTION}, window_date date, window_id string"

HISTORY = f"{TRANSACTION}, block_second bigint, activity_date date"

# from_window is true if the row was first loaded from a raw window file.
TRANSACTIONS = f"{HISTORY}, from_window boolean"

HELD_WINDOWS = f"""
    {API_RESPONSES}, verdict string, window_date date, window_id string, is_first boolean,
    work struct<{TRANSACTION}>
"""

GAPS = """
    gap_date date, keeper_address string, instruction_type string, transaction_id string,
    block_height bigint, date_time timestamp, seconds_since_last_txn bigint
"""

DAILY_TRANSACTIONS = f"window_date date, {TRANSACTION}"

QUARANTINED_TRANSACTIONS = f"{TRANSACTION}, source_file string, reason string"

REJECTED_RESPONSES = f"{API_RESPONSES}, verdict string, window_date date"

REQUESTS = f"{_WINDOW_FIELDS}, request_id bigint, accepted boolean, window_date date"

MANIFEST = f"""
    {_WINDOW_FIELDS}, window_date date, window_id string, requests bigint, accepted_requests bigint,
    status string, row_count bigint
"""

DAILY_REWARDS = """
    keeper_address string, instruction_type string, total_time_by_address_instruction_type bigint,
    total_time_overall bigint, pct_of_time double, daily_total_reward double,
    daily_keeper_reward double, reward_date date
"""

TOTAL_REWARDS = "as_of_date date, keeper_address string, total_keeper_reward double"

CLOSED_DATES = "reward_date date"

RESTATEMENTS = """
    reward_date date, keeper_address string, instruction_type string, change_kind string,
    old_seconds bigint, new_seconds bigint, old_reward double, new_reward double
"""

UNCOUNTED_TRANSFERS = f"{TOKEN_TRANSFERS}, reason string"

_TRANSACTION_COUNT_FIELDS = """
    total_transactions_confirmed bigint, cache_perp_markets_txns bigint, cache_prices_txns bigint,
    cache_root_banks_txns bigint, update_root_bank_txns bigint, update_funding_txns bigint,
    consume_events_txns bigint, total_sol_burn double
"""

PROFILES = f"""
    keeper_address string, first_keeper_day date, number_of_days_keeping bigint,
    avg_daily_consume_events_reward double, avg_daily_other_events_reward double,
    best_consume_events_reward double, best_other_events_reward double,
    worst_consume_events_reward double, worst_other_events_reward double,
    avg_daily_consume_events_pct_of_time double, avg_daily_other_events_pct_of_time double,
    best_consume_events_pct_of_time double, best_other_events_pct_of_time double,
    worst_consume_events_pct_of_time double, worst_other_events_pct_of_time double,
    {_TRANSACTION_COUNT_FIELDS}
"""

_REWARD_AGGREGATE_FIELDS = ", ".join(
    f"sum_{name} double, days_{name} bigint, best_{name} double, worst_{name} double"
    for name in REWARD_MEASURES
)

TALLIES = f"""
    as_of_date date, keeper_address string, first_keeper_day date, number_of_days_keeping bigint,
    total_keeper_reward double, {_REWARD_AGGREGATE_FIELDS}, {_TRANSACTION_COUNT_FIELDS}
"""

SEEN_TRANSACTIONS = "keeper_address string, transaction_id string, types int"

SEEN_ROWS = """
    keeper_address string, transaction_id string, block_second bigint, block_height bigint,
    instruction_type string
"""

ACTIVITY_SKETCHES = """
    activity_date date, instruction_type string, keepers binary, transactions binary
"""

DAY_ENDS = "instruction_type string, activity_date date, block_second bigint"

GAP_SOURCES = f"{DAY_ENDS}, digest string"

LIVE_COUNTS = f"keeper_address string, {_TRANSACTION_COUNT_FIELDS}, last_seen timestamp"

WINDOW_COUNTS = """
    window_start timestamp, instruction_type string, deliveries bigint, failed_deliveries bigint,
    late_deliveries bigint
"""

STALL_ALERTS = """
    instruction_type string, silent_since timestamp, resumed_at timestamp, silent_seconds bigint
"""

SESSIONS = """
    keeper_address string, session_start timestamp, session_end timestamp, row_count bigint,
    transactions bigint, slot_transactions bigint, end_date date
"""

SPREAD_TRANSACTIONS = "keeper_address string, transaction_id string, slot bigint"

ATTEMPTS = """
    keeper_address string, instruction_type string, transaction_id string, block_second bigint,
    minute bigint, success boolean, activity_date date
"""

RETRIES = """
    keeper_address string, instruction_type string, transaction_id string, failed_at timestamp,
    retry_transaction_id string, retry_seconds bigint, activity_date date
"""

OUTBOX = """
    message_id bigint, channel_id bigint, keeper_address string, found boolean, reply string,
    sent_date date
"""

STATS_OUTBOX = """
    message_id bigint, channel_id bigint, keeper_address string, found boolean,
    report_values string, reply string, sent_date date
"""
