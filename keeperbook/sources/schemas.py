"""Explicit schemas for the input tables. Schema inference is never used."""

# The five columns that describe a keeper transaction.
TRANSACTION = """
    block_height bigint, block_timestamp_iso8601 string, keeper_address string,
    instruction_type string, transaction_id string
"""

KEEPER_TRANSACTIONS = f"{TRANSACTION}, source_file string, loaded_at timestamp"

CHAIN_INSTRUCTIONS = """
    program struct<id: string, name: string, parsed_name: string>,
    action struct<name: string, type: string>,
    data struct<base58: string>,
    is_external boolean,
    txn struct<signature: string, success: boolean, transaction_index: bigint, fee_payer: string>,
    log struct<logs: string, instruction: string, result: string>,
    accounts_count bigint,
    block struct<height: bigint, timestamp: struct<iso8601: string>>,
    received_at timestamp
"""

API_RESPONSES = """
    response_id bigint, request_id bigint, window_start timestamp, window_end timestamp,
    fetched_at timestamp, status_code int, body string
"""

CHAT_MESSAGES = """
    message_id bigint, sent_at timestamp, channel_id bigint, author_id bigint, content string
"""

REWARD_RATES = (
    "reward_date date, consume_events_reward double, other_events_reward double"
)

STORED_OBJECTS = "object_name string, size_bytes bigint, updated_at timestamp"

TOKEN_TRANSFERS = """
    transfer_id bigint, signature string, sent_at timestamp, reward_date date,
    keeper_address string, units bigint, success boolean
"""
