"""Test data builders and result comparison helpers. All addresses and IDs are synthetic."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keeperbook.config import TRACKED_PROGRAM
from keeperbook.plans.transactions import usable
from keeperbook.sources import schemas

INPUT_SCHEMAS = {
    "keeper_transactions": schemas.KEEPER_TRANSACTIONS,
    "chain_instructions": schemas.CHAIN_INSTRUCTIONS,
    "api_responses": schemas.API_RESPONSES,
    "chat_messages": schemas.CHAT_MESSAGES,
    "reward_rates": schemas.REWARD_RATES,
    "stored_objects": schemas.STORED_OBJECTS,
    "token_transfers": schemas.TOKEN_TRANSFERS,
}

START = datetime(2022, 5, 4, tzinfo=UTC)


def timestamp_at(seconds, start=START):
    return start + timedelta(seconds=seconds)


def format_iso(timestamp):
    return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")


def make_raw_file_name(start, seconds=600):
    return f"raw/{start.date()}/{format_iso(start)}-{format_iso(timestamp_at(seconds, start))}.parquet"


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema=arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir, **tables):
    """Write the input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def transaction(
    offset_seconds,
    keeper,
    instruction_type="ConsumeEvents",
    signature=None,
    height=None,
):
    """Build a stored transaction row at ``offset_seconds`` after START, loaded on time."""
    return {
        "block_height": offset_seconds if height is None else height,
        "block_timestamp_iso8601": format_iso(timestamp_at(offset_seconds)),
        "keeper_address": keeper,
        "instruction_type": instruction_type,
        "transaction_id": signature or f"{keeper}-{offset_seconds}",
        "source_file": make_raw_file_name(timestamp_at(offset_seconds // 600 * 600)),
        "loaded_at": timestamp_at(offset_seconds + 60),
    }


def make_history_df(spark, rows):
    return usable(make_df(spark, rows, schemas.KEEPER_TRANSACTIONS))


def element(
    time, payer, payload="HRDyPa", signature=None, height=1, success=True, **overrides
):
    """Build an instruction in API format. ``time`` is a timestamp string or seconds after START."""
    return {
        "program": {"id": overrides.get("program", TRACKED_PROGRAM)},
        "data": {"base58": payload},
        "transaction": {
            "signature": signature or f"{payer}-{time}",
            "success": success,
            "feePayer": payer,
        },
        "log": {"logs": overrides.get("logs"), "result": overrides.get("result")},
        "accountsCount": overrides.get("accounts"),
        "block": {
            "height": height,
            "timestamp": {
                "iso8601": (
                    format_iso(timestamp_at(time)) if isinstance(time, int) else time
                )
            },
        },
    }


def feed_row(instruction, received_at=START):
    """Convert an instruction from API format to a feed row."""
    txn = instruction["transaction"]
    return {
        **instruction,
        "txn": txn and {**txn, "fee_payer": txn["feePayer"]},
        "accounts_count": instruction["accountsCount"],
        "received_at": received_at,
    }


def body(*instructions):
    return json.dumps({"data": {"solana": {"instructions": list(instructions)}}})


def make_response(response_id, window, response_body, request=None, status=200):
    """Build a response for the ``window``-th 10-minute window after START. Higher IDs are newer."""
    request = window if request is None else request
    return (
        response_id,
        request,
        timestamp_at(window * 600),
        timestamp_at(window * 600 + 600),
        timestamp_at(response_id),
        status,
        response_body,
    )


def to_sorted_tuples(table):
    """Return an Arrow table's rows sorted by non-float columns, with timezone-aware UTC timestamps."""
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_key_mask = [not pa.types.is_floating(column.type) for column in columns]
    return sorted(
        zip(*(column.to_pylist() for column in columns)),
        key=lambda row: [
            (value is None, value)
            for value, is_key in zip(row, sort_key_mask)
            if is_key
        ],
    )


def rows_of(result, *columns):
    return to_sorted_tuples((result.select(*columns) if columns else result).toArrow())


def assert_same_rows(actual, expected):
    def is_close(left, right):
        are_floats = isinstance(left, float) and right is not None
        return left == right or (
            are_floats and math.isclose(left, right, abs_tol=1e-12)
        )

    assert len(actual) == len(expected), set(actual) ^ set(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(is_close, row, expected_row)
        ), (row, expected_row)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def list_data_files(data_dir):
    """Return the Parquet part files under ``data_dir``. Each write generates new file names."""
    return {
        str(path.relative_to(data_dir))
        for path in Path(data_dir).rglob("part-*.parquet")
    }


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(target, method, after=False):
    """Patch ``method`` on a table or snapshot to raise Stop before or after the original call."""
    original = getattr(target, method)

    def raise_stop(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise Stop

    with patch.dict(vars(target), {method: raise_stop}):
        yield


def run_concurrently(func, keys):
    """Call ``func`` on each key in a thread pool to save time. Return the futures by key."""
    with ThreadPoolExecutor(8) as pool:
        return {key: pool.submit(func, key) for key in keys}
