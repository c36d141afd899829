"""Tests for streaming jobs with out-of-order input, mid-batch failures and restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keeperbook.functions.times import DAY
from keeperbook.jobs.rewards import publish_profiles
from keeperbook.queries import sql
from keeperbook.queries.common import (
    LAST_CLOSED_DAY,
    load_history,
    load_rates,
    load_totals,
)
from keeperbook.sinks import schemas as published
from keeperbook.sinks.store import Store
from keeperbook.streaming import ingest, keepers, monitoring, retries, rewards, sessions
from keeperbook.streaming.landing import read_file_stream
from tests.support import (
    INPUT_SCHEMAS,
    START,
    make_arrow_table,
    timestamp_at,
    list_data_files,
    element,
    feed_row,
    make_df,
    rows_of,
    run_concurrently,
    stopping,
    transaction,
)

FEED = "chain_instructions"
HISTORY = "keeper_transactions"

# Query name -> (job, input table, output table, last write method called in each micro-batch).
STREAMS = {
    "stream_ingest": (
        ingest.follow_responses,
        "api_responses",
        "transactions",
        "append",
    ),
    "feed_transactions": (ingest.follow_feed, FEED, "transactions", "append"),
    "stream_window_counts": (
        monitoring.follow_window_counts,
        FEED,
        "window_counts",
        "publish",
    ),
    "stream_stall_alerts": (monitoring.follow_stalls, FEED, "stall_alerts", "publish"),
    "stream_failed_retries": (retries.follow_retries, FEED, "retry_log", "append"),
    "stream_provisional_rewards": (
        rewards.follow_provisional_rewards,
        FEED,
        "provisional_rewards",
        "replace",
    ),
    "stream_wallet_replies": (
        rewards.follow_rewards_commands,
        "chat_messages",
        "outbox",
        "append",
    ),
    "stats_answers": (
        rewards.follow_stats_commands,
        "chat_messages",
        "stats_outbox",
        "append",
    ),
    "stream_keeper_counts": (
        keepers.follow_keeper_counts,
        HISTORY,
        "keeper_counts",
        "add",
    ),
    "stream_keeper_sessions": (
        sessions.follow_sessions,
        HISTORY,
        "sessions",
        "replace",
    ),
}


class StreamHarness:
    """Write input files to a landing directory and run a streaming job once per file."""

    def __init__(self, store, base_dir, table, job, **job_kwargs):
        self.store = store
        self.folder = base_dir / "in"
        self.job = job
        self.arguments = job_kwargs
        self.schema = INPUT_SCHEMAS[table]
        self.folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.schema), self.folder / f"{file_index}.parquet"
        )
        stream_df = read_file_stream(self.store.spark, str(self.folder), self.schema)
        self.job(self.store, stream_df, **self.arguments).awaitTermination()


@pytest.fixture(scope="module")
def tried_stores(spark, awkward_dir, tmp_path_factory):
    """Build each stream's store from three runs on out-of-order input, failing the second run."""
    base_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMS}

    def run_stream(name):
        job, table, output_table, write_method = STREAMS[name]
        store, job_kwargs = Store.scratch(spark), {}
        if job is rewards.follow_provisional_rewards:
            job_kwargs["rates"] = load_rates(spark, awkward_dir)
        if job is rewards.follow_rewards_commands:
            store.current_totals.publish(
                load_totals(spark, awkward_dir, LAST_CLOSED_DAY)
            )
        if job is rewards.follow_stats_commands:
            history_df = load_history(spark, awkward_dir)
            rates_df = load_rates(spark, awkward_dir)
            publish_profiles(store, history_df, LAST_CLOSED_DAY, rates_df)
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
        random.Random(3).shuffle(rows)

        harness = StreamHarness(store, base_dirs[name], table, job, **job_kwargs)
        harness.deliver(rows[0::3])
        with stopping(getattr(store, output_table), write_method, after=True):
            with pytest.raises(StreamingQueryException, match="Stop"):
                harness.deliver(rows[1::3])
        harness.deliver(rows[2::3])
        return store

    return run_concurrently(run_stream, STREAMS)


def test_replayed_batch_does_not_duplicate_attempts_or_retries(tried_stores):
    store = tried_stores["stream_failed_retries"].result()
    for table in (store.attempts, store.retry_log):
        assert table.read().count() == table.read().distinct().count() > 0


def test_single_row_batch_writes_counts_only_for_affected_keeper(store, tmp_path):
    harness = StreamHarness(store, tmp_path, HISTORY, keepers.follow_keeper_counts)
    harness.deliver([transaction(second, f"k{second}") for second in range(20)])
    counts_dir = store.keeper_counts.base.path
    files_before = list_data_files(counts_dir)
    harness.deliver([transaction(9 * DAY, "k3", "CachePrices", signature="k3-3")])
    new_files = [
        f"{counts_dir}/{name}" for name in list_data_files(counts_dir) - files_before
    ]
    assert pq.read_table(new_files)["keeper_address"].to_pylist() == ["k3"]
    counts_df = store.keeper_counts.read().where("keeper_address = 'k3'")
    assert rows_of(counts_df) == [
        ("k3", 1, 0, 1, 0, 0, 0, 1, 5e-6, timestamp_at(9 * DAY))
    ]


def test_late_row_rewrites_only_affected_session_partition(store, tmp_path):
    harness = StreamHarness(store, tmp_path, HISTORY, sessions.follow_sessions)
    harness.deliver(
        [transaction(day * DAY + 9_000, keeper) for day in range(4) for keeper in "AB"]
    )
    files_before = list_data_files(store.sessions.path)
    harness.deliver([transaction(DAY + 9_001, "A")])
    changed_partitions = {
        name.split("/")[0]
        for name in files_before ^ list_data_files(store.sessions.path)
    }
    assert (
        changed_partitions == {"end_date=2022-05-05"}
        and store.sessions.read().count() == 8
    )


def test_stall_alert_is_opened_closed_and_retracted(store, tmp_path):
    harness = StreamHarness(store, tmp_path, FEED, monitoring.follow_stalls)
    harness.deliver([feed_row(element(0, "A")), feed_row(element(700, "A", "BNuyRa"))])
    assert rows_of(store.stall_alerts.read()) == [
        ("ConsumeEvents", timestamp_at(0), None, 700)
    ]
    harness.deliver([feed_row(element(900, "A"))])
    assert rows_of(store.stall_alerts.read()) == [
        ("ConsumeEvents", timestamp_at(0), timestamp_at(900), 900)
    ]
    harness.deliver([feed_row(element(600, "A"))])
    assert rows_of(store.stall_alerts.read()) == []


def test_failure_is_emitted_immediately_and_matched_to_retry_across_midnight(
    store, tmp_path
):
    harness = StreamHarness(store, tmp_path, FEED, retries.follow_retries)
    failure = element(86_390, "A", success=False)
    out_of_window_retry = element(86_451, "A")
    harness.deliver([feed_row(failure), feed_row(out_of_window_retry)])
    assert rows_of(retries.read_current_retries(store), "retry_seconds") == [(None,)]
    harness.deliver([feed_row(element(86_450, "A"))])
    assert rows_of(retries.read_current_retries(store), "retry_seconds") == [(60,)]


def test_late_row_merges_sessions_with_shared_signature(store, tmp_path):
    harness = StreamHarness(store, tmp_path, HISTORY, sessions.follow_sessions)
    columns = ["session_start", "session_end", "row_count", "transactions"]
    harness.deliver(
        [transaction(0, "A", signature="t"), transaction(3_600, "A", signature="t")]
    )
    assert len(rows_of(store.sessions.read())) == 2
    harness.deliver([transaction(1_800, "A")])
    assert rows_of(store.sessions.read(), *columns) == [
        (timestamp_at(0), timestamp_at(3_600), 3, 2)
    ]


def test_late_row_reduces_credited_seconds_on_later_date(spark, store, tmp_path):
    schedule = [(date(2022, 5, day), 10.0, 10.0) for day in (4, 7)]
    rates_df = make_df(spark, schedule, INPUT_SCHEMAS["reward_rates"])
    harness = StreamHarness(
        store, tmp_path, FEED, rewards.follow_provisional_rewards, rates=rates_df
    )
    columns = ["keeper_address", "total_time_by_address_instruction_type"]
    harness.deliver([feed_row(element(0, "A")), feed_row(element(300_000, "C"))])
    assert rows_of(store.provisional_rewards.read(), *columns) == [
        ("A", 0),
        ("C", 300_000),
    ]
    harness.deliver([feed_row(element(50, "B"))])
    updated_rows = rows_of(store.provisional_rewards.read(), *columns)
    assert updated_rows == [("A", 0), ("B", 50), ("C", 299_950)]


def test_running_stream_replies_from_latest_snapshot(spark, store, tmp_path):
    schema = INPUT_SCHEMAS["chat_messages"]
    (tmp_path / "in").mkdir()
    stream_df = read_file_stream(spark, str(tmp_path / "in"), schema)
    query = rewards.follow_rewards_commands(store, stream_df, every="100 milliseconds")
    try:
        for batch_number in (1, 2):
            total_rows = [(LAST_CLOSED_DAY, "A", float(batch_number))]
            store.current_totals.publish(
                make_df(spark, total_rows, published.TOTAL_REWARDS)
            )
            # Synthetic chat messages; the first is redelivered in the second batch.
            messages = [(n + 1, START, 1, 1, "$rewards A") for n in range(batch_number)]
            pq.write_table(make_arrow_table(messages, schema), tmp_path / "draft")
            (tmp_path / "draft").rename(tmp_path / "in" / f"{batch_number}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    replies = rows_of(store.outbox.read(), "message_id", "reply")
    assert [reply.split()[4] for _, reply in replies] == ["1.00", "2.00"]
