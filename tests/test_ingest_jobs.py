"""Tests for ingestion loads, reruns and restarts. Malformed bodies and rows are synthetic."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from keeperbook.analytics.service import outages
from keeperbook.functions import json_values
from keeperbook.jobs import history, ingest, progress
from keeperbook.plans.rewards import rewards_through
from keeperbook.sources import schemas
from keeperbook.sources.api import RetryPolicy, make_api_fetcher
from tests.support import (
    START,
    Stop,
    timestamp_at,
    body,
    list_data_files,
    element,
    make_raw_file_name,
    make_df,
    make_history_df,
    format_iso,
    make_response,
    rows_of,
    settings,
    stopping,
    transaction,
)


def make_responses_df(spark, *rows):
    return make_df(spark, rows, schemas.API_RESPONSES)


def read_signatures(table):
    return [signature for (signature,) in rows_of(table.read(), "transaction_id")]


def read_manifest_states(store):
    return rows_of(store.manifest.read(), "window_start", "status", "row_count")


def test_ingest_completes_partial_windows_and_is_idempotent(spark, store):
    boundary_element = element(600, "B")
    initial_df = make_responses_df(
        spark,
        make_response(1, 0, body(element(5, "A"), element(5, "A"), boundary_element)),
        make_response(2, 0, "<html>", request=10),
        make_response(3, 1, body(boundary_element)),
        make_response(4, 2, body(element(1_205, "A", "BcYfWa"))),
        make_response(5, 3, body(), status=500),
    )
    ingest.ingest_responses(store, initial_df)
    assert (
        read_signatures(store.transactions)
        == read_signatures(store.raw_windows)
        == ["A-5", "B-600"]
    )
    assert rows_of(store.rejected_responses.read(), "verdict", "body") == [
        ("bad_status", body()),
        ("not_json", "<html>"),
    ]
    other_states = [
        (timestamp_at(600), "complete", 1),
        (timestamp_at(1_200), "complete", 0),
        (timestamp_at(1_800), "failed", 0),
    ]
    assert read_manifest_states(store) == [
        (timestamp_at(0), "partial", 1),
        *other_states,
    ]

    retry_response = make_response(
        6, 0, body(element(5, "A"), element(9, "C")), request=10
    )
    ingest.ingest_responses(store, make_responses_df(spark, retry_response))
    tables = [
        store.transactions,
        store.raw_windows,
        store.requests,
        store.rejected_responses,
    ]
    files_before = [list_data_files(table.path) for table in tables]
    ingest.ingest_responses(store, initial_df)
    assert [list_data_files(table.path) for table in tables] == files_before
    assert read_signatures(store.transactions) == ["A-5", "B-600", "C-9"]
    assert read_manifest_states(store) == [
        (timestamp_at(0), "complete", 2),
        *other_states,
    ]


def test_catch_up_advances_cursor_only_over_persisted_complete_windows(spark, store):
    objects_df = make_df(
        spark,
        [(make_raw_file_name(timestamp_at(0)), 5_000, START)],
        schemas.STORED_OBJECTS,
    )
    responses = [
        make_response(1, 0, body(element(5, "early"))),
        make_response(2, 1, body(element(605, "A"))),
        make_response(3, 2, body()),
        make_response(4, 3, "cut off"),
        make_response(5, 4, body(element(2_405, "B"))),
    ]
    with stopping(store.manifest, "upsert"), pytest.raises(Stop):
        ingest.catch_up(store, objects_df, make_responses_df(spark, *responses))
    assert read_manifest_states(store) == []

    assert ingest.catch_up(store, objects_df, make_responses_df(spark, *responses)) == (
        timestamp_at(600),
        timestamp_at(1_800),
    )
    assert read_signatures(store.transactions) == ["A-605"]

    with_retry_df = make_responses_df(spark, *responses, make_response(6, 3, body()))
    assert ingest.catch_up(store, objects_df, with_retry_df) == (
        timestamp_at(1_800),
        timestamp_at(3_000),
    )
    assert (
        read_signatures(store.transactions)
        == read_signatures(store.raw_windows)
        == ["A-605", "B-2405"]
    )
    assert [state[2] for state in read_manifest_states(store)] == [1, 0, 0, 1]


def test_initial_catch_up_requires_start_time(spark, store):
    objects_df = make_df(spark, [], schemas.STORED_OBJECTS)
    responses_df = make_responses_df(spark, make_response(1, 0, body()))
    assert ingest.catch_up(store, objects_df, responses_df) is None
    assert ingest.catch_up(store, objects_df, responses_df, start=START) == (
        timestamp_at(0),
        timestamp_at(600),
    )


def test_failed_request_from_another_load_does_not_block_cursor(spark, store):
    objects_df = make_df(spark, [], schemas.STORED_OBJECTS)
    ingest.ingest_responses(
        store, make_responses_df(spark, make_response(1, 0, "", request=7))
    )
    ingest.catch_up(
        store,
        objects_df,
        make_responses_df(spark, make_response(2, 0, body(), request=8)),
        START,
    )
    assert ingest.find_resume_point(store, objects_df, START) == timestamp_at(600)


def test_live_catch_up_fetches_only_elapsed_windows(spark, store):
    objects_df = make_df(spark, [], schemas.STORED_OBJECTS)
    empty_body = body()
    fetcher = make_api_fetcher(spark, lambda start, end, shard: (200, empty_body))
    start_time = timestamp_at(-1_300, datetime.now(UTC).replace(microsecond=0))
    assert ingest.catch_up(store, objects_df, fetcher, start_time) == (
        start_time,
        timestamp_at(1_200, start_time),
    )
    assert (
        ingest.catch_up(store, objects_df, fetcher, start_time)
        == (timestamp_at(1_200, start_time),) * 2
    )


def test_failed_window_does_not_trigger_backlog_refetch(
    spark, store, tmp_path, monkeypatch
):
    objects_df = make_df(spark, [], schemas.STORED_OBJECTS)
    call_log = tmp_path / "calls"
    outage_flag = tmp_path / "outage"
    start_time = timestamp_at(-200 * 600 - 5, datetime.now(UTC).replace(microsecond=0))
    failing_start = timestamp_at(600, start_time)
    body_template = body(element("?", "A"))

    def call_fake_api(start, end, shard):
        with open(call_log, "a") as log:
            log.write("bad\n" if start == failing_start else "good\n")
        should_fail = start == failing_start and outage_flag.exists()
        return 503 if should_fail else 200, body_template.replace(
            "?", f"{start:%Y-%m-%dT%H:%M:%SZ}"
        )

    def fetch_without_retries(time_range, policy):
        return make_api_fetcher(spark, call_fake_api)(
            time_range, RetryPolicy(retries=0)
        )

    parse_calls = []
    original_parse = json_values.parse_document
    monkeypatch.setattr(
        json_values,
        "parse_document",
        lambda text: parse_calls.append(1) or original_parse(text),
    )
    outage_flag.touch()
    assert ingest.catch_up(
        store, objects_df, fetch_without_retries, start_time, chunk_windows=100
    ) == (start_time, failing_start)
    assert ingest.catch_up(
        store, objects_df, fetch_without_retries, start_time, chunk_windows=100
    ) == (failing_start, failing_start)
    assert Counter(call_log.read_text().split()) == {"good": 100, "bad": 2}
    assert read_signatures(store.transactions) == [f"A-{format_iso(start_time)}"]

    outage_flag.unlink()
    end_time = timestamp_at(200 * 600, start_time)
    assert ingest.catch_up(
        store, objects_df, fetch_without_retries, start_time, chunk_windows=100
    ) == (failing_start, end_time)
    assert Counter(call_log.read_text().split()) == {"good": 199, "bad": 3}
    assert store.transactions.read().count() == 200
    assert len(parse_calls) == 4, "one parse for each of the four chunks"


def test_backfill_deletes_rows_sourced_only_from_replaced_files(spark, store):
    def import_transaction(offset_seconds, keeper):
        history.insert_missing_rows(
            store,
            make_history_df(spark, [transaction(offset_seconds, keeper, height=1)]),
        )

    import_transaction(1, "before")
    old_body = body(element(1, "before"), element(2, "after"), element(50, "old"))
    ingest.backfill(
        store,
        make_responses_df(spark, make_response(1, 0, old_body)),
        timestamp_at(0),
        timestamp_at(600),
    )
    import_transaction(2, "after")

    refetched_df = make_responses_df(
        spark, make_response(2, 0, body(element(11, "new")))
    )
    with stopping(store.transactions, "replace"), pytest.raises(Stop):
        ingest.backfill(store, refetched_df, timestamp_at(0), timestamp_at(600))
    import_transaction(21, "meanwhile")
    ingest.backfill(store, refetched_df, timestamp_at(0), timestamp_at(600))
    rates_df = make_df(spark, [(START.date(), 20.0, 0.0)], schemas.REWARD_RATES)
    rewards_df = rewards_through(store.transactions.read(), rates_df, START.date())
    reward_by_keeper = dict(
        rows_of(rewards_df, "keeper_address", "daily_keeper_reward")
    )
    assert reward_by_keeper == {"before": 0, "after": 1, "new": 9, "meanwhile": 10}


def test_backfilled_windows_are_no_longer_reported_missing(spark, store, caplog):
    object_rows = [
        (make_raw_file_name(timestamp_at(second)), 5_000, START)
        for second in (0, 2_400)
    ]
    store.listing.publish(make_df(spark, object_rows, schemas.STORED_OBJECTS))
    store.transactions.append(
        make_history_df(spark, [transaction(1, "A"), transaction(2_400, "A")])
    )
    responses_df = make_responses_df(
        spark,
        make_response(1, 0, body(element(2, "no hole here"))),
        make_response(2, 1, body(element(600, "B"), element(600, "B"))),
        make_response(3, 2, body(element(1_200, "half"))),
        make_response(4, 2, "cut off", request=9),
        make_response(5, 3, body()),
    )
    unfilled_window = (timestamp_at(1_200), timestamp_at(1_800), "open", 0)
    assert rows_of(ingest.backfill_missing_windows(store, responses_df)) == [
        (timestamp_at(600), timestamp_at(1_200), "filled", 1),
        unfilled_window,
        (timestamp_at(1_800), timestamp_at(2_400), "filled", 0),
    ]
    assert "00:20:00+00:00 could not be completed" in caplog.text
    assert rows_of(progress.date_report(store)) == [(START.date(), 4, 1, False, False)]
    outages_df = outages(store.transactions.read(), progress.list_loaded_objects(store))
    assert rows_of(outages_df, "outage_start", "unloaded_windows") == [
        (timestamp_at(600), 1)
    ]
    assert rows_of(ingest.backfill_missing_windows(store, responses_df)) == [
        unfilled_window
    ]

    empty_body = body()
    ingest.backfill_missing_windows(
        store, make_api_fetcher(spark, lambda start, end, shard: (200, empty_body))
    )
    assert progress.hole_report(store).isEmpty()
    assert read_signatures(store.transactions) == ["A-1", "A-2400", "B-600"]


def test_backfill_overwrites_only_fetched_windows(spark, store):
    responses = [
        make_response(n, n, body(*[element(600 * n, "old")] * 2)) for n in range(4)
    ]
    assert ingest.backfill(
        store,
        make_responses_df(spark, *responses),
        timestamp_at(0),
        timestamp_at(3_000),
    ) == [timestamp_at(2_400)]

    refetched_df = make_responses_df(
        spark,
        make_response(10, 0, body(element(1, "stale"))),
        make_response(11, 0, body(element(2, "new"))),
        make_response(12, 1, body()),
        make_response(13, 2, None, status=None),
        make_response(14, 3, body(element(1_801, "outside"))),
    )
    assert ingest.backfill(
        store, refetched_df, timestamp_at(0), timestamp_at(1_800)
    ) == [timestamp_at(1_200)]
    assert Counter(read_signatures(store.raw_windows)) == {
        "new-2": 1,
        "old-1200": 2,
        "old-1800": 2,
    }
    assert [state[1:] for state in read_manifest_states(store)] == [
        ("complete", n) for n in (1, 0, 1, 1)
    ]
    assert read_signatures(store.transactions) == ["new-2", "old-1200", "old-1800"]


def test_import_accounts_for_every_row(spark, store):
    valid_row = transaction(1, "A")
    rows = [
        valid_row,
        valid_row,
        {**valid_row, "block_height": None},
        {**valid_row, "block_timestamp_iso8601": ""},
    ]
    counts = history.import_history(
        store, make_df(spark, rows, schemas.KEEPER_TRANSACTIONS)
    )
    assert counts == (4, 2, 2)
    assert read_signatures(store.transactions) == ["A-1"]
    reasons = rows_of(store.quarantined_transactions.read(), "reason")
    assert reasons == [("bad_time",), ("no_height",)]


def test_merge_adds_files_only_to_partitions_with_new_rows(spark, store):
    target_only_row = transaction(1, "A")
    matched_row = transaction(2, "B")
    new_row = transaction(90_000, "C")
    store.transactions.insert_new(
        make_history_df(spark, [target_only_row, matched_row])
    )
    files_before = list_data_files(store.transactions.path)
    source_df = make_history_df(spark, [matched_row, new_row, new_row])
    merged_df = history.merge_transactions(store, source_df)
    assert rows_of(merged_df, "keeper_address", "origin") == [
        ("A", "stored"),
        ("B", "matched"),
        ("C", "inserted"),
    ]
    assert history.merge_transactions(store, source_df).count() == 3
    (added_file,) = list_data_files(store.transactions.path) ^ files_before
    assert added_file.startswith("activity_date=2022-05-05/")


def test_compaction_splits_only_oversized_partitions(spark, store):
    small_partition = date(2022, 5, 4)
    large_partition = date(2022, 5, 5)
    raw_df = spark.range(0, 20_000, 1, 8).select(
        F.when(F.col("id") % 100 == 0, small_partition)
        .otherwise(large_partition)
        .alias("window_date"),
        F.col("id").alias("block_height"),
        *(
            F.lit(None).cast("string").alias(name)
            for name in (
                "block_timestamp_iso8601",
                "keeper_address",
                "instruction_type",
            )
        ),
        F.md5(F.col("id").cast("string")).alias("transaction_id"),
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        for _ in range(2):
            history.compact_days(store, raw=raw_df, rows_per_file=1_000)
    file_counts = Counter(
        name.split("/")[0] for name in list_data_files(store.daily_transactions.path)
    )
    assert (
        file_counts[f"window_date={small_partition}"] == 1
        and file_counts[f"window_date={large_partition}"] > 1
    )
    assert rows_of(store.daily_transactions.read()) == rows_of(raw_df)
