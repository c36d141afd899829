"""Tests for response parsing, the API source and legacy files. All corrupt data is synthetic."""

from datetime import date

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keeperbook.jobs import history, ingest
from keeperbook.plans import listing
from keeperbook.sources import api, legacy, schemas
from keeperbook.sources.instructions import flatten_responses, validate
from tests.support import (
    timestamp_at,
    body,
    element,
    make_raw_file_name,
    make_df,
    format_iso,
    make_response,
    rows_of,
)

DAY = date(2022, 5, 4)


def test_validate_assigns_first_matching_verdict(spark):
    valid = body()
    cases = [
        (None, valid, "bad_status"),
        (500, "<html>", "bad_status"),
        *(
            (200, text, "not_json")
            for text in (None, "", " ", "null", "7", f"[{valid}]", valid[:-1])
        ),
        *(
            (200, valid + suffix, "not_json")
            for suffix in ("x", "}", "]", ",", ",1]", valid, f",{valid}")
        ),
        (200, valid.replace('"', "'"), "not_json"),
        (200, valid.replace("[]", "[NaN]"), "not_json"),
        (200, '{"errors": null, ' + valid[1:], "errors"),
        (200, '{"err\\u006frs": []}', "errors"),
        (200, "{}", "no_instructions"),
        (200, valid.replace("data", "Data"), "no_instructions"),
        *(
            (200, valid.replace("[]", value), "no_instructions")
            for value in ("null", "{}", '"[]"')
        ),
        (200, f"\r\n {valid}\t", "accepted"),
        (200, '{"Errors": 1, "x": {"errors": 1}, "x": 2, ' + valid[1:], "accepted"),
    ]
    rows = [
        make_response(n, 0, text, status=status)
        for n, (status, text, _) in enumerate(cases)
    ]
    actual = rows_of(
        validate(make_df(spark, rows, schemas.API_RESPONSES)), "response_id", "verdict"
    )
    assert [verdict for _, verdict in actual] == [case[2] for case in cases]


def test_type_mismatch_nulls_only_affected_field(spark):
    elements = [
        element(0, 'é"\n', height=2**40),
        element(0, "A", height="7"),
        element(0, "A", height=1.5, success="true"),
        element(0, {"nested": 1}, success=1),
        {**element(0, "A"), "block": [1]},
        None,
        "text",
    ]
    responses_df = make_df(
        spark, [make_response(1, 0, body(*elements))], schemas.API_RESPONSES
    )
    columns = ["element_index", "fee_payer", "block_height", "success"]
    assert rows_of(flatten_responses(responses_df), *columns) == [
        (0, 'é"\n', 2**40, True),
        (1, "A", None, True),
        (2, "A", None, None),
        (3, None, 1, None),
        (4, "A", None, True),
        (5, None, None, None),
        (6, None, None, None),
    ]


def test_parser_limits_do_not_affect_validation(spark):
    def make_body_with_extra(value):
        text = body({**element(1, "A"), "extra": "?"}, element(2, "B", height="7"))
        return text.replace('"?"', value)

    long_text = "é" * 21_000_000
    valid_bodies = [
        make_body_with_extra("9" * 5_001),
        make_body_with_extra('{"a":' * 1_000 + "1" + "}" * 1_000),
        make_body_with_extra("[" * 50_000 + '"]"' + "]" * 50_000),
        body(element(1, "A", logs=long_text), element(2, "B", height="7")),
        make_body_with_extra("[" + ",".join([f'"{"x" * 1_000_000}"'] * 140) + "]"),
    ]
    malformed_bodies = [
        make_body_with_extra("[" * 50_000 + "1,,2" + "]" * 50_000),
        valid_bodies[0] + "}",
        valid_bodies[2][:-1],
    ]
    invalid_bodies = [
        *malformed_bodies,
        '{"errors": ' + "9" * 2_000 + "}",
        '{"data": ' + "9" * 2_000 + "}",
    ]
    rows = [
        make_response(response_id, 0, text)
        for response_id, text in enumerate(invalid_bodies)
    ]
    actual = rows_of(
        validate(make_df(spark, rows, schemas.API_RESPONSES)), "response_id", "verdict"
    )
    assert [verdict for _, verdict in actual] == ["not_json"] * 3 + [
        "errors",
        "no_instructions",
    ]

    rows = [
        make_response(response_id, 0, text)
        for response_id, text in enumerate(valid_bodies)
    ]
    actual = flatten_responses(make_df(spark, rows, schemas.API_RESPONSES))
    assert rows_of(
        actual, "response_id", "fee_payer", "block_height", F.length("log_logs")
    ) == [
        row
        for response_id, length in enumerate([None, None, None, len(long_text), None])
        for row in ((response_id, "A", 1, length), (response_id, "B", None, None))
    ]


def test_replayed_requests_stop_at_success_or_after_eleven_attempts(spark):
    valid_body = body(element(0, "A"))
    attempts = {
        0: ["", "", "", valid_body, valid_body],
        1: [""] * 11 + [valid_body],
        2: [""],
    }
    rows = [
        make_response(100 * window + attempt, window, text)
        for window, texts in attempts.items()
        for attempt, text in enumerate(texts)
    ]
    window_range = api.WindowRange(timestamp_at(0), timestamp_at(2_400))
    responses_df = api.fetch_range(
        window_range,
        api.make_replay_fetcher(make_df(spark, rows, schemas.API_RESPONSES)),
    )
    assert rows_of(api.build_fetch_report(window_range, responses_df)) == [
        (timestamp_at(0), 1, 4, 0, 1, 450),
        (timestamp_at(600), 1, 11, 1, 0, 6_750),
        (timestamp_at(1_200), 1, 1, 1, 0, 0),
        (timestamp_at(1_800), 0, 0, 0, 0, 0),
    ]


def test_live_api_calls_are_retried_and_ingested(spark, store, tmp_path):
    valid_body = body(element(5, "A"))
    failing_window = timestamp_at(300)
    log_dir = str(tmp_path)

    def call_fake_api(start, end, shard):
        with open(f"{log_dir}/calls-{start.minute}-{shard}", "a") as log:
            is_first_attempt = log.tell() == 0
            log.write("x")
        if start == failing_window:
            return 503, "busy"
        if shard == 1 and is_first_attempt:
            raise TimeoutError
        return 200, valid_body

    retry_delays = []
    window_range = api.WindowRange(timestamp_at(0), timestamp_at(600), 300)
    policy = api.RetryPolicy(retries=2)
    responses_df = api.fetch_range(
        window_range,
        api.make_api_fetcher(spark, call_fake_api, 2, retry_delays.append),
        policy,
    )
    assert rows_of(api.build_fetch_report(window_range, responses_df, policy)) == [
        (timestamp_at(0), 2, 3, 0, 2, 0),
        (timestamp_at(300), 2, 6, 2, 0, 300),
    ]
    ingest.ingest_responses(store, responses_df)
    assert rows_of(store.manifest.read(), "status", "row_count") == [
        ("complete", 1),
        ("failed", 0),
    ]
    assert retry_delays == [0, 0, 150]
    assert sum(path.stat().st_size for path in tmp_path.glob("calls-*")) == 9


@pytest.fixture
def old_root(tmp_path):
    """Create a legacy root with filtered pandas output, an empty marker and an unrelated file."""
    (tmp_path / "old" / "raw" / str(DAY)).mkdir(parents=True)
    root = tmp_path / "old"
    columns = {
        "block.height": [1, 1],
        "block.timestamp.iso8601": [format_iso(timestamp_at(5))] * 2,
        "wallet": ["A", None],
        "instruction_type": ["CachePrices"] * 2,
        "transaction_id": ["t"] * 2,
    }
    pd.DataFrame(columns, index=[9, 4]).to_parquet(
        root / make_raw_file_name(timestamp_at(0))
    )
    pd.DataFrame().to_parquet(root / make_raw_file_name(timestamp_at(600)))
    (root / "raw" / str(DAY) / "note.txt").write_text("not a window")
    return root


def test_legacy_files_are_read_listed_and_compacted(spark, store, old_root):
    assert legacy.list_raw_dates(spark, str(old_root)) == [DAY]
    objects_df = legacy.list_objects(spark, str(old_root))
    assert rows_of(listing.compute_resume_cursor(objects_df)) == [
        (2, timestamp_at(1_200), timestamp_at(1_800), timestamp_at(1_200))
    ]

    raw_df = legacy.read_raw_dates(
        spark, str(old_root), [DAY, date(2022, 5, 5)], "wallet"
    )
    assert rows_of(raw_df) == [
        (timestamp_at(0), 1, format_iso(timestamp_at(5)), k, "CachePrices", "t", DAY)
        for k in ("A", None)
    ]
    history.compact_days(store, raw=raw_df)
    assert (
        store.daily_transactions.read().where(F.col("window_date") == DAY).count() == 2
    )


@pytest.mark.parametrize("kept_bytes", [0, 200])
def test_truncated_legacy_file_is_not_treated_as_marker(spark, old_root, kept_bytes):
    file_bytes = (old_root / make_raw_file_name(timestamp_at(0))).read_bytes()
    (old_root / make_raw_file_name(timestamp_at(1_200))).write_bytes(
        file_bytes[:kept_bytes]
    )
    with pytest.raises(Exception, match="00:20:00Z-"):
        legacy.read_raw_dates(spark, str(old_root), [DAY], "wallet").collect()


def test_marker_is_detected_by_footer_regardless_of_size(spark, old_root):
    padded_marker = pa.table({}).replace_schema_metadata({"note": "x" * 100_000})
    pq.write_table(padded_marker, old_root / make_raw_file_name(timestamp_at(1_200)))
    assert legacy.read_raw_dates(spark, str(old_root), [DAY], "wallet").count() == 2


def test_missing_keeper_column_raises(spark, old_root):
    with pytest.raises(ValueError, match="has no column keeper_address"):
        legacy.read_raw_dates(spark, str(old_root), [DAY])
