"""End-to-end CLI tests covering the lifecycle of a store."""

import json

import pyarrow.parquet as pq
import pytest

from keeperbook.cli import main
from keeperbook.jobs.rewards import RateError
from keeperbook.queries import sql
from keeperbook.queries.rewards import BUSIEST_WALLET
from tests.support import (
    assert_same_rows,
    timestamp_at,
    body,
    connect_duckdb,
    element,
    format_iso,
    rows_of,
    to_sorted_tuples,
)


def test_end_to_end_from_import_to_lookup(store, data_root, capsys):
    data_dir = str(data_root / "sf0.001")
    path_args = ["--data", data_dir, "--store", store.root]
    main(["import-history", *path_args])
    with pytest.raises(RateError):
        main(["close-day", *path_args, "--date", "2000-01-01", "--strict"])
    main(["close-history", *path_args, "--date", "2022-06-11"])
    main(["close-day", *path_args, "--date", "2022-06-12"])
    expected = (
        connect_duckdb(data_dir).sql(sql.statement("keeper_stats")).to_arrow_table()
    )
    assert_same_rows(rows_of(store.current_profiles.read()), to_sorted_tuples(expected))

    count_query = "SELECT concat('paid ', count(*)) FROM daily_rewards WHERE reward_date = :as_of_date"
    main(["sql", "--store", store.root, "--date", "2022-06-12", count_query])
    expected = connect_duckdb(data_dir).sql(sql.statement("daily_rewards")).fetchall()
    assert f"|paid {len(expected)}|" in capsys.readouterr().out

    main(["restate", *path_args])
    main(["lookup", "--store", store.root, BUSIEST_WALLET])
    output = capsys.readouterr().out
    assert "inserted" in output and f"|{BUSIEST_WALLET}|2022-06-12|true" in output
    assert (
        output.count("|inserted|") + output.count("|updated|")
        == store.restatements.read().count()
    )

    main(["status", *path_args, "dates"])
    dates = connect_duckdb(data_dir).sql(sql.statement("ingested_dates")).fetchall()
    assert len(capsys.readouterr().out.splitlines()) == len(dates) + 1 > 21


def test_streams_and_compacts_json_from_landing_dir(store, empty_dir, tmp_path):
    response = {
        "response_id": 1,
        "request_id": 1,
        "window_start": format_iso(timestamp_at(0)),
        "window_end": format_iso(timestamp_at(600)),
        "fetched_at": format_iso(timestamp_at(700)),
        "status_code": 200,
        "body": body(element(5, "A", program="own")),
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.json").write_text(json.dumps(response))
    source_args = [
        "--landing",
        str(tmp_path / "in"),
        "--format",
        "json",
        "--program",
        "own",
    ]
    main(
        [
            "follow",
            "responses",
            "--data",
            empty_dir,
            "--store",
            store.root,
            *source_args,
        ]
    )
    main(["compact", "--store", store.root, "--dates", "2022-05-04"])
    assert rows_of(store.daily_transactions.read(), "transaction_id") == [("A-5",)]


def test_report_is_written_as_parquet(spark, awkward_dir, tmp_path):
    main(
        [
            "report",
            "resume_cursor",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out").num_rows == 1
