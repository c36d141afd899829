from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from keeperbook.session import materialize, new_shared_path, get_shared_dir
from keeperbook.sinks import ledgers
from keeperbook.sinks.ledgers import KeyLedger
from keeperbook.sinks.snapshots import IncrementalSnapshot, Snapshot
from keeperbook.sinks.tables import DatePartitionedTable
from tests.support import list_data_files, make_df, rows_of, settings

MAY, JUNE = date(2022, 5, 31), date(2022, 6, 1)
SCHEMA = "day date, id int"


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    return DatePartitionedTable(
        spark, path, SCHEMA, "day", ["id"], month_column="month", sort_column="id"
    )


@pytest.fixture
def snapshot(spark, tmp_path):
    return Snapshot(spark, str(tmp_path / "snapshot"), SCHEMA, ["id"])


def test_unwritten_sinks_read_as_empty(table, snapshot):
    assert table.read().columns == snapshot.read().columns == ["day", "id"]
    assert (
        rows_of(table.read())
        == rows_of(table.read([]))
        == rows_of(snapshot.read())
        == []
    )
    assert snapshot.stamp() is None


def test_append_keeps_duplicates_and_insert_new_deduplicates(spark, table):
    table.append(make_df(spark, [(MAY, 1), (MAY, 1)], SCHEMA))
    files_before = list_data_files(table.path)
    table.insert_new(make_df(spark, [(MAY, 1), (JUNE, 2), (JUNE, 2)], SCHEMA))
    assert rows_of(table.read()) == [(MAY, 1), (MAY, 1), (JUNE, 2)]
    (new_file,) = list_data_files(table.path) - files_before
    assert new_file.startswith("month=2022-06/day=2022-06-01/")
    assert [Path(name).name for name in table.read([JUNE]).inputFiles()] == [
        Path(new_file).name
    ]


def test_exact_key_filter_applies_only_to_small_batches(spark, table, monkeypatch):
    table.append(make_df(spark, [(MAY, n) for n in range(9)] + [(JUNE, 3)], SCHEMA))
    batch_df = make_df(spark, [(MAY, 2), (MAY, 5)], SCHEMA)
    assert rows_of(table.near(batch_df, same=["id"])) == [(MAY, 2), (MAY, 5)]
    monkeypatch.setattr("keeperbook.sinks.tables.SIEVE_ROWS", 1)
    assert rows_of(table.near(batch_df, same=["id"])) == [(MAY, n) for n in range(2, 6)]


def test_replace_dates_overwrites_or_clears_only_target_partitions(spark, table):
    other_date = date(2022, 6, 2)
    table.append(make_df(spark, [(MAY, 1), (JUNE, 2), (other_date, 3)], SCHEMA))
    table.replace_dates(make_df(spark, [(JUNE, 4)], SCHEMA), [MAY, JUNE])
    assert rows_of(table.read()) == [(JUNE, 4), (other_date, 3)]


def test_publish_rejects_older_snapshot(spark, snapshot):
    assert snapshot.publish(make_df(spark, [(JUNE, 1)], SCHEMA), str(JUNE))
    assert not snapshot.publish(make_df(spark, [(MAY, 2)], SCHEMA), str(MAY))
    assert rows_of(snapshot.read()) == [(JUNE, 1)]


def test_snapshot_isolates_readers_and_survives_failed_publish(spark, snapshot):
    for i in range(4):
        previous_df = snapshot.read()
        snapshot.upsert(make_df(spark, [(MAY, i), (JUNE, i - 1)], SCHEMA))
    assert previous_df.count() == 4
    with pytest.raises(Exception, match="broken"):
        snapshot.publish(
            snapshot.read().selectExpr("day", "int(raise_error('broken')) AS id")
        )
    assert rows_of(snapshot.read()) == [
        (MAY, 3),
        (JUNE, -1),
        (JUNE, 0),
        (JUNE, 1),
        (JUNE, 2),
    ]


def test_deltas_are_idempotent_and_compacted(spark, snapshot):
    total = F.expr("int(sum(id)) AS id")
    incremental = IncrementalSnapshot(
        snapshot, lambda df: df.groupBy("day").agg(total), most_deltas=2
    )
    for batch_id in [1, 2, 2, 3, 3, 1, 4]:
        incremental.add(make_df(spark, [(MAY, batch_id)], SCHEMA), str(batch_id))
    assert rows_of(snapshot.read()) == [(MAY, 6)] and rows_of(incremental.read()) == [
        (MAY, 10)
    ]


def test_ledger_lookup_does_not_shuffle_stored_keys(spark, tmp_path, capsys):
    ledger = KeyLedger(
        spark, str(tmp_path / "it's here"), "id int, note string", ["id"]
    )
    entry_schema = "id int, note string, stamp string"
    entries = [(1, "a", "1"), (2, "b", "2"), (1, "c", "3"), (3, "d", "3")]
    ledger.record(make_df(spark, entries, entry_schema))
    ledger.record(
        make_df(spark, [(1, "e", "3"), (1, "f", "4")], entry_schema), scope=["2"]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = ledger.before("4", make_df(spark, [(1,), (2,), (3,)], "id int"))
        matched_df.explain()
        assert rows_of(matched_df) == [(1, "a"), (1, "e")]
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_ledger_compacts_batches_into_fewer_parts(spark, tmp_path):
    ledger = KeyLedger(spark, str(tmp_path / "ledger"), "id bigint", ["id"], fan_in=2)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_id in [0, 1, 2, 3, 3, 4, 5, 6]:
            ledger.record_batch(
                spark.range(batch_id, batch_id + 1, 1, 1), str(batch_id)
            )
    assert ledger.parts() == ["0-0", "0-1", "1-0", "1-1", "2-0"]
    assert set(rows_of(ledger.before("6", spark.range(9)))) == {
        (key,) for key in range(6)
    }


def test_ledger_derives_bucket_count_from_first_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledgers, "BUCKET_ROWS", 100)
    ledger = KeyLedger(spark, str(tmp_path / "ledger"), "id bigint", ["id"])
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        ledger.record_batch(spark.range(1_000), "0")
        ledger.record_batch(spark.range(998, 1_001), "1")
    rows_per_file_df = (
        spark.read.parquet(ledger.path).groupBy("_metadata.file_path").count()
    )
    assert max(rows_of(rows_per_file_df, "count")) < (150,)
    assert rows_of(ledger.with_earlier("1", "1").where("NOT is_new"), "id") == [
        (998,),
        (999,),
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in new_shared_path(spark, "test")
    dirs_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - dirs_before
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_orphaned_output_of_killed_append_is_not_committed(spark, table):
    table.append(make_df(spark, [(MAY, 1)], SCHEMA))
    (data_file,) = list_data_files(table.path)
    # Simulate the output of a task whose job was killed before it could commit.
    task_dir = Path(table.path, "_temporary/0/task_1_0000_m_000000")
    orphaned_file = task_dir / data_file.replace("part-", "part-9")
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.write_bytes(Path(table.path, data_file).read_bytes())
    table.insert_new(make_df(spark, [(MAY, 1), (MAY, 2)], SCHEMA))
    assert rows_of(table.read()) == [(MAY, 1), (MAY, 2)]
