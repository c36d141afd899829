"""Test the physical plan properties required to run at scale."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from keeperbook.functions.times import DAY
from keeperbook.jobs.lookups import look_up_wallet
from keeperbook.operators.joins import broadcast_if_small, skew_join
from keeperbook.plans import gaps, profiles, rewards, transactions
from keeperbook.queries import ingest
from keeperbook.queries.common import load_history
from keeperbook.sinks import schemas as published
from keeperbook.sources import schemas
from tests.support import make_df, make_history_df, rows_of, settings, transaction


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield explain


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_gaps_use_partial_aggregation_and_avoid_global_sort(spark, data_dir, plan_of):
    plan = plan_of(gaps.first_row_gaps(load_history(spark, data_dir)))
    assert "partial_min" in plan.rpartition("Exchange")[2]
    assert "SinglePartition" not in plan and "Python" not in plan
    assert not re.search(r"hashpartitioning\(instruction_type#\d+, \d+\)", plan)


def test_skewed_hour_is_sharded_without_changing_gaps(spark, monkeypatch):
    skewed = [transaction(4_000 + n % 3 * 7, f"k{n}", height=n % 5) for n in range(200)]
    sparse = [transaction(second, "A") for second in (5, 9, 3 * DAY)]
    rows = [
        *skewed,
        *skewed[:30],
        *sparse,
        *sparse,
        transaction(4_001, "B", "CachePrices"),
    ]
    history = make_history_df(spark, rows)
    monkeypatch.setattr(gaps, "SHARD_ROWS", 20)
    expected = gaps.compute_time_lags(history, gaps.first_row_gaps(history))
    assert rows_of(gaps.compute_time_lags(history)) == rows_of(expected)
    shard_sizes = (
        gaps._assign_shards(history, history.limit(0)).groupBy("hour", "shard").count()
    )
    assert max(rows_of(shard_sizes, "count")) < (50,)


def test_gap_partition_count_scales_with_row_count(spark, monkeypatch):
    history = make_history_df(spark, [transaction(n * 600, "A") for n in range(2_000)])
    monkeypatch.setattr(gaps, "TASK_ROWS", 50)
    partition_sizes = (
        gaps.compute_time_lags(history).groupBy(F.spark_partition_id()).count()
    )
    assert max(rows_of(partition_sizes, "count")) < (100,)


def test_time_lags_keep_rows_of_same_transaction_adjacent(spark):
    types = ("CachePrices", "ConsumeEvents")
    rows = [transaction(second, "A", kind) for second in range(5) for kind in types]
    lags = gaps.compute_time_lags(make_history_df(spark, rows)).toArrow()
    assert lags["transaction_id"].to_pylist() == [row["transaction_id"] for row in rows]


def test_transaction_counts_avoid_expand_operator(spark, data_dir, plan_of):
    assert "Expand" not in plan_of(
        profiles.transaction_counts(load_history(spark, data_dir))
    )


def test_time_filters_are_pushed_down_and_nested_columns_are_pruned(
    spark, data_dir, plan_of
):
    day_df = transactions.filter_by_dates(
        load_history(spark, data_dir), [date(2022, 6, 12)]
    )
    assert "GreaterThanOrEqual(block_timestamp_iso8601,2022-06-12)" in plan_of(day_df)
    plan = plan_of(ingest.source_filter(spark, data_dir))
    assert "LessThan(block.timestamp.iso8601,2022-06-23T00:00:00Z)" in plan
    assert "logs" not in plan.partition("ReadSchema")[2]


def test_response_body_is_parsed_once(spark, data_dir, plan_of):
    plan = plan_of(ingest.flatten_instructions(spark, data_dir))
    assert plan.count("parseJson(concat([, body") == 1


def test_nightly_run_reads_only_two_date_partitions(spark, store):
    rows = [
        transaction(day * DAY + second, "A") for day in range(5) for second in (1, 2)
    ]
    store.transactions.append(make_history_df(spark, rows))
    run_date = date(2022, 5, 7)
    # Corrupt the other date partitions so that reading any of them fails.
    for day in (4, 5, 8):
        for path in Path(store.transactions.path).glob(
            f"activity_date=2022-05-0{day}/part-*"
        ):
            path.write_bytes(b"damaged")
    rates = make_df(spark, [(run_date, 1.0, 1.0)], schemas.REWARD_RATES)
    rewards_df = rewards.rewards_for_dates(store.transactions.read(), rates, [run_date])
    assert rows_of(rewards_df, "total_time_overall") == [(DAY,)]


def test_wallet_lookup_reads_only_one_file(spark, store, plan_of):
    rows = [(date(2022, 5, 4), f"é{number}", float(number)) for number in range(200)]
    store.current_totals.publish(
        make_df(spark, rows, published.TOTAL_REWARDS), "2022-05-04"
    )
    result = look_up_wallet(store, "é7")
    assert (
        len(store.current_totals.read().inputFiles()) == 8
        and len(result.inputFiles()) == 1
    )
    assert "EqualTo(keeper_address,é7)" in plan_of(result)
    assert rows_of(result, "total_keeper_reward") == [(7,)]


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, plan_of):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "hash(id) AS v"
    )
    small_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, small_thresholds):
        joined = skew_join(df, df.groupBy("key").count(), ["key"])
        assert joined.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined)


def test_broadcast_if_small_respects_size_limit(spark, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, is_broadcast in ((10_000, True), (100, False)):
            joined = spark.range(1_000).join(
                broadcast_if_small(spark.range(100), limit), "id"
            )
            assert ("BroadcastHashJoin" in plan_of(joined)) == is_broadcast
