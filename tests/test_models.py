"""Model tests covering holdout performance against naive baselines and data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from keeperbook.config import KNOWN_PREFIXES
from keeperbook.functions.times import DAY, HOUR
from keeperbook.models import churn, failures, gaming, log_types, segments, volume
from keeperbook.queries import models, sql
from keeperbook.queries.common import load_history, load_instructions
from keeperbook.queries.models import FEED_ORIGIN, HISTORY_ORIGIN
from keeperbook.sources import schemas
from keeperbook.sources.instructions import flatten_feed
from tests.support import (
    assert_same_rows,
    timestamp_at,
    connect_duckdb,
    element,
    feed_row,
    make_df,
    make_history_df,
    rows_of,
    run_concurrently,
    transaction,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def tables(data_dir):
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE clean AS {sql.statement('clean_rows')}")
    connection.execute(f"CREATE TABLE calls AS {sql.statement('program_calls')}")
    return connection


@pytest.fixture(scope="module")
def results(spark, data_dir):
    names = ["keeper_churn_model", "keeper_segments", "volume_forecast"]
    names += ["type_from_logs_model", "failure_risk_model"]
    return run_concurrently(
        lambda name: rows_of(getattr(models, name)(spark, data_dir)), names
    )


def compute_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    score_diffs = scores[labels][:, None] - scores[~labels][None, :]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def compute_mse(predicted, actual):
    return np.mean(
        (np.array(predicted, dtype=float) - np.array(actual, dtype=float)) ** 2
    )


def test_churn_auc_beats_idle_time_baseline(results, tables):
    keepers, risks, churned = zip(*results["keeper_churn_model"].result())
    expected = tables.sql("""
        SELECT keeper_address, -epoch(max(date_time) FILTER (activity_date < '2022-06-06')),
               count(*) FILTER (activity_date BETWEEN '2022-06-06' AND '2022-06-12') = 0
        FROM clean GROUP BY 1
        HAVING count(*) FILTER (activity_date BETWEEN '2022-05-30' AND '2022-06-05') > 0 ORDER BY 1
    """)
    expected_keepers, idle_scores, expected_churn = zip(*expected.fetchall())
    assert (keepers, churned) == (expected_keepers, expected_churn)
    assert 0 <= min(risks) and max(risks) <= 1
    assert compute_auc(risks, churned) > compute_auc(idle_scores, churned)


def test_volume_forecast_beats_seasonal_naive_baseline(results, tables):
    hourly = "SELECT instruction_type, epoch(date_trunc('hour', date_time)), count(*) FROM clean"
    counts = {
        row[:2]: row[2] for row in tables.sql(f"{hourly} GROUP BY ALL").fetchall()
    }
    forecast = results["volume_forecast"].result()
    actual = [counts.get((kind, hour.timestamp()), 0) for kind, hour, *_ in forecast]
    last_week = [
        counts.get((kind, hour.timestamp() - 604_800), 0) for kind, hour, *_ in forecast
    ]
    assert len(forecast) == 6 * 168 and [row[3] for row in forecast] == actual
    assert compute_mse([row[2] for row in forecast], actual) < compute_mse(
        last_week, actual
    )


def test_segments_explain_most_of_the_variance(results, tables):
    counts = tables.sql(
        "SELECT keeper_address, instruction_type, count(*) FROM clean GROUP BY ALL"
    )
    counts = (
        counts.df()
        .set_index(["keeper_address", "instruction_type"])
        .unstack(fill_value=0)
    )
    shares = counts.div(counts.sum(axis=1), axis=0)
    keepers, row_counts, main_types, labels = zip(*results["keeper_segments"].result())
    assert list(keepers) == list(counts.index) and list(row_counts) == list(
        counts.sum(axis=1)
    )
    assert list(main_types) == [column[1] for column in counts.idxmax(axis=1)]
    assert set(labels) == set(range(5))
    inertia = (
        ((shares - shares.groupby(np.array(labels)).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_identical_features_cluster_together_with_fewer_points_than_segments(spark):
    types = {"A": "CachePrices", "B": "CachePrices", "C": "UpdateFunding"}
    history = make_history_df(
        spark, [transaction(1, keeper, kind) for keeper, kind in types.items()]
    )
    labels = dict(
        rows_of(segments.segment_keepers(history), "keeper_address", "segment")
    )
    assert labels["A"] == labels["B"] != labels["C"]


def test_log_classifier_predicts_instruction_type(results):
    label_pairs = [row[2:] for row in results["type_from_logs_model"].result()]
    assert {predicted for _, predicted in label_pairs} == set(KNOWN_PREFIXES.values())
    assert (
        np.mean([label == predicted for label, predicted in label_pairs if label]) > 0.8
    )


def test_failure_risk_beats_base_rate(results, tables):
    outcomes = tables.sql("""
        SELECT transaction_id, bool_or(NOT success), min(date_time) < '2022-06-22' FROM calls
        WHERE transaction_id IS NOT NULL AND fee_payer IS NOT NULL AND success IS NOT NULL
          AND date_time IS NOT NULL
        GROUP BY 1 ORDER BY 1
    """).fetchall()
    signatures, risks, failed = zip(*results["failure_risk_model"].result())
    assert list(zip(signatures, failed)) == [row[:2] for row in outcomes if not row[2]]
    base_rate = np.mean([row[1] for row in outcomes if row[2]])
    assert compute_mse(risks, failed) < 0.95 * compute_mse(base_rate, failed)


def add_duplicate_and_invalid_rows(rows):
    """Return the rows plus duplicates and deliberately invalid rows that must be ignored."""
    invalid = [
        {"keeper_address": None},
        {"block_height": None},
        {"block_timestamp_iso8601": "soon"},
    ]
    return (
        rows
        + rows[::7]
        + [{**rows[-1], "keeper_address": "odd", **fields} for fields in invalid]
    )


def make_instructions_df(spark, elements):
    invalid = [element("soon", "odd"), element(5 * DAY, "odd", program="another")]
    return flatten_feed(
        make_df(spark, map(feed_row, elements + invalid), schemas.CHAIN_INSTRUCTIONS)
    )


def test_churn_risk_separates_churned_from_retained_keepers(spark):
    rows = [transaction(day * DAY, f"steady{n}") for n in range(8) for day in range(28)]
    rows += [
        transaction(w * 7 * DAY + n, f"brief{w}-{n}")
        for n in range(8)
        for w in range(3)
    ]
    scores = rows_of(
        churn.churn_risk(
            make_history_df(spark, add_duplicate_and_invalid_rows(rows)),
            timestamp_at(21 * DAY).date(),
        )
    )
    assert len(scores) == 16
    assert all(
        (risk > 0.5) == churned == keeper.startswith("brief")
        for keeper, risk, churned in scores
    )


def test_forecast_captures_daily_seasonality_despite_missing_day_and_spike(spark):
    counts = {(day, hour): hour for day in range(15) for hour in (2, 8) if day != 5} | {
        (6, 2): 200
    }
    rows = [
        transaction(day * DAY + hour * HOUR + n, "A")
        for (day, hour), count in counts.items()
        for n in range(count)
    ]
    history = make_history_df(spark, add_duplicate_and_invalid_rows(rows))
    forecast = rows_of(
        volume.forecast_volume(history, timestamp_at(14 * DAY).date(), hours=24)
    )
    assert [row[3] for row in forecast] == [
        hour if hour in (2, 8) else 0 for hour in range(24)
    ]
    assert [row[2] for row in forecast] == pytest.approx(
        [row[3] for row in forecast], abs=0.5
    )


def test_unknown_prefix_is_classified_from_logs(spark):
    logs = {"HRDyP": "queue drained", "BNuyR": "price cached"}
    known = [
        element(n, "A", prefix, logs=text)
        for prefix, text in logs.items()
        for n in range(5)
    ]
    texts = ["queue", "é price\n", None]
    unknown = [
        element(DAY + n, "A", "zzzzz", logs=text) for n, text in enumerate(texts)
    ]
    calls = make_instructions_df(spark, known + unknown)
    predictions = rows_of(log_types.predict_types(calls, timestamp_at(DAY).date()))
    assert [row[3] for row in predictions[:2]] == ["ConsumeEvents", "CachePrices"]
    assert len(predictions) == 3 and predictions[2][3] in KNOWN_PREFIXES.values()


def test_failure_risk_reflects_wallet_failure_history(spark):
    elements = [
        element(day * DAY + n, wallet, success=(wallet == "sound") == (n > 0))
        for wallet in ("flaky", "sound")
        for day in range(4)
        for n in range(10)
    ]
    calls = make_instructions_df(spark, [*elements, element(3 * DAY + 5, "newcomer")])
    risks = dict(
        rows_of(
            failures.predict_failure_risk(calls, timestamp_at(3 * DAY).date()).drop(
                "failed"
            )
        )
    )
    flaky, unseen, reliable = (
        risks[f"{w}-{3 * DAY + 5}"] for w in ("flaky", "newcomer", "sound")
    )
    assert len(risks) == 21 and flaky > 0.7 > unseen > 0.3 > reliable


def test_future_data_does_not_leak_into_predictions(spark, awkward_dir):
    history = load_history(spark, awkward_dir)
    past = history.where(F.col("activity_date") < HISTORY_ORIGIN)
    for model, label_col in (
        (churn.churn_risk, "churned"),
        (volume.forecast_volume, "actual_rows"),
    ):
        with_future, past_only = (
            model(df, HISTORY_ORIGIN).drop(label_col) for df in (history, past)
        )
        assert_same_rows(rows_of(with_future), rows_of(past_only))


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    calls = load_instructions(spark, awkward_dir)
    is_scored = F.col("block_timestamp_iso8601") >= str(FEED_ORIGIN)
    calls = calls.withColumn(
        "transaction_id", F.concat("transaction_id", is_scored.cast("string"))
    )
    flipped = calls.withColumn("success", F.col("success") != is_scored)
    risks = (
        failures.predict_failure_risk(df, FEED_ORIGIN).drop("failed")
        for df in (calls, flipped)
    )
    assert_same_rows(*map(rows_of, risks))

    masked = calls.withColumn("payload", F.when(~is_scored, F.col("payload")))
    predictions = (log_types.predict_types(df, FEED_ORIGIN) for df in (calls, masked))
    assert_same_rows(
        *(rows_of(df, "transaction_id", "predicted_type") for df in predictions)
    )


def test_wallets_in_lockstep_score_above_ordinary_keepers(spark):
    rng = np.random.default_rng(5)
    rows = [
        transaction(int(second), f"keeper{n}")
        for n in range(30)
        for second in rng.integers(0, 86_400, 40)
    ]
    rows += [
        transaction(second, f"farm{n}")
        for n in range(3)
        for second in range(7, 86_400, 900)
    ]
    rates = make_df(spark, [(date(2022, 5, 4), 100.0, 100.0)], schemas.REWARD_RATES)
    scores_df = gaming.compute_gaming_scores(make_history_df(spark, rows), rates)
    scores = rows_of(
        scores_df, "keeper_address", "hold_payout", "main_signal", "gaming_score"
    )
    assert len(scores) == 33 and all(0 <= row[3] <= 1 for row in scores)
    assert [(row[0], row[2]) for row in scores if row[1]] == [
        (f"farm{n}", "lockstep") for n in range(3)
    ]


def test_main_signal_matches_injected_gaming_pattern(spark):
    rng = np.random.default_rng(6)

    def sample_seconds(count=40):
        return [int(second) for second in rng.integers(0, DAY, count)]

    rows = [
        transaction(second, f"keeper{n}")
        for n in range(40)
        for second in sample_seconds()
    ]
    rows += [transaction(second, "clockwork") for second in range(11, DAY, 2_000)]
    rows += [
        transaction(second, "reward_per_fee", "UpdateFunding")
        for second in sample_seconds(2_000)
    ]
    # Activity on later dates, which have no reward rate and therefore earn nothing.
    rows += [
        transaction(DAY + 30 * second, "outage_harvest") for second in sample_seconds()
    ]
    rows += [
        transaction(DAY + second // 20, "bundling", kind)
        for second in sample_seconds(100)
        for kind in ("CachePrices", "CacheRootBanks", "UpdateRootBank")
    ]
    rates = make_df(spark, [(date(2022, 5, 4), 100.0, 100_000.0)], schemas.REWARD_RATES)
    scores_df = gaming.compute_gaming_scores(make_history_df(spark, rows), rates)
    top = rows_of(
        scores_df.orderBy(F.desc("gaming_score")).limit(4),
        "keeper_address",
        "main_signal",
    )
    signals = ("bundling", "clockwork", "outage_harvest", "reward_per_fee")
    assert top == [(signal, signal) for signal in signals]


def test_segmentation_warns_when_unexplained_variance_exceeds_bound(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(segments, "_MOST_STARTS", 3)
    types = ["CachePrices", "ConsumeEvents", "UpdateFunding"]
    history = make_history_df(spark, [transaction(1, kind, kind) for kind in types])
    assert segments.segment_keepers(history, segments=2).count() == 3
    assert "leaves 0.500 of the variance, above the bound of 0.400" in caplog.text
