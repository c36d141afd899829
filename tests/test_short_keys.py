"""Test that long strings are kept out of shuffles. All addresses and signatures are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from keeperbook.functions.times import DAY
from keeperbook.models.gaming import compute_gaming_scores
from keeperbook.operators import keys
from keeperbook.plans import gaps, rewards
from keeperbook.sources import schemas
from tests.support import make_df, make_history_df, rows_of, transaction
from tests.test_shuffled_bytes import measure_shuffle_bytes


def long_texts(count, length=20_000):
    rng = random.Random(1)
    return [rng.randbytes(length // 2).hex() for _ in range(count)]


@pytest.mark.parametrize("clashing", [False, True])
def test_key_hasher_keeps_keys_distinct_even_on_hash_collision(
    spark, monkeypatch, clashing
):
    if clashing:
        monkeypatch.setattr(keys, "_hashed", F.length)
    df = make_df(spark, [("a",), ("b",), ("a",), (None,)], "name string")
    hasher = keys.KeyHasher(df, "name")
    counts = hasher.shorten(df).groupBy("name").count()
    assert dict(counts.dtypes)["name"] == ("string" if clashing else "bigint")
    assert dict(rows_of(hasher.restore(counts, "name"))) == {"a": 2, "b": 1, None: 1}


def test_gaming_scores_shuffle_full_addresses_only_once(spark):
    addresses = long_texts(2, 40_000)
    rows = [
        transaction(n // 2, addresses[n % 2], signature=f"s{n}") for n in range(400)
    ]
    history = make_history_df(spark, rows)
    rates = make_df(spark, [], schemas.REWARD_RATES)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compute_gaming_scores(history, rates).toArrow()
    )
    assert 0 < shuffle_bytes < 2 * 400 * 40_000


def test_credited_time_does_not_shuffle_full_signatures(spark):
    signatures = long_texts(100)
    rows = [
        transaction(n // 2, f"k{n % 3}", signature=sig)
        for n, sig in enumerate(signatures)
    ]
    history = make_history_df(spark, rows)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rewards.credited_time(history).toArrow()
    )
    assert 0 < shuffle_bytes < 0.1 * sum(map(len, signatures))


@pytest.mark.parametrize("shard_rows", [20, gaps.SHARD_ROWS])
def test_signatures_with_common_prefix_are_compared_in_full(
    spark, monkeypatch, shard_rows
):
    rng = random.Random(1)
    rows = [
        transaction(
            rng.randrange(3) * DAY + rng.randrange(12) ** 2,
            f"k{rng.randrange(9)}",
            rng.choice(["ConsumeEvents", "CachePrices", "UpdateFunding"]),
            rng.choice(["same-start", "same-sté", "s"]) + str(rng.randrange(4)),
            height=rng.randrange(2),
        )
        for _ in range(600)
    ]
    history = make_history_df(spark, rows)
    monkeypatch.setattr(gaps, "SHARD_ROWS", shard_rows)
    expected = rewards.credited_time(history, gaps.first_row_gaps(history))
    assert rows_of(rewards.credited_time(history)) == rows_of(expected)
