"""Test the DataFrame operators against brute-force reference implementations."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keeperbook.operators import graphs, similarity, timeline
from keeperbook.operators.grids import fill_with_zeros
from keeperbook.operators.percentiles import summarize_values
from keeperbook.operators.ranking import with_global_row_number
from keeperbook.operators.similarity import SimilarityThresholds, find_similar_sets
from tests.support import make_df, rows_of, settings
from tests.test_shuffled_bytes import measure_shuffle_bytes


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Stop AQE from coalescing small inputs into one partition, hiding cross-partition bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rng():
    return random.Random(7)


def test_previous_second_spans_day_boundaries_and_multi_year_gaps(spark, rng):
    series = {
        "busy": sorted(
            {rng.randrange(-200_000, 400_000) for _ in range(300)} | {-1, 0, 86_400}
        ),
        "sparse": [5, 86_405, 10**9],
        "single": [7],
    }
    rows = [(key, second) for key, seconds in series.items() for second in seconds]
    result = timeline.with_previous_second(
        make_df(spark, rows, "k string, s long"), ["k"], "s"
    )
    assert rows_of(result, "k", "s", F.col("previous.s").alias("p")) == sorted(
        (key, second, previous)
        for key, seconds in series.items()
        for second, previous in zip(seconds, [None, *seconds])
    )


def test_previous_row_breaks_timestamp_ties(spark, rng):
    rows = sorted(
        (rng.choice("ab"), rng.choice([1, 1, 1, 2]), f"{n:04}") for n in range(500)
    )
    df = make_df(spark, rng.sample(rows, len(rows)), "k string, s long, id string")
    result = timeline.with_previous_row(df, ["k"], ["s", "id"], ["id"])
    assert rows_of(result, "k", "s", "id", F.col("previous.id").alias("p")) == [
        (*row, previous[2] if previous[0] == row[0] else None)
        for row, previous in zip(rows, [("", 0, ""), *rows])
    ]


def test_running_extremes_fill_forward_and_backward(spark, rng):
    seconds = sorted({rng.randrange(900_000) for _ in range(300)})
    non_null_seconds = rng.sample(seconds, 4)
    rows = [(s, *[s if s in non_null_seconds else None] * 2) for s in seconds]
    df = make_df(spark, rows, "s long, a long, b long")
    result = timeline.running_extremes(df, "s", ["a"], ["b"])
    assert rows_of(result) == [
        (
            s,
            max((t for t in non_null_seconds if t <= s), default=None),
            min((t for t in non_null_seconds if t >= s), default=None),
        )
        for s in seconds
    ]


def test_global_row_numbers_are_contiguous_with_many_ties(spark, rng):
    rows = [(rng.choice([0, 0, 0, 1, 2]), f"{n:04}") for n in range(800)]
    result = with_global_row_number(
        make_df(spark, rows, "v int, id string"), [F.desc("v"), "id"], "place"
    )
    ordered = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert rows_of(result, "place", "id") == [
        (n + 1, row[1]) for n, row in enumerate(ordered)
    ]


def test_percentiles_are_exact_across_buckets_and_ignore_nulls(spark, rng):
    groups = {
        "wide": [rng.randrange(-(10**6), 10**6) for _ in range(200)],
        "tied": [3] * 99 + [4],
        "one": [-5],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, [*rows, ("void", None)], "k string, v long")
    result = summarize_values(
        df, ["k"], "v", {"a": 1, "b": 50, "c": 99}, F.sum("frequency")
    )
    expected = [
        (
            key,
            len(v) + 1,
            *(sorted(v)[math.ceil(p * len(v) / 100) - 1] for p in (1, 50, 99)),
        )
        for key, v in groups.items()
    ]
    assert rows_of(result) == sorted([*expected, ("void", 1, None, None, None)])


def test_missing_periods_are_zero_filled(spark):
    result = fill_with_zeros(
        make_df(spark, [(-10, 1), (20, 2)], "p long, n long"), "p", 10
    )
    assert rows_of(result) == [(-10, 1), (0, 0), (10, 0), (20, 2)]


@pytest.mark.parametrize("crowded_holders", [2, similarity.HOT_SIGNATURE_THRESHOLD])
@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityThresholds(),
        SimilarityThresholds(3, 0.2),
        SimilarityThresholds(5, 0.8),
    ],
)
def test_similar_sets_match_brute_force_jaccard(spark, rng, likeness, crowded_holders):
    sets = {}
    for group, size in enumerate(
        [3, 3, 4, 5, 6, 7, 9, 12, 13, 24, 25, 50, 97, 200] * 2
    ):
        base_items = rng.sample(range(10, 900), size)
        for member in range(6):
            sampled_items = rng.sample(base_items, rng.randint(size // 2, size))
            extra_items = rng.sample(range(10, 900), rng.randint(0, size // 3))
            sets[f"{group}-{member}"] = {
                *sampled_items,
                *extra_items,
                *range(rng.randrange(3)),
            }
    sets |= {"half": set(range(1_000, 1_048)), "whole": set(range(1_000, 1_096))}
    rows = [(owner, item) for owner, items in sets.items() for item in items]
    members = make_df(spark, rows + rows[:50], "owner string, item long")
    result = find_similar_sets(members, likeness, crowded_holders)
    all_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    expected = [
        row
        for row in all_pairs
        if row[2] >= likeness.min_shared and row[3] >= likeness.min_similarity
    ]
    assert expected and rows_of(result) == expected


def test_two_items_shared_by_all_owners_do_not_cause_join_explosion(spark):
    """A self-join on either common item would produce over a billion rows."""
    members = spark.range(50_000).selectExpr(
        "string(id) AS owner", "explode(array(-1, -2, id, id + 1, id + 100000)) AS item"
    )
    assert find_similar_sets(members).count() == 0


@pytest.mark.parametrize("crowded, rare", [(3, 5), (5, 5), (10, 8)])
def test_hot_items_generate_few_candidates_per_owner(spark, monkeypatch, crowded, rare):
    """Every owner has all the hot items and shares each rare item with at most one other owner."""
    num_owners = 50_000
    rare_exprs = [
        f"{n // 2} * {num_owners} + (id + {n % 2 * (n + 1)}) % {num_owners}"
        for n in range(rare)
    ]
    items = ", ".join([*(str(-n - 1) for n in range(crowded)), *rare_exprs])
    members = spark.range(num_owners).selectExpr(
        "id AS owner", f"explode(array({items})) AS item"
    )
    candidate_counts = []
    count_shared = similarity._count_shared

    def count_shared_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return count_shared(candidates, *args)

    monkeypatch.setattr(similarity, "_count_shared", count_shared_spy)
    assert (
        find_similar_sets(members).count() == 0
        and candidate_counts[0] <= 5 * num_owners
    )


def test_signatures_are_packed_into_one_array_per_item(spark):
    members = spark.range(20_000).selectExpr(
        "id % 200 AS owner", "pmod(hash(id), 2000) AS item"
    )
    items = similarity._filter_shared_items(members.distinct(), SimilarityThresholds())
    assert (
        0
        < similarity._build_signatures(items, SimilarityThresholds()).count()
        <= 2 * items.count()
    )


def test_owner_name_is_not_shuffled_with_each_item(spark, rng):
    # Synthetic names longer than the compression window, so repeats are not compressed away.
    names = sorted(rng.randbytes(20_000).hex() for _ in range(4))
    rows = [
        (name, n // 2 * 100 + item)
        for n, name in enumerate(names)
        for item in range(100)
    ]
    members = make_df(spark, rows, "owner string, item long")
    pairs = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: pairs.extend(rows_of(find_similar_sets(members)))
    )
    assert pairs == [(*names[:2], 100, 1.0), (*names[2:], 100, 1.0)]
    assert 0 < shuffle_bytes < 0.25 * sum(len(name) for name, _ in rows)


def test_connected_components_handle_long_chains(spark, rng):
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), (400, 401), (401, 402), (402, 400), (500, 500)]
    result = graphs.connected_components(
        make_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert rows_of(result) == [(n, 0) for n in range(300)] + [
        (n, 400) for n in (400, 401, 402)
    ]


@pytest.mark.parametrize("broadcast_nodes", [0, 1_000])
def test_page_rank_matches_linear_system_solution(spark, rng, broadcast_nodes):
    size = 40
    weights = np.zeros((size, size), dtype=int)
    for _ in range(400):
        weights[rng.randrange(size - 2), rng.choice([0, rng.randrange(size - 1)])] += 1
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    df = make_df(
        spark, [*edges, (size - 1, size - 1, 0)], "source int, target int, weight long"
    )
    result = rows_of(graphs.page_rank(df, broadcast_nodes=broadcast_nodes))

    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / size
    )
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )
    assert [row[1] for row in result] == weights.sum(axis=0).tolist()
    assert [row[2] for row in result] == pytest.approx(expected.tolist(), rel=1e-3)
