"""Compare approximate and sampled results with exact counts."""

from collections import Counter

import numpy as np
import pytest

from keeperbook.analytics.estimates import find_frequent_payers
from keeperbook.audits.payouts import stratified_sample
from keeperbook.queries import analytics, sql
from keeperbook.queries.common import load_history
from tests.support import START, connect_duckdb, format_iso, rows_of


def clean_rows(data_dir):
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE TABLE clean AS {sql.statement('clean_rows')}")
    return connection


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_sketch_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = clean_rows(data_dir).sql("""
        SELECT d.activity_date, d.instruction_type,
               count(DISTINCT keeper_address) FILTER (c.activity_date = d.activity_date),
               count(DISTINCT keeper_address) FILTER (c.activity_date > d.activity_date - 7),
               count(DISTINCT keeper_address), count(DISTINCT transaction_id)
        FROM (SELECT DISTINCT activity_date, instruction_type FROM clean) AS d
        JOIN clean AS c
            ON c.instruction_type = d.instruction_type AND c.activity_date <= d.activity_date
        GROUP BY ALL ORDER BY ALL
    """)
    approx_counts = rows_of(analytics.approx_active_keepers(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_counts, exact_counts.fetchall(), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_finds_frequent_payers_when_cardinality_exceeds_sketch_capacity(spark):
    instructions_df = spark.range(0, 200_000, 1, 8).selectExpr(
        """CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 2100 THEN 'early'
                WHEN id % 1000 BETWEEN 1 AND 4 THEN 'light' WHEN id = 199999 THEN NULL
                ELSE string(id) END AS fee_payer""",
        f"'{format_iso(START)}' AS block_timestamp_iso8601",
    )
    actual = rows_of(find_frequent_payers(instructions_df))
    assert [(row[1], row[3]) for row in actual] == [
        ("early", 199_999),
        ("spread", 199_999),
    ]
    assert [row[2] for row in actual] == pytest.approx([2_079, 2_000], abs=200)


def test_stratified_sample_is_representative_and_independent_of_partitioning(
    spark, data_dir
):
    history_df = load_history(spark, data_dir)
    sample = rows_of(stratified_sample(history_df))
    population = clean_rows(data_dir).sql(
        "SELECT * EXCLUDE (date_time, loaded_at) FROM clean"
    )
    population = set(population.fetchall())
    stratum_sizes = Counter((row[3], row[5]) for row in population)
    assert len({row[:6] for row in sample} & population) == len(sample)
    assert Counter((row[3], row[5]) for row in sample) == {
        s: min(n, 20) for s, n in stratum_sizes.items()
    }
    assert all(row[6] == stratum_sizes[row[3], row[5]] for row in sample)
    assert sum(row[7] for row in sample) == pytest.approx(len(population))

    top_keeper, row_count = Counter(row[2] for row in population).most_common(1)[0]
    weighted_count = sum(row[7] for row in sample if row[2] == top_keeper)
    assert weighted_count == pytest.approx(row_count, abs=0.05 * len(population))
    assert (
        rows_of(stratified_sample(history_df.union(history_df).repartition(5)))
        == sample
    )
    assert rows_of(stratified_sample(history_df, seed=1)) != sample


def test_handover_rank_matches_closed_form_pagerank(spark, data_dir):
    handovers = clean_rows(data_dir).sql("""
        SELECT lag(keeper_address) OVER (
            PARTITION BY instruction_type
            ORDER BY date_time, block_height, transaction_id, keeper_address
        ), keeper_address FROM clean
    """)
    edges = handovers.fetchall()
    keepers = sorted({dst for _, dst in edges})
    keeper_index = {keeper: n for n, keeper in enumerate(keepers)}
    num_keepers = len(keepers)
    weights = np.zeros((num_keepers, num_keepers))
    for src, dst in edges:
        if src not in (None, dst):
            weights[keeper_index[src], keeper_index[dst]] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_keepers
    )
    expected = np.linalg.solve(
        np.eye(num_keepers) - 0.85 * transition_matrix.T,
        np.full(num_keepers, 0.15 / num_keepers),
    )

    actual = rows_of(analytics.handover_rank(spark, data_dir))
    assert [row[:2] for row in actual] == list(zip(keepers, weights.sum(axis=0)))
    assert [row[2] for row in actual] == pytest.approx(expected.tolist(), rel=1e-3)
