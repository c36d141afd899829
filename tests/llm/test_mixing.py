"""Tests for raking against standard iterative proportional fitting, and for sampled shares."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from keeperbook.llm.mixing import Margin, fit_sampling_rates
from keeperbook.llm.topics import token_count_and_topic
from tests.llm.support import make_documents_df
from tests.support import make_df, rows_of

LABELLED_SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


def shares(mixture):
    columns = ["margin", "value", "target_share", "expected_share"]
    return {
        (margin, value): rest
        for margin, value, *rest in rows_of(mixture.report(), *columns)
    }


@pytest.mark.parametrize("broadcast_cells", [0, 1_000])
def test_rates_match_iterative_proportional_fitting(spark, broadcast_cells):
    tokens = np.random.default_rng(0).integers(50, 400, (3, 2, 2))
    cells = list(product(*map(range, tokens.shape)))
    rows = [(n, *map(str, cell), int(tokens[cell])) for n, cell in enumerate(cells)]
    margins = [
        Margin("source", exponent=0),
        Margin("lang", {"0": 0.7}),
        Margin("topic"),
    ]
    mixture = fit_sampling_rates(
        make_df(spark, rows, LABELLED_SCHEMA),
        margins,
        0.2,
        broadcast_cells=broadcast_cells,
    )

    targets = [
        np.full(3, 1 / 3),
        np.array([0.7, 0.3]),
        tokens.sum((0, 1)) / tokens.sum(),
    ]
    fitted = tokens.astype(float)
    for axis in [0, 1, 2] * 50:
        marginals = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            0.2 * tokens.sum() * targets[axis].reshape(marginals.shape) / marginals
        )
    rates = [rate for _, rate in rows_of(mixture.cells, "labels", "rate")]
    assert mixture.converged and rates == pytest.approx(
        (fitted / tokens).ravel(), rel=1e-3
    )


def test_sample_meets_targets_regardless_of_partitioning(spark):
    documents_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', string(id % 4)) AS source",
        "if(id % 5 = 0, NULL, 'en') AS lang",
        "10 + id % 7 AS n_tokens",
        "id AS rate",
    )
    mixture = fit_sampling_rates(
        documents_df, [Margin("source", exponent=0), Margin("lang", {"en": 0.6})], 0.3
    )
    sample_df = mixture.sample(documents_df)
    sample_pdf = sample_df.toPandas()
    total_tokens = sample_pdf.n_tokens.sum()
    assert total_tokens == pytest.approx(0.3 * 13 * 60_000, rel=0.02)
    tokens_by_source = sample_pdf.groupby("source").n_tokens.sum()
    assert list(tokens_by_source / total_tokens) == pytest.approx([0.2] * 5, abs=0.01)
    assert sample_pdf[
        sample_pdf.lang == "en"
    ].n_tokens.sum() / total_tokens == pytest.approx(0.6, abs=0.01)
    assert sample_df.columns == documents_df.columns
    assert rows_of(mixture.sample(documents_df.repartition(5))) == rows_of(sample_df)
    assert rows_of(mixture.sample(documents_df, seed=1)) != rows_of(sample_df)


def test_rare_source_is_capped_by_default_and_oversampled_with_max_rate(spark):
    rows = [
        (1, "rare", "en", "t", 10),
        (2, "big", "en", "t", 90),
        (3, "void", "en", "t", None),
    ]
    documents_df = make_df(spark, rows, LABELLED_SCHEMA)
    margins = [Margin("source", {"rare": 0.4, "big": 0.4, "absent": 0.2})]
    capped_shares = shares(fit_sampling_rates(documents_df, margins, 0.6))
    assert capped_shares["source", "rare"] == pytest.approx([0.5, 0.25])
    assert capped_shares["source", "void"] == [0, 0]
    oversampled_df = fit_sampling_rates(documents_df, margins, 0.6, max_rate=5).sample(
        documents_df
    )
    assert (
        oversampled_df.where("doc_id = 1").count() == 3
        and oversampled_df.where("doc_id = 3").isEmpty()
    )


def test_counts_tokens_and_assigns_topics(spark):
    texts = [
        None,
        " ",
        "The COURT read\tthe contract code",
        "law code",
        "nothing\xa0here",
    ]
    annotated_df = make_documents_df(spark, texts).withColumn(
        "d", token_count_and_topic(F.col("text"))
    )
    assert [row[1:] for row in rows_of(annotated_df, "doc_id", "d.*")] == [
        (0, "general"),
        (0, "general"),
        (6, "law"),
        (2, "computing"),
        (1, "general"),
    ]


def test_converges_quickly_when_cells_are_near_rate_cap(spark):
    rows = [(1, "big", "en", "t", 600), (2, "big", "es", "t", 60)]
    rows += [(3, "small", "en", "t", 300), (4, "small", "es", "t", 140)]
    margins = [Margin("lang", {"es": 0.32}), Margin("source", {"small": 0.7})]
    mixture = fit_sampling_rates(make_df(spark, rows, LABELLED_SCHEMA), margins, 0.5)
    assert (
        mixture.converged
        and mixture.sweeps <= 8
        and (1.0,) in rows_of(mixture.cells, "rate")
    )
    assert all(
        actual == pytest.approx(target, abs=1e-4)
        for target, actual in shares(mixture).values()
    )
