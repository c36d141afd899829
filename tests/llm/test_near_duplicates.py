"""Tests for HyperMinHash and near-duplicate clustering against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from keeperbook.llm import hyperminhash, near_duplicates
from keeperbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    make_documents_df,
    replace_words,
    lower_ascii,
    generate_words,
    generate_text,
    words_of,
)
from tests.support import make_df, rows_of, run_concurrently

SIMILARITY_SETTINGS = [
    SimilarityConfig(3, 85),
    SimilarityConfig(5, 80),
    SimilarityConfig(3, 85, crowded=1),
]


def shingles(text, width):
    words = words_of(lower_ascii(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def cluster_by_brute_force(texts, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(labels, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= similarity.percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def make_edge_case_texts():
    rng = random.Random(2)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    variants = [
        replace_words(base_words, rng.sample(range(150), n % 9), f"e{n % 5}x")
        for n in range(200)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 300, 7)]
    at_threshold = [generate_words(3, count) for count in (19, 22)]
    below_threshold = [generate_words(4, count) for count in (18, 21)]
    texts = [
        " ".join(words)
        for words in (*variants, *chain, *at_threshold, *below_threshold)
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "One",
        "one\n",
        "one two",
        "ONE  two",
        "É",
        "é",
        "one one one",
    ]
    texts += [
        f"{generate_text(5, 30)} {generate_text(100 + n, n % 12)}" for n in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.fixture(scope="module")
def found(spark):
    documents_df = make_documents_df(spark, make_edge_case_texts())
    return run_concurrently(
        lambda config: rows_of(find_near_duplicate_groups(documents_df, config)),
        SIMILARITY_SETTINGS,
    )


@pytest.mark.parametrize("similarity", SIMILARITY_SETTINGS)
def test_groups_match_brute_force(found, similarity):
    assert found[similarity].result() == cluster_by_brute_force(
        make_edge_case_texts(), similarity
    )


def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch):
    """Half of the 3,000 documents are near-duplicates; the rest narrowly fail to match any other."""
    base_words = generate_words(6, 200)
    rng = random.Random(7)
    edits = [rng.sample(range(3, 197, 4), 7 if n % 2 else 1) for n in range(3_000)]
    texts = [
        " ".join(replace_words(base_words, positions, f"own{n}x"))
        for n, positions in enumerate(edits)
    ]
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(3, 85)
    )
    assert rows_of(groups_df, "doc_id", "component_id") == [
        (n, n * (n % 2)) for n in range(3_000)
    ]
    assert sum(pair_counts) < 20 * len(texts)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = generate_words(8, 100)
    edited_text = " ".join(replace_words(words, [50]))
    rows = [
        (5, edited_text, "a"),
        *[(2, " ".join(words), "b")] * 2,
        (7, None, "c"),
        (None, edited_text, "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, "doc_id long, text string, row string")
    )
    assert rows_of(deduplicated_df, "doc_id", "row") == [
        (2, "b"),
        (7, "c"),
        (None, "d"),
    ]


@pytest.mark.parametrize("size", [30, 3_000])
@pytest.mark.parametrize("shared_fraction", [0.0, 0.5, 0.9])
def test_jaccard_estimate_is_unbiased_and_bands_collide_at_expected_rate(
    size, shared_fraction
):
    overlap = round(size * shared_fraction)
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, (400, 2 * size - overlap), np.uint64)
    left, right = (
        hyperminhash.build_sketches(np.sort(subset))
        for subset in (hashes[:, :size], hashes[:, -size:])
    )
    sizes = np.full(400, size)
    true_jaccard = overlap / (2 * size - overlap)
    estimates, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(
        true_jaccard, abs=0.005 if overlap else 0.0003
    )
    band_matches = hyperminhash.compute_band_keys(
        left, 128, 2
    ) == hyperminhash.compute_band_keys(right, 128, 2)
    assert band_matches.mean() == pytest.approx(true_jaccard**2, abs=0.01)


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 3 << 56 | 0b001_1010101010_1 << 42
    registers = hyperminhash.build_sketches(
        [np.array([min_hash, min_hash | 1 << 55], np.uint64)]
    )[0]
    assert (
        registers[3] == (2 + 1) << 10 | 0b1010101010
        and np.count_nonzero(registers) == 1
    )
    assert hyperminhash.choose_lsh_params(0.85, 1e-6) == (36, 7)
