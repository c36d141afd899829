"""Tests for context-tree weighting against a recursive reference that uses exact fractions."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from keeperbook.llm import queries
from keeperbook.llm.lm_scoring import score_texts
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    lower_ascii,
    generate_text,
    words_of,
    write_corpus,
)

TEXTS = [
    "abab abba",
    "ABab é",
    None,
    "",
    "b",
    "abab abba",
    "zebra\tab\n",
    "aaaaaaaaaaaaaaaaaaaa",
]


def get_bit_contexts(text, depth):
    """Yield (bit prefix, context bytes nearest first, bit) for the text and its end marker."""
    data = b"\xff" * depth + lower_ascii(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def compute_weighted_probability(events, level, depth):
    """Return the weighted probability that a node's subtree assigns to its (context, bit) events."""
    kt_estimate, bit_counts = Fraction(1), [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        children[context[level : level + 1]].append((context, bit))
    if level == depth:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            compute_weighted_probability(child_events, level + 1, depth)
            for child_events in children.values()
        )
    ) / 2


@pytest.mark.parametrize("depth", [0, 3])
def test_log_probabilities_match_recursive_reference(spark, depth):
    trees = defaultdict(list)
    for text in TEXTS[:6]:
        for prefix, context, bit in get_bit_contexts(text, depth):
            trees[prefix].append((context, bit))
    documents_df = make_documents_df(spark, TEXTS)
    scores = collect_by_id(
        score_texts(documents_df, F.col("doc_id") >= 6, depth, block_bytes=100)
    )
    for doc_id, text in enumerate(TEXTS):
        expected = sum(
            math.log10(
                compute_weighted_probability([*trees[prefix], event], 0, depth)
                / compute_weighted_probability(trees[prefix], 0, depth)
            )
            for prefix, *event in get_bit_contexts(text, depth)
        )
        assert scores[doc_id]["log10_probability"] == pytest.approx(expected, rel=1e-8)


def test_unigram_baseline_is_exact_and_held_out_text_scores_better_than_noise(
    spark, tmp_path
):
    held_out_ids = [n for n in range(120) if zlib.crc32(str(n).encode()) % 7 == 2]
    texts = {n: generate_text(n, 150) for n in range(120)} | dict(enumerate(TEXTS))
    noise_id, *fluent_ids = held_out_ids[:-5:-1]
    texts[noise_id] = texts[noise_id][::-1]
    corpus_dir = write_corpus(tmp_path, documents=list(texts.items()))
    rows = collect_by_id(queries.language_model_scores(spark, corpus_dir))

    tokens_by_id = {
        n: [*words_of(lower_ascii(text)), None] for n, text in texts.items()
    }
    train_counts = Counter(
        token for n in texts if n not in held_out_ids for token in tokens_by_id[n]
    )
    smoothed_total = train_counts.total() + len(train_counts) + 1
    for n, tokens in tokens_by_id.items():
        n_known = sum(token in train_counts for token in tokens)
        actual = [
            rows[n][name]
            for name in ("held_out", "n_tokens", "n_known", "train_tokens")
        ]
        assert actual == [n in held_out_ids, len(tokens), n_known, train_counts.total()]
        baseline_score = sum(
            math.log10((train_counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert rows[n]["base_score"] == pytest.approx(baseline_score, rel=1e-10)
    assert (
        max(rows[n]["bits_per_byte"] for n in fluent_ids)
        < 2.3
        < 6
        < rows[noise_id]["bits_per_byte"]
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = collect_by_id(
        score_texts(make_documents_df(spark, ["é a", None]), F.lit(True), depth=1)
    )
    assert [row["bits_per_byte"] for row in scores.values()] == pytest.approx([8, 8])
    assert scores[0]["n_bytes"] == 4 and scores[0]["unigram_log10_probability"] == 0
