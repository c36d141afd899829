"""Tests for block-max WAND against exhaustive scoring, and for detection of injected leaks."""

import math
from collections import Counter

import numpy as np
import pytest

from keeperbook.llm.bm25 import Bm25Index
from keeperbook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    parse_benchmark_items,
)
from tests.llm.support import (
    make_documents_df,
    replace_words,
    generate_words,
    generate_text,
)
from tests.support import make_df, rows_of

# Synthetic benchmark items.
QUESTION = generate_words(1, 30)
ANSWER = generate_words(2, 12)
LONG = generate_words(3, 400)
ITEMS = [
    (1, f"{' '.join(QUESTION)}? Answer: {' '.join(ANSWER)}"),
    (2, " ".join(LONG)),
    (3, "Wie heißt die größte Stadt an der Donau? Answer: Wien"),
    (4, "too short"),
    (5, None),
    (6, "世界上最高的山是哪一座"),
    *((item_id, generate_text(item_id, 25)) for item_id in range(10, 40)),
]

# (text embedded in the document, expected (item_id, leak type) or None)
CONTAMINATION_CASES = [
    (" ".join(QUESTION + ANSWER), (1, "question_and_answer")),
    (",\n".join(QUESTION).upper(), (1, "question")),
    (" ".join(replace_words(QUESTION, [9, 19])), (1, "question")),
    (" ".join(ANSWER), (1, "answer")),
    (" ".join(LONG), (2, "question")),
    (
        "„WIE HEISST DIE GRÖSSTE STADT AN DER DONAU?“ – Wien!",
        (3, "question_and_answer"),
    ),
    ("问题：世界上最高的山是哪一座？", (6, "question")),
    (" ".join(reversed(QUESTION)), None),
    (" ".join(QUESTION[:8]), None),
    (" ".join(LONG[:70]), (2, "question")),
    (" ".join(LONG[:20]), None),
    (" ".join(reversed(LONG)), None),
    ("too short", None),
]


@pytest.fixture
def items(spark):
    return parse_benchmark_items(
        make_df(spark, ITEMS + ITEMS[:1], "item_id long, text string")
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 25)) % 200 for _ in range(75)]
    queries = [set(rng.zipf(1.2, rng.integers(0, 150)) % 230) for _ in range(150)]
    queries += [set(entry) for entry in entries[:20]]
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])

    def bm25(entry, query):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        return sum(
            math.log(1 + (75 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
            if term in query
        )

    normalized_scores = {
        (q, e): bm25(entry, query) / bm25(entry, doc_freqs)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    query_lengths = np.array(list(map(len, queries)))
    query_terms = np.array([t for q in queries for t in q])
    hits = list(zip(*Bm25Index(entries, threshold).search(query_lengths, query_terms)))
    expected = {
        pair: score
        for pair, score in normalized_scores.items()
        if score >= threshold - 1e-9
    }
    assert len(hits) == len(expected) >= 20
    assert {(q, e): score for q, e, score in hits} == pytest.approx(expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 5_000])
def test_classifies_question_and_answer_leaks(spark, items, shard_bytes):
    texts = [
        f"{generate_text(50, 100)} {snippet} {generate_text(51, 200)}"
        for snippet, _ in CONTAMINATION_CASES
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts), items, shard_bytes=shard_bytes
    )
    expected = [
        (doc_id, *leak) for doc_id, (_, leak) in enumerate(CONTAMINATION_CASES) if leak
    ]
    assert rows_of(leaks_df, "doc_id", "item_id", "leaked") == expected


def test_detects_leak_at_any_offset(spark, items):
    filler = generate_words(60, 260)
    texts = [
        " ".join([*filler[:offset], *QUESTION, *filler[offset:]])
        for offset in range(261)
    ]
    texts += [" ".join([*filler[:offset], *QUESTION]) for offset in range(261)]
    leaks_df = find_leaks(make_documents_df(spark, texts), items)
    assert rows_of(leaks_df, "doc_id", "bm25_share") == [
        (n, 1.0) for n in range(len(texts))
    ]


def test_drops_contaminated_rows_including_null_ids(spark, items):
    leaked_text = " ".join(QUESTION)
    rows = [(1, leaked_text, 0), (None, leaked_text, 0), (2, "clean", 0), (3, None, 0)]
    documents_df = make_df(spark, rows, "doc_id long, text string, text_hash int")
    assert rows_of(drop_contaminated(documents_df, items)) == rows[2:]
    assert drop_contaminated(documents_df, items.limit(0)).count() == 4


def test_detects_excerpt_from_any_offset_of_long_item(spark, items):
    texts = [
        " ".join([generate_text(70, 90), *LONG[start : start + 50]])
        for start in range(351)
    ]
    leaks_df = find_leaks(make_documents_df(spark, texts), items)
    expected = [(n, 2, 50 / 400) for n in range(len(texts))]
    assert rows_of(leaks_df, "doc_id", "item_id", "question_overlap") == expected


def test_scans_corpus_once_regardless_of_shard_count(spark, items):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents_df = make_documents_df(
        spark, {doc_id: generate_text(doc_id, 25) for doc_id in range(10, 40)}
    )
    leaks_df = find_leaks(
        documents_df.mapInArrow(count_rows, documents_df.schema),
        items,
        shard_bytes=5_000,
    )
    assert rows_of(leaks_df, "doc_id", "item_id") == [
        (doc_id, doc_id) for doc_id in range(10, 40)
    ]
    assert rows_read.value == 30
