"""Test chaining against the quadratic recurrence and passage detection against injected repeats."""

import random

import numpy as np
import pytest

from keeperbook.llm import chaining, seed_holders
from keeperbook.llm.repeated_passages import (
    RepeatConfig,
    find_passages,
    remove_passages,
)
from keeperbook.llm.texts import select_id_and_text
from keeperbook.llm.workspace import ScratchSpace
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_words,
    generate_text,
    words_of,
)
from tests.support import make_df, rows_of

PASSAGE = generate_words(1, 120)
FUZZY_PASSAGE = replace_words(
    [*PASSAGE[:45], "slipped", "in", *PASSAGE[45:80], *PASSAGE[81:]], [20, 62, 101]
)

# The passage embedded in each document's unique filler text, keyed by doc_id.
PASSAGE_VARIANTS = {
    0: " ".join(PASSAGE),
    1: " ".join(PASSAGE),
    2: "\n\t".join(PASSAGE).replace("a", "A"),
    3: " ".join(FUZZY_PASSAGE),
    4: " ".join(PASSAGE[30:80]),
    5: " ".join(PASSAGE[30:79]),
    6: " ".join(random.Random(0).sample(PASSAGE, 120)),
    7: " ".join(["la"] * 90),
    8: " ".join(["la"] * 90),
    9: " ".join(generate_words(2, 20) * 4),
    10: " ".join(generate_words(2, 20) * 4),
}


def surround_with_filler(doc_id, passage):
    prefix = generate_text(100 + doc_id, 9 * doc_id)
    suffix = generate_text(200 + doc_id, 30)
    return f"{prefix} é{doc_id} {passage} z{doc_id} {suffix}"


@pytest.fixture(scope="module")
def texts():
    texts_by_id = {
        doc_id: surround_with_filler(doc_id, passage)
        for doc_id, passage in PASSAGE_VARIANTS.items()
    }
    return texts_by_id | {
        11: f"{PASSAGE_VARIANTS[0]} {generate_text(3, 70)} {PASSAGE_VARIANTS[0]}",
        12: None,
        13: "",
    }


@pytest.fixture(scope="module")
def passages(spark, texts):
    return find_passages(make_documents_df(spark, texts))


def test_chain_scores_match_quadratic_recurrence():
    rng = random.Random(4)
    for _ in range(100):
        matches = sorted(
            (*rng.sample(range(200), 2), rng.randint(1, 15)) for _ in range(40)
        )
        expected = []
        for i, j, n in matches:
            gains = [
                score - 0.1 * (i - a - size + j - b - size)
                for (a, b, size), score in zip(matches, expected)
                if a + size <= i and b + size <= j
            ]
            expected.append(n + max([0, *gains]))
        assert chaining.score_chains(matches, 0.1)[0] == pytest.approx(expected)
        assert sorted(sum(chaining.chains(matches, 0.1), [])) == matches


def test_alignment_counts_edits_and_stops_at_unrelated_text():
    assert chaining.edit_distance("kitten", "sitting") == 3
    assert chaining.align(FUZZY_PASSAGE, PASSAGE, [(30, 30, 8)], 0.8) == [(0, 121, 6)]
    edited = replace_words(PASSAGE, range(50, 70))
    assert chaining.align(edited, PASSAGE, [(5, 5, 8), (90, 90, 8)], 0.8) == [
        (0, 50, 0),
        (70, 120, 0),
    ]


def test_finds_injected_passages_with_exact_offsets(passages, texts):
    actual = [
        (n, source, texts[n][start:end])
        for n, source, start, end, *_ in rows_of(passages)
    ]
    sources = {1: 0, 2: 0, 3: 0, 4: 0, 8: 7, 10: 9}
    expected = [(n, source, PASSAGE_VARIANTS[n]) for n, source in sources.items()]
    assert actual == expected + [(11, 0, PASSAGE_VARIANTS[0])] * 2
    assert collect_by_id(passages)[3]["identity"] == pytest.approx(1 - 6 / 121)


def test_keeps_passage_only_in_first_document(spark, passages, texts):
    rows = collect_by_id(remove_passages(make_documents_df(spark, texts), passages))
    assert all(rows[n]["text"] == texts[n] for n in (0, 5, 6, 7, 9, 12, 13))
    assert all(
        rows[n]["text"] == surround_with_filler(n, "") for n in (1, 2, 3, 4, 8, 10)
    )
    assert [n for n in sorted(rows) if not rows[n]["has_repeat"]] == [5, 6, 12, 13]
    stats = [
        rows[11][name] for name in ("n_passages", "removed_chars", "source_doc_ids")
    ]
    assert stats == [2, 2 * len(PASSAGE_VARIANTS[0]), [0]]


def test_overlapping_passages_are_removed_once(spark):
    spans = [(0, 1, 1, 5), (0, 2, 2, 3), (0, 3, 4, 7)]
    overlapping_df = make_df(
        spark, spans, "doc_id long, source_doc_id long, start long, end long"
    )
    result_df = remove_passages(make_documents_df(spark, ["é12345678"]), overlapping_df)
    assert rows_of(result_df, "text") == [("é78",)]


def make_mixed_corpus():
    """Return 25 shared passages and 150 texts that mix them with unique filler."""
    rng = random.Random(5)
    shared = [generate_text(1_000 + n, rng.randint(50, 90)) for n in range(25)]
    corpus = [
        " ".join(
            rng.choice([generate_text(rng.random(), 40), *rng.sample(shared, 2)])
            for _ in range(4)
        )
        for _ in range(150)
    ]
    return shared, corpus


def find_covered_words(spark, corpus):
    spans = rows_of(
        find_passages(make_documents_df(spark, corpus)), "doc_id", "start", "end"
    )
    return {
        (n, position)
        for n, start, end in spans
        for position in range(
            len(words_of(corpus[n][:start])), len(words_of(corpus[n][:end]))
        )
    }


def find_repeated_windows(corpus):
    """Brute-force the (doc_id, position) set of each 50-word window seen in an earlier document."""
    first_doc_by_window = {}
    return [
        {(n, position) for position in range(start, start + 50)}
        for n, words in enumerate(map(words_of, corpus))
        for start in range(len(words) - 49)
        if first_doc_by_window.setdefault(tuple(words[start : start + 50]), n) < n
    ]


def test_exact_repeats_match_brute_force(spark):
    _, corpus = make_mixed_corpus()
    assert find_covered_words(spark, corpus) == set().union(
        *find_repeated_windows(corpus)
    )


def test_finds_passages_despite_earlier_partial_matches(spark):
    shared, later_texts = make_mixed_corpus()
    fragments = [
        words_of(text)[start:][:40] for text in shared[:12] for start in (0, 10, 30, 50)
    ]
    corpus = [*map(" ".join, fragments), *later_texts]
    covered = find_covered_words(spark, corpus)
    windows = find_repeated_windows(corpus)
    repeated = set().union(*windows)
    assert covered <= repeated and len(covered) > 0.99 * len(repeated)
    assert max(len(window - covered) for window in windows) < RepeatConfig().window
    assert covered == repeated


@pytest.mark.parametrize("block_holders", [seed_holders.BLOCK_HOLDERS, 5])
def test_finds_fuzzy_passage_despite_many_earlier_partial_matches(
    spark, monkeypatch, block_holders
):
    monkeypatch.setattr(seed_holders, "BLOCK_HOLDERS", block_holders)
    passage = generate_words(7, 60)
    fragments = [
        text
        for n in range(6)
        for text in ([f"a{n}", *passage[:40]], [*passage[20:], f"z{n}"])
    ]
    corpus = list(map(" ".join, [*fragments, passage, replace_words(passage, [30])]))
    assert find_covered_words(spark, corpus) == {
        (13, position) for position in range(60)
    }


def test_batched_seed_matching_equals_single_pass(spark, monkeypatch):
    original = generate_words(10, 200)
    tolerance = RepeatConfig().tolerance
    copies = [
        original,
        *(replace_words(original, range(offset, 196, 6)) for offset in (3, 4)),
    ]
    texts = select_id_and_text(make_documents_df(spark, list(map(" ".join, copies))))
    empty_df = make_df(spark, [], "doc_id long, first_word long, n_words long")
    with ScratchSpace(spark) as scratch:
        occurrences_df = seed_holders.find_uncovered_seed_occurrences(
            texts, empty_df, tolerance, scratch
        )
        search_args = (
            occurrences_df.where("asks"),
            occurrences_df,
            tolerance,
            2,
            scratch,
        )
        single_pass_df = seed_holders.find_first_partners(*search_args)
        monkeypatch.setattr(seed_holders, "WAVE_ROWS", occurrences_df.count() // 2)
        batched_df = seed_holders.find_first_partners(*search_args)
        assert len({path.rpartition("/")[0] for path in batched_df.inputFiles()}) > 2
        assert rows_of(batched_df) == rows_of(single_pass_df) != []


def test_finds_passage_whose_source_consists_of_repeats(spark):
    first = generate_words(8, 70)
    second = generate_words(9, 70)
    corpus = list(
        map(" ".join, [first, second, first + second, first[40:] + second[:30]])
    )
    assert find_covered_words(spark, corpus) == set().union(
        *find_repeated_windows(corpus)
    )


def test_finds_passages_down_to_identity_threshold(spark):
    rng, corpus, expected = random.Random(6), [], set()
    for n in range(120):
        original = [f"w{n}x{position}" for position in range(50)]
        edit_positions = rng.sample(range(1, 49), 10 if n < 100 else 11)
        edited = replace_words(original, edit_positions, f"edit{n}x")
        if n % 3 == 1:
            original = [
                word
                for position, word in enumerate(original)
                if position not in edit_positions
            ]
        corpus += [" ".join(original), " ".join(edited)]
        expected |= {(2 * n + 1, position) for position in range(50) if n < 100}
    for step in (5, 8, 10, 12):
        original = generate_words(300 + step, 200)
        corpus += [
            " ".join(original),
            " ".join(replace_words(original, range(4, 196, step))),
        ]
        expected |= {(len(corpus) - 1, position) for position in range(200)}
    # The full passage meets the identity threshold, although none of its 50-word windows does.
    original = generate_words(400, 60)
    corpus += [" ".join(original), " ".join(replace_words(original, range(12, 48, 3)))]
    expected |= {(len(corpus) - 1, position) for position in range(60)}
    assert find_covered_words(spark, corpus) == expected


def test_batched_match_extension_respects_document_boundaries():
    original = list(range(60))
    edited = [100 + word if word % 6 == 3 else word for word in original]
    texts = [original, edited, original[:30], original[30:], original]
    offsets = np.cumsum([0, *map(len, texts)])
    bounds = np.array([[offsets[n], offsets[n + 1], 0, 60] for n in range(1, 5)] * 100)
    matches = np.array([(4, 4, 5), (0, 0, 30), (0, 30, 30), (20, 20, 40)] * 100)
    passages = chaining.align_around_matches(
        np.concatenate(texts), matches, bounds, 50, 0.8
    )
    assert list(passages) == [(0, 60, 10), None, None, (0, 60, 0)] * 100
