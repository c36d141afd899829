"""Tests for quality rules, policies and ablations. Low-quality and abusive texts are synthetic."""

import random
from collections import Counter

import pytest

from keeperbook.llm import quality
from keeperbook.llm.corpus import Corpus
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_words,
    generate_text,
    words_of,
)
from tests.support import make_df, rows_of

WORDS = generate_words(1, 120)

# Maps each rule to a text that fails only that rule.
FAILING_TEXTS = {
    "too_short": generate_text(2, 49),
    "repetitive": " ".join(WORDS[:40] * 3),
    "odd_word_length": " ".join(word * 4 for word in WORDS),
    "symbol_heavy": " ".join(f"{word}#" for word in WORDS),
    "duplicate_lines": generate_text(3, 120) + "\nread on" * 5,
    "few_letters": " ".join(f"{word} {n:04}" for n, word in enumerate(WORDS)),
    "bullet_list": "\n".join(f"- {generate_text(n, 9)}" for n in range(10)),
    "trailing_off": "\n".join(f"{generate_text(n, 9)}..." for n in range(10)),
    "shouting": generate_text(4, 100).upper(),
    "broken_encoding": generate_text(5, 100).replace("é", "\ufffd"),
    "abusive": generate_text(6, 100) + " Stupid idiot!",
}


def measured(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "A",
        "é",
        "😀",
        "#",
        "<>",
        "\xa0",
        "\x1c",
        *" \n" * 4,
        *"\t\r\x0b\x0c",
    ]
    texts = [None, "", " \n \n", "a b c", "a b c", "x\r\nx\nx\n"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    metrics_by_id = collect_by_id(quality.ledger(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert measured(text).items() <= metrics_by_id[doc_id].items(), repr(text)


def test_each_rule_rejects_its_failing_text_and_clean_text_passes(spark):
    at_both_thresholds = " ".join([*WORDS[:13], *WORDS[20:46], *WORDS[:13]])
    single_duplicate_line = f"short note\n{generate_text(9, 80)}\nshort note"
    clean_texts = [
        generate_text(7, 50),
        at_both_thresholds,
        generate_text(8, 100) + " trash",
        single_duplicate_line,
    ]
    documents_df = make_documents_df(spark, [*FAILING_TEXTS.values(), *clean_texts])
    results = rows_of(
        quality.apply_policy(quality.ledger(documents_df)), "doc_id", "failed_rules"
    )
    assert [rules for _, rules in results] == [[rule] for rule in FAILING_TEXTS] + [
        []
    ] * len(clean_texts)
    assert set(FAILING_TEXTS) == set(quality.RULES)
    assert sorted(text for _, text in rows_of(quality.passing(documents_df))) == sorted(
        clean_texts
    )


def test_computes_policy_results_and_ablations_from_failure_bits(spark):
    short_bit = 1
    repetitive_bit = 2
    shouting_bit = 1 << list(quality.RULES).index("shouting")
    rows = [
        (0, 100),
        (short_bit, 10),
        (short_bit, 20),
        (short_bit | repetitive_bit, 30),
        (shouting_bit, 70),
    ]
    metrics_df = make_df(spark, rows, "failure_bits long, n_words long")
    assert rows_of(quality.compute_rule_ablations(metrics_df, quality.MINIMAL)) == [
        ("repetitive", 1, 0, 0, ["too_short"], ["too_short"]),
        ("too_short", 3, 2, 30, ["repetitive"], []),
    ]
    assert rows_of(
        quality.compare_policies(metrics_df, [quality.MINIMAL, quality.PRODUCTION])
    ) == [
        ("minimal-1", 5, 2, 170),
        ("production-1", 5, 1, 100),
    ]
    assert quality.compute_rule_ablations(metrics_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="unheard_of"):
        quality.Policy("next", ("unheard_of",))


def test_learned_blocklist_filters_unlabeled_documents(spark):
    texts = [
        f"the {generate_text(n, 80)}" + " Grobnik, zarvat!" * (n % 4 == 0)
        for n in range(60)
    ]
    documents_df = make_documents_df(spark, texts)
    label_rows = [*((n, int(n % 4 == 0)) for n in range(30)), (31, None), (None, 1)]
    blocklist = quality.learn_blocked_words(
        documents_df, make_df(spark, label_rows, "doc_id long, toxic int")
    )
    assert {"grobnik", "zarvat"} <= blocklist and "the" not in blocklist
    passing_ids = rows_of(
        quality.passing(documents_df, blocked_words=blocklist), "doc_id"
    )
    assert passing_ids == [(n,) for n in range(60) if n % 4]


def test_learned_blocklist_generalizes_to_held_out_labels(spark, data_root):
    corpus = Corpus(spark, str(data_root / "sf0.1"))
    documents_df = corpus.documents()
    labels_df = corpus.labels()
    blocklist = quality.learn_blocked_words(
        documents_df, labels_df.where("doc_id < 5000")
    )
    metrics_df = quality.ledger(
        documents_df.where("doc_id >= 5000"), quality.INSULTS | blocklist
    )
    results_df = quality.apply_policy(
        metrics_df.where(quality.WELL_FORMED.violations() == 0)
    )
    confusion_matrix = Counter(
        rows_of(results_df.join(labels_df, "doc_id"), "toxic", "kept")
    )
    assert confusion_matrix[1, False] > 9 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] > 199 * confusion_matrix[0, False]
