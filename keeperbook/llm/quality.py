"""Rule-based quality filtering using precomputed text metrics and a failure bitmask.

``ledger`` computes each document's metrics and one failure bit per rule in a single pass. A
``Policy`` is a versioned set of rules applied as a bitmask, so changing it or measuring a rule's
impact (``compute_rule_ablations``, ``compare_policies``) never requires rescanning the text.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.llm.texts import (
    WORD_PATTERN,
    Words,
    pack_text_input,
    distinct,
    map_text_batches,
    select_id_and_text,
    normalize_words,
    splitmix64,
    slice_batches,
    document_frequencies,
    hash_ngrams,
)

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_upper_words",
    "n_blocked_words",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_broken_chars",
)

# Failure predicate for each rule. A rule's position is its bit index, so only append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "abusive": "n_blocked_words >= 2 AND 200 * n_blocked_words >= n_words",
}

# Default blocklist of common English insults. One match, or a few in a long text, fails no rule.
INSULTS = frozenset(
    """asshole bastard bitch clown cretin degenerate dimwit disgusting douchebag dumb dumbass
    fuck fucker fucking halfwit idiot idiotic idiots imbecile jackass jerk loser losers lowlife
    moron moronic morons nitwit pathetic scum scumbag shit shithead stupid trash twit vermin
    worthless""".split()
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of quality rules. Failing any of them rejects a document."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown_rules := set(self.rules) - set(RULES):
            raise ValueError(f"No such rules: {sorted(unknown_rules)}")

    @property
    def mask(self) -> int:
        """Bitmask of the rules enabled in this policy."""
        return sum(1 << bit for bit, name in enumerate(RULES) if name in self.rules)

    def violations(self, bitmask_col: str = "failure_bits") -> Column:
        """Return a document's failure bitmask restricted to this policy's rules."""
        return F.col(bitmask_col).bitwiseAND(self.mask)


MINIMAL = Policy("minimal-1", ("too_short", "repetitive"))
WELL_FORMED = Policy(
    "well-formed-1", tuple(name for name in RULES if name != "abusive")
)
PRODUCTION = Policy("production-1", (*WELL_FORMED.rules, "abusive"))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by a trigram that occurs more than once in it."""
    starts, hashes = hash_ngrams(splitmix64(words.codes), words.owners, 3)
    keys = hashes + words.owners[starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(3):
        is_covered[repeated_starts + offset] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))


def _compute_text_metrics(texts: pa.Array, blocked: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))

    def count_matching(tokens: Words, pattern: str) -> np.ndarray:
        return tokens.total(pc.match_substring_regex(tokens.vocabulary, pattern))

    has_word = np.asarray(pc.match_substring_regex(lines.vocabulary, WORD_PATTERN))
    line_keys = lines.codes.astype(np.int64) * len(texts) + lines.owners
    text_indices = distinct(line_keys[has_word[lines.codes]]) % len(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_lines": lines.total(has_word),
        "n_dup_lines": lines.total(has_word)
        - np.bincount(text_indices, minlength=len(texts)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letter_words": count_matching(words, r"\pL"),
        "n_upper_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_blocked_words": words.total(
            pc.is_in(normalize_words(words.vocabulary), blocked)
        ),
        "n_bullet_lines": count_matching(lines, r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching(lines, r"(\.\.\.|…)\s*$"),
        "n_broken_chars": words.total(
            pc.count_substring_regex(words.vocabulary, r"[\x00-\x08\x0E-\x1F\x{FFFD}]")
        ),
    }


def _entries(rows: DataFrame, blocked_words: Collection[str]) -> DataFrame:
    metrics_fn = partial(
        _compute_text_metrics, blocked=pa.array(sorted(blocked_words), pa.string())
    )
    metrics = map_text_batches(
        rows, metrics_fn, ", ".join(f"{name} long" for name in MEASUREMENTS)
    )
    bits = (
        F.shiftleft(F.expr(rule).cast("long"), bit)
        for bit, rule in enumerate(RULES.values())
    )
    return metrics.select("row", "found.*").withColumn(
        "failure_bits", reduce(lambda acc, flag: acc.bitwiseOR(flag), bits)
    )


def ledger(documents: DataFrame, blocked_words: Collection[str] = INSULTS) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS`` columns and ``failure_bits`` for each input row.

    Texts are never truncated. A null text is treated as empty: all its metrics are 0 and it fails
    ``too_short``. Duplicate rows and null ids are preserved, extra columns are ignored, and empty
    input produces empty output. A metric exactly at a rule's threshold passes, except for
    ``abusive``.
    """
    metrics = _entries(pack_text_input(documents, "doc_id"), blocked_words)
    return metrics.select("row.doc_id", *MEASUREMENTS, "failure_bits")


def passing(
    documents: DataFrame,
    policy: Policy = PRODUCTION,
    blocked_words: Collection[str] = INSULTS,
) -> DataFrame:
    """Filter to the documents that pass the policy, preserving all columns. Requires no shuffle."""
    metrics = _entries(pack_text_input(documents, "*"), blocked_words)
    return metrics.where(policy.violations() == 0).select("row.*")


def _decode_rule_names(bitmask: Column) -> Column:
    return F.filter(F.lit(list(RULES)), lambda _, bit: F.getbit(bitmask, bit) == 1)


def apply_policy(metrics: DataFrame, policy: Policy = PRODUCTION) -> DataFrame:
    """Add the ``policy`` version, ``failed_rules`` and a ``kept`` flag to each ledger row."""
    return metrics.withColumns(
        {
            "policy": F.lit(policy.version),
            "failed_rules": _decode_rule_names(policy.violations()),
            "kept": policy.violations() == 0,
        }
    )


def _group_by_failure_pattern(metrics: DataFrame) -> DataFrame:
    """Aggregate document and word counts by failure bitmask."""
    return metrics.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_where(condition: Column, value_col: str) -> Column:
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = PRODUCTION
) -> DataFrame:
    """Return one row of ablation statistics per policy rule, or no rows for an empty ledger.

    ``failed_documents`` counts the documents that fail the rule. ``regained_documents`` and
    ``regained_words`` count what would be kept if it were disabled. ``overlaps`` lists the other
    rules that reject any of the same documents, and ``implied_by`` lists those that reject all of
    them, making the rule redundant.
    """
    bit_indices = [bit for bit, name in enumerate(RULES) if name in policy.rules]
    mask = F.expr("shiftleft(1L, bit)")
    fails_rule = policy.violations().bitwiseAND(mask) != 0
    is_sole_failure = policy.violations() == mask
    other_failures = F.when(fails_rule, policy.violations().bitwiseXOR(mask))
    return (
        _group_by_failure_pattern(metrics)
        .withColumn("bit", F.explode(F.lit(bit_indices).cast("array<int>")))
        .groupBy(F.get(F.lit(list(RULES)), "bit").alias("rule"))
        .agg(
            _sum_where(fails_rule, "documents").alias("failed_documents"),
            _sum_where(is_sole_failure, "documents").alias("regained_documents"),
            _sum_where(is_sole_failure, "words").alias("regained_words"),
            F.bit_or(other_failures).alias("overlaps"),
            F.bit_and(other_failures).alias("implied_by"),
        )
        .withColumns(
            {
                name: _decode_rule_names(F.col(name))
                for name in ("overlaps", "implied_by")
            }
        )
    )


def compare_policies(metrics: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Count the documents and words kept by each policy version. An empty ledger yields no rows."""
    policy_results = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            (policy.violations() == 0).alias("kept"),
        )
        for policy in policies
    ]
    return (
        _group_by_failure_pattern(metrics)
        .select("documents", "words", F.inline(F.array(*policy_results)))
        .groupBy("policy")
        .agg(
            F.sum("documents").alias("documents"),
            _sum_where(F.col("kept"), "documents").alias("kept_documents"),
            _sum_where(F.col("kept"), "words").alias("kept_words"),
        )
    )


def _count_words_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for toxic in (False, True):
            words, doc_counts = document_frequencies(
                batch["text"].filter(pc.equal(batch["toxic"], toxic))
            )
            yield pa.record_batch(
                {"word": words, "held": doc_counts, "toxic": doc_counts * toxic}
            )


def learn_blocked_words(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_words: int = 5_000,
    min_documents: int = 4,
    min_toxic_ratio: float = 0.9,
) -> frozenset[str]:
    """Learn a blocklist for the ``abusive`` rule from labelled documents in any language.

    A word qualifies if it appears in at least ``min_documents`` documents labelled ``toxic``, and
    these make up at least ``min_toxic_ratio`` of the labelled documents containing it. Fits on a
    deterministic sample of up to ``max_labelled`` labels and returns the ``max_words`` most
    frequent qualifying words. Null labels are ignored; with no labels, the blocklist is empty.
    """
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(max_labelled)
    )
    counts = (
        select_id_and_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .mapInArrow(_count_words_by_label, "word string, held long, toxic long")
        .groupBy("word")
        .agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
    )
    is_toxic = F.col("toxic") >= F.greatest(
        F.lit(min_documents), min_toxic_ratio * F.col("held")
    )
    ranked_words = counts.where(is_toxic & (F.col("word") != "")).orderBy(
        F.desc("toxic"), "word"
    )
    return frozenset(row.word for row in ranked_words.limit(max_words).collect())
