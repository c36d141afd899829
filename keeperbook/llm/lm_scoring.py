"""Score texts with a context-tree weighting (CTW) model trained on the same corpus.

The model grows with the corpus, so it is kept as a table. Texts are hash-partitioned into blocks of
a few megabytes. Each block emits one lookup request per distinct n-gram and word, and is then
cogrouped with the lookup results. This shuffles far less data than a per-byte join, and even the
most frequent n-gram appears at most once per block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.llm.context_trees import compute_code_lengths
from keeperbook.llm.texts import Words, hash_strings, slice_batches, sanitize_text
from keeperbook.llm.workspace import ScratchSpace, stored
from keeperbook.operators.joins import skew_join

BLOCK_BYTES = 16 << 20

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
BOUNDARY = b"\xff"

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_SLOT_BITS = 21
_GRAMS_PER_BATCH = 1 << 19

_REQUESTS_SCHEMA = "block long, is_word boolean, key long, count long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_bytes long, bits double, "
    "n_tokens long, n_known long, log_counts double"
)


def _iter_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (n-grams, text indices) for every byte and end marker, in chunks of bounded size."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    buffer = (BOUNDARY * 7).join([b"", *encoded, b""])
    # Zero-copy sliding window: view the eight bytes ending at each position as one integer.
    windows = np.ndarray(len(buffer) - 7, ">i8", buffer, strides=1)
    labels = np.array(
        [(text_id, -1) for text_id in range(len(encoded))], np.int32
    ).ravel()
    text_ids = np.repeat(labels, np.ravel([(len(text) + 1, 6) for text in encoded]))
    for start in range(0, len(text_ids), _GRAMS_PER_BATCH):
        chunk = slice(start, start + _GRAMS_PER_BATCH)
        is_scored = text_ids[chunk] >= 0
        yield (windows[chunk] & (1 << 8 * (depth + 1)) - 1)[is_scored], text_ids[chunk][
            is_scored
        ]


def _compute_token_keys(words: Words) -> np.ndarray:
    """Return a hash key for each vocabulary entry, followed by the key for the end token."""
    end_token = pa.array([" "], words.vocabulary.type)
    return hash_strings(pa.concat_arrays([words.vocabulary, end_token])).view(np.int64)


def _sum_counts_by_key(partial_counts: list[tuple], is_word: bool) -> pa.Table:
    table = pa.concat_tables(
        pa.table(list(part), ["key", "count"]) for part in partial_counts
    )
    sums = table.group_by("key", use_threads=False).aggregate([("count", "sum")])
    is_word_col = pa.repeat(is_word, len(sums))
    return pa.table(
        {"is_word": is_word_col, "key": sums["key"], "count": sums["count_sum"]}
    )


def _build_lookup_requests(block: pa.Table, depth: int) -> pa.Table:
    """Return a block's distinct n-grams and tokens with their counts in its training texts."""
    ngram_counts, token_counts = [], []
    for held_out in (False, True):
        split = block.filter(pc.equal(block["held_out"], held_out))
        weight = 0 if held_out else 1
        for batch in slice_batches(split.to_batches()):
            texts = pc.ascii_lower(batch["text"])
            for ngrams, _ in _iter_ngrams(texts, depth):
                keys, counts = np.unique(ngrams, return_counts=True)
                ngram_counts.append((keys, counts * weight))
            words = Words.of(texts)
            counts = np.append(
                np.bincount(words.codes, None, len(words.vocabulary)), len(texts)
            )
            token_counts.append((_compute_token_keys(words), counts * weight))
    requests = pa.concat_tables(
        [
            _sum_counts_by_key(ngram_counts, False),
            _sum_counts_by_key(token_counts, True),
        ]
    )
    return requests.add_column(0, "block", pa.repeat(block["block"][0], len(requests)))


class _LookupTable:
    """Vectorized lookup for a block's n-gram or word keys. Missing keys map to 0."""

    def __init__(self, lookups: pa.Table, is_word: bool) -> None:
        entries = lookups.filter(pc.equal(lookups["is_word"], is_word)).sort_by("key")
        self._keys = np.append(entries["key"].to_numpy(), np.iinfo(np.int64).max)
        self._values = np.append(entries["value"].to_numpy(), 0.0)
        # Most keys are found in their hash slot; collisions fall back to binary search.
        self._places = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._places[self._slot(self._keys)] = np.arange(len(self._keys))

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return keys * _HASH_MULTIPLIER >> 64 - _SLOT_BITS

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = self._places.take(self._slot(keys))
        misses = np.flatnonzero(self._keys.take(indices) != keys)
        candidates = np.searchsorted(self._keys, keys[misses])
        indices[misses] = np.where(
            self._keys[candidates] == keys[misses], candidates, -1
        )
        return self._values.take(indices)


def _score_block(block: pa.Table, lookups: pa.Table, depth: int) -> pa.Table:
    ngram_bits = _LookupTable(lookups, False)
    token_counts = _LookupTable(lookups, True)
    results = []
    for batch in slice_batches(block.to_batches()):
        texts = pc.ascii_lower(batch["text"])
        chunks = _iter_ngrams(texts, depth)
        bits = sum(
            np.bincount(text_ids, ngram_bits[ngrams], len(texts))
            for ngrams, text_ids in chunks
        )
        words = Words.of(texts)
        counts = token_counts[_compute_token_keys(words)]
        log_counts = np.log10(counts + 1)
        columns = {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "bits": bits,
            "n_tokens": words.counts + 1,
            "n_known": words.total(counts > 0) + int(counts[-1] > 0),
            "log_counts": np.bincount(words.owners, log_counts[words.codes], len(texts))
            + log_counts[-1],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _blocks(documents: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    texts = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    return texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )


def score_texts(
    documents: DataFrame,
    held_out: Column,
    depth: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each input row with models trained on all rows that are not ``held_out``.

    ASCII letters are lowercased. ``log10_probability`` scores the text's UTF-8 bytes and end marker
    under context-tree weighting with ``depth`` bytes of context, and ``bits_per_byte`` is their
    mean code length. As a baseline, ``unigram_log10_probability`` scores the ``n_tokens`` tokens
    (words plus one end token) with add-one smoothing. ``n_known`` counts those seen in training,
    and ``train_tokens`` is the total number of training tokens.

    Texts are never truncated. Null text is treated as empty, so only its end marker is scored, and
    a null ``held_out`` is treated as false. Duplicate rows and rows with null ids are all counted
    and each produce an output row. Without training data, every byte costs eight bits. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = documents.sparkSession
    blocks = _blocks(documents, held_out, block_bytes).groupBy("block")
    with ScratchSpace(spark) as scratch:
        with ScratchSpace(spark) as train_scratch:
            requests = blocks.applyInArrow(
                lambda block: _build_lookup_requests(block, depth), _REQUESTS_SCHEMA
            )
            requests = train_scratch.store(requests, "requests")
            counts = requests.groupBy("is_word", "key").agg(
                F.sum("count").alias("count")
            )
            counts = train_scratch.store(counts, "counts")
            tokens = counts.where("is_word AND count > 0")
            n_train_tokens, vocab_size = tokens.selectExpr(
                "coalesce(sum(count), 0)", "count(*)"
            ).first()
            ngrams = counts.where("NOT is_word").selectExpr("key AS gram", "count")
            model = tokens.selectExpr(
                "is_word", "key", "CAST(count AS double) AS value"
            ).union(
                compute_code_lengths(ngrams, depth, train_scratch).select(
                    F.lit(False), "gram", "bits"
                )
            )
            lookup_results = skew_join(
                requests.drop("count"), model, ["is_word", "key"]
            )
            lookup_results = scratch.store(lookup_results, "answers")

        cogrouped = blocks.cogroup(lookup_results.groupBy("block"))
        scores = cogrouped.applyInArrow(
            lambda block, lookups: _score_block(block, lookups, depth), _SCORES_SCHEMA
        )
        unigram_log_prob = F.col("log_counts") - F.col("n_tokens") * math.log10(
            n_train_tokens + vocab_size + 1
        )
        result = scores.select(
            "doc_id",
            "held_out",
            "n_bytes",
            (-F.col("bits") * math.log10(2)).alias("log10_probability"),
            (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
            "n_tokens",
            "n_known",
            F.lit(n_train_tokens).cast("long").alias("train_tokens"),
            unigram_log_prob.alias("unigram_log10_probability"),
        )
        return stored(result, "scores")
