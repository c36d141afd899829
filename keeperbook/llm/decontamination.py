"""Detect benchmark contamination in training texts with BM25 retrieval and n-gram verification.

Each text is split into passages with 50% overlap, and each passage queries an index of benchmark
items. Candidates above the threshold are verified by n-gram overlap, separately for the question
and the answer. The corpus is read once and never shuffled. Tasks index the items in size-bounded
shards and write the indexes to shared storage, and executors load them one at a time with PyArrow.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.llm.bm25 import Bm25Index
from keeperbook.llm.texts import (
    Words,
    distinct,
    map_text_batches,
    concat_ranges,
    sanitize_text,
)
from keeperbook.llm.workspace import ScratchSpace, stored
from keeperbook.operators.joins import broadcast_if_small, skew_join

# Maximum bytes of item text per index shard. A shard with a single item may exceed this.
SHARD_BYTES = 4 << 20

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, bm25_share: double, question_overlap: double, "
    "answer_overlap: double, leaked: string>>"
)
_QUESTION_ANSWER_PATTERN = r"(?is)^(.*?)(?:\b(?:answer|solution):(.*))?\z"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a text contains a benchmark item.

    Items are indexed in chunks of up to ``piece_words`` words with 50% overlap. Passages are twice
    that long, so every chunk fits within one passage. A passage retrieves a chunk if it reaches
    ``min_bm25_share`` of the chunk's score against itself. A question or answer has leaked if at
    least ``min_overlap`` of its words, or of any ``piece_words`` consecutive words, are covered by
    n-grams of length ``run_words`` that also occur near such a passage. Leaks shorter than
    ``min_words`` words, and therefore items that short, are indistinguishable from chance matches
    and are not reported.
    """

    min_bm25_share: float = 0.5
    min_overlap: float = 0.5
    run_words: int = 4
    min_words: int = 6
    piece_words: int = 64


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return (item_id, question, answer), splitting ``text`` at "Answer:" or "Solution:" if any."""
    question, answer = (
        F.regexp_extract(sanitize_text(), _QUESTION_ANSWER_PATTERN, group)
        for group in (1, 2)
    )
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into case-folded alphanumeric tokens, with one token per ideograph or kana.

    Only distinct whitespace-separated words are normalized, which cuts the work to a tenth.
    """
    words = Words.of(texts)
    case_folded = pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss")
    normalized = pc.replace_substring_regex(
        case_folded, r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pM\pN]+", r" \1 "
    )
    tokens = Words.of(normalized)
    token_counts = tokens.counts[words.codes]
    token_ids = tokens.codes[concat_ranges(tokens.starts()[words.codes], token_counts)]
    text_indices = np.repeat(words.owners, token_counts)
    return Words(tokens.vocabulary, token_ids, text_indices, words.total(tokens.counts))


def _iter_ngrams(terms: np.ndarray, width: int) -> Iterator[tuple]:
    term_list = terms.tolist()
    return zip(*(term_list[offset:] for offset in range(width)))


def _split_overlapping_chunks(terms: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    """Split evenly into chunks of up to ``chunk_size`` words, plus one spanning each boundary."""
    chunks = np.array_split(terms, -(-len(terms) // chunk_size))
    return chunks + [
        np.append(a[len(a) // 2 :], b[: len(b) // 2]) for a, b in pairwise(chunks)
    ]


class _Shard:
    """A BM25 index over a subset of benchmark items, with their tokens kept for verification."""

    def __init__(self, items: pa.Table, config: OverlapConfig) -> None:
        self._overlap = config
        self._ids = items["item_id"].to_pylist()
        texts = [*items["question"].to_pylist(), *items["answer"].to_pylist()]
        terms = _tokenize(pa.array(texts, pa.string()))
        self._vocabulary = terms.vocabulary
        parts = np.split(terms.codes, np.cumsum(terms.counts))[:-1]
        self._parts = list(zip(parts[: len(items)], parts[len(items) :]))

        chunks = [
            (item_idx, chunk)
            for item_idx, (question, answer) in enumerate(self._parts)
            for part in self._searchable(question, answer)
            for chunk in _split_overlapping_chunks(part, config.piece_words)
        ]
        # Chunks of equal length have similar weights, so sorting keeps the block-max bounds tight.
        chunks.sort(key=lambda entry: len(entry[1]))
        self._item_of = [item_idx for item_idx, _ in chunks]
        entries = [chunk for _, chunk in chunks]
        self._index = Bm25Index(entries, config.min_bm25_share) if chunks else None

    def _searchable(self, question: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
        min_words = self._overlap.min_words
        first_part = (
            question
            if len(question) >= min_words
            else np.concatenate([question, answer])
        )
        return [part for part in (first_part, answer) if len(part) >= min_words]

    def _retrieve(self, words: Words, terms: np.ndarray) -> dict[tuple[int, int], list]:
        """Map each candidate (text, item) pair to its matching passages' offsets and scores."""
        stride = self._overlap.piece_words
        vocab_size = len(self._vocabulary)
        passage_counts = np.maximum((words.counts - 1) // stride, 1)
        passage_offsets = np.cumsum(passage_counts) - passage_counts
        known_positions = np.flatnonzero(terms >= 0)
        text_indices = words.owners[known_positions]
        stride_indices = (known_positions - words.starts()[text_indices]) // stride
        passage_term_keys = [
            (passage_offsets[text_indices] + passage) * vocab_size
            + terms[known_positions]
            for passage in (
                np.minimum(stride_indices, passage_counts[text_indices] - 1),
                np.maximum(stride_indices - 1, 0),
            )
        ]
        passages, query_terms = np.divmod(
            distinct(np.concatenate(passage_term_keys)), vocab_size
        )
        hits = self._index.search(
            np.bincount(passages, minlength=passage_counts.sum()), query_terms
        )

        passage_to_text = np.repeat(np.arange(len(passage_counts)), passage_counts)
        candidates = defaultdict(list)
        for passage, chunk_idx, score in zip(*hits):
            text_idx = passage_to_text[passage]
            candidates[text_idx, self._item_of[chunk_idx]].append(
                ((passage - passage_offsets[text_idx]) * stride, score)
            )
        return candidates

    def _covered_words(self, part: np.ndarray, context: np.ndarray) -> list[int]:
        width = min(self._overlap.run_words, len(part))
        context_ngrams = set(_iter_ngrams(context, width))
        starts = [
            start
            for start, ngram in enumerate(_iter_ngrams(part, width))
            if ngram in context_ngrams
        ]
        return sorted({start + offset for start in starts for offset in range(width)})

    def _has_leaked(self, covered: list[int], overlap_ratio: float) -> bool:
        width = self._overlap.piece_words
        window_counts = np.searchsorted(covered, np.add(covered, width)) - np.arange(
            len(covered)
        )
        return (
            max(overlap_ratio, window_counts.max(initial=0) / width)
            >= self._overlap.min_overlap
        )

    def _verify(self, terms: np.ndarray, item_idx: int, passages: list) -> tuple | None:
        parts = dict(zip(("question", "answer"), self._parts[item_idx]))
        margin = sum(map(len, parts.values()))
        context_mask = np.zeros(len(terms), bool)
        for start, _ in passages:
            context_mask[
                max(start - margin, 0) : start + 2 * self._overlap.piece_words + margin
            ] = True
        covered = {
            name: self._covered_words(part, terms[context_mask])
            for name, part in parts.items()
        }
        overlap_ratios = {
            name: len(covered[name]) / len(part)
            for name, part in parts.items()
            if len(part)
        }
        leaked_parts = [
            name
            for name, ratio in overlap_ratios.items()
            if self._has_leaked(covered[name], ratio)
        ]
        if sum(len(covered[name]) for name in leaked_parts) < self._overlap.min_words:
            return None
        best_score = round(max(score for _, score in passages), 9)
        return (
            self._ids[item_idx],
            best_score,
            *map(overlap_ratios.get, parts),
            "_and_".join(leaked_parts),
        )

    def leaks(self, words: Words) -> Iterator[tuple[int, tuple]]:
        """Yield (text index, leak record) for each verified match."""
        if self._index:
            term_ids = pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1)
            terms = term_ids.to_numpy()[words.codes]
            starts = words.starts()
            for (text_idx, item_idx), passages in self._retrieve(words, terms).items():
                text_terms = terms[
                    starts[text_idx] : starts[text_idx] + words.counts[text_idx]
                ]
                if leak := self._verify(text_terms, item_idx, passages):
                    yield text_idx, leak


class _StoredShards:
    """Loads stored index shards into memory one at a time. If there is only one, it is cached."""

    def __init__(self, indexes: DataFrame) -> None:
        self._files = [
            re.sub("^s3[an]:", "s3:", uri) for uri in sorted(indexes.inputFiles())
        ]
        self._count = indexes.count()
        self._only: list[_Shard] = []

    def _load(self) -> Iterator[_Shard]:
        for filesystem, path in map(FileSystem.from_uri, self._files):
            with filesystem.open_input_file(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    batch_size=1, use_threads=False
                ):
                    yield cloudpickle.loads(batch["index"][0].as_py())

    def leaks(self, texts: pa.Array) -> dict[str, list]:
        """Return the verified leaks for each text across all shards."""
        if self._count == 1 and not self._only:
            self._only = list(self._load())
        words = _tokenize(texts)
        leaks_by_text = [[] for _ in range(len(texts))]
        for shard in self._only or self._load():
            for text_idx, leak in shard.leaks(words):
                leaks_by_text[text_idx].append(leak)
        return {"leaks": leaks_by_text}


def _build_shard_indexes(
    items: DataFrame, config: OverlapConfig, shard_bytes: int
) -> DataFrame:
    """Deduplicate and hash-partition the items, then build one serialized ``index`` per shard.

    The shard count grows until every shard fits in ``shard_bytes`` or contains a single item.
    """
    items = items.select(
        F.col("item_id").cast("long"),
        *(sanitize_text(part).alias(part) for part in ("question", "answer")),
    ).distinct()
    size_bytes = F.sum(
        F.octet_length("question") + F.octet_length("answer") + 16
    ).alias("size")
    num_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64(*items.columns), F.lit(num_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            size_bytes, F.count("*").alias("items")
        )
        largest_size = shard_sizes.where("items > 1").agg(F.max("size")).first()[0] or 0
        if largest_size <= shard_bytes:
            break
        num_shards = num_shards * largest_size // shard_bytes + 1
    sort_keys = [(name, "ascending") for name in items.columns]

    def build_index(group: pa.Table) -> pa.Table:
        return pa.table(
            {"index": [cloudpickle.dumps(_Shard(group.sort_by(sort_keys), config))]}
        )

    sharded_items = items.withColumn("shard", shard_id).repartition(num_shards, "shard")
    return sharded_items.groupBy("shard").applyInArrow(build_index, "index binary")


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per (item_id, question, answer) item found in each row of ``documents``.

    The output columns are ``doc_id``, ``text_hash``, ``item_id``, ``bm25_share``,
    ``question_overlap`` and ``answer_overlap`` (null for a part with no words), and ``leaked``,
    which names the leaked parts. Matching ignores case and punctuation, and thresholds are
    inclusive. Texts and items are never truncated; nulls are treated as empty and match nothing.
    Duplicate documents and null IDs each produce their own rows, while items are deduplicated.
    Extra columns are ignored. The result is empty if either input is empty.
    """
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    keyed_docs = documents.select(row_key.alias("row"), "text")
    with ScratchSpace(documents.sparkSession) as scratch:
        shards = _StoredShards(
            scratch.store(_build_shard_indexes(items, config, shard_bytes), "indexes")
        )
        leaks = map_text_batches(keyed_docs, shards.leaks, _LEAKS_SCHEMA).select(
            "row.*", F.inline("found.leaks")
        )
        return stored(leaks, "leaks")


def drop_contaminated(
    documents: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all input columns."""
    contaminated_hashes = (
        find_leaks(documents, items, config).select("text_hash").distinct()
    )
    keyed_docs = documents.select(
        F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash")
    )
    clean_docs = skew_join(
        keyed_docs, broadcast_if_small(contaminated_hashes), ["text_hash"], "left_anti"
    )
    return clean_docs.select("row.*")
