"""Find and remove exact and near-duplicate passages across documents.

1. Extract seeds from each text: the word k-mers with the minimum hash in their window (winnowing).
2. Join each seed only to its first occurrence in the corpus, so the number of matches is linear
   rather than quadratic in the number of documents that share a passage.
3. Chain the matches for each (document, source) pair without reading either text.
4. Align the chains that could reach the minimum length against an excerpt of their source.
5. Search the remaining text exhaustively. The fast pass above finds most duplicates, but can miss a
   passage whose seeds first occur in different documents, or whose edits are too dense for those
   seeds. Each uncovered n-gram short enough to survive the allowed edits is therefore probed
   against a growing number of earlier documents that contain it, until a passage covers it or the
   candidates are exhausted.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keeperbook.llm import chaining, seed_holders
from keeperbook.llm.seed_holders import EditTolerance
from keeperbook.llm.texts import (
    SLICE_BYTES,
    WORD_PATTERN,
    Words,
    chunk_by_size,
    select_id_and_text,
    run_start_mask,
    splitmix64,
    slice_batches,
    hash_ngrams,
)
from keeperbook.llm.workspace import ScratchSpace, stored
from keeperbook.operators.joins import skew_join

_SEEDS_SCHEMA = "seed long, doc_id long, position int, from_byte int, to_byte int"
_PACKED_SEED = np.dtype(
    [
        ("seed", "i8"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("from_byte", "i4"),
        ("to_byte", "i4"),
    ]
    + [("repeated", "?")]
)
_CHAINS_SCHEMA = "doc_id long, source_doc_id long, matches array<array<int>>, from_byte int, to_byte int"
_PASSAGES_SCHEMA = (
    "doc_id long, source_doc_id long, start long, end long, first_word long, n_words long, "
    "identity double"
)


@dataclass(frozen=True)
class RepeatConfig:
    """Thresholds and search parameters for duplicate passage detection.

    A passage has at least ``min_words`` words, of which at least the fraction ``min_identity`` are
    unedited. These two determine the seeds of the exhaustive search. ``seed_words`` and ``window``
    affect only the preceding fast pass, in which two texts are guaranteed to share a seed if they
    share ``seed_words + window - 1`` consecutive words. A chain scores 1 per matched word and is
    penalized ``gap_cost`` per word skipped in either text.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    window: int = 12
    gap_cost: float = 0.05

    @property
    def sure_span(self) -> int:
        """Guaranteed span in words from the first to the last seed of an exact duplicate."""
        return self.min_words - 2 * (self.window - 1)

    @property
    def shortest_chain(self) -> int:
        """Minimum chain span to align, allowing for one seed lost to an edit."""
        return self.sure_span - self.seed_words

    @property
    def tolerance(self) -> EditTolerance:
        """Edit budget of a minimum-length passage and the exact match length it guarantees."""
        sizes = range(self.min_words, 2 * self.min_words)
        edits = [chaining.max_allowed_edits(size, self.min_identity) for size in sizes]
        run_length = min(
            size // (max_edits + 1) for size, max_edits in zip(sizes, edits)
        )
        min_lengths = tuple(
            sizes[bisect_left(edits, count)] for count in range(edits[-1] + 1)
        )
        return EditTolerance(self.min_words, edits[0], max(run_length, 1), min_lengths)


def _reduce_sliding_windows(
    ufunc: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    n_windows = max(len(values) - width + 1, 0)
    return reduce(
        ufunc, (values[offset : offset + n_windows] for offset in range(width))
    )


def _find_minimizers(
    hashes: np.ndarray, text_indices: np.ndarray, window: int
) -> np.ndarray:
    """Return the indices of hashes that are the minimum of some window within a single text."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    minima = _reduce_sliding_windows(np.minimum, hashes, window)
    within_text = text_indices[: len(minima)] == text_indices[window - 1 :]
    max_minima = _reduce_sliding_windows(
        np.maximum, np.pad(minima * within_text, window - 1), window
    )
    return np.flatnonzero(max_minima == hashes)


def _number_tandem_repeats(
    seeds: np.ndarray,
    starts: np.ndarray,
    text_indices: np.ndarray,
    repeats: RepeatConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Disambiguate seeds that recur at short distances by their offset within the tandem repeat.

    Otherwise every period of a passage would match its source's first period and never chain.
    """
    order = np.argsort(seeds, kind="stable")
    seeds, starts = seeds[order], starts[order]
    is_run_start = run_start_mask(seeds, text_indices[starts]) | (
        np.diff(starts, prepend=0) >= repeats.min_words
    )
    window_indices = (
        starts - starts[is_run_start][np.cumsum(is_run_start) - 1]
    ) // repeats.window
    selected = np.flatnonzero(is_run_start | run_start_mask(window_indices))
    selected = selected[np.argsort(starts[selected])]
    return (
        seeds[selected] + window_indices[selected].astype(np.uint64),
        starts[selected],
    )


def _word_byte_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word within its text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    boundaries = np.flatnonzero(np.diff((data == 32) | (data - np.uint8(9) < 5)))
    offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    base_offsets = np.repeat(
        offsets[:-1], np.diff(np.searchsorted(boundaries[::2], offsets))
    )
    return boundaries[::2] - base_offsets, boundaries[1::2] - base_offsets


def _pack_seeds(seeds: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Hash-partition the seeds of a batch slice and serialize them into one row per bucket.

    Only a seed's first occurrence is bucketed by seed. The rest are known duplicates and are
    bucketed by document id, so that frequent seeds do not cause skew.
    """
    _, first_indices, counts = np.unique(
        seeds["seed"], return_index=True, return_counts=True
    )
    seeds["repeated"] = True
    seeds["repeated"][first_indices] = counts > 1
    partition_keys = seeds["doc_id"].copy()
    partition_keys[first_indices] = seeds["seed"][first_indices]
    bucket_ids = (splitmix64(partition_keys) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    payloads = [
        seeds.take(order[start:end]).tobytes()
        for start, end in pairwise([*starts, len(order)])
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "seeds": pa.array(payloads, pa.binary()),
        }
    )


def _filter_repeated_seeds(packed: pa.Table) -> pa.Table:
    """Unpack a bucket's seed occurrences, dropping seeds that occur only once in the corpus."""
    seeds = np.frombuffer(b"".join(packed["seeds"].to_pylist()), _PACKED_SEED)
    _, inverse, counts = np.unique(
        seeds["seed"], return_inverse=True, return_counts=True
    )
    seeds = seeds[seeds["repeated"] | (counts > 1)[inverse]]
    return pa.table({name: seeds[name].copy() for name in _PACKED_SEED.names[:-1]})


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], repeats: RepeatConfig, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed seeds with byte ranges padded for alignment by ``min_words`` words per side."""
    for batch in slice_batches(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        starts, hashes = hash_ngrams(words.hashes(), words.owners, repeats.seed_words)
        minimizer_indices = _find_minimizers(
            hashes, words.owners[starts], repeats.window
        )
        seeds, starts = _number_tandem_repeats(
            hashes[minimizer_indices], starts[minimizer_indices], words.owners, repeats
        )
        text_indices = words.owners[starts]
        text_starts = words.starts()[text_indices]
        context_starts = np.maximum(starts - repeats.min_words, text_starts)
        context_ends = np.minimum(
            starts + repeats.seed_words + repeats.min_words,
            text_starts + words.counts[text_indices],
        )
        byte_starts, byte_ends = _word_byte_offsets(batch["text"])
        records = np.empty(len(seeds), _PACKED_SEED)
        records["seed"], records["doc_id"] = (
            seeds.view(np.int64),
            batch["doc_id"].to_numpy()[text_indices],
        )
        records["position"] = starts - text_starts
        records["from_byte"], records["to_byte"] = (
            byte_starts[context_starts],
            byte_ends[context_ends - 1],
        )
        yield _pack_seeds(records, buckets)


def _find_anchors(
    texts: DataFrame, repeats: RepeatConfig, buckets: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``position`` and ``origin`` of each seed first seen in another document."""
    origin = F.min(F.struct("doc_id", "position", "from_byte", "to_byte")).alias(
        "origin"
    )
    with ScratchSpace(texts.sparkSession) as step_scratch:
        packed = texts.mapInArrow(
            partial(_extract_seeds, repeats=repeats, buckets=buckets),
            "bucket long, seeds binary",
        )
        seeds = step_scratch.store(
            packed.groupBy("bucket").applyInArrow(
                _filter_repeated_seeds, _SEEDS_SCHEMA
            ),
            "seeds",
        )
        joined = skew_join(seeds, seeds.groupBy("seed").agg(origin), ["seed"])
        anchors = joined.where("doc_id != origin.doc_id").select(
            "doc_id", "position", "origin"
        )
        return scratch.store(anchors, "anchors")


def _group_anchors_by_source(anchors: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Group anchors by (document, source). A group has at most one anchor per document word."""
    anchor = F.array(
        "position", "origin.position", "origin.from_byte", "origin.to_byte"
    )
    span = F.max("position") - F.min("position") + repeats.seed_words
    return (
        anchors.groupBy("doc_id", F.col("origin.doc_id").alias("source_doc_id"))
        .agg(F.sort_array(F.collect_set(anchor)).alias("anchors"), span.alias("span"))
        .where(F.col("span") >= repeats.shortest_chain)
    )


def _chain_anchors(pair: dict, repeats: RepeatConfig) -> Iterator[tuple]:
    """Yield a pair's chains that meet the minimum span, with excerpt-relative source positions."""
    byte_ranges = {
        j: (from_byte, to_byte) for _, j, from_byte, to_byte in pair["anchors"]
    }
    matches = chaining.merge_seeds(
        [anchor[:2] for anchor in pair["anchors"]], repeats.seed_words
    )
    for chain in chaining.chains(matches, repeats.gap_cost):
        (first_i, first_j, _), (last_i, last_j, last_n) = chain[0], chain[-1]
        if last_i + last_n - first_i >= repeats.shortest_chain:
            excerpt_start = max(first_j - repeats.min_words, 0)
            relative_matches = [[i, j - excerpt_start, n] for i, j, n in chain]
            excerpt_range = (
                byte_ranges[first_j][0],
                byte_ranges[last_j + last_n - repeats.seed_words][1],
            )
            yield pair["doc_id"], pair[
                "source_doc_id"
            ], relative_matches, *excerpt_range


def _align_document_chains(document: dict, repeats: RepeatConfig) -> Iterator[tuple]:
    words = document["text"].encode().lower().split()
    passages = set()
    for chain in document["chains"]:
        matches, source = chain["matches"], chain["excerpt"].lower().split()
        offset = max(matches[0][0] - 2 * repeats.min_words, 0)
        context = words[
            offset : matches[-1][0] + matches[-1][2] + 2 * repeats.min_words
        ]
        relative_matches = [(i - offset, j, n) for i, j, n in matches]
        for start, end, edits in chaining.align(
            context, source, relative_matches, repeats.min_identity
        ):
            if end - start >= repeats.min_words:
                passages.add(
                    (chain["source_doc_id"], offset + start, offset + end, edits)
                )
    return _build_passage_rows(document, passages)


def _build_passage_rows(
    document: dict, passages: set[tuple[int, int, int, int]]
) -> Iterator[tuple]:
    """Yield an output row for each (source id, start word, exclusive end word, edits) tuple."""
    word_matches = list(re.finditer(WORD_PATTERN, document["text"])) if passages else []
    for source_id, start, end, edits in sorted(passages):
        char_range = word_matches[start].start(), word_matches[end - 1].end()
        yield document[
            "doc_id"
        ], source_id, *char_range, start, end - start, 1 - edits / (end - start)


def _rows(batch: pa.RecordBatch) -> list[dict]:
    return batch.to_pylist()


def _slice_pair_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = sum(pc.binary_length(batch[name]).to_numpy() for name in ("text", "source"))
    return (batch[start:end] for start, end in chunk_by_size(sizes + 1, SLICE_BYTES))


def _flat_map_rows(rows: DataFrame, func, schema: str, split_batch=_rows) -> DataFrame:
    """Flat-map ``func`` over the items ``split_batch`` yields per Arrow batch (rows by default)."""
    struct_type = pa.struct(list(to_arrow_schema(StructType.fromDDL(schema))))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [result for item in split_batch(batch) for result in func(item)]
            yield pa.RecordBatch.from_struct_array(pa.array(results, struct_type))

    return rows.mapInArrow(map_batches, schema)


def _select_pair_texts(
    pairs: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Select the texts referenced by the pairs to avoid shuffling the rest of the corpus."""
    doc_ids = pairs.select(
        F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")
    )
    return scratch.store(seed_holders.filter_by_doc_ids(texts, doc_ids), "paired-texts")


def _align_anchors(
    anchors: DataFrame, texts: DataFrame, repeats: RepeatConfig, scratch: ScratchSpace
) -> DataFrame:
    """Find passages by chaining the anchors and aligning each chain against its source excerpt."""
    chains = _flat_map_rows(
        _group_anchors_by_source(anchors, repeats),
        partial(_chain_anchors, repeats=repeats),
        _CHAINS_SCHEMA,
    )
    chains = scratch.store(chains, "chains")
    texts = _select_pair_texts(chains, texts, scratch)
    sources = texts.selectExpr(
        "doc_id AS source_doc_id", "CAST(text AS binary) AS source"
    )
    excerpts = skew_join(chains, sources, ["source_doc_id"]).selectExpr(
        "doc_id",
        "source_doc_id",
        "matches",
        "substring(source, from_byte + 1, to_byte - from_byte) AS excerpt",
    )
    chains_by_doc = (
        scratch.store(excerpts, "excerpts")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("source_doc_id", "matches", "excerpt")).alias(
                "chains"
            )
        )
    )
    joined = texts.select("doc_id", "text").join(chains_by_doc, "doc_id")
    return _flat_map_rows(
        joined, partial(_align_document_chains, repeats=repeats), _PASSAGES_SCHEMA
    )


def _extract_pair_passages(
    pairs: pa.RecordBatch, repeats: RepeatConfig
) -> Iterator[tuple]:
    """Yield passages by extending and aligning the shared seeds of each (document, source) pair."""
    texts = pa.concat_arrays([pairs["text"], pairs["source"]]).dictionary_encode()
    words = Words.of(pc.ascii_lower(texts.dictionary))
    bounds = np.stack([words.starts(), words.starts() + words.counts], axis=1)
    codes_by_text = [
        memoryview(words.codes)[start:end] for start, end in bounds.tolist()
    ]
    text_indices = texts.indices.to_numpy().reshape(2, -1).T
    passages_by_pair, uncovered = [], []
    for row, ((text_index, source_index), seeds) in enumerate(
        zip(text_indices.tolist(), pairs["seeds"].to_pylist())
    ):
        text, source = codes_by_text[text_index], codes_by_text[source_index]
        matches = chaining.extend_seeds(text, source, seeds)
        passages = {
            (start, end, edits)
            for chain in chaining.chains(matches, repeats.gap_cost)
            for start, end, edits in chaining.align(
                text, source, chain, repeats.min_identity
            )
            if end - start >= repeats.min_words
        }
        passages_by_pair.append(passages)
        uncovered += [
            (row, *match)
            for match in matches
            if not _is_within_passages(match, passages)
        ]
    match_array = np.array(uncovered, np.int64).reshape(-1, 4)
    pair_bounds = bounds[text_indices[match_array[:, 0]]]
    thresholds = (repeats.min_words, repeats.min_identity)
    alignments = chaining.align_around_matches(
        words.codes, match_array[:, 1:], pair_bounds.reshape(-1, 4), *thresholds
    )
    for (row, *match), passage in zip(uncovered, alignments):
        if passage and not _is_within_passages(match, passages_by_pair[row]):
            passages_by_pair[row].add(passage)
    passages_by_text = defaultdict(set)
    ids = (pairs[name].to_numpy().tolist() for name in ("doc_id", "source_doc_id"))
    for doc_id, source_id, text_index, passages in zip(
        *ids, text_indices[:, 0].tolist(), passages_by_pair
    ):
        passages_by_text[doc_id, text_index].update(
            (source_id, *passage) for passage in passages
        )
    for (doc_id, text_index), passages in passages_by_text.items():
        yield from _build_passage_rows(
            {"doc_id": doc_id, "text": texts.dictionary[text_index].as_py()}, passages
        )


def _is_within_passages(
    match: chaining.Match, passages: set[tuple[int, int, int]]
) -> bool:
    i, _, n = match
    return any(start <= i and i + n <= end for start, end, _ in passages)


def _align_partners(
    candidates: DataFrame,
    texts: DataFrame,
    repeats: RepeatConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find passages by aligning documents with their candidate sources at the shared seeds."""
    texts = _select_pair_texts(candidates, texts, scratch)
    sources = texts.selectExpr("doc_id AS source_doc_id", "text AS source")
    seeds = F.sort_array(F.collect_set(F.array("position", "source_position"))).alias(
        "seeds"
    )
    pairs = candidates.groupBy("doc_id", "source_doc_id").agg(seeds)
    pairs = (
        skew_join(pairs, sources, ["source_doc_id"]).hint("merge").join(texts, "doc_id")
    )
    return _flat_map_rows(
        pairs,
        partial(_extract_pair_passages, repeats=repeats),
        _PASSAGES_SCHEMA,
        _slice_pair_batch,
    )


def _find_remaining_passages(
    texts: DataFrame,
    known_passages: DataFrame,
    repeats: RepeatConfig,
    buckets: int,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Search exhaustively for passages at the seeds not covered by ``known_passages``."""
    tolerance = repeats.tolerance
    occurrences = seed_holders.find_uncovered_seed_occurrences(
        texts, known_passages, tolerance, scratch, buckets
    )
    probes = occurrences.where("asks")
    max_candidates = 2
    while not probes.isEmpty():
        candidates = seed_holders.find_first_partners(
            probes, occurrences, tolerance, max_candidates, scratch
        )
        with ScratchSpace(texts.sparkSession) as step_scratch:
            passages = scratch.store(
                _align_partners(candidates, texts, repeats, step_scratch), "passages"
            )
        yield passages
        probes = seed_holders.filter_pending_probes(
            probes, candidates, passages, tolerance
        )
        probes = scratch.store(probes, "asking")
        max_candidates = 32 * max_candidates
        if not probes.isEmpty():
            occurrences = scratch.store(
                seed_holders.filter_probed_occurrences(occurrences, probes), "holders"
            )


def find_passages(
    documents: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return one row per passage that also appears in a document with a smaller id.

    The columns are ``doc_id``, ``source_doc_id``, ``start`` and ``end`` (code point offsets, end
    exclusive), ``first_word``, ``n_words`` and ``identity``. Passages may overlap. Texts are
    tokenized on ASCII whitespace with A-Z lowercased, and are never truncated. Rows with a null id
    or a null or empty text are skipped. Rows that share an id are treated as one document, which is
    never matched against itself. Extra columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents).where("doc_id IS NOT NULL")
    buckets = seed_holders.estimate_seed_buckets(texts)
    with ScratchSpace(documents.sparkSession) as scratch:
        with ScratchSpace(documents.sparkSession) as step_scratch:
            anchors = _find_anchors(texts, repeats, buckets, step_scratch)
            passages = scratch.store(
                _align_anchors(anchors, texts, repeats, step_scratch), "passages"
            )
        passages = reduce(
            DataFrame.union,
            _find_remaining_passages(texts, passages, repeats, buckets, scratch),
            passages,
        )
        return stored(passages.distinct(), "passages")


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from the text. The spans must be sorted and may overlap."""

    def skip_span(acc: Column, span: Column) -> Column:
        segment = F.substring(text, acc.done + 1, span.start - acc.done)
        output = F.concat(acc.kept, segment)
        offset = F.greatest(acc.done, span.end)
        return F.struct(output.alias("kept"), offset.alias("done"))

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc.kept, F.substr(text, acc.done + 1))

    initial = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("done"))
    return F.when(spans.isNull(), text).otherwise(
        F.aggregate(spans, initial, skip_span, append_remainder)
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for each input row, with the given passages removed.

    The earliest document containing a passage retains it. ``n_passages`` and ``removed_chars``
    count what was removed, and ``source_doc_ids`` lists its sources. ``has_repeat`` is true if the
    document had a passage removed or is the source of one. A null text stays null.
    """
    span = F.struct("start", "end")
    passage_refs = passages.select(
        "doc_id", span.alias("span"), "source_doc_id"
    ).unionByName(
        passages.selectExpr("source_doc_id AS doc_id"), allowMissingColumns=True
    )
    spans_by_doc = passage_refs.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("span")).alias("spans"),
        F.sort_array(F.collect_set("source_doc_id")).alias("sources"),
    )
    return (
        documents.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("whole")
        )
        .join(spans_by_doc, "doc_id", "left")
        .withColumn("text", _remove_spans(F.col("whole"), F.col("spans")))
        .select(
            "doc_id",
            "text",
            F.coalesce(F.array_size("spans"), F.lit(0))
            .cast("long")
            .alias("n_passages"),
            F.expr(
                "CAST(coalesce(length(whole) - length(text), 0) AS long) AS removed_chars"
            ),
            F.coalesce("sources", F.array()).alias("source_doc_ids"),
            F.col("spans").isNotNull().alias("has_repeat"),
        )
    )
