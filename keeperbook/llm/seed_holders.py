"""Candidate pair generation between seeds outside known passages and earlier documents.

A seed is an n-gram of ``seed_words`` words. A probe (flagged by ``asks``) is a seed occurrence
outside known passages that is matched against occurrences in earlier documents.

A seed is pruned only if no window around it can stay within the edit tolerance, and an occurrence
only if its context shares too few words or bigrams with the probe's. Both filters use short hashes,
whose collisions can cause false positives but never false negatives.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.llm.texts import (
    Words,
    chunk_by_size,
    distinct,
    concat_ranges,
    run_start_mask,
    slice_batches,
    hash_ngrams,
)
from keeperbook.llm.workspace import ScratchSpace
from keeperbook.operators.joins import broadcast_if_small, skew_join

# Per-task size limits: text bytes per seed bucket, rows per bucket, and occurrences of one seed.
_BUCKET_BYTES = 8 << 20
_BUCKET_ROWS = 50_000
BLOCK_HOLDERS = 8_192
TILE_BLOCKS = 6

# Batch sizes for one comparison step, chosen to fit in the CPU cache.
_OCCURRENCES_PER_INDEX = 256
_INDEX_WORDS = 1_024
_STEP_ROWS = 1_024

# Above this many candidate pairs in one step, a bulk prefilter is worth its cost.
HOT_SEED_PAIRS = 6_000

# Size limit of one shuffle wave: this fraction of all occurrences, but at least WAVE_ROWS rows.
_WAVE_SHARE = 0.25
WAVE_ROWS = 500_000

# Broadcast threshold for lists of seeds, documents and passages.
_BROADCAST_BYTES = 16 << 20

_HASH_SLOTS = 4_096
_PACKED_DTYPES = {
    "seed": np.uint32,
    "doc_id": np.int64,
    "count": np.int32,
    "place": np.uint32,
}
_OCCURRENCE_SCHEMA = "seed long, doc_id long, position int, asks boolean"
_PARTNER_SCHEMA = (
    "doc_id long, position int, source_doc_id long, source_position int, more boolean"
)


class EditTolerance(NamedTuple):
    """Allows ``edits`` edits in a window of ``words`` words, searched by ``seed_words``-word seeds.

    ``lengths[e]`` is the minimum word count of a passage with ``e`` edits, up to twice ``words``.
    """

    words: int
    edits: int
    seed_words: int
    lengths: tuple[int, ...]


def _collect_covered_ranges(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("covers")
    )


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into parent row indices followed by one array per field."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return rows, *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def _covered_seed_indices(
    covered_ranges: pa.ListArray, offsets: np.ndarray, width: int
) -> np.ndarray:
    rows, starts, lengths = _flatten_struct_lists(covered_ranges)
    return concat_ranges(offsets[rows] + starts, np.maximum(lengths - width + 1, 0))


def _extract_packed_seeds(
    batches: Iterator[pa.RecordBatch], tolerance: EditTolerance, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack seeds into one row per batch slice and bucket. An odd ``place`` marks an uncovered seed."""
    for batch in slice_batches(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        starts, hashes = hash_ngrams(words.hashes(), words.owners, tolerance.seed_words)
        is_uncovered = (words.counts >= tolerance.words)[words.owners]
        is_uncovered[
            _covered_seed_indices(batch["covers"], words.starts(), tolerance.seed_words)
        ] = False
        doc_indices = words.owners[starts]
        encoded_positions = (
            2 * (starts - words.starts()[doc_indices]) + is_uncovered[starts]
        )
        bucket = ((hashes >> np.uint64(32)) % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.flatnonzero(
            words.counts[doc_indices] >= tolerance.words - tolerance.edits
        )
        order = order[np.argsort(bucket[order], kind="stable")]
        bucket = bucket[order]
        ids = batch["doc_id"].to_numpy()[doc_indices[order]]
        bounds = np.append(np.flatnonzero(run_start_mask(bucket)), len(order))
        runs = np.append(np.flatnonzero(run_start_mask(bucket, ids)), len(order))
        run_bounds = np.searchsorted(runs, bounds)
        columns = {"bucket": bucket[bounds[:-1]].astype(np.int64)}
        for name, values, offsets in (
            ("seed", hashes[order], bounds),
            ("doc_id", ids[runs[:-1]], run_bounds),
            ("count", np.diff(runs), run_bounds),
            ("place", encoded_positions[order], bounds),
        ):
            values = values.astype(_PACKED_DTYPES[name])
            parts = [values[low:high].tobytes() for low, high in pairwise(offsets)]
            columns[name] = pa.array(parts, pa.binary())
        yield pa.record_batch(columns)


def _find_shared_seeds(packed: pa.Table) -> pa.Table:
    """Return probes (uncovered seeds also found in an earlier text) and their earlier occurrences."""
    seeds, ids, counts, encoded_positions = (
        np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    )
    keys = np.sort(seeds.astype(np.int64) << 32 | np.arange(len(seeds)))
    is_run_start = run_start_mask(keys >> 32)
    order = keys[~(is_run_start & np.append(is_run_start[1:], True))] & 0xFFFFFFFF
    seeds = seeds[order]
    ids = np.repeat(ids, counts)[order]
    encoded_positions = encoded_positions[order]
    is_run_start = run_start_mask(seeds)
    run_starts = np.flatnonzero(is_run_start)
    group = np.cumsum(is_run_start) - 1
    min_ids = np.minimum.reduceat(ids, run_starts)[group]
    is_probe = (encoded_positions % 2 == 1) & (ids > min_ids)
    is_relevant = is_probe | (
        ids < np.maximum.reduceat(np.where(is_probe, ids, min_ids), run_starts)[group]
    )
    seeds = seeds.astype(np.int64) | packed["bucket"][0].as_py() << 32
    positions = (encoded_positions // 2).astype(np.int32)
    occurrences = pa.table(
        {"seed": seeds, "doc_id": ids, "position": positions, "asks": is_probe}
    )
    return occurrences.filter(is_relevant)


def _within_tolerance(is_shared: np.ndarray, tolerance: EditTolerance) -> np.ndarray:
    """Return a mask of seeds in a window whose unshared seeds fit within the edit tolerance."""
    size, width = len(is_shared), tolerance.seed_words
    positions = np.arange(size + 1)
    unshared = np.where(np.append(is_shared, False), size, positions)
    next_unshared_end = np.minimum(
        np.minimum.accumulate(unshared[::-1])[::-1] + width, size
    )
    frontier = positions
    ends = np.zeros_like(positions)
    for length, next_length in pairwise([*tolerance.lengths, None]):
        frontier = next_unshared_end.take(frontier)
        if length != next_length:
            starts = np.flatnonzero(frontier - positions > length)
            ends[starts] = starts + length
    return np.maximum.accumulate(ends) >= positions + width


def _filter_candidate_seeds(
    batches: Iterator[pa.RecordBatch], tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    """Filter each document's probe ``seeds`` to those with enough shared seeds nearby."""
    for input_batch in batches:
        sizes = input_batch["last"].to_numpy().astype(np.int64) + 2 * tolerance.words
        for low, high in chunk_by_size(sizes, 1 << 19):
            batch = input_batch.slice(low, high - low)
            doc_sizes = sizes[low:high]
            offsets = np.cumsum(doc_sizes) - doc_sizes
            rows, positions, seeds = _flatten_struct_lists(batch["seeds"])
            is_shared = np.zeros(doc_sizes.sum(), bool)
            is_shared[offsets[rows] + positions] = True
            covered_rows, starts, lengths = _flatten_struct_lists(batch["covers"])
            lengths = np.clip(doc_sizes[covered_rows] - starts, 0, lengths)
            is_shared[concat_ranges(offsets[covered_rows] + starts, lengths)] = True
            is_candidate = _within_tolerance(is_shared, tolerance)[
                offsets[rows] + positions
            ]
            ids = batch["doc_id"].take(rows[is_candidate])
            yield pa.record_batch(
                {
                    "seed": seeds[is_candidate],
                    "doc_id": ids,
                    "position": positions[is_candidate],
                }
            )


def _select_relevant_occurrences(rows: pa.Table) -> pa.Table:
    """Return each seed's probes and the occurrences preceding its last probe, deduplicated."""
    ids, positions, is_probe = (
        rows[name].to_numpy() for name in ("doc_id", "position", "asks")
    )
    seeds = rows["seed"].combine_chunks().dictionary_encode().indices.to_numpy()
    max_probe_ids = np.full(len(rows), ids.min())
    np.maximum.at(max_probe_ids, seeds[is_probe], ids[is_probe])
    selected = np.flatnonzero(is_probe | (ids < max_probe_ids[seeds]))
    selected = selected[
        np.lexsort([key[selected] for key in (~is_probe, positions, ids, seeds)])
    ]
    selected = selected[
        run_start_mask(seeds[selected], ids[selected], positions[selected])
    ]
    block_counts = -(-np.bincount(seeds[selected]) // BLOCK_HOLDERS)
    return (
        rows.take(selected)
        .drop_columns("bucket")
        .append_column("blocks", [block_counts[seeds[selected]]])
    )


def _extract_seed_contexts(
    batches: Iterator[pa.RecordBatch], tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    """Explode ``marks``, adding hashes of the previous word (``before``) and context (``around``).

    A hash of 0 is padding for positions outside the text.
    """
    margin = tolerance.words - tolerance.seed_words + 3 * tolerance.edits
    width = 2 * margin + tolerance.seed_words
    for batch in slice_batches(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        hashes = words.hashes()
        padded = np.zeros(len(hashes) + len(batch) * margin + width, np.uint16)
        short_hashes = np.maximum(hashes.astype(np.uint16), 1)
        padded[np.arange(len(hashes)) + (words.owners + 1) * margin] = short_hashes
        rows, positions, seeds, is_probe, block_counts = _flatten_struct_lists(
            batch["marks"]
        )
        # Rows with duplicate ids share ``marks``, which may be out of bounds for the shorter text.
        in_bounds = np.flatnonzero(
            positions + tolerance.seed_words <= words.counts[rows]
        )
        for low in range(0, len(in_bounds), _BUCKET_ROWS):
            chunk = in_bounds[low : low + _BUCKET_ROWS]
            word_offsets = words.starts()[rows[chunk]] + positions[chunk]
            windows = sliding_window_view(padded, width)[
                word_offsets + rows[chunk] * margin
            ]
            buffers = [None, pa.py_buffer(windows.tobytes())]
            contexts = pa.Array.from_buffers(pa.binary(2 * width), len(chunk), buffers)
            yield pa.record_batch(
                {
                    "seed": seeds[chunk],
                    "doc_id": batch["doc_id"].take(rows[chunk]),
                    "position": positions[chunk],
                    "asks": is_probe[chunk],
                    "blocks": block_counts[chunk],
                    "before": hashes[word_offsets - 1].view(np.int64)
                    * (positions[chunk] > 0),
                    "around": contexts.cast(pa.binary()),
                }
            )


def estimate_seed_buckets(texts: DataFrame) -> int:
    """Estimate the number of seed buckets from the total text size."""
    return (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BUCKET_BYTES + 1


def filter_by_doc_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``, broadcasting a small id set to avoid a shuffle."""
    return rows.join(
        broadcast_if_small(ids.distinct(), _BROADCAST_BYTES), "doc_id", "left_semi"
    )


def find_uncovered_seed_occurrences(
    texts: DataFrame,
    passages: DataFrame,
    tolerance: EditTolerance,
    scratch: ScratchSpace,
    buckets: int | None = None,
) -> DataFrame:
    """Return probes (``asks``) that may lie in a new passage, and all their earlier occurrences."""
    buckets = buckets or estimate_seed_buckets(texts)
    covered_ranges = broadcast_if_small(
        _collect_covered_ranges(passages), _BROADCAST_BYTES
    )
    with ScratchSpace(texts.sparkSession) as temp_scratch:
        packed = texts.join(covered_ranges, "doc_id", "left").mapInArrow(
            partial(_extract_packed_seeds, tolerance=tolerance, buckets=buckets),
            ", ".join(["bucket long", *(f"{name} binary" for name in _PACKED_DTYPES)]),
        )
        shared = packed.groupBy("bucket").applyInArrow(
            _find_shared_seeds, _OCCURRENCE_SCHEMA
        )
        shared = temp_scratch.store(shared, "shared-seeds")
        seeds = F.collect_list(F.struct("position", "seed")).alias("seeds")
        probes = (
            shared.where("asks")
            .groupBy("doc_id")
            .agg(seeds, F.max("position").alias("last"))
            .join(covered_ranges, "doc_id", "left")
            .mapInArrow(
                partial(_filter_candidate_seeds, tolerance=tolerance),
                "seed long, doc_id long, position int",
            )
        )
        probes = temp_scratch.store(probes, "asking-seeds")
        bucket = F.pmod(F.xxhash64("seed"), F.lit(shared.count() // _BUCKET_ROWS + 1))
        occurrences_by_doc = (
            shared.withColumn("asks", F.lit(False))
            .union(probes.withColumn("asks", F.lit(True)))
            .withColumn("bucket", bucket)
            .groupBy("bucket")
            .applyInArrow(
                _select_relevant_occurrences, f"{_OCCURRENCE_SCHEMA}, blocks long"
            )
            .groupBy("doc_id")
            .agg(
                F.collect_list(F.struct("position", "seed", "asks", "blocks")).alias(
                    "marks"
                )
            )
        )
        occurrences = texts.join(occurrences_by_doc.hint("merge"), "doc_id").mapInArrow(
            partial(_extract_seed_contexts, tolerance=tolerance),
            f"{_OCCURRENCE_SCHEMA}, blocks long, before long, around binary",
        )
        return scratch.store(occurrences, "holders")


def _encode_bigrams(around: np.ndarray) -> np.ndarray:
    """Encode each bigram as its hash slot and the number of earlier uses of that slot in the row.

    Two rows therefore share as many codes as hashed bigrams, counting duplicates. 0 is padding.
    """
    left, right = around[:, :-1], around[:, 1:]
    slots = ((left * np.uint16(40_503) + right) % (_HASH_SLOTS - 1) + 1) * (
        (left > 0) & (right > 0)
    )
    slots = np.sort(slots.astype(np.int32), axis=1)
    positions = np.arange(slots.shape[1], dtype=np.int32)
    run_starts = np.maximum.accumulate(
        run_start_mask(slots.ravel()).reshape(slots.shape) * positions, axis=1
    )
    return (slots + (positions - run_starts) * _HASH_SLOTS) * (slots > 0)


def _alike(own: np.ndarray, others: np.ndarray, tolerance: EditTolerance) -> np.ndarray:
    """Check row-wise whether two contexts share enough nearly aligned words to form a passage."""
    length, edits, *_ = tolerance
    matched = np.zeros(own.shape, bool)
    own_view, matched_view = (
        values.ravel()[edits : own.size - edits] for values in (own, matched)
    )
    for shift in range(2 * edits + 1):
        matched_view |= own_view == others.ravel()[shift : shift + len(own_view)]
    matched = (matched & (own > 0))[:, edits : own.shape[1] - edits]
    count_dtype = np.min_scalar_type(matched.shape[1])
    is_similar = matched.view(np.uint8).sum(axis=1, dtype=count_dtype) >= length - edits
    if len(matched := matched[is_similar]):
        prefix_sums = np.zeros((matched.shape[1] + 1, len(matched)), count_dtype)
        np.cumsum(matched.T, axis=0, dtype=count_dtype, out=prefix_sums[1:])
        has_valid_window = np.zeros(len(matched), bool)
        for allowed_edits, size in enumerate(tolerance.lengths[edits:], edits):
            has_valid_window |= (prefix_sums[size:] - prefix_sums[:-size]).max(
                axis=0, initial=0
            ) >= size - allowed_edits
        span = (
            matched.shape[1] - matched.argmax(axis=1) - matched[:, ::-1].argmax(axis=1)
        )
        is_similar[is_similar] = has_valid_window & (span >= length)
    return is_similar


def _may_be_similar(
    own: np.ndarray, others: np.ndarray, tolerance: EditTolerance
) -> np.ndarray:
    """Check all ``own`` x ``others`` row pairs for enough matching words over a wide enough span.

    This is a necessary condition for ``_alike``. A bitmap index with one bit per row of ``others``
    lets a single lookup test all of them.
    """
    length, edits, *_ = tolerance
    width = others.shape[1]
    n_bytes = -(-len(others) // 8)
    own = own[:, edits : width - edits]
    in_own, in_both = np.zeros((2, 1 << 16), bool)
    in_own[own] = own > 0
    in_both[others] = in_own[others]
    word_ids = (np.cumsum(in_both) % _INDEX_WORDS + 1) * in_both
    rows, positions = np.nonzero(in_both[others])
    bitmaps = np.zeros(((word_ids.max() + 1) * width, n_bytes), np.uint8)
    flat_indices = (
        word_ids[others[rows, positions]] * width + positions
    ) * n_bytes + rows // 8
    np.add.at(bitmaps.ravel(), flat_indices, (128 >> rows % 8).astype(np.uint8))
    band_width = 1
    while step := min(band_width, 2 * edits + 1 - band_width):
        bitmaps = bitmaps[:-step] | bitmaps[step:]
        band_width = band_width + step
    matched = bitmaps.take((word_ids[own] * width + np.arange(own.shape[1])).T, axis=0)
    has_start, has_min_span = np.zeros((2, *matched.shape[1:]), np.uint8)
    for first, last in zip(matched, matched[length - 1 :]):
        has_start |= first
        has_min_span |= has_start & last
    match_counts = np.zeros(8 * has_min_span.size, np.min_scalar_type(width))
    for word_matches in matched:
        match_counts += np.unpackbits(word_matches & has_min_span)
    return match_counts.reshape(len(own), -1)[:, : len(others)] >= length - edits


def _build_probe_queues(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Return ``sources`` (row indices in search order) and each lookup's probe row and bounds.

    A lookup pairs one probe with one block, whose earlier occurrences are ``sources[low:high]``.
    """
    names = (
        "seed",
        "block",
        "asks",
        "follows",
        "before",
        "stretch",
        "doc_id",
        "position",
    )
    (
        seeds,
        blocks,
        is_probe,
        is_continuation,
        prev_words,
        context_hashes,
        ids,
        positions,
    ) = (rows[name].to_numpy() for name in names)
    seeds, ids = (np.unique(values, return_inverse=True)[1] for values in (seeds, ids))
    sources = np.flatnonzero(~is_probe)
    sources = sources[
        np.lexsort(
            [
                key[sources]
                for key in (positions, ids, prev_words, context_hashes, blocks, seeds)
            ]
        )
    ]
    # Deduplicate occurrences with identical contexts, keeping the first.
    sources = sources[
        run_start_mask(
            seeds[sources],
            blocks[sources],
            prev_words[sources],
            context_hashes[sources],
        )
    ]

    # Continuation probes preceded by the seed's most common previous word get a separate queue
    # that excludes occurrences preceded by the same word.
    continuations = np.flatnonzero(is_continuation)
    continuations = continuations[
        np.lexsort((prev_words[continuations], seeds[continuations]))
    ]
    run_starts = np.flatnonzero(
        run_start_mask(seeds[continuations], prev_words[continuations])
    )
    group_rows = continuations[run_starts]
    sizes = np.diff(run_starts, append=len(continuations))
    group_rows = group_rows[np.lexsort((-sizes, seeds[group_rows]))]
    group_rows = group_rows[run_start_mask(seeds[group_rows])]
    common_prev = np.zeros(len(rows), prev_words.dtype)
    common_prev[seeds[group_rows]] = prev_words[group_rows]
    common_prev = prev_words == common_prev[seeds]
    probes, uncommon_sources = np.flatnonzero(is_probe), sources[~common_prev[sources]]
    probe_queue_ids = (2 * seeds + (is_continuation & common_prev))[probes]
    queue_ids, sources = np.append(
        2 * seeds[sources], 2 * seeds[uncommon_sources] + 1
    ), np.append(sources, uncommon_sources)

    max_probe_ids = np.zeros(2 * len(rows), ids.dtype)
    np.maximum.at(max_probe_ids, probe_queue_ids, ids[probes])
    is_relevant = ids[sources] < max_probe_ids[queue_ids]
    queue_ids, sources = queue_ids[is_relevant], sources[is_relevant]
    order = np.lexsort((positions[sources], ids[sources], blocks[sources], queue_ids))
    queue_ids, sources = queue_ids[order], sources[order]
    run_starts = run_start_mask(queue_ids, blocks[sources])
    starts, stops = (
        np.searchsorted(queue_ids[run_starts], probe_queue_ids, side)
        for side in ("left", "right")
    )
    probes, lookup_blocks = np.repeat(probes, stops - starts), concat_ranges(
        starts, stops - starts
    )
    keys = (np.cumsum(run_starts) - 1) * len(rows) + ids[sources]
    lows = np.flatnonzero(run_starts)[lookup_blocks]
    highs = np.searchsorted(keys, lookup_blocks * len(rows) + ids[probes])
    return sources, *(values[lows < highs] for values in (probes, lows, highs))


def _generate_candidates(
    around: np.ndarray,
    queues: tuple[np.ndarray, ...],
    tolerance: EditTolerance,
    remaining: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield lookups paired, in search order, with the occurrences that share enough bigrams.

    An inverted bigram index is built for a few hundred occurrences at a time. A lookup stops as
    soon as the caller has decremented its ``remaining`` match count to 0.
    """
    sources, probes, lows, highs = queues
    probes, lookup_to_probe = np.unique(probes, return_inverse=True)
    probe_bigrams = np.zeros((len(probes), around.shape[1] - 1), np.int32)
    in_probes = np.zeros(_HASH_SLOTS * around.shape[1], bool)
    for low in range(0, len(probes), _STEP_ROWS):
        probe_bigrams[low : low + _STEP_ROWS] = bigrams = _encode_bigrams(
            around[probes[low : low + _STEP_ROWS]]
        )
        in_probes[bigrams] = True
    in_probes[0] = False
    bigram_ids = np.cumsum(in_probes, dtype=np.int32) * in_probes
    probe_bigrams = bigram_ids[probe_bigrams]
    index = np.zeros(
        (bigram_ids.max() + 1, _OCCURRENCES_PER_INDEX),
        np.min_scalar_type(around.shape[1]),
    )
    for low in range(0, len(sources), _OCCURRENCES_PER_INDEX):
        pending = np.flatnonzero(
            (lows < low + _OCCURRENCES_PER_INDEX) & (highs > low) & (remaining > 0)
        )
        if not len(pending):
            continue
        source_contexts = around[sources[low : low + _OCCURRENCES_PER_INDEX]]
        bigrams = bigram_ids.take(_encode_bigrams(source_contexts))
        offsets = np.arange(len(source_contexts), dtype=np.int16)
        flat_indices = (
            bigrams.astype(np.intp) * _OCCURRENCES_PER_INDEX + offsets[:, None]
        )
        index.ravel()[flat_indices] = 1
        index[0] = 0
        for start in range(0, len(pending), _STEP_ROWS):
            lookups = pending[start : start + _STEP_ROWS]
            overlap_counts = np.zeros(
                (len(lookups), _OCCURRENCES_PER_INDEX), index.dtype
            )
            for bigram in probe_bigrams[lookup_to_probe[lookups]].T:
                overlap_counts += index.take(bigram, axis=0)
            starts, stops = (
                (bounds[lookups, None] - low)
                .clip(0, len(source_contexts))
                .astype(np.int16)
                for bounds in (lows, highs)
            )
            is_candidate = (
                overlap_counts[:, : len(source_contexts)]
                >= tolerance.words - 1 - 2 * tolerance.edits
            )
            is_candidate &= (starts <= offsets) & (offsets < stops)
            if np.count_nonzero(is_candidate) > HOT_SEED_PAIRS:
                lookups, is_candidate = (
                    values[is_candidate.any(axis=1)]
                    for values in (lookups, is_candidate)
                )
                is_candidate &= _may_be_similar(
                    around[probes[lookup_to_probe[lookups]]], source_contexts, tolerance
                )
            lookup_offsets, source_offsets = np.divmod(
                np.flatnonzero(is_candidate), len(source_contexts)
            )
            yield lookups[lookup_offsets], sources[low + source_offsets]
        index.ravel()[flat_indices] = 0


def _rank_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each element within its run of equal keys."""
    positions = np.arange(len(keys))
    return positions - np.maximum.accumulate(positions * run_start_mask(keys))


def _match_probes(rows: pa.Table, tolerance: EditTolerance, count: int) -> pa.Table:
    """Match each probe to the first ``count`` similar earlier occurrences in each block."""
    ids, positions, prev_words, is_continuation = (
        rows[name].to_numpy() for name in ("doc_id", "position", "before", "follows")
    )
    contexts = np.frombuffer(b"".join(rows["around"].to_numpy()), np.uint16).reshape(
        len(rows), -1
    )
    _, probes, *_ = queues = _build_probe_queues(rows)
    # Search for one extra match to detect whether there are more than ``count``.
    remaining = np.full(len(probes), count + 1)
    matches = [np.zeros((2, 0), np.int64)]
    for lookups, sources in _generate_candidates(
        contexts, queues, tolerance, remaining
    ):
        # An occurrence with the same previous word was already checked at the previous seed.
        is_new = ~is_continuation[probes[lookups]] | (
            prev_words[probes[lookups]] != prev_words[sources]
        )
        lookups, sources = lookups[is_new], sources[is_new]
        ranks = _rank_within_runs(lookups)
        rank_limit = 2 * (count + 1)
        while len(lookups):
            selected = np.flatnonzero(ranks < rank_limit)
            similar = [
                chunk[
                    _alike(
                        contexts[probes[lookups[chunk]]],
                        contexts[sources[chunk]],
                        tolerance,
                    )
                ]
                for chunk in np.split(
                    selected, range(_STEP_ROWS, len(selected), _STEP_ROWS)
                )
            ]
            pairs = np.stack(
                [values[np.concatenate(similar)] for values in (lookups, sources)]
            )
            matches.append(
                pairs[:, _rank_within_runs(pairs[0]) < remaining[pairs[0]] - 1]
            )
            np.subtract.at(remaining, pairs[0], 1)
            is_pending = (ranks >= rank_limit) & (remaining[lookups] > 0)
            lookups, sources, ranks, rank_limit = (
                lookups[is_pending],
                sources[is_pending],
                ranks[is_pending],
                4 * rank_limit,
            )
    lookups, sources = np.concatenate(matches, axis=1)
    return pa.table(
        {
            "doc_id": ids[probes[lookups]],
            "position": positions[probes[lookups]],
            "source_doc_id": ids[sources],
            "source_position": positions[sources],
            "more": remaining[lookups] <= 0,
        }
    )


def filter_probed_occurrences(occurrences: DataFrame, probes: DataFrame) -> DataFrame:
    """Keep the occurrences whose seed appears in ``probes``."""
    seeds = broadcast_if_small(probes.select("seed").distinct(), _BROADCAST_BYTES)
    return skew_join(occurrences, seeds, ["seed"], "left_semi")


def find_first_partners(
    probes: DataFrame,
    occurrences: DataFrame,
    tolerance: EditTolerance,
    count: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each probe's first ``count`` likely matches per block; ``more`` flags further ones.

    To handle skew, a hot seed's occurrences are hash-partitioned into blocks, and each probe
    searches all of them. Blocks are grouped into tiles and probes are salted (``party``). A task
    matches one salt against one tile, so it stays small however frequent the seed is. When an
    occurrence matches a run of consecutive probes, only the first is paired with it.

    Context windows overlap, so they compress well in document order but take many times more space
    once partitioned by seed. Blocks are therefore processed in waves, and each wave's shuffle files
    are removed before the next begins.
    """
    salt_count_agg = F.ceil(F.count("*") / (TILE_BLOCKS * BLOCK_HOLDERS)).alias(
        "parties"
    )
    hot_seeds = broadcast_if_small(
        probes.groupBy("seed").agg(salt_count_agg).where("parties > 1")
    )
    n_tiles = F.ceil(F.col("blocks") / TILE_BLOCKS)
    n_salts = F.coalesce("parties", F.lit(1))
    position_hash = F.xxhash64("doc_id", "position")
    prev_position = F.lag("position").over(
        Window.partitionBy("doc_id").orderBy("position")
    )
    flagged_probes = probes.withColumn(
        "follows", prev_position.eqNullSafe(F.col("position") - 1)
    )
    occurrences = occurrences.join(hot_seeds, "seed", "left")
    sources = (
        occurrences.withColumns({"asks": F.lit(False), "follows": F.lit(False)})
        .withColumn("block", F.pmod(position_hash, F.col("blocks")))
        .withColumn("tile", F.col("block") % n_tiles)
        .withColumn("party", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    )
    n_occurrences, n_sources = occurrences.agg(F.count("*"), F.sum(n_salts)).first()
    n_rows = (n_sources or 0) + (probes.agg(F.sum(n_tiles)).first()[0] or 0)
    n_waves = n_rows // max(int(n_occurrences * _WAVE_SHARE), WAVE_ROWS) + 1
    n_buckets = n_rows // (n_waves * _BUCKET_ROWS) + 1
    with ScratchSpace(occurrences.sparkSession) as temp_scratch:
        match_input = (
            temp_scratch.store(flagged_probes, "visits")
            .join(hot_seeds, "seed", "left")
            .withColumns({"block": F.lit(0), "party": F.pmod(position_hash, n_salts)})
            .withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
            .unionByName(sources)
            .withColumn("stretch", F.xxhash64("around"))
            # From here on, each (seed, tile, salt) combination is treated as a separate seed.
            .withColumn("seed", F.xxhash64("seed", "tile", "party"))
            .withColumn("bucket", F.pmod("seed", F.lit(n_waves * n_buckets)))
            .drop("blocks", "parties", "tile", "party")
        )
        matches = [
            match_input.where(F.col("bucket") % n_waves == wave)
            .repartition(n_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda rows: _match_probes(rows, tolerance, count), _PARTNER_SCHEMA
            )
            for wave in range(n_waves)
        ]
        return reduce(
            DataFrame.union, [scratch.store(wave, "partners") for wave in matches]
        )


def filter_pending_probes(
    probes: DataFrame, matches: DataFrame, passages: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Keep probes not covered by the new passages, in documents that still have candidates."""
    start = F.col("position")
    end = F.col("position") + tolerance.seed_words
    is_covered = F.exists(
        "covers",
        lambda span: (span.first_word <= start)
        & (end <= span.first_word + span.n_words),
    )
    return (
        filter_by_doc_ids(probes, matches.where("more").select("doc_id"))
        .join(_collect_covered_ranges(passages), "doc_id", "left")
        .where(F.col("covers").isNull() | ~is_covered)
        .drop("covers")
    )
