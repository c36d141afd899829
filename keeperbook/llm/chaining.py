"""Chain and extend seed matches between two texts into aligned passages.

A match ``(i, j, n)`` means that the ``n`` words starting at position ``i`` of a text equal those
starting at position ``j`` of its source.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

Match = tuple[int, int, int]

# Word offsets (text, source) to try when resynchronizing after an edit, lowest cost first.
_RESYNC_WORDS = 5
_RESYNC_OFFSETS = sorted(
    product(range(_RESYNC_WORDS), repeat=2), key=lambda skips: (max(skips), -min(skips))
)[1:]

# A passage ends when the gap between two matching blocks exceeds either limit.
_MAX_GAP_WORDS = 40
_MAX_GAP_EDITS = 12

# Number of words per slice comparison, and number of matches extended per vectorized batch.
_STRIDE = 16
_STEP_MATCHES = 256


class PrefixMaximum:
    """A Fenwick tree for prefix-maximum queries over (score, index) pairs."""

    def __init__(self, size: int) -> None:
        self._best = [(-math.inf, -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Update the tree with an entry at a 1-based position."""
        while position < len(self._best) and self._best[position] < entry:
            self._best[position] = entry
            position += position & -position

    def best_through(self, position: int) -> tuple[float, int]:
        """Return the maximum entry at or before ``position``."""
        best = self._best[0]
        while position:
            best = max(best, self._best[position])
            position -= position & -position
        return best


def merge_seeds(seeds: Sequence[tuple[int, int]], width: int) -> list[Match]:
    """Merge consecutive seeds that overlap or touch on the same diagonal.

    Each seed (i, j) spans ``width`` words. Seeds must be sorted by i.
    """
    matches: list[Match] = []
    for i, j in seeds:
        if matches and i - matches[-1][0] == j - matches[-1][1] <= matches[-1][2]:
            start_i, start_j, _ = matches.pop()
            matches.append((start_i, start_j, i + width - start_i))
        else:
            matches.append((i, j, width))
    return matches


def score_chains(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match, and its predecessor's index (-1 if none).

    A chain advances in both texts. Its score is the number of matched words minus ``gap_cost`` for
    each word skipped in either text. The gap cost separates into one term per endpoint, so a sweep
    over the text finds the best predecessor in a tree over source positions, in O(n log n) overall.
    """
    boundaries = sorted({boundary for _, j, n in matches for boundary in (j, j + n)})
    ranks = {boundary: rank for rank, boundary in enumerate(boundaries, 1)}
    prefix_max = PrefixMaximum(len(boundaries))
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    events = [(i, True, index) for index, (i, _, _) in enumerate(matches)]
    events += [(i + n, False, index) for index, (i, _, n) in enumerate(matches)]
    for _, is_start, index in sorted(events):
        i, j, n = matches[index]
        if is_start:
            best_score, predecessor = prefix_max.best_through(ranks[j])
            gain = best_score - gap_cost * (i + j)
            scores[index], predecessors[index] = (
                (n + gain, predecessor) if gain > 0 else (n, -1)
            )
        else:
            prefix_max.offer(
                ranks[j + n], (scores[index] + gap_cost * (i + j + 2 * n), index)
            )
    return scores, predecessors


def chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Partition the matches into disjoint chains, yielding the highest-scoring chain first."""
    scores, predecessors = score_chains(matches, gap_cost)
    visited = {-1}
    for index in sorted(range(len(matches)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Return the Levenshtein distance between two sequences."""
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, right_item in enumerate(right, 1):
            substitution_cost = diagonal + (left_item != right_item)
            diagonal, row[j] = row[j], min(
                substitution_cost, row[j] + 1, row[j - 1] + 1
            )
    return row[-1]


def _common_prefix_length(words: Sequence, source: Sequence, i: int, j: int) -> int:
    n = 0
    max_length = min(len(words) - i, len(source) - j)
    if max_length <= 0 or words[i] != source[j]:
        return 0
    while (end := n + _STRIDE) <= max_length and words[i + n : i + end] == source[
        j + n : j + end
    ]:
        n = end
    while n < max_length and words[i + n] == source[j + n]:
        n += 1
    return n


def extend_seeds(
    words: Sequence, source: Sequence, seeds: Sequence[Sequence[int]]
) -> list[Match]:
    """Extend each seed (i, j) forward to its longest exact match, dropping seeds with no match."""
    return [
        (i, j, n) for i, j in seeds if (n := _common_prefix_length(words, source, i, j))
    ]


def _iter_matching_blocks(
    words: Sequence, source: Sequence, i: int, j: int
) -> Iterator[Match]:
    """Yield matching blocks from (i, j) onward, resynchronizing after small edits.

    A block that follows an edit must be at least two words longer than the skipped gap.
    """
    n = _common_prefix_length(words, source, i, j)
    while True:
        if n:
            yield i, j, n
        i, j = i + n, j + n
        if set(words[i : i + _RESYNC_WORDS]).isdisjoint(source[j : j + _RESYNC_WORDS]):
            return
        for skip_i, skip_j in _RESYNC_OFFSETS:
            n = _common_prefix_length(words, source, i + skip_i, j + skip_j)
            if n > max(skip_i, skip_j) + 1:
                i, j = i + skip_i, j + skip_j
                break
        else:
            return


def _find_matching_blocks(
    words: Sequence, source: Sequence, chain: Sequence[Match]
) -> list[Match]:
    blocks: list[Match] = []
    end_i = end_j = 0
    for i, j, n in chain:
        overlap = max(end_i - i, end_j - j, 0)
        if overlap < n:
            i, j = i + overlap, j + overlap
            backward_blocks = _iter_matching_blocks(
                words[end_i:i][::-1], source[end_j:j][::-1], 0, 0
            )
            blocks += [
                (i - di - size, j - dj - size, size) for di, dj, size in backward_blocks
            ][::-1]
            blocks += _iter_matching_blocks(words, source, i, j)
            if blocks:
                end_i = blocks[-1][0] + blocks[-1][2]
                end_j = blocks[-1][1] + blocks[-1][2]
    return blocks


def align(
    words: Sequence, source: Sequence, chain: Sequence[Match], min_identity: float
) -> list[tuple[int, int, int]]:
    """Return (start, end, edits) for each passage of ``words`` aligned to the source by a chain.

    The chain is extended at both ends and its gaps are aligned word by word. Each passage starts
    and ends with matching words and has a sequence identity of at least ``min_identity``.
    """
    passages: list[tuple[int, int, int]] = []
    source_end = 0
    for i, j, n in _find_matching_blocks(words, source, chain):
        passage = (i, i + n, 0)
        if passages and max(i - passages[-1][1], j - source_end) <= _MAX_GAP_WORDS:
            start, end, edits = passages[-1]
            gap_edits = edit_distance(words[end:i], source[source_end:j])
            length = i + n - start
            if (
                gap_edits <= _MAX_GAP_EDITS
                and length - edits - gap_edits >= min_identity * length
            ):
                passages.pop()
                passage = (start, i + n, edits + gap_edits)
        passages.append(passage)
        source_end = j + n
    return passages


def max_allowed_edits(
    length: int | np.ndarray, min_identity: float
) -> int | np.ndarray:
    """Return the maximum number of edits allowed in a passage of ``length`` words."""
    edits = length * (1 - min_identity) + 1e-9
    return edits.astype(np.int32) if isinstance(edits, np.ndarray) else int(edits)


def _compute_extensions(
    words: np.ndarray, source: np.ndarray, max_edits: int
) -> np.ndarray:
    """For each edit budget, return the length of the longest aligned prefix that ends in a match.

    Each column holds one text, padded with -1. For each number of edits, only the furthest-reaching
    point on each diagonal is kept (Ukkonen, 1985).
    """
    text_lengths, source_lengths = (
        (text >= 0).sum(axis=0, dtype=np.int32) for text in (words, source)
    )
    diagonals = np.arange(-max_edits, max_edits + 1, dtype=np.int32)[:, None]
    limits = np.minimum(text_lengths, source_lengths - diagonals)
    source = np.pad(
        np.where(source < 0, -2, source), [(max_edits, 0), (0, 0)], constant_values=-2
    )
    # ``run_lengths[i + 1]`` counts the consecutive matching words from word i along each diagonal.
    run_lengths = np.zeros(
        (len(words) + 2, *limits.shape), np.min_scalar_type(len(words))
    )
    for i in reversed(range(len(words))):
        np.multiply(
            run_lengths[i + 2] + 1,
            source[i : i + len(diagonals)] == words[i],
            out=run_lengths[i + 1],
        )
    cells = np.arange(limits.size).reshape(limits.shape)
    wavefront = np.full(
        (len(diagonals) + 2, len(text_lengths)), -len(diagonals) - 2, np.int32
    )
    best_lengths = np.zeros((max_edits + 1, len(text_lengths)), np.int32)
    best_lengths[0] = wavefront[max_edits + 1] = run_lengths[1, max_edits]
    for edits in range(1, max_edits + 1):
        band = slice(max_edits - edits, max_edits + edits + 1)
        lower, current, upper = (wavefront[offset:][band] for offset in range(3))
        i = np.minimum(np.maximum(lower, np.maximum(current, upper) + 1), limits[band])
        i += run_lengths.take(np.maximum(i + 1, 0) * np.intp(cells.size) + cells[band])
        ends_in_match = (
            run_lengths.take(np.maximum(i, 0) * np.intp(cells.size) + cells[band]) > 0
        )
        current[:], best_lengths[edits] = i, (i * ends_in_match).max(axis=0)
    return np.maximum.accumulate(best_lengths)


def align_around_matches(
    word_ids: np.ndarray,
    matches: np.ndarray,
    bounds: np.ndarray,
    min_words: int,
    min_identity: float,
) -> Iterator[tuple[int, int, int] | None]:
    """Yield (start, end, edits) for a passage around each match, or None if none qualifies.

    ``word_ids`` holds the encoded words of many texts. Each row of ``bounds`` gives the start and
    end offsets of a match's text, then those of its source. Edits may be distributed anywhere in
    the passage. If several passages qualify, the one that maximizes matching words minus edits is
    selected.
    """
    max_extension = 2 * min_words
    max_edits = max_allowed_edits(max_extension, min_identity)
    edits = np.add.outer(*[np.arange(max_edits + 1, dtype=np.int32)] * 2).reshape(-1, 1)

    def extract_windows(
        start: np.ndarray, stop: np.ndarray, step: int, limit: int
    ) -> np.ndarray:
        offsets = np.arange(limit + 1)[:, None]
        return np.where(
            offsets < (stop - start) * step,
            word_ids.take(start + step * offsets, mode="clip"),
            -1,
        )

    for batch_start in range(0, len(matches), _STEP_MATCHES):
        i, j, n = matches[batch_start : batch_start + _STEP_MATCHES].T
        text_start, text_end, source_start, source_end = bounds[
            batch_start : batch_start + _STEP_MATCHES
        ].T
        sides = (text_start, i, text_end, max_extension), (
            source_start,
            j,
            source_end,
            max_extension + max_edits,
        )
        # Each window includes the match's boundary word, since that word may align further out.
        left_windows = (
            extract_windows(start + pos, start - 1, -1, limit)
            for start, pos, _, limit in sides
        )
        right_windows = (
            extract_windows(start + pos + n - 1, stop, 1, limit)
            for start, pos, stop, limit in sides
        )
        left_lengths = _compute_extensions(*left_windows, max_edits)
        right_lengths = _compute_extensions(*right_windows, max_edits)
        lengths = (
            left_lengths[:, None] + (right_lengths + n.astype(np.int32) - 2)
        ).reshape(len(edits), -1)
        is_valid = (lengths >= min_words) & (
            edits <= max_allowed_edits(lengths, min_identity)
        )
        best = np.where(is_valid, lengths - 2 * edits, np.iinfo(np.int32).min).argmax(
            axis=0
        )
        match_indices = np.arange(len(best))
        starts = i + 1 - left_lengths[best // len(right_lengths), match_indices]
        passages = np.stack(
            [starts, starts + lengths[best, match_indices], edits[best, 0]], axis=1
        )
        for passage, exists in zip(passages.tolist(), is_valid[best, match_indices]):
            yield tuple(passage) if exists else None
