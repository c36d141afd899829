"""A BM25 inverted index that uses block-max WAND to find every entry above a score threshold.

Follows Ding and Suel (2011), with blocks aligned on entry IDs so that a whole block can be pruned
for a query before any cursor is opened (Dimopoulos et al., 2013). WAND steps are vectorized across
all queries in a batch.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from keeperbook.llm.texts import chunk_by_size, concat_ranges, run_start_mask

BLOCK_ENTRIES = 8

_CELLS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _segmented_cumsum(values: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
    """Return a cumulative sum that restarts wherever ``start_mask`` is true."""
    running_total = np.cumsum(values)
    return (
        running_total - (running_total - values)[start_mask][np.cumsum(start_mask) - 1]
    )


class Bm25Index:
    """An index of entries (non-empty arrays of term IDs), queried with sets of terms.

    Each BM25 score is normalized by the entry's score against itself, so a single ``threshold``
    works for both long and short entries.
    """

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        threshold: float,
        k1: float = 1.2,
        b: float = 0.75,
    ) -> None:
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._blocks = -(-len(entries) // BLOCK_ENTRIES)
        self._stride = self._blocks * BLOCK_ENTRIES
        lengths = np.array([len(entry) for entry in entries])
        entry_ids = np.repeat(np.arange(len(entries)), lengths)
        posting_keys = (
            np.concatenate(entries).astype(np.int64) * self._stride + entry_ids
        )

        self._postings, term_freq = np.unique(posting_keys, return_counts=True)
        terms, entry_ids = np.divmod(self._postings, self._stride)
        doc_freq = np.bincount(terms)[terms]
        idf = np.log1p((len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = k1 * (1 - b + b * lengths[entry_ids] / lengths.mean())
        weights = idf * term_freq * (k1 + 1) / (term_freq + length_norm)
        self._weights = weights / np.bincount(entry_ids, weights)[entry_ids]
        self._block_keys, block_starts, self._block_max = self._block_maxima(
            slice(None)
        )
        self._block_bounds = np.append(block_starts, len(self._postings))

        # For pruning, assume every query matches each entry's most common terms, whose combined
        # weight stays below half the threshold. Only the remaining terms can make a block a
        # candidate, so stop words add no work for pruned blocks.
        order = np.lexsort((-doc_freq, entry_ids))
        is_common = np.empty(len(order), bool)
        cumulative_weights = _segmented_cumsum(
            self._weights[order], run_start_mask(entry_ids[order])
        )
        is_common[order] = (cumulative_weights < threshold / 2) & (
            doc_freq[order] > BLOCK_ENTRIES
        )
        common_weights = np.bincount(entry_ids, self._weights * is_common, self._stride)
        self._granted = common_weights.reshape(self._blocks, BLOCK_ENTRIES).max(axis=1)
        self._telling_keys, _, self._telling_max = self._block_maxima(~is_common)
        first_keys = np.arange(terms.max() + 3) * self._blocks
        self._telling_bounds = np.searchsorted(self._telling_keys, first_keys)

    def _block_maxima(self, selection) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group the selected postings by (term, block); return keys, offsets and max weights."""
        keys = self._postings[selection] // BLOCK_ENTRIES
        starts = np.flatnonzero(run_start_mask(keys))
        return (
            keys[starts],
            starts,
            np.maximum.reduceat(self._weights[selection], starts),
        )

    def search(self, query_sizes: np.ndarray, terms: np.ndarray) -> Hits:
        """Return (query, entry, score) arrays for all hits.

        ``terms`` holds the concatenated queries; query q has ``query_sizes[q]`` distinct terms.
        """
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        offsets = np.cumsum(query_sizes) - query_sizes
        for query_ids, block_ids in self._live_blocks(query_sizes, terms):
            for start, end in chunk_by_size(query_sizes[query_ids], _CELLS_PER_BATCH):
                batch = query_ids[start:end]
                lanes = np.repeat(np.arange(end - start), query_sizes[batch])
                keys = (
                    terms[concat_ranges(offsets[batch], query_sizes[batch])]
                    * self._blocks
                    + block_ids[start + lanes]
                )
                hits += [
                    (batch[lane], *rest) for lane, *rest in self._wand(lanes, keys)
                ]
        return tuple(np.concatenate(column) for column in zip(*hits))

    def _live_blocks(
        self, query_sizes: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query IDs, block IDs) whose score upper bounds reach the threshold."""
        clipped_terms = np.minimum(terms, len(self._telling_bounds) - 2)
        key_offsets = self._telling_bounds[clipped_terms]
        block_counts = np.diff(self._telling_bounds)[clipped_terms]
        query_ids = np.repeat(np.arange(len(query_sizes)), query_sizes)
        query_bounds = np.append(0, np.cumsum(query_sizes))
        query_costs = (
            np.bincount(query_ids, block_counts, len(query_sizes)).astype(np.int64)
            + self._blocks
        )
        for start, end in chunk_by_size(query_costs, _CELLS_PER_BATCH):
            batch = slice(query_bounds[start], query_bounds[end])
            key_indices = concat_ranges(key_offsets[batch], block_counts[batch])
            rows = np.repeat(query_ids[batch] - start, block_counts[batch])
            cells = rows * self._blocks + self._telling_keys[key_indices] % self._blocks
            block_max_sums = np.bincount(
                cells, self._telling_max[key_indices], (end - start) * self._blocks
            )
            rows, block_ids = np.nonzero(
                block_max_sums.reshape(-1, self._blocks) + self._granted
                >= self._threshold
            )
            yield rows + start, block_ids

    def _wand(self, lanes: np.ndarray, keys: np.ndarray) -> Iterator[Hits]:
        """Run vectorized WAND with one lane per (query, block) pair and one cursor per key."""
        num_lanes = lanes[-1] + 1
        key_indices = np.minimum(
            np.searchsorted(self._block_keys, keys), len(self._block_keys) - 1
        )
        is_present = self._block_keys[key_indices] == keys
        lanes, key_indices = lanes[is_present], key_indices[is_present]
        cursors = self._block_bounds[key_indices]
        while len(lanes):
            entry_ids = self._postings[cursors] % self._stride
            order = np.argsort(lanes * BLOCK_ENTRIES + entry_ids % BLOCK_ENTRIES)
            lanes, key_indices, cursors, entry_ids = (
                a[order] for a in (lanes, key_indices, cursors, entry_ids)
            )

            # Entries before the pivot cannot reach the threshold, even at their score upper bound.
            lane_starts = run_start_mask(lanes)
            meets_threshold = (
                _segmented_cumsum(self._block_max[key_indices], lane_starts)
                >= self._threshold
            )
            is_pivot = meets_threshold & run_start_mask(lanes, meets_threshold)
            pivots = np.full(num_lanes, -1)
            min_entry_ids = np.full(num_lanes, -1)
            pivots[lanes[is_pivot]] = entry_ids[is_pivot]
            min_entry_ids[lanes[lane_starts]] = entry_ids[lane_starts]

            should_score = (entry_ids == pivots[lanes]) & (
                entry_ids == min_entry_ids[lanes]
            )
            scores = np.bincount(
                lanes[should_score], self._weights[cursors[should_score]], num_lanes
            )
            hit_lanes = np.flatnonzero(scores >= self._threshold)
            yield hit_lanes, pivots[hit_lanes], scores[hit_lanes]

            before_pivot = entry_ids < pivots[lanes]
            targets = (
                self._postings[cursors[before_pivot]]
                + (pivots[lanes] - entry_ids)[before_pivot]
            )
            cursors[before_pivot] = np.searchsorted(self._postings, targets)
            cursors[should_score] += 1
            is_active = (pivots[lanes] >= 0) & (
                cursors < self._block_bounds[key_indices + 1]
            )
            lanes, key_indices, cursors = (
                lanes[is_active],
                key_indices[is_active],
                cursors[is_active],
            )
