"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A set's hashes are partitioned into 256 buckets by their first byte. Each bucket stores its minimum
hash in a 16-bit floating-point register: six bits for the leading zero count plus one, and the ten
bits after the leading one. An empty bucket is 0.
"""

import math
from collections.abc import Sequence

import numpy as np

from keeperbook.llm.texts import run_start_mask, splitmix64

BUCKETS = 256
MANTISSA_BITS = 10

# Number of hash bits used after the bucket index; a double can represent them exactly.
_VALUE_BITS = 53


def build_sketches(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one row of registers for each sorted array of 64-bit hashes."""
    hashes = np.concatenate(hash_sets)
    set_ids = np.repeat(
        np.arange(len(hash_sets)), [len(hash_set) for hash_set in hash_sets]
    )
    buckets = (hashes >> np.uint64(56)).astype(np.int64)
    is_min = run_start_mask(set_ids, buckets)
    values = hashes[is_min] << np.uint64(8) >> np.uint64(64 - _VALUE_BITS) | np.uint64(
        1
    )
    fraction, bit_length = np.frexp(values.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    leading_zeros = _VALUE_BITS - bit_length
    registers = np.zeros((len(hash_sets), BUCKETS), "<u2")
    registers[set_ids[is_min], buckets[is_min]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def _expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes."""
    left_rate = left_size[:, None] / BUCKETS
    right_rate = right_size[:, None] / BUCKETS
    rate_sum = np.maximum(left_rate + right_rate, 1e-12)
    low = 0.5 ** np.arange(1, _VALUE_BITS + 1)
    density = (
        left_rate
        * right_rate
        / rate_sum
        * (np.exp(-rate_sum * low) - np.exp(-rate_sum * 2 * low))
    )
    return BUCKETS * (density * low / (1 << MANTISSA_BITS)).sum(axis=1)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and used bucket count per sketch pair."""
    n_used = np.maximum(((left | right) != 0).sum(axis=1), 1)
    n_matches = ((left == right) & (left != 0)).sum(axis=1)
    return (n_matches - _expected_collisions(left_size, right_size)) / n_used, n_used


def choose_lsh_params(threshold: float, max_miss_rate: float) -> tuple[int, int]:
    """Return the most selective (bands, rows) that meet the false negative limit at ``threshold``."""
    for rows in range(BUCKETS, 0, -1):
        miss_prob = 1 - threshold**rows
        if miss_prob ** (BUCKETS // rows) <= max_miss_rate:
            return (
                math.ceil(math.log(max_miss_rate) / math.log(miss_prob))
                if miss_prob
                else 1
            ), rows
    return BUCKETS, 1


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag each register with its bucket index and fill empty buckets from non-empty ones.

    All sets use the same probe sequence (Shrivastava, 2017), so the probability that two sets match
    in a bucket still equals their Jaccard similarity, even for small sets.
    """
    tagged = np.where(registers != 0, np.arange(BUCKETS) << 16 | registers, 0)
    probe_order = np.argsort(
        splitmix64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
    )
    densified = tagged.copy()
    set_ids, buckets = np.nonzero(tagged == 0)
    for probe in probe_order:
        densified[set_ids, buckets] = fill_values = tagged[set_ids, probe[buckets]]
        set_ids = set_ids[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified


def compute_band_keys(registers: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Compute a 64-bit key for each LSH band of each sketch."""
    position_tagged = _densify(registers)[:, : bands * rows] + (
        np.arange(bands * rows) << 24
    )
    return (
        splitmix64(position_tagged).reshape(-1, bands, rows).sum(axis=2).view(np.int64)
    )
