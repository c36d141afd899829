"""Arrow batch utilities for text: size-bounded slicing, tokenization and n-gram hashing."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum bytes of text a task processes at a time. A larger text gets its own slice.
SLICE_BYTES = 2 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid column name collisions."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges that total at most ``max_size`` or hold one oversized item."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            int(np.searchsorted(end_offsets, max_offset, side="right")), start + 1
        )
        yield start, stop
        start = stop


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices whose ``text`` size is bounded by ``SLICE_BYTES``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, stop in chunk_by_size(sizes + 1, SLICE_BYTES):
            yield batch.slice(start, stop - start)


def map_text_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.Array], dict],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``batch_fn`` to size-bounded batches of complete texts, without a shuffle.

    ``rows`` must contain the text column and a ``row`` struct of passthrough columns. ``batch_fn``
    returns one sequence per field of ``schema``; these are packed into the ``found`` struct.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            values = batch_fn(batch["text"])
            columns = [pa.array(values[field.name], field.type) for field in fields]
            result = pa.StructArray.from_arrays(columns, fields=fields)
            yield pa.record_batch({"row": batch["row"], "found": result})

    output_schema = StructType([rows.schema["row"]]).add("found", result_schema)
    return rows.select("row", sanitize_text(column).alias("text")).mapInArrow(
        process_batches, output_schema
    )


def pack_text_input(
    rows: DataFrame, *passthrough_cols: str, column: str = "text"
) -> DataFrame:
    """Select a ``row`` struct of ``passthrough_cols`` and the text for ``map_text_batches``."""
    return rows.select(F.struct(*passthrough_cols).alias("row"), column)


class Words(NamedTuple):
    """The words of a batch of texts, in order, dictionary-encoded with a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Encode one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_indices = np.repeat(
            np.arange(len(word_lists)), word_lists.value_lengths().to_numpy()
        )
        non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_indices = text_indices[non_empty]
        counts = np.bincount(text_indices, minlength=len(word_lists))
        return cls(encoded.dictionary, codes[non_empty], text_indices, counts)

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    def starts(self) -> np.ndarray:
        """Return the offset of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def total(self, vocab_values) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over each text's words."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(np.asarray(vocab_values)[self.codes])]
        )
        return prefix_sums[self.starts() + self.counts] - prefix_sums[self.starts()]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each bit depends on all input bits."""
    values = values.astype(np.uint64) + _ODD_MULTIPLIER
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of each ``width``-word n-gram within a single text."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = combined * _ODD_MULTIPLIER + hashes[shift : shift + count]
    starts = np.flatnonzero(
        text_indices[:count] == text_indices[width - 1 : width - 1 + count]
    )
    return starts, splitmix64(combined[starts])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position of each run of equal keys."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing ASCII punctuation."""
    return pc.utf8_lower(
        pc.ascii_trim(vocabulary, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
    )


def document_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words after ``normalize_words`` and how many texts contain each."""
    words = Words.of(texts)
    normalized = normalize_words(words.vocabulary).dictionary_encode()
    codes = normalized.indices.to_numpy().astype(np.int64)[words.codes]
    deduped_codes = distinct(codes * len(texts) + words.owners) // max(len(texts), 1)
    return normalized.dictionary, np.bincount(
        deduped_codes, minlength=len(normalized.dictionary)
    )
