"""Group near-duplicate documents with HyperMinHash.

1. Sketch every text and deduplicate identical shingle sets to one representative.
2. Split the registers into LSH bands. Representatives with a matching band share a bucket.
3. Compare each bucket's members with its most central member. This resolves a group of any size
   with about one comparison per member.
4. Resolve buckets that still span several groups exactly: small buckets by pairwise comparison,
   large ones by prefix filtering on their members' rarest shingles. Bucket size is never capped.

Each comparison first computes the corrected Jaccard estimate from the sketches. Unless that is far
below the threshold, the pair is then verified with the exact similarity of the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.llm import hyperminhash
from keeperbook.llm.texts import (
    Words,
    pack_text_input,
    distinct,
    map_text_batches,
    select_id_and_text,
    hash_ngrams,
)
from keeperbook.llm.workspace import ScratchSpace, stored
from keeperbook.operators.graphs import connected_components
from keeperbook.operators.joins import skew_join

# A pair is pruned only if its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 6

_SALTS = 32
_SKETCHES_PER_BATCH = 2_048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. A pair exactly at the threshold shares no band with probability
    ``miss_rate``. Buckets with more than ``crowded`` members use prefix filtering, which affects
    cost but not recall.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    crowded: int = 16


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    _, shingles = hash_ngrams(hashes, words.owners, width)
    ends = np.cumsum(np.maximum(words.counts - width + 1, 0))
    sets = [distinct(text_shingles) for text_shingles in np.split(shingles, ends[:-1])]
    starts = words.starts()
    for i in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        word_slice = slice(starts[i], starts[i] + words.counts[i])
        _, sets[i] = hash_ngrams(
            hashes[word_slice], words.owners[word_slice], words.counts[i]
        )
    return sets


def _sketch_texts(texts: pa.Array, width: int) -> dict[str, list]:
    sets = build_shingle_sets(texts, width)
    return {
        "size": [len(shingles) for shingles in sets],
        "fingerprint": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
        ],
        "registers": [sketch.tobytes() for sketch in hyperminhash.build_sketches(sets)],
        "shingles": [shingles.view(np.int64) for shingles in sets],
    }


def _sketch_documents(texts: DataFrame, width: int, extra: str) -> DataFrame:
    sketch_fn = partial(_sketch_texts, width=width)
    schema = f"size long, registers binary, {extra}"
    return map_text_batches(pack_text_input(texts, "doc_id"), sketch_fn, schema).select(
        "row.doc_id", "found.*"
    )


def sketches(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Sketch each row's shingle set as (``doc_id``, ``size``, ``registers``, ``fingerprint``)."""
    return _sketch_documents(
        select_id_and_text(documents), shingle_words, "fingerprint binary"
    )


def _decode_registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(
        -1, hyperminhash.BUCKETS
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SKETCHES_PER_BATCH):
            yield batch.slice(start, _SKETCHES_PER_BATCH)


def _emit_band_keys(
    batches: Iterator[pa.RecordBatch], bands: int, rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        band_keys = hyperminhash.compute_band_keys(
            _decode_registers(batch["registers"]), bands, rows
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), bands)
        yield pa.record_batch({"bucket": band_keys.ravel(), "doc_id": doc_ids})


def _find_shared_buckets(
    sketches_df: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return (bucket, doc_id, members) for representatives in buckets with at least two members."""
    bands, rows = hyperminhash.choose_lsh_params(config.percent / 100, config.miss_rate)
    representatives_df = sketches_df.groupBy("fingerprint", "registers").agg(
        F.min("doc_id").alias("doc_id")
    )
    with ScratchSpace(sketches_df.sparkSession) as local_scratch:
        bands_df = representatives_df.mapInArrow(
            partial(_emit_band_keys, bands=bands, rows=rows), "bucket long, doc_id long"
        )
        bands_df = local_scratch.store(bands_df, "bands")
        bucket_sizes_df = (
            bands_df.groupBy("bucket")
            .agg(F.count("*").alias("members"))
            .where("members > 1")
        )
        return scratch.store(
            skew_join(bands_df, bucket_sizes_df, ["bucket"]), "buckets"
        )


def _build_star_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre: the member with the most total band collisions."""
    centrality_df = buckets.groupBy("doc_id").agg(F.sum("members").alias("centrality"))
    centres_df = (
        buckets.join(centrality_df, "doc_id")
        .groupBy("bucket")
        .agg(F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("other"))
    )
    return skew_join(buckets, centres_df, ["bucket"]).selectExpr(
        "doc_id AS one", "other"
    )


def _filter_candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        left, right = batch["one_set"], batch["other_set"]
        estimate, used_registers = hyperminhash.estimate_jaccard(
            *(_decode_registers(side.field("registers")) for side in (left, right)),
            *(side.field("size").to_numpy() for side in (left, right)),
        )
        error_margin = (
            _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / used_registers)
            + 1 / used_registers
        )
        yield batch.select(["one", "other"]).filter(
            estimate >= threshold - error_margin
        )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the distinct (one, other) pairs whose exact Jaccard similarity meets the threshold."""

    def join_both_sides(rows: DataFrame, column: str) -> DataFrame:
        for side in ("one", "other"):
            side_df = sets.select("doc_id", F.struct("size", column)).toDF(
                side, f"{side}_set"
            )
            rows = skew_join(rows, side_df, [side])
        return rows

    candidates_df = join_both_sides(
        pairs.where("one != other").distinct(), "registers"
    ).mapInArrow(
        partial(_filter_candidate_pairs, threshold=percent / 100),
        "one long, other long",
    )
    overlap = F.size(F.array_intersect("one_set.shingles", "other_set.shingles")).cast(
        "long"
    )
    meets_threshold = overlap * (100 + percent) >= percent * (
        F.col("one_set.size") + F.col("other_set.size")
    )
    return (
        join_both_sides(candidates_df, "shingles")
        .where(meets_threshold)
        .select("one", "other")
    )


def _relabel_by_component(
    rows: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with its component id, leaving unmatched ids unchanged."""
    joined_df = skew_join(
        rows, components_df.toDF(column, "component"), [column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("component", column)).drop(
        "component"
    )


def _find_multi_group_buckets(members_df: DataFrame) -> DataFrame:
    """Return the members of buckets that span several groups.

    The ``outsider`` column flags members that are not in their bucket's largest group.
    """
    multi_group_df = (
        members_df.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("count", "group")).alias("largest"),
        )
        .where("groups > 1")
    )
    outside_largest_group = (F.col("group") != F.col("largest.group")).alias("outsider")
    return skew_join(members_df, multi_group_df, ["bucket"]).select(
        *members_df.columns, outside_largest_group
    )


def _build_cross_group_pairs(members_df: DataFrame) -> DataFrame:
    """Pair each ``outsider`` row with same-bucket members of other groups, filtered by set size."""
    salted_df = members_df.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS))
    )
    join_keys = ["bucket", "size", "salt"]
    size_bounds_df = salted_df.groupBy(join_keys).agg(
        F.max("largest_partner").alias("cell_partner")
    )
    probes_df = members_df.where("outsider").select(
        "bucket", F.struct("*").alias("seeker")
    )
    salted_probes_df = skew_join(probes_df, size_bounds_df, ["bucket"]).where(
        "size <= seeker.largest_partner AND seeker.size <= cell_partner"
    )
    return (
        skew_join(salted_probes_df, salted_df, join_keys)
        .where("seeker.size <= largest_partner AND seeker.group != group")
        .where("NOT outsider OR seeker.doc_id < doc_id")
        .selectExpr("doc_id AS one", "seeker.doc_id AS other")
    )


def _rebucket_by_rare_shingles(members_df: DataFrame, percent: int) -> DataFrame:
    """Rebucket the members of large buckets using positional prefix filtering.

    With shingles ordered from rare to common, a matching pair's first shared shingle must be
    followed by enough others to reach the threshold (Xiao et al., 2008). This bounds the set size
    of any candidate found through that shingle, and a text with too many unique shingles generates
    no candidates from its common ones.
    """
    shingles_df = members_df.select(
        "doc_id", "group", "size", F.explode("shingles").alias("bucket")
    )
    doc_frequency_df = (
        shingles_df.groupBy("bucket")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "bucket")
    return (
        skew_join(shingles_df, doc_frequency_df, ["bucket"])
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .where(f"100 * left >= {percent} * size")
        .withColumn(
            "largest_partner", F.expr(f"left * {100 + percent} div {percent} - size")
        )
        .drop("holders", "left")
    )


def _find_remaining_pairs(
    multi_group_df: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return candidate pairs covering every cross-group match within a multi-group bucket."""
    small_buckets_df = multi_group_df.where(F.col("members") <= config.crowded)
    probes_df = small_buckets_df.where("outsider").selectExpr(
        "bucket", "doc_id AS other", "group AS other_group"
    )
    pairs = (
        small_buckets_df.join(probes_df, "bucket")
        .where("group != other_group AND (NOT outsider OR other < doc_id)")
        .selectExpr("doc_id AS one", "other")
    )
    large_buckets_df = multi_group_df.where(F.col("members") > config.crowded).select(
        "doc_id", "group"
    )
    if large_buckets_df.isEmpty():
        return pairs
    rebucketed_df = _rebucket_by_rare_shingles(
        sets.join(large_buckets_df.distinct(), "doc_id"), config.percent
    )
    rebucketed_df = scratch.store(
        _find_multi_group_buckets(scratch.store(rebucketed_df, "prefixes")), "contested"
    )
    return pairs.union(_build_cross_group_pairs(rebucketed_df))


def _build_candidate_sets(
    documents: DataFrame, buckets: DataFrame, width: int
) -> DataFrame:
    """Compute the sketch and shingle set of every document that shares a bucket."""
    candidate_ids_df = buckets.select("doc_id").distinct().hint("shuffle_hash")
    texts = select_id_and_text(documents).join(candidate_ids_df, "doc_id", "left_semi")
    deduplicated_df = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    return _sketch_documents(deduplicated_df, width, "shingles array<long>")


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of matches. Texts are split
    on ASCII whitespace, with A-Z lowercased, and are never truncated. The threshold is inclusive.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing and
    get a null component. Rows with the same id are treated as one document; if their texts differ,
    the lexicographically greatest is used for exact comparison. Other columns are ignored, and
    empty input returns an empty result.
    """
    with ScratchSpace(documents.sparkSession) as scratch:

        def compute_components(edges_df: DataFrame) -> DataFrame:
            components_df = connected_components(
                scratch.store(edges_df, "links"), "one", "other"
            )
            return scratch.store(components_df, "groups")

        sketches_df = scratch.store(
            sketches(documents, config.shingle_words), "sketches"
        )
        is_matchable = F.col("doc_id").isNotNull() & (F.col("size") > 0)
        matchable_df = sketches_df.where(is_matchable)
        buckets = _find_shared_buckets(matchable_df, config, scratch)
        sets = scratch.store(
            _build_candidate_sets(documents, buckets, config.shingle_words), "sets"
        )

        star_components_df = compute_components(
            _confirmed(_build_star_pairs(buckets), sets, config.percent)
        )
        members_df = _relabel_by_component(
            buckets.withColumn("group", F.col("doc_id")), "group", star_components_df
        )
        multi_group_df = scratch.store(
            _find_multi_group_buckets(members_df), "contested"
        )
        pairs = _find_remaining_pairs(multi_group_df, sets, config, scratch)
        cross_group_edges_df = _confirmed(pairs, sets, config.percent)
        merged_components_df = compute_components(
            _relabel_by_component(
                _relabel_by_component(cross_group_edges_df, "one", star_components_df),
                "other",
                star_components_df,
            )
        )

        representatives_df = matchable_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("group")
        )
        labelled_df = skew_join(matchable_df, representatives_df, ["fingerprint"])
        labelled_df = _relabel_by_component(
            _relabel_by_component(labelled_df, "group", star_components_df),
            "group",
            merged_components_df,
        )
        unmatchable_df = sketches_df.where(~is_matchable).select(
            "doc_id", "size", "doc_id"
        )
        result_df = labelled_df.select("doc_id", "size", "group").union(unmatchable_df)
        return stored(
            result_df.toDF("doc_id", "n_shingles", "component_id"), "near-duplicates"
        )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id.

    All columns are preserved, and rows with a null id are always kept.
    """
    groups_df = find_near_duplicate_groups(documents, config)
    duplicate_ids_df = (
        groups_df.where("doc_id != component_id").select("doc_id").hint("shuffle_hash")
    )
    keyed_df = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated_df = (
        keyed_df.where("doc_id IS NOT NULL")
        .withColumn("copy", row_number)
        .where("copy = 1")
    )
    representatives_df = deduplicated_df.join(
        duplicate_ids_df, "doc_id", "left_anti"
    ).select("row.*")
    return representatives_df.union(documents.where("doc_id IS NULL"))
