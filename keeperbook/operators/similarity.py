"""An exact set-similarity self-join that avoids enumerating all pairs of sets sharing an item.

Two similar sets share many items. If the items are hashed into fewer bins than that, some bin gets
two shared items (the pigeonhole principle). Each set therefore emits as signatures the pairs of its
items that fall into the same bin, a few per item, and only sets with a matching signature are
compared. Sharing one item is common; sharing two given items by chance is not. To limit skew from
hot items, each set also excludes as many of its most frequent items as it can without losing
matches. Signatures are shuffled as one array per item and are only exploded after the shuffle.

Hot signatures, which many sets still emit, are never used as join keys. Those sets are matched on
their rarest items by prefix filtering instead, and on a hot item only if the remaining items could
reach the overlap required for two sets of their sizes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keeperbook.operators.joins import broadcast_if_small, skew_join
from keeperbook.operators.keys import KeyHasher
from keeperbook.session import materialize

# Number of hash buckets used to break ties between items of equal frequency.
_TIE_GRADES = 64

# A signature emitted by more sets than this is hot. Affects the join strategy, not the result.
HOT_SIGNATURE_THRESHOLD = 32

_NUM_SALTS = 32

# Target number of exploded signatures per task.
_SIGNATURES_PER_TASK = 500_000

# Sets are compared in chunks of about 2 ** _PART_BITS items.
_PART_BITS = 9


@dataclass(frozen=True)
class SimilarityThresholds:
    """Minimum overlap (``min_shared``) and Jaccard similarity (``min_similarity``) for a match."""

    min_shared: int = 3
    min_similarity: float = 0.5

    def __post_init__(self) -> None:
        if self.min_shared < 3 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"Needs at least 3 shared items and a similarity in (0, 1]: {self}"
            )

    def least_shared(self, size: Column) -> Column:
        """Return the minimum overlap for a set of this size, also the minimum size of a match."""
        return F.greatest(
            F.lit(self.min_shared), F.ceil(size * self.min_similarity - 1e-6)
        )

    def spare(self, size: Column) -> Column:
        """Return a third of the minimum overlap: a third may be excluded and a third unpaired."""
        return F.floor(self.least_shared(size) / 3)

    def bin_bits(self, size: Column) -> Column:
        """Return log2 of the number of bins for pairs whose smaller set has this size."""
        return F.length(F.bin(self.spare(size))) - 1


def _filter_shared_items(
    memberships: DataFrame, likeness: SimilarityThresholds
) -> DataFrame:
    """Keep items that occur in multiple sets, for owners with enough of them to have a match.

    Rows include the owner's full set ``size``; ``is_withheld`` flags items excluded from signatures.
    """
    item_counts = memberships.groupBy("item").count().where(F.col("count") > 1)
    frequency_score = F.col("count") * _TIE_GRADES + F.pmod(
        F.hash("item"), F.lit(_TIE_GRADES)
    )
    scored_items = materialize(
        skew_join(memberships, item_counts, ["item"], "left").select(
            "owner", "item", frequency_score.alias("commonness")
        )
    )
    owner_window = Window.partitionBy("owner")
    frequency_window = owner_window.orderBy(F.desc_nulls_last("commonness"))
    size = F.col("size")
    eligible_owners = (
        scored_items.groupBy("owner", "commonness")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(owner_window),
                "rank": F.sum("count").over(frequency_window),
            }
        )
        .where(F.col("commonness").isNotNull())
        .groupBy("owner", "size")
        .agg(
            F.sum("count").alias("shareable"),
            F.max(
                F.when(F.col("rank") > likeness.spare(size), F.col("commonness"))
            ).alias("limit"),
        )
        .where(F.col("shareable") >= likeness.least_shared(size))
    )
    shared_items = scored_items.where(F.col("commonness").isNotNull())
    shared_items = skew_join(
        shared_items, broadcast_if_small(eligible_owners), ["owner"]
    )
    is_withheld = F.col("commonness") > F.col("limit")
    return shared_items.select(
        "owner", "size", "item", "commonness", is_withheld.alias("is_withheld")
    )


def _build_signatures(items: DataFrame, likeness: SimilarityThresholds) -> DataFrame:
    """Build the item pairs that share a bin, for each bin count a matching set could require.

    The bin count grows with the set size, so each bin holds a few dozen items at most. Each row pairs
    the item ``one`` with the more frequent ``others`` in its bin and has that item's ``commonness``.
    """
    size, binned = F.col("size"), F.col("binned")
    bits_range = F.sequence(
        likeness.bin_bits(likeness.least_shared(size)), likeness.bin_bits(size)
    )
    paired_items = F.slice("binned.item", 1, F.col("index")).alias("others")
    return (
        items.where(~F.col("is_withheld"))
        .withColumn("bits", F.explode(bits_range))
        .groupBy(
            "owner", "size", "bits", F.expr("pmod(xxhash64(item), shiftleft(1L, bits))")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("commonness", "item")), False).alias(
                "binned"
            )
        )
        .select(
            "owner", "size", "bits", binned, F.posexplode(binned).alias("index", "own")
        )
        .where("index > 0")
        .select(
            "owner",
            "size",
            "bits",
            "own.commonness",
            F.col("own.item").alias("one"),
            paired_items,
        )
    )


def _signature_candidates(
    signatures: DataFrame, likeness: SimilarityThresholds, num_tasks: int
) -> DataFrame:
    """Return the (``small``, ``large``) set pairs with enough matching signatures to be similar.

    The input must have no hot signatures, which bounds the collected owner lists. ``num_tasks`` is
    explicit because adaptive execution would size the partitions before the arrays are exploded.
    """
    inverted_index = (
        signatures.repartition(num_tasks, "one", "salt")
        .withColumn("other", F.explode("others"))
        .groupBy("one", "salt", "other", "bits")
        .agg(F.collect_list(F.struct("owner", "size")).alias("holders"))
        .where(F.size("holders") > 1)
    )
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    min_overlap = likeness.least_shared(large_size)
    # Of the shared items that neither set excludes, all but one per bin yield a matching signature.
    min_signatures = (
        min_overlap - likeness.spare(large_size) - F.expr("shiftleft(1L, bits)")
    )
    return (
        inverted_index.selectExpr(
            "bits", "holders", "inline(holders) AS (small, small_size)"
        )
        .selectExpr(
            "bits", "small", "small_size", "inline(holders) AS (large, large_size)"
        )
        .where(
            (F.col("bits") == likeness.bin_bits(small_size))
            & (F.struct(small_size, "small") < F.struct(large_size, "large"))
            & (small_size >= min_overlap)
        )
        .groupBy("small", "large", "small_size", "large_size", "bits")
        .count()
        .where(F.col("count") >= min_signatures)
        .drop("count", "bits")
    )


def _prefix_filter_candidates(
    items: DataFrame, likeness: SimilarityThresholds
) -> DataFrame:
    """Find candidate pairs by positional prefix filtering (Xiao et al., 2008) in frequency order.

    Two sets can only overlap in the items remaining (``left``) from their rarest shared item onward,
    which bounds the size of a set matched on that item. Sets are therefore joined by item and size.
    """
    size, remaining = F.col("size"), F.col("left")
    running_count = F.sum("count").over(
        Window.partitionBy("owner").orderBy(F.desc("commonness"))
    )
    suffix_sizes = (
        items.groupBy("owner", "commonness").count().withColumn("left", running_count)
    )
    max_match_size = F.floor(
        remaining * (1 + 1 / likeness.min_similarity) - size + 1e-6
    )
    prefixes = materialize(
        skew_join(items, suffix_sizes, ["owner", "commonness"])
        .where(remaining >= likeness.least_shared(size))
        .select("item", "owner", "size", max_match_size.alias("largest"))
    )
    small = prefixes.where("largest >= size").toDF(
        "item", "small", "small_size", "small_largest"
    )
    small = small.withColumn("salt", F.pmod(F.xxhash64("small"), F.lit(_NUM_SALTS)))
    large = prefixes.toDF("item", "large", "large_size", "large_largest")
    bucket_keys = ["item", "small_size", "salt"]
    buckets = small.groupBy(bucket_keys).agg(
        F.max("small_largest").alias("cell_largest")
    )
    probes = skew_join(large, buckets, ["item"]).where(
        "small_size <= least(large_size, large_largest) AND large_size <= cell_largest"
    )
    return (
        skew_join(probes, small, bucket_keys)
        .where(
            "large_size <= small_largest AND (small_size < large_size OR small < large)"
        )
        .select("small", "large", "small_size", "large_size")
    )


def _generate_candidate_pairs(
    items: DataFrame, likeness: SimilarityThresholds, hot_threshold: int
) -> DataFrame:
    """Return distinct candidate pairs, a superset of all similar pairs.

    A similar pair either shares no hot signature, or both of its sets go through prefix filtering.
    A signature is no more frequent than its rarer item, so only those of two frequent items are
    counted. These are exploded and salted to spread a frequent item's owners across tasks.
    """
    signatures = materialize(_build_signatures(items, likeness))
    num_signatures = signatures.agg(F.sum(F.size("others"))).first()[0] or 0
    num_tasks = max(
        num_signatures // _SIGNATURES_PER_TASK + 1,
        items.sparkSession.sparkContext.defaultParallelism,
    )
    is_frequent = F.col("commonness") >= (hot_threshold + 1) * _TIE_GRADES
    rare = signatures.where(~is_frequent).withColumn("salt", F.lit(0).cast("long"))
    frequent = (
        signatures.where(is_frequent)
        .withColumn(
            "others", F.explode(F.transform("others", lambda item: F.array(item)))
        )
        .withColumn("salt", F.xxhash64("bits", "one", "others"))
    )
    signature_counts = frequent.groupBy("salt").count()
    hot_keys = materialize(
        signature_counts.where(F.col("count") > hot_threshold).select("salt")
    )
    if hot_keys.isEmpty():
        return _signature_candidates(rare.unionByName(frequent), likeness, num_tasks)
    cold_signatures = rare.unionByName(
        skew_join(frequent, hot_keys, ["salt"], "left_anti")
    )
    hot_owners = skew_join(frequent, hot_keys, ["salt"]).select("owner").distinct()
    prefix_candidates = _prefix_filter_candidates(
        skew_join(items, hot_owners, ["owner"]), likeness
    )
    return (
        _signature_candidates(cold_signatures, likeness, num_tasks)
        .union(prefix_candidates)
        .distinct()
    )


def _count_shared(
    candidates: DataFrame, items: DataFrame, likeness: SimilarityThresholds
) -> DataFrame:
    """Add the overlap as ``shared``, using bounded chunks to spread large sets across tasks."""

    def chunk_bits(size: Column) -> Column:
        return F.greatest(F.length(F.bin(size)) - _PART_BITS, F.lit(0))

    size = F.col("size")
    bits_range = F.sequence(chunk_bits(likeness.least_shared(size)), chunk_bits(size))
    candidates = materialize(candidates)
    owners = candidates.select(
        F.explode(F.array("small", "large")).alias("owner")
    ).distinct()
    chunks = (
        skew_join(items, broadcast_if_small(owners), ["owner"], "left_semi")
        .withColumn("cuts", F.explode(bits_range))
        .groupBy(
            "owner", "cuts", F.expr("pmod(hash(item), shiftleft(1, cuts)) AS part")
        )
        .agg(F.collect_list("item"))
    )
    chunk_pairs = candidates.withColumn(
        "cuts", chunk_bits(F.col("small_size"))
    ).selectExpr("*", "explode(sequence(0, shiftleft(1, cuts) - 1)) AS part")
    for side in ("small", "large"):
        join_keys = [side, "cuts", "part"]
        chunk_pairs = skew_join(
            chunk_pairs, chunks.toDF(*join_keys, f"{side}_items"), join_keys
        )
    overlap = F.sum(F.size(F.array_intersect("small_items", "large_items"))).alias(
        "shared"
    )
    return chunk_pairs.groupBy(*candidates.columns).agg(overlap)


def find_similar_sets(
    memberships: DataFrame,
    likeness: SimilarityThresholds = SimilarityThresholds(),
    hot_threshold: int = HOT_SIGNATURE_THRESHOLD,
) -> DataFrame:
    """Find all pairs of owners with similar item sets, given rows of ``owner`` and ``item``.

    The result has ``owner_a`` (which sorts first), ``owner_b``, ``shared`` and ``similarity``.
    """
    owner_hasher = KeyHasher(memberships, "owner")
    memberships = owner_hasher.shorten(memberships).select("owner", "item").distinct()
    items = materialize(_filter_shared_items(memberships, likeness))
    union_size = F.col("small_size") + F.col("large_size") - F.col("shared")
    similar_pairs = (
        _count_shared(
            _generate_candidate_pairs(items, likeness, hot_threshold), items, likeness
        )
        .select(
            "small",
            "large",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
        .where(F.col("shared") >= likeness.min_shared)
        .where(F.col("similarity") >= likeness.min_similarity)
    )
    return owner_hasher.restore(similar_pairs, "small", "large").select(
        F.least("small", "large").alias("owner_a"),
        F.greatest("small", "large").alias("owner_b"),
        "shared",
        "similarity",
    )
