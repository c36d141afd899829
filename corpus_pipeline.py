"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Every stage takes ``(spark, docs, sf_dir)``, processes all input rows, and preserves the input
columns, including extra ones. Empty input yields empty output. The quality rules reject null and
empty texts, and near-deduplication keeps one copy of any duplicate rows. Texts are never truncated,
and nulls in other columns pass through. See the operators' docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession

from keeperbook.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    settings,
)
from keeperbook.llm.corpus import Corpus
from keeperbook.llm.workspace import ScratchSpace, configure_for_texts, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the production quality policy."""
    blocklist = settings.build_word_blocklist(Corpus(spark, sf_dir))
    return quality.passing(docs, quality.PRODUCTION, blocklist)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    configure_for_texts(spark)
    config = near_duplicates.SimilarityConfig(shingle_words=5, percent=80)
    return near_duplicates.drop_near_duplicates(docs, config)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark_items = decontamination.parse_benchmark_items(
        Corpus(spark, sf_dir).benchmark()
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all documents with secrets replaced by a redaction marker."""
    configure_for_texts(spark)
    config = secret_scan.NoveltyConfig(
        identifiers=secret_scan.collect_corpus_identifiers(docs)
    )
    return secret_scan.redact(docs, config)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to meet the token targets for source, language and topic."""
    configure_for_texts(spark)
    labelled = settings.mixing_labels(docs)
    mixture = mixing.fit_sampling_rates(
        labelled, settings.MIX_MARGINS, settings.MIX_FRACTION
    )
    return mixture.sample(labelled).select("document.*")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, each reading the previous stage's stored output."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = Corpus(spark, sf_dir).documents()
    with ScratchSpace(spark) as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return stored(last_stage(spark, docs, sf_dir), last_name)
