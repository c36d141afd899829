"""Predefined queries that run each corpus operator on its full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keeperbook.llm import quality, secret_scan, settings
from keeperbook.llm.corpus import Corpus
from keeperbook.llm.decontamination import find_leaks, parse_benchmark_items
from keeperbook.llm.license_scan import load_built_in_digests, scan_licenses
from keeperbook.llm.lm_scoring import score_texts
from keeperbook.llm.main_text import extract_main_text
from keeperbook.llm.mixing import fit_sampling_rates
from keeperbook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from keeperbook.llm.repeated_passages import find_passages, remove_passages
from keeperbook.llm.url_filter import RULE_SCHEMA, apply_url_rules
from keeperbook.llm.workspace import create_literal_df, stored


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    labels = settings.mixing_labels(Corpus(spark, data_dir).documents())
    labels = stored(labels.drop("document"), "mixing-labels")
    sampled = fit_sampling_rates(
        labels, settings.MIX_MARGINS, settings.MIX_FRACTION
    ).draw(labels)
    return sampled.selectExpr("row.*", "rate AS probability", "copies > 0 AS sampled")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a hash of the fixed-pattern spans."""
    documents = Corpus(spark, data_dir).documents()
    config = secret_scan.NoveltyConfig(
        identifiers=secret_scan.collect_corpus_identifiers(documents)
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span.kind != "novel")
    return secret_scan.scan(documents, config).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(_format_spans(pattern_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        count_spans("novel"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(Corpus(spark, data_dir).documents(), held_out).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_log10_probability AS base_score",
        "log10_probability AS score",
        "n_bytes",
        "bits_per_byte",
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    documents = Corpus(spark, data_dir).documents()
    return remove_passages(documents, find_passages(documents))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(Corpus(spark, data_dir).pages())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per document and matched item."""
    corpus = Corpus(spark, data_dir)
    return find_leaks(
        corpus.documents(), parse_benchmark_items(corpus.benchmark())
    ).drop("text_hash")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-document quality metrics and evaluate the minimal and production policies."""
    corpus = Corpus(spark, data_dir)
    metrics = stored(
        quality.ledger(corpus.documents(), settings.build_word_blocklist(corpus)),
        "ledger",
    )
    leading_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_policy(metrics, quality.PRODUCTION).select(
        "doc_id",
        *leading_cols,
        (quality.MINIMAL.violations() != 0).alias("base_failed"),
        "kept",
        "policy",
        "failure_bits",
        "failed_rules",
        *(name for name in quality.MEASUREMENTS if name not in leading_cols),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% 3-word shingle similarity and flag each cluster's first as kept."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    groups = find_near_duplicate_groups(Corpus(spark, data_dir).documents(), config)
    return groups.withColumn("kept", F.expr("doc_id <=> component_id"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses in each document."""
    return scan_licenses(
        Corpus(spark, data_dir).documents(), load_built_in_digests(spark)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL with the filter rule applied to it. Unmatched URLs are allowed."""
    rules = create_literal_df(spark, settings.URL_RULES, RULE_SCHEMA)
    return apply_url_rules(Corpus(spark, data_dir).pages(), rules)
