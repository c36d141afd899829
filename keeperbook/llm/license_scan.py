"""Detect licenses by hashing normalized text, using only built-in DataFrame functions.

Documents and known licenses are normalized the same way and joined on their SHA-256 digests. Only
complete units (the full text, whole paragraphs or whole lines) can match, so neither prose that
merely mentions a license nor a license with modified terms produces a match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keeperbook.llm.known_licenses import (
    RIGHTS_RESERVED,
    get_full_text_digests,
    get_license_texts,
)
from keeperbook.llm.texts import sanitize_text
from keeperbook.llm.workspace import create_literal_df
from keeperbook.operators.joins import broadcast_if_small, skew_join

# Ordered from least to most restrictive. Unlisted categories rank above all of these.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Equivalent spellings mapped to their canonical form, with spaces and punctuation removed.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "underthetermsof": "under",
    "underthe": "under",
    "underacreative": "undercreative",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX = r"(?md)^[^\p{L}\p{N}\n©(]*+"
_YEAR = r"(?:\d{4}|[<\[{])"
# A copyright statement ends at the line end, a license notice or a trailing "all rights reserved".
_COPYRIGHT = (
    rf"(?:copyright[ :]*+(?:\(c\)|©|{_YEAR})|©|\(c\) *+{_YEAR})"
    r".*?(?=\b(?:this \w+ is )?(?:licen[sc]ed|released|distributed|available) under|spdx"
    r"|all rights reserved[^\p{L}\p{N}\n]*+$|$)"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?= )"

_OPENING_CHARS = 24


def normalize_lines(text: Column) -> Column:
    """Lowercase the text and keep only letters, digits and line breaks.

    Strips copyright statements, list markers and comment markers, replaces "&" with "and", and
    normalizes versions such as "version 2.0" and "v2" to "2".
    """
    text = F.regexp_replace(
        F.lower(text), f"{_LINE_PREFIX}(?:{_COPYRIGHT}|{_LIST_MARKER})", ""
    )
    text = F.regexp_replace(
        text, r"v(?:ersion)?[. ]*+(?=\n?[^\p{L}\p{N}\n]*+\d)|\.0\b", ""
    )
    return F.regexp_replace(
        F.replace(text, F.lit("&"), F.lit("and")), r"[^\p{L}\p{N}\n]++", ""
    )


def _normalize_wording(lines: Column) -> Column:
    """Join normalized lines into one string and standardize spelling variants.

    A leading "all rights reserved" followed by more text is stripped as the remainder of a
    copyright statement.
    """
    text = F.replace(lines, F.lit("\n"), F.lit(""))
    text = F.regexp_replace(text, "^allrightsreserved(?=.)", "")
    for variant, canonical in _SPELLING_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return text


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Return distinct (digest, license, category) for rows with non-empty normalized ``text``.

    Multi-paragraph texts also get the prefix (``opening``) and ``length`` of the normalized text.
    """
    normalized = licenses.select(
        "license", "category", normalize_lines(sanitize_text()).alias("lines")
    )
    valid_licenses = normalized.where(
        F.col("license").isNotNull() & F.col("lines").rlike(r"[^\n]")
    )
    is_multi_paragraph = F.col("lines").rlike(r"[^\n]\n\n+[^\n]")
    return (
        valid_licenses.withColumn("wording", _normalize_wording(F.col("lines")))
        .select(
            F.sha2("wording", 256).alias("digest"),
            "license",
            "category",
            F.when(is_multi_paragraph, F.substring("wording", 1, _OPENING_CHARS)).alias(
                "opening"
            ),
            F.when(is_multi_paragraph, F.length("wording")).alias("length"),
        )
        .distinct()
    )


def load_built_in_digests(spark: SparkSession) -> DataFrame:
    """Load the ``known_licenses`` catalog. Union with ``compute_license_digests`` to extend it."""
    texts = create_literal_df(
        spark, get_license_texts(), "license string, category string, text string"
    )
    schema = (
        "digest string, license string, category string, opening string, length int"
    )
    return compute_license_digests(texts).union(
        create_literal_df(spark, get_full_text_digests(), schema)
    )


def _build_span_patterns(known_digests: DataFrame) -> DataFrame:
    """Build a single row listing each license prefix (``opening``) with its regex ``patterns``.

    Each pattern matches a span of whole lines with that prefix and a known license's length.
    """
    if "opening" not in known_digests.columns:
        known_digests = known_digests.selectExpr(
            "string(NULL) AS opening", "int(NULL) AS length"
        )
    prefix_regex = F.array_join(F.split("opening", ""), r"\n*+")
    pattern = F.format_string(
        r"(?md)^(?=%s)(?=((?:\n*+[^\n]){%s}+)$)", prefix_regex, "length"
    )
    return (
        known_digests.where("opening IS NOT NULL")
        .groupBy("opening")
        .agg(F.collect_set(pattern).alias("patterns"))
        .agg(F.collect_list(F.struct("opening", "patterns")).alias("outlines"))
    )


def _extract_candidate_spans() -> Column:
    """Extract normalized spans of ``lines`` that match a prefix and length in ``begun``."""
    lines = F.col("lines")
    for variant, canonical in _SPELLING_VARIANTS.items():
        lines = F.regexp_replace(lines, r"\n*+".join(variant), canonical)
    patterns = F.flatten("begun.patterns")
    spans = F.flatten(
        F.transform(patterns, lambda pattern: F.regexp_extract_all(lines, pattern))
    )
    return F.transform(spans, lambda span: F.replace(span, F.lit("\n"), F.lit("")))


def _compute_unit_digests(
    documents: DataFrame, known_digests: DataFrame, max_paragraphs: int
) -> DataFrame:
    """Hash each document's full text (``place`` 0), lines, paragraph windows and candidate spans."""
    paragraphs = F.col("paragraphs")

    def build_windows(_: Column, start: Column) -> Column:
        max_size = F.least(F.lit(max_paragraphs), F.size(paragraphs) - start)
        return F.transform(
            F.sequence(F.lit(1), max_size),
            lambda size: F.array_join(F.slice(paragraphs, start + 1, size), ""),
        )

    windows = F.when(
        F.size(paragraphs) > 1, F.flatten(F.transform(paragraphs, build_windows))
    )
    units = F.concat(
        F.array("lines"), F.split("lines", "\n"), F.coalesce(windows, F.array())
    )
    is_span = F.col("place") >= F.col("n_units")
    normalized_text = F.when(is_span, F.col("unit")).otherwise(
        _normalize_wording(F.col("unit"))
    )
    return (
        documents.select("doc_id", normalize_lines(sanitize_text()).alias("lines"))
        .withColumns(
            {
                "paragraphs": F.split("lines", "\n\n+"),
                "whole": _normalize_wording(F.col("lines")),
            }
        )
        .crossJoin(broadcast_if_small(_build_span_patterns(known_digests)))
        .withColumn(
            "begun", F.filter("outlines", lambda x: F.contains("whole", x.opening))
        )
        .select(
            "doc_id", units.alias("units"), _extract_candidate_spans().alias("spans")
        )
        .selectExpr("doc_id", "size(units) AS n_units", "concat(units, spans) AS units")
        .select("doc_id", "n_units", F.posexplode_outer("units").alias("place", "unit"))
        .select("doc_id", "place", F.sha2(normalized_text, 256).alias("digest"))
    )


def scan_licenses(
    documents: DataFrame, known_digests: DataFrame, max_paragraphs: int = 6
) -> DataFrame:
    """Return one row per ``doc_id`` with its sorted ``licenses`` and most restrictive match.

    ``known_digests`` must have ``digest``, ``license`` and ``category`` columns. A license can match
    the full text at any length (flagged by ``is_license_text``), a single line, or up to
    ``max_paragraphs`` consecutive paragraphs. A license with an ``opening`` and ``length`` (see
    ``compute_license_digests``) can match any span of whole lines, regardless of paragraph count.

    ``license`` and ``category`` come from the most restrictive match, with ties going to the name
    that sorts last. Both are null if nothing matches, including for null or empty text. "All rights
    reserved" is selected only if no other license matches, since many permissive licenses begin
    with it. Rows with the same id, including null, are treated as one document. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    known_digests = broadcast_if_small(known_digests)
    unit_digests = _compute_unit_digests(documents, known_digests, max_paragraphs)
    is_match = F.col("license").isNotNull()
    rank = F.nullif(
        F.array_position(F.lit(list(CATEGORIES)), F.col("category")), F.lit(0)
    )
    rank = F.when(F.col("license") == RIGHTS_RESERVED, 0).otherwise(rank)
    finding = F.struct(
        F.coalesce(rank, F.lit(len(CATEGORIES) + 1)), "license", "category"
    )
    most_restrictive = F.array_max("findings")
    return (
        skew_join(unit_digests, known_digests, ["digest"], "left")
        .where(is_match | (F.col("place") == 0))
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(is_match, finding)).alias("findings"),
            F.bool_or(is_match & (F.col("place") == 0)).alias("is_license_text"),
        )
        .select(
            "doc_id",
            F.array_sort(F.array_distinct("findings.license")).alias("licenses"),
            most_restrictive["license"].alias("license"),
            most_restrictive["category"].alias("category"),
            "is_license_text",
        )
    )
