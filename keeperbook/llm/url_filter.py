"""URL allowlists and blocklists, matched with equi-joins to support lists of any size.

Each URL is expanded into candidate (host suffix, path prefix) lookup expressions. These are joined
to the rules on a short SHA-256 digest prefix, and matches are verified against the full digest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.llm.workspace import stored
from keeperbook.operators.joins import broadcast_if_small, skew_join

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if ``://`` is missing."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    return {
        "host": _lower_ascii(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, _HOST_PATH_PATTERN, 2),
    }


def _digest_columns(
    host_col: str, path_col: str, prefix_bytes: int
) -> dict[str, Column]:
    # "#" is an unambiguous delimiter because neither the host nor the path can contain it.
    digest = F.unhex(F.sha2(F.concat(host_col, F.lit("#"), path_col), 256))
    return {"digest": digest, "hash_prefix": F.substring(digest, 1, prefix_bytes)}


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Validate, deduplicate and hash rules by (host, path). Block takes precedence over allow."""
    is_valid = F.col("verdict").isin("allow", "block")
    verdict = F.when(is_valid, F.col("verdict")).otherwise(
        F.raise_error(F.lit("A rule's verdict must be allow or block."))
    )
    return (
        rules.where(F.col("host") != "")
        .groupBy(
            _lower_ascii(F.col("host")).alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
        )
        .agg(F.max(verdict).alias("verdict"))
        .withColumns(_digest_columns("rule_host", "rule_path", prefix_bytes))
        .withColumnRenamed("digest", "rule_digest")
    )


def _expand_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode URLs into host ``suffix`` and path ``prefix`` pairs of the lengths used by rules."""
    length = F.length("rule_path")
    is_directory = F.col("rule_path").endswith("/")
    label_counts, directory_lengths, other_lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rules.agg(
            F.collect_set(F.size(F.split("rule_host", r"\."))),
            F.collect_set(F.when(is_directory, length)),
            F.collect_set(F.when(~is_directory, length)),
        ).first()
    )
    labels = F.split("host", r"\.")
    path = F.col("path")
    suffixes = F.transform(
        F.filter(label_counts, lambda count: count <= F.size(labels)),
        lambda count: F.array_join(F.slice(labels, -count, count), "."),
    )
    prefix_lengths = F.array_union(
        F.filter(directory_lengths, lambda n: F.substring(path, n, 1) == "/"),
        F.filter(other_lengths, lambda n: n <= F.length(path)),
    )
    prefixes = F.transform(prefix_lengths, lambda n: F.substring(path, 1, n))
    return urls.withColumn("suffix", F.explode(suffixes)).withColumn(
        "prefix", F.explode(prefixes)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    passthrough_cols: Sequence[str] = ("page_id",),
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return ``passthrough_cols``, ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains when its path is a prefix of the
    URL's path. The longest rule takes precedence; ties go to the longer host, then to block. Rules
    without a host are ignored, and rules without a path match every path. Unmatched URLs,
    including nulls and those without ``://``, get a null ``rule`` and the ``default`` verdict.

    URLs are never truncated. Duplicate rows and null IDs are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    compiled_rules = stored(_compile_rules(rules, prefix_bytes), "url-rules")
    url_parts = (
        part.alias(name) for name, part in parse_host_and_path(F.col("url")).items()
    )
    parsed_pages = pages.select(F.struct(*passthrough_cols).alias("row"), *url_parts)
    expressions = _expand_lookup_expressions(
        parsed_pages.select("host", "path").distinct(), compiled_rules
    ).withColumns(_digest_columns("suffix", "prefix", prefix_bytes))
    rule = F.concat("rule_host", "rule_path").alias("rule")
    precedence = F.struct(F.length(rule), F.length("rule_host"), "verdict", rule)
    best_matches = (
        skew_join(expressions, broadcast_if_small(compiled_rules), ["hash_prefix"])
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    pages_with_rules = skew_join(parsed_pages, best_matches, ["host", "path"], "left")
    return pages_with_rules.select("row.*", "host", "path", "winner.rule", verdict)
