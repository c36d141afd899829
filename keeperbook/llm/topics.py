"""Token counting and keyword-based topic labeling for corpora that lack this metadata."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

GENERAL = "general"

# Space-separated keywords for each topic.
TOPIC_KEYWORDS = {
    "business": "bank company customer economy finance invest market price revenue sales trade",
    "computing": "api code computer data function key password program server software token",
    "culture": "album artist book festival film game music novel painting season team",
    "health": "clinical disease doctor health hospital medical patient symptoms therapy treatment",
    "law": "contract copyright court law legal liability license licensed rights statute",
    "science": "analysis energy equation experiment molecule physics research species theory",
}


def token_count_and_topic(
    text: Column, topic_keywords: Mapping[str, str] = TOPIC_KEYWORDS
) -> Column:
    """Return a struct of ``n_tokens`` and ``topic``, tokenizing on ASCII whitespace.

    Picks the topic with the most distinct keyword matches among the lowercased tokens, or
    ``GENERAL`` if none match. Ties go to the first topic listed. Null text has zero tokens.
    """
    keywords_by_topic = {
        topic: words.split() for topic, words in topic_keywords.items()
    }
    all_keywords = F.lit(
        sorted({word for words in keywords_by_topic.values() for word in words})
    )

    def select_topic(matches: Column) -> Column:
        match_counts = F.array(
            F.lit(0),
            *(
                F.size(F.array_intersect(F.lit(words), matches))
                for words in keywords_by_topic.values()
            )
        )
        best_position = F.array_position(match_counts, F.array_max(match_counts)).cast(
            "int"
        )
        return F.element_at(F.lit([GENERAL, *keywords_by_topic]), best_position)

    def summarize_tokens(tokens: Column) -> Column:
        topic = _evaluate_once(
            F.array_intersect(tokens, all_keywords.cast("array<string>")), select_topic
        )
        return F.struct(
            F.size(tokens).cast("long").alias("n_tokens"), topic.alias("topic")
        )

    lowercased = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return _evaluate_once(
        F.regexp_extract_all(lowercased, F.lit(r"\S+"), 0), summarize_tokens
    )


def _evaluate_once(value: Column, fn) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), fn)[0]
