"""Production settings shared by the predefined runs and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeperbook.llm import quality
from keeperbook.llm.corpus import Corpus
from keeperbook.llm.mixing import Margin
from keeperbook.llm.topics import token_count_and_topic

# Sample 50% of the tokens, targeting 50% English and downweighting large topics and sources.
MIX_FRACTION = 0.5
MIX_MARGINS = (
    Margin("topic", exponent=0.9),
    Margin("lang", shares={"en": 0.5}, exponent=0.7),
    Margin("source", exponent=0.5),
)

# Host, path and verdict of each URL rule.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def build_word_blocklist(corpus: Corpus) -> frozenset[str]:
    """Combine the built-in insults with abusive words learned from the corpus labels."""
    return quality.INSULTS | quality.learn_blocked_words(
        corpus.documents(), corpus.labels()
    )


def mixing_labels(documents: DataFrame) -> DataFrame:
    """Select the columns required by ``MIX_MARGINS``, plus the full row as a ``document`` struct."""
    text_stats = token_count_and_topic(F.col("text")).alias("described")
    return documents.select(F.struct("*").alias("document"), text_stats).select(
        "document", "document.doc_id", "document.source", "document.lang", "described.*"
    )
