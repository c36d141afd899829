"""Test corpus builders and pure-Python reference implementations. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {
    "documents": DOCUMENTS,
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é".split()


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed, count):
    return " ".join(generate_words(seed, count))


def replace_words(words, positions, prefix="edit"):
    """Return a copy of the words with a unique token substituted at each given position."""
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def make_documents_df(spark, texts, num_partitions=3):
    """Build a documents DataFrame from a dict keyed by doc_id or a sequence indexed from 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, list(rows), "doc_id long, text string").repartition(
        num_partitions
    )


def collect_by_id(df, id_column="doc_id"):
    return {row[id_column]: row for row in df.toArrow().to_pylist()}


def write_corpus(corpus_dir, schemas=TABLES, **tables):
    """Write the corpus as Parquet files and return the directory. Omitted tables are left empty."""
    for name, schema in schemas.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{corpus_dir}/{name}.parquet",
        )
    return str(corpus_dir)
