"""Readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from keeperbook.llm.workspace import configure_for_texts
from keeperbook.session import no_rows
from keeperbook.sources import files


class Corpus:
    """Reads each table from ``NAME.parquet`` (a file or a directory) under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_for_texts(spark)
        self.folder = folder

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    def documents(self) -> DataFrame:
        """Read the training documents: doc_id, text, lang, source and n_chars."""
        return self._read("documents")

    def pages(self) -> DataFrame:
        """Read the raw web pages: page_id, url and html."""
        return self._read("pages")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: item_id and text."""
        return self._read("benchmark")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: doc_id and toxic.

        The table is optional; returns an empty DataFrame if it is missing.
        """
        if files.exists(self.spark, f"{self.folder}/labels.parquet"):
            return self._read("labels")
        return no_rows(self.spark, "doc_id long, toxic int")
