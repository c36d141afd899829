"""A persistent ledger of previously seen keys, for exact incremental distinct counts."""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keeperbook.config import COMPRESSION
from keeperbook.session import no_rows
from keeperbook.sources import files

_BUCKETS_PREFIX = "_buckets-"

# One task aggregates and sorts each bucket, and can hold about this many rows without spilling.
BUCKET_ROWS = 500_000

# Aggregates rows into ledger entries. Takes the rows and grouping columns in addition to the key.
Fold = Callable[..., DataFrame]


def _filter_by_key_hashes(entries: DataFrame, hashes: DataFrame) -> DataFrame:
    return entries.join(hashes.distinct().hint("shuffle_hash"), "key_hash", "left_semi")


def _stamps(entries: DataFrame) -> list[str]:
    return entries.agg(F.collect_set("stamp")).first()[0]


@dataclass(frozen=True)
class KeyLedger:
    """A partitioned, single-writer table of rows tagged with a ``stamp`` and bucketed by key hash.

    Bucketing means only new rows are shuffled when joining with existing ones. For existing rows,
    only the 8-byte hashes are scanned, except in partitions that contain a match. The bucket count
    is fixed at the first write to the number of shuffle partitions, or more if the row count
    requires it. An ``aggregate_fn`` runs within each bucket, so it needs no extra shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    fan_in: int = 16

    def _buckets(self, count_rows: Callable[[], int] | None = None) -> int:
        for marker in files.glob_paths(self.spark, f"{self.path}/{_BUCKETS_PREFIX}*"):
            return int(marker.rpartition(_BUCKETS_PREFIX)[2])
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        if count_rows is not None:
            num_buckets = max(num_buckets, count_rows() // BUCKET_ROWS + 1)
        files.create_empty_file(
            self.spark, f"{self.path}/{_BUCKETS_PREFIX}{num_buckets}"
        )
        return num_buckets

    def size_for(self, count_rows: Callable[[], int]) -> None:
        """Set a new ledger's bucket count up front so the first write can skip counting rows."""
        self._buckets(count_rows)

    @contextmanager
    def _declared(self, table_clauses: str) -> Iterator[str]:
        """Temporarily register the files as a table, as Spark tracks buckets only in its catalog."""
        table_name = f"keeperbook_ledger_{uuid.uuid4().hex}"
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}, key_hash bigint, stamp string) USING parquet "
            f"{table_clauses} CLUSTERED BY (key_hash) INTO {self._buckets()} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def parts(self) -> list[str]:
        """Return the partition names in order."""
        partition_dirs = files.glob_paths(self.spark, f"{self.path}/part=*")
        return [partition_dir.rpartition("=")[2] for partition_dir in partition_dirs]

    def _entries(self) -> DataFrame:
        with self._declared("OPTIONS (recursiveFileLookup 'true')") as table_name:
            return self.spark.table(table_name)

    def _replace(
        self, rows: DataFrame, partition_col: Column, aggregate_fn: Fold | None = None
    ) -> None:
        columns = no_rows(self.spark, self.schema).columns
        hashed = rows.withColumn("key_hash", F.xxhash64(*self.key))
        bucketed = hashed.repartition(self._buckets(rows.count), "key_hash")
        entries = (
            aggregate_fn(bucketed, "key_hash", "stamp") if aggregate_fn else bucketed
        )
        options = f"partitionOverwriteMode 'dynamic', compression '{COMPRESSION}'"
        with self._declared(
            f"OPTIONS ({options}) PARTITIONED BY (part string)"
        ) as table_name:
            writer = entries.select(*columns, "key_hash", "stamp", partition_col).write
            writer.insertInto(table_name, overwrite=True)

    def record(
        self,
        rows: DataFrame,
        scope: Collection[str] = (),
        aggregate_fn: Fold | None = None,
    ) -> None:
        """Overwrite the partition for each ``stamp`` in ``rows``; clear any others in ``scope``."""
        if scope:
            placeholders = self.spark.range(1).select(
                F.explode(F.lit(list(scope))).alias("stamp")
            )
            rows = rows.unionByName(placeholders, allowMissingColumns=True)
        self._replace(rows, F.col("stamp").alias("part"), aggregate_fn)

    def record_batch(
        self, rows: DataFrame, stamp: str, aggregate_fn: Fold | None = None
    ) -> None:
        """Write a micro-batch to a rotating set of partitions. Stamps must count up from 0.

        Every ``fan_in`` partitions at one level are compacted into one at the next level before
        being reused, so the file count grows logarithmically with the number of batches.
        """
        index, level = int(stamp), 0
        stamped = rows.withColumn("stamp", F.lit(stamp))
        self._replace(stamped, F.lit(f"0-{index % self.fan_in}"), aggregate_fn)
        while index % self.fan_in == self.fan_in - 1:
            level_entries = self._entries().where(
                F.col("_metadata.file_path").contains(f"/part={level}-")
            )
            index, level = index // self.fan_in, level + 1
            to_compact = level_entries.where(
                F.col("stamp").cast("bigint") >= index * self.fan_in**level
            )
            self._replace(to_compact, F.lit(f"{level}-{index % self.fan_in}"))

    def before(self, stamp: str, rows: DataFrame) -> DataFrame:
        """Return entries earlier than ``stamp`` whose key hash matches a key in ``rows``.

        The result may contain duplicates and false positives from hash collisions. Call this after
        recording, since a write may replace files that the result would reference.
        """
        empty = no_rows(self.spark, self.schema)
        if not self.parts():
            return empty
        earlier_entries = self._entries().where(F.col("stamp") < stamp)
        matches = _filter_by_key_hashes(
            earlier_entries, rows.select(F.xxhash64(*self.key).alias("key_hash"))
        )
        return matches.where(F.col("stamp").isin(_stamps(matches))).select(
            *empty.columns
        )

    def with_earlier(self, first: str, last: str) -> DataFrame:
        """Return entries stamped ``first`` through ``last``, plus earlier matches on key hash.

        ``is_new`` flags the entries within the range. Bucketing is preserved, so any grouping that
        includes ``key_hash`` needs no shuffle. The result may contain duplicates. An empty
        ``first`` means no lower bound, so the lookup of earlier entries is skipped.
        """
        empty = no_rows(self.spark, f"{self.schema}, key_hash bigint, is_new boolean")
        if not self.parts():
            return empty
        stamp, is_new = F.col("stamp"), F.col("is_new")
        is_placeholder = F.expr(" AND ".join(f"{name} IS NULL" for name in self.key))
        entries = (
            self._entries().where(stamp <= last).withColumn("is_new", stamp >= first)
        )
        result = entries.where(is_new)
        matches = _filter_by_key_hashes(entries, result.select("key_hash"))
        if first and (earlier_stamps := _stamps(matches.where(~is_new))):
            result = matches.where(is_new | stamp.isin(earlier_stamps))
        return result.where(~is_placeholder).select(*empty.columns)
