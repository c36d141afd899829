"""Parquet tables partitioned by date."""

import secrets
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from keeperbook.config import COMPRESSION
from keeperbook.functions.times import date_array, format_month
from keeperbook.session import no_rows
from keeperbook.sinks.snapshots import Snapshot
from keeperbook.sources import files

# Maximum number of rows whose 8-byte hashes are broadcast as a semi-join prefilter.
SIEVE_ROWS = 8_000_000


@dataclass(frozen=True)
class DatePartitionedTable:
    """A single-writer table partitioned by date.

    ``month_column`` groups the date partitions by month and ``part_column`` subpartitions them.
    Files are sorted by ``sort_column``, so narrow range scans can skip most of a partition.
    Missing ``optional`` columns are written as null. Rewriting a partition from its own data always
    goes through a staged copy, so a failed run never loses rows that a rerun cannot restore.
    """

    spark: SparkSession
    path: str
    schema: str
    date_column: str
    key: Sequence[str] = ()
    month_column: str | None = None
    part_column: str | None = None
    sort_column: str | None = None
    optional: Sequence[str] = ()

    @cached_property
    def _columns(self) -> list[str]:
        return self._empty().columns

    @property
    def _partition_columns(self) -> list[str]:
        return [
            name
            for name in (self.month_column, self.date_column, self.part_column)
            if name
        ]

    def _folder(self, day: date | str, subpartition: str | None = None) -> str:
        values = {
            self.month_column: str(day)[:7],
            self.date_column: day,
            self.part_column: subpartition,
        }
        segments = (
            f"{name}={values[name]}" for name in self._partition_columns if values[name]
        )
        return "/".join([self.path, *segments])

    def _empty(self) -> DataFrame:
        return no_rows(self.spark, self.schema)

    def _is_new(self) -> bool:
        return not files.exists(self.spark, self.path)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        missing = [name for name in self.optional if name not in rows.columns]
        nulls = {
            name: F.lit(None).cast(self._empty().schema[name].dataType)
            for name in missing
        }
        return rows.withColumns(nulls).selectExpr(*self._columns)

    @property
    def _file_order(self) -> list[str]:
        return [*self._partition_columns, *filter(None, [self.sort_column])]

    def _filed(self, rows: DataFrame) -> DataFrame:
        rows = self._conformed(rows)
        if self.month_column:
            return rows.withColumn(
                self.month_column, format_month(F.col(self.date_column))
            )
        return rows

    def _writer(
        self, rows: DataFrame, single_files: bool = False, gathered: bool = False
    ) -> DataFrameWriter:
        partition_columns = self._partition_columns
        rows = self._filed(rows)
        if not gathered:
            # Rebalancing clusters rows by partition but splits oversized partitions across tasks.
            rows = rows.hint(
                "repartition" if single_files else "rebalance", *partition_columns
            )
        writer = rows.sortWithinPartitions(*self._file_order).write
        return writer.option("compression", COMPRESSION).partitionBy(*partition_columns)

    def dates(self) -> list[date]:
        """Return the partition dates in ascending order."""
        paths = files.glob_paths(self.spark, self._folder("*"))
        return [date.fromisoformat(path.rpartition("=")[2]) for path in paths]

    def mark(self, day: date, marker: str) -> None:
        """Create a marker file in a date partition. Overwriting the partition removes it."""
        files.create_empty_file(self.spark, f"{self._folder(day)}/_{marker}")

    def is_marked(self, day: date, marker: str) -> bool:
        """Return whether the date partition has the given marker file."""
        return files.exists(self.spark, f"{self._folder(day)}/_{marker}")

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``dates`` without listing the others."""
        requested_paths = (
            [self.path] if dates is None else map(self._folder, sorted(set(dates)))
        )
        existing_paths = [
            path for path in requested_paths if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return self._empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).selectExpr(*self._columns)

    def near(self, rows: DataFrame, same: Sequence[str] = ()) -> DataFrame:
        """Read existing rows within the date partitions and sort-value range of ``rows``.

        Pass join keys as ``same`` if only matching rows are needed. When ``rows`` is small enough,
        its key hashes are broadcast to prefilter the scan, so a small batch with one late row does
        not shuffle days of data. The result may still include non-matching rows.
        """
        self.finish_rewrite()
        if self._is_new():
            return self._empty()
        range_column = self.part_column or self.sort_column or self.date_column
        dates, low, high, row_count = rows.agg(
            F.collect_set(self.date_column),
            F.min(range_column),
            F.max(range_column),
            F.count("*"),
        ).first()
        existing_df = self.read(dates).where(
            F.col(range_column).between(F.lit(low), F.lit(high))
        )
        if not same or row_count > SIEVE_ROWS:
            return existing_df
        key_hashes = F.broadcast(rows.select(F.xxhash64(*same).alias("_hash")))
        return existing_df.join(
            key_hashes, F.xxhash64(*same) == F.col("_hash"), "left_semi"
        )

    def append(self, rows: DataFrame, gathered: bool = False) -> None:
        """Append ``rows`` without deduplicating.

        Set ``gathered`` to skip the shuffle when each task already holds only a few dates.
        """
        self.finish_rewrite()
        # Hadoop commits all finished tasks under the application attempt ID, which defaults to 0.
        # A unique ID prevents this write from committing output left behind by a killed write.
        attempt_id = 1 + secrets.randbelow(2**30)
        writer = self._writer(rows, gathered=gathered)
        writer = writer.option("mapreduce.job.application.attempt.id", attempt_id)
        writer.parquet(self.path, mode="append")

    def insert_new(self, rows: DataFrame, existing_df: DataFrame | None = None) -> None:
        """Insert the distinct rows whose key is not yet in the table.

        Only partitions with new rows get new files. If ``near`` was already called, pass its
        result as ``existing_df``.
        """
        existing_df = self.near(rows, self.key) if existing_df is None else existing_df
        new_df = self._filed(rows).join(existing_df, list(self.key), "left_anti")
        # One shuffle co-locates duplicates, clusters rows by partition and splits large partitions.
        partitioned_df = new_df.repartitionByRange(
            *dict.fromkeys([*self._file_order, *self.key])
        )
        self.append(partitioned_df.distinct(), gathered=True)

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[tuple] = (),
        single_files: bool = False,
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``rows`` using dynamic partition overwrite.

        Any ``partitions``, given as ``(date,)`` or ``(date, subpartition)``, are truncated if they
        receive no rows. ``single_files`` writes one file per partition; the caller must ensure the
        data fits. See ``append`` for ``gathered``.
        """
        partitions = [] if self._is_new() else list(partitions)
        old_files = self._files_in(partitions)
        writer = self._writer(rows, single_files, gathered)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        # Dynamic overwrite skips partitions that receive no rows; detect them by their stale files.
        stale_files = old_files and old_files & self._files_in(partitions)
        for directory in {directory for directory, _ in stale_files}:
            self._empty().drop(*self._partition_columns).write.parquet(
                directory, mode="overwrite"
            )

    def _files_in(self, partitions: list[tuple]) -> set[tuple[str, str]]:
        """Return (directory, name) for each data file in ``partitions``, from one Spark listing."""
        if not partitions:
            return set()
        depth = len(self._partition_columns)
        target_dirs = {self._folder(*values) for values in partitions}
        paths = (
            path.split("/")
            for path in self.read({day for day, *_ in partitions}).inputFiles()
        )
        data_files = (
            ("/".join([self.path, *parts[-depth - 1 : -1]]), parts[-1])
            for parts in paths
        )
        return {
            (directory, name)
            for directory, name in data_files
            if directory in target_dirs
        }

    def replace_dates(self, rows: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the partitions for ``dates``, truncating any that receive no rows."""
        self.replace(rows, [(day,) for day in dates])

    @property
    def _staged(self) -> Snapshot:
        schema = f"{self.schema}, is_row boolean"
        return Snapshot(self.spark, f"{self.path}-staged", schema, [self.date_column])

    def rewrite(
        self, rows: DataFrame, dates: Collection[date], stamp: str = ""
    ) -> None:
        """Overwrite ``dates`` like ``replace_dates``, with rows derived from those same partitions.

        The rows are staged first. If the run fails after staging, the next write completes it.
        """
        dates_df = self.spark.range(1).select(
            F.explode(date_array(dates)).alias(self.date_column)
        )
        data_df = self._conformed(rows).withColumn("is_row", F.lit(True))
        self._staged.publish(
            data_df.unionByName(dates_df, allowMissingColumns=True), stamp
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> str | None:
        """Apply the latest ``rewrite`` if it is still pending, and return its stamp."""
        version = self._staged.version()
        if version is None:
            return None
        applied_marker = f"{self._staged.path}/applied/{version.number}"
        if not files.exists(self.spark, applied_marker):
            staged_df = self._staged.read()
            partitions = (
                staged_df.where("is_row IS NULL").select(self.date_column).collect()
            )
            self.replace(staged_df.where("is_row"), partitions)
            files.create_empty_file(self.spark, applied_marker)
        return version.stamp
