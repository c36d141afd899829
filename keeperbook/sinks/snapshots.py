"""Versioned datasets that are replaced atomically and support concurrent reads."""

import logging
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeperbook.session import no_rows
from keeperbook.sources import files

log = logging.getLogger(__name__)

_NUM_SLOTS = 3
_PUBLISH_MARKER_PREFIX = "_published-"
_BUCKETS_MARKER_PREFIX = "_buckets-"


class Version(NamedTuple):
    """A snapshot's version number and stamp (the high-water mark of its data)."""

    number: int
    stamp: str


@dataclass(frozen=True)
class Snapshot:
    """A single-writer dataset with one current version.

    Versions rotate through three slot directories and are committed by creating a marker file. A
    failed publish therefore leaves the current version intact, and readers of the previous version
    are unaffected. An ``indexed`` snapshot is hash-partitioned on its single string key, with one
    bucket per shuffle partition, so ``find`` reads only one bucket.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    indexed: bool = False

    def _slot(self, version_number: int) -> str:
        return f"{self.path}/slot-{version_number % _NUM_SLOTS}"

    def version(self) -> Version | None:
        """Return the current version, or None if nothing has been published."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/slot-*/{_PUBLISH_MARKER_PREFIX}*"
        )
        parts = (
            marker.rpartition(_PUBLISH_MARKER_PREFIX)[2].partition("-")
            for marker in markers
        )
        return max(
            (Version(int(number), stamp) for number, _, stamp in parts), default=None
        )

    def stamp(self) -> str | None:
        """Return the stamp of the current version, if any."""
        version = self.version()
        return version.stamp if version else None

    def _rows(self, path: str | None) -> DataFrame:
        empty_df = no_rows(self.spark, self.schema)
        if path is None:
            return empty_df
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*empty_df.columns)
        )

    def read(self) -> DataFrame:
        """Read the current version. The result is empty if nothing has been published."""
        version = self.version()
        return self._rows(version and self._slot(version.number))

    def find(self, value: str) -> DataFrame:
        """Look up current rows by key, reading only one bucket if the snapshot is indexed."""
        version = self.version()
        path = slot = version and self._slot(version.number)
        for marker in (
            files.glob_paths(self.spark, f"{slot}/{_BUCKETS_MARKER_PREFIX}*")
            if slot
            else ()
        ):
            bucket = zlib.crc32(value.encode()) % int(
                marker.rpartition(_BUCKETS_MARKER_PREFIX)[2]
            )
            path = next(
                iter(files.glob_paths(self.spark, f"{slot}/bucket={bucket}")), None
            )
        return self._rows(path).where(F.col(self.key[0]) == value)

    def _write(self, rows: DataFrame, slot: str) -> None:
        if not self.indexed:
            sorted_df = rows.hint("rebalance", *self.key).sortWithinPartitions(
                *self.key
            )
            sorted_df.write.parquet(slot, mode="overwrite")
            return
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucketed_df = rows.withColumn(
            "bucket", F.crc32(self.key[0]) % num_buckets
        ).repartition("bucket")
        sorted_df = bucketed_df.sortWithinPartitions("bucket", *self.key)
        writer = sorted_df.write.option("partitionOverwriteMode", "static").partitionBy(
            "bucket"
        )
        writer.parquet(slot, mode="overwrite")
        files.create_empty_file(
            self.spark, f"{slot}/{_BUCKETS_MARKER_PREFIX}{num_buckets}"
        )

    def publish(self, rows: DataFrame, stamp: str = "") -> bool:
        """Publish ``rows`` as a new version and return whether it was written.

        The write is skipped if the current stamp sorts after ``stamp``.
        """
        current = self.version() or Version(0, "")
        if stamp < current.stamp:
            log.warning(
                "%s stays at %s, which is newer than %s.",
                self.path,
                current.stamp,
                stamp,
            )
            return False
        slot = self._slot(current.number + 1)
        self._write(rows.selectExpr(*no_rows(self.spark, self.schema).columns), slot)
        files.create_empty_file(
            self.spark, f"{slot}/{_PUBLISH_MARKER_PREFIX}{current.number + 1}-{stamp}"
        )
        return True

    def upsert(self, rows: DataFrame, stamp: str = "") -> bool:
        """Upsert ``rows`` by key and publish the result as a new version."""
        unchanged_df = self.read().join(rows, list(self.key), "left_anti")
        return self.publish(
            unchanged_df.unionByName(rows.select(*unchanged_df.columns)), stamp
        )


@dataclass(frozen=True)
class IncrementalSnapshot:
    """A merge-on-read snapshot with stamped deltas, so write cost scales with the change size.

    ``fold`` merges rows by key and is applied to the base and its deltas on read. After
    ``most_deltas`` deltas, the next write compacts them into a new base.
    """

    base: Snapshot
    fold: Callable[[DataFrame], DataFrame]
    most_deltas: int = 16

    def _bank(self) -> tuple[str, str]:
        """Return the base stamp and the delta path prefix, which rotates with the base's slots."""
        version = self.base.version() or Version(0, "")
        return version.stamp, f"{self.base.path}/delta-{version.number % _NUM_SLOTS}"

    def _deltas(self) -> dict[str, str]:
        """Return the paths of uncompacted deltas, keyed by stamp."""
        base_stamp, delta_prefix = self._bank()
        markers = files.glob_paths(
            self.base.spark, f"{delta_prefix}-*/{_PUBLISH_MARKER_PREFIX}*"
        )
        parts = (marker.rpartition(f"/{_PUBLISH_MARKER_PREFIX}") for marker in markers)
        return {stamp: path for path, _, stamp in parts if stamp > base_stamp}

    def read(self) -> DataFrame:
        """Read the base snapshot merged with any uncompacted deltas."""
        rows = self.base.read()
        if deltas := self._deltas():
            reader = self.base.spark.read.schema(self.base.schema)
            return self.fold(rows.union(reader.parquet(*deltas.values()))).select(
                *rows.columns
            )
        return rows

    def add(self, rows: DataFrame, stamp: str) -> None:
        """Merge ``rows`` into the snapshot, unless this stamp or a later one was already added."""
        (base_stamp, delta_prefix), deltas = self._bank(), self._deltas()
        if stamp <= max([base_stamp, *deltas]):
            return
        rows = rows.select(*no_rows(self.base.spark, self.base.schema).columns)
        if len(deltas) >= self.most_deltas:
            self.base.publish(self.fold(self.read().union(rows)), stamp)
        else:
            path = f"{delta_prefix}-{len(deltas)}"
            rows.write.parquet(path, mode="overwrite")
            files.create_empty_file(
                self.base.spark, f"{path}/{_PUBLISH_MARKER_PREFIX}{stamp}"
            )
