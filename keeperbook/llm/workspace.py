"""Intermediate tables written to shared storage so that they survive executor loss."""

import json
import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keeperbook.session import configure, new_shared_path

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session reference count of in-progress writes for which shuffle cleanup was enabled.
_active_cleanup_writes: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Configure the session for large texts, capping Arrow batch bytes unless already set."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")
    return configure(spark)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from literal rows without requiring Python workers on the executors."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct_type)))
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly configured."""
    with _cleanup_lock:
        manages_conf = (
            _active_cleanup_writes[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if manages_conf:
            _active_cleanup_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            _active_cleanup_writes[spark] -= manages_conf
            if manages_conf and not _active_cleanup_writes[spark]:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table in shared storage and read it back."""
    return _write_and_read(rows, new_shared_path(rows.sparkSession, label))


class ScratchSpace:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Write and read back ``rows`` like ``stored``, registering the table for deletion."""
        self._made.append(path := new_shared_path(self._spark, label))
        return _write_and_read(rows, path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for path in self._made:
            hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
