"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

import hashlib
import re
from collections import defaultdict
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def compute_partition_digests(df: DataFrame, date_column: str) -> dict[date, str]:
    """Hash the file listing of each date partition to detect changes without opening any files.

    Every write produces new file names. Files outside date partitions may hold any date and be
    overwritten in place, so they are grouped under ``date.min`` and hashed with their size and
    modification time.
    """
    files_by_date = defaultdict(list)
    for path in sorted(df.inputFiles()):
        if match := re.search(rf"/{date_column}=([0-9-]+)/(.*)", path):
            files_by_date[date.fromisoformat(match[1])].append(match[2])
        else:
            fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, unquote(path))
            status = fs.getFileStatus(hadoop_path)
            files_by_date[date.min].append(
                f"{path} {status.getLen()} {status.getModificationTime()}"
            )
    return {
        day: hashlib.sha256("\n".join(entries).encode()).hexdigest()
        for day, entries in files_by_date.items()
    }


def get_entry_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map each directory entry's path to its size in bytes. Unlike a glob, this handles colons."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {entry.getPath().toString(): entry.getLen() for entry in entries}


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, which becomes visible to readers atomically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    """Set a file's modification time, where the file system supports it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)
