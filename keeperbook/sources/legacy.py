"""Reader for raw window files in the legacy layout, ``raw/DATE/START-END.parquet``.

These files have colons in their names and dots in two column names. An empty window is represented
by a marker file with no columns, which Spark's Parquet reader rejects.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from keeperbook.functions.object_names import parse_file_start, parse_raw_folder_date
from keeperbook.functions.times import TIME_PATTERN
from keeperbook.session import no_rows
from keeperbook.sources import files
from keeperbook.sources.schemas import TRANSACTION

_WINDOW_FILE_PATTERN = re.compile(rf"/{TIME_PATTERN}-{TIME_PATTERN}\.parquet\Z")


def _create_reader(spark: SparkSession) -> DataFrameReader:
    # Hadoop's checksummed local file system cannot open file names that contain a colon.
    return spark.read.options(
        **{
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    )


def _read_footer_columns(spark: SparkSession, paths: list[str]) -> dict[str, set[str]]:
    """Return the column names in each file's Parquet footer, skipping unreadable footers."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    names = pq.read_schema(pa.BufferReader(content.as_buffer())).names
                except (pa.ArrowException, OSError):
                    continue
                names_array = pa.array([names], pa.list_(pa.string()))
                yield pa.record_batch({"path": [path.as_py()], "names": names_array})

    if not paths:
        return {}
    contents_df = (
        _create_reader(spark).format("binaryFile").load(paths).select("path", "content")
    )
    footers = contents_df.mapInArrow(
        read_footers, "path string, names array<string>"
    ).collect()
    return {path: set(names) - {"__index_level_0__"} for path, names in footers}


def _find_marker_files(
    spark: SparkSession, paths: list[str], keeper_column: str
) -> set[str]:
    """Return the files with no columns. Footers are read only for files that yield no address."""
    if not paths:
        return set()
    lenient_reader = (
        _create_reader(spark)
        .option("ignoreCorruptFiles", True)
        .schema(f"`{keeper_column}` string")
    )
    relative_path = F.substring_index("_metadata.file_path", "/", -2)
    paths_df = (
        lenient_reader.parquet(*paths)
        .where(f"`{keeper_column}` IS NOT NULL")
        .select(relative_path)
        .distinct()
    )
    paths_with_address = {tuple(path.split("/")) for (path,) in paths_df.collect()}
    candidate_paths = [
        path for path in paths if tuple(path.split("/")[-2:]) not in paths_with_address
    ]
    columns_by_path = _read_footer_columns(spark, candidate_paths)
    for path, names in columns_by_path.items():
        if names and keeper_column not in names:
            raise ValueError(
                f"{path} has no column {keeper_column}, only {sorted(names)}."
            )
    return {path for path, names in columns_by_path.items() if not names}


def _list_data_files(
    spark: SparkSession, root: str, dates: Iterable[date], keeper_column: str
) -> list[str]:
    """List the window files for the given dates, excluding marker files and unrelated objects."""
    file_sizes = {
        path: size
        for day in dates
        for path, size in files.get_entry_sizes(spark, f"{root}/raw/{day}").items()
        if _WINDOW_FILE_PATTERN.search(path)
    }
    # Spark would silently skip zero-byte files.
    truncated_paths = sorted(path for path, size in file_sizes.items() if size == 0)
    if truncated_paths:
        raise OSError(f"Window files without content: {', '.join(truncated_paths)}")
    return sorted(
        set(file_sizes) - _find_marker_files(spark, list(file_sizes), keeper_column)
    )


def read_raw_dates(
    spark: SparkSession,
    root: str,
    dates: Iterable[date],
    keeper_column: str = "keeper_address",
) -> DataFrame:
    """Read raw rows for ``dates``, deriving ``window_start`` and ``window_date`` from file paths.

    Marker files contribute no rows. A window file that is corrupt or lacks ``keeper_column`` fails
    the read with an error that identifies the file.
    """
    paths = _list_data_files(spark, root, dates, keeper_column)
    if not paths:
        return no_rows(
            spark, f"window_start timestamp, {TRANSACTION}, window_date date"
        )
    schema = f"""
        `block.height` bigint, `block.timestamp.iso8601` string, `{keeper_column}` string,
        instruction_type string, transaction_id string
    """
    object_name = F.substring_index("_metadata.file_path", "/", -3)
    return (
        _create_reader(spark)
        .schema(schema)
        .parquet(*paths)
        .select(
            parse_file_start(object_name).alias("window_start"),
            F.col("`block.height`").alias("block_height"),
            F.col("`block.timestamp.iso8601`").alias("block_timestamp_iso8601"),
            F.col(f"`{keeper_column}`").alias("keeper_address"),
            "instruction_type",
            "transaction_id",
            parse_raw_folder_date(object_name).alias("window_date"),
        )
    )


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` in the ``stored_objects`` schema, without reading content."""
    files_df = (
        _create_reader(spark)
        .format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    prefix = files.glob_paths(spark, root)[0].rstrip("/") + "/"
    return files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("object_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("updated_at"),
    )


def list_raw_dates(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted dates that have raw files under ``root``."""
    dates_df = list_objects(spark, root).agg(
        F.collect_set(parse_raw_folder_date(F.col("object_name")))
    )
    return sorted(dates_df.first()[0])
