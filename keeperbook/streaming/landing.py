"""File stream sources for landing directories."""

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keeperbook.config import COMPRESSION
from keeperbook.session import configure, materialize, new_shared_path
from keeperbook.sources import files

# Sample size used to estimate batch boundaries.
_SAMPLE_ROWS = 3_000


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str | StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory as a file stream with an explicit schema, oldest files first."""
    reader = configure(spark).readStream.schema(schema).format(file_format)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir)


def _split_into_batches(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Range-partition rows by ``arrival_column`` into batches of similar size, earliest first."""
    # Break ties by row hash so that a heavily skewed arrival value can still span several batches.
    sort_key = F.struct(
        F.col(arrival_column).alias("arrival"), F.xxhash64(*df.columns).alias("hash")
    )
    keyed_df = df.withColumn("_turn", sort_key)
    sample_df = keyed_df.select("_turn").orderBy("_turn.hash").limit(_SAMPLE_ROWS)
    boundary_exprs = (
        f"get(turns, int(size(turns) * {n} / {num_batches}))"
        for n in range(1, num_batches)
    )
    boundaries_df = sample_df.agg(
        F.sort_array(F.collect_list("_turn")).alias("turns")
    ).select(F.array(F.lit(None), *map(F.expr, boundary_exprs)).alias("_borders"))
    boundary_flags = (
        F.expr(f"if(_turn >= _borders[{n}], 1, 0)") for n in range(1, num_batches)
    )
    batch_index = sum(boundary_flags, F.lit(0))
    with_boundaries_df = keyed_df.crossJoin(F.broadcast(materialize(boundaries_df)))
    return [
        with_boundaries_df.where(batch_index == n).select(*df.columns)
        for n in range(num_batches)
    ]


def replay_as_stream(
    df: DataFrame, arrival_column: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as ``num_batches`` micro-batches, ordered by ``arrival_column``.

    All rows are written unchanged to a new landing directory under the shared path. Each batch is
    selected by a separate scan, so data is shuffled only if it has too few partitions for the cores.
    """
    spark = df.sparkSession
    landing_dir = new_shared_path(spark, "landing")
    parallelism = spark.sparkContext.defaultParallelism
    has_enough_partitions = 2 * df.rdd.getNumPartitions() > parallelism
    paths_by_batch: list[list[str]] = []
    for batch_df in _split_into_batches(df, arrival_column, num_batches):
        batch_df = (
            batch_df
            if has_enough_partitions
            else batch_df.repartition(math.ceil(parallelism / num_batches))
        )
        batch_df.write.parquet(landing_dir, mode="append", compression=COMPRESSION)
        paths_by_batch.append(
            sorted(
                set(files.glob_paths(spark, f"{landing_dir}/part-*")).difference(
                    *paths_by_batch
                )
            )
        )
    # The source reads a fixed number of files per trigger, so pad with empty files, which it skips.
    files_per_batch = max(1, *map(len, paths_by_batch))
    base_mtime_ms = int(time.time() * 1000) - num_batches * files_per_batch
    for batch_index, paths in enumerate(paths_by_batch):
        while len(paths) < files_per_batch:
            paths.append(f"{landing_dir}/filler-{batch_index}-{len(paths)}")
            files.create_empty_file(spark, paths[-1])
        for file_index, path in enumerate(paths, batch_index * files_per_batch):
            files.set_modification_time(spark, path, base_mtime_ms + file_index)
    return read_file_stream(
        spark, landing_dir, df.schema, files_per_batch=files_per_batch
    )
