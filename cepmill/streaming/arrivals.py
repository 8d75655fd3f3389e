"""Read Parquet files as a stream and replay stored tables through streaming jobs."""

import math
from collections.abc import Callable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cepmill.scratch import new_scratch_path
from cepmill.sources.filesystem import HadoopFolder
from cepmill.streaming.trigger import Trigger

StreamingJob = Callable[[DataFrame, Trigger], StreamingQuery]


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files that arrive under `path`, including its subfolders."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    job: StreamingJob,
    num_batches: int = 3,
) -> None:
    """Replay a whole Parquet table through a streaming job, restarting once from the checkpoint.

    A table with enough files is streamed in place. Otherwise it is first split into batches.
    """
    folder = HadoopFolder(spark, new_scratch_path(spark, "replay"))
    df = spark.read.schema(schema).parquet(path)
    files = sorted(df.inputFiles())
    if len(files) >= num_batches:
        files_per_batch = math.ceil(len(files) / num_batches)
        first_file = unquote(files[0].rpartition("/")[2])
        # By default a file stream skips files over a week older than the newest one it has read.
        streams = (
            read_file_stream(
                spark,
                path,
                schema,
                files_per_batch,
                pathGlobFilter=pattern,
                maxFileAge="36500d",
            )
            for pattern in (first_file, "*")
        )
    else:
        streams = _simulate_arrivals(df, folder, num_batches)
    for stream in streams:
        job(stream, Trigger(folder / "checkpoint")).awaitTermination()


def _simulate_arrivals(
    df: DataFrame, folder: HadoopFolder, num_batches: int
) -> Iterator[DataFrame]:
    """Hash-partition `df` into batches and yield a stream after each half of them arrives."""
    batched_df = df.withColumn("batch", pmod(xxhash64(*df.columns), lit(num_batches)))
    batched_df.write.partitionBy("batch").parquet(folder / "waiting")
    batch_dirs = [name for name in folder.names("waiting") if name.startswith("batch=")]
    files_per_batch = max(
        (len(folder.names(f"waiting/{name}")) for name in batch_dirs), default=1
    )

    folder.create("landed/_opened")
    midpoint = len(batch_dirs) // 2
    for dirs_to_move in (batch_dirs[:midpoint], batch_dirs[midpoint:]):
        for name in dirs_to_move:
            folder.move(f"waiting/{name}", f"landed/{name.replace('=', '-')}")
        yield read_file_stream(
            df.sparkSession, folder / "landed", df.schema, files_per_batch
        )
