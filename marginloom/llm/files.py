"""Executor-side readers and writers for binary file formats that have no built-in Spark data source."""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from marginloom.sources.filesystem import (
    list_names,
    qualify_path,
    get_arrow_filesystem,
    write_bytes,
)
from marginloom.workspace import ship_library


def write_part_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    serialize: Callable[[Iterator[pa.RecordBatch]], Iterable[bytes]],
) -> None:
    """Write one file per non-empty partition to a new or empty folder, followed by a ``_SUCCESS`` marker.

    Each file is written to a temporary path and renamed once complete. The final name depends only on the partition
    ID, so failed or repeated task attempts never expose partial or duplicate files to readers.
    """
    spark = df.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    ship_library(spark)
    uri = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task, (filesystem, root) = TaskContext.get(), get_arrow_filesystem(uri)
        temp_path = f"{root}/_attempt-{task.taskAttemptId()}"
        file_name = f"part-{task.partitionId():07d}{suffix}"
        filesystem.create_dir(root)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for chunk in serialize(chain([first_batch], batches)):
                stream.write(chunk)
        filesystem.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"name": [file_name]})

    df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    write_bytes(spark, posixpath.join(folder, "_SUCCESS"), b"")


def read_part_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    parse: Callable[[str, pa.NativeFile], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``parse`` with each matching file's path and an open stream. Spark assigns files to partitions by size."""
    ship_library(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            filesystem, path = get_arrow_filesystem(uri)
            with filesystem.open_input_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                yield from parse(uri, stream)

    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(folder)
    )
    return files_df.select("path").mapInArrow(read_partition, schema)
