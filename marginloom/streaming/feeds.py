"""Streaming sources for append-only tables and drop folders."""

import math

from pyspark.sql import DataFrame

from marginloom.jobs.output import JobOutput
from marginloom.operators.frames import require_columns
from marginloom.sources.filesystem import is_folder, read_json, write_json
from marginloom.sources.folders import DropFolder, table_fingerprint
from marginloom.sources.tables import SCHEMAS, read_table, table_path
from marginloom.workspace import materialize

DEFAULT_BATCHES = 3
MAX_TABLE_FILES_PER_BATCH = 10_000


class ChangedHistoryError(ValueError):
    """Raised when previously ingested rows are missing from a stream's source table."""


def read_table_stream(
    data_dir: str, name: str, output: JobOutput, num_batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Stream an input table with its declared schema in about ``num_batches`` micro-batches (more for large tables).

    A directory is streamed in place, so files added later are picked up by the next run.
    A single file cannot be streamed directly, so its new rows are copied to the job's landing directory.
    """
    spark = output.spark
    source_path = table_path(data_dir, name)
    source_df = read_table(spark, data_dir, name)
    if not is_folder(spark, source_path):
        source_path = _land_new_rows(
            source_df, table_fingerprint(spark, source_path), name, output, num_batches
        )
    file_count = spark.read.format("binaryFile").load(source_path).count()
    files_per_batch = (
        min(math.ceil(file_count / num_batches), MAX_TABLE_FILES_PER_BATCH) or 1
    )
    stream_df = (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )
    require_columns(source_df, stream_df.columns, name)
    return stream_df


def _land_new_rows(
    df: DataFrame, fingerprint: str, name: str, output: JobOutput, num_batches: int
) -> str:
    """Append only rows missing from the landing directory, so an interrupted write resumes without duplicates."""
    spark = output.spark
    landing_dir = output.path("landing", name)
    fingerprint_path = output.path("landing", f"{name}.json")
    if read_json(spark, fingerprint_path) != fingerprint:
        if is_folder(spark, landing_dir):
            landed_df = spark.read.schema(df.schema).parquet(landing_dir)
            if not landed_df.exceptAll(df).isEmpty():
                raise ChangedHistoryError(
                    f"{name} has lost rows that were delivered; run with a new output folder"
                )
            df = materialize(df.exceptAll(landed_df))
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(landing_dir, mode="append")
        write_json(spark, fingerprint_path, fingerprint)
    return landing_dir


def read_folder_stream(folder: DropFolder, output: JobOutput) -> DataFrame:
    """Stream a drop folder's file listing, emitting each path once, in the first run that discovers it."""
    schema = folder.listing.schema
    landing_dir = "landing/arrivals"
    new_files_df = materialize(
        folder.listing.join(output.read(landing_dir, schema), "file_path", "left_anti")
    )
    if not new_files_df.isEmpty() or not is_folder(
        output.spark, output.path(landing_dir)
    ):
        new_files_df.write.parquet(output.path(landing_dir), mode="append")
    reader = output.spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", MAX_TABLE_FILES_PER_BATCH
    )
    return reader.parquet(output.path(landing_dir))
